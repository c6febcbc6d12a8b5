"""Each fully determined job equals its reference SQL (run in DuckDB) as a multiset."""

import pytest
from helpers import duck, rows_of

from uascope import jobs
from uascope.plans import archive, audience, reports, schedule, sharing

CASES = {
    "visitor_sessions": (jobs.visitor_sessions, audience.VISITOR_SESSIONS_SQL),
    "device_purchase_funnel": (jobs.device_purchase_funnel, audience.DEVICE_PURCHASE_FUNNEL_SQL),
    "weekly_audience_rollup": (jobs.weekly_audience_rollup, audience.WEEKLY_AUDIENCE_ROLLUP_SQL),
    "share_safe_events": (jobs.share_safe_events, sharing.SHARE_SAFE_EVENTS_SQL),
    "late_arrival_completeness": (jobs.late_arrival_completeness, audience.LATE_ARRIVAL_COMPLETENESS_SQL),
    "device_retention_weekly": (jobs.device_retention_weekly, audience.DEVICE_RETENTION_WEEKLY_SQL),
    "cross_device_order_paths": (jobs.cross_device_order_paths, audience.CROSS_DEVICE_ORDER_PATHS_SQL),
    "new_device_sign_ins": (jobs.new_device_sign_ins, audience.NEW_DEVICE_SIGN_INS_SQL),
    "product_name_watch": (jobs.product_name_watch, audience.PRODUCT_NAME_WATCH_SQL),
    "archive_retired_agents": (jobs.archive_retired_agents, archive.ARCHIVE_RETIRED_AGENTS_SQL),
    "scan_events": (jobs.scan_events, "SELECT * FROM tracks"),
    "scan_lookup": (jobs.scan_lookup, "SELECT user_agent, last_seen_timestamp FROM device_lookup"),
    "bind_columns": (jobs.bind_columns, jobs.BIND_COLUMNS_SQL),
    "bind_nested_columns": (jobs.bind_nested_columns, jobs.BIND_NESTED_COLUMNS_SQL),
    "reject_blank_agents": (jobs.reject_blank_agents, jobs.REJECT_BLANK_AGENTS_SQL),
    "anti_join_known": (jobs.anti_join_known, jobs.ANTI_JOIN_KNOWN_SQL),
    "distinct_agents": (jobs.distinct_agents, jobs.DISTINCT_AGENTS_SQL),
    "high_water_day": (jobs.high_water_day, jobs.HIGH_WATER_DAY_SQL),
    "cutoff_filter": (jobs.cutoff_filter, jobs.CUTOFF_FILTER_SQL),
    "refresh_counts": (jobs.refresh_counts, jobs.REFRESH_COUNTS_SQL),
    "order_by_last_seen": (jobs.order_by_last_seen, jobs.ORDER_BY_LAST_SEEN_SQL),
    "attach_last_seen": (jobs.attach_last_seen, jobs.ATTACH_LAST_SEEN_SQL),
    "bounded_write": (jobs.bounded_write, jobs.USABLE_AGENTS_SQL),
    "csv_export": (jobs.csv_export, "SELECT * FROM device_lookup"),
    "dedupe_events": (jobs.dedupe_events, reports.DEDUPE_EVENTS_SQL),
    "agent_activity_summary": (jobs.agent_activity_summary, reports.AGENT_ACTIVITY_SUMMARY_SQL),
    "new_agents_per_day": (jobs.new_agents_per_day, reports.NEW_AGENTS_PER_DAY_SQL),
    "future_dated_agents": (jobs.future_dated_agents, reports.FUTURE_DATED_AGENTS_SQL),
    "stale_last_seen_report": (jobs.stale_last_seen_report, reports.STALE_LAST_SEEN_REPORT_SQL),
    "unparsed_agent_report": (jobs.unparsed_agent_report, reports.UNPARSED_AGENT_REPORT_SQL),
    "validate_lookup": (jobs.validate_lookup, reports.VALIDATE_LOOKUP_SQL),
    "quarantine_bad_events": (jobs.quarantine_bad_events, reports.QUARANTINE_BAD_EVENTS_SQL),
    "enrich_events_with_device": (jobs.enrich_events_with_device, reports.ENRICH_EVENTS_WITH_DEVICE_SQL),
    "device_category_daily_share": (jobs.device_category_daily_share, reports.DEVICE_CATEGORY_DAILY_SHARE_SQL),
    "browser_share_top10": (jobs.browser_share_top10, reports.BROWSER_SHARE_TOP10_SQL),
    "bot_traffic_daily": (jobs.bot_traffic_daily, reports.BOT_TRAFFIC_DAILY_SQL),
    "browser_version_adoption_daily": (
        jobs.browser_version_adoption_daily,
        reports.BROWSER_VERSION_ADOPTION_DAILY_SQL,
    ),
    "agents_missed_by_cutoff": (jobs.agents_missed_by_cutoff, reports.AGENTS_MISSED_BY_CUTOFF_SQL),
    "os_share_daily": (jobs.os_share_daily, reports.OS_SHARE_DAILY_SQL),
    "lookup_coverage_daily": (jobs.lookup_coverage_daily, reports.LOOKUP_COVERAGE_DAILY_SQL),
    "agent_variants_report": (jobs.agent_variants_report, reports.AGENT_VARIANTS_REPORT_SQL),
    "trigger_run_schedule": (jobs.trigger_run_schedule, schedule.TRIGGER_RUN_SCHEDULE_SQL),
    "stream_enrich_events": (jobs.stream_enrich_events, reports.ENRICH_EVENTS_WITH_DEVICE_SQL),
    "stream_category_counts_windowed": (
        jobs.stream_category_counts_windowed,
        jobs.STREAM_CATEGORY_COUNTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    assert rows_of(df) == expected
