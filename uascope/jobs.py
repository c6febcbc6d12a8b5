"""Runnable jobs over a folder of tables, one function per job, each taking (spark, folder).

The folder holds ``tracks.parquet`` (flat client events), ``page_views.parquet`` (page
events with a nested context), ``device_lookup.parquet`` (the lookup as earlier runs left
it) and ``trigger_messages.parquet`` (scheduler deliveries).  Jobs that write create their
destination under a fresh namespace in the shared folder named by ``spark.checkpoint.dir``
and return what the destination holds afterwards, so every result is read back from
storage rather than from the plan that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uascope.functions import parse as P
from uascope.operators import agents as A
from uascope.operators import lookup as L
from uascope.plans import archive as AR
from uascope.plans import audience as V
from uascope.plans import crawlers as CR
from uascope.plans import learn as ML
from uascope.plans import refresh as R
from uascope.plans import reports as Q
from uascope.plans import schedule as SCH
from uascope.plans import sharing as SH
from uascope.schema import LOOKUP_COLUMNS, LOOKUP_SCHEMA
from uascope.session import unique_name, work_path
from uascope.sources import sinks as S
from uascope.sources import tables as T
from uascope.streaming import jobs as ST


def tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The flat client event table of the folder, with its declared schema."""
    return T.scan_events(spark, f"{folder}/tracks.parquet")


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """The page event table of the folder (agent nested in a context struct)."""
    return T.scan_page_views(spark, f"{folder}/page_views.parquet")


def device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup table as earlier runs left it, in table order."""
    return T.read_lookup(spark, f"{folder}/device_lookup.parquet")


def trigger_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduler deliveries that start refresh runs."""
    return T.scan_triggers(spark, f"{folder}/trigger_messages.parquet")


def tracks_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable agents of the event table with their latest event time."""
    return R.agent_set(tracks(spark, folder))


def agent_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable agent strings of the event table, spread over all cores for parsing."""
    return P.spread_for_parsing(tracks_agents(spark, folder).select("user_agent"))


def scratch_destination(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh destination table name in a namespace that does not exist yet, and the
    namespace's location in the shared folder."""
    return f"{unique_name('uascope_' + label)}.device_lookup", work_path(spark, label)


def seeded_destination(spark: SparkSession, folder: str, label: str) -> str:
    """A destination table whose starting content is the folder's stored lookup."""
    table, location = scratch_destination(spark, label)
    S.bootstrap_destination(spark, table, location)
    S.seed_table(device_lookup(spark, folder), table)
    return table


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A lookup table in table order; no rows if no run has had any to write."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    return spark.table(table).select(*LOOKUP_COLUMNS)


# --- scans and column binding -------------------------------------------------------


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event row, read with the declared schema."""
    return tracks(spark, folder)


def scan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Known keys and last-seen times as stored."""
    return T.scan_lookup(device_lookup(spark, folder))


BIND_COLUMNS_SQL = """
SELECT context_user_agent AS user_agent, ts AS event_time, received_at AS partition_time FROM tracks
"""


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Agent, event time and partition time of the flat event table under standard names."""
    return A.bind_columns(tracks(spark, folder), "context_user_agent", "ts", "received_at")


BIND_NESTED_COLUMNS_SQL = """
SELECT context.user_agent AS user_agent, event_time, received_day AS partition_day FROM page_views
"""


def bind_nested_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Nested agent path and date partition of the page event table under standard names."""
    return A.bind_columns(
        page_views(spark, folder),
        "context.user_agent",
        "event_time",
        "received_day",
        partition_name="partition_day",
    )


# --- filters, joins and aggregations -----------------------------------------------------


REJECT_BLANK_AGENTS_SQL = f"SELECT * FROM tracks WHERE NOT {Q.UA_BLANK_SQL}"


def reject_blank_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose agent is usable (not NULL, empty or whitespace only)."""
    return A.reject_blank_agents(tracks(spark, folder), "context_user_agent")


ANTI_JOIN_KNOWN_SQL = """
SELECT * FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM device_lookup d WHERE d.user_agent = t.context_user_agent)
"""


def anti_join_known(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose agent is not yet a lookup key."""
    return A.anti_join_known(tracks(spark, folder), device_lookup(spark, folder), "context_user_agent")


DISTINCT_AGENTS_SQL = """
SELECT context_user_agent AS user_agent, max(ts) AS last_seen_timestamp FROM tracks GROUP BY 1
"""


def distinct_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct agent value (NULL and blanks included) with its latest event time."""
    return A.distinct_agents(tracks(spark, folder), "context_user_agent", "ts")


HIGH_WATER_DAY_SQL = """
SELECT CAST(max(last_seen_timestamp) AS DATE) AS high_water_day FROM device_lookup
"""


def high_water_day(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of the lookup's newest last-seen time."""
    return A.high_water_day(device_lookup(spark, folder))


CUTOFF_FILTER_SQL = """
SELECT * FROM tracks
WHERE (SELECT max(last_seen_timestamp) FROM device_lookup) IS NULL
   OR received_at >= CAST(CAST((SELECT max(last_seen_timestamp) FROM device_lookup) AS DATE) AS TIMESTAMP)
"""

# Distinct usable agents that an incremental run would load.
NEW_AGENTS_SQL = f"""
SELECT context_user_agent AS user_agent, max(ts) AS last_seen_timestamp
FROM ({CUTOFF_FILTER_SQL}) t
WHERE NOT {Q.UA_BLANK_SQL}
  AND NOT EXISTS (SELECT 1 FROM device_lookup d WHERE d.user_agent = t.context_user_agent)
GROUP BY 1
"""


def cutoff_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Events on or after the lookup's high-water day, by receipt time."""
    day = A.read_high_water_day(device_lookup(spark, folder))
    return A.cutoff_filter(tracks(spark, folder), day, "received_at")


REFRESH_COUNTS_SQL = f"""
SELECT count(*) AS agents, CAST(ceil(count(*) / 10000) AS BIGINT) AS batches FROM ({NEW_AGENTS_SQL})
"""


def refresh_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Agents an incremental run would load, and the batches they fill."""
    return A.refresh_counts(R.new_agents(tracks(spark, folder), device_lookup(spark, folder)))


USABLE_AGENTS_SQL = f"""
SELECT context_user_agent AS user_agent, max(ts) AS last_seen_timestamp
FROM tracks WHERE NOT {Q.UA_BLANK_SQL} GROUP BY 1
"""

ORDER_BY_LAST_SEEN_SQL = f"""
SELECT row_number() OVER (ORDER BY last_seen_timestamp ASC NULLS FIRST, user_agent) AS position,
       user_agent, last_seen_timestamp
FROM ({USABLE_AGENTS_SQL})
"""


def order_by_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Usable agents numbered oldest last-seen first."""
    return A.order_by_last_seen(tracks_agents(spark, folder))


ATTACH_LAST_SEEN_SQL = """
WITH a AS (SELECT context_user_agent AS user_agent, max(ts) AS last_seen_timestamp
           FROM tracks GROUP BY 1)
SELECT d.user_agent, d.device_browser, d.device_browser_version, d.device_os,
       d.device_os_version, d.device_brand, d.device_model, d.device_is_touch_capable,
       d.is_bot, d.device_category, a.last_seen_timestamp
FROM device_lookup d JOIN a ON d.user_agent = a.user_agent
"""


def attach_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Stored attributes with each agent's current last-seen time from the events."""
    agents = A.distinct_agents(tracks(spark, folder), "context_user_agent", "ts")
    return L.attach_last_seen(device_lookup(spark, folder), agents)


# --- parsing ----------------------------------------------------------------------------


def extract_browser(spark: SparkSession, folder: str) -> DataFrame:
    """Browser family and version text of every distinct usable agent."""
    return P.extract_browser(agent_strings(spark, folder))


def extract_os(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-system family and version text of every distinct usable agent."""
    return P.extract_os(agent_strings(spark, folder))


def extract_device(spark: SparkSession, folder: str) -> DataFrame:
    """Device maker and model of every distinct usable agent."""
    return P.extract_device(agent_strings(spark, folder))


def flag_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Touch-capable flag of every distinct usable agent."""
    return P.flag_touch(agent_strings(spark, folder))


def flag_bot(spark: SparkSession, folder: str) -> DataFrame:
    """Crawler flag of every distinct usable agent."""
    return P.flag_bot(agent_strings(spark, folder))


def classify_device(spark: SparkSession, folder: str) -> DataFrame:
    """Device category (Mobile, Tablet, Desktop, Bot, Unknown) of every distinct usable agent."""
    return P.classify_device(agent_strings(spark, folder))


def parse_agents(spark: SparkSession, folder: str) -> DataFrame:
    """All nine lookup attributes of every distinct usable agent."""
    return P.parse_agents(agent_strings(spark, folder))


# --- builds and writes ----------------------------------------------------------------


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """First run into a missing destination: the whole event table is built and written."""
    table, location = scratch_destination(spark, "full")
    R.refresh_lookup(spark, tracks(spark, folder), table, namespace_location=location)
    return read_table(spark, table)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run against the stored lookup; returns the rows it appended."""
    table = seeded_destination(spark, folder, "incr")
    result = R.refresh_lookup(spark, tracks(spark, folder), table)
    return result.rows if result.rows is not None else spark.createDataFrame([], LOOKUP_SCHEMA)


def refresh_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled run against a destination holding the stored lookup; the table afterwards."""
    table = seeded_destination(spark, folder, "refresh")
    R.refresh_lookup(spark, tracks(spark, folder), table)
    return read_table(spark, table)


def backfill_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Repair run without the day cutoff; returns the rows it appended."""
    table = seeded_destination(spark, folder, "backfill")
    result = R.refresh_lookup(spark, tracks(spark, folder), table, use_cutoff=False)
    return result.rows if result.rows is not None else spark.createDataFrame([], LOOKUP_SCHEMA)


def refresh_lookup_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Full build from the page event table (nested agent, date partition)."""
    table, location = scratch_destination(spark, "pages")
    R.refresh_lookup(spark, page_views(spark, folder), table, R.PAGE_VIEWS, namespace_location=location)
    return read_table(spark, table)


def refresh_lookup_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One lookup over both event tables."""
    return R.all_sources_refresh(
        [(tracks(spark, folder), R.TRACKS), (page_views(spark, folder), R.PAGE_VIEWS)]
    )


def write_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the page-event agents the stored lookup lacks; the table afterwards."""
    table = seeded_destination(spark, folder, "append")
    agents = R.new_agents(page_views(spark, folder), spark.table(table), R.PAGE_VIEWS, use_cutoff=False)
    R.load_agents(spark, agents, table, S.APPEND)
    return read_table(spark, table)


def write_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored lookup with a fresh full build; the table afterwards."""
    table = seeded_destination(spark, folder, "truncate")
    R.load_agents(spark, R.agent_set(tracks(spark, folder)), table, S.TRUNCATE)
    return read_table(spark, table)


def write_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded first load into a missing destination; the table afterwards."""
    table, location = scratch_destination(spark, "ifempty")
    S.bootstrap_destination(spark, table, location)
    R.load_agents(spark, R.agent_set(tracks(spark, folder)), table, S.IF_EMPTY)
    return read_table(spark, table)


def bootstrap_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a destination whose namespace does not exist yet."""
    device_lookup(spark, folder)  # the stored lookup is registered elsewhere; not the destination
    table, location = scratch_destination(spark, "boot")
    boot = S.bootstrap_destination(spark, table, location)
    return spark.createDataFrame(
        [(boot.namespace_created, boot.table_exists, boot.mode)],
        "namespace_created boolean, table_exists boolean, mode string",
    )


def dedupe_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Repair repeated keys of the stored lookup and replace the table."""
    table = seeded_destination(spark, folder, "dedupe")
    R.replace_lookup(L.dedupe_lookup(spark.table(table)), table)
    return read_table(spark, table)


def reparse_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Re-parse every stored row under the current rules and replace the table."""
    table = seeded_destination(spark, folder, "reparse")
    R.replace_lookup(R.reparse(spark.table(table)), table)
    return read_table(spark, table)


def refresh_last_seen_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored lookup from the events and replace the table."""
    table = seeded_destination(spark, folder, "merge")
    R.replace_lookup(R.merge_last_seen(tracks(spark, folder), spark.table(table)), table)
    return read_table(spark, table)


def bounded_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the usable agents oldest first in files of at most 10,000 rows; read them back."""
    path = work_path(spark, "batches")
    agents = tracks_agents(spark, folder)
    R.write_agent_files(spark, agents, path)
    return spark.read.schema("user_agent string, last_seen_timestamp timestamp_ntz").parquet(path)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored lookup as CSV and read it back with the lookup schema."""
    path = work_path(spark, "csv")
    S.write_csv(device_lookup(spark, folder), path)
    return S.read_csv_lookup(spark, path)


def full_build_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The full build of the event table, unwritten (for previews and comparisons)."""
    return R.full_refresh(tracks(spark, folder))



# --- reports over events and the lookup -------------------------------------------------


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each message id once, at its first receipt."""
    return Q.dedupe_events(tracks(spark, folder))


def agent_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent value: distinct events, rows, visitors, first and last event time."""
    return Q.agent_activity_summary(tracks(spark, folder))


def new_agents_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable agents first seen on each day."""
    return Q.new_agents_per_day(tracks(spark, folder))


def future_dated_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agents with event times more than a day after their receipt."""
    return Q.future_dated_agents(tracks(spark, folder))


def stale_last_seen_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys whose stored last-seen time lags the events."""
    return Q.stale_last_seen_report(device_lookup(spark, folder), tracks(spark, folder))


def unparsed_agent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored agents the parser could not name, with their traffic."""
    return Q.unparsed_agent_report(device_lookup(spark, folder), tracks(spark, folder))


def validate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every (key, rule) the stored lookup breaks, with the offending row count."""
    return Q.validate_lookup(device_lookup(spark, folder))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split events into a clean and a quarantine table; the quarantined rows with their reason."""
    path, namespace = work_path(spark, "quarantine"), unique_name("uascope_quarantine")
    Q.split_bad_events(tracks(spark, folder), path)
    S.bootstrap_destination(spark, f"{namespace}.quarantined_events", work_path(spark, "quarantine-tables"))
    Q.register_lanes(spark, path, namespace)
    return spark.table(f"{namespace}.quarantined_events").select("id", "received_at", "reason")


def enrich_events_with_device(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row with the attributes of the lookup row chosen for its agent."""
    return Q.enrich_events(tracks(spark, folder), device_lookup(spark, folder))


def device_category_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct events and shares by device category."""
    return Q.device_category_daily_share(tracks(spark, folder), device_lookup(spark, folder))


def browser_share_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten browser families with the most distinct events and their shares."""
    return Q.browser_share_top10(tracks(spark, folder), device_lookup(spark, folder))


def bot_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of received rows from agents the lookup flags as crawlers."""
    return Q.bot_traffic_daily(tracks(spark, folder), device_lookup(spark, folder))


def browser_version_adoption_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spread of browser versions within each family."""
    return Q.browser_version_adoption_daily(tracks(spark, folder), device_lookup(spark, folder))


def os_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event shares by operating system family and major version."""
    return Q.os_share_daily(tracks(spark, folder), device_lookup(spark, folder))


def lookup_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of received events whose agent the lookup already holds."""
    return Q.lookup_coverage_daily(tracks(spark, folder), device_lookup(spark, folder))


def agents_missed_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Usable agents an incremental run can never load because of its cutoff."""
    return Q.agents_missed_by_cutoff(tracks(spark, folder), device_lookup(spark, folder))


def agent_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """Agents that differ only in case, padding or Unicode form."""
    return Q.agent_variants_report(tracks(spark, folder))


def approx_distinct_agents_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct usable agents per event day."""
    return Q.approx_distinct_agents_daily(tracks(spark, folder))


def approx_top_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy agents and approximate row counts from one sketch pass."""
    return Q.approx_top_agents(tracks(spark, folder))


def parse_event_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row with the parsed attributes of its own agent."""
    return Q.parse_event_agents(tracks(spark, folder))


def reparse_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored attributes that the current rules would change, one row per column."""
    return Q.reparse_diff(device_lookup(spark, folder))


def learn_category_for_other_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for agents of the events and the stored lookup that the rules
    leave Unknown."""
    agents = tracks_agents(spark, folder).select("user_agent").unionByName(
        device_lookup(spark, folder).select("user_agent")
    )
    return ML.learn_category_for_unknown(agents)


# --- visitors, customers and sharing --------------------------------------------------------


def stored_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write a report to a table in a fresh namespace and return the table."""
    table = f"{unique_name('uascope_report')}.{name}"
    S.bootstrap_destination(spark, table, work_path(spark, name))
    report.write.format("parquet").saveAsTable(table)
    return spark.table(table)


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits: each visitor's events without a gap of over 30 minutes, written to a table."""
    return stored_report(spark, V.visitor_sessions(tracks(spark, folder), device_lookup(spark, folder)), "sessions")


def device_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per device category who view, add, check out and order."""
    return V.device_purchase_funnel(tracks(spark, folder), device_lookup(spark, folder))


def weekly_audience_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct human visitors per week at four levels of device detail."""
    return V.weekly_audience_rollup(tracks(spark, folder), page_views(spark, folder), device_lookup(spark, folder))


def share_safe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a device label that at least 20 visitors share, written to a table."""
    return stored_report(spark, SH.share_safe_events(tracks(spark, folder), device_lookup(spark, folder)), "shared_events")


def late_arrival_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each day's device counts are some days later."""
    return V.late_arrival_completeness(tracks(spark, folder), device_lookup(spark, folder))


def device_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly return rates of new visitors by their first device category."""
    return V.device_retention_weekly(tracks(spark, folder), device_lookup(spark, folder))


def cross_device_order_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by the device category that first brought the customer and the one ordered on."""
    return V.cross_device_order_paths(tracks(spark, folder), page_views(spark, folder), device_lookup(spark, folder))


def new_device_sign_ins(spark: SparkSession, folder: str) -> DataFrame:
    """Further devices on which known customers turn up."""
    return V.new_device_sign_ins(tracks(spark, folder), device_lookup(spark, folder))


def product_name_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Product names inside user agents, with their reach and first day."""
    return V.product_name_watch(tracks(spark, folder), page_views(spark, folder), device_lookup(spark, folder))


def detect_undeclared_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors that behave like declared crawlers behind ordinary agents."""
    return CR.detect_undeclared_bots(tracks(spark, folder), device_lookup(spark, folder))


def archive_retired_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Move stored rows whose agent no longer occurs to an archive; the archive afterwards."""
    table = seeded_destination(spark, folder, "archive")
    archive = f"{table}_archive"
    AR.archive_retired_agents(spark, AR.occurring_agents(tracks(spark, folder), page_views(spark, folder)), table, archive)
    return read_table(spark, archive)


def incremental_refresh_unpartitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run whose scan is bounded by the event time itself; the rows it appended."""
    table = seeded_destination(spark, folder, "unpartitioned")
    result = R.refresh_lookup(spark, tracks(spark, folder), table, R.EventSource(partition_col=None))
    return result.rows if result.rows is not None else spark.createDataFrame([], LOOKUP_SCHEMA)


# --- scheduler runs -------------------------------------------------------------------------


def trigger_run_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """One run per distinct scheduler message, at its first delivery."""
    return SCH.trigger_run_schedule(trigger_messages(spark, folder))


def _replay(spark: SparkSession, folder: str) -> tuple[DataFrame, str, str]:
    table, location = scratch_destination(spark, "replay")
    S.bootstrap_destination(spark, table, location)
    start = device_lookup(spark, folder).withColumn("loaded_by", F.lit(None).cast("string"))
    start.write.format("parquet").saveAsTable(table)
    work = work_path(spark, "replay")
    result = SCH.replay_runs(spark, tracks(spark, folder), trigger_messages(spark, folder), table, work)
    return result, table, work


def scheduled_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every scheduled delivery as an incremental run over the stored lookup."""
    return _replay(spark, folder)[0]


def lookup_growth_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per replayed scheduled run: the cutoff day it used and how many agents it loaded."""
    _, table, work = _replay(spark, folder)
    return SCH.replay_run_log(spark, work, table)


# --- streaming ------------------------------------------------------------------------------


def stream_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event table into a missing lookup; the table afterwards."""
    table, location = scratch_destination(spark, "stream")
    S.bootstrap_destination(spark, table, location)
    ST.stream_lookup(spark, ST.event_stream(spark, folder), table, work_path(spark, "stream-ckpt"))
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    return read_table(spark, table)


def stream_enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream events through the lookup enrichment into a Parquet sink; the sink's rows."""
    return ST.stream_enrich_events(
        spark,
        ST.event_stream(spark, folder),
        device_lookup(spark, folder),
        work_path(spark, "enriched"),
        work_path(spark, "enriched-ckpt"),
    )


STREAM_CATEGORY_COUNTS_SQL = f"""
WITH c AS ({Q.CHOSEN_LOOKUP_SQL})
SELECT date_trunc('hour', t.ts) AS window_start,
       date_trunc('hour', t.ts) + INTERVAL 1 HOUR AS window_end,
       coalesce(c.device_category, 'Unknown') AS device_category, count(*) AS events
FROM tracks t LEFT JOIN c ON t.context_user_agent = c.user_agent
WHERE t.ts IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_category_counts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts per device category over the event stream."""
    return ST.stream_category_counts(
        spark,
        ST.event_stream(spark, folder),
        device_lookup(spark, folder),
        work_path(spark, "windows"),
        work_path(spark, "windows-ckpt"),
    )
