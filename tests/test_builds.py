"""Lookup builds: keys and last-seen times against reference SQL, attributes against the
parsing laws, and reruns that must change nothing."""

import pytest
from helpers import duck, rows_of
from pyspark.sql import functions as F

from uascope import jobs
from uascope.functions.text import sql_is_blank
from uascope.plans import refresh as R
from uascope.schema import ATTRIBUTES, CATEGORIES, LOOKUP_COLUMNS

UA_BLANK = sql_is_blank("context_user_agent")
PV_BLANK = sql_is_blank("context.user_agent")

UNKNOWN_TO_LOOKUP = "NOT EXISTS (SELECT 1 FROM device_lookup d WHERE d.user_agent = {col})"

KEY_SQL = {
    "full_refresh": jobs.USABLE_AGENTS_SQL,
    "write_if_empty": jobs.USABLE_AGENTS_SQL,
    "write_truncate": jobs.USABLE_AGENTS_SQL,
    "incremental_refresh": jobs.NEW_AGENTS_SQL,
    "backfill_refresh": f"""
        SELECT context_user_agent AS user_agent, max(ts) AS last_seen_timestamp FROM tracks t
        WHERE NOT {UA_BLANK} AND {UNKNOWN_TO_LOOKUP.format(col='t.context_user_agent')}
        GROUP BY 1""",
    "refresh_lookup_page_views": f"""
        SELECT context.user_agent AS user_agent, max(event_time) AS last_seen_timestamp
        FROM page_views WHERE NOT {PV_BLANK} GROUP BY 1""",
    "refresh_lookup_all_sources": f"""
        SELECT user_agent, max(t) AS last_seen_timestamp FROM (
          SELECT context_user_agent AS user_agent, ts AS t FROM tracks WHERE NOT {UA_BLANK}
          UNION ALL
          SELECT context.user_agent, event_time FROM page_views WHERE NOT {PV_BLANK})
        GROUP BY 1""",
    "refresh_lookup": f"""
        SELECT user_agent, last_seen_timestamp FROM device_lookup
        UNION ALL ({jobs.NEW_AGENTS_SQL})""",
    "write_append": f"""
        SELECT user_agent, last_seen_timestamp FROM device_lookup
        UNION ALL
        SELECT context.user_agent, max(event_time) FROM page_views p
        WHERE NOT {PV_BLANK} AND {UNKNOWN_TO_LOOKUP.format(col='p.context.user_agent')}
        GROUP BY 1""",
    "dedupe_lookup": "SELECT user_agent, max(last_seen_timestamp) FROM device_lookup GROUP BY 1",
    "reparse_lookup": "SELECT user_agent, last_seen_timestamp FROM device_lookup",
    "refresh_last_seen_merge": f"""
        SELECT user_agent, max(t) FROM (
          SELECT user_agent, last_seen_timestamp AS t FROM device_lookup
          UNION ALL
          SELECT context_user_agent, ts FROM tracks WHERE NOT {UA_BLANK})
        GROUP BY 1""",
    "stream_lookup": jobs.USABLE_AGENTS_SQL,
}


def assert_parse_laws(df):
    for r in df.collect():
        for c in ATTRIBUTES:
            v = r[c]
            assert v is not None
            if isinstance(v, str):
                assert v.strip() != ""
        assert r["device_category"] in CATEGORIES


@pytest.mark.parametrize("name", sorted(KEY_SQL))
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_build_keys_and_times(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert tuple(df.columns) == LOOKUP_COLUMNS
    _, expected = duck(folder, KEY_SQL[name])
    assert rows_of(df.select("user_agent", "last_seen_timestamp")) == expected
    if name not in ("reparse_lookup",):
        fresh = df if name not in ("refresh_lookup", "write_append") else df.join(
            jobs.device_lookup(spark, folder).select("user_agent"), "user_agent", "left_anti"
        )
        assert_parse_laws(fresh)
    else:
        assert_parse_laws(df)


def test_equal_strings_get_equal_attributes(spark, small):
    df = jobs.refresh_lookup_all_sources(spark, small)
    again = jobs.full_build_rows(spark, small)
    both = df.alias("a").join(again.alias("b"), "user_agent")
    for c in ATTRIBUTES:
        assert both.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0


def test_merge_rerun_changes_nothing(spark, small):
    table = jobs.seeded_destination(spark, small, "merge_twice")
    events = jobs.tracks(spark, small)
    R.replace_lookup(R.merge_last_seen(events, spark.table(table)), table)
    once = sorted(spark.table(table).collect())
    R.replace_lookup(R.merge_last_seen(events, spark.table(table)), table)
    assert sorted(spark.table(table).collect()) == once


def test_dedupe_keeps_attributes_of_one_stored_row(spark, odd):
    stored = {}
    for r in jobs.device_lookup(spark, odd).collect():
        stored.setdefault(r["user_agent"], set()).add(tuple(r[c] for c in ATTRIBUTES))
    for r in jobs.dedupe_lookup(spark, odd).collect():
        assert tuple(r[c] for c in ATTRIBUTES) in stored[r["user_agent"]]


def test_bootstrap_of_a_missing_namespace(spark, small):
    row = jobs.bootstrap_destination(spark, small).collect()[0]
    assert (row["namespace_created"], row["table_exists"], row["mode"]) == (True, False, "full")


def test_reparse_diff_lists_only_changes(spark, small):
    diff = jobs.reparse_diff(spark, small)
    assert diff.where(F.col("stored_value").eqNullSafe(F.col("parsed_value"))).count() == 0
    fresh = {r["user_agent"]: r for r in jobs.reparse_lookup(spark, small).collect()}
    for r in diff.limit(50).collect():
        assert str(fresh[r["user_agent"]][r["column_name"]]).lower() == str(r["parsed_value"]).lower()
