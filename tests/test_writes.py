"""Write modes, bootstrap, refresh runs, layout and CSV round trips."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from uascope import jobs
from uascope.plans import refresh as R
from uascope.schema import LOOKUP_COLUMNS, LOOKUP_SCHEMA
from uascope.session import unique_name, work_path
from uascope.sources import sinks as S


def fresh_table(spark, label="t"):
    table = f"{unique_name('test_' + label)}.lookup"
    S.bootstrap_destination(spark, table, work_path(spark, label))
    return table


def lookup_rows(spark, rows):
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


ROW = ("ua-1", "Chrome", "1.0", "Windows", "10", "Unknown", "Unknown", False, False, "Desktop", None)


def test_bootstrap_reports_namespace_and_table(spark):
    table = f"{unique_name('test_boot')}.lookup"
    loc = work_path(spark, "boot")
    first = S.bootstrap_destination(spark, table, loc)
    assert (first.namespace_created, first.table_exists, first.mode) == (True, False, "full")
    second = S.bootstrap_destination(spark, table, loc)
    assert (second.namespace_created, second.table_exists) == (False, False)
    S.write_append(lookup_rows(spark, [ROW]).limit(0), table)
    third = S.bootstrap_destination(spark, table, loc)
    assert third.table_exists and third.mode == "incremental"


def test_write_modes(spark):
    table = fresh_table(spark, "modes")
    S.write_lookup(lookup_rows(spark, [ROW]), table, S.IF_EMPTY)
    with pytest.raises(S.DestinationNotEmpty):
        S.write_lookup(lookup_rows(spark, [ROW]), table, S.IF_EMPTY)
    with pytest.raises(ValueError):
        S.write_lookup(lookup_rows(spark, [ROW]), table, "WRITE_SOMETIMES")
    S.write_lookup(lookup_rows(spark, [("ua-2",) + ROW[1:]]), table, S.APPEND)
    assert spark.table(table).count() == 2
    # Replacing a table with a plan that reads it: the new version is written first.
    S.write_lookup(spark.table(table).where(F.col("user_agent") == "ua-2"), table, S.TRUNCATE)
    assert [r[0] for r in spark.table(table).select("user_agent").collect()] == ["ua-2"]


def test_truncate_failure_leaves_old_rows(spark):
    table = fresh_table(spark, "trunc")
    S.write_append(lookup_rows(spark, [ROW]), table)
    bad = spark.table(table).select(
        *[F.col(c) for c in LOOKUP_COLUMNS if c != "device_os"],
        F.when(F.col("user_agent").isNotNull(), F.raise_error(F.lit("boom"))).alias("device_os"),
    )
    with pytest.raises(Exception):
        S.write_truncate(bad, table)
    assert spark.table(table).count() == 1


def test_full_then_incremental_then_rerun(spark, medium):
    table = fresh_table(spark, "runs")
    events = jobs.tracks(spark, medium)
    first = R.refresh_lookup(spark, events, table)
    assert first.mode == "full" and first.agents == spark.table(table).count()
    keys = spark.table(table).groupBy("user_agent").count()
    assert keys.where(F.col("count") > 1).count() == 0
    again = R.refresh_lookup(spark, events, table)
    assert again.mode == "incremental" and again.agents == 0 and again.rows is None
    assert spark.table(table).count() == first.agents


def test_no_agents_creates_no_table(spark, small):
    table = fresh_table(spark, "empty")
    events = jobs.tracks(spark, small).where(F.lit(False))
    result = R.refresh_lookup(spark, events, table)
    assert result.agents == 0 and not spark.catalog.tableExists(table)


def test_incremental_appends_only_new_agents(spark, medium):
    table = jobs.seeded_destination(spark, medium, "incr_test")
    before = spark.table(table).count()
    result = R.refresh_lookup(spark, jobs.tracks(spark, medium), table)
    assert spark.table(table).count() == before + result.agents
    stored = {r[0] for r in jobs.device_lookup(spark, medium).select("user_agent").collect()}
    new = {r[0] for r in result.rows.select("user_agent").collect()}
    assert not (stored & new)


def test_bounded_layout_files(spark, medium):
    path = work_path(spark, "layout")
    agents = jobs.tracks_agents(spark, medium)
    n = R.write_agent_files(spark, agents, path, batch_size=100)
    files = sorted(glob.glob(os.path.join(path.replace("file:", ""), "*.parquet")))
    spans = []
    total = 0
    for f in files:
        t = pq.read_table(f).to_pandas()
        assert len(t) <= 100
        total += len(t)
        ts = t["last_seen_timestamp"].dropna()
        if len(ts):
            spans.append((ts.min(), ts.max()))
    assert total == n
    spans.sort()
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi <= lo


def test_csv_round_trip_keeps_every_key(spark):
    # Made-up keys with the characters CSV gets wrong: quotes, commas, newlines, padding.
    keys = [' padded, "quoted" ', "line one\nline two", "tab\there", "back\\slash", "ünï 星", "10.10"]
    rows = [(k, "B", "10.10", "OS", "8.1", "Unknown", "Unknown", True, False, "Desktop",
             dt.datetime(2025, 3, 1, 12, 0, 0, 123456)) for k in keys]
    rows.append(("null-time", "B", "1", "OS", "1", "U", "U", False, True, "Bot", None))
    rows.append(("", "", None, '""', "", "U", None, None, True, "Bot", None))
    df = lookup_rows(spark, rows)
    path = work_path(spark, "csv")
    S.write_csv(df.repartition(2), path)
    back = S.read_csv_lookup(spark, path)
    assert rows_of(back) == rows_of(df)


def test_load_csv_by_schema_and_by_inference(spark):
    rows, path, table = lookup_rows(spark, [ROW]), work_path(spark, "csv"), fresh_table(spark, "csv")
    S.write_csv(rows, path)
    S.load_csv(spark, path, table, S.IF_EMPTY)
    assert rows_of(spark.table(table)) == rows_of(rows)
    with pytest.raises(S.DestinationNotEmpty):
        S.load_csv(spark, path, table, S.IF_EMPTY)

    places = spark.createDataFrame([(1, "Köln, Süd", 1.5), (2, None, None)], "place int, name string, share double")
    path, other = work_path(spark, "csv"), fresh_table(spark, "places")
    S.write_csv(places, path)
    S.load_csv(spark, path, other, schema=None)
    assert spark.table(other).schema.simpleString() == "struct<place:bigint,name:string,share:string>"
    assert rows_of(spark.table(other)) == rows_of(places.selectExpr("place", "name", "string(share)"))
    other = fresh_table(spark, "places")
    S.load_csv(spark, path, other, schema=places.schema)
    S.load_csv(spark, path, other, S.TRUNCATE, schema=places.schema)
    assert rows_of(spark.table(other)) == rows_of(places)


def test_enforce_types_casts_text_columns(spark):
    from uascope.functions.clean import enforce_types

    typed = lookup_rows(spark, [ROW])
    as_text = typed.select(*[F.col(c).cast("string") for c in LOOKUP_COLUMNS])
    assert enforce_types(as_text).schema.simpleString() == typed.schema.simpleString()
    assert rows_of(enforce_types(as_text)) == rows_of(typed)


def test_quarantine_tables_hold_every_event_once(spark, small):
    from uascope.plans import reports

    events, path, namespace = jobs.tracks(spark, small), work_path(spark, "lanes"), unique_name("test_lanes")
    S.bootstrap_destination(spark, f"{namespace}.clean_events", work_path(spark, "lane_tables"))
    reports.split_bad_events(events, path)
    reports.register_lanes(spark, path, namespace)
    clean, bad = spark.table(f"{namespace}.clean_events"), spark.table(f"{namespace}.quarantined_events")
    assert rows_of(clean.union(bad).drop("reason")) == rows_of(events)
    assert clean.where("reason IS NOT NULL").isEmpty() and bad.where("reason IS NULL").isEmpty()


def test_command_line_refresh_then_rerun(spark, small):
    from uascope.__main__ import main

    table = f"{unique_name('test_cli')}.lookup"
    events = os.path.join(small, "tracks.parquet")
    first = main(["refresh", "--events", events, "--table", table, "--namespace-location", work_path(spark, "cli")])
    assert first["mode"] == "full" and first["agents"] == spark.table(table).count() > 0
    again = main(["refresh", "--events", events, "--table", table])
    assert again == {"mode": "incremental", "namespace_created": False, "agents": 0, "batches": 0}
