"""Parsing laws, stream inputs, empty runs and plan sizes."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from uascope import jobs
from uascope.functions import parse as P
from uascope.plans import refresh as R
from uascope.plans import reports as Q
from uascope.session import work_path
from uascope.sources import sinks as S
from uascope.streaming import jobs as ST

# Made-up agents in the forms that real clients send.
AGENTS = {
    "Bot/1.0": dict(is_bot=True),
    "Spider/1.0": dict(is_bot=True),
    "Mozilla/5.0 (compatible; crawler)": dict(is_bot=True),
    "星bot/1.0": dict(is_bot=True),
    "a" * 80 + "bot/2.0": dict(is_bot=True, device_browser_version="2.0"),
    "Mozilla/5.0 (Linux; Android 9; CUBOT) (compatible; ExampleBot/2.1)": dict(is_bot=True),
    "Mozilla/5.0 (Linux; Android 9; CUBOT) Chrome/80.0 Mobile": dict(is_bot=False, device_model="CUBOT"),
    "Googlebot/2.1 (+http://example.com)": dict(device_browser="Googlebot", device_browser_version="2.1"),
    "YandexBot/3.0 +http://example.com": dict(device_browser_version="3.0"),
    "Mozilla/5.0 (iPad; CPU iPhone OS 12_2 like Mac OS X) Mobile/1": dict(device_model="iPad", device_category="Tablet"),
    "Mozilla/5.0 (Linux; Android 10; moto g(7) power) Chrome/90.0 Mobile": dict(device_model="moto g(7) power", device_brand="Motorola"),
    "Mozilla/5.0 (Windows Phone 8.1; like iPhone OS 7_0) Mobile": dict(device_os="Windows Phone", device_brand="Unknown"),
}


def test_agents_by_hand(spark):
    rows = spark.createDataFrame([(a,) for a in AGENTS], "user_agent string")
    for row in P.parse_agents(rows).collect():
        assert {k: row[k] for k in AGENTS[row["user_agent"]]} == AGENTS[row["user_agent"]], row["user_agent"]


def test_parsing_spreads_with_the_session_size(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        assert P.spread_for_parsing(spark.range(5)).rdd.getNumPartitions() == 37
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def part_files(spark, small):
    """The event table as a folder of three part files, with one clock far ahead in the first."""
    folder = work_path(spark, "parts")
    events = spark.read.parquet(f"{small}/tracks.parquet")
    ahead = events.limit(1).withColumn("ts", F.expr("TIMESTAMP_NTZ'2031-01-01 00:00:00'")).withColumn("received_at", F.expr("TIMESTAMP_NTZ'2025-03-02 00:00:00'"))
    ahead.coalesce(1).write.parquet(f"{folder}/tracks.parquet")
    events.repartitionByRange(2, F.coalesce("ts", "received_at")).write.mode("append").parquet(f"{folder}/tracks.parquet")
    return folder


def test_streams_read_a_table_of_part_files(spark, small, part_files):
    lookup = spark.read.parquet(f"{small}/device_lookup.parquet")
    found = ST.stream_enrich_events(spark, ST.event_stream(spark, part_files), lookup, work_path(spark, "e"), work_path(spark, "ec"))
    assert found.count() == spark.read.parquet(f"{part_files}/tracks.parquet").count()
    with pytest.raises(AnalysisException):
        ST.event_stream(spark, os.path.join(small, "nothing"))


def test_a_clock_ahead_does_not_hide_other_events(spark, small, part_files):
    lookup = spark.read.parquet(f"{small}/device_lookup.parquet")
    stream = ST.event_stream(spark, part_files, max_files=1)
    found = ST.stream_category_counts(spark, stream, lookup, work_path(spark, "w"), work_path(spark, "wc"), watermark="60 days")
    old = F.col("ts") < F.expr("TIMESTAMP_NTZ'1971-01-01 00:00:00'")
    want = spark.read.parquet(f"{part_files}/tracks.parquet").where(F.col("ts").isNotNull())
    missing = want.count() - found.agg(F.sum("events")).first()[0]
    assert 0 <= missing <= want.where(old).count()


def test_runs_without_agents(spark, small):
    none = jobs.tracks(spark, small).where("id IS NULL")
    table, location = jobs.scratch_destination(spark, "none")
    R.refresh_lookup(spark, none, table, namespace_location=location)
    assert jobs.read_table(spark, table).count() == 0
    with pytest.raises(ValueError):
        R.load_agents(spark, R.agent_set(none), table, "sideways")
    full = jobs.seeded_destination(spark, small, "full")
    with pytest.raises(S.DestinationNotEmpty):
        R.load_agents(spark, R.agent_set(none), full, S.IF_EMPTY)


def test_resume_before_the_first_commit(spark, small):
    table, location = jobs.scratch_destination(spark, "resume")
    S.bootstrap_destination(spark, table, location)
    manifest = work_path(spark, "manifest")
    R.write_run_manifest(spark, manifest, table, None)
    events = jobs.tracks(spark, small)
    assert R.resume_refresh(spark, events, manifest).agents == R.agent_set(events).count() == spark.table(table).count()


def test_event_time_bounds_runs_without_a_partition_column(spark, small):
    events, lookup = jobs.tracks(spark, small), spark.read.parquet(f"{small}/device_lookup.parquet")
    source = R.EventSource(partition_col=None)
    day = lookup.agg(F.to_date(F.max("last_seen_timestamp"))).first()[0]
    recent = R.agent_set(events.where(F.to_date("ts") >= F.lit(day)), source).join(lookup, "user_agent", "left_anti")
    assert R.new_agents(events, lookup, source).count() == recent.count() > 0


def test_every_heavy_agent_is_reported(spark):
    events = spark.range(30_000).select(F.concat(F.lit("agent "), F.col("id") % 300).alias("context_user_agent"))
    assert Q.approx_top_agents(events, report_share=0.002).count() == 300


def test_reports_read_four_columns(spark, small):
    plan = Q.counted_events(jobs.tracks(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "context_ip" not in plan and "anonymous_id" not in plan
