"""Operational guarantees: failing probes, declared schemas, lanes and stream restarts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uascope import jobs
from uascope.plans import refresh as R
from uascope.plans import reports
from uascope.schema import TRACKS_SCHEMA
from uascope.session import unique_name, work_path
from uascope.sources import sinks as S
from uascope.sources import tables
from uascope.streaming import jobs as ST


def test_failed_probe_raises_instead_of_full_build(spark, small):
    with pytest.raises(Exception):
        R.refresh_lookup(spark, jobs.tracks(spark, small), "not a valid name.lookup")


def test_scan_fails_on_a_missing_column(spark, small):
    wider = T.StructType(TRACKS_SCHEMA.fields + [T.StructField("not_stored", T.StringType())])
    with pytest.raises(ValueError, match="not_stored"):
        tables.read_parquet(spark, f"{small}/tracks.parquet", wider)


def test_quarantine_lanes_hold_every_row_once(spark, odd):
    events = jobs.tracks(spark, odd)
    path = work_path(spark, "lanes")
    reports.split_bad_events(events, path)
    clean, bad = reports.read_lane(spark, path, "clean"), reports.read_lane(spark, path, "quarantine")
    assert clean.count() + bad.count() == events.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    # A lane that received no rows reads as empty.
    empty = work_path(spark, "lanes-clean-only")
    reports.split_bad_events(events.where(F.lit(False)), empty)
    assert reports.read_lane(spark, empty, "quarantine").count() == 0


def test_windowed_counts_survive_restart(spark, small):
    sink, ckpt = work_path(spark, "win"), work_path(spark, "win-ckpt")
    lookup = jobs.device_lookup(spark, small)
    first = ST.stream_category_counts(spark, ST.event_stream(spark, small), lookup, sink, ckpt)
    rows = sorted(first.collect())
    again = ST.stream_category_counts(spark, ST.event_stream(spark, small), lookup, sink, ckpt)
    assert sorted(again.collect()) == rows
    keys = again.groupBy("window_start", "device_category").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_resume_uses_the_recorded_cutoff(spark, small):
    table = jobs.seeded_destination(spark, small, "manifest")
    manifest = work_path(spark, "manifest")
    first = R.refresh_lookup(spark, jobs.tracks(spark, small), table, manifest=manifest)
    recorded_table, day = R.read_run_manifest(spark, manifest)
    assert recorded_table == table and day == jobs.A.read_high_water_day(jobs.device_lookup(spark, small))
    again = R.resume_refresh(spark, jobs.tracks(spark, small), manifest)
    assert first.agents > 0 and again.agents == 0


def test_write_if_empty_refuses_a_filled_table(spark, small):
    table = jobs.seeded_destination(spark, small, "guarded")
    before = spark.table(table).count()
    with pytest.raises(S.DestinationNotEmpty):
        R.load_agents(spark, R.agent_set(jobs.tracks(spark, small)), table, S.IF_EMPTY)
    assert spark.table(table).count() == before


def test_streams_over_an_empty_folder(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/tracks.parquet")
    lookup = spark.createDataFrame([], jobs.S.LOOKUP_SCHEMA)
    enriched = ST.stream_enrich_events(
        spark, ST.event_stream(spark, folder), lookup, work_path(spark, "e"), work_path(spark, "e-ckpt")
    )
    assert enriched.count() == 0
    counts = ST.stream_category_counts(
        spark, ST.event_stream(spark, folder), lookup, work_path(spark, "w"), work_path(spark, "w-ckpt")
    )
    assert counts.count() == 0


def test_append_mode_emits_only_final_windows(spark, small):
    lookup = jobs.device_lookup(spark, small)
    every = ST.stream_category_counts(
        spark, ST.event_stream(spark, small), lookup, work_path(spark, "u"), work_path(spark, "u-ckpt")
    )
    final = ST.stream_category_counts(
        spark,
        ST.event_stream(spark, small),
        lookup,
        work_path(spark, "a"),
        work_path(spark, "a-ckpt"),
        output_mode="append",
    )
    everything = {(r["window_start"], r["device_category"]): r["events"] for r in every.collect()}
    emitted = {(r["window_start"], r["device_category"]): r["events"] for r in final.collect()}
    # Windows the watermark has passed come out once, with their complete count; the
    # newest windows stay in the state store.
    assert emitted and len(emitted) < len(everything)
    for key, n in emitted.items():
        assert everything[key] == n


def test_estimated_bytes_counts_strings_and_values(spark):
    from uascope.operators.skew import broadcast_limit, estimated_bytes, measure_dimension, store_measured

    df = spark.createDataFrame([("abc", 1), ("", 2), (None, 3)], "s string, n long")
    # Three rows: 32 overhead + 8 for the long each, plus 3 string bytes.
    assert estimated_bytes(df) == 3 * (32 + 8) + 3
    assert measure_dimension(df, max_broadcast_bytes=10**6).broadcast
    assert not measure_dimension(df, max_broadcast_bytes=10).broadcast
    wide = spark.range(1000).repartition(7)
    assert store_measured(wide)[1:] == (1000, 40_000) and store_measured(wide.where("id < 0"))[1:] == (0, 0)
    assert store_measured(spark.createDataFrame([], df.schema))[1:] == (0, 0)
    assert 0 < broadcast_limit(spark) <= 512 * 1024 * 1024


def test_command_line_resume_and_stream(spark, small):
    from uascope.__main__ import main

    table = jobs.seeded_destination(spark, small, "cli_resume")
    manifest = work_path(spark, "cli-manifest")
    events = f"{small}/tracks.parquet"
    first = main(["refresh", "--events", events, "--table", table, "--manifest", manifest])
    assert first["mode"] == "incremental"
    again = main(["resume", "--events", events, "--manifest", manifest])
    assert again["agents"] == 0
    streamed = f"{unique_name('test_cli_stream')}.lookup"
    S.bootstrap_destination(spark, streamed, work_path(spark, "cli-stream"))
    out = main(["stream", "--events-dir", small, "--glob", "tracks.parquet", "--table", streamed])
    assert out["mode"] == "stream" and spark.table(streamed).count() == jobs.tracks_agents(spark, small).count()


def test_command_line_runs_a_job(spark, small):
    from uascope.__main__ import job_names, main

    assert {"full_refresh", "device_category_daily_share", "stream_lookup"} <= set(job_names())
    out = work_path(spark, "cli-run")
    main(["run", "validate_lookup", "--folder", small, "--out", out])
    assert spark.read.parquet(out).count() == jobs.validate_lookup(spark, small).count()
