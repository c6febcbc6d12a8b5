"""Streaming restarts, approximate sketches, the category model and plan shapes."""

import os
import shutil
import tempfile

from helpers import rows_of
from pyspark.sql import functions as F

from uascope import jobs
from uascope.plans import learn, reports
from uascope.streaming import jobs as ST
from uascope.session import unique_name, work_path
from uascope.sources import sinks as S


def test_stream_lookup_restart_and_replay(spark, medium):
    table = f"{unique_name('test_stream')}.lookup"
    S.bootstrap_destination(spark, table, work_path(spark, "stream"))
    ckpt = work_path(spark, "stream-ckpt")
    ST.stream_lookup(spark, ST.event_stream(spark, medium), table, ckpt)
    first = spark.table(table).count()
    # Restart from the checkpoint: nothing is read twice.
    ST.stream_lookup(spark, ST.event_stream(spark, medium), table, ckpt)
    assert spark.table(table).count() == first
    # A replayed micro-batch (a fresh checkpoint over the same files) adds no key.
    ST.stream_lookup(spark, ST.event_stream(spark, medium), table, work_path(spark, "stream-ckpt2"))
    counts = spark.table(table).groupBy("user_agent").count()
    assert counts.where(F.col("count") > 1).count() == 0
    expected = jobs.tracks_agents(spark, medium)
    assert spark.table(table).count() == expected.count()
    got = {r["user_agent"]: r["last_seen_timestamp"] for r in spark.table(table).collect()}
    assert got == {r["user_agent"]: r["last_seen_timestamp"] for r in expected.collect()}


def test_stream_enrich_survives_restart(spark, small):
    sink, ckpt = work_path(spark, "sink"), work_path(spark, "ckpt")
    lookup = jobs.device_lookup(spark, small)
    first = ST.stream_enrich_events(spark, ST.event_stream(spark, small), lookup, sink, ckpt).count()
    again = ST.stream_enrich_events(spark, ST.event_stream(spark, small), lookup, sink, ckpt).count()
    assert first == again == jobs.tracks(spark, small).count()


def test_stream_files_arrive_in_several_batches(spark, small):
    # Copy the event file twice into a fresh folder, one file per micro-batch.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(2):
        shutil.copy(os.path.join(small, "tracks.parquet"), os.path.join(folder, f"part{i}.parquet"))
    table = f"{unique_name('test_stream_many')}.lookup"
    S.bootstrap_destination(spark, table, work_path(spark, "many"))
    stream = ST.event_stream(spark, folder, file_glob="*.parquet", max_files=1)
    ST.stream_lookup(spark, stream, table, work_path(spark, "many-ckpt"))
    assert spark.table(table).count() == jobs.tracks_agents(spark, small).count()


def test_approx_distinct_within_five_percent(spark, medium):
    est = {r["day"]: r["approx_agents"] for r in jobs.approx_distinct_agents_daily(spark, medium).collect()}
    usable = jobs.reject_blank_agents(spark, medium).where(F.col("ts").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in usable.groupBy(F.to_date("ts").alias("day"))
        .agg(F.countDistinct("context_user_agent").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_top_agents_bounds(spark, medium):
    got = {r["user_agent"]: r["approx_rows"] for r in jobs.approx_top_agents(spark, medium).collect()}
    usable = jobs.reject_blank_agents(spark, medium)
    n = usable.count()
    exact = {r[0]: r[1] for r in usable.groupBy("context_user_agent").count().collect()}
    for agent, c in exact.items():
        if c >= 0.01 * n:
            assert agent in got
        if c < 0.005 * n:
            assert agent not in got
    for agent, est in got.items():
        assert abs(est - exact[agent]) <= 0.1 * exact[agent]


def test_category_model_held_out_accuracy(spark, medium):
    labelled = learn.labelled_agents(jobs.tracks_agents(spark, medium)).where(
        F.col("device_category") != "Unknown"
    )
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = learn.train_category_model(train)
    scored = learn.predict_categories(model, test.select("user_agent")).join(test, "user_agent")
    total = scored.count()
    right = scored.where(F.col("predicted_category") == F.col("device_category")).count()
    assert total > 50 and right / total >= 0.9


def test_split_hot_join_equals_plain_join(spark, small):
    events = jobs.tracks(spark, small)
    lookup = jobs.device_lookup(spark, small)
    split = reports.enrich_events(events, lookup, max_broadcast_bytes=0, min_hot_rows=5, max_hot_keys=10)
    plain = reports.enrich_events(events, lookup, max_broadcast_bytes=0, min_hot_rows=10**12)
    broadcast = reports.enrich_events(events, lookup)
    assert rows_of(split) == rows_of(plain) == rows_of(broadcast)
    assert split.count() == events.count()


def test_split_anti_join_equals_plain_anti_join(spark, odd):
    events = jobs.tracks(spark, odd)
    lookup = jobs.device_lookup(spark, odd)
    ua = "context_user_agent"
    split = jobs.A.anti_join_known(events, lookup, ua, max_broadcast_bytes=0, min_hot_rows=3, max_hot_keys=50)
    plain = jobs.A.anti_join_known(events, lookup, ua, max_broadcast_bytes=0, min_hot_rows=10**12)
    broadcast = jobs.A.anti_join_known(events, lookup, ua)
    assert rows_of(split) == rows_of(plain) == rows_of(broadcast)


def test_parse_event_agents_blank_rows_get_nulls(spark, odd):
    df = jobs.parse_event_agents(spark, odd)
    assert df.count() == jobs.tracks(spark, odd).count()
    blanks = df.where(jobs.Q.is_usable("context_user_agent") == F.lit(False))
    assert blanks.where(F.col("device_category").isNotNull()).count() == 0
    usable = df.where(jobs.Q.is_usable("context_user_agent"))
    assert usable.where(F.col("device_category").isNull()).count() == 0


def test_cutoff_reaches_parquet_scan(spark, medium):
    day = jobs.A.read_high_water_day(jobs.device_lookup(spark, medium))
    plan = jobs.R.agent_set(jobs.tracks(spark, medium), day=day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan
    assert "ReadSchema: struct<context_user_agent:string,ts:timestamp_ntz,received_at:timestamp_ntz>" in plan


def test_unseen_agents_joins_after_the_aggregation(spark, medium):
    from uascope.operators.agents import unseen_agents

    agents = jobs.R.agent_set(jobs.tracks(spark, medium))
    plan = unseen_agents(agents, jobs.device_lookup(spark, medium))._jdf.queryExecution().optimizedPlan().toString()
    # The outer join sits above the agent aggregation, never on raw events.
    assert plan.index("Join LeftOuter") < plan.index("Aggregate [user_agent")


def test_small_agent_sets_probe_the_lookup_by_broadcast(spark, medium):
    from uascope.operators.agents import unseen_agents

    agents = jobs.R.new_agents(jobs.tracks(spark, medium), jobs.device_lookup(spark, medium))
    agents.collect()
    plan = agents._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    expected = unseen_agents(
        jobs.R.agent_set(jobs.tracks(spark, medium), day=jobs.A.read_high_water_day(jobs.device_lookup(spark, medium))),
        jobs.device_lookup(spark, medium),
    )
    assert rows_of(agents) == rows_of(expected)
