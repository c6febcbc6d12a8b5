"""Scheduler replay against a brute-force replay written with pandas."""

import os

import pandas as pd
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from uascope import jobs
from uascope.plans import schedule
from uascope.session import work_path
from uascope.sources import sinks as S


def brute_force_replay(folder: str) -> list[tuple]:
    tracks = pd.read_parquet(os.path.join(folder, "tracks.parquet"))
    lookup = pd.read_parquet(os.path.join(folder, "device_lookup.parquet"))
    triggers = pd.read_parquet(os.path.join(folder, "trigger_messages.parquet"))
    runs = (
        triggers.groupby("message_id")["delivered_at"].min().reset_index().sort_values(["delivered_at", "message_id"])
    )
    table = [(u, t, None) for u, t in zip(lookup["user_agent"], lookup["last_seen_timestamp"])]
    usable = tracks[tracks["context_user_agent"].map(lambda v: v is not None and not all(c.isspace() for c in v))]
    usable = usable[usable["received_at"].notna()]
    for message_id, start in zip(runs["message_id"], runs["delivered_at"]):
        times = [t for _, t, _ in table if not pd.isna(t)]
        cutoff = pd.Timestamp(max(pd.Timestamp(t) for t in times)).normalize() if times else None
        keys = {u for u, _, _ in table}
        seen = usable[usable["received_at"] <= start]
        if cutoff is not None:
            seen = seen[seen["received_at"] >= cutoff]
        seen = seen[~seen["context_user_agent"].isin(keys)]
        for agent, group in seen.groupby("context_user_agent"):
            newest = group["ts"].max()
            table.append((agent, None if pd.isna(newest) else newest.to_pydatetime(), message_id))
    return sorted(
        ((u, None if t is None or pd.isna(t) else pd.Timestamp(t).to_pydatetime(), m) for u, t, m in table),
        key=repr,
    )


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_replay_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    table, location = jobs.scratch_destination(spark, "replay_test")
    S.bootstrap_destination(spark, table, location)
    start = jobs.device_lookup(spark, folder).withColumn("loaded_by", F.lit(None).cast("string"))
    start.write.format("parquet").saveAsTable(table)
    result = schedule.replay_runs(
        spark, jobs.tracks(spark, folder), jobs.trigger_messages(spark, folder), table, work_path(spark, "replay")
    )
    got = rows_of(result.select("user_agent", "last_seen_timestamp", "loaded_by"))
    assert got == brute_force_replay(folder)


def test_run_log_counts_every_loaded_agent(spark, small):
    table, location = jobs.scratch_destination(spark, "replay_log")
    S.bootstrap_destination(spark, table, location)
    start = jobs.device_lookup(spark, small).withColumn("loaded_by", F.lit(None).cast("string"))
    start.write.format("parquet").saveAsTable(table)
    work = work_path(spark, "replay-log")
    result = schedule.replay_runs(spark, jobs.tracks(spark, small), jobs.trigger_messages(spark, small), table, work)
    log = schedule.replay_run_log(spark, work, table)
    runs = jobs.trigger_run_schedule(spark, small).count()
    assert log.count() == runs
    assert log.agg(F.sum("agents_loaded")).first()[0] == result.where(F.col("loaded_by").isNotNull()).count()
    days = [r["cutoff_day"] for r in log.orderBy("run_no").collect() if r["cutoff_day"] is not None]
    assert days == sorted(days)
