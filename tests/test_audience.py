"""Visits, funnels, the archive and CSV loads on small made-up rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from helpers import duck

from uascope import jobs
from uascope.plans import archive, audience
from uascope.schema import LOOKUP_SCHEMA, TRACKS_SCHEMA
from uascope.session import unique_name, work_path
from uascope.sources import sinks

START = datetime(2025, 3, 1, 23, 40)


def events_of(spark, rows):
    """Events from (visitor, minutes after the start, event name)."""
    empty = dict.fromkeys(TRACKS_SCHEMA.fieldNames())
    filled = [{**empty, "id": str(k), "anonymous_id": v, "ts": START + timedelta(minutes=m), "event": e} for k, (v, m, e) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.values()) for r in filled], TRACKS_SCHEMA)


@pytest.fixture(scope="module")
def no_lookup(spark):
    return spark.createDataFrame([], LOOKUP_SCHEMA)


def test_a_visit_ends_after_more_than_half_an_hour(spark, no_lookup):
    rows = [("a", m, "x") for m in (0, 30, 60, 60, 90.01, 200)] + [("b", 10, "x")]
    found = audience.visitor_sessions(events_of(spark, rows), no_lookup).collect()
    got = sorted((r["anonymous_id"], (r["session_start"] - START).seconds / 60, (r["session_end"] - START).seconds / 60, r["events"]) for r in found)
    assert got == [("a", 0, 60, 4), ("a", 90.0, 90.0, 1), ("a", 200, 200, 1), ("b", 10, 10, 1)]
    assert audience.visitor_sessions(events_of(spark, []), no_lookup).count() == 0


def steps_in_order(seen, steps):
    reached, now = 0, -1
    while reached < steps:
        later = [m for m, step in seen if step == reached + 1 and m >= now]
        if not later:
            break
        reached, now = reached + 1, min(later)
    return reached


def test_steps_count_only_in_order(spark):
    rng = random.Random(4)
    seen = {k: [(rng.choice([0, 0.2, 0.4, 1, 5]), rng.randint(1, 4)) for _ in range(rng.randint(1, 9))] for k in range(200)}
    rows = [(k, START + timedelta(minutes=m), step) for k, found in seen.items() for m, step in found]
    found = audience.steps_reached(spark.createDataFrame(rows, "k int, ts timestamp_ntz, step int"), ["k"], 4).collect()
    assert {r["k"]: r["reached"] for r in found} == {k: steps_in_order(found, 4) for k, found in seen.items()}


def test_an_archive_run_that_stopped_halfway_is_finished(spark, monkeypatch):
    namespace = unique_name("archive_test")
    table, store = f"{namespace}.lookup", f"{namespace}.archive"
    sinks.bootstrap_destination(spark, table, work_path(spark, "archive-test"))
    blank = (None,) * (len(LOOKUP_SCHEMA) - 1)
    sinks.seed_table(spark.createDataFrame([(a, *blank) for a in ("old", "old", "new", "also old")], LOOKUP_SCHEMA), table)
    agents = spark.createDataFrame([("new",)], "user_agent string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(archive, "replace_lookup", stop)
        with pytest.raises(RuntimeError):
            archive.archive_retired_agents(spark, agents, table, store)
    keys = lambda name: sorted(r["user_agent"] for r in spark.table(name).collect())
    assert len(keys(table)) == 4 and len(keys(store)) == 3
    assert archive.archive_retired_agents(spark, agents, table, store) == 3
    assert keys(table) == ["new"] and keys(store) == ["also old", "old", "old"]
    assert archive.archive_retired_agents(spark, agents, table, store) == 0
    assert keys(table) == ["new"] and keys(store) == ["also old", "old", "old"]


def test_csv_types_follow_from_all_rows(spark):
    rows = [("1", "2025-03-01T10:00:00.5", "10.10", "7", " 1", None), ("-22", "2025-03-01 10:00", "3", "2025-03-01", "2", ""), (None, "", "", "9", "3", None)]
    rows.append(("9" * 18, None, 'a "b",\r\n\\ c', "1", "4", None))
    path = work_path(spark, "any-csv")
    sinks.write_csv(spark.createDataFrame(rows, "n string, t string, v string, mixed string, padded string, nothing string").repartition(2), path)
    found = sinks.read_any_csv(spark, path)
    assert [kind for _, kind in found.dtypes] == ["bigint", "timestamp_ntz", "string", "string", "string", "string"]
    got = {r["n"]: r for r in found.collect()}
    assert set(got) == {1, -22, None, 10**18 - 1} and got[10**18 - 1]["v"] == 'a "b",\r\n\\ c' and got[1]["padded"] == " 1"
    assert got[1]["t"] == datetime(2025, 3, 1, 10, 0, 0, 500000) and got[-22]["nothing"] is None


def test_csv_of_a_large_table_comes_in_many_files(spark):
    path = work_path(spark, "long-csv")
    sinks.write_csv(spark.range(0, 1000, 1, 1).selectExpr("id", "'a\\nb' AS v"), path, file_rows=100)
    found = sinks.read_any_csv(spark, path)
    assert len(found.inputFiles()) == 10
    assert sorted(tuple(r) for r in found.collect()) == [(k, "a\nb") for k in range(1000)]


def test_the_event_time_bounds_a_run_without_a_partition_column(spark, odd):
    found = jobs.incremental_refresh_unpartitioned(spark, odd).collect()
    _, want = duck(odd, jobs.NEW_AGENTS_SQL.replace("received_at", "ts"))
    assert sorted(((r["user_agent"], r["last_seen_timestamp"]) for r in found), key=repr) == want


def test_product_names_do_not_multiply_agents_and_visitors(spark, odd):
    """Several distinct counts in one aggregation would copy each row, with its agent text, for every count."""
    plan = jobs.product_name_watch(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Expand" not in plan


def test_product_names_start_a_piece_and_precede_a_digit(spark):
    agents = ["Firefox/1 (X/2;a b/c/3) firefox/9", "/5 é/1 a_b-c.d/0,E/7", "x/y", "x/1/2 \tq/1\r\nz/2", ""]
    found = spark.createDataFrame([(a,) for a in agents], "agent string").select(audience.product_names(F.col("agent"))).collect()
    assert [r[0] for r in found] == [["firefox", "x"], ["a_b-c.d", "e"], [], ["x", "q", "z"], []]
