"""Linked visitor ids, erasure and the stored daily report on small made-up rows."""

import random
from datetime import date, datetime

import pytest

from uascope.operators.components import connected_components
from uascope.plans import daily, people
from uascope.schema import LOOKUP_SCHEMA, TRACKS_SCHEMA
from uascope.session import unique_name, work_path
from uascope.sources import sinks


def fresh_namespace(spark) -> str:
    name = unique_name("people_test")
    sinks.bootstrap_destination(spark, f"{name}.x", work_path(spark, name))
    return name


def tracks_of(spark, rows):
    """Events from dicts with some of the columns."""
    return spark.createDataFrame([tuple({**dict.fromkeys(TRACKS_SCHEMA.fieldNames()), **r}.values()) for r in rows], TRACKS_SCHEMA)


def roots_by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return {n: r for n, r in root.items() if n != r}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    links = [*zip(chain, chain[1:]), *((5000, 5001 + k) for k in range(200)), *((rng.randrange(400), rng.randrange(400)) for _ in range(180)), (7, 7)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == roots_by_search(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_an_erasure_that_stopped_halfway_is_finished(spark, monkeypatch):
    rows = [("1", "v", 2, "rare"), ("2", "v", None, "rarer"), ("3", "v", 3, "common"), ("4", "w", None, "common"), ("5", "w", None, None), ("6", "x", 2, "common")]
    tracks = tracks_of(spark, [{"id": i, "anonymous_id": v, "user_id": u, "context_user_agent": a} for i, v, u, a in rows])
    pages = spark.createDataFrame([("p", "x", None, ("seen once",)), ("q", "y", None, None)], "message_id string, anonymous_id string, user_id long, context struct<user_agent string>")
    blank = (None,) * (len(LOOKUP_SCHEMA) - 1)
    lookup = spark.createDataFrame([(a, *blank) for a in ("rare", "rarer", "common", "seen once", "never seen", "common")], LOOKUP_SCHEMA)
    requests, namespace = spark.createDataFrame([(2,), (2,), (None,)], "user_id long"), fresh_namespace(spark)
    store = people._store

    def stop(df, table):
        if table.endswith("page_views"):
            raise RuntimeError("stopped")
        return store(df, table)

    with monkeypatch.context() as patched:
        patched.setattr(people, "_store", stop)
        with pytest.raises(RuntimeError):
            people.erase_customers(spark, requests, tracks, pages, lookup, namespace)
    for _ in range(2):
        left = people.erase_customers(spark, requests, tracks, pages, lookup, namespace)
        assert left["tracks"].columns == tracks.columns
        assert sorted(tuple(r) for r in people.row_keys(left).collect()) == [
            ("device_lookup", "common"), ("device_lookup", "common"), ("device_lookup", "never seen"), ("page_views", "q"), ("tracks", "3"), ("tracks", "4"), ("tracks", "5"),
        ]


def test_only_days_with_further_rows_are_counted_again(spark, monkeypatch):
    lookup, table = spark.createDataFrame([], LOOKUP_SCHEMA), f"{fresh_namespace(spark)}.report"
    row = lambda i, day, received: {"id": i, "ts": datetime(2025, 3, day), "received_at": datetime(2025, 3, received)}
    old = [row("a", 1, 1), row("b", 1, 2), row("b", 1, 2), row("c", 2, 2)]
    late = [row("b", 1, 5), row("d", 1, 5), row("e", 5, 5), {"id": "f", "received_at": datetime(2025, 3, 5)}]
    report = lambda df: sorted((r["day"].day, r["events"], r["events_before"], r["recounted"]) for r in df.collect())
    assert report(daily.refresh_daily_report(tracks_of(spark, old), lookup, table)) == [(1, 2, 0, True), (2, 1, 0, True)]

    def stop(*_, **__):
        raise RuntimeError("stopped")

    events = tracks_of(spark, old + late)
    with monkeypatch.context() as patched:
        patched.setattr(daily, "write_truncate", stop)
        with pytest.raises(RuntimeError):
            daily.refresh_daily_report(events, lookup, table, date(2025, 3, 5))
    assert spark.table(table).count() == 2
    assert report(daily.refresh_daily_report(events, lookup, table, date(2025, 3, 5))) == [(1, 3, 2, True), (2, 1, 1, False), (5, 1, 0, True)]
    assert report(daily.refresh_daily_report(events, lookup, table, date(2025, 3, 5))) == [(1, 3, 3, True), (2, 1, 1, False), (5, 1, 1, True)]
