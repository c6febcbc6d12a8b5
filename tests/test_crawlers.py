"""Crawlers behind ordinary agents, on made-up visitors and against plain counts."""

import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from uascope import jobs
from uascope.plans import crawlers
from uascope.schema import LOOKUP_SCHEMA, TRACKS_SCHEMA


def lookup_of(spark, agents):
    """Lookup rows from pairs of an agent and whether it is a declared crawler."""
    blank = dict.fromkeys(LOOKUP_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple({**blank, "user_agent": a, "is_bot": bot}.values()) for a, bot in agents], LOOKUP_SCHEMA)


def made_up_traffic(spark):
    """400 people, 60 declared crawlers and 30 that use a browser's agent."""
    rng, rows = random.Random(3), []
    kinds = [("person", 400, "browser"), ("crawler", 60, "spider"), ("hidden", 30, "browser")]
    for kind, count, agent in kinds:
        for k in range(count):
            steady = kind != "person"
            for n in range(rng.randrange(60, 90) if steady else rng.randrange(2, 60)):
                at = datetime(2025, 3, 1) + (timedelta(minutes=20 * n) if steady else timedelta(days=rng.randrange(20), hours=rng.choice((8, 9, 19, 20, 21)), minutes=rng.randrange(60)))
                rows.append({
                    "id": f"{kind}{k}-{n}", "anonymous_id": f"{kind}{k}", "context_user_agent": agent, "ts": at, "context_ip": f"10.0.0.{rng.randrange(2)}",
                    "user_id": None if steady or rng.random() < 0.5 else k, "context_page_path": f"/{n if steady else rng.randrange(8)}",
                })
    rows += [{"id": "x"}, {"id": "y", "anonymous_id": "silent"}, rows[0]]  # no visitor, nothing but an id, delivered twice
    blank = dict.fromkeys(TRACKS_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple({**blank, **r}.values()) for r in rows], TRACKS_SCHEMA)


def test_hidden_crawlers_are_found_and_people_are_not(spark):
    events, lookup = made_up_traffic(spark), lookup_of(spark, [("browser", False), ("spider", True)])
    found = crawlers.detect_undeclared_bots(events, lookup).collect()
    assert {r["anonymous_id"] for r in found} == {f"hidden{k}" for k in range(30)}
    assert all(r["recall"] >= 0.9 and r["reported"] < 0.2 for r in found)


def test_without_declared_crawlers_nothing_is_reported(spark):
    events = made_up_traffic(spark)
    for lookup, rows in ((lookup_of(spark, [("browser", False)]), events), (lookup_of(spark, [("spider", True)]), events.limit(0))):
        found = crawlers.detect_undeclared_bots(rows, lookup)
        assert found.count() == 0 and found.columns[-3:] == ["probability", "recall", "reported"]


def test_visitors_are_scored_after_metrics_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("id").alias("n")).collect()
    assert seen.get == {"n": 3}
    traits = {t: (F.col("id") % 7 + F.col("declared").cast("int")).cast("double") for t in crawlers.TRAITS}
    visitors = spark.range(100).withColumns({"anonymous_id": F.col("id").cast("string"), "declared": F.col("id") % 3 == 0})
    scored = crawlers.crawler_probabilities(visitors.withColumns(traits)).collect()
    assert len(scored) == 100 and all(0 <= r["probability"] <= 1 for r in scored)


BEHAVIOUR_SQL = """
WITH best AS (SELECT user_agent, arg_max(is_bot, coalesce(last_seen_timestamp, TIMESTAMP '1900-01-01')) AS is_bot FROM device_lookup GROUP BY 1)
SELECT anonymous_id, count(DISTINCT id), count(DISTINCT context_user_agent), count(DISTINCT context_ip), count(DISTINCT context_page_path),
       count(DISTINCT date_trunc('hour', ts)), count(DISTINCT extract(hour FROM ts)), max(coalesce(is_bot, false))
FROM tracks LEFT JOIN best ON context_user_agent = user_agent WHERE anonymous_id IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_behaviour_matches_plain_counts(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duckdb.connect()
    for t in ("tracks", "device_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = {r[0]: r[1:] for r in con.execute(BEHAVIOUR_SQL).fetchall()}
    found = crawlers.visitor_behaviour(jobs.tracks(spark, folder), jobs.device_lookup(spark, folder)).collect()
    assert len(found) == len(exact)
    for r in found:
        *counts, hours_of_day, declared = exact[r["anonymous_id"]]
        got = [r[c] for c in ("events", "agents", "addresses", "pages", "active_hours")]
        assert all(abs(a - b) <= 1 + 0.2 * b for a, b in zip(got, counts))
        assert (r["hours_of_day"], r["declared"]) == (hours_of_day, declared)
