"""Prepare events for sharing, without anything that singles out a visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.operators.skew import lookup_join
from uascope.plans.audience import labelled
from uascope.plans.reports import CHOSEN_LOOKUP_SQL, UA
from uascope.session import ensure_checkpoint_dir

OTHER = "Other"

SHARE_SAFE_EVENTS_SQL = f"""
WITH l AS (SELECT t.*, coalesce(device_browser, 'Unknown') || ' / ' || coalesce(device_os, 'Unknown') AS system,
                  coalesce(device_category, 'Unknown') AS category
           FROM tracks t LEFT JOIN ({CHOSEN_LOOKUP_SQL}) c ON context_user_agent = c.user_agent),
a AS (SELECT context_user_agent AS ua FROM l WHERE ua IS NOT NULL GROUP BY 1 HAVING count(DISTINCT anonymous_id) >= 20),
b AS (SELECT *, context_user_agent IS NOT NULL AND context_user_agent IN (FROM a) AS by_agent FROM l),
s AS (SELECT system FROM b WHERE NOT by_agent GROUP BY 1 HAVING count(DISTINCT anonymous_id) >= 20),
d AS (SELECT *, NOT by_agent AND system IN (FROM s) AS by_system FROM b),
k AS (SELECT category FROM d WHERE NOT by_agent AND NOT by_system GROUP BY 1 HAVING count(DISTINCT anonymous_id) >= 20)
SELECT id, event, ts,
       CASE WHEN by_agent THEN context_user_agent WHEN by_system THEN system WHEN category IN (FROM k) THEN category ELSE 'Other' END AS device_label,
       CASE WHEN by_agent THEN 1 WHEN by_system THEN 2 WHEN category IN (FROM k) THEN 3 ELSE 4 END AS level
FROM d
"""


def agent_key(agent: Column) -> Column:
    """A join key that is never NULL, and differs between the missing and the empty agent."""
    return F.coalesce(F.concat(F.lit("="), agent), F.lit(""))


def shared_labels(events: DataFrame, lookup: DataFrame, least: int = 20) -> DataFrame:
    """For each distinct agent the most detailed label that ``least`` visitors share, and its level.

    The agent itself is tried first, then browser and system, then the device category.  Each
    step groups only the visitors of agents that are still without a label, so a label never
    counts on visitors who got a more detailed one.
    """
    ensure_checkpoint_dir(events.sparkSession)
    visitors = events.select(F.col(UA).alias("agent"), "anonymous_id").distinct()
    agents = visitors.groupBy("agent").agg(F.count("anonymous_id").alias("visitors")).checkpoint()
    common = F.col("agent").isNotNull() & (F.col("visitors") >= least)
    found = [agents.where(common).select("agent", F.col("agent").alias("device_label"), F.lit(1).alias("level"))]
    rare = labelled(agents.where(~common).select("agent"), lookup, "device_browser", "device_os", "device_category", agent="agent")
    left = rare.select(
        agent_key(F.col("agent")).alias("key"), "agent", F.concat_ws(" / ", "device_browser", "device_os").alias("system"), F.col("device_category").alias("category")
    )
    left = lookup_join(visitors.select(agent_key(F.col("agent")).alias("of"), "anonymous_id"), left, "of", "key", "inner").drop("of", "key").checkpoint()
    for level, name in ((2, "system"), (3, "category")):
        groups = left.groupBy(name).agg((F.countDistinct("anonymous_id") >= least).alias("shared")).checkpoint()
        fitting = groups.where("shared").select(name)
        found.append(left.join(fitting, name).select("agent", F.col(name).alias("device_label"), F.lit(level).alias("level")).distinct())
        left = left.join(fitting, name, "left_anti")
    found.append(left.select("agent", F.lit(OTHER).alias("device_label"), F.lit(4).alias("level")).distinct())
    labels = found[0]
    for part in found[1:]:
        labels = labels.unionByName(part)
    return labels


def share_safe_events(events: DataFrame, lookup: DataFrame, least: int = 20) -> DataFrame:
    """Every event's id, name and time with a device label that at least ``least`` visitors share.

    Agents that no label covers are ``Other``.  Visitors, customers, addresses and rare agents
    are left out.  Repeated rows stay.
    """
    labels = shared_labels(events, lookup, least).select(agent_key(F.col("agent")).alias("key"), "device_label", "level")
    rows = events.select("id", "event", "ts", agent_key(F.col(UA)).alias("of"))
    return lookup_join(rows, labels, "of", "key", "inner").select("id", "event", "ts", "device_label", "level")
