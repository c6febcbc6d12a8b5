"""Jobs on the people behind the events: one identity across visitor ids, and erasure requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from uascope.operators.components import connected_components
from uascope.operators.skew import join_measured
from uascope.plans.archive import occurring_agents
from uascope.plans.reports import lookup_dimension
from uascope.session import ensure_checkpoint_dir
from uascope.sources.sinks import write_truncate

# --- one identity across visitor ids --------------------------------------------------------


def merge_visitors(rows: DataFrame, lookup: DataFrame, table: str) -> DataFrame:
    """Write to ``table`` which person each visitor id belongs to, and return the table.

    ``rows`` has an anonymous_id, the customer who was signed in (or NULL) and the user_agent of
    every event.  Visitor ids that a customer signed in with belong to one person, and so do
    all that a chain of shared customers connects.  A person goes by the smallest of their
    visitor ids.  visitor_ids, customers and device_categories count what all of a person's rows
    hold; agents that the lookup lacks add no category.  Rows without a visitor id are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    facts = rows.where("anonymous_id IS NOT NULL").select("anonymous_id", "customer", "user_agent").distinct().checkpoint()
    pairs = facts.where("customer IS NOT NULL").select("anonymous_id", "customer").distinct()
    first = pairs.groupBy("customer").agg(F.min("anonymous_id").alias("b")).checkpoint()
    people = connected_components(pairs.join(first, "customer").select(F.col("anonymous_id").alias("a"), "b"))

    seen = join_measured(facts, lookup_dimension(lookup), "user_agent", "__key").select("anonymous_id", "customer", "device_category").distinct()
    seen = seen.join(people, F.col("anonymous_id") == F.col("node"), "left").withColumn("person", F.coalesce("root", "anonymous_id")).checkpoint()
    counts = seen.groupBy("person").agg(
        F.countDistinct("anonymous_id").alias("visitor_ids"),
        F.countDistinct("customer").alias("customers"),
        F.countDistinct("device_category").alias("device_categories"),
    )
    members = seen.select("anonymous_id", "person").distinct().join(counts.checkpoint(), "person")
    write_truncate(members.select("anonymous_id", "person", "visitor_ids", "customers", "device_categories"), table, schema=None)
    return rows.sparkSession.table(table)


# --- erasure requests -----------------------------------------------------------------------


def without_customers(events: DataFrame, requests: DataFrame, visitors: DataFrame) -> DataFrame:
    """Events that are neither a requested customer's nor, unsigned, of one of their visitor ids."""
    signed_in = events.where("user_id IS NOT NULL").join(requests, "user_id", "left_anti")
    others = events.where("user_id IS NULL").join(visitors, "anonymous_id", "left_anti")
    return signed_in.select(*events.columns).union(others.select(*events.columns))


def _store(rows: DataFrame, table: str) -> DataFrame:
    """Write rows to a table unless an earlier run did; the catalog gets it once it is complete."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        namespace, name = table.rsplit(".", 1)
        folder = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
        rows.write.format("parquet").option("path", f"{folder}/{name}-{uuid.uuid4().hex[:12]}").saveAsTable(table)
    return spark.table(table)


def erase_customers(
    spark: SparkSession, requests: DataFrame, tracks: DataFrame, page_views: DataFrame, lookup: DataFrame, namespace: str
) -> dict[str, DataFrame]:
    """Write both event tables and the lookup to ``namespace`` without the customers in ``requests``.

    A customer's rows go, and so do rows without a customer under a visitor id that a requested
    customer used in either table.  Other customers' rows stay, even under such an id.  A rare
    user agent can identify a person, so the lookup loses each agent that only erased rows had.

    The sources are only read, and every table is complete once it exists.  So a run that
    failed midway is finished by running it again on the same sources.  No erased row is
    stored anywhere.  Deleting the sources is left to their owner, after the new tables took
    their place.
    """
    requests = requests.select("user_id").distinct()
    signed_in = tracks.select("anonymous_id", "user_id").union(page_views.select("anonymous_id", "user_id"))
    visitors = signed_in.join(requests, "user_id", "left_semi").select("anonymous_id").distinct().persist()
    try:
        kept = {
            "tracks": _store(without_customers(tracks, requests, visitors), f"{namespace}.tracks"),
            "page_views": _store(without_customers(page_views, requests, visitors), f"{namespace}.page_views"),
        }
    finally:
        visitors.unpersist()
    gone = occurring_agents(tracks, page_views).join(occurring_agents(kept["tracks"], kept["page_views"]), "user_agent", "left_anti")
    clean = lookup.join(gone, "user_agent", "left_anti").select(*lookup.columns)
    return {**kept, "device_lookup": _store(clean, f"{namespace}.device_lookup")}


def row_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Table name and row key of every row of the three tables."""
    keys = {"tracks": "id", "page_views": "message_id", "device_lookup": "user_agent"}
    parts = [tables[t].select(F.lit(t).alias("table_name"), F.col(k).cast(StringType()).alias("row_key")) for t, k in keys.items()]
    return parts[0].union(parts[1]).union(parts[2])
