"""The lookup builds: full, incremental, backfill, multi-source, merge and reparse.

The plan of a build is always: bind the configured columns, drop blank agents, take one
row per agent with its latest event time (partial aggregation, so a hot agent is combined
map-side), optionally drop known agents, then parse each distinct string once.  Parsing
after the aggregation means a string is parsed once however many events carry it.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uascope.functions.parse import parse_agents, spread_for_parsing
from uascope.operators.agents import (
    bind_columns,
    cutoff_condition,
    distinct_agents,
    read_high_water_day,
    reject_blank_agents,
    unseen_agents_measured,
)
from uascope.operators.lookup import dedupe_lookup
from uascope.operators.skew import store_measured
from uascope.schema import ATTRIBUTES, BATCH_SIZE, LOOKUP_COLUMNS
from uascope.sources.sinks import (
    APPEND,
    TRUNCATE,
    bootstrap_destination,
    bounded_layout,
    check_destination,
    write_lookup,
)


@dataclass(frozen=True)
class EventSource:
    """Where the agent, event time and partition time live in an event table.

    Without a partition column the event time itself bounds incremental runs.
    """

    ua_col: str = "context_user_agent"
    ts_col: str = "ts"
    partition_col: str | None = "received_at"
    partition_is_date: bool = False


TRACKS = EventSource()
PAGE_VIEWS = EventSource("context.user_agent", "event_time", "received_day", True)


def agent_set(events: DataFrame, source: EventSource = TRACKS, day: dt.date | None = None) -> DataFrame:
    """Distinct usable agents with their latest event time, optionally past a cutoff day."""
    bound = bind_columns(events, source.ua_col, source.ts_col, source.partition_col or source.ts_col)
    if day is not None:
        bound = bound.where(
            cutoff_condition(F.col("partition_time"), day, source.partition_is_date)
        )
    return distinct_agents(reject_blank_agents(bound), "user_agent", "event_time")


def lookup_rows(agents: DataFrame, spread: bool = True) -> DataFrame:
    """Parse an agent set into lookup rows in table order.

    With ``spread`` the agents are first spread over all cores; a caller that has laid the
    agents out on purpose (the bounded file layout) passes False to keep that layout.
    """
    if spread:
        agents = spread_for_parsing(agents)
    return parse_agents(agents, "user_agent").select(*LOOKUP_COLUMNS)


def full_refresh(events: DataFrame, source: EventSource = TRACKS) -> DataFrame:
    """Lookup rows for every distinct usable agent of the whole event table."""
    return lookup_rows(agent_set(events, source))


def new_agents(
    events: DataFrame,
    lookup: DataFrame,
    source: EventSource = TRACKS,
    use_cutoff: bool = True,
) -> DataFrame:
    """Agents an incremental run loads: past the high-water day and not yet in the lookup.

    The high-water day is read first (one aggregated row) so the cutoff is a literal that
    the Parquet scan can use to skip row groups and partitions.  With ``use_cutoff=False``
    (backfill and repair runs) every usable agent the lookup lacks is taken.
    """
    day = read_high_water_day(lookup) if use_cutoff else None
    return agents_since(events, lookup, day, source)


def agents_since(
    events: DataFrame, lookup: DataFrame, day: dt.date | None, source: EventSource = TRACKS
) -> DataFrame:
    """Usable agents with events received on or after ``day`` (all, if None) that the lookup
    lacks.  The run's agent set is usually far smaller than the lookup, so it is measured and,
    when small, broadcast against the lookup's keys instead of shuffling them."""
    return unseen_agents_measured(agent_set(events, source, day), lookup)


def incremental_refresh(
    events: DataFrame,
    lookup: DataFrame,
    source: EventSource = TRACKS,
    use_cutoff: bool = True,
) -> DataFrame:
    """Parsed rows for the agents that arrived since the high-water day and are unknown."""
    return lookup_rows(new_agents(events, lookup, source, use_cutoff))


def all_sources_refresh(sources: list[tuple[DataFrame, EventSource]]) -> DataFrame:
    """One lookup over several event tables: an agent seen anywhere gets one row with its
    latest time across all of them.  Each source is pre-aggregated before the union, so the
    final aggregation sees at most one row per agent per source."""
    parts = [agent_set(df, src) for df, src in sources]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return lookup_rows(distinct_agents(union, "user_agent", "last_seen_timestamp"))


def merge_last_seen(events: DataFrame, lookup: DataFrame, source: EventSource = TRACKS) -> DataFrame:
    """Upserted lookup content: known keys move their last-seen time forward (one row per
    key, attributes from the chosen stored row), new keys are parsed and inserted.

    Re-running with the same events gives the same rows, since times only take maxima.
    """
    stored = dedupe_lookup(lookup).withColumnRenamed("last_seen_timestamp", "stored_ts").withColumn("__stored", F.lit(True))
    seen = agent_set(events, source).withColumnRenamed("last_seen_timestamp", "seen_ts")
    both = stored.join(seen, "user_agent", "full_outer")
    known = both.where(F.col("__stored").isNotNull())
    fresh = both.where(F.col("__stored").isNull())
    known_rows = known.select(
        "user_agent",
        *ATTRIBUTES,
        F.greatest("stored_ts", "seen_ts").alias("last_seen_timestamp"),
    )
    fresh_rows = lookup_rows(
        fresh.select("user_agent", F.col("seen_ts").alias("last_seen_timestamp"))
    )
    return known_rows.unionByName(fresh_rows)


def reparse(lookup: DataFrame) -> DataFrame:
    """Recompute every stored row's attributes from its key; keys, times and row count stay."""
    rows = spread_for_parsing(lookup.select("user_agent", "last_seen_timestamp"))
    return parse_agents(rows).select(*LOOKUP_COLUMNS)


@dataclass(frozen=True)
class RunResult:
    """What a scheduled run did."""

    mode: str
    namespace_created: bool
    agents: int
    batches: int
    rows: DataFrame | None


def load_agents(
    spark: SparkSession,
    agents: DataFrame,
    table: str,
    mode: str = APPEND,
    batch_size: int = BATCH_SIZE,
) -> tuple[int, int, DataFrame | None]:
    """Count, lay out, parse and write an agent set in one write.

    The agent set is checkpointed to the shared folder first: its lineage reads the
    destination, which the write changes, and the count must describe exactly the rows
    written.  With no agents nothing is written and no table is created, except that a
    truncating write still empties the table.

    Returns the number of agents and of batches, and these agents' rows as the table holds them.
    """
    staged, n, _ = store_measured(agents)
    batches = math.ceil(n / batch_size)
    check_destination(spark, table, mode)
    if n == 0 and mode != TRUNCATE:
        return 0, 0, None
    rows = lookup_rows(bounded_layout(staged, n, batch_size), spread=False)
    write_lookup(rows, table, mode, batch_size)
    written = spark.table(table).join(staged.select("user_agent"), "user_agent", "left_semi")
    return n, batches, written.select(*LOOKUP_COLUMNS)


def refresh_lookup(
    spark: SparkSession,
    events: DataFrame,
    table: str,
    source: EventSource = TRACKS,
    *,
    namespace_location: str | None = None,
    use_cutoff: bool = True,
    batch_size: int = BATCH_SIZE,
    manifest: str | None = None,
) -> RunResult:
    """The scheduled run: bootstrap the destination, then a full build when the table is
    missing or an incremental one when it exists, appended in a single write.

    With ``manifest`` (a folder in the shared storage) the run first records its cutoff
    day there, so an interrupted run can be finished later by ``resume_refresh`` with the
    same cutoff.
    """
    boot = bootstrap_destination(spark, table, namespace_location)
    if boot.table_exists:
        lookup = spark.table(table)
        day = read_high_water_day(lookup) if use_cutoff else None
        if manifest is not None:
            write_run_manifest(spark, manifest, table, day)
        agents = agents_since(events, lookup, day, source)
    else:
        if manifest is not None:
            write_run_manifest(spark, manifest, table, None)
        agents = agent_set(events, source)
    n, batches, rows = load_agents(spark, agents, table, APPEND, batch_size)
    return RunResult(boot.mode, boot.namespace_created, n, batches, rows)


def write_run_manifest(spark: SparkSession, path: str, table: str, cutoff: dt.date | None) -> None:
    """Record a run's destination and cutoff day as a one-row JSON file in shared storage."""
    spark.createDataFrame([(table, cutoff)], "table string, cutoff_day date").coalesce(1).write.mode(
        "errorifexists"
    ).json(path)


def read_run_manifest(spark: SparkSession, path: str) -> tuple[str, dt.date | None]:
    row = spark.read.schema("table string, cutoff_day date").json(path).first()
    return row["table"], row["cutoff_day"]


def resume_refresh(
    spark: SparkSession,
    events: DataFrame,
    manifest: str,
    source: EventSource = TRACKS,
    batch_size: int = BATCH_SIZE,
) -> RunResult:
    """Finish a run that stopped after some of its rows were committed.

    The run's own cutoff day is read back from its manifest (not recomputed from the
    table, whose newest rows may now be later), and the agents the table already holds are
    skipped, so no agent is lost and none is loaded twice.
    """
    table, day = read_run_manifest(spark, manifest)
    if spark.catalog.tableExists(table):
        agents = agents_since(events, spark.table(table), day, source)
    else:  # a full build that stopped before its first commit
        agents = agent_set(events, source, day)
    n, batches, rows = load_agents(spark, agents, table, APPEND, batch_size)
    return RunResult("resume", False, n, batches, rows)


def write_agent_files(
    spark: SparkSession, agents: DataFrame, path: str, batch_size: int = BATCH_SIZE
) -> int:
    """Store an agent set oldest first in files of at most ``batch_size`` rows."""
    staged, n, _ = store_measured(agents)
    (
        bounded_layout(staged, n, batch_size)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", batch_size)
        .parquet(path)
    )
    return n


def replace_lookup(df: DataFrame, table: str, batch_size: int = BATCH_SIZE) -> None:
    """Replace the table's content with ``df`` in one write (readers never see a gap)."""
    write_lookup(df, table, TRUNCATE, batch_size)
