"""Relational steps of the lookup job: binding, filtering, the agent set and its ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from uascope.functions.text import is_usable
from uascope.operators.skew import lookup_join, measure_dimension
from uascope.schema import BATCH_SIZE
from uascope.session import ensure_checkpoint_dir


def bind_columns(
    df: DataFrame,
    ua_col: str,
    ts_col: str,
    partition_col: str | None = None,
    *,
    ua_name: str = "user_agent",
    ts_name: str = "event_time",
    partition_name: str = "partition_time",
) -> DataFrame:
    """Project the configured agent, time and partition columns under standard names.

    ``ua_col`` may be a nested path such as ``context.user_agent`` (NULL when the struct is
    NULL).  No other column survives, so a source column that happens to be called
    ``user_agent`` cannot collide with the lookup's key in a later join.
    """
    cols = [F.col(ua_col).alias(ua_name), F.col(ts_col).alias(ts_name)]
    if partition_col is not None:
        cols.append(F.col(partition_col).alias(partition_name))
    return df.select(*cols)


def reject_blank_agents(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Keep rows whose agent is not NULL, empty or Unicode whitespace only."""
    return df.where(is_usable(ua_col))


def anti_join_known(
    events: DataFrame, lookup: DataFrame, ua_col: str = "user_agent", **skew
) -> DataFrame:
    """Rows whose agent is not a key of the lookup, by exact case-sensitive equality.

    A left anti join: a key stored several times removes its rows once and never
    duplicates one; rows with a NULL agent stay, since NULL equals nothing.  The known keys
    are broadcast when small enough; otherwise heavy agents are checked against a
    broadcast of just their own keys (see ``lookup_join``).
    """
    keys = lookup.select(F.col("user_agent").alias("__known")).distinct()
    return lookup_join(events, keys, ua_col, "__known", "left_anti", **skew)


def distinct_agents(
    df: DataFrame, ua_col: str = "user_agent", ts_col: str = "event_time"
) -> DataFrame:
    """One row per distinct agent value with its latest event time (NULLs ignored).

    The NULL agent forms its own group.  The aggregation is partial before the shuffle, so
    an agent carrying a large share of all events is combined map-side and never lands in
    one task as raw rows.
    """
    return df.groupBy(F.col(ua_col).alias("user_agent")).agg(
        F.max(ts_col).alias("last_seen_timestamp")
    )


def high_water_day(lookup: DataFrame) -> DataFrame:
    """One row: the calendar day of the newest last-seen time; NULL for an empty table."""
    return lookup.agg(F.to_date(F.max("last_seen_timestamp")).alias("high_water_day"))


def read_high_water_day(lookup: DataFrame) -> dt.date | None:
    """The high-water day as a driver value: one aggregated row, so it is always small.

    Taking it before the event scan turns the cutoff into a literal that reaches the
    Parquet reader as a pushed filter (a scalar subquery would not).
    """
    return high_water_day(lookup).first()["high_water_day"]


def cutoff_condition(partition: Column, day: dt.date | None, partition_is_date: bool = False) -> Column:
    """Partition day on or after ``day``; everything passes when there is no cutoff.

    The bound is written on the column itself (``col >= day 00:00``), not on a function of
    it, so Parquet min/max statistics and directory partition pruning both apply.
    """
    if day is None:
        return F.lit(True)
    # A text literal cast to a zone-less time: no time zone of the driver or session applies.
    bound = F.lit(day) if partition_is_date else F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return partition >= bound


def cutoff_filter(
    df: DataFrame, day: dt.date | None, partition_col: str, partition_is_date: bool = False
) -> DataFrame:
    """Keep rows whose partition day is on or after the high-water day (NULL partitions drop)."""
    return df.where(cutoff_condition(F.col(partition_col), day, partition_is_date))


def unseen_agents(agents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Agents (one row per key) that are not keys of the lookup.

    Written as an outer join against the distinct stored keys plus an IS NULL test, so the
    optimizer keeps the join above the agent aggregation: the join then sees one row per
    agent, already partitioned by agent, instead of raw events with a hot key.
    """
    known = lookup.select(F.col("user_agent").alias("__known")).distinct()
    joined = agents.join(known, agents["user_agent"] == known["__known"], "left_outer")
    return joined.where(F.col("__known").isNull()).drop("__known")


def unseen_agents_measured(
    agents: DataFrame, lookup: DataFrame, max_broadcast_bytes: int | None = None
) -> DataFrame:
    """``unseen_agents`` for an agent set that may be much smaller than the lookup.

    The agent set (new agents of one run) is stored and measured first.  When it can be
    broadcast, the lookup's keys are streamed past it once: the known agents are found by a
    broadcast join, with no shuffle of the lookup, and only those few are removed from the
    agent set.  A large agent set takes the shuffle join of ``unseen_agents``.
    """
    measured = measure_dimension(agents, max_broadcast_bytes)
    if not measured.broadcast:
        return unseen_agents(measured.rows, lookup)
    keys = measured.rows.select(F.col("user_agent").alias("__candidate"))
    known = (
        lookup.select(F.col("user_agent").alias("__known"))
        .join(F.broadcast(keys), F.col("__known") == F.col("__candidate"))
        .select("__known")
        .distinct()
    )
    return measured.rows.join(known, F.col("user_agent") == F.col("__known"), "left_anti")


def refresh_counts(agents: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row: how many agents a run loads and how many ``batch_size`` batches they fill."""
    n = F.count(F.lit(1))
    return agents.agg(
        n.alias("agents"),
        F.ceil(n / F.lit(batch_size)).cast("bigint").alias("batches"),
    )


def order_by_last_seen(agents: DataFrame) -> DataFrame:
    """Number agents 1..n oldest last-seen first (NULL first), ties by code-point order.

    A global ordering needs one sorted sequence; ``row_number`` over a global window would
    move every row into one task, so the numbering is done from a range-partitioned sort:
    each partition is numbered locally and offset by the sizes of the partitions before it.
    """
    order = [F.col("last_seen_timestamp").asc_nulls_first(), F.col("user_agent").asc()]
    ranged = agents.repartitionByRange(
        F.col("last_seen_timestamp").asc_nulls_first(), F.col("user_agent").asc()
    ).sortWithinPartitions(*order)
    with_pid = ranged.withColumn("__pid", F.spark_partition_id())
    local = with_pid.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy("__pid").orderBy(*order)),
    )
    # Partition ids must agree between the numbering and the size count: pin them by a
    # reliable checkpoint in the shared folder (it survives a lost executor).
    ensure_checkpoint_dir(agents.sparkSession)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__pid", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition: a size that cannot grow with the data beyond the partition count.
    numbered = local.join(F.broadcast(offsets), "__pid")
    return numbered.select(
        (F.col("__offset") + F.col("__local")).cast("bigint").alias("position"),
        "user_agent",
        "last_seen_timestamp",
    )
