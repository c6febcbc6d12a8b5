"""Joins of a large fact table to a dimension keyed by user agent, safe against hot keys.

``lookup_join`` measures the dimension and broadcasts it when it is small enough, so the
facts are never shuffled; larger dimensions go through ``split_hot_join``.

Real traffic is dominated by a few agents; one string can carry a third of all events.  A
plain shuffle join sends every row of such a key to one task.  ``split_hot_join`` finds the
heavy keys first (a frequent-items sketch over the key column), joins their rows to a
broadcast of just those dimension rows, and shuffle-joins the rest.  The broadcast side is
bounded by ``max_hot_keys`` rows, whatever the size of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from uascope.session import ensure_checkpoint_dir

# A key is hot once it holds more rows than one task should sort and join on its own.
DEFAULT_MIN_HOT_ROWS = 2_000_000
DEFAULT_MAX_HOT_KEYS = 1_000


def hot_keys(
    facts: DataFrame,
    key: str,
    min_rows: int = DEFAULT_MIN_HOT_ROWS,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> list:
    """Keys with about ``min_rows`` rows or more, heaviest first, at most ``max_keys``.

    One pass with a frequent-items sketch per partition (merged into one small sketch), so
    finding the heavy keys never shuffles the key set.  The choice only steers how rows are
    joined, never what the join returns, so an estimated count is enough.
    """
    top = frequent_items(facts.where(F.col(key).isNotNull()), key, max_keys, max_keys * 10).first()["items"] or []
    return [item["item"] for item in top if item["count"] >= min_rows]


# Sketches that one task merges in the last step of ``frequent_items``.
SKETCH_GROUPS = 64


def frequent_items(df: DataFrame, key: str, most: int, tracked: int) -> DataFrame:
    """One row with the ``most`` most frequent values of ``key`` (``items``: item, count) and
    the number of rows (``total``), from sketches of ``tracked`` values.

    The sketches of all input partitions are merged in groups first, so no task receives
    one for every partition.
    """
    grouped = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("__group")).agg(
        F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("__sketch"), F.count(F.lit(1)).alias("__rows")
    )
    merged = grouped.agg(F.expr(f"approx_top_k_combine(__sketch, {tracked})").alias("__all"), F.sum("__rows").alias("total"))
    return merged.select(F.expr(f"CASE WHEN total > 0 THEN approx_top_k_estimate(__all, {most}) END").alias("items"), "total")


def split_hot_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    *,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (one row per ``dim_key``) with hot keys split off.

    ``how`` is a join type driven by the fact rows ('left', 'inner', 'left_anti',
    'left_semi'); each fact row is decided by its own key alone, so splitting the rows by
    key cannot change the result.

    Rows of hot keys join a broadcast of at most ``max_hot_keys`` dimension rows, so they
    are never shuffled; all other rows use an ordinary shuffle join, where adaptive
    execution may still pick a broadcast when the measured dimension is small.
    """
    cond = F.col(fact_key) == F.col(dim_key)
    hot = hot_keys(facts, fact_key, min_hot_rows, max_hot_keys)
    if not hot:
        return facts.join(dim, cond, how)
    fact_hot = F.col(fact_key).isin(hot)
    dim_hot = F.col(dim_key).isin(hot)
    hot_part = facts.where(fact_hot).join(F.broadcast(dim.where(dim_hot)), cond, how)
    cold_part = facts.where(F.col(fact_key).isNull() | ~fact_hot).join(
        dim.where(~dim_hot), cond, how
    )
    return hot_part.unionByName(cold_part)


# Most that a lookup join sends to every executor, in estimated bytes, however much memory there is.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
SIZE_UNITS = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The largest dimension, in estimated bytes, that a lookup join may broadcast: a tenth of
    the driver's or an executor's memory, whichever is less, and at most ``MAX_BROADCAST_BYTES``.

    The driver builds the table and every executor holds it, both next to other work.
    """

    def memory(role: str) -> int:
        size = spark.sparkContext.getConf().get(f"spark.{role}.memory", "1g").lower().removesuffix("b")
        return int(size[:-1]) * SIZE_UNITS[size[-1]] if size[-1] in SIZE_UNITS else int(size) * SIZE_UNITS["m"]

    return min(MAX_BROADCAST_BYTES, memory("driver") // 10, memory("executor") // 10)


def _size(df: DataFrame) -> Column:
    width = F.lit(32)
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            width = width + F.lit(8)
    return F.sum(width.cast("long"))


def estimated_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of ``df``: string bytes plus eight bytes per other value and
    a fixed overhead per row, from one aggregation over ``df``."""
    return int(df.agg(_size(df).alias("b")).first()["b"] or 0)


@dataclass(frozen=True)
class MeasuredDimension:
    """A dimension stored in the shared folder, with its rows and whether it may be broadcast."""

    rows: DataFrame
    broadcast: bool
    count: int


def store_measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Store ``df`` in the shared checkpoint folder; the stored rows, their number and their
    estimated bytes, both observed while the rows are written."""
    ensure_checkpoint_dir(df.sparkSession)
    seen = Observation()
    stored = df.observe(seen, F.count(F.lit(1)).alias("n"), _size(df).alias("b")).checkpoint(eager=True)
    found = seen.get  # nothing is observed where the optimizer knows that there are no rows
    return stored, int(found.get("n") or 0), int(found.get("b") or 0)


def measure_dimension(dim: DataFrame, max_broadcast_bytes: int | None = None) -> MeasuredDimension:
    """Store ``dim`` once in the shared checkpoint folder and decide, from its estimated
    size, whether joins may broadcast it (by default up to ``broadcast_limit``)."""
    stored, count, size = store_measured(dim)
    limit = broadcast_limit(dim.sparkSession) if max_broadcast_bytes is None else max_broadcast_bytes
    return MeasuredDimension(stored, size <= limit, count)


def join_measured(
    facts: DataFrame, dim: MeasuredDimension, fact_key: str, dim_key: str, how: str = "left", **skew
) -> DataFrame:
    """Broadcast a small measured dimension; shuffle-join a large one with hot keys split."""
    if dim.broadcast:
        return facts.join(F.broadcast(dim.rows), F.col(fact_key) == F.col(dim_key), how)
    return split_hot_join(facts, dim.rows, fact_key, dim_key, how, **skew)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    *,
    max_broadcast_bytes: int | None = None,
    **skew,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key, choosing the strategy by the
    measured size of the dimension.

    The dimension is stored once in the shared checkpoint folder and measured.  Up to
    ``max_broadcast_bytes`` (by default ``broadcast_limit``) it is broadcast, so the facts are never shuffled (and a hot key
    costs nothing extra); beyond that the facts are shuffle-joined with their hot keys split
    off (``split_hot_join``).
    """
    return join_measured(facts, measure_dimension(dim, max_broadcast_bytes), fact_key, dim_key, how, **skew)
