"""Operations on the lookup table itself: choosing one row per key, repairs and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.schema import ATTRIBUTES, LOOKUP_COLUMNS

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _newest_first_key(ts: str = "last_seen_timestamp") -> Column:
    """Sort key that puts the latest time first and NULL last, independent of the time zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ts}`)")
    return F.coalesce(-micros, F.lit(2**63 - 1))


def _pick_struct() -> Column:
    """Ordering struct: latest last-seen (NULL lowest), then smallest attributes in table order."""
    return F.struct(
        _newest_first_key().alias("__rank"),
        *[F.col(c) for c in ATTRIBUTES],
        F.col("last_seen_timestamp"),
    )


def choose_lookup_rows(lookup: DataFrame) -> DataFrame:
    """One lookup row per key: the latest last-seen time wins, NULL lowest; remaining ties go
    to the smallest attribute values compared in table order (strings by code point, false
    before true).

    A single hash aggregation with partial aggregation (a ``min`` over an ordering struct),
    so repeated keys are combined map-side and no sort of the whole table is needed.
    """
    picked = lookup.groupBy("user_agent").agg(F.min(_pick_struct()).alias("__p"))
    return picked.select(
        "user_agent",
        *[F.col("__p")[c].alias(c) for c in ATTRIBUTES],
        F.col("__p")["last_seen_timestamp"].alias("last_seen_timestamp"),
    )


def dedupe_lookup(lookup: DataFrame) -> DataFrame:
    """Repair repeated keys: one row per key, attributes all from one stored row (the chosen
    one) and last-seen time the maximum of the key's stored times."""
    picked = lookup.groupBy("user_agent").agg(
        F.min(_pick_struct()).alias("__p"),
        F.max("last_seen_timestamp").alias("last_seen_timestamp"),
    )
    return picked.select(
        "user_agent",
        *[F.col("__p")[c].alias(c) for c in ATTRIBUTES],
        "last_seen_timestamp",
    )


def attach_last_seen(lookup: DataFrame, agents: DataFrame) -> DataFrame:
    """Stored attributes joined to the agents' current last-seen times, by exact key.

    ``agents`` has one row per agent (user_agent, last_seen_timestamp); every lookup row
    whose key occurs there gives one row, so a key stored twice gives two.
    """
    attrs = lookup.select("user_agent", *ATTRIBUTES)
    return attrs.join(agents.select("user_agent", "last_seen_timestamp"), "user_agent", "inner").select(
        *LOOKUP_COLUMNS
    )
