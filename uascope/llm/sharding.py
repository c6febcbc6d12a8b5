"""Spread rows over shards by jump consistent hashing.

A stable key alone decides the shard, without any table.  Growing from n to n + 1 shards
moves one row in n + 1, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uascope.llm.text import plain, stage

ROWS_PER_BLOCK_BITS = 14  # rows that are numbered together: 16,384


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.uint64)
    at, ahead = np.full(len(state), -1, np.int64), np.zeros(len(state), np.int64)
    while (moving := ahead < shards).any():
        at[moving] = ahead[moving]
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        reach = (at + 1) * (float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1))
        ahead = np.where(moving, reach.astype(np.int64), ahead)
    return at


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's shard, its place there and the shard it would have with one shard more.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard, slot (from 0
    without gaps in each shard) and grown_shard.  Rows with equal keys share a shard, and so
    do rows without a key.  A NULL text counts as empty.
    """

    def placed(count: int):
        @F.pandas_udf("int")
        def shard(keys: pd.Series) -> pd.Series:
            return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), count))

        return shard

    text, key = plain(F.col(text_col)), F.xxhash64(F.col(id_col).cast("string"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        key.alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumn("shard", placed(shards)("key")).withColumn("grown_shard", placed(shards + 1)("key"))
    rows = stage(rows.drop("key").withColumn("block", F.shiftright("row", ROWS_PER_BLOCK_BITS)), "shards")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "block").count()
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    slots = rows.withColumn("inside", inside).join(blocks, ["shard", "block"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot"), "grown_shard")
