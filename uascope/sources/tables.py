"""Readers for the event sources and the lookup table, always with a declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uascope.schema import (
    LOOKUP_SCHEMA,
    PAGE_VIEWS_SCHEMA,
    TRACKS_SCHEMA,
    TRIGGER_SCHEMA,
)

# A catalog name such as db.table; anything else (slashes, schemes) is a storage path.
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with an explicit schema, failing when a declared column is missing.

    With a user schema Spark would silently fill an absent column with NULL; the check
    compares names against the file footer first (metadata only, no data read).
    """
    stored = spark.read.parquet(path).schema.fieldNames()
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{path} lacks declared column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_source(
    spark: SparkSession, source: DataFrame | str, schema: T.StructType | None = None
) -> DataFrame:
    """A source given as a DataFrame, a catalog table name or a Parquet path."""
    if isinstance(source, DataFrame):
        return source
    if _IDENTIFIER.match(source) and spark.catalog.tableExists(source):
        df = spark.table(source)
        if schema is not None:
            missing = [f.name for f in schema.fields if f.name not in df.columns]
            if missing:
                raise ValueError(f"{source} lacks declared column(s): {', '.join(missing)}")
        return df
    if schema is None:
        return spark.read.parquet(source)
    return read_parquet(spark, source, schema)


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """The flat client event table, every stored row as it is."""
    return read_parquet(spark, path, TRACKS_SCHEMA)


def scan_page_views(spark: SparkSession, path: str) -> DataFrame:
    """The page event table with its nested context struct."""
    return read_parquet(spark, path, PAGE_VIEWS_SCHEMA)


def scan_triggers(spark: SparkSession, path: str) -> DataFrame:
    """Scheduler deliveries."""
    return read_parquet(spark, path, TRIGGER_SCHEMA)


def read_lookup(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """The whole lookup table in table order."""
    return read_source(spark, source, LOOKUP_SCHEMA).select(*LOOKUP_SCHEMA.fieldNames())


def scan_lookup(lookup: DataFrame) -> DataFrame:
    """Known keys and their last-seen times, exactly as stored (repeats and NULLs stay)."""
    return lookup.select("user_agent", "last_seen_timestamp")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    return rows.first()["data_type"]
