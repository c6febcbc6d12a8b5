"""Writers for the lookup table: write modes, destination bootstrap, CSV and the file layout.

Every write goes through a ``DataFrameWriter``: executors write the files and the driver
commits once, so a run is one commit instead of a loop of uploads.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from uascope.schema import BATCH_SIZE, LOOKUP_COLUMNS, LOOKUP_SCHEMA
from uascope.sources.tables import table_location

# Write modes of the lookup loader.
APPEND = "append"
TRUNCATE = "truncate"
IF_EMPTY = "if_empty"
WRITE_MODES = (APPEND, TRUNCATE, IF_EMPTY)

# CSV dialect of staged lookup files: UTF-8, header, RFC 4180 quoting with doubled quotes,
# nothing trimmed, times with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
}
# NULL is written as an empty field and the empty string as "", so the two stay apart.
# When reading, an unquoted empty field takes the parser's null marker and a quoted one
# the empty string; the marker must be text no field holds, because Spark turns every
# field equal to it into NULL.
CSV_NULL_MARKER = "\u0000null\u0000"
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": CSV_NULL_MARKER}
# Quoted line breaks keep a CSV file from being split, so each file is read by one task.
CSV_FILE_ROWS = 100_000


class DestinationNotEmpty(RuntimeError):
    """A guarded first load found rows in the destination."""


@dataclass(frozen=True)
class Bootstrap:
    namespace_created: bool
    table_exists: bool

    @property
    def mode(self) -> str:
        return "incremental" if self.table_exists else "full"


def split_table_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def bootstrap_destination(spark: SparkSession, table: str, location: str | None = None) -> Bootstrap:
    """Create the destination namespace if absent and report whether the table exists.

    Existence, not row count, decides the mode.  Catalog errors propagate: a failed probe
    must never fall back to a full build, which would duplicate every key.
    """
    namespace, _ = split_table_name(table)
    created = False
    if namespace is not None and not spark.catalog.databaseExists(namespace):
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{clause}")
        created = True
    return Bootstrap(created, spark.catalog.tableExists(table))


def bounded_layout(agents: DataFrame, rows: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Range-partition agents by last-seen time (NULL first) into batches of about
    ``batch_size`` rows, sorted within each partition.

    Written with ``maxRecordsPerFile = batch_size``, every file holds at most that many rows
    and the files can be ordered oldest first, so a reader that loads them in order never
    skips an older agent.
    """
    parts = max(1, math.ceil(rows / batch_size))
    order = [F.col("last_seen_timestamp").asc_nulls_first(), F.col("user_agent").asc()]
    return agents.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def _typed(df: DataFrame, schema: StructType | None = LOOKUP_SCHEMA) -> DataFrame:
    """The columns of a schema in its types and order; without a schema the rows as they are."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_append(df: DataFrame, table: str, batch_size: int = BATCH_SIZE, schema: StructType | None = LOOKUP_SCHEMA) -> None:
    """Append rows to the table (creating it on first use), by default with the lookup schema."""
    (
        _typed(df, schema)
        .write.mode("append")
        .option("maxRecordsPerFile", batch_size)
        .format("parquet")
        .saveAsTable(table)
    )


def write_truncate(df: DataFrame, table: str, batch_size: int = BATCH_SIZE, schema: StructType | None = LOOKUP_SCHEMA) -> None:
    """Replace the table's contents so that a failed write leaves the old contents readable.

    The new rows are written to a fresh folder beside the current one and the table is then
    pointed at it (a metadata change), so readers see either the old or the new version and
    the input may be the table itself.  Old files are left in place for the caller's
    retention policy.
    """
    spark = df.sparkSession
    frame = _typed(df, schema)
    if not spark.catalog.tableExists(table):
        write_append(frame, table, batch_size, schema)
        return
    current = table_location(spark, table).rstrip("/")
    fresh = f"{current.rsplit('/', 1)[0]}/{current.rsplit('/', 1)[1].split('__v')[0]}__v{uuid.uuid4().hex[:12]}"
    frame.write.mode("errorifexists").option("maxRecordsPerFile", batch_size).parquet(fresh)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    spark.catalog.refreshTable(table)


def write_if_empty(df: DataFrame, table: str, batch_size: int = BATCH_SIZE, schema: StructType | None = LOOKUP_SCHEMA) -> None:
    """Guarded first load: write only when the table is missing or holds no rows."""
    check_destination(df.sparkSession, table, IF_EMPTY)
    write_append(df, table, batch_size, schema)


def check_destination(spark: SparkSession, table: str, mode: str) -> None:
    """Raise if the mode is unknown, or asks for an empty destination that holds rows."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}")
    if mode == IF_EMPTY and spark.catalog.tableExists(table) and not spark.table(table).isEmpty():
        raise DestinationNotEmpty(f"{table} already holds rows; refusing to write")


def write_lookup(
    df: DataFrame, table: str, mode: str, batch_size: int = BATCH_SIZE, schema: StructType | None = LOOKUP_SCHEMA
) -> None:
    """Write rows by mode: 'append', 'truncate' or 'if_empty'; anything else raises."""
    writers = {APPEND: write_append, TRUNCATE: write_truncate, IF_EMPTY: write_if_empty}
    check_destination(df.sparkSession, table, mode)
    writers[mode](df, table, batch_size, schema)


def seed_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create ``table`` holding ``df`` (e.g. restore a lookup snapshot as a destination)."""
    writer = _typed(df).write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write rows as UTF-8 CSV with a header line, quoting and doubling quotes as needed.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by default), so
    every key comes back byte for byte.  A file holds at most ``file_rows`` rows, so that
    a large table is loaded by many tasks.
    """
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read staged lookup CSV with the lookup schema: the header is skipped, quoted newlines
    stay in their field and version texts such as 10.10 stay text."""
    return spark.read.schema(LOOKUP_SCHEMA).options(**CSV_READ_OPTIONS).csv(path).select(*LOOKUP_COLUMNS)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?$"
INFERRED = {WHOLE_NUMBER: LongType(), ISO_TIME: TimestampNTZType()}


def infer_columns(rows: DataFrame) -> StructType:
    """Column types of a table of text, from all of its rows in one aggregation.

    A column is ``bigint`` if all its values are whole numbers in range, ``timestamp_ntz`` if
    all are ISO date-times, and text otherwise or if it has no value.  Empty fields are no values.
    """
    tests = []
    for k, name in enumerate(rows.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        for pattern, kind in INFERRED.items():
            fits = value.rlike(pattern) & value.try_cast(kind).isNotNull()
            tests.append(F.min(F.when(value.isNotNull(), fits)).alias(f"{k} {pattern}"))
    found = rows.agg(*tests).first()
    schema = StructType()
    for k, name in enumerate(rows.columns):
        schema.add(name, next((kind for pattern, kind in INFERRED.items() if found[f"{k} {pattern}"]), StringType()))
    return schema


def read_any_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staged CSV files of any table: names from the header, types from the data.

    Empty fields, quoted or not, are NULL; every other text comes back unchanged.  The files
    must agree on their header.  They are read twice, once for the types, and each by one
    task, so a large table should come in many files.
    """
    options = {**CSV_READ_OPTIONS, "enforceSchema": "false"}
    text = spark.read.options(**options).csv(path)
    columns = [F.nullif(F.col(f"`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name) for f in infer_columns(text)]
    return text.select(*columns)


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    mode: str = APPEND,
    batch_size: int = BATCH_SIZE,
    schema: StructType | None = LOOKUP_SCHEMA,
) -> None:
    """Load staged CSV files into ``table`` by write mode.

    They hold lookup rows unless another schema is given.  With ``schema=None`` they may hold
    any table (see ``read_any_csv``).
    """
    rows = read_any_csv(spark, path) if schema is None else spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    write_lookup(rows, table, mode, batch_size, schema)
