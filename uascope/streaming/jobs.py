"""Structured Streaming versions of the lookup job and its event enrichment.

All three read the event table as a Parquet file stream with the declared schema and keep
their progress in a checkpoint in the shared folder.  ``trigger(availableNow=True)``
processes what is there and stops, which suits a scheduled job; a long-running job uses a
processing-time trigger instead.  Sinks are idempotent per micro-batch, so a micro-batch
replayed after a failure never adds a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from uascope.operators.agents import unseen_agents_measured
from uascope.operators.lookup import choose_lookup_rows
from uascope.operators.skew import measure_dimension
from uascope.plans.refresh import TRACKS, EventSource, agent_set, load_agents
from uascope.plans.reports import enrich_with, lookup_dimension
from uascope.schema import ATTRIBUTES, LOOKUP_SCHEMA, TRACKS_SCHEMA, UNKNOWN
from uascope.sources.sinks import APPEND


def event_stream(
    spark: SparkSession, folder: str, file_glob: str = "tracks.parquet", max_files: int | None = None
) -> DataFrame:
    """The event table of ``folder`` as a stream with the declared schema.

    ``file_glob`` is the table's name, which may be one file or a folder of part files, or a
    pattern of several.  A table that does not exist raises.
    """
    if not set(file_glob) & set("*?[{"):
        spark.read.schema(TRACKS_SCHEMA).parquet(f"{folder}/{file_glob}")
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"  # a stream takes a single file only by a pattern
    reader = spark.readStream.schema(TRACKS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{file_glob}")


def _field(schema: T.StructType, name: str) -> T.StructField:
    return next(f for f in schema.fields if f.name == name)


# What the per-micro-batch sinks hold; batch_id is the folder each micro-batch writes.
ENRICHED_SCHEMA = T.StructType(
    [_field(TRACKS_SCHEMA, c) for c in ("id", "received_at", "context_user_agent")]
    + [_field(LOOKUP_SCHEMA, c) for c in ATTRIBUTES]
    + [T.StructField("batch_id", T.LongType())]
)
WINDOW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of a per-micro-batch sink; empty when no micro-batch has written yet."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _run(writer, checkpoint: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_lookup(
    spark: SparkSession,
    events: DataFrame,
    table: str,
    checkpoint: str,
    source: EventSource = TRACKS,
) -> None:
    """Keep ``table`` current from an event stream.

    Each micro-batch drops blank agents, takes one row per agent with its latest time in
    that micro-batch, drops agents already in the table and appends the rest.  The
    anti-join against the table makes a replayed micro-batch add nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        agents = agent_set(batch, source)
        if session.catalog.tableExists(table):
            agents = unseen_agents_measured(agents, session.table(table))
        load_agents(session, agents, table, APPEND)

    _run(events.writeStream.foreachBatch(load), checkpoint)


def stream_enrich_events(
    spark: SparkSession,
    events: DataFrame,
    lookup: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Enrich streamed events with the lookup's attributes into a Parquet sink.

    Each micro-batch is written to its own ``batch_id=`` folder with overwrite, so a
    replayed micro-batch replaces its earlier output instead of duplicating it.  The lookup
    is a static table read once; hot agents are joined through a bounded broadcast.
    """

    # The lookup row per key is chosen, stored and measured once for all micro-batches.
    dim = lookup_dimension(lookup)

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_with(batch, dim)
        enriched.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    _run(events.writeStream.foreachBatch(write), checkpoint)
    return read_sink(spark, sink, ENRICHED_SCHEMA).drop("batch_id")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _zoneless(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def agent_categories(lookup: DataFrame) -> DataFrame:
    """The category of the lookup row chosen for each key."""
    return choose_lookup_rows(lookup).select(F.col("user_agent").alias("__key"), "device_category")


def stream_category_counts(
    spark: SparkSession,
    events: DataFrame,
    lookup: DataFrame,
    sink: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "2 days",
    output_mode: str = "update",
) -> DataFrame:
    """Hourly event counts per device category by event time, with a watermark.

    ``output_mode="update"`` emits a window's running count whenever it changes, so the
    sink always holds every window seen so far; ``"append"`` emits each window once, when
    the watermark has passed its end, so the sink holds only final counts.

    Each event is labelled with the category of the lookup row chosen for its agent
    ('Unknown' for none) before it is counted, so the state holds one count per window and
    category.  The watermark trails the largest event time by ``watermark``, drops rows
    older than that and lets old windows leave the state.

    A device clock that runs ahead would push the watermark past all other events.  Rows
    dated more than a day after their receipt, or without a receipt time, are therefore
    counted apart, without any state: each micro-batch writes its own counts, and the counts
    of a window are added up when they are read.
    """
    if output_mode not in ("update", "append"):
        raise ValueError(f"unknown output mode {output_mode!r}")
    dim = measure_dimension(agent_categories(lookup))
    categories = F.broadcast(dim.rows) if dim.broadcast else dim.rows
    # Watermarks need an instant: read the zone-less event time as UTC, independent of the
    # session time zone, and turn window bounds back into zone-less times the same way.
    instant = F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, ts)"))
    timed = events.where(F.col("ts").isNotNull()).select(
        "context_user_agent",
        instant.alias("event_time"),
        F.coalesce(F.col("ts") > F.col("received_at") + F.expr("INTERVAL 1 DAY"), F.lit(True)).alias("ahead"),
    )

    def counted(rows: DataFrame) -> DataFrame:
        labelled = rows.join(categories, F.col("context_user_agent") == F.col("__key"), "left")
        category = F.coalesce("device_category", F.lit(UNKNOWN)).alias("device_category")
        counts = labelled.groupBy(F.window("event_time", window).alias("w"), category).agg(F.count(F.lit(1)).alias("events"))
        return counts.select(
            _zoneless(F.col("w.start")).alias("window_start"), _zoneless(F.col("w.end")).alias("window_end"), "device_category", "events"
        )

    def write(lane: str, count: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
        return lambda batch, batch_id: count(batch).write.mode("overwrite").parquet(f"{sink}/{lane}/batch_id={batch_id}")

    usual = counted(timed.where("NOT ahead").withWatermark("event_time", watermark))
    _run(usual.writeStream.outputMode(output_mode).foreachBatch(write("usual")), f"{checkpoint}/usual")
    _run(timed.where("ahead").writeStream.foreachBatch(write("ahead", counted)), f"{checkpoint}/ahead")
    usual, ahead = (read_sink(spark, f"{sink}/{lane}", WINDOW_COUNTS_SCHEMA) for lane in ("usual", "ahead"))
    every = latest_counts(usual).union(ahead.drop("batch_id"))
    return every.groupBy("window_start", "window_end", "device_category").agg(F.sum("events").alias("events"))


def latest_counts(emitted: DataFrame) -> DataFrame:
    """The latest emitted count of each window and category."""
    newest = Window.partitionBy("window_start", "device_category").orderBy(F.desc("batch_id"))
    latest = emitted.withColumn("__r", F.row_number().over(newest)).where(F.col("__r") == 1)
    return latest.select("window_start", "window_end", "device_category", "events")
