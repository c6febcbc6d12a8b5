"""Scheduler deliveries: the run list, and replaying the runs against the event table."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from uascope.functions.text import is_usable
from uascope.operators.agents import unseen_agents, unseen_agents_measured
from uascope.functions.parse import parse_agents, spread_for_parsing
from uascope.plans.refresh import TRACKS, EventSource
from uascope.schema import LOOKUP_COLUMNS
from uascope.session import ensure_checkpoint_dir

TRIGGER_RUN_SCHEDULE_SQL = """
SELECT message_id, min(publish_time) AS publish_time, min(delivered_at) AS first_delivered_at,
       count(*) AS deliveries, min(source) AS source,
       row_number() OVER (ORDER BY min(delivered_at), message_id) AS run_no
FROM trigger_messages GROUP BY message_id
"""


def trigger_run_schedule(triggers: DataFrame) -> DataFrame:
    """One run per distinct message at its first delivery, redeliveries counted.

    The numbering window runs over one row per scheduled message (four a day for a
    six-hourly schedule), a set bounded by the schedule rather than by the event data.
    """
    runs = triggers.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("source").alias("source"),
    )
    order = Window.orderBy(F.col("first_delivered_at").asc(), F.col("message_id").asc())
    return runs.withColumn("run_no", F.row_number().over(order).cast("bigint"))


def _micros(col: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")


def _micros_of(t: dt.datetime) -> int:
    delta = t - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def visible_agent_days(
    events: DataFrame, run_times: list[dt.datetime], source: EventSource = TRACKS
) -> DataFrame:
    """Events reduced to (run, agent, receipt day) with the latest event time.

    ``run`` is the first run whose start time is at or after the receipt, so run ``r`` sees
    exactly the rows of runs 1..r.  Rows received after the last run, or never, are
    invisible and dropped.  The run is found by binary search over the run times
    (``Bucketizer``), not by a join, and the reduction is a partial aggregation.
    """
    # Runs that start at the same instant see the same rows: the first of them gets them.
    starts: list[dt.datetime] = []
    first_run: list[int] = []
    for run_no, t in enumerate(run_times, start=1):
        if not starts or t > starts[-1]:
            starts.append(t)
            first_run.append(run_no)
    splits = [-float("inf")] + [float(_micros_of(t) + 1) for t in starts] + [float("inf")]
    run_of_bucket = F.array(*[F.lit(r) for r in first_run] + [F.lit(len(run_times) + 1)])
    part = source.partition_col
    usable = events.where(is_usable(source.ua_col) & F.col(part).isNotNull()).select(
        F.col(source.ua_col).alias("user_agent"),
        F.col(source.ts_col).alias("event_time"),
        F.to_date(part).alias("day"),
        _micros(part).cast("double").alias("__at"),
    )
    bucketed = Bucketizer(splits=splits, inputCol="__at", outputCol="__bucket").transform(usable)
    return (
        bucketed.withColumn("run", F.element_at(run_of_bucket, F.col("__bucket").cast("int") + 1))
        .where(F.col("run") <= len(run_times))
        .groupBy("run", "user_agent", "day")
        .agg(F.max("event_time").alias("last_seen_timestamp"))
    )


def replay_runs(
    spark: SparkSession,
    events: DataFrame,
    triggers: DataFrame,
    table: str,
    work_folder: str,
    source: EventSource = TRACKS,
) -> DataFrame:
    """Replay every scheduled run, in delivery order, against ``table``.

    Each distinct message starts one incremental run at its first delivery time T: the run
    sees events received by T, takes the cutoff day from the table as it stands, and
    appends the unseen agents with ``loaded_by`` = the message id.

    Two facts keep this cheap.  A new agent can only qualify through rows that arrived
    since the previous run (older rows were already below an earlier, lower cutoff), so
    run r's candidates come from its own slice of the events, pre-aggregated once per
    (run, agent, receipt day) and stored sorted by run.  And while the cutoff day stays
    put, consecutive runs cannot see each other's appends except as keys already taken, so
    a stretch of runs is solved in one job: each agent goes to the first run of the stretch
    in which it qualifies.  The stretch ends at the first run whose appended rows move the
    cutoff day.  Its rows are staged by run, and then each run that loads something appends
    its own, in order, as the scheduled runs did; a replay that stops leaves the table as it
    stood after some run.  A stretch looks one day of runs ahead, and twice
    as far each time that the cutoff day has stayed put, so a run's events are read a few times
    at most and the number of jobs follows the number of cutoff moves, not of runs.

    A run log (one row per run: its number, message, start time and cutoff day) is written
    to ``<work_folder>/runs``; ``replay_run_log`` adds how many agents each run loaded.
    """
    schedule = trigger_run_schedule(triggers).orderBy("run_no").select("message_id", "first_delivered_at")
    runs = [(r["message_id"], r["first_delivered_at"]) for r in schedule.collect()]
    if "loaded_by" not in spark.table(table).columns:
        raise ValueError(f"{table} needs a loaded_by column to record replayed runs")
    slices = f"{work_folder}/visible"
    # Sorted by run, so each stretch's "run >= r" filter skips whole files and row groups.
    visible_agent_days(events, [t for _, t in runs], source).orderBy("run").write.parquet(slices)
    visible = spark.read.parquet(slices)
    ensure_checkpoint_dir(spark)
    # Every agent a run could load, parsed once up front (attributes depend on the string
    # alone), so the per-stretch writes are plain joins.
    candidates = unseen_agents(visible.select("user_agent").distinct(), spark.table(table))
    attributes = parse_agents(spread_for_parsing(candidates)).checkpoint(eager=True)
    high = spark.table(table).agg(F.max("last_seen_timestamp")).first()[0]
    log: list[tuple[int, str, dt.datetime, dt.date | None]] = []
    first_open, ahead = 1, dt.timedelta(days=1)
    while first_open <= len(runs):
        cutoff = high.date() if high is not None else None
        horizon = max(r for r, (_, t) in enumerate(runs, start=1) if r == first_open or t <= runs[first_open - 1][1] + ahead)
        part = visible.where(F.col("run").between(first_open, horizon))
        if cutoff is not None:
            part = part.where(F.col("day") >= F.lit(cutoff))
        per_run = part.groupBy("user_agent", "run").agg(F.max("last_seen_timestamp").alias("ls"))
        first = per_run.groupBy("user_agent").agg(F.min(F.struct("run", "ls")).alias("f")).select(
            "user_agent", F.col("f.run").alias("run"), F.col("f.ls").alias("last_seen_timestamp")
        )
        # The first run whose appends would move the cutoff day ends the stretch; it is
        # observed while the candidates are checkpointed, so it costs no extra pass.
        moves_day = F.col("last_seen_timestamp").isNotNull()
        if cutoff is not None:
            moves_day = moves_day & (F.to_date("last_seen_timestamp") > F.lit(cutoff))
        stretch = Observation(f"stretch_{first_open}")
        fresh = (
            unseen_agents_measured(first, spark.table(table))
            .observe(stretch, F.min(F.when(moves_day, F.col("run"))).alias("moves_at"), F.count(F.lit(1)).alias("n"))
            .checkpoint(eager=True)
        )
        metrics = stretch.get
        moved = metrics["moves_at"] is not None
        last = metrics["moves_at"] if moved else horizon
        ahead = dt.timedelta(days=1) if moved else 2 * ahead
        log.extend((r, runs[r - 1][0], runs[r - 1][1], cutoff) for r in range(first_open, last + 1))
        if metrics["n"]:
            rows = fresh.where(F.col("run") <= last).join(attributes, "user_agent")
            staged = f"{work_folder}/loaded/from={first_open}"
            rows.write.partitionBy("run").parquet(staged)
            loaded = spark.read.schema(rows.schema).parquet(staged)
            newest = loaded.groupBy("run").agg(F.max("last_seen_timestamp").alias("t")).orderBy("run").collect()
            for run, t in newest:
                own = loaded.where(F.col("run") == run).withColumn("loaded_by", F.lit(runs[run - 1][0]))
                own.select(*LOOKUP_COLUMNS, "loaded_by").write.mode("append").format("parquet").saveAsTable(table)
                if t is not None and (high is None or t > high):
                    high = t
        first_open = last + 1
    spark.createDataFrame(log, RUN_LOG_SCHEMA).coalesce(1).write.parquet(f"{work_folder}/runs")
    return spark.table(table).select(*LOOKUP_COLUMNS, "loaded_by")


RUN_LOG_SCHEMA = "run_no int, message_id string, started_at timestamp_ntz, cutoff_day date"


def replay_run_log(spark: SparkSession, work_folder: str, table: str) -> DataFrame:
    """Per replayed run: its number, message, start time, the cutoff day it used and how
    many agents it loaded (0 for runs that loaded nothing)."""
    loaded = spark.table(table).where(F.col("loaded_by").isNotNull()).groupBy(
        F.col("loaded_by").alias("message_id")
    ).agg(F.count(F.lit(1)).alias("agents_loaded"))
    runs = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{work_folder}/runs")
    return runs.join(loaded, "message_id", "left").select(
        "run_no",
        "message_id",
        "started_at",
        "cutoff_day",
        F.coalesce("agents_loaded", F.lit(0)).cast("bigint").alias("agents_loaded"),
    )
