"""A stored report of events per day and device category that is kept up to date.

Events arrive late, so a run cannot simply add the newest day.  It counts again, from all
events, exactly the days for which further rows came in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.plans.audience import labelled
from uascope.plans.reports import UA
from uascope.session import ensure_checkpoint_dir
from uascope.sources.sinks import write_truncate


def dated(events: DataFrame) -> DataFrame:
    """Events with their calendar day; those without an event or receipt time are left out."""
    return events.where("ts IS NOT NULL AND received_at IS NOT NULL").select("id", UA, "received_at", F.to_date("ts").alias("day"))


def count_days(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct events of each day and device category."""
    return labelled(rows.select("id", UA, "day"), lookup, "device_category").groupBy("day", "device_category").agg(F.countDistinct("id").alias("events"))


def refresh_daily_report(events: DataFrame, lookup: DataFrame, table: str, since: date | None = None) -> DataFrame:
    """Bring the report in ``table`` up to date with rows received on ``since`` or later.

    Returns the whole report with the count that was stored before, and whether the day was
    counted again.  Without ``since``, or without a stored report, every day is counted.

    The report holds a few rows a day, so the run writes the other days along unchanged and
    switches the table to the new version in one step.  A run that fails leaves the old
    version, and one that is repeated finds the same counts.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    rows = dated(events)
    stored = spark.catalog.tableExists(table)
    fresh = rows.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz")) if stored and since else rows
    days = fresh.select("day").distinct().checkpoint()  # never more than the calendar has
    counted = count_days(rows.join(F.broadcast(days), "day", "left_semi"), lookup)
    before = (spark.table(table) if stored else counted.limit(0)).select("day", "device_category", "events").checkpoint()
    write_truncate(before.join(days, "day", "left_anti").unionByName(counted).coalesce(1), table, schema=None)

    earlier = before.withColumnRenamed("events", "events_before")
    report = spark.table(table).join(earlier, ["day", "device_category"], "left").join(days.withColumn("recounted", F.lit(True)), "day", "left")
    return report.select(
        "day", "device_category", "events", F.coalesce("events_before", F.lit(0)).alias("events_before"), F.coalesce("recounted", F.lit(False)).alias("recounted")
    )
