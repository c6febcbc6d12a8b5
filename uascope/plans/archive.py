"""Keep the lookup small: move rows whose agent no longer occurs to an archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uascope.plans.refresh import replace_lookup
from uascope.schema import LOOKUP_COLUMNS
from uascope.session import ensure_checkpoint_dir

ARCHIVE_RETIRED_AGENTS_SQL = """
SELECT * FROM device_lookup d
WHERE NOT EXISTS (SELECT 1 FROM tracks WHERE context_user_agent = d.user_agent)
  AND NOT EXISTS (SELECT 1 FROM page_views WHERE context.user_agent = d.user_agent)
"""

FROM_VERSION = "archived_from"


def occurring_agents(tracks: DataFrame, page_views: DataFrame) -> DataFrame:
    """Every distinct agent of both event tables."""
    both = tracks.select(F.col("context_user_agent").alias("user_agent")).union(page_views.select("context.user_agent"))
    return both.where("user_agent IS NOT NULL").distinct()


def archive_retired_agents(spark: SparkSession, agents: DataFrame, table: str, archive: str) -> int:
    """Move the rows of ``table`` whose agent is not among ``agents`` to ``archive``; returns how many.

    The rows go to the archive first, marked with the version of the lookup that they leave,
    and the lookup then gets a new version without them.  A run that stops in between leaves
    the mark of the current version.  The next run finds it and removes exactly the marked
    rows, so no row is lost or archived twice.  Assume one writer, as for all lookup writes.
    """
    ensure_checkpoint_dir(spark)
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name IN ('Location', 'Created Time')")
    version = " ".join(sorted(r["data_type"].rstrip("/").rsplit("/", 1)[-1] for r in details.collect()))

    def marked() -> DataFrame:
        return spark.table(archive).where(F.col(FROM_VERSION) == version)

    stored = spark.table(table).select(*LOOKUP_COLUMNS)
    if not spark.catalog.tableExists(archive) or marked().isEmpty():
        retired = stored.join(agents, "user_agent", "left_anti").select(*LOOKUP_COLUMNS).checkpoint()
        if retired.isEmpty():
            return 0
        retired.withColumn(FROM_VERSION, F.lit(version)).write.mode("append").format("parquet").saveAsTable(archive)
    moved = marked()
    keys = moved.select(F.col("user_agent").alias("moved_agent")).distinct()
    replace_lookup(stored.join(keys, F.col("user_agent").eqNullSafe(F.col("moved_agent")), "left_anti"), table)
    return moved.count()
