"""Reports over the event tables and the lookup: traffic by device, data quality, drift.

Every report that joins events to the lookup first reduces the events to one row per
(group, agent) with a partial aggregation, so the join sees at most one row per agent and
group instead of raw events with a hot agent.  Where a report's result is fully
determined, the DuckDB SQL that states it sits beside the function (``*_SQL``); the views
it reads are named after the tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from uascope.functions.parse import parse_agents, spread_for_parsing
from uascope.functions.text import (
    BLANK_PATTERN,
    is_padded,
    is_usable,
    normal_form,
    sql_is_blank,
    sql_trim_unicode,
)
from uascope.operators.agents import read_high_water_day, unseen_agents
from uascope.operators.lookup import choose_lookup_rows
from uascope.operators.skew import (
    MeasuredDimension,
    frequent_items,
    join_measured,
    lookup_join,
    measure_dimension,
)
from uascope.schema import ATTRIBUTES, CATEGORIES, FLAG_ATTRIBUTES, TEXT_ATTRIBUTES, TRACKS_SCHEMA, UNKNOWN
from uascope.session import ensure_checkpoint_dir

UA = "context_user_agent"
EVENT_COLUMNS = (
    "id",
    "anonymous_id",
    "user_id",
    "event",
    "context_user_agent",
    "context_ip",
    "context_locale",
    "context_page_path",
    "ts",
    "sent_at",
    "received_at",
)

# --- shared SQL pieces ------------------------------------------------------------------

UA_BLANK_SQL = sql_is_blank("context_user_agent")

CHOSEN_LOOKUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_agent
    ORDER BY last_seen_timestamp DESC NULLS LAST, device_browser, device_browser_version,
             device_os, device_os_version, device_brand, device_model,
             device_is_touch_capable, is_bot, device_category) AS rn
  FROM device_lookup) WHERE rn = 1
"""

DEDUPED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY received_at ASC NULLS LAST, anonymous_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
             event ASC NULLS FIRST, context_user_agent ASC NULLS FIRST,
             context_ip ASC NULLS FIRST, context_locale ASC NULLS FIRST,
             context_page_path ASC NULLS FIRST, ts ASC NULLS FIRST, sent_at ASC NULLS FIRST) AS rn
  FROM tracks) WHERE rn = 1
"""

# The same for reports, which tell equal receipts of one id apart by the columns they count by.
COUNTED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT id, context_user_agent, ts, received_at, row_number() OVER (
    PARTITION BY id
    ORDER BY received_at ASC NULLS LAST, context_user_agent ASC NULLS FIRST, ts ASC NULLS FIRST) AS rn
  FROM tracks) WHERE rn = 1
"""


# --- event de-duplication -----------------------------------------------------------------

DEDUPE_EVENTS_SQL = DEDUPED_EVENTS_SQL


def counted_events(events: DataFrame) -> DataFrame:
    """De-duplicated events with the four columns that reports count by; others are not read."""
    return dedupe_events(events, ("id", UA, "ts", "received_at"))


def dedupe_events(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per message id: its earliest receipt (NULL latest), ties to the smallest row
    comparing the other columns in the given order (NULL first, strings by code point).

    An aggregation taking the ``min`` of an ordering struct: redeliveries are combined before
    the shuffle.  Spark plans it with a sort, since the struct has no fixed width.
    """
    others = [c for c in columns if c not in ("id", "received_at")]
    pick = F.struct(
        F.col("received_at").isNull().alias("__late"),
        F.col("received_at"),
        *[F.col(c) for c in others],
    )
    kept = events.groupBy("id").agg(F.min(pick).alias("__k"))
    return kept.select(*[F.col("id") if c == "id" else F.col("__k")[c].alias(c) for c in columns])


# --- per-agent activity ---------------------------------------------------------------------

AGENT_ACTIVITY_SUMMARY_SQL = """
SELECT context_user_agent AS user_agent, count(DISTINCT id) AS events, count(*) AS rows,
       count(DISTINCT anonymous_id) AS visitors, min(ts) AS first_seen, max(ts) AS last_seen
FROM tracks GROUP BY 1
"""


def agent_activity_summary(events: DataFrame) -> DataFrame:
    """Per agent value (NULL and blanks included): distinct events, rows, visitors and the
    first and last event time.  Distinct counts are planned as a two-level aggregation, so
    a hot agent's ids are counted in parallel before the per-agent merge."""
    return events.groupBy(F.col(UA).alias("user_agent")).agg(
        F.countDistinct("id").alias("events"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("anonymous_id").alias("visitors"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


NEW_AGENTS_PER_DAY_SQL = f"""
WITH a AS (
  SELECT context_user_agent, min(ts) AS first_seen FROM tracks
  WHERE NOT {UA_BLANK_SQL} GROUP BY 1)
SELECT CAST(first_seen AS DATE) AS day, count(*) AS new_agents
FROM a WHERE first_seen IS NOT NULL GROUP BY 1
"""


def new_agents_per_day(events: DataFrame) -> DataFrame:
    """How many usable agents are first seen on each day (agents without any time are left out)."""
    first = (
        events.where(is_usable(UA))
        .groupBy(UA)
        .agg(F.min("ts").alias("first_seen"))
        .where(F.col("first_seen").isNotNull())
    )
    return first.groupBy(F.to_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_agents")
    )


FUTURE_DATED_AGENTS_SQL = f"""
SELECT context_user_agent AS user_agent, count(*) AS rows, max(ts) AS max_ts
FROM tracks
WHERE NOT {UA_BLANK_SQL} AND ts IS NOT NULL AND received_at IS NOT NULL
  AND ts > received_at + INTERVAL 1 DAY
GROUP BY 1
"""


def future_dated(events: DataFrame) -> Column:
    return (
        F.col("ts").isNotNull()
        & F.col("received_at").isNotNull()
        & (F.col("ts") > F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    )


def future_dated_agents(events: DataFrame) -> DataFrame:
    """Agents with event times more than a day after their receipt: such a time would set a
    future high-water day and stall incremental loading."""
    return (
        events.where(is_usable(UA) & future_dated(events))
        .groupBy(F.col(UA).alias("user_agent"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("max_ts"))
    )


# --- lookup quality and drift -------------------------------------------------------------

STALE_LAST_SEEN_REPORT_SQL = """
WITH s AS (SELECT user_agent, max(last_seen_timestamp) AS stored_last_seen
           FROM device_lookup GROUP BY 1),
     a AS (SELECT context_user_agent AS user_agent, max(ts) AS actual_last_seen
           FROM tracks WHERE context_user_agent IS NOT NULL GROUP BY 1)
SELECT s.user_agent, s.stored_last_seen, a.actual_last_seen,
       CASE WHEN s.stored_last_seen IS NULL THEN NULL
            ELSE (epoch_us(a.actual_last_seen) - epoch_us(s.stored_last_seen)) // 1000000 END
         AS lag_seconds
FROM s JOIN a ON s.user_agent = a.user_agent
WHERE a.actual_last_seen IS NOT NULL
  AND (s.stored_last_seen IS NULL OR a.actual_last_seen > s.stored_last_seen)
"""


def stale_last_seen_report(lookup: DataFrame, events: DataFrame) -> DataFrame:
    """Lookup keys whose stored last-seen time lags the events (known agents are never updated)."""
    stored = lookup.groupBy("user_agent").agg(F.max("last_seen_timestamp").alias("stored_last_seen"))
    actual = (
        events.where(F.col(UA).isNotNull())
        .groupBy(F.col(UA).alias("user_agent"))
        .agg(F.max("ts").alias("actual_last_seen"))
    )
    joined = stored.join(actual, "user_agent").where(
        F.col("actual_last_seen").isNotNull()
        & (F.col("stored_last_seen").isNull() | (F.col("actual_last_seen") > F.col("stored_last_seen")))
    )
    micros = F.expr("timestampdiff(MICROSECOND, stored_last_seen, actual_last_seen)")
    return joined.select(
        "user_agent",
        "stored_last_seen",
        "actual_last_seen",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


UNPARSED_AGENT_REPORT_SQL = """
WITH k AS (SELECT user_agent, max(last_seen_timestamp) AS last_seen_timestamp
           FROM device_lookup GROUP BY 1
           HAVING bool_or(device_browser IN ('Other', 'Unknown'))),
     e AS (SELECT context_user_agent AS user_agent, count(DISTINCT id) AS events
           FROM tracks WHERE context_user_agent IS NOT NULL GROUP BY 1)
SELECT k.user_agent, coalesce(e.events, 0) AS events, k.last_seen_timestamp
FROM k LEFT JOIN e ON k.user_agent = e.user_agent
"""


def unparsed_agent_report(lookup: DataFrame, events: DataFrame) -> DataFrame:
    """Stored agents the parser could not name, with their traffic, to guide new rules.

    The agents are measured first.  If they are few enough to broadcast, all other events are
    dropped before ids are counted.
    """
    unnamed = (
        lookup.groupBy("user_agent")
        .agg(
            F.max(F.col("device_browser").isin("Other", UNKNOWN).cast("int")).alias("__unparsed"),
            F.max("last_seen_timestamp").alias("last_seen_timestamp"),
        )
        .where(F.col("__unparsed") == 1)
        .drop("__unparsed")
    )
    keys = measure_dimension(unnamed)
    seen = events.where(F.col(UA).isNotNull()).select(F.col(UA).alias("user_agent"), "id")
    if keys.broadcast:
        seen = seen.join(F.broadcast(keys.rows.select("user_agent")), "user_agent", "left_semi")
    traffic = seen.groupBy("user_agent").agg(F.countDistinct("id").alias("events"))
    return keys.rows.join(traffic, "user_agent", "left").select(
        "user_agent",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "last_seen_timestamp",
    )


VALIDATION_RULES = (
    "duplicate_key",
    "blank_key",
    "padded_key",
    "blank_attribute",
    "bad_category",
    "null_last_seen",
)


def _attribute_blank(c: str) -> Column:
    col = F.col(c)
    if c in FLAG_ATTRIBUTES:
        return col.isNull()
    return col.isNull() | col.rlike(BLANK_PATTERN)


VALIDATE_LOOKUP_SQL = f"""
WITH r AS (
  SELECT user_agent,
    count(*) OVER (PARTITION BY user_agent) > 1 AS duplicate_key,
    {sql_is_blank('user_agent')} AS blank_key,
    NOT {sql_is_blank('user_agent')} AND {sql_trim_unicode('user_agent')} <> user_agent AS padded_key,
    ({' OR '.join(sql_is_blank(c) for c in TEXT_ATTRIBUTES)}
      OR device_is_touch_capable IS NULL OR is_bot IS NULL) AS blank_attribute,
    coalesce(device_category NOT IN ({', '.join(repr(c) for c in CATEGORIES)}), true) AS bad_category,
    last_seen_timestamp IS NULL AS null_last_seen
  FROM device_lookup),
u AS (
  UNPIVOT r ON duplicate_key, blank_key, padded_key, blank_attribute, bad_category, null_last_seen
  INTO NAME rule VALUE broken)
SELECT user_agent, rule, count(*) AS rows FROM u WHERE broken GROUP BY 1, 2
"""


def validate_lookup(lookup: DataFrame) -> DataFrame:
    """Every (key, rule) the lookup breaks, with the number of offending rows; reads only.

    One aggregation per key computes all rule counts, then a ``stack`` turns them into rows.
    """
    any_blank = None
    for c in TEXT_ATTRIBUTES + FLAG_ATTRIBUTES:
        any_blank = _attribute_blank(c) if any_blank is None else any_blank | _attribute_blank(c)
    ua = F.col("user_agent")
    blank_key = ua.isNull() | ua.rlike(BLANK_PATTERN)
    flags = {
        "blank_key": blank_key,
        "padded_key": ~blank_key & is_padded(ua),
        "blank_attribute": any_blank,
        "bad_category": F.coalesce(~F.col("device_category").isin(*CATEGORIES), F.lit(True)),
        "null_last_seen": F.col("last_seen_timestamp").isNull(),
    }
    per_key = lookup.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(cond.cast("bigint")).alias(name) for name, cond in flags.items()],
    )
    per_key = per_key.withColumn(
        "duplicate_key", F.when(F.col("__n") > 1, F.col("__n")).otherwise(F.lit(0))
    )
    stacked = per_key.select(
        "user_agent",
        F.expr(
            "stack({n}, {pairs}) AS (rule, rows)".format(
                n=len(VALIDATION_RULES),
                pairs=", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in VALIDATION_RULES),
            )
        ),
    )
    return stacked.where(F.col("rows") > 0)


QUARANTINE_RULES = ("null_agent", "blank_agent", "null_event_time", "null_received_at", "clock_skew")

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT id, received_at, reason FROM (
  SELECT id, received_at,
    CASE WHEN context_user_agent IS NULL THEN 'null_agent'
         WHEN {UA_BLANK_SQL} THEN 'blank_agent'
         WHEN ts IS NULL THEN 'null_event_time'
         WHEN received_at IS NULL THEN 'null_received_at'
         WHEN ts < TIMESTAMP '2000-01-01 00:00:00' OR ts > received_at + INTERVAL 1 DAY
           THEN 'clock_skew' END AS reason
  FROM tracks) WHERE reason IS NOT NULL
"""

# Event times before this are device clocks that were never set.
EARLIEST_PLAUSIBLE_TS = "2000-01-01 00:00:00"


def quarantine_reason(events: DataFrame) -> Column:
    """The first validation rule an event breaks, or NULL for a clean event."""
    ua = F.col(UA)
    return (
        F.when(ua.isNull(), "null_agent")
        .when(ua.rlike(BLANK_PATTERN), "blank_agent")
        .when(F.col("ts").isNull(), "null_event_time")
        .when(F.col("received_at").isNull(), "null_received_at")
        .when(
            (F.col("ts") < F.lit(EARLIEST_PLAUSIBLE_TS).cast("timestamp_ntz"))
            | (F.col("ts") > F.col("received_at") + F.expr("INTERVAL 1 DAY")),
            "clock_skew",
        )
    )


LANED_EVENTS_SCHEMA = T.StructType(
    TRACKS_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("lane", T.StringType())]
)


def split_bad_events(events: DataFrame, path: str) -> None:
    """Write clean events and quarantined events (with their reason) in one job.

    The rows are written partitioned by lane, so every input row lands in exactly one of
    ``<path>/lane=clean`` and ``<path>/lane=quarantine`` under a single commit.
    """
    laned = events.withColumn("reason", quarantine_reason(events)).withColumn(
        "lane", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    laned.write.mode("errorifexists").partitionBy("lane").parquet(path)


def read_lane(spark: SparkSession, path: str, lane: str) -> DataFrame:
    """One lane written by ``split_bad_events`` (empty when the lane got no rows)."""
    return spark.read.schema(LANED_EVENTS_SCHEMA).parquet(path).where(F.col("lane") == lane).drop("lane")


def register_lanes(spark: SparkSession, path: str, namespace: str) -> None:
    """Create the tables ``clean_events`` and ``quarantined_events`` over the two lanes."""
    columns = T.StructType([f for f in LANED_EVENTS_SCHEMA if f.name != "lane"])
    for name, lane in (("clean_events", "clean"), ("quarantined_events", "quarantine")):
        spark.catalog.createTable(f"{namespace}.{name}", f"{path}/lane={lane}", "parquet", columns)


# --- lookup attributes on events ------------------------------------------------------------

ENRICH_EVENTS_WITH_DEVICE_SQL = f"""
WITH c AS ({CHOSEN_LOOKUP_SQL})
SELECT t.id, t.received_at, t.context_user_agent,
       {', '.join('c.' + a for a in ATTRIBUTES)}
FROM tracks t LEFT JOIN c ON t.context_user_agent = c.user_agent
"""


def enrich_with(events: DataFrame, dim: MeasuredDimension, **skew) -> DataFrame:
    """Each event row with the attributes of a measured one-row-per-key lookup."""
    joined = join_measured(events, dim, UA, "__key", "left", **skew)
    return joined.select("id", "received_at", UA, *ATTRIBUTES)


def lookup_dimension(lookup: DataFrame, max_broadcast_bytes: int | None = None) -> MeasuredDimension:
    """The lookup row chosen per key, keyed ``__key``, stored and measured for joins."""
    dim = choose_lookup_rows(lookup).select(F.col("user_agent").alias("__key"), *ATTRIBUTES)
    return measure_dimension(dim, max_broadcast_bytes)


def enrich_events(events: DataFrame, lookup: DataFrame, chosen: bool = False, **skew) -> DataFrame:
    """Each event row with the attributes of the lookup row chosen for its agent (NULL when
    there is none); never more or fewer rows than the events.

    The chosen lookup has one row per key (pass ``chosen=True`` when ``lookup`` already
    is).  The join strategy follows the lookup's measured size (see ``lookup_join``): a
    broadcast when it is small enough, else a shuffle join with hot agents split off.
    """
    one_per_key = lookup if chosen else choose_lookup_rows(lookup)
    dim = one_per_key.select(F.col("user_agent").alias("__key"), *ATTRIBUTES)
    joined = lookup_join(events, dim, UA, "__key", "left", **skew)
    return joined.select("id", "received_at", UA, *ATTRIBUTES)


def _agent_counts(events: DataFrame, *group: Column) -> DataFrame:
    """Events reduced to one row per (group, agent) with a count: the join input."""
    return events.groupBy(*group, F.col(UA).alias("__ua")).agg(F.count(F.lit(1)).alias("__n"))


def _with_chosen(counts: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Per-(group, agent) counts with the attributes of the lookup row chosen per agent.

    The counts already hold one row per agent and group, so no key is hot and a plain join
    reads them once; the lookup side is measured and broadcast when small.
    """
    dim = lookup_dimension(lookup)
    return counts.join(F.broadcast(dim.rows) if dim.broadcast else dim.rows, F.col("__ua") == F.col("__key"), how)


DEVICE_CATEGORY_DAILY_SHARE_SQL = f"""
WITH d AS ({COUNTED_EVENTS_SQL}), c AS ({CHOSEN_LOOKUP_SQL}),
j AS (SELECT CAST(d.ts AS DATE) AS day, coalesce(c.device_category, 'Unknown') AS device_category
      FROM d LEFT JOIN c ON d.context_user_agent = c.user_agent WHERE d.ts IS NOT NULL)
SELECT day, device_category, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM j GROUP BY 1, 2
"""


def device_category_daily_share(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily distinct events and shares by device category (lookup attributes per agent)."""
    deduped = counted_events(events).where(F.col("ts").isNotNull())
    counts = _agent_counts(deduped, F.to_date("ts").alias("day"))
    cat = F.coalesce(F.col("device_category"), F.lit(UNKNOWN)).alias("device_category")
    daily = _with_chosen(counts, lookup).groupBy("day", cat).agg(F.sum("__n").alias("events"))
    total = F.sum("events").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("events") / total)


BROWSER_SHARE_TOP10_SQL = f"""
WITH d AS ({COUNTED_EVENTS_SQL}), c AS ({CHOSEN_LOOKUP_SQL}),
f AS (SELECT coalesce(c.device_browser, 'Unknown') AS device_browser, count(*) AS events
      FROM d LEFT JOIN c ON d.context_user_agent = c.user_agent GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, device_browser) AS INTEGER) AS rank,
             device_browser, events, events / sum(events) OVER () AS share FROM f)
SELECT * FROM r WHERE rank <= 10
"""


def browser_share_top10(events: DataFrame, lookup: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` browser families by distinct events, with their share of all events.

    Families can be many (every tool name is one), so the ranking is a distributed top-k
    (each partition keeps its best ``top``, then they are merged), and only those ``top``
    rows are numbered.  The share's denominator is the sum over all families.
    """
    counts = _agent_counts(counted_events(events))
    family = F.coalesce(F.col("device_browser"), F.lit(UNKNOWN)).alias("device_browser")
    # One row per family, stored once so that the total and the ranking share one pass
    # over the events.
    ensure_checkpoint_dir(events.sparkSession)
    families = (
        _with_chosen(counts, lookup).groupBy(family).agg(F.sum("__n").alias("events")).checkpoint(eager=True)
    )
    total = families.agg(F.sum("events")).first()[0] or 0
    best = families.orderBy(F.desc("events"), F.asc("device_browser")).limit(top)
    ranked = best.select(
        F.row_number().over(Window.orderBy(F.desc("events"), F.asc("device_browser"))).cast("int").alias("rank"),
        "device_browser",
        "events",
        (F.col("events") / F.lit(total)).alias("share"),
    )
    return ranked


BOT_TRAFFIC_DAILY_SQL = f"""
WITH c AS ({CHOSEN_LOOKUP_SQL})
SELECT CAST(t.received_at AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE c.is_bot) AS bot_events,
       count(*) FILTER (WHERE c.is_bot) / count(*) AS bot_share
FROM tracks t LEFT JOIN c ON t.context_user_agent = c.user_agent
WHERE t.received_at IS NOT NULL GROUP BY 1
"""


def bot_traffic_daily(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily share of received events (rows as stored) from agents the lookup flags as crawlers."""
    counts = _agent_counts(events.where(F.col("received_at").isNotNull()), F.to_date("received_at").alias("day"))
    bot = F.coalesce(F.col("is_bot"), F.lit(False))
    daily = _with_chosen(counts, lookup).groupBy("day").agg(
        F.sum("__n").alias("events"),
        F.sum(F.when(bot, F.col("__n")).otherwise(F.lit(0))).alias("bot_events"),
    )
    return daily.withColumn("bot_share", F.col("bot_events") / F.col("events"))


BROWSER_VERSION_ADOPTION_DAILY_SQL = f"""
WITH d AS ({COUNTED_EVENTS_SQL}), c AS ({CHOSEN_LOOKUP_SQL}),
j AS (SELECT CAST(d.ts AS DATE) AS day, c.device_browser, c.device_browser_version
      FROM d JOIN c ON d.context_user_agent = c.user_agent WHERE d.ts IS NOT NULL)
SELECT day, device_browser, device_browser_version, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY day, device_browser) AS share_of_family
FROM j GROUP BY 1, 2, 3
"""


def browser_version_adoption_daily(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily spread of browser versions within each family (agents without a lookup row
    are left out)."""
    deduped = counted_events(events).where(F.col("ts").isNotNull())
    counts = _agent_counts(deduped, F.to_date("ts").alias("day"))
    daily = (
        _with_chosen(counts, lookup, "inner")
        .groupBy("day", "device_browser", "device_browser_version")
        .agg(F.sum("__n").alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("day", "device_browser"))
    return daily.withColumn("share_of_family", F.col("events") / total)


AGENTS_MISSED_BY_CUTOFF_SQL = f"""
WITH h AS (SELECT CAST(CAST(max(last_seen_timestamp) AS DATE) AS TIMESTAMP) AS h FROM device_lookup),
a AS (SELECT context_user_agent AS user_agent, count(*) AS events, max(ts) AS last_seen_timestamp,
             max(received_at) AS last_received
      FROM tracks WHERE NOT {UA_BLANK_SQL} GROUP BY 1)
SELECT a.user_agent, a.events, a.last_seen_timestamp
FROM a, h
WHERE h.h IS NOT NULL
  AND a.user_agent NOT IN (SELECT user_agent FROM device_lookup WHERE user_agent IS NOT NULL)
  AND (a.last_received IS NULL OR a.last_received < h.h)
"""


def agents_missed_by_cutoff(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Usable agents an incremental run can never load: unknown to the lookup, and none of
    their events was received on or after the high-water day (or had a receipt time).
    With no high-water day there is no cutoff and nothing is missed."""
    day = read_high_water_day(lookup)
    agents = (
        events.where(is_usable(UA))
        .groupBy(F.col(UA).alias("user_agent"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("ts").alias("last_seen_timestamp"),
            F.max("received_at").alias("__last_received"),
        )
    )
    if day is None:
        return agents.where(F.lit(False)).select("user_agent", "events", "last_seen_timestamp")
    bound = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    missed = agents.where(F.col("__last_received").isNull() | (F.col("__last_received") < bound))
    return unseen_agents(missed, lookup).select("user_agent", "events", "last_seen_timestamp")


AGENT_VARIANTS_REPORT_SQL = f"""
WITH a AS (SELECT context_user_agent AS raw, count(*) AS n FROM tracks
           WHERE NOT {UA_BLANK_SQL} GROUP BY 1),
f AS (SELECT lower({sql_trim_unicode('nfc_normalize(raw)')}) AS normal_form, raw, n FROM a)
SELECT normal_form, count(*) AS variants, sum(n)::BIGINT AS events
FROM f GROUP BY 1 HAVING count(*) >= 2
"""


def agent_variants_report(events: DataFrame) -> DataFrame:
    """Agents that differ only in case, padding or Unicode form, grouped by normal form.

    Events are first reduced to one row per raw agent; only those distinct strings go
    through the (Arrow-batched) Unicode normalisation.
    """
    raw = (
        events.where(is_usable(UA))
        .groupBy(F.col(UA).alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        raw.withColumn("normal_form", normal_form("raw"))
        .groupBy("normal_form")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("events"))
        .where(F.col("variants") >= 2)
    )


# --- approximate sketches ---------------------------------------------------------------------


def approx_distinct_agents_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct usable agents per event day from a HyperLogLog++ sketch per day
    (relative standard deviation ``rsd``); sketches merge map-side, so no agent set is
    ever shuffled."""
    return (
        events.where(F.col("ts").isNotNull() & is_usable(UA))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.approx_count_distinct(UA, rsd).cast("double").alias("approx_agents"))
    )


def approx_top_agents(
    events: DataFrame,
    report_share: float = 0.0075,
    items_tracked: int = 50_000,
) -> DataFrame:
    """Heavy agents and approximate row counts from one pass with a frequent-items sketch.

    Agents whose estimated count reaches ``report_share`` of all usable rows are reported.
    The sketch tracks ``items_tracked`` items, which bounds the count error far below the
    gap between the reporting thresholds; it grows with the number of agents that can
    qualify, which is ``1/report_share`` at most.
    """
    usable = events.where(is_usable(UA))
    most = math.ceil(1 / report_share) + 1
    found = frequent_items(usable, UA, most, max(items_tracked, 10 * most))
    items = found.select(F.col("total").alias("__n"), F.explode("items").alias("__it"))
    return items.where(F.col("__it.count") >= F.col("__n") * F.lit(report_share)).select(
        F.col("__it.item").alias("user_agent"),
        F.col("__it.count").cast("double").alias("approx_rows"),
    )


# --- parsing on events and against the stored lookup -------------------------------------------


def parse_event_agents(events: DataFrame, **skew) -> DataFrame:
    """Every event row with the parsed attributes of its own agent (NULL for blank agents).

    Each distinct usable agent is parsed once and joined back, rather than running the
    rule chain on every event (see ``lookup_join`` for the join strategy).
    """
    agents = events.where(is_usable(UA)).select(F.col(UA).alias("__key")).distinct()
    parsed = parse_agents(spread_for_parsing(agents), "__key")
    joined = lookup_join(events, parsed, UA, "__key", "left", **skew)
    return joined.select("id", "received_at", UA, *ATTRIBUTES)


def reparse_diff(lookup: DataFrame) -> DataFrame:
    """Stored attributes that a fresh parse under the current rules would change, one row
    per (stored row, column) that differs, with both values as text."""
    rows = lookup.select("user_agent", *ATTRIBUTES).distinct()
    fresh = parse_agents(spread_for_parsing(rows.select("user_agent").distinct()), "user_agent").select(
        "user_agent", *[F.col(a).alias("__new_" + a) for a in ATTRIBUTES]
    )
    both = rows.join(fresh, "user_agent")
    pairs = ", ".join(
        f"'{a}', CAST({a} AS STRING), CAST(__new_{a} AS STRING)" for a in ATTRIBUTES
    )
    long = both.select(
        "user_agent",
        F.expr(f"stack({len(ATTRIBUTES)}, {pairs}) AS (column_name, stored_value, parsed_value)"),
    )
    return long.where(~F.col("stored_value").eqNullSafe(F.col("parsed_value")))


# --- monitoring ------------------------------------------------------------------------------

OS_SHARE_DAILY_SQL = f"""
WITH d AS ({COUNTED_EVENTS_SQL}), c AS ({CHOSEN_LOOKUP_SQL}),
j AS (SELECT CAST(d.ts AS DATE) AS day, coalesce(c.device_os, 'Unknown') AS device_os,
             coalesce(split_part(c.device_os_version, '.', 1), 'Unknown') AS os_major
      FROM d LEFT JOIN c ON d.context_user_agent = c.user_agent WHERE d.ts IS NOT NULL)
SELECT day, device_os, os_major, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM j GROUP BY 1, 2, 3
"""


def os_share_daily(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily distinct events and shares by operating system family and major version
    (lookup attributes per agent; 'Unknown' for agents the lookup lacks)."""
    deduped = counted_events(events).where(F.col("ts").isNotNull())
    counts = _agent_counts(deduped, F.to_date("ts").alias("day"))
    labelled = _with_chosen(counts, lookup).select(
        "day",
        F.coalesce(F.col("device_os"), F.lit(UNKNOWN)).alias("device_os"),
        F.coalesce(F.split(F.col("device_os_version"), r"\.").getItem(0), F.lit(UNKNOWN)).alias("os_major"),
        "__n",
    )
    daily = labelled.groupBy("day", "device_os", "os_major").agg(F.sum("__n").alias("events"))
    return daily.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("day")))


LOOKUP_COVERAGE_DAILY_SQL = f"""
WITH k AS (SELECT DISTINCT user_agent FROM device_lookup),
j AS (SELECT CAST(t.received_at AS DATE) AS day, {UA_BLANK_SQL} AS blank,
             k.user_agent IS NOT NULL AS covered
      FROM tracks t LEFT JOIN k ON t.context_user_agent = k.user_agent
      WHERE t.received_at IS NOT NULL)
SELECT day, count(*) AS events,
       count(*) FILTER (WHERE covered) AS covered_events,
       count(*) FILTER (WHERE NOT covered AND NOT blank) AS missing_events,
       count(*) FILTER (WHERE blank) AS blank_events,
       CASE WHEN count(*) FILTER (WHERE NOT blank) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE covered) / count(*) FILTER (WHERE NOT blank) END AS coverage
FROM j GROUP BY 1
"""


def lookup_coverage_daily(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """How current the lookup is: per receipt day, received rows whose agent is a lookup
    key, usable rows whose agent is missing, blank rows, and the covered share of usable
    rows.  A falling coverage means the scheduled refresh is behind or stalled."""
    counts = _agent_counts(events.where(F.col("received_at").isNotNull()), F.to_date("received_at").alias("day"))
    keys = lookup.select(F.col("user_agent").alias("__key")).distinct().withColumn("__known", F.lit(True))
    joined = counts.join(keys, F.col("__ua") == F.col("__key"), "left")
    blank = ~is_usable("__ua")
    covered = F.col("__known").isNotNull()
    n = F.col("__n")
    daily = joined.groupBy("day").agg(
        F.sum(n).alias("events"),
        F.sum(F.when(covered, n).otherwise(0)).alias("covered_events"),
        F.sum(F.when(~covered & ~blank, n).otherwise(0)).alias("missing_events"),
        F.sum(F.when(blank, n).otherwise(0)).alias("blank_events"),
    )
    usable_rows = F.col("covered_events") + F.col("missing_events")
    return daily.withColumn(
        "coverage",
        F.when(usable_rows == 0, F.lit(None)).otherwise(F.col("covered_events") / usable_rows),
    )
