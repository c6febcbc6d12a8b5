"""Reports on visitors and customers: visits, funnels, audiences, returns, orders and devices.

All of them label event rows with attributes of the lookup row chosen for the row's agent.
None gathers a visitor's rows: rows are first reduced to one per visitor and span of time, so
a visitor who makes a third of all traffic is combined where the rows are read.  The DuckDB
SQL that states a report's exact result sits beside its function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uascope.operators.skew import join_measured, lookup_join
from uascope.plans.reports import CHOSEN_LOOKUP_SQL, EARLIEST_PLAUSIBLE_TS, UA, lookup_dimension
from uascope.schema import UNKNOWN

MINUTE = 60_000_000  # microseconds

CATEGORY_EVENTS_SQL = f"""
SELECT t.*, coalesce(c.device_category, 'Unknown') AS device_category
FROM tracks t LEFT JOIN ({CHOSEN_LOOKUP_SQL}) c ON t.context_user_agent = c.user_agent
"""


def labelled(rows: DataFrame, lookup: DataFrame, *attributes: str, agent: str = UA) -> DataFrame:
    """The rows with text attributes of the lookup row chosen for their agent, else Unknown."""
    joined = join_measured(rows, lookup_dimension(lookup), agent, "__key")
    return joined.select(*rows.columns, *(F.coalesce(a, F.lit(UNKNOWN)).alias(a) for a in attributes))


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def span_start(time: Column, length: int) -> Column:
    """Start of the fixed span of ``length`` microseconds that holds a time."""
    return micros(time) - F.pmod(micros(time), F.lit(length))


def week_of(time: Column) -> Column:
    """Monday of a time's week."""
    return F.trunc(F.to_date(time), "week")


def plausible(time: Column) -> Column:
    """Whether a time is present and not from a clock that was never set."""
    return time >= F.lit(EARLIEST_PLAUSIBLE_TS).cast("timestamp_ntz")


# --- visits ----------------------------------------------------------------------------------

VISITOR_SESSIONS_SQL = f"""
WITH e AS ({CATEGORY_EVENTS_SQL}),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS fresh
      FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY anonymous_id ORDER BY ts)),
s AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY anonymous_id ORDER BY ts) AS n FROM g),
t AS (SELECT *, min(ts) OVER (PARTITION BY anonymous_id, n) AS session_start FROM s)
SELECT anonymous_id, session_start, max(ts) AS session_end, count(DISTINCT id) AS events,
       count(DISTINCT context_user_agent) AS agents,
       min(device_category) FILTER (WHERE ts = session_start) AS device_category
FROM t GROUP BY 1, 2
"""


def visitor_sessions(events: DataFrame, lookup: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a visitor's events without a gap of more than ``gap_minutes``.

    Two events in one span of that length always share a visit.  So rows are reduced to one
    per visitor and span, and only those are put in order; their number follows the calendar
    and not the traffic of a visitor.  Events without a time or visitor are left out.
    """
    gap = gap_minutes * MINUTE
    timed = events.where("ts IS NOT NULL AND anonymous_id IS NOT NULL").select("anonymous_id", "id", UA, "ts")
    timed = timed.withColumn("span", span_start(F.col("ts"), gap))
    spans = labelled(timed.drop("id"), lookup, "device_category").groupBy("anonymous_id", "span").agg(
        F.min(F.struct("ts", "device_category")).alias("first"), F.max("ts").alias("last")
    )
    order = Window.partitionBy("anonymous_id").orderBy("span")
    silence = micros(F.col("first.ts")) - micros(F.lag("last").over(order))
    starts = spans.withColumn("opens", F.when(F.coalesce(silence > gap, F.lit(True)), F.col("first")))
    opening = F.last("opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    visits = starts.select("anonymous_id", "span", opening.alias("opening"))
    return (
        timed.join(visits, ["anonymous_id", "span"])
        .groupBy("anonymous_id", F.col("opening.ts").alias("session_start"), F.col("opening.device_category").alias("device_category"))
        .agg(F.max("ts").alias("session_end"), F.countDistinct("id").alias("events"), F.countDistinct(UA).alias("agents"))
        .select("anonymous_id", "session_start", "session_end", "events", "agents", "device_category")
    )


# --- funnel ----------------------------------------------------------------------------------

PURCHASE_STEPS = ("product viewed", "product added", "checkout started", "order completed")

DEVICE_PURCHASE_FUNNEL_SQL = f"""
WITH e AS (SELECT *, lower(trim(event, ' ')) AS step FROM ({CATEGORY_EVENTS_SQL}) WHERE ts IS NOT NULL),
a AS (SELECT anonymous_id, device_category, min(ts) AS t FROM e WHERE step = 'product viewed' GROUP BY 1, 2),
b AS (SELECT a.anonymous_id, a.device_category, min(e.ts) AS t FROM a JOIN e USING (anonymous_id, device_category)
      WHERE step = 'product added' AND e.ts >= a.t GROUP BY 1, 2),
c AS (SELECT b.anonymous_id, b.device_category, min(e.ts) AS t FROM b JOIN e USING (anonymous_id, device_category)
      WHERE step = 'checkout started' AND e.ts >= b.t GROUP BY 1, 2),
d AS (SELECT c.anonymous_id, c.device_category, min(e.ts) AS t FROM c JOIN e USING (anonymous_id, device_category)
      WHERE step = 'order completed' AND e.ts >= c.t GROUP BY 1, 2)
SELECT device_category, count(a.t) AS viewed, count(b.t) AS added, count(c.t) AS checkout, count(d.t) AS ordered,
       count(d.t) / count(a.t) AS order_rate
FROM a LEFT JOIN b USING (anonymous_id, device_category) LEFT JOIN c USING (anonymous_id, device_category)
LEFT JOIN d USING (anonymous_id, device_category) GROUP BY 1
"""


def event_name(event: Column) -> Column:
    """An event name without outer spaces and with A to Z in lower case."""
    return F.translate(F.trim(event), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def steps_reached(rows: DataFrame, keys: list[str], steps: int) -> DataFrame:
    """How many steps each key reaches in order, from rows with a time ``ts`` and a ``step`` from 1.

    Each minute of a key folds into a table that says, for every number of steps reached so
    far, how many are reached after it.  The tables of a key are then applied in order.  So no
    group grows beyond the distinct moments of a minute or the minutes of the calendar.
    """
    minute = span_start(F.col("ts"), MINUTE).alias("minute")
    seen = rows.groupBy(*keys, minute).agg(F.sort_array(F.collect_set(F.struct("ts", "step"))).alias("seen"))
    forward = lambda state, row: F.when(row["step"] == state + 1, row["step"]).otherwise(state)
    after = F.array(*(F.aggregate("seen", F.lit(reached), forward) for reached in range(steps + 1)))
    tables = seen.select(*keys, F.struct("minute", after.alias("after")).alias("table")).groupBy(*keys).agg(
        F.sort_array(F.collect_list("table")).alias("tables")
    )
    return tables.select(*keys, F.aggregate("tables", F.lit(0), lambda state, t: F.get(t["after"], state)).alias("reached"))


def device_purchase_funnel(events: DataFrame, lookup: DataFrame, steps: tuple[str, ...] = PURCHASE_STEPS) -> DataFrame:
    """Visitors per device category who view, add, check out and order, each at or after the last.

    Events without a time are left out, and so are categories in which nobody views a product.
    """
    number = reduce(lambda rest, k: F.when(F.col("name") == steps[k], k + 1).otherwise(rest), range(len(steps)), F.lit(None).cast("int"))
    named = events.where("ts IS NOT NULL").select("anonymous_id", UA, "ts", event_name(F.col("event")).alias("name"))
    rows = labelled(named.withColumn("step", number).where("step IS NOT NULL").drop("name"), lookup, "device_category")
    found = steps_reached(rows, ["device_category", "anonymous_id"], len(steps)).where("reached > 0")
    names = ("viewed", "added", "checkout", "ordered")
    counts = found.groupBy("device_category").agg(*(F.count_if(F.col("reached") > k).alias(name) for k, name in enumerate(names)))
    return counts.withColumn("order_rate", F.col("ordered") / F.col("viewed"))


# --- audiences -------------------------------------------------------------------------------

WEEKLY_AUDIENCE_ROLLUP_SQL = f"""
WITH c AS ({CHOSEN_LOOKUP_SQL}),
e AS (SELECT anonymous_id, context_user_agent AS ua, ts FROM tracks
      UNION ALL SELECT anonymous_id, context.user_agent, event_time FROM page_views),
l AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, anonymous_id,
             coalesce(device_category, 'Unknown') AS device_category, coalesce(device_os, 'Unknown') AS device_os,
             coalesce(device_browser, 'Unknown') AS device_browser
      FROM e LEFT JOIN c ON e.ua = c.user_agent WHERE ts IS NOT NULL AND is_bot IS NOT TRUE)
SELECT week, CAST(3 - grouping(device_category) - grouping(device_os) - grouping(device_browser) AS INT) AS level,
       device_category, device_os, device_browser, count(DISTINCT anonymous_id) AS visitors
FROM l GROUP BY GROUPING SETS ((week), (week, device_category), (week, device_category, device_os),
                               (week, device_category, device_os, device_browser))
"""

AUDIENCE_GROUPS = ("device_category", "device_os", "device_browser")


def weekly_audience_rollup(tracks: DataFrame, page_views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct human visitors per week: in all, and by category, then system, then browser.

    Rows are reduced to one per week, visitor and agent before the lookup is joined, and to
    one per week, group and visitor before the four levels are counted.
    """
    views = page_views.select("anonymous_id", F.col("context.user_agent").alias(UA), F.col("event_time").alias("ts"))
    seen = tracks.select("anonymous_id", UA, "ts").unionByName(views).where("ts IS NOT NULL")
    seen = seen.select("anonymous_id", UA, week_of(F.col("ts")).alias("week")).distinct()
    joined = join_measured(seen, lookup_dimension(lookup), UA, "__key").where("is_bot IS NOT TRUE")
    people = joined.select("week", "anonymous_id", *(F.coalesce(g, F.lit(UNKNOWN)).alias(g) for g in AUDIENCE_GROUPS)).distinct()
    levels = [
        F.struct(F.lit(n).alias("level"), *((F.col(g) if k < n else F.lit(None).cast("string")).alias(g) for k, g in enumerate(AUDIENCE_GROUPS)))
        for n in range(len(AUDIENCE_GROUPS) + 1)
    ]
    placed = people.select("week", "anonymous_id", F.explode(F.array(*levels)).alias("at")).select("week", "at.*", "anonymous_id")
    return placed.distinct().groupBy("week", "level", *AUDIENCE_GROUPS).agg(F.count("anonymous_id").alias("visitors"))


DEVICE_RETENTION_WEEKLY_SQL = f"""
WITH e AS (SELECT anonymous_id, ts, device_category, CAST(date_trunc('week', ts) AS DATE) AS week FROM ({CATEGORY_EVENTS_SQL})
           WHERE ts >= TIMESTAMP '2000-01-01' AND (received_at IS NULL OR ts <= received_at + INTERVAL 1 DAY)),
f AS (SELECT anonymous_id, min(ts) AS first FROM e GROUP BY 1),
c AS (SELECT anonymous_id, CAST(date_trunc('week', first) AS DATE) AS cohort_week, min(device_category) AS device_category
      FROM e JOIN f USING (anonymous_id) WHERE ts = first GROUP BY 1, 2),
n AS (SELECT cohort_week, c.device_category, CAST((week - cohort_week) // 7 AS INT) AS week_no, count(DISTINCT anonymous_id) AS visitors
      FROM e JOIN c USING (anonymous_id) GROUP BY 1, 2, 3)
SELECT *, visitors / first_value(visitors) OVER (PARTITION BY cohort_week, device_category ORDER BY week_no) AS share FROM n
"""


def device_retention_weekly(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Share of each week's new visitors who return in later weeks, by their first device category.

    Rows without a time, from before 2000 or dated over a day after their receipt are left out.
    """
    sound = plausible(F.col("ts")) & (F.col("received_at").isNull() | (F.col("ts") <= F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    rows = labelled(events.where(sound).select("anonymous_id", UA, "ts"), lookup, "device_category")
    weeks = rows.groupBy("anonymous_id", week_of(F.col("ts")).alias("week")).agg(F.min(F.struct("ts", "device_category")).alias("first"))
    first = F.min("first").over(Window.partitionBy("anonymous_id"))  # one row per active week
    cohorts = weeks.select("week", first.alias("first")).select(
        week_of(F.col("first.ts")).alias("cohort_week"), F.col("first.device_category").alias("device_category"), "week"
    )
    number = F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    counts = cohorts.groupBy("cohort_week", "device_category", number).agg(F.count("*").alias("visitors"))
    start = F.first("visitors").over(Window.partitionBy("cohort_week", "device_category").orderBy("week_no"))
    return counts.withColumn("share", F.col("visitors") / start)


# --- customers -------------------------------------------------------------------------------

CROSS_DEVICE_ORDER_PATHS_SQL = f"""
WITH c AS ({CHOSEN_LOOKUP_SQL}),
e AS (SELECT user_id, id, lower(trim(event, ' ')) AS event, context_user_agent AS ua, ts FROM tracks
      UNION ALL SELECT user_id, NULL, NULL, context.user_agent, event_time FROM page_views),
l AS (SELECT e.*, coalesce(device_category, 'Unknown') AS device_category FROM e LEFT JOIN c ON e.ua = c.user_agent
      WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '2000-01-01'),
f AS (SELECT user_id, min(ts) AS first FROM l GROUP BY 1),
k AS (SELECT user_id, min(device_category) AS first_category FROM l JOIN f USING (user_id) WHERE ts = first GROUP BY 1)
SELECT first_category, device_category AS order_category, count(DISTINCT id) AS orders, count(DISTINCT user_id) AS customers
FROM l JOIN k USING (user_id) WHERE event = 'order completed' GROUP BY 1, 2
"""


def cross_device_order_paths(tracks: DataFrame, page_views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders and customers by the device category that first brought the customer and the one ordered on.

    Only rows with a customer and a time since 2000 count.  Customers are found in both tables.
    """
    known = F.col("user_id").isNotNull() & plausible(F.col("ts"))
    ordered = F.coalesce(event_name(F.col("event")) == "order completed", F.lit(False))
    own = tracks.select("user_id", UA, "ts", F.when(ordered, F.col("id")).alias("order_id"), ordered.alias("ordered")).where(known)
    views = page_views.select("user_id", F.col("context.user_agent").alias(UA), F.col("event_time").alias("ts")).where(known)
    views = views.select("*", F.lit(None).cast("string").alias("order_id"), F.lit(False).alias("ordered"))
    rows = labelled(own.unionByName(views), lookup, "device_category")
    first = rows.groupBy("user_id").agg(F.min(F.struct("ts", "device_category")).alias("first"))
    first = first.select(F.col("user_id").alias("customer"), F.col("first.device_category").alias("first_category"))
    orders = rows.where("ordered").select("user_id", "order_id", F.col("device_category").alias("order_category")).distinct()
    return lookup_join(orders, first, "user_id", "customer", "inner").groupBy("first_category", "order_category").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("user_id").alias("customers")
    )


NEW_DEVICE_SIGN_INS_SQL = f"""
WITH d AS (SELECT user_id, device_browser, device_os, device_brand, device_model, min(received_at) AS first_seen
           FROM tracks JOIN ({CHOSEN_LOOKUP_SQL}) c ON context_user_agent = c.user_agent
           WHERE user_id IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY user_id ORDER BY first_seen) - 1 AS known_devices FROM d QUALIFY known_devices > 0
"""

DEVICE = ("device_browser", "device_os", "device_brand", "device_model")


def new_device_sign_ins(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each further device on which a customer turns up, with its first receipt and the number known before.

    A device is a browser, system, maker and model; versions do not count.  Rows without a
    customer, a receipt time or a lookup row are left out.
    """
    seen = events.where("user_id IS NOT NULL AND received_at IS NOT NULL").groupBy("user_id", UA).agg(F.min("received_at").alias("first_seen"))
    devices = join_measured(seen, lookup_dimension(lookup), UA, "__key", "inner").groupBy("user_id", *DEVICE).agg(F.min("first_seen").alias("first_seen"))
    earlier = F.rank().over(Window.partitionBy("user_id").orderBy("first_seen")).cast("bigint") - 1
    return devices.withColumn("known_devices", earlier).where("known_devices > 0")


# --- arrivals --------------------------------------------------------------------------------

LATE_ARRIVAL_COMPLETENESS_SQL = f"""
WITH a AS (SELECT CAST(ts AS DATE) AS day, device_category, id, min(received_at) AS arrival FROM ({CATEGORY_EVENTS_SQL})
           WHERE ts >= TIMESTAMP '2000-01-01' AND ts <= received_at GROUP BY 1, 2, 3),
n AS (SELECT day, device_category, CAST(CAST(arrival AS DATE) - day AS INT) AS days_late, count(*) AS arrived FROM a GROUP BY 1, 2, 3)
SELECT *, CAST(sum(arrived) OVER w AS BIGINT) AS arrived_so_far,
       sum(arrived) OVER w / sum(arrived) OVER (PARTITION BY day, device_category) AS complete
FROM n WINDOW w AS (PARTITION BY day, device_category ORDER BY days_late)
"""


def late_arrival_completeness(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """How much of each day's events by device category had arrived after how many days.

    An event arrives at its first receipt.  Rows without one of the two times, from before
    2000 or dated after their receipt are left out.
    """
    sound = plausible(F.col("ts")) & (F.col("ts") <= F.col("received_at"))
    rows = labelled(events.where(sound).select("id", UA, "ts", "received_at"), lookup, "device_category")
    arrivals = rows.groupBy(F.to_date("ts").alias("day"), "device_category", "id").agg(F.min("received_at").alias("arrival"))
    late = F.datediff(F.to_date("arrival"), "day").alias("days_late")
    counts = arrivals.groupBy("day", "device_category", late).agg(F.count("*").alias("arrived"))
    group = Window.partitionBy("day", "device_category")
    so_far = F.sum("arrived").over(group.orderBy("days_late").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("*", so_far.alias("arrived_so_far"), (so_far / F.sum("arrived").over(group)).alias("complete"))


# --- product names ---------------------------------------------------------------------------

PRODUCT_NAME_WATCH_SQL = r"""
WITH e AS (SELECT context_user_agent AS ua, anonymous_id, CAST(received_at AS DATE) AS day FROM tracks
           UNION ALL SELECT context.user_agent, anonymous_id, received_day FROM page_views),
n AS (SELECT DISTINCT ua, lower(regexp_extract(piece, '^([A-Za-z0-9_.-]+)/[0-9]', 1)) AS product
      FROM (SELECT ua, unnest(regexp_split_to_array(ua, '[ \t\r\n(),;]')) AS piece
            FROM (SELECT ua FROM e UNION SELECT user_agent FROM device_lookup))
      WHERE regexp_matches(piece, '^[A-Za-z0-9_.-]+/[0-9]')),
l AS (SELECT DISTINCT product FROM n JOIN device_lookup ON ua = user_agent)
SELECT product, count(DISTINCT ua) AS agents, count(DISTINCT anonymous_id) AS visitors, min(day) AS first_day,
       product IN (SELECT product FROM l) AS in_lookup
FROM n JOIN e USING (ua) GROUP BY 1
"""

PRODUCT = r"(?:^|[ \t\r\n(),;])([A-Za-z0-9_.-]++)/[0-9]"


def product_names(agent: Column) -> Column:
    """The distinct product names in an agent string, in lower case, such as ``firefox`` of ``Firefox/124.0``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(agent, F.lit(PRODUCT), F.lit(1)), event_name))


def product_name_watch(tracks: DataFrame, page_views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Product names inside user agents with their agents, visitors and first day of receipt.

    ``in_lookup`` tells whether the lookup has an agent that names the product.  Agents and
    visitors are counted apart, each from distinct rows, so no task holds agent texts once for
    every product and visitor.
    """
    own = tracks.select(F.col(UA).alias("agent"), "anonymous_id", F.to_date("received_at").alias("day"))
    views = page_views.select(F.col("context.user_agent").alias("agent"), "anonymous_id", F.col("received_day").alias("day"))
    seen, product = own.unionByName(views).where("agent IS NOT NULL"), F.explode(product_names(F.col("agent"))).alias("product")
    agents = seen.select("agent").distinct().select(product).groupBy("product").agg(F.count("*").alias("agents"))
    met = seen.groupBy("agent", "anonymous_id").agg(F.min("day").alias("day")).select("anonymous_id", "day", product)
    met = met.groupBy("product", "anonymous_id").agg(F.min("day").alias("day"))
    visitors = met.groupBy("product").agg(F.count("anonymous_id").alias("visitors"), F.min("day").alias("first_day"))
    known = lookup.select(F.explode(product_names(F.col("user_agent"))).alias("product")).distinct().withColumn("known", F.lit(True))
    return agents.join(visitors, "product").join(known, "product", "left").select(
        "product", "agents", "visitors", "first_day", F.coalesce("known", F.lit(False)).alias("in_lookup")
    )
