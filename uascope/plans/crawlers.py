"""Find visitors that behave like crawlers although none of their agents says so.

Declared crawlers show how automated traffic behaves: its pace, its hours, how it changes agents
and addresses, how broadly it reads.  The other visitors are not known to be people; some of
them are the crawlers wanted here.  So a classifier first learns to tell declared crawlers from
all others, and its answers are then divided by what it gives declared crawlers that it did not
learn from.  That turns "how likely is a declaration" into "how likely is a crawler" (Elkan and
Noto, 2008), as long as crawlers that declare themselves behave like those that don't.

Each visitor is one row of sums and sketches, combined where the events are read, so a crawler
that makes a third of all traffic never has its events gathered.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.operators.skew import join_measured
from uascope.plans.reports import UA, lookup_dimension
from uascope.session import ensure_checkpoint_dir, work_path

TRAITS = ("volume", "pace", "hours", "agents_per_event", "addresses_per_event", "pages_per_event", "signed_in")
FOLDS = 5  # one visitor in so many is kept from training, to calibrate and to measure recall


def visitor_behaviour(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per visitor: what it did, the traits in ``TRAITS``, and whether it ever declared
    itself a crawler.

    Distinct values are estimated by mergeable sketches, nearly exact for small numbers.  Repeated
    deliveries of an event count once.  Rows without a visitor are left out; an agent that the
    lookup lacks declares nothing.
    """
    rows = events.where("anonymous_id IS NOT NULL").select(
        "anonymous_id", "id", "user_id", "context_ip", "context_page_path", UA, "ts"
    )
    known = join_measured(rows, lookup_dimension(lookup), UA, "__key")
    distinct = lambda column: F.approx_count_distinct(column, 0.05)
    per_event = lambda count: F.least(F.col(count) / F.col("events"), F.lit(1.0))
    found = known.groupBy("anonymous_id").agg(
        distinct("id").alias("events"),
        distinct(UA).alias("agents"),
        distinct("context_ip").alias("addresses"),
        distinct("context_page_path").alias("pages"),
        distinct(F.date_trunc("hour", "ts")).alias("active_hours"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("ts")))).alias("hours_of_day"),
        F.avg(F.col("user_id").isNotNull().cast("double")).alias("signed_in"),
        F.max(F.coalesce("is_bot", F.lit(False))).alias("declared"),
    )
    return found.withColumns({
        "events": F.greatest("events", F.lit(1)),
        "hours_of_day": F.coalesce("hours_of_day", F.lit(0)),
    }).withColumns({
        "volume": F.log1p("events"),
        "pace": F.log1p(F.col("events") / F.greatest("active_hours", F.lit(1))),
        "hours": F.col("hours_of_day") / 24,
        "agents_per_event": per_event("agents"),
        "addresses_per_event": per_event("addresses"),
        "pages_per_event": per_event("pages"),
    })


def crawler_probabilities(behaviour: DataFrame) -> DataFrame | None:
    """The visitors with ``probability`` of being a crawler and ``held_out``, whether the
    classifier did not learn from them.  None where too few crawlers declare themselves to
    learn from some and calibrate on others.
    """
    ensure_checkpoint_dir(behaviour.sparkSession)
    fold = F.pmod(F.xxhash64("anonymous_id"), F.lit(FOLDS)) == 0
    visitors = behaviour.withColumns({"held_out": fold, "label": F.col("declared").cast("double")}).checkpoint(eager=True)
    groups = {(r["held_out"], r["declared"]) for r in visitors.select("held_out", "declared").distinct().collect()}
    if not groups >= {(False, True), (False, False), (True, True)}:
        return None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(TRAITS), outputCol="raw_traits"),
        StandardScaler(inputCol="raw_traits", outputCol="traits", withMean=True),
        LogisticRegression(featuresCol="traits", probabilityCol="chances", regParam=1e-3),
    ]).fit(visitors.where("NOT held_out"))
    # A fitted model holds its training summary and so the session, which can't be sent to
    # executors once a query has observed metrics.  The stored model is only what it learnt.
    stored = work_path(behaviour.sparkSession, "crawler-model")
    model.write().save(stored)
    model = PipelineModel.load(stored)
    declares = vector_to_array("chances")[1]
    scored = model.transform(visitors).withColumn("declares", declares)
    usual = scored.where("held_out AND declared").agg(F.avg("declares")).first()[0]
    return scored.withColumn("probability", F.least(F.col("declares") / usual, F.lit(1.0))).select(*behaviour.columns, "held_out", "probability")


def held_out_rates(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row that says how far to trust a threshold: the share of declared crawlers that it
    finds (``recall``) and of other visitors that it reports (``reported``), among visitors that
    the classifier did not learn from."""
    over = (F.col("probability") >= threshold).cast("double")
    return scored.where("held_out").agg(
        F.avg(F.when(F.col("declared"), over)).alias("recall"), F.avg(F.when(~F.col("declared"), over)).alias("reported")
    )


def detect_undeclared_bots(events: DataFrame, lookup: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Visitors without a declared crawler agent that are crawlers with ``threshold`` or more.

    Each row has what the visitor did, its probability, and the two rates of
    :func:`held_out_rates`, the same in all rows.  Without declared crawlers there is nothing to
    learn from, and the result is empty.
    """
    shown = ["anonymous_id", "events", "agents", "addresses", "pages", "active_hours", "hours_of_day"]
    behaviour = visitor_behaviour(events, lookup)
    scored = crawler_probabilities(behaviour)
    if scored is None:
        nothing = F.lit(None).cast("double")
        return behaviour.where("false").select(*shown, *(nothing.alias(c) for c in ("probability", "recall", "reported")))
    rates = held_out_rates(scored, threshold).first()
    found = scored.where(~F.col("declared") & (F.col("probability") >= threshold))
    return found.select(*shown, "probability", *(F.lit(rates[c]).cast("double").alias(c) for c in ("recall", "reported")))
