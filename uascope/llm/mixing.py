"""Weight documents so that a corpus reaches target shares of its domains.

A labelled table names the domain of some documents.  A naive Bayes classifier learned from
it gives every document a soft membership in each domain.  Projected gradient descent then
finds a nonnegative rate for every document, so that the expected tokens of each domain meet
their targets while rates stay as near to 1 as they can.

Only the token totals by domain, a handful of numbers, reach the driver in each step.  A
document's rate follows from its memberships and the steps so far, so no state is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.quality import SYMBOLS
from uascope.llm.text import count_of, let, lower_ascii, plain, stage, words

TELLING = 4  # a trait is used if it is so many times as frequent inside a domain as outside


def _traits(text: Column) -> Column:
    """The distinct words of a text and coarse traits of its form, as strings."""

    def traits(w: Column) -> Column:
        distinct = F.array_distinct(w)
        tenths = lambda name, part: F.concat(F.lit(f"\x1f{name}:"), F.least(F.floor(10 * part / F.greatest(F.size(w), F.lit(1))), F.lit(10)).cast("string"))
        form = F.array(tenths("distinct", F.size(distinct)), tenths("symbols", count_of(text, SYMBOLS)))
        return F.struct(F.size(w).cast("long").alias("n_tokens"), F.concat(distinct, form).alias("traits"))

    return let(words(lower_ascii(text)), traits)


def learn_domains(docs, labels, id_col, text_col, domain_col, training_rows, traits_kept) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """The log probability of a text without telling traits, by domain, and what each trait adds.

    Learns from at most ``training_rows`` labelled documents, picked by a hash of their id,
    and keeps ``traits_kept`` traits for each domain.
    """
    named = labels.where(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain"))
    chosen = F.broadcast(named.orderBy(F.xxhash64("id"), "id", "domain").limit(training_rows))
    known = docs.select(F.col(id_col).alias("id"), plain(F.col(text_col)).alias("text")).join(chosen, "id")
    known = stage(known.select("domain", _traits(F.col("text"))["traits"].alias("traits")), "labelled")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    if not total:
        return {}, {}
    order = sorted(sizes)
    each = known.select("domain", F.explode("traits").alias("trait")).groupBy("trait").agg(
        F.count("*").alias("all"), *(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(order))
    )
    each = stage(each.where("all >= 3"), "traits")
    kept: dict[str, dict[str, float]] = {}
    for k, d in enumerate(order):
        inside = (F.col(f"n{k}") + 0.5) / (sizes[d] + 1)
        outside = (F.col("all") - F.col(f"n{k}") + 0.5) / (total - sizes[d] + 1)
        told = F.log(inside / outside)
        telling = each.where(told >= math.log(TELLING)).orderBy((F.col(f"n{k}") * told).desc(), "trait")
        for r in telling.limit(traits_kept).collect():
            kept[r["trait"]] = {x: (r[f"n{j}"] + 0.5) / (sizes[x] + 1) for j, x in enumerate(order)}
    # A text without any of these traits is evidence too: start from their absence, and let each
    # trait found exchange its absence for its presence.
    absent = {d: math.log(sizes[d] / total) + sum(math.log(1 - p[d]) for p in kept.values()) for d in order}
    return absent, {t: {d: math.log(x / (1 - x)) for d, x in p.items()} for t, p in kept.items()}


def memberships(docs, labels, id_col="doc_id", text_col="text", domain_col="domain", training_rows=20_000, traits_kept=40, beside=()) -> DataFrame:
    """Each document's id, tokens and posterior of every domain (a map that adds up to 1).

    ``beside`` are more columns of the result, as expressions over ``docs``.
    """
    priors, likelihoods = learn_domains(docs, labels, id_col, text_col, domain_col, training_rows, traits_kept)
    rows = docs.select(F.col(id_col).alias("doc_id"), _traits(plain(F.col(text_col))).alias("found"), *beside)
    kept = [c for c in rows.columns if c != "found"]
    if not priors:
        empty = F.create_map().cast("map<string,double>")
        return stage(rows.select(*kept, "found.n_tokens", empty.alias("posterior")), "memberships")
    traits = sorted(likelihoods)
    told = F.array_intersect(F.col("found")["traits"], F.array(*map(F.lit, traits)))
    scores = {}
    for d, prior in priors.items():
        table = F.map_from_arrays(F.array(*map(F.lit, traits)), F.array(*(F.lit(likelihoods[t][d]) for t in traits)))
        scores[d] = lambda hits, table=table, prior=prior: F.aggregate(hits, F.lit(prior), lambda s, t: s + F.element_at(table, t))
    logs = let(told, lambda hits: F.array(*(score(hits) for score in scores.values())))
    odds = let(logs, lambda x: F.transform(x, lambda s: F.exp(s - F.array_max(x))))
    shares = let(odds, lambda x: F.transform(x, lambda s: s / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))
    posterior = F.map_from_arrays(F.array(*map(F.lit, scores)), shares)
    return stage(rows.select(*kept, "found.n_tokens", posterior.alias("posterior")), "memberships")


def fit_rates(members: DataFrame, targets: dict[str, float], tokens: float | None = None, pull: float = 1e-3, tolerance: float = 1e-3, steps: int = 60) -> DataFrame:
    """Add the column ``rate``: how often each document should be used.

    ``targets`` are relative weights of the domains.  ``tokens`` is the wanted total; by
    default the domain with the greatest target (the first by name, if several have it) is used
    once as it is, however many tokens the others have: documents that are more likely in none
    of the other targets keep a rate of exactly 1, and the others make up the shares.  A target
    domain without any token is left out, and a domain without a target is not weighed.
    ``pull`` weighs the distance of the rates from 1.  Descent stops when every domain is
    within ``tolerance`` of the total, or comes no nearer.
    """
    share = lambda d: F.coalesce(F.try_element_at("posterior", F.lit(d)), F.lit(0.0))

    def sums(rate: Column, domains: list[str]) -> list[float]:
        found = members.agg(F.lit(0), *(F.sum(rate * F.col("n_tokens") * share(d)) for d in domains)).first()
        return [float(x or 0) for x in found[1:]]

    supplied = {d: s for d, s in zip(sorted(targets), sums(F.lit(1.0), sorted(targets))) if s > 0}
    order, supply, weight = list(supplied), list(supplied.values()), sum(targets[d] for d in supplied)
    if not weight:
        return members.withColumn("rate", F.lit(1.0))
    main = max(order, key=targets.get)
    part = [share(d) for d in order]
    calm = sum((p for p, d in zip(part, order) if d != main), F.lit(0.0)) <= 0.5
    gradients: list[list[float]] = []

    def rate() -> Column:
        if not gradients:
            return F.lit(1.0)
        past = F.array(*(F.array(*map(F.lit, g)) for g in gradients))
        turn = lambda g: sum((p * g[k] for k, p in enumerate(part)), F.lit(0.0))
        moved = F.aggregate(past, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - turn(g) - pull * (r - 1)))
        return moved if tokens else F.when(calm, 1.0).otherwise(moved)

    before = [0.0] * len(order)
    for _ in range(steps):
        reached = sums(rate(), order)
        total = tokens or reached[order.index(main)] * weight / targets[main]
        goal = [total * targets[d] / weight for d in order]
        if any(all(abs(a - b) <= most * total for a, b in zip(reached, other)) for other, most in ((goal, tolerance), (before, tolerance / 100))):
            break
        before = reached
        # Divided by the domain's own supply, the largest curvature is 1, and so is the step.
        gradients.append([(a - b) / s for a, b, s in zip(reached, goal, supply)])
    return members.withColumn("rate", rate())


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", beside: tuple[Column, ...] = (), **fit) -> DataFrame:
    """Each document's id, tokens, posterior, rate and copies, with the columns ``beside`` them.

    ``copies`` is the rate rounded down or up; a hash of the id decides, so that copies add up
    to the rates in expectation, however small a rate is.
    NULL and empty texts have no tokens and follow the priors.  Without any labelled document
    every posterior is empty and every rate 1.  Rows that repeat an id share its hash.
    """
    rated = fit_rates(memberships(docs, labels, id_col, text_col, beside=beside), targets, **fit)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.withColumn("copies", copies.cast("int"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents, each as often as its copies say, with the columns they came with.

    Rows that repeat an id all get the most copies that any of them has.
    """
    # The rows are stored beside their memberships, so that no join has to bring them together.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rates = mixing_rates(docs, labels, targets, id_col, beside=(row,), **settings)
    most = rates.groupBy("doc_id").agg(F.min("copies").alias("least"), F.max("copies").alias("most")).where("least < most")
    most = stage(most.select(F.col("doc_id").alias("id"), "most"), "uneven-copies")
    joined = rates.join(most, rates["doc_id"].eqNullSafe(most["id"]), "left").select("row", F.coalesce("most", "copies").alias("copies"))
    return joined.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
