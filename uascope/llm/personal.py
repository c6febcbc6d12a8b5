"""Find personal data by weak supervision: labellers vote on spans, and a classifier decides.

Patterns propose spans; a name is proposed by a known given name or by what stands before it.
Three labellers vote on each: the strict format of its kind (check digits for an IBAN, no word
such as Street for a name), a gazetteer of names, domains and country codes, and cue words just
before the span.  No span
is labelled by hand: expectation-maximisation over the counts of vote patterns estimates how
often each labeller is right and how likely each pattern is personal data.  A logistic
classifier over votes and shape learns from those likelihoods and has the last word on the
loose kinds.  Spans of the strict kinds (email, ip, card and phone) always stay.

Texts are read once, by Spark expressions only.  The driver sees a table of counts whose
size is bounded by the number of kinds, votes and shapes.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import SPANS, find_spans, let, lower_ascii, plain, running, stage, substrings

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Frequent given names, top-level domains and IBAN countries, in lower case.
GIVEN_NAMES = (
    "james mary john patricia robert jennifer michael linda william elizabeth david barbara richard susan thomas sarah "
    "charles karen daniel lisa matthew nancy anthony betty mark sandra steven ashley paul emily andrew donna joshua michelle "
    "kevin carol brian amanda george melissa edward deborah ronald stephanie timothy rebecca jason laura jeffrey helen ryan "
    "anna peter hans klaus ursula monika stefan sabine andreas petra wolfgang claudia jürgen birgit martin heike "
    "pierre marie jean claire antoine sophie nicolas isabelle philippe nathalie françois catherine luc camille "
    "carlos maria jose ana luis carmen juan isabel miguel lucia javier elena pedro pilar diego rosa "
    "giovanni giulia marco francesca joao ines piotr agnieszka ivan olga wei li yuki hiroshi mohammed fatima ahmed priya raj"
).split()
DOMAINS = "com org net edu gov io co de fr es uk eu".split()
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split()


class Kind(NamedTuple):
    """What proposes a span, what keeps it, and what the three labellers look for."""

    name: str
    pattern: str
    strict: str
    known: str
    cues: str


_NAMES = "|".join(n.capitalize() for n in GIVEN_NAMES)
# What stands just before a name, and capitalised words that are part of no name.
_ADDRESSED = r"(?<=(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20|(?:Herr|Frau|Dear|Señor|Señora|Monsieur|Madame)\x20|(?:[Nn]ame|[Ss]igned|[Rr]egards)[:,]?\x20)"
_NO_NAMES = (
    "Sir|Madam|Customer|Team|Friend|Friends|All|The|This|And|Street|Road|Avenue|Park|Square|Bridge|River|Lake|Island|County|City|"
    "University|College|School|Hospital|Church|Company|Bank|Hotel|Museum|January|February|March|April|May|June|July|August|"
    "September|October|November|December|Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"
)
# A proposal of the first four kinds needs its checks as well; see ``_holds``.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@.*\.[A-Za-z]{2,}$",
        rf"(?i)\.(?:{'|'.join(DOMAINS)})$",
        "mail|contact|write|reply",
    ),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"^{OCTET}(?:\.{OCTET}){{3}}$", r"^(?!0|127\.|255)", "ip|host|address|server|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"^[0-9 -]{13,23}$", r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[1-9]", r"^\+(?:1|3[0-9]|4[0-9]|5[1-8])", "tel|phone|call|fax|mobile|cell"),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])", r"^\(?[2-9]", r"^\(?(?:[2-9][0-8][0-9])", "tel|phone|call|fax|mobile|cell"),
    Kind("tax_id", r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^(?!000|666|9)", r"^(?!.*-00-|.*-0000$)", "ssn|social|security|tax"),
    Kind("iban", r"(?=[A-Z]{2}[0-9])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", "", rf"^(?i:{'|'.join(IBAN_COUNTRIES)})", "iban|account|konto|compte|cuenta|bank"),
    Kind(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}+\x20\p{{Lu}}\p{{Ll}})(?<!\p{{L}})(?:(?:{_NAMES})|{_ADDRESSED}\p{{Lu}}\p{{Ll}}++)\x20\p{{Lu}}\p{{Ll}}++(?!\p{{L}})",
        rf"^(?!(?:.*\x20)?(?:{_NO_NAMES})(?:\x20|$))",
        rf"^(?:{_NAMES})\x20",
        "name|mr|mrs|ms|dr|prof|dear|herr|frau|signed|regards",
    ),
)
STRICT = tuple(k.name for k in KINDS[:4])
JUDGED = f"array<struct<span:{SPANS[6:-1]},key:string>>"
BEFORE = 30  # characters before a span in which cue words count


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(KINDS[1].strict)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _iban_checks(value: Column) -> Column:
    """Whether the check digits of an IBAN are right: with its first four characters moved to the
    end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    characters = F.regexp_extract_all(F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)), F.lit("."), F.lit(0))
    read = lambda c: F.when(F.ascii(c) <= 57, F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(characters, F.lit(0), lambda rest, c: (rest * F.when(F.ascii(c) <= 57, 10).otherwise(100) + read(c)) % 97) == 1


def propose(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's proposed spans, with the votes and the shape of each as a short key."""
    text = F.col("text")

    def judged(rank: int, kind: Kind) -> Column:
        spans = F.filter(find_spans(text, kind.name, rank, kind.pattern), lambda s: _holds(kind.name, s["value"]))

        def key(s: Column, cue: Column) -> Column:
            before = lower_ascii(cue)
            form = _iban_checks(s["value"]) if kind.name == "iban" else s["value"].rlike(kind.strict)
            votes = (form, s["value"].rlike(kind.known), before.rlike(rf"(?:^|[^a-z])(?:{kind.cues})[^a-z]"))
            wide = F.length(s["value"]) > 16
            return F.concat(F.lit(f"{kind.name}:"), *(v.cast("int").cast("string") for v in (*votes, wide)))

        def judge(found: Column) -> Column:
            near = F.transform(found, lambda s: F.struct(F.greatest(s["start"] - BEFORE, F.lit(0)).alias("start"), s["start"].alias("stop")))
            return F.zip_with(found, substrings(text, near), lambda s, cue: F.struct(s.alias("span"), key(s, cue).alias("key")))

        judged_spans = let(spans, judge)
        needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "name": F.lit(True)}
        possible = needed.get(kind.name, F.col("has_digits"))
        return F.coalesce(F.when(possible, judged_spans), F.array().cast(JUDGED))

    rows = docs.select(F.col(id_col).alias("doc_id"), plain(F.col(text_col)).alias("text"))
    rows = rows.withColumn("has_digits", text.rlike("[0-9]"))
    found = F.concat(*(judged(k, kind) for k, kind in enumerate(KINDS)))
    return stage(rows.select("doc_id", found.alias("found")), "proposed-spans")


def estimate_reliability(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely each key is personal data, by expectation-maximisation over its votes.

    Every kind has its own share of true spans; the labellers' rates of hits and false alarms
    hold for all kinds, and start from the belief that they are mostly right.
    """
    hit, alarm = [0.8] * 3, [0.2] * 3
    share = {key.split(":")[0]: 0.5 for key in counts}
    likely: dict[str, float] = {}
    for _ in range(rounds):
        for key in counts:
            kind, marks = key.split(":")
            odds = share[kind] / (1 - share[kind])
            for k in range(3):
                odds *= hit[k] / alarm[k] if marks[k] == "1" else (1 - hit[k]) / (1 - alarm[k])
            likely[key] = odds / (1 + odds)
        for kind in share:
            own = [(n, likely[key]) for key, n in counts.items() if key.startswith(f"{kind}:")]
            share[kind] = (1 + sum(n * p for n, p in own)) / (2 + sum(n for n, _ in own))
        for k in range(3):
            yes = [(n, likely[key]) for key, n in counts.items() if key.split(":")[1][k] == "1"]
            true, false = sum(n * likely[key] for key, n in counts.items()), sum(n * (1 - likely[key]) for key, n in counts.items())
            hit[k] = min(0.99, (4 + sum(n * p for n, p in yes)) / (5 + true))
            alarm[k] = max(0.01, (1 + sum(n * (1 - p) for n, p in yes)) / (5 + false))
    return likely


def train_classifier(counts: dict[str, int], likely: dict[str, float], steps: int = 500) -> dict[str, float]:
    """A logistic classifier of votes, shape and kind; gives the probability of every key."""
    kinds = sorted({key.split(":")[0] for key in counts})
    keys = [f"{kind}:{''.join(marks)}" for kind in kinds for marks in itertools.product("01", repeat=4)]
    traits = lambda key: [4 + kinds.index(key.split(":")[0]), *(k for k in range(4) if key.split(":")[1][k] == "1")]
    weights, total = [0.0] * (4 + len(kinds)), sum(counts.values())
    predict = lambda key: 1 / (1 + math.exp(-sum(weights[k] for k in traits(key))))
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for key, n in counts.items():
            error = n / total * (predict(key) - likely[key])
            for k in traits(key):
                slope[k] += error
        weights = [w - s for w, s in zip(weights, slope)]
    return {key: predict(key) for key in keys}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Each row's id and ``spans``: personal data by start, where kinds may overlap.

    NULL, empty and blank texts have no spans.  Every row is judged by its own text, so rows
    may repeat an id or lack one.
    """
    proposed = propose(docs, id_col, text_col)
    keys = proposed.select(F.explode("found.key").alias("key")).groupBy("key").count()
    counts = {r["key"]: r["count"] for r in keys.collect()}
    chance = train_classifier(counts, estimate_reliability(counts)) if counts else {}
    accepted = [key for key, p in chance.items() if p >= threshold or key.split(":")[0] in STRICT]
    kept = F.filter("found", lambda x: x["key"].isin(accepted)) if accepted else F.slice("found", 1, 0)
    spans = F.sort_array(F.transform(kept, lambda x: x["span"]))

    def outer(found: Column) -> Column:
        """Without the loose spans that lie inside a strict one; at one start, strict spans come first."""
        strict = lambda s: s["kind"].isin(*STRICT)
        reached = running(F.transform(found, lambda s: F.when(strict(s), s["stop"]).otherwise(0)), F.greatest)
        return let(reached, lambda at: F.filter(found, lambda s, k: strict(s) | (s["stop"] > F.get(at, k))))

    return proposed.select("doc_id", let(spans, outer).cast(SPANS).alias("spans"))
