"""Find credentials in text through an inverted index of trigrams.

Each rule is a regular expression.  From its syntax tree follow alternatives of trigrams,
one of which every match must contain whole (``AKIA...`` needs AKI and KIA).  The index
lists the documents of every trigram that a rule asks for; intersecting the lists gives the
candidates of a rule, and only those are searched with the expression.  A rule without any
necessary trigram, such as a run of hex digits, searches every text.
"""

from __future__ import annotations

from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import SPANS, find_spans, lower_ascii, mask_spans, plain, stage


class Rule(NamedTuple):
    """A kind of secret: its pattern, and a pattern that a match must also have in it."""

    kind: str
    pattern: str
    also: str = ""


# A key block runs to its END line.  Without one, it runs over the header lines and the base64
# lines that follow, of which the last two may be short.  Line breaks may be written as \n.
# The loops are possessive, so that long keys need no deep stack.
KEY_NAME = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
LINE_BREAK = r"(?:[\x20\t]*+(?:[\r\n]|\\[rn]))++[\x20\t]*+"
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_NAME}(?:[^-]*+(?:-{{1,4}}(?!-)[^-]*+)*+-----END {KEY_NAME}"
    rf"|(?:{LINE_BREAK}[A-Za-z-]+:\x20[^\r\n\\]*+)*+(?:(?:{LINE_BREAK}|\x20)[A-Za-z0-9+/=]{{40,}}+)*+"
    rf"(?:{LINE_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\]|$))){{0,2}}+)"
)

# Public formats of common credentials.  The first three are generic.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
MOST_STRINGS = 64  # alternatives are followed up to this number; beyond it a part counts as unknown


def _literal_sets(tree) -> list[set[str] | None]:
    """The parts of a pattern in order: the strings that a part can be, or None if too many."""
    parts: list[set[str] | None] = []
    for code, value in tree:
        if code is syntax.LITERAL:
            parts.append({chr(value).lower()})
        elif code is syntax.IN and all(c is syntax.LITERAL for c, _ in value):
            parts.append({chr(v).lower() for _, v in value})
        elif code is syntax.SUBPATTERN:
            parts += _literal_sets(value[3])
        elif code is syntax.BRANCH:
            whole = [_joined(_literal_sets(branch)) for branch in value[1]]
            parts.append(None if None in whole else set().union(*whole))
        elif code is syntax.MAX_REPEAT and value[1] == 1:
            inner = _joined(_literal_sets(value[2]))
            parts.append(None if inner is None else inner | {""})
        else:
            parts.append(None)
    return parts


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    found = {""}
    for part in parts:
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams; every match contains all trigrams of one of them.

    The query comes from the run of parts that demands most.  An empty list means that no
    trigram is necessary.
    """
    runs: list[set[str]] = [{""}]
    for part in _literal_sets(parser.parse(pattern)):
        if part is None:
            runs.append({""})
        elif len(runs[-1]) * len(part) > MOST_STRINGS:
            runs.append(part)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in part}
    best = max(runs, key=lambda run: min(len(s) for s in run))
    return [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(best)] if min(map(len, best)) >= 3 else []


def build_index(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams, in the shared work folder."""
    text = lower_ascii(plain(F.col(text_col)))
    lower = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return stage(lower.select("doc_id", F.explode(present).alias("trigram")).distinct(), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Each document that the index cannot rule out, with the kinds to look for there."""
    wanted = [(kind, n, t, len(grams)) for kind, query in queries.items() for n, grams in enumerate(query) for t in sorted(grams)]
    clauses = index.sparkSession.createDataFrame(wanted, "kind string, option int, trigram string, needed long")
    met = index.join(F.broadcast(clauses), "trigram").groupBy("doc_id", "kind", "option", "needed").count()
    return met.where("count = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with a column ``secrets``: all spans of all rules, by start.

    A NULL, empty or blank text has no spans.  Documents that share an id, or have none,
    are searched for whatever any of them might hold, each in its own text.  A column of
    ``docs`` that is itself called ``secrets`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for grams in query for t in grams})
    likely = candidates(build_index(docs, trigrams, id_col, text_col), indexed)
    text = plain(F.col("row")[text_col])

    def spans(rank: int, rule: Rule) -> Column:
        found = find_spans(text, rule.kind, rank, rule.pattern)
        found = F.filter(found, lambda s: s["value"].rlike(rule.also)) if rule.also else found
        asked = F.lit(True) if rule.kind not in indexed else F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        return F.when(asked, found).otherwise(F.array().cast(SPANS))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(likely, F.col("row")[id_col].eqNullSafe(likely["doc_id"]), "left")
    secrets = F.sort_array(F.concat(*(spans(k, rule) for k, rule in enumerate(rules))))
    return joined.select("row", secrets.alias("secrets")).select("row.*", "secrets") if "secrets" not in docs.columns else (
        joined.select(F.col("row").dropFields("secrets").alias("row"), secrets.alias("secrets")).select("row.*", "secrets")
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text_col: str = "text", length_col: str = "n_chars", **settings) -> DataFrame:
    """Replace every secret in the text and keep all documents and columns.

    ``length_col`` is set to the new length where the text changed, if there is such a column.
    """
    found = find_secrets(docs, text_col=text_col, **settings)
    changed = F.size("secrets") > 0
    found = found.withColumn(text_col, F.when(changed, mask_spans(F.col(text_col), F.col("secrets"), mask)).otherwise(F.col(text_col)))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        found = found.withColumn(length_col, F.when(changed, F.length(text_col).cast(kind)).otherwise(F.col(length_col)))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))
