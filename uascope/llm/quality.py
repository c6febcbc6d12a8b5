"""Rule-based quality filter: one table of thresholds, compiled into one projection.

``RULES`` lists a measure with its least and greatest accepted value.  Every measure is a
Spark expression over the text of one row, so the filter is a single map-side pass: no
shuffle, no user function, and a hot source or a large group of copies costs nothing extra.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import SPACES, count_of, let, plain, window_hashes, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"  # as the inside of a character class
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has have he in is it its not of on or that the this to was were will with "
    "das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu auf auch "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "al como con del el ella los las lo más no para pero por su una y"
).split()


class Rule(NamedTuple):
    """Accept a document only if ``least <= measure <= most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("repeat_word_share", most=0.30),
    Rule("mean_word_chars", least=1.5, most=25),
    Rule("symbols_per_word", most=0.30),
    Rule("capital_share", most=0.50),
    Rule("stutter_share", most=0.30),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.50),
)


def repeated_window_words(word_array: Column, size: int = WINDOW) -> Column:
    """How many words lie in runs of ``size`` words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        steps = F.zip_with(
            starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        def same(i: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, other)["h"], F.lit(False))

        marked = F.transform(ordered, lambda x, i: F.when(same(i, i + 1) | same(i, i - 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(pairs, repeated_starts), covered)
        )

    return F.when(F.size(word_array) <= size, F.lit(0)).otherwise(let(window_hashes(word_array, size), count))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``quality`` with all counts and ratios of each text.

    NULL and empty texts have zero counts; ratios of a text without words are 0.
    """
    text = plain(F.col(text_col))
    stops = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})
    lined = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    marks = F.regexp_replace(text, r"[\p{Ll}\s]+", "")  # the few characters that the next counts look at
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(marks, lambda m: F.struct(count_of(m, SYMBOLS).alias("symbols"), count_of(m, r"\p{Lu}").alias("capitals"))).alias("marks"),
            let(lined, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lined).cast("long").alias("n_lines"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("n_stutters"),
            F.size(F.filter(w, lambda x: x.isin(stops))).alias("n_stop_words"),
        )

    def ratios(c: Column) -> Column:
        return F.struct(
            *(c[k].alias(k) for k in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")),
            c["marks"]["symbols"].cast("long").alias("n_symbols"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_word_share"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(c["marks"]["symbols"], c["n_words"]).alias("symbols_per_word"),
            share(c["marks"]["capitals"], c["word_chars"]).alias("capital_share"),
            share(c["n_stutters"], c["n_words"]).alias("stutter_share"),
            share(c["n_stop_words"], c["n_words"]).alias("stop_word_share"),
            share(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_share"),
        )

    return docs.withColumn("quality", let(let(words(text), counts), ratios))


def passes(quality: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One Boolean over a ``quality`` struct: every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        value = quality[rule.measure]
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return verdict


def filter_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Keep the documents that pass every rule, with the columns they came with."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = docs.select(F.struct(*columns).alias("doc"), F.col(text_col).alias("text"))
    return measure(kept).where(passes(F.col("quality"), rules)).select("doc.*")
