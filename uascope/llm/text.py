"""Column expressions over text that several corpus operators share.

A word is a run of characters other than the space and the control characters from tab
to carriage return.  NULL text counts as empty text throughout.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.session import work_path

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(plain(text), SPACE_RUN), "")


def _joined(hashes: Column, shift: int) -> Column:
    """Hash each element together with the one ``shift`` places after it, if there is one."""
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + shift))))


def window_hashes(word_array: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` words; a shorter sequence counts as one run.

    Runs double in length until two overlapping ones cover the wanted size, so the cost per
    word grows with the logarithm of the size.
    """

    def runs(w: Column) -> Column:
        hashes, length = F.transform(w, lambda x: F.xxhash64(x)), 1
        while 2 * length <= size:
            hashes, length = _joined(hashes, length), 2 * length
        hashes = _joined(hashes, size - length) if size > length else hashes
        return F.slice(hashes, F.lit(1), F.size(w) - (size - 1))

    return let(
        word_array,
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) < size, F.array(F.xxhash64(w)))
        .otherwise(runs(w)),
    )


def count_of(text: Column, character_class: str) -> Column:
    """How many characters of a text belong to a class, given as the inside of ``[...]``."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    This cuts the lineage at a table that outlives any executor, and gives joins fresh
    exchanges on both sides, which lets Spark split a hot key.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with at most so many bytes of text, or a single row."""
    for batch in batches:
        sizes, first, size = [n or 0 for n in pc.binary_length(batch.column(column)).to_pylist()], 0, 0
        for k, n in enumerate(sizes):
            if size + n > most_bytes and k > first:
                yield batch.slice(first, k - first)
                first, size = k, 0
            size += n
        if first < batch.num_rows:
            yield batch.slice(first)


SPANS = "array<struct<start:int,rank:int,stop:int,kind:string,value:string>>"
BLOCK = 256  # steps after which a running value is carried on, and the least characters of a piece


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What the elements before each element of an integer array combine to, starting from 0.

    Arrays cannot grow in place, so a single pass would copy what it has so far for every
    element.  Blocks keep those copies short, however long the array is.
    """

    def scan(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))

    def joined(blocks: Column) -> Column:
        carried = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        moved = lambda c: F.transform(blocks, lambda b, k: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: combine(F.get(c, k), x)))
        return F.flatten(let(carried, moved))

    def blocks(v: Column) -> Column:
        size = F.greatest(F.lit(BLOCK), F.ceil(F.sqrt(F.size(v))).cast("int"))
        return F.transform(F.sequence(F.lit(1), F.size(v), size), lambda k: scan(F.slice(v, k, size)))

    short = lambda v: F.slice(scan(v), F.lit(1), F.size(v))
    return let(values, lambda v: F.when(F.size(v) <= BLOCK, short(v)).otherwise(let(blocks(v), joined)))


def substrings(text: Column, places: Column) -> Column:
    """The text between each ``start`` and ``stop`` in code points.

    Long texts are cut into pieces first, so that no place is counted from the start of the text.
    """
    size = 4 * BLOCK

    def across(pieces: Column) -> Column:
        def taken(p: Column) -> Column:
            first = F.floor(p["start"] / size).cast("int")
            count = F.floor(p["stop"] / size).cast("int") - first + 1
            return F.substring(F.array_join(F.slice(pieces, first + 1, count), ""), p["start"] - first * size + 1, p["stop"] - p["start"])

        return F.transform(places, taken)

    whole = F.transform(places, lambda p: F.substring(text, p["start"] + 1, p["stop"] - p["start"]))
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}"), F.lit(0))
    return F.when((F.size(places) < 8) | (F.octet_length(text) <= size), whole).otherwise(let(pieces, across))


def find_spans(text: Column, kind: str, rank: int, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern, with their places in code points.

    Splitting at the pattern gives the gaps between the matches, so the places follow from
    the lengths of gaps and matches.  ``rank`` orders kinds that start at one place.
    """
    none = F.array().cast(SPANS)

    def located(matches: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern), F.lit(1), F.size(matches)), F.length)

        def spans(gap: Column) -> Column:
            before = running(F.zip_with(matches, gap, lambda m, g: F.length(m) + g), lambda a, b: a + b)

            def span(at: Column) -> Callable[[Column, Column], Column]:
                start = lambda k: F.get(at, k) + F.get(gap, k)
                return lambda m, k: F.struct(
                    start(k).alias("start"), F.lit(rank).alias("rank"), (start(k) + F.length(m)).alias("stop"), F.lit(kind).alias("kind"), m.alias("value")
                )

            return let(before, lambda at: F.transform(matches, span(at)))

        return let(gaps, spans)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) == 0, none).otherwise(located(m)))


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, by start and rank, joined by commas."""
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), line), ",")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span replaced; a span that begins inside an earlier one adds nothing."""

    def masked(found: Column) -> Column:
        reached = running(F.transform(found, lambda s: s["stop"]), F.greatest)  # where the spans before each one end
        gap = lambda at: F.transform(found, lambda s, k: F.struct(F.get(at, k).alias("start"), s["start"].alias("stop")))
        gaps = F.filter(let(reached, gap), lambda g: g["start"] <= g["stop"])
        last = F.array_max(F.transform(found, lambda s: s["stop"]))
        end = F.struct(last.alias("start"), F.length(text).alias("stop"))
        return F.array_join(substrings(text, F.concat(gaps, F.array(end))), mask)

    return F.when(F.size(spans) == 0, text).otherwise(let(F.sort_array(spans), masked))
