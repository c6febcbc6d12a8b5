"""Remove long passages that occur more than once in a corpus, byte for byte.

A byte goes if any string of ``length`` bytes around it also starts somewhere else, in the
same text or another.  A suffix array over all texts would put equal strings side by side.
Here only some suffixes are sorted.  Of all places where a string of that length may start,
neighbouring ones share an anchor: the place inside the string where the hash of eight bytes
is least.  The anchor depends on the string alone, so equal strings have equal anchors, and
each anchor stands for a run of starts.

Runs whose common bytes occur once hold no repeat.  Runs that occur again as a whole, as they
do inside copies, are repeats at once.  What is left are the edges of repeated passages.  Their
bytes are range-partitioned by what follows the anchor, with splitters that Spark samples.
Each bucket then sorts all strings of its runs by eight bytes after another, and only those
that are still tied, until neighbours differ or are equal.  Strings that are equal also follow
their anchor alike, so no boundary between buckets parts them.  A group too large for one task
is first split by longer common bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.dedup import mixed
from uascope.llm.text import parts, plain, stage

LENGTH = 200
SPREAD = 128  # starts that may share an anchor
GRAM = 8
LARGEST_GROUP = 20_000  # runs around one anchor that a single task sorts
RUNS = "id bigint, key bigint, low int, high int, anchor int, core bigint, whole bigint"
BASE = 0x9E3779B97F4A7C15
POSITION = np.uint64(32)  # bits for the place, below those of its hash


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the end."""
    size = len(data) // GRAM * GRAM + GRAM
    padded, found = np.zeros(size + GRAM, np.uint8), np.empty(size, np.uint64)
    padded[: len(data)] = data
    for k in range(GRAM):
        found[k::GRAM] = padded[k : k + size].view("<u8")
    return found[: len(data)]


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))


def find_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts by anchor, for texts that lie one after another between ``bounds``.

    Returns the first and last start, the anchor, a hash of the bytes that all strings of the
    run share and one of all bytes that they cover.
    """
    sizes = np.diff(bounds)
    long = sizes >= LENGTH
    if not long.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    gram = mixed(grams(data))
    least = (gram >> POSITION << POSITION) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < SPREAD:  # the least value of twice as many places, until all are covered
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    change = np.zeros(len(data) + 1, np.int8)
    change[bounds[:-1][long]] += 1
    np.subtract.at(change, bounds[1:][long] - LENGTH + 1, 1)
    starts = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))
    anchor = (least[starts] & np.uint64(2**32 - 1)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    low, high, anchor = starts[opens], starts[np.append(opens[1:], len(starts)) - 1], anchor[opens]
    power, inverse = powers(1 << len(data).bit_length())
    total = np.concatenate([[np.uint64(0)], np.cumsum(gram * power[: len(data)])])
    of = lambda a, b: mixed((total[b - GRAM + 1] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
    return low, high, anchor, of(anchor, anchor + LENGTH + 1 - SPREAD), of(low, high + LENGTH) + (anchor - low).astype(np.uint64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        texts = [t.encode() for t in part.column("text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        low, high, anchor, core, whole = find_runs(np.frombuffer(b"".join(texts), np.uint8), bounds)
        row = np.searchsorted(bounds, low, "right") - 1
        places = [pa.array((x - bounds[row]).astype(np.int32)) for x in (low, high, anchor)]
        names = [c.split()[0] for c in RUNS.split(", ")]
        rows = [part.column(c).take(pa.array(row)) for c in ("id", "key")]
        yield pa.RecordBatch.from_arrays([*rows, *places, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], names=names)


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs of each text."""
    for part in parts(batches):
        rows = []
        for i, key, text, runs in zip(*(part.column(c).to_pylist() for c in ("id", "key", "text", "runs"))):
            data = text.encode()
            rows += [(r["core"], r["size"], r["n"], i, key, r["low"], r["anchor"] - r["low"], data[r["low"] : r["high"] + LENGTH]) for r in runs]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in BODIES.split(", ")])


BODIES = "core bigint, size bigint, n bigint, id bigint, key bigint, low int, anchor int, body binary"


def repeated(data: np.ndarray, starts: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Which strings occur at several of ``starts``; only those with equal values of ``tied`` can be equal.

    A multikey quicksort that takes all ties one word further at a time.  Ends differ sooner
    than what surrounds the anchor, so they come first.
    """
    gram, order = grams(data), np.argsort(tied)
    group = tied[order]
    for word in sorted(range(LENGTH // GRAM), key=lambda k: min(k, LENGTH // GRAM - 1 - k)):
        value = gram[starts[order] + GRAM * word]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(first, len(group)))
        if not len(order):
            break
        unlike = np.logical_or.reduceat(value != np.repeat(value[first], size), first)
        apart = np.flatnonzero(np.repeat(unlike, size))
        by = np.argsort(value[apart])
        by = by[np.argsort(group[apart][by], kind="stable")]
        order[apart], value[apart] = order[apart][by], value[apart][by]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])
        alone = new & np.append(new[1:], True)
        group, order = np.cumsum(new)[~alone], order[~alone]
    return order


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated stretch of each run that occurs once, from runs in the order of their cores."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        core, n, low, anchor = (table[c].to_numpy() for c in ("core", "n", "low", "anchor"))
        bodies = table["body"].to_pylist()
        sizes = np.array([len(b) for b in bodies])
        count = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(bodies)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        group = np.cumsum(np.concatenate([[0], core[1:] != core[:-1]]))
        found = repeated(
            np.frombuffer(b"".join(bodies), np.uint8), (np.cumsum(sizes) - sizes)[owner] + inside, group[owner] * SPREAD + anchor[owner] - inside
        )
        start, stop = np.full(len(bodies), LENGTH), np.full(len(bodies), -1)
        np.minimum.at(start, owner[found], inside[found])
        np.maximum.at(stop, owner[found], inside[found])
        hit = np.flatnonzero((stop >= 0) & (n == 1))
        places = [pa.array((low + x)[hit].astype(np.int32)) for x in (start, stop + LENGTH)]
        return pa.RecordBatch.from_arrays([*(table[c].combine_chunks().take(pa.array(hit)) for c in ("id", "key")), *places], names=["id", "key", "start", "stop"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        core = batch.column("core").to_numpy()
        change = np.flatnonzero(core[1:] != core[:-1]) + 1
        if waiting and batch.num_rows and waiting[-1].column("core")[-1].as_py() != core[0]:
            change = np.append(0, change)
        if len(change) and sum(b.num_rows for b in waiting) + change[-1] >= 5_000:  # whole groups only
            yield solve(pa.Table.from_batches([*waiting, batch.slice(0, change[-1])]))
            waiting, batch = [], batch.slice(change[-1])
        if batch.num_rows:
            waiting.append(batch)
    if waiting:
        yield solve(pa.Table.from_batches(waiting))


STRETCHES = "id bigint, key bigint, start int, stop int"


def _split(runs: DataFrame, width: int) -> DataFrame:
    """Runs of large groups, each cut into two of half the ``width``, with the longer bytes that these share as core."""
    half = width // 2

    def part(k: int) -> Column:
        nearest = F.col("nearest") + k * half  # distances from start to anchor in this half: nearest to nearest + half - 1
        shared = F.substring("body", F.col("anchor") - nearest + 1, F.lit(LENGTH + 1 - half))
        last = F.least(F.col("anchor") - nearest, F.length("body") - LENGTH)
        first = F.greatest(F.col("anchor") - nearest - half + 1, F.lit(0))
        return F.struct(F.xxhash64("core", nearest, shared).alias("core"), nearest.alias("nearest"), first.alias("first"), last.alias("last"))

    halves = runs.select("n", "id", "key", "low", "anchor", "body", F.explode(F.array(part(0), part(1))).alias("half"))
    halves = stage(halves.where("half.first <= half.last").select("half.*", "n", "id", "key", "low", "anchor", "body"), "halves")
    sizes = halves.groupBy("core").agg(F.count("*").alias("size")).where("size > 1")
    return stage(halves.join(sizes, "core"), "split-runs")


def edge_stretches(runs: DataFrame, largest: int) -> DataFrame:
    """The repeated stretches of runs that share their core with others, but not all of their bytes."""
    lead = F.substring("body", F.col("anchor") + 1, F.lit(16))
    found, width = [], SPREAD
    runs = runs.withColumn("nearest", F.lit(0))
    while True:
        small = runs.where(F.col("size") <= largest).select(*(c.split()[0] for c in BODIES.split(", ")))
        buckets = small.repartitionByRange(lead, "core").sortWithinPartitions(lead, "core")
        found.append(buckets.mapInArrow(_sort_bucket, STRETCHES))
        large = runs.where(F.col("size") > largest)
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        runs, width = _split(large, width), width // 2
        if width == 1:  # the core is now the whole string
            start = F.col("low") + F.col("first")
            return reduce(DataFrame.union, [*found, runs.where("n = 1").select("id", "key", start.alias("start"), (start + LENGTH).alias("stop"))])


def repeated_stretches(texts: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Stretches (id, key, start, stop) of bytes that are covered by repeated strings; they may overlap."""
    runs = stage(texts.mapInArrow(_runs, RUNS), "runs")
    cores = runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    live = stage(runs.join(cores, "core"), "live-runs")
    kinds = live.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "low", "high", "anchor")).alias("run"))
    kinds = stage(kinds, "run-kinds")
    copies = live.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    copies = copies.select("id", "key", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("stop"))
    several = kinds.groupBy("core").agg(F.count("*").alias("size")).where("size > 1")
    edges = kinds.join(several, "core").select(
        F.col("run.id").alias("id"), F.col("run.key").alias("key"), F.struct("core", "size", "n", "run.low", "run.high", "run.anchor").alias("of")
    )
    wanted = edges.groupBy("id", "key").agg(F.collect_list("of").alias("runs"))  # as many as the text has room for
    bodies = stage(texts.join(wanted, ["id", "key"]).mapInArrow(_bodies, BODIES), "edges")
    return copies.union(edge_stretches(bodies, largest_group))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        rows = []
        for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches").to_pylist()):
            data, kept, at, spans = text.encode(), [], 0, 0
            stop = -1  # where the removed bytes so far end
            for s in sorted((s["start"], s["stop"]) for s in stretches or []):
                if s[0] > stop:
                    kept.append(data[at : s[0]])
                    spans += 1
                stop = at = max(stop, s[1])
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), spans, left))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))]
        yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in KEPT.split(", ")])


KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Each text's bytes without those that repeated strings of 200 bytes cover.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches taken out) and kept.  Cuts may fall
    inside a character, so ``kept`` is binary.  All copies of a passage go, the first included.
    NULL, empty and shorter texts stay as they are.  Rows that repeat an id and a text repeat
    each other; rows may lack an id; an empty table gives an empty result.
    """
    text = plain(F.col(text_col))
    doc_id = F.col(id_col).cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    stretches = repeated_stretches(rows.drop("doc_id").where(F.octet_length("text") >= LENGTH), largest_group)
    found = stretches.distinct().groupBy("id", "key").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))
    return rows.join(found, ["id", "key"], "left").select("doc_id", "text", "stretches").mapInArrow(_cut, KEPT)
