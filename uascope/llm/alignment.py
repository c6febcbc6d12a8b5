"""Align the tokens that two tokenizers give one text.

Both token sequences cover the same bytes.  Where a token of each ends at one byte, the text
is cut into groups, each with the tokens of both sides that share its bytes.  The two lists of
ends are intersected by galloping: every end of the shorter list is looked for in the longer
one, in steps that double from where it is expected, and then by halving.  The common places
cut the groups, and the differences between them tell how many tokens overlap.

Tokens that end together are linked.  How often a pair of ids is linked over the whole corpus
tells which id of one vocabulary stands for which id of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uascope.llm.text import parts, plain, stage

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HELD_PAIRS = 1 << 20  # linked pairs whose counts every task holds; rarer ones are joined
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
ID_BITS = 32  # a linked pair is one number: the id of a, and below it the id of b


def byte_values() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        values, model = byte_values(), json.loads(a_json)["model"]
        # Vocabularies of this kind number tokens in the order of their merges.
        special = {t["id"] for t in json.loads(a_json)["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, token)): k for token, k in model["vocab"].items() if k not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        a, b = ([str(k) for k in range(len(table))] for table in (self.a_bytes, self.b_bytes))
        # Every id with what may follow it in the text of a document's groups.
        self.shown = [k + end for table, ends in ((a, ",|"), (b, ",;\n")) for end in ends for k in table]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text after a space; none where a side does not give back its bytes."""
        found_a = [self.a.encode_ordinary(f" {t}") if t else [] for t in texts]
        found_b = self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = f" {text}".encode()
            sides = ((found_a[k], self.a_bytes), (found_b[k], self.b_bytes))
            if not text or any(b"".join(map(table.__getitem__, ids)) != whole for ids, table in sides):
                found_a[k], found_b[k] = [], []
        return found_a, found_b


@lru_cache(maxsize=1)
def load_tokenizers(a_json: str, b_model: bytes) -> Tokenizers:
    """One pair per worker process, shared by the tasks that run there."""
    return Tokenizers(a_json, b_model)


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where each element of ``short`` belongs in ``long``, both ascending, searched for from ``start``.

    ``long`` must end with an element that is not below any of ``short``.
    """
    low, high = start.copy(), start.copy()
    for at, away, wrong in ((low, -1, np.greater_equal), (high, 1, np.less)):
        moving, step = np.flatnonzero(wrong(long[at], short)), 1
        while len(moving):
            at[moving] = np.clip(at[moving] + away * step, 0, len(long) - 1)
            stuck = at[moving] == 0 if away < 0 else False
            moving = moving[wrong(long[at[moving]], short[moving]) & ~np.asarray(stuck)]
            step *= 2
    low[long[low] >= short] = -1  # now long[low] < element <= long[high]
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = long[middle] < short[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the ends that both lists hold.  The counts are the tokens of each text in turn."""
    if len(a) > len(b):
        return common_ends(b, a, b_count, a_count)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Tokens are expected at the same share of their text on both sides.
    a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
    inside = np.arange(len(a)) - np.repeat(a_first, a_count)
    start = np.repeat(b_first, a_count) + (inside * np.repeat(b_count / np.maximum(a_count, 1), a_count)).astype(np.int64)
    place = gallop(a, b, start)
    same = np.flatnonzero(b[place] == a)
    return same, place[same]


def align(found: Tokenizers, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
    """Counts of tokens and groups, the groups as text, and the linked pairs of each text."""
    lists = found.encode(texts)
    a_count, b_count = (np.array([len(ids) for ids in side], np.int64) for side in lists)
    a, b = (np.fromiter((k for ids in side for k in ids), np.int64, n) for side, n in zip(lists, (a_count.sum(), b_count.sum())))
    in_a, in_b = common_ends(np.cumsum(found.a_length[a]), np.cumsum(found.b_length[b]), a_count, b_count)
    a_size, b_size = (np.diff(side, prepend=-1) for side in (in_a, in_b))
    # Each group shows its tokens of a and then those of b.
    a_place = np.arange(len(a)) + np.repeat(in_b + 1 - b_size, a_size)
    b_place = np.arange(len(b)) + np.repeat(in_a + 1, b_size)
    text_ends = np.cumsum(b_count)[b_count > 0] - 1
    n_a, n_b = len(found.a_bytes), len(found.b_bytes)
    a_code, b_code = a.copy(), b + 2 * n_a
    a_code[in_a] += n_a
    b_code[in_b] += n_b
    b_code[text_ends] += n_b
    code = np.empty(len(a) + len(b), np.int64)
    code[a_place], code[b_place] = a_code, b_code
    shown = iter("".join(map(found.shown.__getitem__, code.tolist())).split("\n"))
    pairs = (a[in_a] << ID_BITS) + b[in_b]
    cut = np.searchsorted(in_a, np.concatenate([[0], np.cumsum(a_count)]))
    return [
        (int(a_count[k]), int(b_count[k]), int(cut[k + 1] - cut[k]), next(shown) if a_count[k] else "", pairs[cut[k] : cut[k + 1]].tobytes())
        for k in range(len(texts))
    ]


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens on both sides, its groups and its linked pairs of ids.

    ``a_file`` is a byte-level JSON vocabulary and ``b_file`` a sentencepiece model, by default
    those in the folder named by TOKENIZER_DIR.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  The
    linked pairs are stored as 64-bit numbers, ``a`` in the upper half and ``b`` in the lower.

    A NULL or empty text, and one whose bytes a tokenizer changes, has no tokens.  Rows may
    repeat an id or lack one; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(b_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = load_tokenizers(*files.value)
        for part in parts(batches, most_bytes=1 << 19):
            columns = zip(*align(found, part.column("text").to_pylist()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            arrays = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), plain(F.col(text_col)).alias("text")).mapInArrow(run, ALIGNED)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    for part in parts(batches, "links", 4 << 20):
        found, n = np.unique(np.frombuffer(b"".join(part.column("links").to_pylist()), np.int64), return_counts=True)
        both, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
        pairs, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
        if len(pairs) > HELD_PAIRS:
            yield rows()
            pairs, counts = pairs[:0], counts[:0]
    yield rows()


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether no other pair of its b id is linked more often."""
    counts = aligned.select("links").mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))))  # at most one row for each a id
    return stage(counts.withColumn("best", F.col("n") == most), "link-counts")


def frequent_pairs(counts: DataFrame, most: int = HELD_PAIRS) -> tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The least count that at most ``most`` pairs reach, and those pairs with their counts, in order."""
    sizes = {r["bits"]: r["count"] for r in counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}
    bits, held = max(sizes, default=0) + 1, 0
    while bits > 1 and held + sizes.get(bits - 1, 0) <= most:
        bits -= 1
        held += sizes.get(bits, 0)
    least = 1 << (bits - 1)
    table = counts.where(F.col("n") >= least).toArrow()
    pair, n, best = (table[c].to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pair)
    return least, (pair[order], n[order], best[order].astype(np.int64))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of a stored alignment with ``n_best`` and ``count_sum`` over their links.

    ``aligned`` needs a column ``row`` that tells its rows apart.  Frequent pairs are looked up
    in a table of bounded size; the others are joined.
    """
    counts = link_counts(aligned)
    least, table = frequent_pairs(counts)
    held = aligned.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = held.value
        for part in parts(batches, "links", 4 << 20):
            out = []
            for links in part.column("links").to_pylist():
                wanted = np.frombuffer(links, np.int64)
                place = np.minimum(np.searchsorted(pair, wanted), max(0, len(pair) - 1))
                known = pair[place] == wanted if len(pair) else np.zeros(len(wanted), bool)
                out.append((best[place[known]].sum(), n[place[known]].sum(), wanted[~known]))
            arrays = [part.column("row"), *(pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.int64()))))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "held_best", "held_sum", "rare"])

    weighed = stage(aligned.select("row", "links").mapInArrow(run, "row bigint, held_best bigint, held_sum bigint, rare array<bigint>"), "weighed-links")
    rare = weighed.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
    rare = rare.groupBy("row").agg(F.count_if("best").alias("rare_best"), F.sum("n").alias("rare_sum"))
    total = lambda kind: (F.col(f"held_{kind}") + F.coalesce(f"rare_{kind}", F.lit(0))).cast("long")
    sums = weighed.drop("rare").join(rare, "row", "left").select("row", total("best").alias("n_best"), total("sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row")
