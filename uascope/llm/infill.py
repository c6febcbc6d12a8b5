"""Rearrange documents for fill-in-the-middle training.

A text is cut into units, and two hashes of its id pick where the prefix ends and where the
suffix starts.  A unit is a run of ASCII letters or any other single character.

Units are found in the UTF-8 bytes themselves, eight at a time: the bytes are read as 64-bit
words, arithmetic on whole words marks the bytes that end a unit, and the marks of each word
are counted.  A search in the running counts gives the word that holds the wanted unit end,
and its place there follows from clearing marks one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import parts, plain

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ROWS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

TOP = np.uint64(0x8080808080808080)  # the highest bit of every byte
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)


def each(byte: int) -> np.uint64:
    """A word with the same value in all of its bytes."""
    return np.uint64(byte * 0x0101010101010101)


def letters(words: np.ndarray) -> np.ndarray:
    """Mark the bytes that are ASCII letters."""
    low = (words | each(0x20)) & LOW
    return (low + each(0x80 - ord("a"))) & ~(low + each(0x7F - ord("z"))) & ~words & TOP


def following(marks: np.ndarray) -> np.ndarray:
    """Move each byte's mark to the byte before it, across words."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


class UnitEnds:
    """The unit ends of texts that lie one after another in a buffer of UTF-8 bytes.

    ``bounds`` holds where each text starts, and where the last one ends.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        letter, inner = letters(words), words & ~(words << np.uint64(1)) & TOP  # inner bytes start with the bits 10
        self.marks = TOP & ~following(inner) & ~(letter & following(letter))
        last = bounds[1:][np.diff(bounds) > 0] - 1  # a text's last byte ends a unit whatever comes next
        np.bitwise_or.at(self.marks, last >> 3, np.uint64(0x80) << (last.astype(np.uint64) % 8 * 8))
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks).astype(np.int64))])

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte place."""
        below = (np.uint64(1) << (places.astype(np.uint64) % 8 * 8)) - np.uint64(1)
        return self.counts[places >> 3] + np.bitwise_count(self.marks[places >> 3] & below)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """The byte place just after each of the given units, counted from 1."""
        word = np.searchsorted(self.counts, units, "left") - 1
        rest, left = self.marks[word], units - self.counts[word] - 1
        for k in range(7):
            rest = np.where(left > k, rest & (rest - np.uint64(1)), rest)
        lowest = rest & (~rest + np.uint64(1))
        return 8 * word + np.bitwise_count(lowest - np.uint64(1)) // 8 + 1


def cuts(ids: list[int | None]) -> np.ndarray:
    """Four 32-bit hash values of each id; they decide the two places and the form."""
    found = [hashlib.sha256(f"1:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(found), ">u4").reshape(-1, 4).astype(np.int64)


def arrange(batch: pa.RecordBatch, plain_share: int, suffix_first_share: int) -> pa.RecordBatch:
    """One output row for each (doc_id, text)."""
    ids, texts = batch.column("doc_id").to_pylist(), [t.encode() for t in batch.column("text").to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    ends = UnitEnds(np.frombuffer(b"".join(texts), np.uint8), bounds)
    first = ends.before(bounds)
    n, hashes = np.diff(first), cuts(ids)
    picked = np.sort(hashes[:, :2] % (n + 1)[:, None], axis=1)
    places = np.where(picked > 0, ends.place_after(np.maximum(1, first[:-1, None] + picked)) - bounds[:-1, None], 0)
    rows = []
    for k, (text, (a, b)) in enumerate(zip(texts, places.tolist())):
        marked = any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE))
        if not text or marked or hashes[k, 2] % 100 >= 100 - plain_share:
            rows.append((ids[k], int(n[k]), "plain", None, None, text.decode()))
            continue
        prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
        if hashes[k, 3] % 100 < suffix_first_share:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        rows.append((ids[k], int(n[k]), form, len(prefix), len(middle), output))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in ROWS.split(", ")])


def fill_in_middle(
    docs: DataFrame, plain_share: int = 10, suffix_first_share: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each text rearranged: its units, form, lengths of prefix and middle, and the output.

    ``plain_share`` percent of the texts stay as they are, and of the rest
    ``suffix_first_share`` percent start with the suffix (``spm``, otherwise ``psm``).  The id
    alone decides, so rows with equal ids and texts give equal rows.  A NULL, empty or blank
    text, a text that holds one of the markers and a row without an id are kept: the first two
    as plain text, if there is nothing to cut.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield arrange(part, plain_share, suffix_first_share)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), plain(F.col(text_col)).alias("text")).mapInArrow(run, ROWS)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    piece = lambda k: F.get(part, F.lit(k))
    return (
        F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
        .when(form == "spm", F.concat(piece(2), piece(3), piece(1)))
        .otherwise(output)
    )
