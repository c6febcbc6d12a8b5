"""Pack tokenised documents into equal training windows by multiway differencing.

A document's token ids plus an end id are cut at multiples of the window size; whole
windows stand alone and the remainders are packed.  Blocks of remainders are dealt over the
least possible number of windows by the Karmarkar-Karp method: every remainder starts as a
partition of its own, and the two partitions with the largest imbalance are merged with
their loads in opposite order until one is left.  If a window then holds more than fits,
the block is dealt again over more windows.

Each task packs the rows it reads, so nothing is shuffled and a retried task repeats its
own windows.  A task leaves at most one block that is not full.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import plain

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)
BLOCK = 512  # remainders that are packed together
REMEMBERED_WORDS = 500_000
MARKS = b".,;:!?#$%&*"  # a run of these after a word has ids of its own
TOGETHER = 512  # texts encoded together


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, so that the windows' totals are nearly equal."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    heap: list[tuple[int, int, np.ndarray, list[list[int]]]] = []
    for i, size in enumerate(sizes.tolist()):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-size, i, loads, [[]] * (windows - 1) + [[i]]))
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:  # loads are ascending, so reversing one side sets opposite imbalances against each other
        _, _, a, a_items = heapq.heappop(heap)
        _, _, b, b_items = heapq.heappop(heap)
        total = a + b[::-1]
        order = np.argsort(total, kind="stable")
        merged = [a_items[k] + b_items[windows - 1 - k] for k in order.tolist()]
        total = total[order]
        turn += 1
        heapq.heappush(heap, (int(total[0] - total[-1]), turn, total, merged))
    window = np.zeros(len(sizes), np.int64)
    for k, items in enumerate(heap[0][3]):
        window[items] = k
    return window


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Balance over as few windows as keep every total within the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window
        windows += max(1, windows // 100)


class WordEncoder:
    """Encode texts as little-endian 32-bit ids, remembering the ids of words seen before.

    For vocabularies that lower-case text, drop white space and mark the last piece of each
    word: the ids of a text are those of its words, and those of ``word...`` are those of
    ``word`` and of the marks after it.  New words are encoded together and told apart by their
    ends.  When too many are known, only those stay that came again since the last time.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for piece, k in vocabulary.items() if piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()

    def encode(self, texts: list[str]) -> list[bytes]:
        found = [text.encode("utf-8", "replace").lower().split() for text in texts]
        seen = set().union(*found)
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.again = {w: self.known[w] for w in self.again}, set()
        new = seen.difference(self.known)
        self.again |= seen - new
        if new:
            self._learn(new)
        ids = self.known.__getitem__
        return [b"".join(map(ids, line)) for line in found]

    def _learn(self, new: set[bytes]) -> None:
        stems = {w: w.rstrip(MARKS) for w in new}
        fresh = set(stems.values()).difference(self.known)
        words = [s.decode() for s in fresh if s.isalpha() or s.decode().isalpha()]
        self.known |= self._one_by_one(words) if len(words) < 20 else self._together(words)
        self.known |= self._one_by_one([m.decode() for m in {w[len(s) :] for w, s in stems.items()}.difference(self.known)])
        whole = []
        for w, stem in stems.items():
            if stem in self.known:
                self.known[w] = self.known[stem] + self.known[w[len(stem) :]]
            elif w not in self.known:
                whole.append(w.decode())
        self.known |= self._one_by_one(whole)

    def _one_by_one(self, found: list[str]) -> dict[bytes, bytes]:
        coded = self.tokenizer.encode_batch_fast(found, add_special_tokens=False)
        return {w.encode(): np.array(x.ids, "<u4").tobytes() for w, x in zip(found, coded)}

    def _together(self, found: list[str]) -> dict[bytes, bytes]:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(found)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(found):  # lower-casing split a word, as it does with a dotted capital I
            return self._one_by_one(found)
        data, bounds = ids.tobytes(), [0, *ends.tolist()]
        return {w.encode(): data[a:b] for w, a, b in zip(found, bounds, bounds[1:])}


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per vocabulary and worker process, shared by the tasks that run there."""
    return WordEncoder(tokenizer_json)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts, its length, window and place there.

    ``tokenizer_file`` is a JSON file of the tokenizers library, by default the word-level
    vocabulary in the folder named by TOKENIZER_DIR.  It is read once, where the job starts.
    A NULL or empty text is the end id alone.  Rows without an id and rows that repeat one
    are packed like any other; an empty table gives no pieces.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        encoder, end = word_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        next_window = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def emit(pieces: list[tuple], windows: np.ndarray) -> pa.RecordBatch:
            nonlocal next_window
            order = np.argsort(windows, kind="stable")
            lengths = np.array([p[2] for p in pieces], np.int64)[order]
            placed = windows[order]
            ends = np.cumsum(lengths)
            first = np.searchsorted(placed, placed, "left")
            offsets = ends - lengths - (ends - lengths)[first]
            columns = list(zip(*(pieces[k] for k in order.tolist())))
            arrays = [pa.array(c, pa.int64()) for c in (*columns, placed + next_window, offsets)]
            next_window += int(windows.max()) + 1
            return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            full: list[tuple] = []
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    data = ids + end
                    total = len(data) // 4
                    for start in range(0, total, window):
                        piece = data[4 * start : 4 * (start + window)]
                        row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), total)
                        (full if row[2] == window else waiting).append(row)
            if full:
                yield emit(full, np.arange(len(full)))
            while len(waiting) >= 2 * BLOCK:
                block, waiting = waiting[:BLOCK], waiting[BLOCK:]
                yield emit(block, pack(np.array([p[2] for p in block]), window))
        if waiting:
            yield emit(waiting, pack(np.array([p[2] for p in waiting]), window))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), plain(F.col(text_col)).alias("text")).mapInArrow(run, PIECES)
