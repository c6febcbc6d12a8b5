"""Score texts with a hidden Markov language model trained on the corpus.

Words are counted over all training documents.  The most frequent ones are symbols of their
own; the others share a symbol with the words that end alike, and a word's probability within
its symbol follows its count.  Latent states emit the symbols.  Baum-Welch trains them: every
task runs scaled forward and backward passes over its documents, and Spark adds up the
expected counts.  The forward recursion then gives the exact probability of each whole text.

Counts of frequent words travel to the tasks as a table of at most ``FREQUENT`` rows.  The
counts of rarer words are joined, so the vocabulary may grow without limit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import plain, stage

FREQUENT = 2**17  # words whose counts every task holds
OWN_SYMBOL = 4096  # of those, words that are symbols themselves
ENDINGS = 256  # symbols for all other words, by their last two bytes
SYMBOLS = OWN_SYMBOL + ENDINGS
END = b""  # the token that ends every text; no word is empty
ADDED = 0.1  # added to every count, and once more for all unseen words together
BATCH_TOKENS = 500_000
ENCODED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, log_counts double, "
    "log_shares double, symbols binary, rare array<binary>"
)


def tokens(text: str) -> list[bytes]:
    """The words in UTF-8, with A to Z in lower case, and the end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def ending(word: bytes) -> int:
    return OWN_SYMBOL + zlib.crc32(word[-2:]) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "c"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > 500_000:
                yield rows(counts)
                counts.clear()
    yield rows(counts)


def _count_endings(own: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ENDINGS, 2), np.int64)
        for batch in batches:
            for word, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in own:
                    total[ending(word) - OWN_SYMBOL] += c, 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS, dtype=np.int32)), pa.array(total[:, 0]), pa.array(total[:, 1])], names=["ending", "c", "v"])

    return run


def _encoder(table):
    """Turn each text into symbols, with the sums that frequent words add to both scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, frequent, log_weights = table.value
        # For each frequent word: its symbol, the logarithm of its count, and its log share of its symbol.
        known: dict[bytes, tuple[int, float, float]] = {}
        for word, c in frequent.items():
            log, symbol = float(np.log10(c + ADDED)), own.get(word)
            known[word] = (symbol, log, 0.0) if symbol is not None else (ending(word), log, log - float(log_weights[ending(word) - OWN_SYMBOL]))
        for batch in batches:
            out = []
            for doc_id, held, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = tokens(text)
                told = [known.get(w) for w in found]
                rare = [w for w, x in zip(found, told) if x is None]
                symbols = [ending(w) if x is None else x[0] for w, x in zip(found, told)]
                logs, shares = sum(x[1] for x in told if x), sum(x[2] for x in told if x)
                shares -= sum(float(log_weights[ending(w) - OWN_SYMBOL]) for w in rare)
                out.append((doc_id, held, len(found), len(found) - len(rare), logs, shares, np.array(symbols, "<u2").tobytes(), rare))
            names = [c.split()[0] for c in ENCODED.split(", ")]
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


class Model:
    """Start, transition and emission probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # emit: a row for each symbol

    @classmethod
    def initial(cls, unigram: np.ndarray, states: int) -> Model:
        noise = np.random.default_rng(7).uniform(0.5, 1.5, (len(unigram), states)) * unigram[:, None]
        move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), move, noise / noise.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray, states: int) -> Model:
        start, move, emit = np.split(counts, [states, states + states**2])
        move, emit = move.reshape(states, states) + 0.1, emit.reshape(-1, states) + 50 * unigram[:, None]
        return cls((start + 0.1) / (start + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def batches(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Texts of similar length, longest first: their numbers, symbols by time, and how many are still going."""
        order, first = sorted(range(len(texts)), key=lambda k: -len(texts[k])), 0
        while first < len(order):
            longest = len(texts[order[first]])
            part = order[first : first + max(1, BATCH_TOKENS // longest)]
            lengths = np.array([len(texts[k]) for k in part])
            padded = np.zeros((len(part), longest), np.int64)
            padded[np.arange(longest) < lengths[:, None]] = np.concatenate([texts[k] for k in part])
            yield np.array(part), padded.T, np.searchsorted(-lengths, -np.arange(longest), "left")
            first += len(part)

    def forward(self, symbols: np.ndarray, going: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities at each time given the text so far, and each token's probability."""
        alpha, scale = self.emit[symbols], np.ones(symbols.shape)
        alpha[0] *= self.start
        for t, n in enumerate(going):
            now = alpha[t, :n]
            if t:
                now *= alpha[t - 1, :n] @ self.move
            scale[t, :n] = total = now.sum(1)
            now /= total[:, None]
            alpha[t, n:] = 0
        return alpha, scale

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log probability of each whole text."""
        found = np.zeros(len(texts))
        for part, symbols, going in self.batches(texts):
            found[part] = np.log10(self.forward(symbols, going)[1]).sum(0)
        return found

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected starts, moves and emissions, one after another."""
        states = len(self.start)
        start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((SYMBOLS, states))
        for _, symbols, going in self.batches(texts):
            alpha, scale = self.forward(symbols, going)
            seen = self.emit[symbols] / scale[:, :, None]
            beta = np.ones(alpha.shape)
            for t in range(len(going) - 1, 0, -1):
                n = going[t]
                seen[t, :n] *= beta[t, :n]
                seen[t, n:] = 0
                beta[t - 1, :n] = seen[t, :n] @ self.move.T
            move += self.move * np.einsum("tbi,tbj->ij", alpha[:-1], seen[1:], optimize=True)
            posterior = alpha * beta
            start += posterior[0].sum(0)
            flat = symbols.reshape(-1)
            for k in range(states):
                emit[:, k] += np.bincount(flat, posterior[:, :, k].reshape(-1), SYMBOLS)
        return np.concatenate([start, move.reshape(-1), emit.reshape(-1)])


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u2") for x in batch.column("symbols")]


def train(encoded: DataFrame, model: Model, unigram: np.ndarray, rounds: int) -> Model:
    """Baum-Welch over the rows of ``encoded``; counts are added up by Spark."""
    states = len(model.start)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = sum((model.expected_counts(_texts(batch)) for batch in batches if batch.num_rows), np.zeros(states + states**2 + SYMBOLS * states))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

        summed = encoded.select("symbols").mapInArrow(count, "place bigint, n double").groupBy("place").agg(F.sum("n").alias("n"))
        counts = np.zeros(states + states**2 + SYMBOLS * states)
        for place, n in summed.collect():  # as many rows as the model has parameters
            counts[place] = n
        model = Model.from_counts(counts, unigram, states)
    return model


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> list[tuple[bytes, int]]:
    """The words with the greatest counts, at most ``most``, greatest first.

    A histogram of the counts gives the least count that keeps within ``most``, so no more rows
    than that ever leave the tasks.  Words with about equal counts are all in or all out.
    """
    size, room, least = F.floor(F.log2("c") * 16), most, None
    for step, n in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= n
        if room < 0:
            break
        least = step
    found = [] if least is None else counts.where(size >= least).collect()
    return sorted(((bytes(w), c) for w, c in found), key=lambda x: (-x[1], x[0]))


def score_texts(
    docs: DataFrame, held_out: Column, states: int = 6, slices: int = 12, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of every whole text under the model and under word counts alone.

    Learns from all rows where ``held_out`` is false.  Baum-Welch first takes them in ``slices``,
    one for each round, which gives a good start for the cost of a single pass.  Then come
    ``rounds`` over all of them.  Returns doc_id, held_out, n_tokens (words
    and the end), n_known (tokens seen in training), train_tokens, base_score and score.

    A NULL, empty or blank text is the end token alone.  Rows may repeat an id or lack one.
    Without any training row all tokens are unseen.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), plain(F.col(text_col)).alias("text"))
    counted = rows.where("NOT held_out").select("text").mapInArrow(_count_words, "word binary, c bigint")
    counts = stage(counted.groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts)
    own = {w: k for k, (w, _) in enumerate(frequent[:OWN_SYMBOL])}

    # What all other words with one ending weigh together, counted as the words are.
    others = np.zeros((ENDINGS, 2))
    summed = counts.mapInArrow(_count_endings(own), "ending int, c bigint, v bigint").groupBy("ending").agg(F.sum("c"), F.sum("v"))
    for k, c, v in summed.collect():
        others[k] = c, v
    weight = np.concatenate([[c + ADDED for _, c in frequent[:OWN_SYMBOL]], np.zeros(OWN_SYMBOL - len(own)), others[:, 0] + ADDED * (others[:, 1] + 1)])
    unigram = weight / weight.sum()

    table = docs.sparkSession.sparkContext.broadcast((own, dict(frequent), np.log10(weight[OWN_SYMBOL:])))
    encoded = rows.mapInArrow(_encoder(table), ENCODED).withColumn("row", F.monotonically_increasing_id())
    encoded = stage(encoded, "encoded")
    training = encoded.where("NOT held_out")
    model = Model.initial(unigram, states)
    for k in range(slices):
        model = train(training.where(F.pmod(F.xxhash64("row"), F.lit(slices)) == k), model, unigram, 1)
    model = train(training, model, unigram, rounds)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.log10(_texts(batch)))
            kept = [batch.column(c) for c in ("row", "doc_id", "held_out", "n_tokens", "known", "log_counts", "log_shares")]
            yield pa.RecordBatch.from_arrays([*kept, found], names=["row", "doc_id", "held_out", "n_tokens", "known", "log_counts", "log_shares", "states"])

    scored = encoded.drop("rare").mapInArrow(
        likelihood, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, log_counts double, log_shares double, states double"
    )
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + ADDED)).alias("rare_logs"), F.count("c").alias("rare_known"))
    every = float(np.log10(total + ADDED * (distinct + 1)))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * every).alias("base_score"),
        (F.col("states") + F.col("log_shares") + rare_logs).alias("score"),
    )
