"""Exact BM25 search by block-max WAND over an index in shards.

The documents are dealt out to a fixed number of shards.  A task indexes its shard piece by
piece: what each word adds to the score of each document, and the maximum for every block of
documents.  Words and documents are weighed with the statistics of all documents, so scores
from different shards compare, and the k best of all shards merge into the exact answer.

A query is a whole text, and all its words count.  The lists of rarer words are always walked.
Those of common words are long and add little.  They are opened only in blocks whose maxima
could still lift a document to the k best found so far.

Queries are taken in parts of bounded size, with one pass over the shards for each part, so
neither the queries nor the documents have to fit into one task or the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uascope.llm.text import lower_ascii, plain, stage, words

K1, B = 1.2, 0.75
SHARDS = 16
QUERIES_TOGETHER, INDEXED_TOGETHER, BLOCK = 8192, 512, 16
COMMON_SHARE, MOST_COMMON = 1 / 16, 1024  # words in a greater share of the documents have block maxima
MANY_OPENED = 1 / 2  # share of the queries
SLACK = 1e-8  # more than rounding can change
DECIMALS = 9  # scores are rounded, so that equal texts have equal scores in whatever order they are added up


def _terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word the documents that hold it; the empty word counts documents and the row NULL words."""

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            found = _terms(text.as_py())
            counts.update(set(found))
            counts[b""] += 1
            counts[None] += len(found)
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
    yield rows()


class Queries(NamedTuple):
    """Queries turned around: which of them hold each word, the most common words first."""

    ids: np.ndarray
    places: dict[bytes, int]
    weights: np.ndarray
    common: np.ndarray  # 1 where a query (row) holds a common word (column)
    starts: np.ndarray  # where each word's queries start in ``holders``
    holders: np.ndarray


def turn_around(terms: DataFrame, documents: int) -> Queries:
    """Collect the (query_id, word, n) rows of one part of the queries."""
    found = terms.groupBy("word").agg(F.first("n").alias("n"), F.collect_list("query_id").alias("ids")).orderBy(F.desc("n"), "word").toArrow()
    lists, n = found["ids"].combine_chunks(), found["n"].to_numpy()
    ids, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    common = np.zeros((len(ids), min(MOST_COMMON, int((n > COMMON_SHARE * documents).sum()))))
    for k in range(common.shape[1]):
        common[holders[starts[k] : starts[k + 1]], k] = 1
    places = {word: k for k, word in enumerate(found["word"].cast(pa.binary()).to_pylist())}
    return Queries(ids, places, np.log1p((documents - n + 0.5) / (n + 0.5)), common, starts, holders)


def score_texts(queries: Queries, texts: list[str], mean_length: float, least: np.ndarray) -> np.ndarray:
    """The score of each text (row) for each query (column), exact where it reaches ``least``.

    Other entries may lack the share of common words; they are below ``least`` either way.
    """
    common, scores = np.zeros((len(texts), queries.common.shape[1])), np.zeros((len(texts), len(queries.ids)))
    for k, text in enumerate(texts):
        found = _terms(text)
        counts = Counter(found)
        word = np.fromiter(map(queries.places.get, counts, repeat(-1)), np.int64, len(counts))
        n = np.fromiter(counts.values(), float, len(counts))[word >= 0]
        word = word[word >= 0]
        gain = queries.weights[word] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(found) / mean_length))
        often = word < common.shape[1]
        common[k, word[often]] = gain[often]
        word, gain = word[~often], gain[~often]
        many = queries.starts[word + 1] - queries.starts[word]
        at = np.repeat(queries.starts[word] - np.cumsum(many) + many, many) + np.arange(many.sum())
        scores[k] = np.bincount(queries.holders[at], np.repeat(gain, many), scores.shape[1])
    if not common.size:
        return scores

    # Texts that share their most common word are alike, which keeps the maxima of a block low.
    order = np.argsort((common > 0).argmax(1), kind="stable")
    firsts = np.arange(0, len(texts), BLOCK)
    most = np.maximum.reduceat(common[order], firsts) @ queries.common.T
    for first, bound in zip(firsts, most):
        block = order[first : first + BLOCK]
        opened = np.flatnonzero(scores[block].max(0) + bound >= least - SLACK)
        if len(opened) > MANY_OPENED * len(least):  # then picking them takes longer than adding up all
            scores[block] += common[block] @ queries.common.T
        else:
            scores[np.ix_(block, opened)] += common[block] @ queries.common[opened].T
    return scores


def _best(table, k: int, mean_length: float):
    """The k best of a shard's (doc_id, text) rows for each query, equal scores by id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = table.value
        query, doc, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.zeros(len(queries.ids))  # the k-th score of each query so far
        for batch in batches:
            for first in range(0, batch.num_rows, INDEXED_TOGETHER):
                block = batch.slice(first, INDEXED_TOGETHER)
                scores = score_texts(queries, block.column(1).to_pylist(), mean_length, least)
                if not len(query) and len(scores) >= k:
                    least = np.partition(scores, len(scores) - k, axis=0)[len(scores) - k]
                row, column = np.nonzero((scores > 0) & (scores >= least - SLACK))
                query = np.concatenate([query, column])
                doc = np.concatenate([doc, block.column(0).to_numpy()[row]])
                score = np.concatenate([score, scores[row, column].round(DECIMALS)])
                order = np.lexsort((doc, -score, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order, place = order[place < k], place[place < k]
                query, doc, score = query[order], doc[order], score[order]
                least[query[place == k - 1]] = score[place == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(doc), pa.array(score)], names=["query_id", "doc_id", "score"])

    return run


def search_similar(docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document that ``is_query`` picks, the k documents that match its text best.

    A query consists of all distinct words of the text, and the answer is exact: query_id,
    rank, doc_id and score, where equal scores rank by id.  The document itself is among its
    results.  NULL, empty and blank texts ask for nothing and are never found; rows without an
    id take no part; rows that repeat an id ask together and may each be found.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), plain(F.col(text_col)).alias("text"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where("doc_id IS NOT NULL")
    counts = rows.select("text").mapInArrow(_document_counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stage(counts, "document-counts")
    totals = {r["word"]: r["n"] for r in counts.where("word IS NULL OR word = ''").collect()}
    documents, length = totals.get("", 0), totals.get(None, 0)
    asked = rows.where("asked").select(F.col("doc_id").alias("query_id"), F.explode(words(lower_ascii("text"))).alias("word")).distinct()
    terms = stage(asked.join(counts, "word").select("query_id", "word", "n"), "query-terms")

    parts = 1 + terms.select("query_id").distinct().count() // QUERIES_TOGETHER
    shards, found = rows.select("doc_id", "text").repartition(SHARDS), []
    for part in range(parts):
        queries = turn_around(terms.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part), documents)
        table = docs.sparkSession.sparkContext.broadcast(queries)
        run = _best(table, k, length / max(1, documents))
        found.append(shards.mapInArrow(run, "query_id bigint, doc_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
