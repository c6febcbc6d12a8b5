"""Removal of repeated passages against a search of every place."""

import hashlib
import random
from collections import Counter

import pytest

from uascope.llm import jobs, passages


def plain_removal(texts):
    """The columns of the job, from a count of all strings of the length."""
    data, size = [(t or "").encode() for t in texts], passages.LENGTH
    seen = Counter(hash(d[k : k + size]) for d in data for k in range(len(d) - size + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if seen[hash(d[k : k + size])] > 1:
                gone[k : k + size] = b"1" * size
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        rows.append((len(d), sum(map(bool, gone)), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return rows


def passages_in(rng):
    """Made-up texts that share passages around the length, next to changing surroundings."""
    say = lambda n: "".join(rng.choice("abcdef é") for _ in range(n))
    shared = [say(n) for n in (150, 180, 199, 200, 201, 260, 500)]
    texts = [None, "", "x" * 1000, "x" * 199, "x" * 200, "ab" * 300, "é" * 150]
    for _ in range(250):
        text = "".join(say(rng.choice([0, 1, 40, 300])) + rng.choice(shared)[rng.choice([0, 0, 1, 5]) :] for _ in range(rng.randint(0, 3)))
        texts.append(text if rng.random() < 0.9 or len(text) < 9 else text[:-7] + "#" + text[-6:])
    return texts + texts[20:40]


@pytest.mark.parametrize("largest", [passages.LARGEST_GROUP, 5])
def test_removal_equals_a_search_of_every_place(spark, largest):
    texts = passages_in(random.Random(largest))
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, key int")
    found = {r["doc_id"]: (*r[1:4], hashlib.sha256(r["kept"]).hexdigest()) for r in passages.remove_repeats(rows, largest_group=largest).collect()}
    want = plain_removal(texts)
    assert [k for k, w in enumerate(want) if found[k] != w] == [] and len(found) == len(texts)


def test_removal_in_stored_tables(spark, small, odd):
    for folder in (small, odd):
        rows = jobs.documents(spark, folder).collect()
        want = sorted((r["doc_id"], *w) for r, w in zip(rows, plain_removal([r["text"] for r in rows])))
        assert sorted(map(tuple, jobs.without_repeated_passages(spark, folder).collect())) == want


def test_removal_on_odd_rows(odd_rows, no_rows):
    found = passages.remove_repeats(odd_rows)
    assert found.count() == odd_rows.count() and passages.remove_repeats(no_rows).count() == 0
    assert {r["doc_id"]: r["n_removed"] for r in found.collect() if r["doc_id"] in (5, 6, 7)} == {5: 0, 6: 50_000, 7: 30_000}
