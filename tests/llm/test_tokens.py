"""Fill-in-the-middle and token alignment against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from uascope.llm import alignment, infill, jobs


def plain_infill(doc_id, text):
    """The columns of the job, from a plain reading of the text."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return len(units), "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


@pytest.fixture(scope="module")
def mixed_texts(spark, tmp_path_factory):
    """A folder with made-up documents of all kinds of characters, and their texts by id."""
    rng = random.Random(8)
    pieces = ["a", "Z", "word", " ", "  ", "\n", "é", "ß", "中", "\U0001f600", "`", "{", "@", "[", "\x00", "\x7f", "<", "P>", "<M", "12", "▁", " "]
    texts = {k: "".join(rng.choices(pieces, k=rng.choice([0, 1, 7, 8, 9, 40, 300]))) for k in range(600)}
    texts |= {600: None, 601: "x" * 30_000, 602: "a<P>b", 603: "word " * 9_000, 604: "<|endoftext|> <s>", -5: "Same text."}
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_infill_equals_a_plain_reading(spark, mixed_texts, odd):
    folder, texts = mixed_texts
    found = jobs.fill_in_middle(spark, folder).collect()
    assert {r["doc_id"]: tuple(r[1:]) for r in found} == {k: plain_infill(k, t or "") for k, t in texts.items()}
    given = {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, odd).collect()}
    assert all(tuple(r[1:]) == plain_infill(r["doc_id"], given[r["doc_id"]]) for r in jobs.fill_in_middle(spark, odd).collect())


def test_infill_on_odd_rows(odd_rows, no_rows):
    found = infill.fill_in_middle(odd_rows)
    assert found.count() == odd_rows.count() and infill.fill_in_middle(no_rows).count() == 0
    assert found.where("doc_id IS NULL").count() == 1


def plain_alignment(texts):
    """Columns of the job for each text, from offsets in dictionaries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_values()

    def ends(ids, token_bytes):
        at, out = 0, {}
        for n, k in enumerate(ids):
            at += len(token_bytes(k))
            out[at] = n
        return out

    a_bytes = lambda k: bytes(letters[c] for c in a.id_to_token(k))
    b_bytes = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    sides, links, counts = {}, {}, Counter()
    for i, text in texts.items():
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(map(a_bytes, ids_a)) != whole or b"".join(map(b_bytes, ids_b)) != whole:
            sides[i], links[i] = (0, 0, 0, ""), []
            continue
        ends_a, ends_b = ends(ids_a, a_bytes), ends(ids_b, b_bytes)
        groups, at_a, at_b, links[i] = [], 0, 0, []
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[at_a:to_a])) + "|" + ",".join(map(str, ids_b[at_b:to_b])))
            links[i].append((ids_a[to_a - 1], ids_b[to_b - 1]))
            at_a, at_b = to_a, to_b
        sides[i] = len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()
        counts.update(links[i])
    most = Counter()
    for (_, k), n in counts.items():
        most[k] = max(most[k], n)
    sums = {i: (sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)) for i, found in links.items()}
    return {i: (n_a, n_b, n, len(links[i]), *sums[i], sha) for i, (n_a, n_b, n, sha) in sides.items()}


def test_alignment_equals_a_plain_one(spark, mixed_texts, small, monkeypatch):
    folder, texts = mixed_texts
    assert {r["doc_id"]: tuple(r[1:]) for r in jobs.token_alignment(spark, folder).collect()} == plain_alignment(texts)
    monkeypatch.setattr(alignment.frequent_pairs, "__defaults__", (50,))  # most pairs are then joined
    texts = {r["doc_id"]: r["text"] for r in jobs.documents(spark, small).collect()}
    assert {r["doc_id"]: tuple(r[1:]) for r in jobs.token_alignment(spark, small).collect()} == plain_alignment(texts)


def test_alignment_on_odd_rows(odd_rows, no_rows):
    assert alignment.align_tokens(odd_rows).count() == odd_rows.count()
    for rows in (odd_rows, no_rows):
        stored = alignment.align_tokens(rows).withColumn("row", F.monotonically_increasing_id())
        assert alignment.weigh_links(stored).count() == rows.count()


def test_galloping_finds_every_place():
    rng = np.random.default_rng(3)
    for _ in range(200):
        long = np.unique(rng.integers(0, 500, rng.integers(1, 200)))
        short = np.unique(rng.integers(0, long[-1] + 1, rng.integers(1, 50)))
        start = rng.integers(0, len(long), len(short))
        assert (alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()
