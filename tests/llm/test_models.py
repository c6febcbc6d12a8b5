"""Language model, search, page text, mixing, sharding, packing and the pipeline."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from uascope.llm import html, mixing, packing, scoring, search, sharding


def test_forward_recursion_equals_a_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    model = scoring.Model.initial(np.full(scoring.SYMBOLS, 1 / scoring.SYMBOLS), 2)
    text = rng.integers(0, 9, 5).astype(np.uint16)
    total = 0.0
    for path in np.ndindex(*[2] * len(text)):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, symbol in zip(path, path[1:], text[1:]):
            p *= model.move[a, b] * model.emit[symbol, b]
        total += p
    assert math.isclose(model.log10([text, text[:2]])[0], math.log10(total))


def test_scores_on_held_out_text(spark, odd_rows, no_rows):
    rng = random.Random(2)
    tongues = ["red blue green teal".split(), "uno dos tres cuatro".split()]  # words of one text stay in one set
    texts = [(i, " ".join(rng.choice(tongues[i % 2]) for _ in range(30))) for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = scoring.score_texts(rows, F.col("doc_id") % 10 == 0).collect()
    counts = Counter(w for i, t in texts if i % 10 for w in [*t.split(), ""])
    total = sum(counts.values())
    for r in found:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*dict(texts)[r["doc_id"]].split(), ""])
        assert math.isclose(r["base_score"], base) and r["n_tokens"] == r["n_known"] == 31
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    odd = scoring.score_texts(odd_rows, F.lit(False))
    assert odd.count() == odd_rows.count() and odd.where("score IS NULL OR isnan(score)").count() == 0
    assert scoring.score_texts(no_rows, F.lit(False)).count() == 0


def test_search_equals_scoring_every_document(spark, odd_rows, no_rows):
    rng = random.Random(3)
    texts = {i: [f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(1, 200))] for i in range(400)}
    texts |= {i: texts[i % 7 * 50] for i in range(400, 430)}  # copies, whose scores tie
    rows = spark.createDataFrame([(i, " ".join(t), 0.5, "x") for i, t in texts.items()], "doc_id long, text string, score double, word string")
    found = search.search_similar(rows, F.col("doc_id") % 50 == 0, k=5).collect()
    df = Counter(w for t in texts.values() for w in set(t))
    mean = sum(map(len, texts.values())) / len(texts)
    for query in range(0, 430, 50):
        scores = {}
        for i, t in texts.items():
            n = Counter(t)
            gains = [
                math.log1p((430 - df[w] + 0.5) / (df[w] + 0.5)) * n[w] * 2.2 / (n[w] + 1.2 * (0.25 + 0.75 * len(t) / mean))
                for w in set(texts[query]) if n[w]
            ]
            if gains:
                scores[i] = round(math.fsum(gains), 7)
        want = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        got = [(r["doc_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert [i for i, _ in got] == [i for i, _ in want] and np.allclose([x for _, x in got], [x for _, x in want])
    assert search.search_similar(no_rows, F.lit(True)).count() == 0
    asked = {r["query_id"] for r in search.search_similar(odd_rows, F.lit(True)).collect()}
    assert asked == {3, 4, 5, 6, 7}  # texts with a word and an id


def test_unopened_blocks_hold_no_match(spark):
    rng = random.Random(6)
    tongues = [[f"{t}{k}" for k in range(300)] for t in "abcd"]
    texts = [" ".join(tongues[i % 4][int(rng.paretovariate(0.6)) % 300] for _ in range(60)) for i in range(480)]
    counts = Counter(w for t in texts for w in set(t.split()))
    terms = [(i, w, counts[w]) for i in range(0, 480, 9) for w in set(texts[i].split())]
    queries = search.turn_around(spark.createDataFrame(terms, "query_id long, word string, n long"), len(texts))
    exact = search.score_texts(queries, texts, 60.0, np.zeros(len(queries.ids)))
    least = np.sort(exact, axis=0)[-10]
    pruned = search.score_texts(queries, texts, 60.0, least)
    assert np.array_equal(pruned >= least - search.SLACK, exact >= least - search.SLACK)
    assert np.allclose(pruned[exact >= least], exact[exact >= least]) and (pruned < exact - 1).any()


def test_page_text(spark):
    page = (
        "<body><nav><li><a href=/>Home</a></nav><div class='sidebar'><p>More to read</div><article><h1>A&amp;B</h1>"
        "<p>First <b>line\n here<br>and on</p><div class=ad>Buy it</div><p>Second.</article><div class=comments><p>I agree</p></div></body>"
    )
    rows = spark.createDataFrame([(1, "u", page), (1, None, None), (None, "v", ""), (3, "w", "<p")], "page_id long, url string, html string")
    found = html.extract_text(rows).collect()
    assert [r["text"] for r in found] == ["A&B\nFirst line here and on\nSecond.", "", "", ""]
    assert found[0]["n_chars"] == len(found[0]["text"])
    assert html.extract_text(rows.where("page_id > 9")).count() == 0


def test_pages_that_leave_out_end_tags(spark):
    article = "<article><h1>Title</h1><p>First words of it.<p>More<ul><li>One thing that the list names and explains<li>And another one of the same length</ul></article>"
    want = "Title\nFirst words of it.\nMore\nOne thing that the list names and explains\nAnd another one of the same length"
    whole = f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>{article}</body></html>"
    pages = [whole, whole.replace("</head>", ""), whole.replace("</head><body>", ""), whole.replace("</body></html>", ""), whole.replace("<nav>", "<nav><button>Menu ")]
    assert html.main_texts(pages, html.default_labeller()) == [want] * len(pages)
    long = whole.replace("<p>More", "<p>More" * 20_000)
    assert html.main_texts([long], html.default_labeller())[0].count("More") == 20_000
    rows = spark.createDataFrame([(1, "u", whole, "x", 2)], "page_id long, url string, html string, text string, n_chars int")
    assert html.extract_text(rows).first()["text"] == want


def test_labeller_on_held_out_layouts():
    model, right, total = html.default_labeller(), 0, 0
    for blocks, labels in html.example_pages(100, seed=77):
        guess = model.predict(*html.padded([html.features(blocks)]))[:, 0] >= 0.5
        right, total = right + (guess == np.array(labels)).sum(), total + len(labels)
    assert right > 0.98 * total


def test_mixing_reaches_its_targets(spark, odd_rows, no_rows):
    rng = random.Random(5)
    kinds = {"calm": "lake tree moss", "loud": "horn siren drum"}
    truth = {i: rng.choice(["calm", "calm", "loud"]) for i in range(400)}  # more calm text, which is then used as it is
    rows = [(i, " ".join(rng.choice((kinds[k] + " a b c d").split()) for _ in range(40)), 1) for i, k in truth.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate int")
    labels = spark.createDataFrame([(i, k) for i, k in truth.items() if i % 2], "doc_id long, domain string")
    found = mixing.mixing_rates(docs, labels, {"calm": 3, "loud": 1}).collect()
    held = [r for r in found if r["doc_id"] % 2 == 0]
    assert sum(max(r["posterior"], key=r["posterior"].get) == truth[r["doc_id"]] for r in held) > 0.95 * len(held)
    tokens = {k: sum(r["rate"] * r["n_tokens"] * r["posterior"][k] for r in found) for k in kinds}
    assert abs(tokens["calm"] / sum(tokens.values()) - 0.75) < 0.01
    assert all(r["copies"] == 1 for r in found if truth[r["doc_id"]] == "calm")
    assert mixing.mix(docs, labels, {"calm": 3, "loud": 1}).columns == docs.columns
    assert mixing.mix(odd_rows, labels.where("doc_id < 0"), {"calm": 1}).columns == odd_rows.columns
    assert mixing.mixing_rates(no_rows, labels, {"calm": 1}).count() == 0


def test_mixing_moves_no_texts_and_counts_repeated_ids_once(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'lake tree moss', 'horn siren drum') AS text")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "IF(doc_id % 2 = 0, 'calm', 'loud') AS domain")
    again = docs.where("doc_id = 1000").selectExpr("doc_id", "'horn siren drum' AS text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        found = mixing.mix(docs.union(again), labels, {"calm": 0.99, "loud": 0.01})
        assert found.where("doc_id = 1000").count() == 2
        assert found.where("doc_id % 2 = 0").count() == 1001
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rare_domains_keep_their_share_of_copies(spark):
    kinds = ["lake tree moss", "horn siren drum"]
    docs = spark.range(6000).selectExpr("id AS doc_id", f"IF(id % 2 = 0, '{kinds[0]}', '{kinds[1]}') AS text")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "IF(doc_id % 2 = 0, 'calm', 'loud') AS domain")
    found = mixing.mixing_rates(docs, labels, {"calm": 0.97, "loud": 0.03}).where("doc_id % 2 = 1")
    rates, copies = found.agg(F.sum("rate"), F.sum("copies")).first()
    assert 80 < rates < 105 and abs(copies - rates) < 30


def test_the_total_does_not_follow_the_largest_domain(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'lake tree moss', 'horn siren drum') AS text")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "IF(doc_id % 4 = 0, 'calm', 'loud') AS domain")
    found = mixing.mixing_rates(docs, labels, {"calm": 0.9, "loud": 0.1}).groupBy(F.col("doc_id") % 4 == 0).agg(F.avg("rate")).collect()
    rates = dict(map(tuple, found))
    assert abs(rates[True] - 1) < 0.02 and abs(rates[False] - 1 / 27) < 0.01


def test_shards_have_no_gaps_and_grow_into_the_new_one(spark, odd_rows):
    found = sharding.assign_shards(spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text"), 7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7) and r["text_crc32"] == zlib.crc32(str(r["doc_id"]).encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.2 * 5000 / 7
    assert sharding.assign_shards(odd_rows, 3).count() == odd_rows.count()


def test_packed_windows_hold_every_token_once(spark, odd_rows, no_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's 12:30, İstanbul Σας... é <|endoftext|> ok.", "", "a,b. c", "\x1c \x85 odd space", "many words. " * 3000, "ΟΔΟΣ ΟΔΟΣ, οδος"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.pack_documents(docs).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    windows = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for found in windows.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(odd_rows).groupBy().agg(F.countDistinct(F.coalesce("doc_id", F.lit(-1)))).first()[0] == 9
    assert packing.pack_documents(no_rows).count() == 0


@pytest.mark.parametrize("windows", [1, 2, 7])
def test_differencing_balances(windows):
    sizes = np.random.default_rng(1).integers(1, 1000, 100)
    loads = np.bincount(packing.balance(sizes, windows), sizes, windows)
    assert loads.sum() == sizes.sum() and loads.max() - loads.min() <= 30


def test_pipeline_over_a_folder(spark, small, odd):
    for folder in (small, odd):
        found = corpus_pipeline.run(spark, folder)
        assert found.count() > 0 and found.groupBy("doc_id", "start").count().where("count > 1").count() == 0
