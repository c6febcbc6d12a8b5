"""Quality rules, near-duplicate groups, and spans of secrets and personal data."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from uascope.llm import dedup, personal, quality, secrets
from uascope.llm.text import find_spans, mask_spans, stage


def repeated_words(text, size=8):
    found, hit = (text or "").split(), set()
    windows = [tuple(found[i : i + size]) for i in range(len(found) - size + 1)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            hit.update(range(i, i + size))
    return len(hit)


def test_repeated_windows_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in range(60)] + ["q w e r t z u i o p " * 3]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in quality.measure(rows).collect():
        assert r["quality"]["n_repeat_words"] == repeated_words(r["text"])


def test_quality_rules_on_odd_rows(odd_rows, no_rows):
    assert quality.measure(odd_rows).count() == odd_rows.count()
    assert quality.filter_quality(odd_rows).columns == odd_rows.columns
    assert quality.filter_quality(no_rows).count() == 0
    prose = "The cat sat on the mat and the dog was in the yard, so they did not meet. " * 2
    junk = ["THE CAT WAS ON A MAT!! " * 9, "the%%% cat$$$ and### dog " * 9, "buy buy buy buy buy buy " * 9, prose[:40]]
    rows = odd_rows.sparkSession.createDataFrame([(t,) for t in [prose[:90] + "Then it rained for a while.", *junk]], "text string")
    assert [r["text"] for r in quality.filter_quality(rows).collect()] == [prose[:90] + "Then it rained for a while."]


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = {}
    for group in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([2, 30, 120]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
            texts[len(texts)] = " ".join(copy)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = dedup.near_duplicates(rows, size, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_groups(texts, size, percent)


def test_a_single_link_inside_a_template_family(spark):
    rng = random.Random(6)

    def variant(places):
        return " ".join(f"x{rng.randrange(10**9)}" if k in places else f"w{k}" for k in range(200))

    # Other words in the same five places leave a pair just above 85 percent, and one other place
    # puts it just below.  Such a pair has nothing in common that the whole family lacks.
    texts = [variant(rng.sample(range(2, 198), 5)) for _ in range(300)]
    texts += [variant(places) for places in ((20, 60, 100, 140, 180), (20, 60, 100, 140, 180), (30, 70, 110, 150, 190), (30, 70, 110, 150, 170))]
    want = brute_groups(dict(enumerate(texts)), 3, 85)
    assert [want[k] for k in range(300, 304)] == [300, 300, 302, 303]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(rows, 3, 85).collect()} == want


def test_few_pairs_of_a_family_are_compared(spark, monkeypatch):
    rng = random.Random(7)
    texts = []
    for _ in range(600):  # up to 9 other words leave some texts like the first one, and some not
        places = set(rng.sample(range(150), rng.randrange(10)))
        texts.append(" ".join(f"x{rng.randrange(10**9)}" if k in places else f"w{k}" for k in range(150)))
    compared = []

    def counted(df, label):
        stored = stage(df, label)
        if label == "met-arms":
            compared.append(stored.count())
        return stored

    monkeypatch.setattr(dedup, "stage", counted)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(rows, 3, 85).collect()}
    assert found == brute_groups(dict(enumerate(texts)), 3, 85)
    assert len(compared) == 1 and compared[0] < len(texts)


def test_texts_stay_where_they_are_when_near_duplicates_go(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 8), k -> hash(k, if(id < 20, 0, id)))) AS text")
    monkeypatch.setattr(dedup, "near_duplicates", lambda docs, id_col: docs.selectExpr("doc_id", "doc_id = 0 OR doc_id >= 20 AS kept"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        kept = dedup.drop_near_duplicates(rows)
        assert kept.count() == 2981
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_near_duplicates_on_odd_rows(odd_rows, no_rows):
    found = dedup.near_duplicates(odd_rows)
    assert found.count() == odd_rows.count()
    assert {r["doc_id"]: r["component_id"] for r in found.collect() if r["doc_id"] in (3, 4)} == {3: 3, 4: 3}
    kept = dedup.drop_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 1, 2, 3, 5, 6, 7]
    assert dedup.near_duplicates(no_rows).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]{16,}") == [{"aki", "kia"}]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert {frozenset(q) for q in secrets.trigram_query("(?:abc|xyz)+d?")} == set()
    assert sorted(map(sorted, secrets.trigram_query("(?:abc|xyz)[0-9]+"))) == [["abc"], ["xyz"]]


def test_secrets_are_found_and_masked(odd_rows, no_rows):
    # Made-up credentials.
    texts = ["a password = 'hunter22' b", "AKIA" + "A1B2" * 5, "token=abc", "é " + "0a" * 12 + " ghp_" + "Ab1" * 12]
    rows = odd_rows.sparkSession.createDataFrame([(i, t, len(t), 0) for i, t in enumerate(texts)], "doc_id int, text string, n_chars int, secrets int")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["secrets"]] for r in secrets.find_secrets(rows).collect()}
    assert found == {0: [("assign", 2, 22)], 1: [("access", 0, 24)], 2: [], 3: [("hex", 2, 26), ("github", 27, 67)]}
    masked = {r["doc_id"]: r for r in secrets.mask_secrets(rows).collect()}
    assert masked[0]["text"] == "a [secret]' b" and masked[0]["n_chars"] == 13 and masked[2]["text"] == "token=abc"
    assert secrets.mask_secrets(odd_rows).columns == odd_rows.columns
    assert secrets.mask_secrets(odd_rows).count() == odd_rows.count()
    assert secrets.find_secrets(no_rows).count() == 0


def test_spans_and_masks_equal_plain_python(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["é", "ab", "12", " ", "x", "345"], k=rng.choice([0, 5, 900, 9000]))) for _ in range(40)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    spans = F.concat(find_spans(F.col("text"), "digits", 0, "[0-9]+"), find_spans(F.col("text"), "pair", 1, "[a2]b?[0-9 ]"))
    for i, found, masked in rows.select("doc_id", spans.alias("s"), mask_spans(F.col("text"), spans, "#").alias("m")).collect():
        want = [(m.start(), r, m.end(), m[0]) for r, p in enumerate(("[0-9]+", "[a2]b?[0-9 ]")) for m in re.finditer(p, texts[i])]
        assert [(s["start"], s["rank"], s["stop"], s["value"]) for s in found] == want
        out, at = "", 0
        for start, _, stop, _ in sorted(want):
            out += f"{texts[i][at:start]}#" if start >= at else ""
            at = max(at, stop)
        assert masked == out + texts[i][at:]


def test_texts_with_very_many_matches(spark):
    # A made-up server log.
    line = "10.0.0.7 token=abcdef12 user a@b.example +1 555 010 9999\n"
    rows = spark.createDataFrame([(1, line * 30_000)], "doc_id int, text string")
    began = time.monotonic()
    assert secrets.mask_secrets(rows).first()["text"] == line.replace("token=abcdef12", "[secret]") * 30_000
    spans = personal.find_personal_data(rows).select(F.explode("spans.kind").alias("kind")).groupBy("kind").count().collect()
    assert {k: n for k, n in spans if k in personal.STRICT} == {"ip": 30_000, "email": 30_000, "phone": 30_000}
    assert time.monotonic() - began < 120


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: the lines are no real key material.
    lines = ["Ab1+" * 16] * 400 + ["Cd2/Ef=="]
    begin, end = "-----BEGIN {}-----", "-----END {}-----"
    texts = {}
    for name in ("RSA PRIVATE KEY", "PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        whole = [begin.format(name), "Proc-Type: 4,ENCRYPTED", "", *lines, end.format(name)]
        for line_break in ("\n", "\r\n", "\\n", "\n    "):
            texts[len(texts)] = "a " + line_break.join(whole) + " b", "a [secret] b"
        texts[len(texts)] = "a " + " ".join([whole[0], *lines, whole[-1]]) + " b", "a [secret] b"
        texts[len(texts)] = "a " + "\n".join(whole[:-1]), "a [secret]"
        texts[len(texts)] = "a " + "\n".join(whole[:-1]) + "\n\nThen more text.", "a [secret]\n\nThen more text."
        texts[len(texts)] = f"a {whole[0]} is how it starts", "a [secret] is how it starts"
    rows = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id int, text string")
    assert {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()} == {i: want for i, (_, want) in texts.items()}
    assert secrets.trigram_query(secrets.PRIVATE_KEY)


def test_personal_data(odd_rows, no_rows):
    # Made-up people and numbers.
    text = "Mail anna.b@example.com, call +1 (555) 010-9999 or pay with 4111 1111 1111 1111 from 10.0.0.256 and 10.0.0.25."
    rows = odd_rows.sparkSession.createDataFrame([(1, text), (1, None)], "doc_id int, text string")
    found = personal.find_personal_data(rows).collect()
    got = [(s["kind"], text[s["start"] : s["stop"]]) for r in found for s in r["spans"]]
    want = [("email", "anna.b@example.com"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    assert [g for g in got if g[0] in personal.STRICT] == want
    assert personal.find_personal_data(odd_rows).where(F.size("spans") > 0).count() == 0
    assert personal.find_personal_data(no_rows).count() == 0


def test_labellers_that_agree_are_believed():
    likely = personal.estimate_reliability({"name:1110": 50, "name:0000": 50, "name:0010": 5})
    assert likely["name:1110"] > 0.9 > 0.1 > likely["name:0000"]


def test_email_pattern_equals_the_plain_one(spark):
    rng = random.Random(4)
    plain_pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    texts = ["".join(rng.choice("ab.@%- ") for _ in range(60)) for _ in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in personal.find_personal_data(rows).collect():
        got = [(s["start"], s["stop"]) for s in r["spans"] if s["kind"] == "email"]
        assert got == [m.span() for m in re.finditer(plain_pattern, texts[r["doc_id"]])]


def test_names_and_account_numbers_are_judged_by_form_and_context(spark):
    """All people and account numbers are made up for this test; the good numbers have right check digits."""
    texts = {
        "Signed, Maria Torvald": ["Maria Torvald"],
        "ask Dr. Xilan Torvald about it": ["Xilan Torvald"],
        "Dear Jürgen Maßmann, hello": ["Jürgen Maßmann"],
        "they met on James Street today": [],
        "Dear Customer Team, hello": [],
        "the Green River ran high": [],
        "IBAN: GB82WEST12345698765432": ["GB82WEST12345698765432"],
        "my bank account DE89370400440532013000": ["DE89370400440532013000"],
        "part GB83WEST12345698765432 is sold out": [],
        "part XX12ABCDEFGHIJKLMNOP is sold out": [],
    }
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts] * 20)], "doc_id long, text string")
    for r in personal.find_personal_data(rows).collect():
        text = [*texts][r["doc_id"] % len(texts)]
        assert (text, [s["value"] for s in r["spans"]]) == (text, texts[text])
