"""The columns of the corpus jobs against plain Python over stored tables."""

import hashlib
import re
import zlib

import pytest

from uascope.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["small", "odd"])
def stored(spark, request):
    folder = request.getfixturevalue(request.param)
    return folder, {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, folder).collect()}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(match):
    return re.sub("[^0-9]", "", match[0])


SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) < 256 for n in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m)) <= 15),
}


@pytest.mark.parametrize(("job", "kinds"), [(jobs.secret_spans, SECRETS), (jobs.personal_spans, PERSONAL)])
def test_spans_of_the_base_kinds(spark, stored, job, kinds):
    folder, texts = stored
    found = job(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        own = [(m.start(), k, m.end(), kind) for k, (kind, (p, holds)) in enumerate(kinds.items()) for m in re.finditer(p, texts[r["doc_id"]]) if holds(m)]
        lines = [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(own)]
        assert r["base_sha256"] == hashlib.sha256(",".join(lines).encode()).hexdigest()
        assert set(lines) <= set(r["spans"].split(",")) | {""}
        assert all(r[f"n_{kind}"] == sum(o[3] == kind for o in own) for kind in kinds)


def test_quality_counts(spark, stored):
    folder, texts = stored
    for r in jobs.quality_report(spark, folder).collect():
        text = texts[r["doc_id"]]
        words, seen, repeated, again = WORD.findall(text), {}, set(), 0
        for k in range(len(words) - 7):
            seen.setdefault(tuple(words[k : k + 8]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(n for k in places for n in range(k, k + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        again = len(lines) - len(set(lines))
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r["base_failed"] and r["kept"])


def jump(key, shards):
    """The plain loop of jump consistent hashing."""
    at, ahead = -1, 0
    while ahead < shards:
        at, key = ahead, (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards(spark, stored):
    folder, texts = stored
    keys = dict(jobs.documents(spark, folder).selectExpr("doc_id", "xxhash64(string(doc_id))").collect())
    slots = {}
    for r in jobs.shard_assignment(spark, folder).collect():
        data, key = texts[r["doc_id"]].encode(), keys[r["doc_id"]] % 2**64
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert (r["shard"], r["grown_shard"]) == (jump(key, 16), jump(key, 17))
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
