"""Parsing rules: hand-written expected values and the laws every parse must obey."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from uascope.functions.parse import flag_touch, parse_agents
from uascope.schema import ATTRIBUTES, CATEGORIES

# Agent strings written for these tests, in the shapes common browsers and crawlers send.
GOLDEN = [
    (
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/121.0.6167.85 Safari/537.36",
        ("Chrome", "121.0.6167", "Windows", "10", "Unknown", "Unknown", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/121.0.0.0 Safari/537.36 Edg/121.0.2277.83",
        ("Edge", "121.0.2277", "Windows", "10", "Unknown", "Unknown", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (X11; Linux x86_64; rv:122.0) Gecko/20100101 Firefox/122.0",
        ("Firefox", "122.0", "Linux", "Unknown", "Unknown", "Unknown", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.2 Safari/605.1.15",
        ("Safari", "17.2", "Mac OS X", "10.15.7", "Apple", "Mac", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_3 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.3 Mobile/15E148 Safari/604.1",
        ("Mobile Safari", "17.3", "iOS", "17.3", "Apple", "iPhone", True, False, "Mobile"),
    ),
    (
        "Mozilla/5.0 (iPad; CPU OS 16_6 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/120.0.6099.119 Mobile/15E148 Safari/604.1",
        ("Chrome Mobile iOS", "120.0.6099", "iOS", "16.6", "Apple", "iPad", True, False, "Tablet"),
    ),
    (
        "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.6099.210 Mobile Safari/537.36",
        ("Chrome Mobile", "120.0.6099", "Android", "14", "Google", "Pixel 8", True, False, "Mobile"),
    ),
    (
        "Mozilla/5.0 (Linux; Android 13; SM-S911B) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/23.0 Chrome/115.0.0.0 Mobile Safari/537.36",
        ("Samsung Internet", "23.0", "Android", "13", "Samsung", "SM-S911B", True, False, "Mobile"),
    ),
    (
        "Mozilla/5.0 (Linux; Android 12; SM-T870) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.6099.43 Safari/537.36",
        ("Chrome", "120.0.6099", "Android", "12", "Samsung", "SM-T870", True, False, "Tablet"),
    ),
    (
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_10) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 OPR/106.0.4998.41",
        ("Opera", "106.0.4998", "Mac OS X", "10.10", "Apple", "Mac", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko",
        ("IE", "11.0", "Windows", "7", "Unknown", "Unknown", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36",
        ("Chrome", "120.0.0", "Chrome OS", "14541.0.0", "Unknown", "Unknown", False, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (compatible; ExampleBot/2.1; +http://example.com/bot)",
        ("ExampleBot", "2.1", "Other", "Unknown", "Unknown", "Unknown", False, True, "Bot"),
    ),
    (
        "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.6099.210 Mobile Safari/537.36 (compatible; ExampleBot/2.1)",
        ("ExampleBot", "2.1", "Android", "14", "Google", "Pixel 8", True, True, "Mobile"),
    ),
    ("curl/8.4.0", ("curl", "8.4.0", "Other", "Unknown", "Unknown", "Unknown", False, False, "Unknown")),
    (
        "Mozilla/5.0 (Windows NT 6.3; Trident/7.0; Touch; rv:11.0) like Gecko",
        ("IE", "11.0", "Windows", "8.1", "Unknown", "Unknown", True, False, "Desktop"),
    ),
    (
        "Mozilla/5.0 (SMART-TV; Linux; Tizen 6.0) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/4.0 Chrome/76.0.3809.146 TV Safari/537.36",
        ("Samsung Internet", "4.0", "Tizen", "6.0", "Unknown", "Unknown", False, False, "Unknown"),
    ),
    (
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Mobile/21C62 [FBAN/FBIOS;FBAV/447.0.0.39.108;FBBV/1]",
        ("Facebook", "447.0.0", "iOS", "17.2", "Apple", "iPhone", True, False, "Mobile"),
    ),
    (
        "facebookexternalhit/1.1 (+http://www.facebook.com/externalhit_uatext.php)",
        ("facebookexternalhit", "1.1", "Other", "Unknown", "Unknown", "Unknown", False, True, "Bot"),
    ),
    (
        "Mozilla/5.0 (Linux; Android 9; KFTRWI) AppleWebKit/537.36 (KHTML, like Gecko) Silk/120.3.1 like Chrome/120.0.6099.230 Safari/537.36",
        ("Amazon Silk", "120.3.1", "Android", "9", "Amazon", "KFTRWI", True, False, "Tablet"),
    ),
    (' odd "quoted", agent 7 ', ("Other", "Unknown", "Other", "Unknown", "Unknown", "Unknown", False, False, "Unknown")),
    ("Unknown", ("Other", "Unknown", "Other", "Unknown", "Unknown", "Unknown", False, False, "Unknown")),
]


def parse(spark, agents):
    df = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    return {r["user_agent"]: tuple(r[c] for c in ATTRIBUTES) for r in parse_agents(df).collect()}


def test_golden_values(spark):
    got = parse(spark, [a for a, _ in GOLDEN])
    for agent, expected in GOLDEN:
        assert got[agent] == expected, agent


def test_case_variants_keep_model_text(spark):
    agent = "MOZILLA/5.0 (LINUX; ANDROID 15; LUMORA L10) APPLEWEBKIT/537.36 (KHTML, LIKE GECKO) CHROME/132.0.5000.227 MOBILE SAFARI/537.36"
    got = parse(spark, [agent])[agent]
    assert got[2] == "Android" and got[5] == "LUMORA L10" and got[8] == "Mobile"


def test_non_ascii_model_is_kept(spark):
    agent = "Mozilla/5.0 (Linux; Android 13; 星河 X3) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/133.0.6805.203 Mobile Safari/537.36"
    assert parse(spark, [agent])[agent][5] == "星河 X3"


def test_hostile_text_always_parses(spark):
    # Made-up hostile inputs: a 12 KB token run, unbalanced parentheses, control characters.
    long = "Mozilla/5.0 " + " ".join(f"X-Ext{i}/0.{i}" for i in range(1500))
    agents = [long, "(" * 4000 + "Android 14; x", "a" * 12000, "﻿Mozilla/5.0 (", "line one\nline two\r"]
    got = parse(spark, agents)
    assert set(got) == set(agents)
    for attrs in got.values():
        assert all(v is not None for v in attrs)
        assert attrs[8] in CATEGORIES


def test_laws_over_event_agents(spark, medium):
    from uascope import jobs

    df = jobs.parse_agents(spark, medium)
    for r in df.collect():
        for c in ATTRIBUTES:
            assert r[c] is not None and (isinstance(r[c], bool) or r[c].strip() != "")
        assert r["device_category"] in CATEGORIES
        ua = r["user_agent"]
        if "iPhone" in ua:
            assert (r["device_brand"], r["device_model"], r["device_category"]) == ("Apple", "iPhone", "Mobile")
        if "iPad" in ua:
            assert r["device_category"] == "Tablet"
        if "Android" in ua and "Mobile" in ua:
            assert r["device_category"] == "Mobile"


def test_single_extractions_agree_with_full_parse(spark, small):
    from uascope import jobs

    full = {r["user_agent"]: r for r in jobs.parse_agents(spark, small).collect()}
    for fn, cols in [
        (jobs.extract_browser, ("device_browser", "device_browser_version")),
        (jobs.extract_os, ("device_os", "device_os_version")),
        (jobs.extract_device, ("device_brand", "device_model")),
        (jobs.flag_touch, ("device_is_touch_capable",)),
        (jobs.flag_bot, ("is_bot",)),
        (jobs.classify_device, ("device_category",)),
    ]:
        part = fn(spark, small)
        assert part.columns == ["user_agent", *cols]
        for r in part.collect():
            assert tuple(r[c] for c in cols) == tuple(full[r["user_agent"]][c] for c in cols)


@pytest.mark.parametrize(
    "agent",
    [
        "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36",
        "Mozilla/5.0 (compatible; Quillspider/3.3; +https://crawler.example.net/quillspider)",
    ],
)
def test_parse_is_deterministic(spark, agent):
    assert parse(spark, [agent]) == parse(spark, [agent])


def test_no_python_in_parse_plan(spark, small):
    from uascope import jobs

    df = jobs.full_build_rows(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    # The aggregation and the whole parse run inside generated code.
    assert "*(2) Project" in plan or "*(2) HashAggregate" in plan


def test_blank_detection(spark):
    from uascope.functions.text import is_blank

    values = ["", " ", "\t", "\n", " ", "　", "\u001f", " \t ", "﻿", "a", " a ", "-", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["b"] for r in df.select("v", is_blank(F.col("v")).alias("b")).collect()}
    assert [got[v] for v in values] == [True] * 8 + [False, False, False, False, True]


TOKENS = st.sampled_from(
    ["Mozilla/5.0", "(", ")", ";", " ", "iPhone", "iPad", "Android 14", "Mobile", "Chrome/120.0.1",
     "Safari/605.1", "Version/17.2", "Windows NT 10.0", "Mac OS X 10_15_7", "CrOS x86_64 1.2.3",
     "Edg/120.1", "bot", "Spider/1.0", "compatible", "+https://x", "Touch", "\t", " ", "星河"]
)
AGENT = st.one_of(st.text(max_size=300), st.lists(TOKENS, max_size=40).map("".join))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(AGENT, min_size=1, max_size=200))
def test_arbitrary_text_parses_to_lawful_rows(spark, agents):
    # Generated strings, made up for the test: random text and shuffled agent tokens.
    distinct = sorted(set(agents))
    got = parse(spark, distinct)
    assert set(got) == set(distinct)
    for attrs in got.values():
        for v in attrs:
            assert v is not None
            if isinstance(v, str):
                assert v.strip() != "" and not all(c.isspace() for c in v)
        assert attrs[8] in CATEGORIES


def test_hot_agents_join_through_a_bounded_broadcast(spark, small):
    from uascope import jobs
    from uascope.plans import reports

    events, lookup = jobs.tracks(spark, small), jobs.device_lookup(spark, small)
    # A lookup too large to broadcast whole: only the hot agents' rows are broadcast.
    df = reports.enrich_events(events, lookup, max_broadcast_bytes=0, min_hot_rows=5, max_hot_keys=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Union" in plan
    # A small lookup is broadcast whole and the events are not shuffled for the join.
    whole = reports.enrich_events(events, lookup)
    whole.collect()
    final = whole._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "Union" not in final


def test_a_touch_comment_counts_for_windows_only(spark):
    agents = {"x (Touch)": False, "Mozilla/5.0 (Windows NT 10.0; Win64; x64; Touch) Chrome/124.0": True, "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/124.0": False}
    rows = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    assert {r["user_agent"]: r["device_is_touch_capable"] for r in flag_touch(rows).collect()} == agents
