"""Edge cases of the lookup job on small frames built here (all agents made up)."""

import datetime as dt

from pyspark.sql import functions as F

from uascope.functions.clean import fill_unknown
from uascope.plans import refresh as R
from uascope.schema import LOOKUP_SCHEMA

EVENTS = "ua string, ts timestamp_ntz, received_at timestamp_ntz"
SOURCE = R.EventSource("ua", "ts", "received_at")
PHONE = "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36"


def t(day, hour=12, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def lookup(spark, rows):
    full = [(ua, "B", "1", "OS", "1", "U", "U", False, False, "Desktop", ts) for ua, ts in rows]
    return spark.createDataFrame(full, LOOKUP_SCHEMA)


def keys(df):
    return sorted(r["user_agent"] for r in df.collect())


def test_blanks_never_become_keys_and_unknown_is_ordinary(spark):
    rows = [(v, t(1), t(1)) for v in (None, "", "\t", " ", "　 ", "\u001f", "Unknown")]
    built = R.full_refresh(events(spark, rows), SOURCE)
    assert keys(built) == ["Unknown"]


def test_case_and_padding_variants_stay_apart(spark):
    rows = [("curl/8.0", t(1), t(1)), ("CURL/8.0", t(2), t(2)), (" curl/8.0", t(3), t(3))]
    assert keys(R.full_refresh(events(spark, rows), SOURCE)) == [" curl/8.0", "CURL/8.0", "curl/8.0"]


def test_phone_with_crawler_token_is_mobile_and_bot(spark):
    agent = PHONE + " (compatible; ExampleBot/2.1)"
    row = R.full_refresh(events(spark, [(agent, t(1), t(1))]), SOURCE).first()
    assert (row["device_category"], row["is_bot"]) == ("Mobile", True)


def test_missing_attributes_and_flags_are_filled(spark):
    df = spark.createDataFrame(
        [("ua", None, " ", "　", "x", "", None, None, None, None, None)], LOOKUP_SCHEMA
    )
    row = fill_unknown(df).first()
    assert row["device_browser"] == row["device_browser_version"] == row["device_os"] == "Unknown"
    assert row["device_os_version"] == "x" and row["device_category"] == "Unknown"
    assert row["device_is_touch_capable"] is False and row["is_bot"] is False
    assert row["user_agent"] == "ua" and row["last_seen_timestamp"] is None


def test_known_agent_keeps_its_old_time(spark):
    known = lookup(spark, [("curl/8.0", t(10))])
    new = R.incremental_refresh(events(spark, [("curl/8.0", t(12), t(12))]), known, SOURCE)
    assert new.count() == 0


def test_cutoff_day_boundaries(spark):
    known = lookup(spark, [("old", t(10, 18))])
    rows = [
        ("at-midnight", t(10, 5), t(10, 0)),
        ("day-before", t(9, 23), t(9, 23, 59)),
        ("no-receipt", t(11), None),
    ]
    ev = events(spark, rows)
    assert keys(R.incremental_refresh(ev, known, SOURCE)) == ["at-midnight"]
    assert keys(R.incremental_refresh(ev, known, SOURCE, use_cutoff=False)) == [
        "at-midnight",
        "day-before",
        "no-receipt",
    ]


def test_all_null_times_give_null_last_seen(spark):
    built = R.full_refresh(events(spark, [("curl/8.0", None, t(1)), ("curl/8.0", None, None)]), SOURCE)
    assert built.first()["last_seen_timestamp"] is None


def test_empty_lookup_means_no_cutoff(spark):
    empty = spark.createDataFrame([], LOOKUP_SCHEMA)
    rows = [("a/1", t(1), t(1)), ("b/1", t(2), None)]
    assert keys(R.incremental_refresh(events(spark, rows), empty, SOURCE)) == ["a/1", "b/1"]


def test_lookup_with_only_null_times_means_no_cutoff(spark):
    known = lookup(spark, [("old", None)])
    rows = [("a/1", t(1), t(1))]
    assert keys(R.incremental_refresh(events(spark, rows), known, SOURCE)) == ["a/1"]


def test_source_column_named_like_the_key_or_nested(spark):
    flat = spark.createDataFrame([(PHONE, t(1), t(1))], "user_agent string, ts timestamp_ntz, received_at timestamp_ntz")
    nested = flat.select(F.struct(F.col("user_agent")).alias("context"), "ts", "received_at")
    a = R.full_refresh(flat, R.EventSource("user_agent", "ts", "received_at"))
    b = R.full_refresh(nested, R.EventSource("context.user_agent", "ts", "received_at"))
    assert sorted(a.collect()) == sorted(b.collect())
    known = lookup(spark, [("other", t(1))])
    assert keys(R.incremental_refresh(flat, known, R.EventSource("user_agent", "ts", "received_at"))) == [PHONE]
