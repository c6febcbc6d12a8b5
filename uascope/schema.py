"""Schemas of the event sources and of the lookup table, and shared constants."""

from __future__ import annotations

from pyspark.sql import types as T

UNKNOWN = "Unknown"

# Device categories, in the order the classifier tests them (first match wins).
CATEGORIES = ("Mobile", "Tablet", "Desktop", "Bot", "Unknown")

# Attribute columns of the lookup, in table order.
STRING_ATTRIBUTES = (
    "device_browser",
    "device_browser_version",
    "device_os",
    "device_os_version",
    "device_brand",
    "device_model",
)
FLAG_ATTRIBUTES = ("device_is_touch_capable", "is_bot")
ATTRIBUTES = STRING_ATTRIBUTES + FLAG_ATTRIBUTES + ("device_category",)
# The seven text attributes that must never be NULL or blank.
TEXT_ATTRIBUTES = STRING_ATTRIBUTES + ("device_category",)

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("user_agent", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STRING_ATTRIBUTES]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_ATTRIBUTES]
    + [
        T.StructField("device_category", T.StringType()),
        T.StructField("last_seen_timestamp", T.TimestampNTZType()),
    ]
)
LOOKUP_COLUMNS = tuple(f.name for f in LOOKUP_SCHEMA.fields)

# Flat client event table.
TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("context_user_agent", T.StringType()),
        T.StructField("context_ip", T.StringType()),
        T.StructField("context_locale", T.StringType()),
        T.StructField("context_page_path", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Page event table whose agent sits in a nested context struct.
PAGE_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField(
            "context",
            T.StructType(
                [
                    T.StructField("user_agent", T.StringType()),
                    T.StructField("ip", T.StringType()),
                    T.StructField("locale", T.StringType()),
                    T.StructField(
                        "page",
                        T.StructType(
                            [
                                T.StructField("path", T.StringType()),
                                T.StructField("referrer", T.StringType()),
                                T.StructField("title", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_day", T.DateType()),
    ]
)

# Scheduler deliveries that start refresh runs.
TRIGGER_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("data", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# The agent set: one row per distinct agent with its latest event time.
AGENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_agent", T.StringType()),
        T.StructField("last_seen_timestamp", T.TimestampNTZType()),
    ]
)

BATCH_SIZE = 10_000
