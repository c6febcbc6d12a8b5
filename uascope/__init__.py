"""uascope: build and maintain a device lookup table from HTTP user-agent strings on Spark.

The lookup holds one row per distinct user-agent string seen in an event table, with the
browser, operating system, device maker and model, touch and crawler flags, a device
category and the time the string was last seen.  Everything runs as DataFrame plans:
parsing is a chain of native regular-expression expressions, so no Python runs per row.
"""

from uascope.schema import LOOKUP_COLUMNS, LOOKUP_SCHEMA, UNKNOWN

__all__ = ["LOOKUP_COLUMNS", "LOOKUP_SCHEMA", "UNKNOWN"]
