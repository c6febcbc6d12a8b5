"""Cleaning of parsed attributes: lookup types and the 'Unknown' fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.functions.text import BLANK_PATTERN
from uascope.schema import FLAG_ATTRIBUTES, LOOKUP_SCHEMA, TEXT_ATTRIBUTES, UNKNOWN


def fill_unknown_column(name: str, col: Column) -> Column:
    """'Unknown' for a NULL or blank text attribute; false for a NULL flag."""
    if name in FLAG_ATTRIBUTES:
        return F.coalesce(col, F.lit(False))
    return F.when(col.isNull() | col.rlike(BLANK_PATTERN), F.lit(UNKNOWN)).otherwise(col)


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill every NULL or blank attribute of a lookup-shaped frame; the key and time stay as they are."""
    cols = [c for c in TEXT_ATTRIBUTES + FLAG_ATTRIBUTES if c in df.columns]
    return df.withColumns({c: fill_unknown_column(c, F.col(c)) for c in cols})


def enforce_types(df: DataFrame) -> DataFrame:
    """Cast a loosely typed lookup (e.g. all text) to the lookup schema, in table order.

    Text stays text, so a version '10.10' is never read as a number; flags become boolean;
    the time becomes a timestamp without zone.
    """
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOOKUP_SCHEMA.fields]
    )
