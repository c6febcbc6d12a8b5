"""Text predicates shared by every job: blank agents, padding and the variant normal form.

Patterns use only constructs that Java (Spark) and RE2 read the same way: explicit character
classes with ``\\x{...}`` escapes and ``\\A``/``\\z`` anchors.  Java's plain ``\\s`` misses the
no-break and ideographic spaces, so the classes spell every character out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.isspace() accepts: Unicode White_Space plus the separators
# U+001C-U+001F.  A value made only of these (or empty) is a blank agent.
BLANK_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
BLANK_PATTERN = r"\A" + BLANK_CLASS + r"*\z"

# Unicode White_Space property, used for padding and trimming (no U+001C-U+001F).
SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
PADDING_PATTERN = r"\A" + SPACE_CLASS + r"|" + SPACE_CLASS + r"\z"
TRIM_PATTERN = r"\A" + SPACE_CLASS + r"+|" + SPACE_CLASS + r"+\z"


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty and whitespace-only text (in the Unicode sense)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(BLANK_PATTERN)


def is_usable(col: Column | str) -> Column:
    """True for a non-blank agent: the only agents that reach the lookup."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(BLANK_PATTERN)


def is_padded(col: Column | str) -> Column:
    """True when the value starts or ends with Unicode whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PADDING_PATTERN)


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, leaving inner text alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, TRIM_PATTERN, "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation; Spark has no built-in for it, so it runs Arrow-batched."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normal_form(col: Column | str) -> Column:
    """Variant normal form of an agent: NFC, then trim Unicode whitespace, then lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(trim_unicode(nfc(c)))


def sql_is_blank(col: str) -> str:
    """The blank test as DuckDB SQL text (RE2 reads the same character class)."""
    return f"({col} IS NULL OR regexp_full_match({col}, '{BLANK_CLASS}*'))"


def sql_trim_unicode(col: str) -> str:
    """Unicode-whitespace trim as DuckDB SQL text."""
    return f"regexp_replace({col}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"
