"""Reading exported text as numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd, optionally followed by T and a clock time.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"

COMPACT_DATE_PATTERN = r"^[0-9]{8}$"

UNKNOWN_DATE = "Unknown"


def strip_text(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(" \t\r\n\f\u000b"))


NUMBER_CHARS = "0123456789+-.eE"


def parse_decimal(col: Column) -> Column:
    """Trimmed text read as a double; empty text, ``NaN`` and junk such as ``1.5d`` or ``31,2`` give NULL.

    Text made only of digits, signs, points and exponent marks is handed to the cast, which rejects any
    arrangement that is not a number; this accepts exactly ``DECIMAL_PATTERN`` without running a regex.
    """
    text = strip_text(col)
    numeric_chars = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    return F.when(numeric_chars & (F.length(text) > 0), text.try_cast("double"))


def parse_iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text (optionally with a ``T`` time) naming a real day, else NULL."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def compact_date_text(col: Column) -> Column:
    """The first eight characters read as ``yyyyMMdd``; a real day is written ``yyyy-MM-dd``, else ``Unknown``."""
    head = F.substring(F.coalesce(col, F.lit("")), 1, 8)
    day = F.when(head.rlike(COMPACT_DATE_PATTERN), F.try_to_date(head, "yyyyMMdd"))
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit(UNKNOWN_DATE))
