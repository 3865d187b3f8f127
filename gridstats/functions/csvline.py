"""Splitting landed CSV lines into fields with Spark's own CSV parser.

A line is a comma-separated record; a double-quoted field may hold commas
and loses its quotes.  ``from_csv`` does the splitting on the JVM, so no
Python runs per line.  The field count is computed separately (commas outside
quoted sections, plus one) because the parser silently pads short records
and drops extra fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstats.schema import READING_FIELDS

# Parser options: RFC 4180 quoting, text kept exactly (no trimming).
CSV_FIELD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # The parser takes a fresh buffer for every line; of the usual million characters, that costs more than the parsing.
    "inputBufferSize": "4096",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields; 0 for an empty line.

    Commas inside a quoted field do not count.  Only a quote that begins a
    field opens one; a quote elsewhere is text.
    """
    c = _col(line)
    unquoted = F.regexp_replace(c, '(^|,)"(?:[^"]++|"")*+"', "$1")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    return F.when(F.length(c) == 0, F.lit(0)).otherwise(commas + 1)


def split_reading_fields(line: Column | str) -> Column:
    """Struct of the eleven reading fields as text (empty text becomes null)."""
    schema = ", ".join(f"`{name}` STRING" for name in READING_FIELDS)
    return F.from_csv(_col(line), schema, CSV_FIELD_OPTIONS)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_double(text: Column) -> Column:
    """Text to DOUBLE; null for anything but a plain decimal number."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """``true``/``false`` to BOOLEAN; anything else null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
