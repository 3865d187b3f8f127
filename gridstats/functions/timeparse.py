"""Reading-time parsing and calendar keys.

Reading times arrive as text on a UTC wall clock.  They are parsed to
``TIMESTAMP_NTZ`` so that calendar keys never depend on the session time
zone; text that does not match the pattern exactly gives a null time instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the reading time in the landed files.
READING_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Shape of a reading time in the standard pattern: ASCII digits and fixed separators.
READING_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_reading_time(text: Column | str, pattern: str = READING_TIME_PATTERN) -> Column:
    """Parse text with ``pattern`` to TIMESTAMP_NTZ; null when it does not parse.

    For the standard pattern, text of exactly nineteen characters in the
    shape ``dddd-dd-dd dd:dd:dd`` goes through Spark's built-in string to
    TIMESTAMP_NTZ cast, a hand-written parser much cheaper than a
    pattern-driven one, which rejects impossible dates and times (February
    30, hour 24, minute 60).  The result equals a strict parse with the
    pattern, while parsing stays the cheapest possible step of every report
    scan; neither path depends on the session time zone.

    Any other pattern is parsed strictly with ``try_to_timestamp`` and, when
    valid, again directly to TIMESTAMP_NTZ.
    """
    t = _col(text)
    if pattern == READING_TIME_PATTERN:
        return F.when((F.length(t) == 19) & t.rlike(READING_TIME_SHAPE), t.try_cast("timestamp_ntz"))
    fmt = F.lit(pattern)
    return F.when(F.try_to_timestamp(t, fmt).isNotNull(), F.to_timestamp_ntz(t, fmt))


def year_of(ts: Column | str) -> Column:
    """Calendar year as BIGINT."""
    return F.year(_col(ts)).cast("bigint")


def year_month_label(ts: Column | str) -> Column:
    """Zero-padded month label such as ``2022_03``; sorts in time order.

    Built from the extracted year and month, which never depend on the
    session time zone (formatting a timestamp can, around a daylight-saving
    gap).
    """
    c = _col(ts)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("_"), F.lpad(F.month(c).cast("string"), 2, "0"))


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def year_start(year: Column | str) -> Column:
    """Midnight of 1 January of ``year`` as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(_col(year).cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_start(label: Column | str) -> Column:
    """Midnight of the first day of a ``yyyy_MM`` month as TIMESTAMP_NTZ."""
    c = _col(label)
    return F.make_timestamp_ntz(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def hours_in_month(ts: Column | str) -> Column:
    """Number of hours in the calendar month of ``ts`` on a UTC clock."""
    return (F.dayofmonth(F.last_day(_col(ts))) * 24).cast("bigint")


def hour_number(ts: Column | str) -> Column:
    """Full hours since 1970 on the wall clock of ``ts``; steps by one from hour to hour in any session time zone."""
    return F.datediff(_col(ts).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(_col(ts))


def on_full_hour(ts: Column | str) -> Column:
    return (F.minute(_col(ts)) == 0) & (F.second(_col(ts)) == 0)
