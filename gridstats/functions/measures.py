"""Exact means of decimal measures.

Readings carry a fixed number of decimals (two: gCO2eq/kWh and percent are
published to the hundredth).  Summing them as whole units of that precision
(hundredths) in a 64-bit integer makes every sum exact, so a mean does not
depend on how rows are split over partitions or in which order partial sums
are merged; the mean is then one correctly rounded division.  A plain
floating-point ``avg`` can differ in the last digits between two runs over
differently partitioned data.  Integer sums also keep the aggregation buffer
fixed-width, so the partial (map-side) aggregation stays in Spark's hash
aggregate and whole-stage code generation.

What a value has beyond those decimals is summed on its own, as a double, and
added to the mean; it is exactly zero for values with two decimals.  ``NaN``
and values too large for whole units go there entirely, so they count as they
do in ``avg``.

Rounding to a fixed number of places works on the same exact sums with
integer arithmetic, halves away from zero.

The builders return SQL text, so the DataFrame API (through ``F.expr``) and
the SQL front end evaluate the very same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals carried by the reading measures.
MEASURE_SCALE = 2


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def units_sql(value: str, scale: int = MEASURE_SCALE) -> str:
    """SQL: the value in whole units of ``10**-scale`` as BIGINT; null if it has none.

    For a value with ``scale`` decimals, ``value * 10**scale`` lies within a
    rounding error of a whole number, which ``rint`` returns; unlike ``ROUND``
    on a double it needs no decimal arithmetic per row.
    """
    return f"TRY_CAST(rint({value} * {10**scale}) AS BIGINT)"


def rest_sql(value: str, scale: int = MEASURE_SCALE) -> str:
    """SQL: what the value has beyond its whole units; 0 for a value with ``scale`` decimals."""
    return f"({value} - COALESCE({units_sql(value, scale)}, 0) / {10**scale}.0D)"


def units_mean_sql(sum_units: str, sum_rest: str, n: str, scale: int = MEASURE_SCALE) -> str:
    """SQL: the mean from a sum of units, the sum of the rests and a count; null for an empty group."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(COALESCE({sum_units}, 0) AS DOUBLE) / (CAST({n} AS DOUBLE) * {10**scale}.0D)"
        f" + {sum_rest} / {n} END"
    )


def units_rounded_mean_sql(sum_units: str, sum_rest: str, n: str, places: int = 6, scale: int = MEASURE_SCALE) -> str:
    """SQL: the exact mean rounded to ``places`` decimals, halves away from zero.

    With ``q = sum_units * 10**(places - scale)`` the rounded value times
    ``10**places`` is ``(2|q| + n) div 2n`` with the sign of ``q``; DECIMAL(38,0)
    keeps every step exact.  Where values have further decimals, the mean is
    rounded as a double.
    """
    if places < scale:
        raise ValueError("places must be at least the measure scale")
    q = f"(CAST({sum_units} AS DECIMAL(38,0)) * {10 ** (places - scale)})"
    magnitude = f"((2 * ABS({q}) + {n}) DIV (2 * {n}))"
    return (
        f"CASE WHEN {n} > 0 AND {sum_rest} = 0 THEN CAST(CASE WHEN {q} < 0 THEN -{magnitude} ELSE {magnitude} END AS DOUBLE)"
        f" / {10**places}.0D ELSE ROUND({units_mean_sql(sum_units, sum_rest, n, scale)}, {places}) END"
    )


def mean_sql(value: str, scale: int = MEASURE_SCALE) -> str:
    """SQL aggregate: mean of the non-null values; null when there are none."""
    return units_mean_sql(f"SUM({units_sql(value, scale)})", f"SUM({rest_sql(value, scale)})", f"COUNT({value})", scale)


def rounded_mean_sql(value: str, places: int = 6, scale: int = MEASURE_SCALE) -> str:
    """SQL aggregate: :func:`mean_sql` rounded to ``places`` decimals, halves away from zero."""
    return units_rounded_mean_sql(f"SUM({units_sql(value, scale)})", f"SUM({rest_sql(value, scale)})", f"COUNT({value})", places, scale)


def exact_mean(value: str, scale: int = MEASURE_SCALE) -> Column:
    """Aggregate: mean of the non-null values of column ``value``; null when there are none."""
    return F.expr(mean_sql(_quote(value), scale))


def rounded_mean(value: str, places: int = 6, scale: int = MEASURE_SCALE) -> Column:
    """Aggregate: mean of column ``value`` rounded to ``places`` decimals, halves away from zero."""
    return F.expr(rounded_mean_sql(_quote(value), places, scale))


def mean_parts(value: str, prefix: str, scale: int = MEASURE_SCALE) -> list[Column]:
    """Aggregates that add up over groups: ``<prefix>_units``, ``<prefix>_rest`` and ``<prefix>_n``."""
    v = _quote(value)
    return [
        F.expr(f"SUM({units_sql(v, scale)})").alias(f"{prefix}_units"),
        F.expr(f"SUM({rest_sql(v, scale)})").alias(f"{prefix}_rest"),
        F.expr(f"COUNT({v})").alias(f"{prefix}_n"),
    ]


def mean_from_parts(prefix: str, scale: int = MEASURE_SCALE) -> Column:
    """Column: the mean from the columns of :func:`mean_parts`."""
    return F.expr(units_mean_sql(*(_quote(f"{prefix}_{part}") for part in ("units", "rest", "n")), scale))
