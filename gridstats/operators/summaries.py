"""Grouped summaries of reading measures.

One ``groupBy().agg()`` computes every statistic of a group in a single pass;
Spark runs it as a partial (map-side) aggregation followed by a final one, so
a country holding a large share of the rows is pre-aggregated in every input
task before anything is shuffled.  Means use exact unit sums
(:mod:`gridstats.functions.measures`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.measures import exact_mean, mean_from_parts, mean_parts, rounded_mean

# Output prefix -> reading column, for the two measures of the reports.
REPORT_MEASURES = {"co2_intensity": "co2_intensity_direct", "cfe_pct": "cfe_pct"}


def stat_columns(
    measures: Mapping[str, str] = REPORT_MEASURES,
    stats: Sequence[str] = ("avg", "min", "max"),
    round_to: int | None = None,
) -> list[Column]:
    """Aggregate columns ``<prefix>_<stat>`` for each measure, in measure then stat order."""
    cols = []
    for prefix, source in measures.items():
        for stat in stats:
            if stat == "avg":
                agg = exact_mean(source) if round_to is None else rounded_mean(source, round_to)
            elif stat == "min":
                agg = F.min(source)
            elif stat == "max":
                agg = F.max(source)
            else:
                raise ValueError(f"unknown statistic {stat!r}")
            if round_to is not None and stat != "avg":
                agg = F.round(agg, round_to)
            cols.append(agg.alias(f"{prefix}_{stat}"))
    return cols


def summarize(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Mapping[str, str] = REPORT_MEASURES,
    stats: Sequence[str] = ("avg", "min", "max"),
    round_to: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` (names or key expressions) and compute ``stats`` for every measure.

    ``count_as`` adds the group's row count under that name, right after the
    keys.  ``round_to`` rounds every statistic to that many decimals, halves
    away from zero (means are rounded from their exact value).
    """
    aggs = stat_columns(measures, stats, round_to)
    if count_as:
        aggs = [F.count(F.lit(1)).alias(count_as)] + aggs
    return df.groupBy(*keys).agg(*aggs)


def partial_sums(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str] = REPORT_MEASURES) -> DataFrame:
    """Per group the parts of each mean: ``<prefix>_units`` (exact sum in hundredths), ``<prefix>_rest`` and ``<prefix>_n``."""
    return df.groupBy(*keys).agg(*[part for prefix, source in measures.items() for part in mean_parts(source, prefix)])


def summary_parts(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, str] = REPORT_MEASURES) -> DataFrame:
    """What :func:`summarize` needs of a group, in a form that adds up: the parts of each mean, minimum and maximum."""
    ends = [end(source).alias(f"{prefix}_{name}") for prefix, source in measures.items() for name, end in (("min", F.min), ("max", F.max))]
    return df.groupBy(*keys).agg(*[part for prefix, source in measures.items() for part in mean_parts(source, prefix)], *ends)


def summarize_parts(
    parts: DataFrame, keys: Sequence[str], measures: Sequence[str] = tuple(REPORT_MEASURES), stats: Sequence[str] = ("avg", "min", "max")
) -> DataFrame:
    """:func:`summarize` over all rows that ``parts`` were made of, from the parts alone."""
    sums = [F.sum(f"{m}_{part}").alias(f"{m}_{part}") for m in measures for part in ("units", "rest", "n")]
    ends = [end(f"{m}_{name}").alias(f"{m}_{name}") for m in measures for name, end in (("min", F.min), ("max", F.max))]
    merged = parts.groupBy(*keys).agg(*sums, *ends)
    column = lambda m, stat: mean_from_parts(m).alias(f"{m}_avg") if stat == "avg" else F.col(f"{m}_{stat}")
    return merged.select(*keys, *[column(m, stat) for m in measures for stat in stats])


def merge_partials(partials: DataFrame, keys: Sequence[str], measures: Mapping[str, str] = REPORT_MEASURES) -> DataFrame:
    """Merge partial sums to coarser ``keys``: ``<prefix>_sum``, ``<prefix>_n``, ``<prefix>_avg``.

    Sums and counts add up exactly, so the merged mean equals the mean over
    all underlying rows - not the mean of the partial means.
    """
    parts = [f"{prefix}_{part}" for prefix in measures for part in ("units", "rest", "n")]
    aggs = [F.sum(part).alias(part) for part in parts]
    merged = partials.groupBy(*keys).agg(*aggs)
    cols = list(keys)
    for prefix in measures:
        cols += [
            (F.col(f"{prefix}_units").cast("double") / 100.0 + F.col(f"{prefix}_rest")).alias(f"{prefix}_sum"),
            F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("bigint").alias(f"{prefix}_n"),
            mean_from_parts(prefix).alias(f"{prefix}_avg"),
        ]
    return merged.select(*cols)


def join_on_keys(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """One-to-one join of summaries on ``keys``, a null key matching a null (``<=>``).

    Spark plans null-safe equality as an equi-join, so the summaries are
    hash-partitioned (or broadcast when Spark's size check allows it), never
    compared pairwise.
    """
    result = frames[0]
    for other in frames[1:]:
        renamed = other
        for k in keys:
            renamed = renamed.withColumnRenamed(k, f"__r_{k}")
        cond = None
        for k in keys:
            c = result[k].eqNullSafe(renamed[f"__r_{k}"])
            cond = c if cond is None else cond & c
        result = result.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])
    return result
