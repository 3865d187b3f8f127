"""Dashboard points: publishing results as long-format points and reading them back.

Results are published as points (one per result row and field) into a points
table partitioned by measurement; dashboards read one measurement within a
time range, filter on tags and fields, and pivot fields back to columns.
Reading one measurement prunes the table to that partition, and the tag and
time filters run in the scan's filter stage before the single pivot
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.timeparse import month_start, year_start
from gridstats.operators.points import pivot_points, to_points
from gridstats.plans.reports import DEFAULT_COUNTRY, monthly_trend, readings_table, yearly_stats
from gridstats.session import new_run_folder
from gridstats.sources.points import KNOWN_TAGS, flatten_tags, read_points, tag, write_points
from gridstats.sources.tables import read_table

# Point field names of the published yearly statistics: field -> result column.
YEARLY_FIELDS = {
    "Year": "year",
    "CO2_int_avg": "co2_intensity_avg",
    "CO2_int_min": "co2_intensity_min",
    "CO2_int_max": "co2_intensity_max",
    "CFE_%_avg": "cfe_pct_avg",
    "CFE_%_min": "cfe_pct_min",
    "CFE_%_max": "cfe_pct_max",
}
# Point field names of a published monthly trend: field -> trend column.
TREND_FIELDS = {"Year_Month": "year_month", "CO2_int_avg": "co2_intensity_avg", "CFE_%_avg": "cfe_pct_avg"}

# Every known field as a pivoted column: output column -> (field, value column).
KNOWN_FIELDS = {
    "year": ("Year", "value_long"),
    "year_month": ("Year_Month", "value_string"),
    "co2_int_avg": ("CO2_int_avg", "value_double"),
    "co2_int_min": ("CO2_int_min", "value_double"),
    "co2_int_max": ("CO2_int_max", "value_double"),
    "cfe_pct_avg": ("CFE_%_avg", "value_double"),
    "cfe_pct_min": ("CFE_%_min", "value_double"),
    "cfe_pct_max": ("CFE_%_max", "value_double"),
    "job_time": ("job_time", "value_double"),
    "run_num": ("run_num", "value_long"),
}

SERIES_START = "2000-01-01 00:00:00"
SERIES_STOP = "2030-01-01 06:00:00"
POINT_COLUMNS = ["measurement", "ts", "country", "field", "value_double", "value_long", "value_string"]


def points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_points")


# ---------------------------------------------------------------- publishing


def yearly_points(yearly: DataFrame, measurement: str = "query1_df") -> DataFrame:
    """Points of a yearly statistics table: one per row with a year and non-null field; ts = 1 January."""
    rows = yearly.where(F.col("year").isNotNull())
    return to_points(rows, measurement, year_start("year"), {"Country": F.col("country")}, YEARLY_FIELDS)


def trend_points(trend: DataFrame, country: str, measurement: str = "query2_df") -> DataFrame:
    """Points of a monthly trend: one per month with a label and non-null field; ts = first of the month."""
    rows = trend.where(F.col("year_month").isNotNull())
    return to_points(rows, measurement, month_start("year_month"), {"Country": F.lit(country)}, TREND_FIELDS)


def publish(spark: SparkSession, points: DataFrame, measurement: str, points_path: str) -> DataFrame:
    """Write the points of a measurement (replacing earlier ones) and return them read back, Country as a column."""
    write_points(points, points_path)
    stored = read_points(spark, points_path).where(F.col("measurement") == measurement)
    return stored.select("measurement", "ts", tag("Country").alias("country"), "field", "value_double", "value_long", "value_string")


def run_result_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "result_points")
    return publish(spark, yearly_points(yearly_stats(readings_table(spark, tables_dir))), "query1_df", f"{out}/points")


def run_trend_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "trend_points")
    trend = monthly_trend(readings_table(spark, tables_dir), DEFAULT_COUNTRY)
    return publish(spark, trend_points(trend, DEFAULT_COUNTRY), "query2_df", f"{out}/points")


# ---------------------------------------------------------------- reading back


def run_scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points with the known tags flattened into columns, row for row."""
    return flatten_tags(points_table(spark, tables_dir))


def pivot_all_points(points: DataFrame) -> DataFrame:
    """One wide row per (measurement, ts, tag set), one column per known field.

    Maps cannot be grouping keys, so the tag set is grouped by its sorted
    entries; equal maps give equal keys whatever their entry order.
    """
    keyed = points.withColumn("__tagset", F.array_sort(F.map_entries("tags")))
    wide = pivot_points(keyed, ["measurement", "ts", "__tagset"], KNOWN_FIELDS)
    tags = F.map_from_entries("__tagset")
    return wide.select(
        "measurement",
        "ts",
        *[F.try_element_at(tags, F.lit(key)).alias(name) for name, key in KNOWN_TAGS.items()],
        *KNOWN_FIELDS.keys(),
    )


def run_pivot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_all_points(points_table(spark, tables_dir))


def select_points(
    points: DataFrame,
    measurement: str,
    fields: Sequence[str],
    start: str = SERIES_START,
    stop: str = SERIES_STOP,
    tag_filter: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Points of one measurement with ts in [start, stop), one of ``fields`` and tags among given values."""
    cond = (
        (F.col("measurement") == F.lit(measurement))
        & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("ts") < F.lit(stop).cast("timestamp_ntz"))
        & F.col("field").isin(list(fields))
    )
    for key, values in (tag_filter or {}).items():
        cond = cond & tag(key).isin(list(values))
    return points.where(cond)


def series(points: DataFrame, row_tags: dict[str, str], fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Pivot selected points to one row per (ts, row tags)."""
    keyed = points.select("ts", *[tag(key).alias(name) for name, key in row_tags.items()], "field", "value_double", "value_long", "value_string")
    return pivot_points(keyed, ["ts", *row_tags.keys()], fields).orderBy("ts", *row_tags.keys())


def yearly_series(
    points: DataFrame,
    measurement: str = "query1_rdd",
    countries: Sequence[str] = ("Valtoria", "Norrheim"),
    start: str = SERIES_START,
    stop: str = SERIES_STOP,
) -> DataFrame:
    """Yearly result points of chosen countries, pivoted to (ts, country, zone, year, means)."""
    fields = {"year": ("Year", "value_long"), "co2_int_avg": ("CO2_int_avg", "value_double"), "cfe_pct_avg": ("CFE_%_avg", "value_double")}
    chosen = select_points(points, measurement, [f for f, _ in fields.values()], start, stop, {"Country": countries})
    return series(chosen, {"country": "Country", "zone": "Zone"}, fields)


def monthly_series(points: DataFrame, measurement: str = "query2_rdd", start: str = SERIES_START, stop: str = SERIES_STOP) -> DataFrame:
    """Monthly result points of one measurement, pivoted to (ts, country, zone, year_month, means)."""
    fields = {
        "year_month": ("Year_Month", "value_string"),
        "co2_int_avg": ("CO2_int_avg", "value_double"),
        "cfe_pct_avg": ("CFE_%_avg", "value_double"),
    }
    chosen = select_points(points, measurement, [f for f, _ in fields.values()], start, stop)
    return series(chosen, {"country": "Country", "zone": "Zone"}, fields)


def run_time_series(points: DataFrame, measurement: str = "perf_query1_rdd_csv", start: str = SERIES_START, stop: str = SERIES_STOP) -> DataFrame:
    """Timing points of one benchmark configuration, pivoted to (ts, workers, batch, run_num, job_time)."""
    fields = {"run_num": ("run_num", "value_long"), "job_time": ("job_time", "value_double")}
    chosen = select_points(points, measurement, [f for f, _ in fields.values()], start, stop)
    return series(chosen, {"workers": "workers", "batch": "batch"}, fields)


def run_yearly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_series(points_table(spark, tables_dir))


def run_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_series(points_table(spark, tables_dir))


def run_run_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_time_series(points_table(spark, tables_dir))


def run_filter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored points the yearly dashboard reads, before pivoting: one measurement, two countries,
    a half-open time range and three fields, with the known tags as columns."""
    chosen = select_points(
        points_table(spark, tables_dir), "query1_rdd", ["Year", "CO2_int_avg", "CFE_%_avg"], tag_filter={"Country": ["Valtoria", "Norrheim"]}
    )
    return flatten_tags(chosen)


def current_points(points: DataFrame) -> DataFrame:
    """``points`` without repeated ones and without results that were published again later.

    The points of one measurement, time and tags form a result.  One that
    names a year or month is outdated when a result of the same measurement,
    tags and period has a later time.  Timings name no period and all stay.
    Points without tags and points with an empty set of tags count as alike.
    """
    entries = F.array_sort(F.map_entries(F.coalesce("tags", F.expr("CAST(map() AS MAP<STRING, STRING>)"))))
    columns = [c for c in points.columns if c != "tags"]
    distinct = points.select(*columns, entries.alias("entries")).distinct()
    period = {"year": ("Year", "value_long"), "month": ("Year_Month", "value_string")}
    results = pivot_points(distinct, ["measurement", "entries", "ts"], period)
    # Results without a period stand for themselves, so their own time keeps them apart.
    alone = F.when(F.col("year").isNull() & F.col("month").isNull(), F.col("ts")).alias("alone")
    last = results.groupBy("measurement", "entries", "year", "month", alone).agg(F.max("ts").alias("ts"))
    kept = distinct.join(last.select("measurement", "entries", "ts"), ["measurement", "entries", "ts"], "left_semi")
    return kept.withColumn("tags", F.map_from_entries("entries")).select(*points.columns)


def prune_points(spark: SparkSession, points_path: str) -> DataFrame:
    """Leave only the :func:`current_points` in the stored table; returns them with their tags as columns.

    They are written beside the table first, so it is never read while its
    partitions are replaced.  Every measurement keeps its latest results, so
    every partition is replaced.
    """
    kept = f"{new_run_folder(spark, 'prune_points')}/kept"
    current_points(read_points(spark, points_path)).write.parquet(kept)
    write_points(read_points(spark, kept), points_path)
    return flatten_tags(read_points(spark, points_path)).drop("tag_count")


def run_prune_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prune a copy of the stored points."""
    path = f"{new_run_folder(spark, 'points')}/points"
    write_points(points_table(spark, tables_dir), path)
    return prune_points(spark, path)
