"""Statistics reports over landed readings.

Each report is a pure function from a readings DataFrame to a result
DataFrame, plus a ``run_<name>(spark, tables_dir)`` that reads the
``grid_readings`` table of a table folder.  Every reading row counts (copies
and revisions included) unless a report says otherwise; countries and zones
are compared as stored, so differently spelled names stay separate groups.
The reading time is ``datetime_utc`` parsed with ``yyyy-MM-dd HH:mm:ss``;
other text gives a null time, which forms its own (null) period.

All grouping is done with single-pass ``groupBy().agg()`` plans: partial
aggregation in every scan task, one shuffle of per-task partial results, and
a final aggregation, so a hot country costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats.functions.timeparse import hour_of_day, parse_reading_time, year_month_label, year_of
from gridstats.operators.ranking import extremes, top_k
from gridstats.operators.summaries import REPORT_MEASURES, join_on_keys, merge_partials, partial_sums, summarize
from gridstats.sources.tables import read_table

DEFAULT_COUNTRY = "Valtoria"
EXTREMES_K = 5
ZONE_MONTHS_K = 10

YEARLY_COLUMNS = [
    "year",
    "country",
    "co2_intensity_avg",
    "co2_intensity_min",
    "co2_intensity_max",
    "cfe_pct_avg",
    "cfe_pct_min",
    "cfe_pct_max",
]
# Columns of a monthly trend and of its extremes.
TREND_COLUMNS = ["year_month", "co2_intensity_avg", "cfe_pct_avg"]
EXTREMES_COLUMNS = TREND_COLUMNS + ["metric", "direction", "rank"]
# Metric label -> trend column, in block order.
EXTREME_METRICS = {"co2_intensity": "co2_intensity_avg", "cfe_pct": "cfe_pct_avg"}


def small_sorted(df: DataFrame, *cols) -> DataFrame:
    """Sort a small result (bounded by its keys, not by the input) in one task.

    A single-partition exchange replaces the range partitioning of a global
    sort, which needs an extra sampling job; only the aggregated result rows
    are moved, the aggregation itself stays parallel.
    """
    return df.repartition(1).orderBy(*cols)


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_readings")


# ---------------------------------------------------------------- yearly


def yearly_stats(readings: DataFrame, round_to: int | None = None) -> DataFrame:
    """Yearly mean, minimum and maximum of both measures per country, ordered by country, year."""
    # Grouping on the key expression directly keeps the plan to one
    # aggregation step; its output columns are already in report order.
    year = year_of(parse_reading_time("datetime_utc")).alias("year")
    return small_sorted(summarize(readings, [year, "country"], round_to=round_to), "country", "year")


def run_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_stats(readings_table(spark, tables_dir))


def zone_yearly_stats(readings: DataFrame) -> DataFrame:
    """Yearly statistics per grid zone with the group's row count."""
    keyed = readings.select("zone_id", year_of(parse_reading_time("datetime_utc")).alias("year"), *REPORT_MEASURES.values())
    return summarize(keyed, ["zone_id", "year"], count_as="readings").orderBy("zone_id", "year")


def run_zone_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_yearly_stats(readings_table(spark, tables_dir))


def join_summaries(readings: DataFrame) -> DataFrame:
    """Yearly statistics assembled from three separately computed summaries (means, minima, maxima).

    The summaries are joined one to one on (year, country) with null-safe
    equality, so a null year or country is matched, never lost or doubled.
    """
    keyed = readings.select(
        year_of(parse_reading_time("datetime_utc")).alias("year"), "country", *REPORT_MEASURES.values()
    )
    keys = ["year", "country"]
    means = summarize(keyed, keys, stats=("avg",))
    minima = summarize(keyed, keys, stats=("min",))
    maxima = summarize(keyed, keys, stats=("max",))
    return join_on_keys([means, minima, maxima], keys).select(*YEARLY_COLUMNS).orderBy("country", "year")


def run_join_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_summaries(readings_table(spark, tables_dir))


def mean_from_partials(readings: DataFrame) -> DataFrame:
    """Yearly sums, counts and means per country, merged from monthly partial sums.

    Shows that per-month partial results (for example from earlier runs or
    separate partitions) combine into exactly the yearly mean over all
    readings, because exact sums and counts are merged, not means.
    """
    ts = parse_reading_time("datetime_utc")
    keyed = readings.select("country", year_of(ts).alias("year"), F.month(ts).alias("month"), *REPORT_MEASURES.values())
    monthly = partial_sums(keyed, ["country", "year", "month"])
    return merge_partials(monthly, ["country", "year"]).orderBy("country", "year")


def run_mean_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_from_partials(readings_table(spark, tables_dir))


def yearly_change(readings: DataFrame) -> DataFrame:
    """Year-over-year change of the yearly means per country.

    The previous value comes from the same country's row for ``year - 1``;
    a missing year is not bridged.  The window runs over the small yearly
    table, never over readings.
    """
    yearly = yearly_stats(readings).where(F.col("year").isNotNull())
    w = Window.partitionBy("country").orderBy("year")
    prev_year = F.lag("year").over(w)
    consecutive = prev_year == F.col("year") - 1
    out = yearly.select(
        "country",
        "year",
        "co2_intensity_avg",
        "cfe_pct_avg",
        F.when(consecutive, F.col("co2_intensity_avg") - F.lag("co2_intensity_avg").over(w)).alias("co2_intensity_change"),
        F.when(consecutive, F.col("cfe_pct_avg") - F.lag("cfe_pct_avg").over(w)).alias("cfe_pct_change"),
    )
    return out.orderBy("country", "year")


def run_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_change(readings_table(spark, tables_dir))


def yearly_country_ranking(readings: DataFrame) -> DataFrame:
    """Countries ranked within each year by yearly mean intensity, lowest first; ties share a rank."""
    yearly = yearly_stats(readings).where(F.col("year").isNotNull() & F.col("co2_intensity_avg").isNotNull())
    w = Window.partitionBy("year").orderBy("co2_intensity_avg")
    return yearly.select(
        "year",
        "country",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("year")).cast("bigint").alias("countries"),
        "co2_intensity_avg",
        "cfe_pct_avg",
    ).orderBy("year", "rank", "country")


def run_yearly_country_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_country_ranking(readings_table(spark, tables_dir))


# ---------------------------------------------------------------- monthly


def monthly_trend(readings: DataFrame, country: str = DEFAULT_COUNTRY, round_to: int | None = None) -> DataFrame:
    """Monthly means of both measures for one country (exact match), ordered by month.

    The country filter is on a stored column, so it reaches the Parquet scan
    as a pushed filter.
    """
    month = year_month_label(parse_reading_time("datetime_utc")).alias("year_month")
    mine = readings.where(F.col("country") == F.lit(country))
    return small_sorted(summarize(mine, [month], stats=("avg",), round_to=round_to), "year_month")


def run_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trend(readings_table(spark, tables_dir))


def monthly_extremes(trend: DataFrame, k: int = EXTREMES_K) -> DataFrame:
    """The k highest and k lowest months per measure of a monthly trend, as four ordered blocks.

    Equal means put the earlier month first and a null month last.
    """
    # A trend holds at most one row per month: rank it in one task, with no
    # shuffle for the window or the final sort.
    ranked = extremes(trend.repartition(1), EXTREME_METRICS, k, tiebreak=[F.col("year_month").asc_nulls_last()])
    return ranked.orderBy("block", "rank").select(*EXTREMES_COLUMNS)


def run_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_extremes(monthly_trend(readings_table(spark, tables_dir)))


def country_monthly_stats(readings: DataFrame) -> DataFrame:
    """Monthly means and reading counts for every country at once."""
    keyed = readings.select(
        "country", year_month_label(parse_reading_time("datetime_utc")).alias("year_month"), *REPORT_MEASURES.values()
    )
    stats = summarize(keyed, ["country", "year_month"], stats=("avg",), count_as="readings")
    return stats.select("country", "year_month", "readings", "co2_intensity_avg", "cfe_pct_avg").orderBy("country", "year_month")


def run_country_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_monthly_stats(readings_table(spark, tables_dir))


def extremes_by_country(readings: DataFrame, k: int = EXTREMES_K) -> DataFrame:
    """Monthly extremes for every country at once.

    Ranks run over the per-country monthly table (at most one row per month),
    so the window partitions are small whatever the size of a country.
    """
    monthly = country_monthly_stats(readings).drop("readings")
    ranked = extremes(monthly, EXTREME_METRICS, k, group_cols=["country"], tiebreak=[F.col("year_month").asc_nulls_last()])
    return ranked.orderBy("country", "block", "rank").select(
        "country", "metric", "direction", "rank", "year_month", "co2_intensity_avg", "cfe_pct_avg"
    )


def run_extremes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes_by_country(readings_table(spark, tables_dir))


def group_min_max(readings: DataFrame) -> DataFrame:
    """Minimum and maximum of both measures, and the row count, per zone and month."""
    keyed = readings.select(
        "zone_id", year_month_label(parse_reading_time("datetime_utc")).alias("year_month"), *REPORT_MEASURES.values()
    )
    stats = summarize(keyed, ["zone_id", "year_month"], stats=("min", "max"), count_as="readings")
    return stats.select(
        "zone_id", "year_month", "readings", "co2_intensity_min", "co2_intensity_max", "cfe_pct_min", "cfe_pct_max"
    )


def run_group_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_min_max(readings_table(spark, tables_dir))


def zone_month_means(readings: DataFrame) -> DataFrame:
    """Mean direct intensity per zone and month over readings with a parsable time."""
    ts = parse_reading_time("datetime_utc")
    keyed = readings.select("zone_id", ts.alias("ts"), "co2_intensity_direct").where(F.col("ts").isNotNull())
    keyed = keyed.select("zone_id", year_month_label("ts").alias("year_month"), "co2_intensity_direct")
    return summarize(keyed, ["zone_id", "year_month"], measures={"co2_intensity": "co2_intensity_direct"}, stats=("avg",))


def zone_months_ranked(readings: DataFrame, k: int = ZONE_MONTHS_K, highest: bool = True) -> DataFrame:
    """The k zone-months with the highest (or lowest) mean intensity; ties to the earlier month, then smaller zone."""
    means = zone_month_means(readings)
    best = top_k(means, "co2_intensity_avg", k, ascending=not highest, tiebreak=[F.col("year_month").asc(), F.col("zone_id").asc()])
    return best.select("rank", "zone_id", "year_month", "co2_intensity_avg").orderBy("rank")


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_months_ranked(readings_table(spark, tables_dir), highest=True)


def run_bottom_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_months_ranked(readings_table(spark, tables_dir), highest=False)


# ---------------------------------------------------------------- daily and hourly


def daily_stats(readings: DataFrame) -> DataFrame:
    """Daily mean, minimum and maximum of both measures per country (readings with a parsable time)."""
    ts = parse_reading_time("datetime_utc")
    keyed = readings.select("country", ts.alias("ts"), *REPORT_MEASURES.values()).where(F.col("ts").isNotNull())
    keyed = keyed.withColumn("day", F.to_date("ts"))
    return summarize(keyed, ["country", "day"], count_as="readings").orderBy("country", "day")


def run_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_stats(readings_table(spark, tables_dir))


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Mean of both measures per country and UTC hour of the day over all dates."""
    ts = parse_reading_time("datetime_utc")
    keyed = readings.select("country", ts.alias("ts"), *REPORT_MEASURES.values()).where(F.col("ts").isNotNull())
    keyed = keyed.withColumn("hour_of_day", hour_of_day("ts"))
    stats = summarize(keyed, ["country", "hour_of_day"], stats=("avg",), count_as="readings")
    return stats.select("country", "hour_of_day", "readings", "co2_intensity_avg", "cfe_pct_avg").orderBy("country", "hour_of_day")


def run_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_of_day_profile(readings_table(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_intensity_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of direct intensity per country and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    partially in every scan task; its rank error is at most n / ``accuracy``.
    Each percentile is a value that occurs in the group.
    """
    keyed = readings.where(F.col("co2_intensity_direct").isNotNull()).select(
        "country", year_of(parse_reading_time("datetime_utc")).alias("year"), "co2_intensity_direct"
    )
    q = F.percentile_approx("co2_intensity_direct", [0.1, 0.5, 0.9], accuracy)
    stats = keyed.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select(
        "country", "year", "n", F.col("q")[0].alias("co2_p10"), F.col("q")[1].alias("co2_p50"), F.col("q")[2].alias("co2_p90")
    ).orderBy("country", "year")


def run_approx_intensity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_intensity_percentiles(readings_table(spark, tables_dir))


def approx_distinct_zone_hours(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and approximate distinct (zone, reading-time text) pairs per country.

    HyperLogLog++ sketches with relative standard deviation ``rsd`` are
    merged across tasks; memory per group is fixed, whatever its size.
    """
    pair = F.struct(F.col("zone_id"), F.col("datetime_utc"))
    stats = readings.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(pair, rsd).cast("double").alias("zone_hours_estimate")
    )
    return stats.orderBy("country")


def run_approx_distinct_zone_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_zone_hours(readings_table(spark, tables_dir))


# ---------------------------------------------------------------- building blocks as jobs


def calendar_keys(readings: DataFrame) -> DataFrame:
    """Every reading with its parsed time and calendar keys: the shared first step of the reports."""
    ts = parse_reading_time("datetime_utc")
    return readings.select(
        "source_file",
        "line_no",
        "country",
        "zone_id",
        ts.alias("ts"),
        year_of(ts).alias("year"),
        F.month(ts).alias("month"),
        year_month_label(ts).alias("year_month"),
        F.to_date(ts).alias("day"),
        hour_of_day(ts).alias("hour_of_day"),
    )


def run_calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_keys(readings_table(spark, tables_dir))


def filter_country(readings: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The readings of one country, matched exactly; the filter is pushed into the scan."""
    return readings.where(F.col("country") == F.lit(country))


def run_filter_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_country(readings_table(spark, tables_dir))


def run_round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly statistics through the DataFrame API with every value rounded to six places."""
    return yearly_stats(readings_table(spark, tables_dir), round_to=6)
