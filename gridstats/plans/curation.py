"""Data-quality checks and curated (current, canonical) views of the readings.

Landed readings contain repeated lines, re-sent hours from revision files,
misspelled country names, unparsable times and out-of-range values.  These
jobs validate and deduplicate them, keep the current version of every
zone-hour, audit revisions, measure coverage and lateness, and compute the
reports over current readings with the canonical country of each zone taken
from the zone catalogue.

Joins with the zone catalogue are equi-joins on ``zone_id``; Spark's planner
broadcasts the catalogue only when its size check allows it and otherwise
shuffles both sides.  Readings are pre-aggregated before such joins where
the result allows it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.timeparse import hours_in_month, parse_reading_time, year_month_label, year_of
from gridstats.operators.gaps import missing_hour_runs
from gridstats.operators.latest import latest_per_key, upsert
from gridstats.operators.summaries import REPORT_MEASURES, summarize
from gridstats.plans.reports import DEFAULT_COUNTRY, readings_table
from gridstats.schema import CURRENT_READINGS, READINGS
from gridstats.session import new_run_folder
from gridstats.sources.files import write_table
from gridstats.sources.landed import landed_readings
from gridstats.sources.tables import read_table

# Version order of a zone-hour: latest ingestion, then greatest file, then line.
VERSION_ORDER = ["ingested_at", "source_file", "line_no"]
CURRENT_KEY = ["zone_id", "ts"]
CURRENT_COLUMNS = [f.name for f in CURRENT_READINGS.fields]
# Storage partitions of a current-readings table: a hash bucket of the zone
# and the year, so an upsert of one landed file (one zone, one year)
# rewrites one partition.
CURRENT_PARTITIONS = ["zone_bucket", "ts_year"]
ZONE_BUCKETS = 16


def zones_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_zones")


# ---------------------------------------------------------------- validation


def validation_flags(readings: DataFrame) -> DataFrame:
    """Readings with ``reasons`` (rules broken, in rule order) and ``valid``."""
    ts = parse_reading_time("datetime_utc")
    co2, cfe = F.col("co2_intensity_direct"), F.col("cfe_pct")
    rules = [
        ("bad_time", ts.isNull()),
        ("no_country", F.col("country").isNull() | F.col("country").rlike(r"^\s*$")),
        ("no_co2", co2.isNull()),
        ("negative_co2", co2 < 0),
        ("no_cfe", cfe.isNull()),
        ("cfe_out_of_range", (cfe < 0) | (cfe > 100)),
    ]
    broken = [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]
    valid = ~reduce(or_, [cond for _, cond in broken])
    # Most rows are valid; only the others need their reasons listed.
    listed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in broken]), lambda r: r.isNotNull())
    reasons = F.when(valid, F.array().cast("array<string>")).otherwise(listed)
    return readings.withColumns({"reasons": reasons, "valid": valid})


def validate_readings(readings: DataFrame, checked_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Check every reading; write valid rows and quarantined rows with reasons when paths are given.

    Returns (source_file, line_no, valid, reasons) for every input row.
    """
    flagged = validation_flags(readings)
    if checked_path:
        write_table(flagged.where("valid").select(*READINGS.fieldNames()), checked_path)
    if quarantine_path:
        write_table(flagged.where("NOT valid").select(*READINGS.fieldNames(), "reasons"), quarantine_path)
    return flagged.select("source_file", "line_no", "valid", "reasons")


def run_validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "validate_readings")
    return validate_readings(readings_table(spark, tables_dir), f"{out}/checked", f"{out}/quarantine")


# ---------------------------------------------------------------- dedupe and current values


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per landed file line (``source_file``, ``line_no``); revisions stay separate rows.

    Copies of a line are identical, so grouping on all columns keeps exactly
    one of them.  Rows are dealt by line first: few are copies, so combining
    them before the exchange would fill a task's memory and disk for nothing.
    """
    return readings.select(*READINGS.fieldNames()).repartition("source_file", "line_no").distinct()


def run_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "dedupe_readings")
    write_table(dedupe_readings(readings_table(spark, tables_dir)), out)
    return spark.read.schema(READINGS).parquet(out)


def current_candidates(readings: DataFrame) -> DataFrame:
    """Readings with a parsed ``ts`` in current-readings column order; rows without a time left out."""
    return readings.withColumn("ts", parse_reading_time("datetime_utc")).where(F.col("ts").isNotNull()).select(*CURRENT_COLUMNS)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Current value of every zone-hour: the most recently ingested version (ties to the greater file, then line)."""
    return latest_per_key(current_candidates(readings), CURRENT_KEY, VERSION_ORDER)


def current_values(readings: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the current reading of every zone-hour; no other column is read or shuffled."""
    timed = readings.select("zone_id", parse_reading_time("datetime_utc").alias("ts"), *VERSION_ORDER, *columns)
    return latest_per_key(timed.where("ts IS NOT NULL"), CURRENT_KEY, VERSION_ORDER).select(*CURRENT_KEY, *columns)


def with_current_partitions(current: DataFrame, buckets: int = ZONE_BUCKETS) -> DataFrame:
    return current.withColumn("zone_bucket", F.pmod(F.xxhash64("zone_id"), F.lit(buckets)).cast("int")).withColumn(
        "ts_year", F.year("ts")
    )


def upsert_current(spark: SparkSession, table_path: str, rows: DataFrame, buckets: int = ZONE_BUCKETS) -> None:
    """Merge current-reading rows into the current table at ``table_path`` by (zone_id, ts)."""
    upsert(spark, table_path, with_current_partitions(rows.select(*CURRENT_COLUMNS), buckets), CURRENT_KEY, VERSION_ORDER, CURRENT_PARTITIONS)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS)


def run_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current readings table keyed by zone and hour, and read it back."""
    table = new_run_folder(spark, "current_readings")
    upsert_current(spark, table, current_candidates(readings_table(spark, tables_dir)))
    return read_current(spark, table)


def revision_changes(readings: DataFrame) -> DataFrame:
    """For every zone-hour landed in two or more files: version count, first and current values."""
    cand = current_candidates(readings)
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], F.col("co2_intensity_direct"), F.col("cfe_pct"))
    per_hour = cand.groupBy(*CURRENT_KEY).agg(
        F.count_distinct("source_file").alias("versions"), F.min(version).alias("first"), F.max(version).alias("current")
    )
    return per_hour.where(F.col("versions") >= 2).select(
        *CURRENT_KEY,
        "versions",
        F.col("first.co2_intensity_direct").alias("first_co2"),
        F.col("current.co2_intensity_direct").alias("current_co2"),
        F.col("first.cfe_pct").alias("first_cfe"),
        F.col("current.cfe_pct").alias("current_cfe"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("current.ingested_at").alias("current_ingested_at"),
    )


def run_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_changes(readings_table(spark, tables_dir))


# ---------------------------------------------------------------- coverage and lateness


def coverage_from_hour_counts(per_hour: DataFrame) -> DataFrame:
    """Coverage per zone and month from row counts per (zone_id, ts) (column ``n``)."""
    per_month = per_hour.groupBy("zone_id", year_month_label("ts").alias("year_month")).agg(
        F.first(hours_in_month("ts")).alias("expected_hours"),
        F.count(F.lit(1)).alias("present_hours"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_hours"),
    )
    return per_month.select(
        "zone_id",
        "year_month",
        "expected_hours",
        "present_hours",
        (F.col("expected_hours") - F.col("present_hours")).alias("missing_hours"),
        "repeated_hours",
    )


def coverage_report(readings: DataFrame) -> DataFrame:
    """Expected, present, missing and repeated hours per zone and month.

    Two aggregations: rows per (zone, time), then per (zone, month); both
    combine map-side, so the work per zone is bounded by its distinct hours.
    """
    times = readings.select("zone_id", parse_reading_time("datetime_utc").alias("ts")).where(F.col("ts").isNotNull())
    per_time = times.groupBy("zone_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    return coverage_from_hour_counts(per_time).orderBy("zone_id", "year_month")


def run_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_report(readings_table(spark, tables_dir))


def missing_hour_gaps(readings: DataFrame) -> DataFrame:
    """Every run of consecutive missing hours inside each zone's covered period."""
    times = readings.select("zone_id", parse_reading_time("datetime_utc").alias("ts"))
    return missing_hour_runs(times, "zone_id", "ts").orderBy("zone_id", "gap_start")


def run_missing_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_hour_gaps(readings_table(spark, tables_dir))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per landed file: rows, first ingestion, last reading hour and the whole hours between them (floor)."""
    per_file = readings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max(parse_reading_time("datetime_utc")).alias("last_reading_ts"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("last_reading_ts"), F.col("first_ingested_at"))
    hour = F.lit(3_600_000_000)
    delay = ((micros - F.pmod(micros, hour)) / hour).cast("bigint")
    return per_file.withColumn("delay_hours", delay).orderBy(F.col("delay_hours").desc_nulls_last(), "source_file")


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(readings_table(spark, tables_dir))


# ---------------------------------------------------------------- canonical countries


def country_name_variants(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per (stored country text, catalogue country of the zone), and whether they match exactly.

    Readings are counted per (country, zone) before the join, so the join
    input is one row per spelling and zone, not one per reading.
    """
    per_zone = readings.groupBy("country", "zone_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_zone.join(zones.select("zone_id", F.col("country").alias("canonical_country")), "zone_id", "left")
    variants = joined.groupBy(F.col("country").alias("stored_country"), "canonical_country").agg(F.sum("rows").alias("rows"))
    matches = F.coalesce(F.col("stored_country") == F.col("canonical_country"), F.lit(False))
    return variants.withColumn("matches", matches).orderBy("stored_country", "canonical_country")


def run_country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_name_variants(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


def canonical_current(readings: DataFrame, zones: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the current readings with the catalogue country of the zone as ``country`` (null when unlisted)."""
    current = current_values(readings, *columns)
    return current.join(zones.select("zone_id", "country"), "zone_id", "left")


def curated_yearly_stats(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly statistics per canonical country over current readings only."""
    current = canonical_current(readings, zones, *REPORT_MEASURES.values()).withColumn("year", year_of("ts"))
    stats = summarize(current, ["year", "country"], count_as="readings")
    return stats.orderBy("country", "year")


def run_curated_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_yearly_stats(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


def curated_monthly_trend(readings: DataFrame, zones: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly means of one canonical country over current readings only.

    Only zones the catalogue lists under ``country`` are kept (a semi-join
    with the filtered catalogue) before the latest-version aggregation.
    """
    listed = zones.where(F.col("country") == F.lit(country)).select("zone_id")
    mine = readings.join(listed, "zone_id", "left_semi")
    current = current_values(mine, *REPORT_MEASURES.values()).withColumn("year_month", year_month_label("ts"))
    stats = summarize(current, ["year_month"], stats=("avg",), count_as="readings")
    return stats.select("year_month", "readings", "co2_intensity_avg", "cfe_pct_avg").orderBy("year_month")


def run_curated_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_monthly_trend(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


def estimated_share(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of estimated current readings per canonical country and year (unknown flags left out)."""
    current = canonical_current(readings, zones, "is_estimated").withColumn("year", year_of("ts"))
    counts = current.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("is_estimated"), 1)).alias("estimated"),
        F.count(F.when(F.col("is_estimated").isNull(), 1)).alias("unknown"),
    )
    known = F.col("readings") - F.col("unknown")
    return counts.withColumn("estimated_share", F.when(known > 0, F.col("estimated") / known)).orderBy("country", "year")


def run_estimated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_share(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


# ---------------------------------------------------------------- stacking sources


def union_all(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Readings from the consolidated table and from landed lines stacked, repeats kept."""
    landed, _ = landed_readings(lines, dedupe=False)
    cols = ["country", "datetime_utc", "co2_intensity_direct", "cfe_pct", "source_file", "line_no"]
    return readings.select(F.lit("readings").alias("origin"), *cols).unionByName(
        landed.select(F.lit("landed").alias("origin"), *cols)
    )


def run_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all(readings_table(spark, tables_dir), read_table(spark, tables_dir, "landed_lines"))



def zone_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Average daily profile per grid zone over current readings: count and means per UTC hour of the day.

    Using current readings counts every zone-hour once, whatever was re-sent
    or landed twice, so zones of one country can be compared hour by hour.
    """
    current = current_values(readings, *REPORT_MEASURES.values()).withColumn("hour_of_day", F.hour("ts"))
    stats = summarize(current, ["zone_id", "hour_of_day"], stats=("avg",), count_as="readings")
    return stats.select("zone_id", "hour_of_day", "readings", "co2_intensity_avg", "cfe_pct_avg").orderBy("zone_id", "hour_of_day")


def run_zone_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_of_day_profile(readings_table(spark, tables_dir))
