"""From newly landed files to what the dashboard shows.

:func:`landed_to_dashboard` adds a landing to the readings table, brings the
reports up to date, publishes them and reads the two result panels back from
the stored points.  Each landing leaves the parts of the reports' means,
minima and maxima per month and country behind; parts add up exactly, so only
the new landing's readings are read again, however many were there before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridstats.functions.timeparse import parse_reading_time, year_month_label, year_of
from gridstats.operators.summaries import summarize_parts, summary_parts
from gridstats.plans.ingest import lines_table
from gridstats.plans.jobs import deliver
from gridstats.plans.reports import DEFAULT_COUNTRY, monthly_extremes, readings_table, small_sorted
from gridstats.plans.series import monthly_series, yearly_series
from gridstats.schema import READINGS
from gridstats.session import new_run_folder
from gridstats.sources.files import read_readings, write_table
from gridstats.sources.landed import landed_readings
from gridstats.sources.points import read_points

ALL_TIME = {"start": "0001-01-01 00:00:00", "stop": "9999-12-31 00:00:00"}


def add_landing(lines: DataFrame, landing: str, readings_path: str, quarantine_path: str) -> None:
    """Store the lines of one landing in the readings table, partitioned by ``landing``, malformed ones apart.

    Storing a landing again replaces it, so no line counts twice.
    """
    readings, bad = landed_readings(lines)
    for rows, path in ((readings, readings_path), (bad, quarantine_path)):
        write_table(rows.withColumn("landing", F.lit(landing)), path, partition_by=["landing"], dynamic_overwrite=True)


def add_parts(spark: SparkSession, readings_path: str, landing: str, parts_path: str) -> None:
    """Store the report parts of one landing of the readings table; those of the same landing are replaced."""
    # The schema is declared, so that no other landing's files are opened.
    schema = StructType([*READINGS.fields, StructField("landing", StringType())])
    readings = read_readings(spark, readings_path, schema=schema).where(F.col("landing") == landing)
    time = parse_reading_time("datetime_utc")
    parts = summary_parts(readings, [year_of(time).alias("year"), year_month_label(time).alias("year_month"), "country"])
    write_table(parts.withColumn("landing", F.lit(landing)), parts_path, partition_by=["landing"], dynamic_overwrite=True)


def reports_from_parts(parts: DataFrame, country: str = DEFAULT_COUNTRY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Yearly statistics, and monthly trend and extremes of ``country``, over all landings that left parts."""
    yearly = small_sorted(summarize_parts(parts, ["year", "country"]), "country", "year")
    trend = small_sorted(summarize_parts(parts.where(F.col("country") == country), ["year_month"], stats=("avg",)), "year_month")
    return yearly, trend, monthly_extremes(trend)


def result_panels(points: DataFrame, country: str = DEFAULT_COUNTRY, compared: Sequence[str] = ("Valtoria", "Norrheim")) -> DataFrame:
    """The yearly panel of the ``compared`` countries and the monthly panel of ``country``, one row per period."""
    yearly = yearly_series(points, "query1_df", compared, **ALL_TIME).withColumn("period", F.col("year").cast("string"))
    monthly = monthly_series(points, "query2_df", **ALL_TIME).where(F.col("country") == country).withColumn("period", F.col("year_month"))
    shown = [df.select(F.lit(name).alias("measurement"), "country", "period", "co2_int_avg", "cfe_pct_avg") for name, df in (("query1_df", yearly), ("query2_df", monthly))]
    return shown[0].unionByName(shown[1])


def landed_to_dashboard(
    spark: SparkSession, lines: DataFrame, landing: str, readings_path: str, quarantine_path: str, parts_path: str, results_dir: str, points_path: str
) -> DataFrame:
    """Add a landing to the readings, bring the reports up to date, publish them, and return what the panels then show.

    Landings that were in the readings table before need their parts stored
    once (:func:`add_parts`).  Every run writes its result files to a new
    folder of ``results_dir``; the published points replace those of the run
    before.
    """
    add_landing(lines, landing, readings_path, quarantine_path)
    add_parts(spark, readings_path, landing, parts_path)
    yearly, trend, extremes = reports_from_parts(spark.read.option("mergeSchema", "false").parquet(parts_path))
    results = f"{results_dir}/{uuid.uuid4().hex[:12]}"
    deliver({"yearly_stats": yearly}, "query1_df", results, "parquet", points_path, DEFAULT_COUNTRY)
    deliver({"monthly_trend": trend, "monthly_extremes": extremes}, "query2_df", results, "parquet", points_path, DEFAULT_COUNTRY)
    return result_panels(read_points(spark, points_path))


def run_landed_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed lines added to a copy of the readings table, up to the panels."""
    out = new_run_folder(spark, "landed_to_dashboard")
    earlier = readings_table(spark, tables_dir).withColumn("landing", F.lit("earlier"))
    write_table(earlier, f"{out}/readings", partition_by=["landing"])
    add_parts(spark, f"{out}/readings", "earlier", f"{out}/parts")
    paths = [f"{out}/{name}" for name in ("readings", "quarantine", "parts", "results", "points")]
    return landed_to_dashboard(spark, lines_table(spark, tables_dir), "new", *paths)
