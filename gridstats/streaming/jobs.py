"""Structured Streaming versions of the jobs.

Inputs are folders of Parquet files read as file streams with declared
schemas; ``maxFilesPerTrigger`` sets the micro-batch size and
``Trigger.AvailableNow`` processes what is there and stops, so the same job
serves both continuous and scheduled runs.  Every job keeps its progress (and
any aggregation state) in a checkpoint folder and resumes from it.

Exactly-once results come from two patterns:

* Aggregations keep their state in the checkpoint (``groupBy().agg()`` in
  complete mode) and each micro-batch overwrites the small result table, so a
  replayed batch rewrites the same result.
* Keyed tables (current readings, ingested lines, run logs) are merged per
  micro-batch with :func:`gridstats.operators.latest.upsert`, which is
  idempotent: a batch replayed after a failure changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridstats.functions.measures import mean_from_parts, mean_parts
from gridstats.functions.timeparse import parse_reading_time, year_month_label, year_of
from gridstats.operators.latest import upsert
from gridstats.plans.benchmarks import RUN_KEY, run_time_stats
from gridstats.plans.curation import coverage_from_hour_counts, current_candidates, read_current, upsert_current
from gridstats.plans.ingest import merge_quarantine
from gridstats.plans.reports import DEFAULT_COUNTRY, TREND_COLUMNS, YEARLY_COLUMNS
from gridstats.schema import JOB_RUNS, LANDED_LINES, READINGS
from gridstats.session import new_run_folder
from gridstats.sources.landed import landed_readings

FILE_BUCKETS = 16


def stream_files(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool = True) -> None:
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()


# ---------------------------------------------------------------- running aggregates


def _measure_state(keyed: DataFrame, keys: list[str], stats: bool) -> DataFrame:
    aggs = []
    for prefix, source in (("co2_intensity", "co2_intensity_direct"), ("cfe_pct", "cfe_pct")):
        aggs += mean_parts(source, prefix)
        if stats:
            aggs += [F.min(source).alias(f"{prefix}_min"), F.max(source).alias(f"{prefix}_max")]
    return keyed.groupBy(*keys).agg(*aggs)


def _finish_means(state: DataFrame) -> DataFrame:
    for prefix in ("co2_intensity", "cfe_pct"):
        state = state.withColumn(f"{prefix}_avg", mean_from_parts(prefix))
    return state


def stream_yearly_stats(spark: SparkSession, source: str, result_path: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Keep the yearly country statistics of a reading stream up to date in ``result_path``.

    ``result_path`` belongs to the job: every micro-batch replaces it with
    the statistics so far.

    No row is dropped for lateness: the state holds one row per (year,
    country), a bounded table, so past years keep updating.
    """
    readings = stream_files(spark, source, READINGS, glob, max_files)
    keyed = readings.select(year_of(parse_reading_time("datetime_utc")).alias("year"), "country", "co2_intensity_direct", "cfe_pct")
    state = _measure_state(keyed, ["year", "country"], stats=True)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _finish_means(batch).select(*YEARLY_COLUMNS).write.mode("overwrite").parquet(result_path)

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_monthly_trend(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    country: str = DEFAULT_COUNTRY,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep one country's monthly trend of a reading stream up to date in ``result_path`` (replaced per micro-batch)."""
    readings = stream_files(spark, source, READINGS, glob, max_files).where(F.col("country") == F.lit(country))
    keyed = readings.select(year_month_label(parse_reading_time("datetime_utc")).alias("year_month"), "co2_intensity_direct", "cfe_pct")
    state = _measure_state(keyed, ["year_month"], stats=False)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _finish_means(batch).select(*TREND_COLUMNS).write.mode("overwrite").parquet(result_path)

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def windowed_hourly_mean(readings: DataFrame, window: str = "6 hours", slide: str = "1 hour", lateness: str = "2 hours") -> DataFrame:
    """Per-country means over sliding event-time windows of the reading time, under a lateness limit.

    With a watermark of ``lateness`` behind the latest reading time seen, a
    window is emitted once (append mode) when it can no longer change;
    readings arriving later than that are dropped, and window state is
    released, so state stays bounded however long the stream runs.
    """
    # Event time as an instant: the UTC wall clock parsed with an explicit
    # offset, so windows do not depend on the session time zone.
    instant = F.when(
        parse_reading_time("datetime_utc").isNotNull(),
        F.try_to_timestamp(F.concat(F.col("datetime_utc"), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
    timed = readings.select("country", instant.alias("ts"), "co2_intensity_direct", "cfe_pct")
    timed = timed.where(F.col("ts").isNotNull()).withWatermark("ts", lateness)
    state = timed.groupBy(F.window("ts", window, slide).alias("w"), "country").agg(
        F.count(F.lit(1)).alias("readings"),
        *mean_parts("co2_intensity_direct", "co2_intensity"),
        *mean_parts("cfe_pct", "cfe_pct"),
    )
    return _finish_means(state).select(
        "country",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "co2_intensity_avg",
        "cfe_pct_avg",
    )


def stream_windowed_hourly_mean(spark: SparkSession, source: str, result_path: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Append each closed window of :func:`windowed_hourly_mean` to the Parquet table ``result_path``."""
    readings = stream_files(spark, source, READINGS, glob, max_files)
    windows = windowed_hourly_mean(readings)
    _run(windows.writeStream.outputMode("append").format("parquet").option("path", result_path), checkpoint)


# ---------------------------------------------------------------- keyed tables


def stream_latest_readings(spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Upsert every micro-batch of readings into the current readings table by (zone_id, ts)."""
    readings = stream_files(spark, source, READINGS, glob, max_files)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_current(batch.sparkSession, table_path, current_candidates(batch))

    _run(readings.writeStream.foreachBatch(merge), checkpoint)


def stream_ingest_lines(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Ingest landed lines as they arrive into the readings table, one row per (source_file, line_no).

    Each micro-batch is parsed and merged keeping the earliest landing of
    every line, so a file landing again adds no rows and a replayed batch
    changes nothing.  Malformed lines are merged into the quarantine the same
    way.
    """
    lines = stream_files(spark, source, LANDED_LINES, glob, max_files)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        readings, bad = landed_readings(batch)
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS)).cast("int")
        upsert(session, table_path, readings.withColumn("file_bucket", bucket), ["source_file", "line_no"], ["ingested_at"], ["file_bucket"], keep="first")
        merge_quarantine(session, quarantine_path, bad)

    _run(lines.writeStream.foreachBatch(merge), checkpoint)


def stream_run_time_stats(
    spark: SparkSession,
    source: str,
    runs_path: str,
    result_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep benchmark run-time statistics of a run-log stream up to date.

    Each micro-batch is merged into a durable runs table keyed by the run
    identity (a run logged twice, in any batches, is kept once), then the
    statistics of the configurations it touched are recomputed from that
    table and their partitions of the result table replaced.
    """
    runs = stream_files(spark, source, JOB_RUNS, glob, max_files)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        upsert(session, runs_path, batch, RUN_KEY, ["run_id"], ["measurement"], keep="first")
        touched = batch.select("measurement").distinct()
        logged = session.read.parquet(runs_path).join(touched, "measurement", "left_semi")
        stats = run_time_stats(logged)
        stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("measurement").parquet(result_path)

    _run(runs.writeStream.foreachBatch(merge), checkpoint)


# ---------------------------------------------------------------- over a table folder


def table_stream(tables_dir: str, name: str) -> str:
    """Path of a table for a file stream.

    A stream takes a folder or a pattern.  This pattern matches the table's
    path only, and so serves a table that is one file as well as one that is a
    folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def run_stream_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_yearly_stats")
    stream_yearly_stats(spark, table_stream(tables_dir, "grid_readings"), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result").select(*YEARLY_COLUMNS)


def run_stream_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_monthly_trend")
    stream_monthly_trend(spark, table_stream(tables_dir, "grid_readings"), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result").select(*TREND_COLUMNS)


def run_stream_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_latest_readings")
    stream_latest_readings(spark, table_stream(tables_dir, "grid_readings"), f"{out}/current", f"{out}/checkpoint")
    return read_current(spark, f"{out}/current")


def run_stream_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_ingest_lines")
    stream_ingest_lines(spark, table_stream(tables_dir, "landed_lines"), f"{out}/readings", f"{out}/quarantine", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/readings").select(*READINGS.fieldNames())


def run_stream_run_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_run_time_stats")
    stream_run_time_stats(spark, table_stream(tables_dir, "job_runs"), f"{out}/runs", f"{out}/result", f"{out}/checkpoint")
    cols = ["measurement", "workers", "runs", "job_time_min", "job_time_max", "job_time_avg", "job_time_median", "job_time_variance"]
    return spark.read.parquet(f"{out}/result").select(*cols)


def run_stream_windowed_hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_windowed_hourly_mean")
    stream_windowed_hourly_mean(spark, table_stream(tables_dir, "grid_readings"), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")




def stream_coverage_report(
    spark: SparkSession,
    source: str,
    counts_path: str,
    result_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep the hourly coverage per zone and month up to date while readings stream in.

    Each micro-batch writes its row counts per (zone, hour) to its own epoch
    partition of ``counts_path`` (a replayed batch overwrites the same
    partition, so nothing is counted twice, while identical copies within the
    data still count as repeats), then recomputes the coverage of the
    zone-months it touched from all epochs and replaces their partitions of
    ``result_path``.
    """
    readings = stream_files(spark, source, READINGS, glob, max_files)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        hours = batch.select("zone_id", parse_reading_time("datetime_utc").alias("ts")).where(F.col("ts").isNotNull())
        counts = hours.groupBy("zone_id", "ts").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("year_month", year_month_label("ts")).withColumn("epoch", F.lit(epoch_id))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month", "epoch").parquet(counts_path)
        # Whole months are recomputed (all their zones), as the result is
        # replaced one month partition at a time.
        touched = counts.select("year_month").distinct()
        stored = session.read.parquet(counts_path).join(touched, ["year_month"], "left_semi")
        per_hour = stored.groupBy("zone_id", "ts").agg(F.sum("n").alias("n"))
        report = coverage_from_hour_counts(per_hour)
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(result_path)

    _run(readings.writeStream.foreachBatch(merge), checkpoint)


def run_stream_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_coverage_report")
    stream_coverage_report(spark, table_stream(tables_dir, "grid_readings"), f"{out}/counts", f"{out}/result", f"{out}/checkpoint")
    cols = ["zone_id", "year_month", "expected_hours", "present_hours", "missing_hours", "repeated_hours"]
    return spark.read.parquet(f"{out}/result").select(*cols)
