"""Ingesting landed per-zone CSV files into the typed readings tables.

* :func:`ingest_consolidate` - parse all landed lines into one typed readings
  dataset written as Parquet and as CSV, malformed lines quarantined.
* :func:`incremental_ingest` - ingest only files not ingested before, in
  batches, with a durable record of ingested files; a run stopped at any
  point and restarted ends with every file loaded exactly once.
* :func:`upsert_landed_readings` - merge newly landed lines into the current
  readings table so each zone-hour holds its most recently landed value.
* :func:`landed_file_summary` - per file, line counts and landings.
* :func:`scan_csv` - the CSV round trip of the readings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.csvline import field_count, strip_one_cr
from gridstats.operators.latest import upsert
from gridstats.plans.curation import current_candidates, read_current, upsert_current
from gridstats.plans.reports import readings_table, yearly_stats
from gridstats.schema import LANDED_HEADER, READINGS
from gridstats.session import new_run_folder, shared_folder
from gridstats.sources.files import CSV_READ_OPTIONS, read_readings, write_table
from gridstats.sources.landed import N_FIELDS, landed_readings, list_landed_files, literal_path, parse_lines, read_landed_files
from gridstats.sources.tables import read_table

READING_COLUMNS = READINGS.fieldNames()


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


# ---------------------------------------------------------------- consolidate


def ingest_consolidate(spark: SparkSession, lines: DataFrame, parquet_path: str, csv_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines into the readings dataset, written as Parquet and CSV; quarantine malformed lines.

    The Parquet copy is written first and the CSV copy is written from it,
    so the lines are parsed once.  Returns the dataset read back from Parquet.
    """
    readings, bad = landed_readings(lines)
    write_table(readings, parquet_path, "parquet")
    written = spark.read.schema(READINGS).parquet(parquet_path)
    write_table(written, csv_path, "csv")
    write_table(bad, quarantine_path, "parquet")
    return written


def run_ingest_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "ingest_consolidate")
    return ingest_consolidate(spark, lines_table(spark, tables_dir), f"{out}/readings.parquet", f"{out}/readings.csv", f"{out}/quarantine")


def run_parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line but line 1, typed, with failing lines kept in ``corrupt_record``."""
    return parse_lines(lines_table(spark, tables_dir))


def landed_file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: landings, first landing, distinct lines, well-formed and malformed data lines, CR endings."""
    text = strip_one_cr("line")
    is_data_line = (F.col("line_no") != 1) & (text != F.lit(LANDED_HEADER))
    malformed = (F.length(text) == 0) | (field_count(text) != N_FIELDS)
    per_line = lines.groupBy("file_path", "line_no").agg(
        F.max(is_data_line & ~malformed).alias("well_formed"),
        F.max(is_data_line & malformed).alias("malformed"),
        F.max(F.col("line").endswith("\r")).alias("cr"),
    )
    per_file_lines = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("well_formed"), 1)).alias("data_lines"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed_lines"),
        F.max("cr").alias("has_cr"),
    )
    landings = lines.groupBy("file_path").agg(
        F.count_distinct("landed_at").alias("landings"), F.min("landed_at").alias("first_landed_at")
    )
    return landings.join(per_file_lines, "file_path").select(
        "file_path", "landings", "first_landed_at", "lines", "data_lines", "malformed_lines", "has_cr"
    ).orderBy("file_path")


def run_landed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_file_summary(lines_table(spark, tables_dir))


def scan_csv(spark: SparkSession, readings: DataFrame, csv_path: str) -> DataFrame:
    """Write readings as header-less CSV and read them back with the declared schema."""
    write_table(readings, csv_path, "csv", one_line=True)
    return read_readings(spark, csv_path, "csv", one_line=True)


def run_scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "scan_csv")
    return scan_csv(spark, readings_table(spark, tables_dir), f"{out}/readings.csv")


# ---------------------------------------------------------------- upsert


def landed_current_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed landed lines with a parsable time as current-reading rows, and the quarantine."""
    readings, bad = landed_readings(lines)
    return current_candidates(readings), bad


QUARANTINE_BUCKETS = 16


def merge_quarantine(spark: SparkSession, quarantine_path: str, bad: DataFrame, buckets: int = QUARANTINE_BUCKETS) -> None:
    """Merge malformed lines into a quarantine table keyed by (file_path, line_no), earliest landing kept.

    Merging makes reruns and replayed micro-batches leave the quarantine
    unchanged; the table is partitioned by a hash bucket of the file.
    """
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(buckets)).cast("int")
    upsert(spark, quarantine_path, bad.withColumn("file_bucket", bucket), ["file_path", "line_no"], ["landed_at"], ["file_bucket"], keep="first")


def upsert_landed_readings(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge landed lines into the current readings table in place by (zone_id, ts).

    Per zone-hour the row with the latest ingestion wins over both the table
    and the landed lines; running it again with the same lines changes
    nothing.  Malformed lines go to the quarantine table.
    """
    rows, bad = landed_current_rows(lines)
    merge_quarantine(spark, quarantine_path, bad)
    upsert_current(spark, table_path, rows)
    return read_current(spark, table_path)


def run_upsert_landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "upsert_landed_readings")
    table = f"{out}/current_readings"
    upsert_current(spark, table, current_candidates(readings_table(spark, tables_dir)))
    return upsert_landed_readings(spark, lines_table(spark, tables_dir), table, f"{out}/quarantine")


# ---------------------------------------------------------------- incremental


class StopRequested(RuntimeError):
    """Raised by the ``stop_after_write`` hook of :func:`incremental_ingest` to simulate a crash."""


def _read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _batch_ids(plan: DataFrame | None, record: DataFrame | None) -> tuple[int | None, int | None]:
    """(first planned but uncommitted batch id, highest planned batch id); None where there is none."""
    if plan is None:
        return None, None
    planned = plan.select("batch_id").distinct()
    pending = planned if record is None else planned.join(record.select("batch_id").distinct(), "batch_id", "left_anti")
    open_id = pending.agg(F.min("batch_id")).first()[0]
    last_id = planned.agg(F.max("batch_id")).first()[0]
    return open_id, last_id


def incremental_ingest(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    files_per_batch: int = 64,
    max_batches: int | None = None,
    stop_after_write: int | None = None,
) -> int:
    """Ingest landed files not ingested before, ``files_per_batch`` files at a time in landing order.

    ``lines`` is a landed-lines table (file_path, line_no, line, landed_at).
    State under ``state_dir``: ``plan`` (files of each batch), ``readings``
    and ``quarantine`` (rows of each batch) and ``ingested`` (the durable
    record of committed files), all partitioned by ``batch_id``.  A batch is
    planned, its rows are written by overwriting its own partitions, and only
    then is it committed to the record.  A restarted run first redoes a
    planned but uncommitted batch with the same files, so a stop at any point
    neither loses nor doubles a line; files in the record, including files
    that land again later, are never loaded again.

    ``max_batches`` limits the batches of this run; ``stop_after_write``
    raises :class:`StopRequested` after writing (but before committing) that
    many batches, to exercise recovery.  Returns the number of batches
    committed by this run.
    """
    shared_folder(spark)  # makes sure a reliable checkpoint folder is set
    # One row per landed file with its first landing, computed once per run
    # (a checkpoint on shared storage cuts it from the landed lines).
    arrivals = lines.groupBy("file_path").agg(F.min("landed_at").alias("first_landed_at")).checkpoint(eager=True)
    # The batch's file names (at most files_per_batch) become a filter pushed
    # into the scan of the landed lines.
    return _ingest_batches(
        spark, arrivals, lambda names: lines.where(F.col("file_path").isin(names)), state_dir, files_per_batch, max_batches, stop_after_write
    )


def incremental_ingest_folder(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = 64,
    max_batches: int | None = None,
    stop_after_write: int | None = None,
) -> int:
    """:func:`incremental_ingest` straight from a landing folder of CSV files.

    Files are listed without reading them, and each batch reads only its
    own files, so the work of a run grows with the newly landed files, not
    with everything landed so far.  A file's landing time is its
    modification time.
    """
    shared_folder(spark)
    arrivals = list_landed_files(spark, landing_dir).checkpoint(eager=True)
    return _ingest_batches(
        spark, arrivals, lambda names: read_landed_files(spark, [literal_path(n) for n in names]), state_dir, files_per_batch, max_batches, stop_after_write
    )


def _ingest_batches(spark, arrivals, lines_of, state_dir, files_per_batch, max_batches, stop_after_write) -> int:
    plan_path, record_path = f"{state_dir}/plan", f"{state_dir}/ingested"
    committed_now = 0
    written = 0
    while max_batches is None or committed_now < max_batches:
        record = _read_optional(spark, record_path)
        plan = _read_optional(spark, plan_path)
        # Only two numbers come back to the driver: the first planned batch
        # without a commit, and the highest batch id so far.
        open_id, last_id = _batch_ids(plan, record)
        if open_id is not None:
            batch_id = open_id
        else:
            pending = arrivals if record is None else arrivals.join(record.select("file_path"), "file_path", "left_anti")
            chosen = pending.orderBy("first_landed_at", "file_path").limit(files_per_batch)
            if chosen.isEmpty():
                break
            batch_id = 0 if last_id is None else last_id + 1
            write_table(chosen.withColumn("batch_id", F.lit(batch_id)), plan_path, partition_by=["batch_id"], dynamic_overwrite=True)
        files = spark.read.parquet(plan_path).where(F.col("batch_id") == batch_id).select("file_path", "first_landed_at")
        names = [r.file_path for r in files.collect()]
        readings, bad = landed_readings(lines_of(names))
        write_table(readings.withColumn("batch_id", F.lit(batch_id)), f"{state_dir}/readings", partition_by=["batch_id"], dynamic_overwrite=True)
        write_table(bad.withColumn("batch_id", F.lit(batch_id)), f"{state_dir}/quarantine", partition_by=["batch_id"], dynamic_overwrite=True)
        written += 1
        if stop_after_write is not None and written >= stop_after_write:
            raise StopRequested(f"stopped after writing batch {batch_id}")
        write_table(files.withColumn("batch_id", F.lit(batch_id)), record_path, partition_by=["batch_id"], dynamic_overwrite=True)
        committed_now += 1
    return committed_now


def ingested_readings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The readings loaded by :func:`incremental_ingest` so far (committed batches only)."""
    record = spark.read.parquet(f"{state_dir}/ingested").select("batch_id").distinct()
    rows = spark.read.parquet(f"{state_dir}/readings")
    return rows.join(record, "batch_id", "left_semi").select(*READING_COLUMNS)


def run_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_run_folder(spark, "incremental_ingest")
    lines = lines_table(spark, tables_dir)
    incremental_ingest(spark, lines, state, files_per_batch=1000)
    return ingested_readings(spark, state)



# ---------------------------------------------------------------- sources and sinks as jobs


def scan_parquet(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write readings as Parquet and read them back with the declared schema."""
    write_table(readings, path, "parquet")
    return read_readings(spark, path, "parquet")


def run_scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "scan_parquet")
    return scan_parquet(spark, readings_table(spark, tables_dir), f"{out}/readings.parquet")


def sink_result(spark: SparkSession, result: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write a small result table as one file in ``fmt`` and read it back with its own schema."""
    write_table(result, path, fmt, single_file=True)
    reader = spark.read.schema(result.schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(path)


def run_sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "sink_csv")
    return sink_result(spark, yearly_stats(readings_table(spark, tables_dir)), f"{out}/yearly_stats.csv", "csv")


def run_sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "sink_parquet")
    return sink_result(spark, yearly_stats(readings_table(spark, tables_dir)), f"{out}/yearly_stats.parquet", "parquet")
