"""Parsing landed per-zone CSV lines into typed readings.

Two forms are offered:

* :func:`landed_readings` - the consolidating form: header and malformed
  lines are set aside, a file that landed more than once yields its lines
  once, text fields stay text (including the reading time).
* :func:`parse_lines` - the inspecting form: every line but the header gives
  a row with typed fields, and a line that fails to parse keeps its text in
  ``corrupt_record``.

Both run entirely in Spark SQL expressions (``from_csv``, regular
expressions, ``try_cast``), so parsing is vectorized on the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.functions.csvline import empty_to_null, field_count, parse_double, parse_flag, split_reading_fields, strip_one_cr
from gridstats.functions.timeparse import READING_TIME_PATTERN, parse_reading_time
from gridstats.schema import LANDED_HEADER, MEASURE_FIELDS, READING_FIELDS

N_FIELDS = len(READING_FIELDS)

QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "landed_at", "reason"]


def _classified(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not a header) with their text cleaned and a malformed reason."""
    text = strip_one_cr("line")
    n = field_count(text)
    reason = F.when(F.length(text) == 0, F.lit("empty_line")).when(n != N_FIELDS, F.concat(F.lit("fields_"), n.cast("string")))
    return (
        lines.where(F.col("line_no") != 1)
        .withColumn("text", text)
        .where(F.col("text") != F.lit(LANDED_HEADER))
        .withColumn("reason", reason)
    )


def _typed_fields(fields: str = "fields") -> list:
    """Typed columns from the struct column that :func:`split_reading_fields` gives."""
    p = F.col(fields)
    cols = []
    for name in READING_FIELDS:
        raw = empty_to_null(p[name])
        if name in MEASURE_FIELDS:
            cols.append(parse_double(raw).alias(name))
        elif name == "is_estimated":
            cols.append(parse_flag(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def landed_readings(lines: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (readings, quarantine).

    ``readings`` has the fourteen reading columns, ``source_file`` being the
    file path and ``ingested_at`` the earliest landing of the line.  With
    ``dedupe`` a line landed several times gives one row; without it every
    landed copy gives a row.  ``quarantine`` holds malformed lines (empty, or
    not exactly eleven fields) with file, line number, text and reason, once
    per (file, line).
    """
    classified = _classified(lines)
    if dedupe:
        # Copies of a line share (file_path, line_no, line); the earliest landing wins.
        classified = classified.groupBy("file_path", "line_no", "text", "reason").agg(F.min("landed_at").alias("landed_at"))
    good = classified.where(F.col("reason").isNull())
    # Split in a step of its own, so that a line is split once and not for every field.
    readings = good.withColumn("fields", split_reading_fields("text")).select(
        *_typed_fields("fields"),
        F.col("file_path").alias("source_file"),
        F.col("line_no"),
        F.col("landed_at").alias("ingested_at"),
    )
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", F.col("text").alias("line"), "landed_at", "reason"
    )
    return readings, bad


def parse_lines(lines: DataFrame, pattern: str = READING_TIME_PATTERN) -> DataFrame:
    """Typed fields for every line except line 1, with a corrupt-record column.

    A line is corrupt when it is empty, has other than eleven fields, or holds
    a non-empty time, number or flag that does not parse; its failing fields
    are null and ``corrupt_record`` holds its text (after removing one
    trailing carriage return).  Repeated lines are all kept.
    """
    text = strip_one_cr("line")
    staged = lines.where(F.col("line_no") != 1).select("file_path", "line_no", text.alias("text"))
    staged = staged.withColumn("fields", split_reading_fields("text"))
    p = F.col("fields")
    raw = {name: empty_to_null(p[name]) for name in READING_FIELDS}
    ts = parse_reading_time(raw["datetime_utc"], pattern)
    measures = {name: parse_double(raw[name]) for name in MEASURE_FIELDS}
    flag = parse_flag(raw["is_estimated"])
    failures = [
        F.length("text") == 0,
        field_count("text") != N_FIELDS,
        raw["datetime_utc"].isNotNull() & ts.isNull(),
        raw["is_estimated"].isNotNull() & flag.isNull(),
    ] + [raw[name].isNotNull() & measures[name].isNull() for name in MEASURE_FIELDS]
    corrupt = failures[0]
    for cond in failures[1:]:
        corrupt = corrupt | F.coalesce(cond, F.lit(False))
    return staged.select(
        "file_path",
        "line_no",
        ts.alias("ts"),
        raw["country"].alias("country"),
        raw["zone_name"].alias("zone_name"),
        raw["zone_id"].alias("zone_id"),
        *[measures[name].alias(name) for name in MEASURE_FIELDS],
        raw["data_source"].alias("data_source"),
        flag.alias("is_estimated"),
        raw["estimation_method"].alias("estimation_method"),
        F.when(corrupt, F.col("text")).alias("corrupt_record"),
    )


def _ntz_from_instant(column: str) -> Column:
    """A TIMESTAMP column as the UTC wall clock in TIMESTAMP_NTZ, whatever the session time zone."""
    return F.expr(
        "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
        f" + make_dt_interval(0, 0, 0, CAST(unix_micros({column}) AS DECIMAL(20, 0)) / 1000000)"
    )


def list_landed_files(spark, path: str, recursive: bool = True) -> DataFrame:
    """Files under ``path`` with their landing time: (file_path, first_landed_at).

    Uses the binary-file source with only path and modification time
    selected, so no file content is read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    return listing.select(F.col("path").alias("file_path"), _ntz_from_instant("modificationTime").alias("first_landed_at"))


def literal_path(path: str) -> str:
    """The path with the characters that would make it a pattern escaped."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_landed_files(spark, path, recursive: bool = True) -> DataFrame:
    """Read landed CSV files (a folder, a glob or a list of paths) as text into the landed-lines shape.

    Columns: file_path, line_no, line, landed_at.

    Large files are read by several tasks, each taking a block of bytes.  The
    lines of every block are counted first; a line's number is its place in
    its block after the lines of the blocks before.  Lines end with a line
    feed; a carriage return before it stays part of the line, as in the
    landed-lines table.  The landing time is the file's modification time as a
    UTC wall clock.
    """
    blocks = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .option("lineSep", "\n")
        .text(path)
        .select(
            # Given with percent signs, as in a link; a plus sign stands for itself.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
            F.col("value").alias("line"),
            _ntz_from_instant("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            # Grows by one from line to line within a block.
            F.monotonically_increasing_id().alias("turn"),
        )
    )
    counts = blocks.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("turn").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    return blocks.join(starts, ["file_path", "block"]).select("file_path", (F.col("turn") + F.col("start")).alias("line_no"), "line", "landed_at")
