"""Results from what earlier runs left behind, and exact copies through text files, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from gridstats.plans import dashboard, ingest, reports
from gridstats.sources.landed import read_landed_files
from gridstats.sources.tables import read_table
from tests.builders import reading, readings, runs
from tests.helpers import data_dir, diff_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_from_parts_of_landings_equal_those_over_all_readings(spark, tables, tmp_path):
    table = read_table(spark, data_dir(tables), "grid_readings")
    landing = F.concat(F.lit("l"), F.month("ingested_at") % 3).alias("landing")
    table.select("*", landing).write.partitionBy("landing").parquet(str(tmp_path / "readings"))
    for name in ("l0", "l1", "l2", "l1"):
        dashboard.add_parts(spark, str(tmp_path / "readings"), name, str(tmp_path / "parts"))
    yearly, trend, extremes = dashboard.reports_from_parts(spark.read.parquet(str(tmp_path / "parts")))
    want = reports.monthly_trend(table)
    for got, expected in ((yearly, reports.yearly_stats(table)), (trend, want), (extremes, reports.monthly_extremes(want))):
        assert got.columns == expected.columns
        assert not diff_rows(got.collect(), expected.collect())


def test_a_landing_reads_no_earlier_readings(spark, tmp_path):
    earlier = readings(spark, [reading("2022-01-01 00:00:00")]).withColumn("landing", F.lit("earlier"))
    earlier.write.partitionBy("landing").parquet(str(tmp_path / "readings"))
    readings(spark, [reading("2022-01-02 00:00:00")]).write.parquet(str(tmp_path / "readings" / "landing=new"))
    for file in (tmp_path / "readings" / "landing=earlier").glob("*.parquet"):
        file.write_bytes(b"unreadable")  # so that reading it would fail
    dashboard.add_parts(spark, str(tmp_path / "readings"), "new", str(tmp_path / "parts"))
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 1


def test_csv_keeps_texts_with_line_breaks_and_backslashes(spark, tmp_path):
    texts = ["two\nlines", "\r", "\r\n", "back\\slash", "\\n", "\\", "\\b\\", "", " ", None, 'a "quoted", text', "\\\n\\r", "end\\"]
    table = readings(spark, [reading("2022-01-01 00:00:00", country=t) for t in texts])
    back = ingest.scan_csv(spark, table, str(tmp_path / "readings.csv"))
    assert back.schema == table.schema
    assert sorted(back.collect(), key=lambda r: r.line_no) == sorted(table.collect(), key=lambda r: r.line_no)


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    texts = [f"line {n} " + "x" * (n % 50) + ("\r" if n % 7 == 0 else "") for n in range(5000)]
    texts[100] = texts[4999] = ""
    (tmp_path / "long.csv").write_bytes("\n".join(texts).encode() + b"\n")
    (tmp_path / "short.csv").write_bytes(b"one\ntwo")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_landed_files(spark, str(tmp_path))
        parts = spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 5
    own = {r.line_no: r.line for r in rows if r.file_path.endswith("long.csv")}
    assert own == dict(enumerate(texts, 1)) and len(rows) == 5002
