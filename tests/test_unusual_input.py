"""Readings and lines of unusual form, tables stored as folders, and session time zones."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridstats.operators.gaps import missing_hour_runs
from gridstats.plans import ingest, reports
from gridstats.sources.landed import landed_readings, parse_lines
from gridstats.streaming import jobs
from tests.builders import T0, lines, reading, readings, runs
from tests.helpers import data_dir, diff_rows

# A line as landed, with made-up values; {} is the zone name and the direct intensity.
LINE = "2025-01-01 00:00:00,Valtoria,{},VT-00001,{},2.0,3.0,4.0,src,false,"


def test_nan_counts_as_in_any_mean(spark):
    rows = [reading("2025-01-01 00:00:00", co2=v) for v in (1.0, float("nan"))] + [reading("2025-01-01 00:00:00", country="Norrheim", co2=2.0)]
    got = {r.country: r.co2_intensity_avg for r in reports.yearly_stats(readings(spark, rows)).collect()}
    assert math.isnan(got["Valtoria"]) and got["Norrheim"] == 2.0


def test_only_a_quote_at_the_start_of_a_field_opens_it(spark):
    texts = [
        LINE.format('5" pipe', "1.0").replace("src", 'Z "x'),  # quotes inside fields: eleven fields
        LINE.format('"Ridge, North"', "1.0"),
        LINE.format('Ridge "A, B" North', "1.0"),  # twelve fields
        LINE.format('"a ""b"", c"', "1.0"),
    ]
    good, bad = landed_readings(lines(spark, [("f.csv", i, text, T0) for i, text in enumerate(texts, 2)]))
    assert {r.line_no: r.zone_name for r in good.collect()} == {2: '5" pipe', 3: "Ridge, North", 5: 'a "b", c'}
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(4, "fields_12")]


def test_only_plain_numbers_are_numbers(spark):
    values = ["12", "-1.5", "1e2", "12d", "NaN", "0x1F", "Infinity", "1.2.3"]
    rows = parse_lines(lines(spark, [("f.csv", i, LINE.format("Z", v), T0) for i, v in enumerate(values, 2)])).orderBy("line_no").collect()
    column = [c for c in rows[0].asDict() if "co2" in c][0]
    assert [r[column] for r in rows] == [12.0, -1.5, 100.0] + [None] * 5
    assert [r.corrupt_record is not None for r in rows] == [False] * 3 + [True] * 5


def test_gaps_do_not_depend_on_the_session_time_zone(spark):
    # Hours around both clock changes of 2024 in Europe and America; 02:00 to 04:00 and one more hour are missing.
    hours = [dt.datetime(2024, 3, 31, h) for h in (0, 1, 5)] + [dt.datetime(2024, 3, 10, h) for h in (1, 2, 3)] + [dt.datetime(2024, 10, 27, h) for h in (0, 1, 3)]
    df = spark.createDataFrame([(f"Z{h.month}-{h.day}", h) for h in hours], "zone_id string, ts timestamp_ntz")
    want = [("Z10-27", dt.datetime(2024, 10, 27, 2), dt.datetime(2024, 10, 27, 2), 1), ("Z3-31", dt.datetime(2024, 3, 31, 2), dt.datetime(2024, 3, 31, 4), 3)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Rome", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted(tuple(r) for r in missing_hour_runs(df).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    for name in ("grid_readings", "job_runs", "landed_lines"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.run_stream_yearly_stats, jobs.run_stream_monthly_trend, jobs.run_stream_run_time_stats, jobs.run_stream_ingest_lines):
        got, want = job(spark, str(tmp_path)).collect(), job(spark, data_dir("sf0.001")).collect()
        assert want and not diff_rows(got, want)


def test_files_are_taken_by_their_very_names(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = ["c[1].csv", "a b.csv", "a+b%20.csv", "plain.csv"]
    for name in names:
        (landing / name).write_text("header\n" + LINE.format("Z", "1.0") + "\n")
    state = str(tmp_path / "state")
    ingest.incremental_ingest_folder(spark, str(landing), state)
    rows = ingest.ingested_readings(spark, state).collect()
    assert sorted(r.source_file.rsplit("/", 1)[1] for r in rows) == sorted(names)
    recorded = {r.file_path for r in spark.read.parquet(f"{state}/ingested").collect()}
    assert {r.source_file for r in rows} == recorded


def test_merged_partitions_get_few_files(spark, tmp_path):
    from gridstats.operators.latest import upsert

    table = str(tmp_path / "table")
    rows = spark.range(2000).selectExpr("id", "id as version", "id % 4 as part")
    upsert(spark, table, rows, ["id"], ["version"], ["part"])
    upsert(spark, table, rows.withColumn("version", rows["version"] + 1), ["id"], ["version"], ["part"])
    assert len(list((tmp_path / "table").glob("part=*/*.parquet"))) <= 8
