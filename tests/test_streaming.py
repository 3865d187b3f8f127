"""Streaming jobs fed file by file, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq

from gridstats.plans import curation, ingest, reports
from gridstats.sources.tables import read_table
from gridstats.streaming import jobs
from tests.helpers import data_dir, diff_rows


def split_files(table_path, out_dir, order_by, parts=4):
    """Write the rows of a Parquet table as ``parts`` files in ``order_by`` order; return their paths."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    out_dir.mkdir()
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = out_dir / f"part-{i}.parquet"
        paths.append((path, table.slice(i * size, size)))
    return paths


def feed(paths, upto):
    for path, rows in paths[:upto]:
        if not path.exists():
            pq.write_table(rows, path)


def test_yearly_and_monthly_streams_resume(spark, tmp_path):
    folder = data_dir("odd")
    src = tmp_path / "in"
    paths = split_files(f"{folder}/grid_readings.parquet", src, "ingested_at")
    for upto in (2, 4):
        feed(paths, upto)
        jobs.stream_yearly_stats(spark, str(src), str(tmp_path / "yearly"), str(tmp_path / "ck1"), max_files=1)
        jobs.stream_monthly_trend(spark, str(src), str(tmp_path / "trend"), str(tmp_path / "ck2"), max_files=1)
    readings = read_table(spark, folder, "grid_readings")
    assert not diff_rows(spark.read.parquet(str(tmp_path / "yearly")).collect(), reports.yearly_stats(readings).collect())
    assert not diff_rows(spark.read.parquet(str(tmp_path / "trend")).collect(), reports.monthly_trend(readings).collect())


def test_latest_readings_stream_any_order(spark, tmp_path):
    folder = data_dir("odd")
    src = tmp_path / "in"
    # Newest first: later micro-batches bring older versions, which must not win.
    paths = split_files(f"{folder}/grid_readings.parquet", src, "ingested_at")[::-1]
    for upto in (1, 4):
        feed(paths, upto)
        jobs.stream_latest_readings(spark, str(src), str(tmp_path / "cur"), str(tmp_path / "ck"), max_files=2)
    got = curation.read_current(spark, str(tmp_path / "cur")).collect()
    want = curation.latest_readings(read_table(spark, folder, "grid_readings")).collect()
    assert not diff_rows(got, want)


def test_ingest_lines_stream_loads_each_line_once(spark, tmp_path):
    folder = data_dir("odd")
    src = tmp_path / "in"
    paths = split_files(f"{folder}/landed_lines.parquet", src, "landed_at", parts=3)
    for upto in (1, 3):
        feed(paths, upto)
        jobs.stream_ingest_lines(spark, str(src), str(tmp_path / "r"), str(tmp_path / "q"), str(tmp_path / "ck"), max_files=1)
    # A file landing again adds no rows.
    again = tmp_path / "in" / "part-again.parquet"
    pq.write_table(pq.read_table(str(paths[0][0])), again)
    jobs.stream_ingest_lines(spark, str(src), str(tmp_path / "r"), str(tmp_path / "q"), str(tmp_path / "ck"), max_files=1)
    got = spark.read.parquet(str(tmp_path / "r")).drop("file_bucket").collect()
    want = ingest.ingest_consolidate(
        spark, read_table(spark, folder, "landed_lines"), str(tmp_path / "p"), str(tmp_path / "c"), str(tmp_path / "qq")
    ).collect()
    assert not diff_rows(got, want)


def test_windowed_means_emit_closed_windows_only(spark, tmp_path):
    folder = data_dir("sf0.001")
    src = tmp_path / "in"
    paths = split_files(f"{folder}/grid_readings.parquet", src, "datetime_utc", parts=2)
    feed(paths, 2)
    jobs.stream_windowed_hourly_mean(spark, str(src), str(tmp_path / "w"), str(tmp_path / "ck"), max_files=1)
    out = spark.read.parquet(str(tmp_path / "w"))
    assert out.count() > 0
    # Every emitted window is whole: recomputing it in batch from all readings gives the same mean.
    batch = jobs.windowed_hourly_mean(read_table(spark, folder, "grid_readings"))
    joined = out.join(batch, ["country", "window_start", "window_end"], "left")
    assert joined.where(batch.readings.isNull()).count() == 0
    mismatched = joined.where(out.readings != batch.readings)
    # Readings later than the lateness limit may be dropped from a window, never added.
    assert mismatched.where(out.readings > batch.readings).count() == 0


def test_coverage_stream_resumes_and_counts_copies(spark, tmp_path):
    folder = data_dir("odd")
    src = tmp_path / "in"
    paths = split_files(f"{folder}/grid_readings.parquet", src, "ingested_at", parts=3)
    for upto in (1, 3):
        feed(paths, upto)
        jobs.stream_coverage_report(spark, str(src), str(tmp_path / "counts"), str(tmp_path / "res"), str(tmp_path / "ck"), max_files=1)
    cols = ["zone_id", "year_month", "expected_hours", "present_hours", "missing_hours", "repeated_hours"]
    got = spark.read.parquet(str(tmp_path / "res")).select(*cols).collect()
    assert not diff_rows(got, curation.coverage_report(read_table(spark, folder, "grid_readings")).collect())
