"""Physical plans: filters reach the scan, scans read only needed columns, shared inputs are scanned once."""

from __future__ import annotations

import re

from gridstats.plans import curation, reports
from gridstats.plans.ingest import lines_table
from gridstats.plans.reports import readings_table
from gridstats.sources.landed import landed_readings
from tests.helpers import data_dir


def formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def scans(text: str) -> int:
    return len(re.findall(r"\(\d+\) Scan parquet", text))


def test_yearly_stats_is_one_scan_and_partial_aggregation(spark, capsys):
    text = formatted(reports.yearly_stats(readings_table(spark, data_dir("sf0.001"))), capsys)
    assert scans(text) == 1
    assert len(re.findall(r"\(\d+\) HashAggregate", text)) == 2
    assert "SortAggregate" not in text


def test_extremes_reuse_one_trend(spark, capsys):
    text = formatted(reports.monthly_extremes(reports.monthly_trend(readings_table(spark, data_dir("sf0.001")))), capsys)
    assert scans(text) == 1


def test_zone_month_ranking_is_a_top_k_not_a_sort(spark, capsys):
    text = formatted(reports.zone_months_ranked(readings_table(spark, data_dir("sf0.001"))), capsys)
    assert "TakeOrderedAndProject" in text


def test_upsert_reads_only_touched_partitions(spark, tmp_path, capsys):
    from pyspark.sql import functions as F

    from gridstats.plans import curation

    readings = readings_table(spark, data_dir("sf0.001"))
    table = str(tmp_path / "current")
    curation.upsert_current(spark, table, curation.current_candidates(readings))
    fresh = curation.with_current_partitions(curation.current_candidates(readings.where(F.col("zone_id") == "VT-00001")))
    current = spark.read.parquet(table).select(*fresh.columns)
    merged = current.join(fresh.select(*curation.CURRENT_PARTITIONS).distinct(), curation.CURRENT_PARTITIONS, "left_semi")
    text = formatted(merged, capsys)
    assert "dynamicpruningexpression(zone_bucket" in text and "dynamicpruningexpression(ts_year" in text


def test_curated_statistics_move_only_the_columns_they_need(spark, capsys):
    readings, zones = readings_table(spark, data_dir("sf0.001")), curation.zones_table(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<datetime_utc:string,zone_id:string,co2_intensity_direct:double,cfe_pct:double,source_file:string,line_no:bigint,ingested_at:timestamp_ntz>" in formatted(curation.curated_yearly_stats(readings, zones), capsys)


def test_the_estimated_share_moves_only_the_columns_it_needs(spark, capsys):
    readings, zones = readings_table(spark, data_dir("sf0.001")), curation.zones_table(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<datetime_utc:string,zone_id:string,is_estimated:boolean,source_file:string,line_no:bigint,ingested_at:timestamp_ntz>" in formatted(curation.estimated_share(readings, zones), capsys)


def test_zone_profiles_move_only_the_columns_they_need(spark, capsys):
    readings = readings_table(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<datetime_utc:string,zone_id:string,co2_intensity_direct:double,cfe_pct:double,source_file:string,line_no:bigint,ingested_at:timestamp_ntz>" in formatted(curation.zone_hour_of_day_profile(readings), capsys)


def test_lines_are_dealt_out_before_copies_are_dropped(spark, capsys):
    text = formatted(curation.dedupe_readings(readings_table(spark, data_dir("sf0.001"))), capsys)
    tree = text[: text.index("(1) Scan")]
    assert tree.count("Exchange") == 1 and tree.index("HashAggregate") < tree.index("Exchange") and "Aggregate" not in tree[tree.index("Exchange") :]


def test_readings_are_dealt_out_before_they_are_sorted_for_the_current_ones(spark, capsys):
    text = formatted(curation.current_values(readings_table(spark, data_dir("sf0.001")), "is_estimated"), capsys)
    tree = text[: text.index("(1) Scan")]
    assert tree.count("Exchange") == 1 and "Sort" not in tree[tree.index("Exchange") :]


def test_valid_readings_are_told_without_listing_reasons(spark, capsys):
    checked = curation.validation_flags(readings_table(spark, data_dir("sf0.001"))).where("valid").select("line_no")
    assert "lambdafunction" not in formatted(checked, capsys)


def test_a_landed_line_is_split_once(spark, capsys):
    text = formatted(landed_readings(lines_table(spark, data_dir("sf0.001")))[0], capsys)
    assert len(re.findall(r"from_csv\(", text)) <= 1 and text.count("from_csv") >= 1
