"""Hand-written edge cases for the reports, with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from gridstats.functions.timeparse import parse_reading_time
from gridstats.plans import reports, series
from tests.builders import points, reading, readings, runs


def by(rows, key):
    return {r[key]: r for r in rows}


def test_year_and_month_boundaries(spark):
    df = readings(spark, [reading("2021-12-31 23:00:00", co2=1.0), reading("2022-01-01 00:00:00", co2=3.0)])
    yearly = by(reports.yearly_stats(df).collect(), "year")
    assert set(yearly) == {2021, 2022}
    assert [r.year_month for r in reports.monthly_trend(df).collect()] == ["2021_12", "2022_01"]


def test_yearly_mean_weights_rows_not_months(spark):
    rows = [reading("2024-01-05 00:00:00", co2=10.0)] + [reading(f"2024-02-0{d} 00:00:00", co2=20.0) for d in (1, 2, 3)]
    (row,) = reports.yearly_stats(readings(spark, rows)).collect()
    assert row.co2_intensity_avg == 17.5


def test_every_hour_of_a_leap_february(spark):
    start = dt.datetime(2024, 2, 1)
    rows = [reading((start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")) for h in range(29 * 24)]
    (row,) = reports.country_monthly_stats(readings(spark, rows)).collect()
    assert (row.year_month, row.readings) == ("2024_02", 696)


def test_unparsable_times_form_a_null_period(spark):
    # Made-up malformed times of the kinds seen in landed files.
    bad = ["2021-03-14T11:00:00Z", "18/02/2023 10:00", "", "n/a", None, "2021-02-30 10:00:00", " 2021-01-05 10:00:00"]
    df = readings(spark, [reading(t) for t in bad])
    assert [r.ts for r in df.select(parse_reading_time("datetime_utc").alias("ts")).collect()] == [None] * len(bad)
    (row,) = reports.yearly_stats(df).collect()
    assert row.year is None


def test_null_measure_skips_only_that_measure(spark):
    df = readings(spark, [reading("2021-01-01 00:00:00", co2=None, cfe=10.0), reading("2021-01-01 01:00:00", co2=4.0, cfe=20.0)])
    (row,) = reports.yearly_stats(df).collect()
    assert (row.co2_intensity_avg, row.co2_intensity_min, row.cfe_pct_avg) == (4.0, 4.0, 15.0)


def test_all_null_month_is_left_out_of_that_ranking(spark):
    rows = [reading("2021-01-01 00:00:00", co2=None, cfe=10.0), reading("2021-02-01 00:00:00", co2=5.0, cfe=20.0)]
    trend = reports.monthly_trend(readings(spark, rows))
    assert by(trend.collect(), "year_month")["2021_01"].co2_intensity_avg is None
    ext = reports.monthly_extremes(trend).collect()
    co2_months = {r.year_month for r in ext if r.metric == "co2_intensity"}
    assert co2_months == {"2021_02"}
    assert len([r for r in ext if r.metric == "cfe_pct"]) == 4


def test_ties_keep_the_earlier_month_and_short_blocks(spark):
    rows = [reading(f"2021-0{m}-01 00:00:00", co2=c, cfe=c) for m, c in [(1, 7.0), (2, 7.0), (3, 1.0)]]
    ext = reports.monthly_extremes(reports.monthly_trend(readings(spark, rows)), k=1).collect()
    highest = [r.year_month for r in ext if r.direction == "highest"]
    assert highest == ["2021_01", "2021_01"]
    full = reports.monthly_extremes(reports.monthly_trend(readings(spark, rows))).collect()
    assert len(full) == 12
    assert [r.year_month for r in full[:3]] == ["2021_01", "2021_02", "2021_03"]


def test_series_range_is_half_open_and_pivots_per_tag_set(spark):
    start, stop = dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1, 6)
    rows = [
        ("query1_rdd", start, {"Country": "Valtoria"}, "Year", None, 2021, None),
        ("query1_rdd", start, {"Country": "Norrheim"}, "Year", None, 2021, None),
        ("query1_rdd", start, {"Country": "Norrheim"}, "CO2_int_avg", 5.0, None, None),
        ("query1_rdd", stop, {"Country": "Valtoria"}, "Year", None, 2022, None),
        ("query1_rdd", start, {"Country": "valtoria"}, "Year", None, 2020, None),
    ]
    out = series.yearly_series(points(spark, rows)).collect()
    assert sorted((r.country, r.year, r.co2_int_avg) for r in out) == [("Norrheim", 2021, 5.0), ("Valtoria", 2021, None)]


def test_points_round_trip_to_the_yearly_table(spark, tmp_path):
    rows = [reading("2021-05-01 00:00:00", country=c, co2=v) for c, v in [("A", 1.0), ("A", 2.0), ("B", 3.0), (None, 4.0)]]
    rows.append(reading("bad", country="A", co2=9.0))
    yearly = reports.yearly_stats(readings(spark, rows))
    stored = series.publish(spark, series.yearly_points(yearly), "query1_df", str(tmp_path / "points"))
    back = series.pivot_points(
        stored.withColumnRenamed("country", "c"),
        ["measurement", "ts", "c"],
        {k: (f, v) for k, (f, v) in series.KNOWN_FIELDS.items() if k in ("year", "co2_int_avg", "co2_int_min", "co2_int_max", "cfe_pct_avg", "cfe_pct_min", "cfe_pct_max")},
    )
    got = sorted((r.c or "", r.year, r.co2_int_avg, r.co2_int_min, r.co2_int_max, r.cfe_pct_avg) for r in back.collect())
    want = sorted(
        (r.country or "", r.year, r.co2_intensity_avg, r.co2_intensity_min, r.co2_intensity_max, r.cfe_pct_avg)
        for r in yearly.collect()
        if r.year is not None
    )
    assert got == want


def test_zone_months_rank_ties_by_month_then_zone(spark):
    rows = [reading("2021-02-01 00:00:00", zone="B", co2=5.0), reading("2021-01-01 00:00:00", zone="C", co2=5.0),
            reading("2021-01-01 00:00:00", zone="A", co2=5.0), reading("bad", zone="D", co2=99.0)]
    out = reports.zone_months_ranked(readings(spark, rows), k=2).collect()
    assert [(r.rank, r.zone_id, r.year_month) for r in out] == [(1, "A", "2021_01"), (2, "C", "2021_01")]


def test_yearly_change_does_not_bridge_gaps(spark):
    rows = [reading(f"{y}-01-01 00:00:00", co2=v) for y, v in [(2021, 10.0), (2022, 12.5), (2024, 20.0)]]
    out = by(reports.yearly_change(readings(spark, rows)).collect(), "year")
    assert out[2021].co2_intensity_change is None
    assert out[2022].co2_intensity_change == 2.5
    assert out[2024].co2_intensity_change is None


def test_country_ranking_shares_ranks(spark):
    rows = [reading("2021-01-01 00:00:00", country=c, co2=v) for c, v in [("A", 1.0), ("B", 1.0), ("C", 3.0)]]
    out = by(reports.yearly_country_ranking(readings(spark, rows)).collect(), "country")
    assert (out["A"].rank, out["B"].rank, out["C"].rank, out["C"].countries) == (1, 1, 3, 3)


def test_reading_time_matches_strict_parse_on_fuzzed_text(spark):
    import random

    from pyspark.sql import functions as F

    # Made-up time texts: valid templates with random characters swapped in.
    rng = random.Random(11)
    alphabet = "0123456789 +-:.TZa\t/"
    templates = ["2021-01-01 00:00:00", "2024-02-29 23:59:59", "2021-12-31 23:00:00", "0001-01-01 00:00:00"]
    texts = []
    for _ in range(20000):
        chars = list(rng.choice(templates))
        for _ in range(rng.choice([1, 1, 2, 3])):
            chars[rng.randrange(19)] = rng.choice(alphabet)
        texts.append("".join(chars))
    df = spark.createDataFrame([(t,) for t in texts], "datetime_utc string")
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    strict = F.when(F.try_to_timestamp("datetime_utc", fmt).isNotNull(), F.to_timestamp_ntz("datetime_utc", fmt))
    compared = df.select(parse_reading_time("datetime_utc").cast("string").alias("g"), strict.cast("string").alias("s"))
    assert compared.where("g IS DISTINCT FROM s").count() == 0
    assert compared.where("s IS NOT NULL").count() > 1000
