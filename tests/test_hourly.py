"""Hour-by-hour analyses and the path from landed lines to the dashboard, on small made-up readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridstats.plans import dashboard, hourly
from gridstats.schema import LANDED_HEADER
from tests.builders import T0, lines, reading, readings
from tests.helpers import data_dir


def at(hour: int) -> str:
    return str(dt.datetime(2022, 3, 1) + dt.timedelta(hours=hour))


def test_short_gaps_are_filled_on_a_line_and_long_ones_left(spark):
    df = readings(spark, [reading(at(0), co2=10.0), reading(at(3), co2=40.0), reading(at(4), co2=None), reading(at(5), co2=60.0), reading(at(9), co2=0.0)])
    rows = {r.ts.hour: r for r in hourly.complete_hourly_series(df, max_gap=2).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 9]
    assert [round(rows[h].co2_intensity, 9) for h in (1, 2, 4)] == [20.0, 30.0, 50.0]
    assert [rows[h].co2_filled for h in (0, 1, 2, 3, 4, 5)] == [False, True, True, False, True, False]
    assert not rows[4].cfe_filled and rows[1].cfe_filled


def test_window_may_pass_midnight_and_ties_go_to_the_earliest(spark):
    values = {20: 5.0, 21: 1.0, 22: 1.0, 23: 1.0, 24: 1.0, 25: 1.0, 26: 9.0}
    rows = hourly.low_carbon_windows(readings(spark, [reading(at(h), co2=v) for h, v in values.items()])).collect()
    assert [(str(r.day), r.window_start.hour, r.lowest_avg, r.highest_avg) for r in rows] == [("2022-03-01", 21, 1.0, 3.0)]


def test_forecast_beats_the_zone_mean_and_ignores_what_comes_after_the_cutoff(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/grid_readings.parquet")
    forecast = hourly.forecast_intensity(table).cache()
    means = hourly.current_values(table, "co2_intensity_direct").where("ts < TIMESTAMP_NTZ'2024-01-01 00:00:00'").groupBy("zone_id").agg(F.avg("co2_intensity_direct").alias("m"))
    error = forecast.join(means, "zone_id").where("actual IS NOT NULL AND m IS NOT NULL").agg(F.avg(F.abs(F.expr("forecast - actual"))), F.avg(F.abs(F.expr("m - actual")))).first()
    assert error[0] <= 0.7 * error[1]
    assert forecast.where("forecast < 0 OR isnan(forecast)").isEmpty()
    changed = table.withColumn("co2_intensity_direct", F.when(F.col("datetime_utc") >= "2024", F.lit(1.0)).otherwise(F.col("co2_intensity_direct")))
    other = hourly.forecast_intensity(changed).select("zone_id", "ts", F.col("forecast").alias("again"))
    assert forecast.join(other, ["zone_id", "ts"]).where("abs(forecast - again) > 1e-9").isEmpty()


def test_a_landing_stored_again_changes_no_panel(spark, tmp_path):
    earlier = readings(spark, [reading("2022-01-01 00:00:00", co2=100.0)]).withColumn("landing", F.lit("earlier"))
    earlier.write.partitionBy("landing").parquet(str(tmp_path / "readings"))
    line = "2022-01-01 01:00:00,Valtoria,Z,VT-1,200,2,60,4,src,false,"
    landed = lines(spark, [("a.csv", 1, LANDED_HEADER, T0), ("a.csv", 2, line, T0), ("a.csv", 3, "broken", T0)])
    paths = [str(tmp_path / name) for name in ("readings", "quarantine", "parts", "results", "points")]
    dashboard.add_parts(spark, paths[0], "earlier", paths[2])
    for _ in range(2):
        rows = dashboard.landed_to_dashboard(spark, landed, "monday", *paths).collect()
        assert sorted(tuple(r) for r in rows) == [("query1_df", "Valtoria", "2022", 150.0, 55.0), ("query2_df", "Valtoria", "2022_01", 150.0, 55.0)]
    assert spark.read.parquet(paths[1]).count() == 1


def test_unusual_readings_are_judged_by_all_values_around_them_wherever_spans_meet(spark):
    rng = np.random.default_rng(3)
    minutes = np.flatnonzero(rng.random(60 * 24 * 20) < 0.02)  # at no fixed distance, over several spans
    values = {int(m): None if m % 7 == 0 else float(np.round(rng.normal(100, 5) + 60 * (rng.random() < 0.05), 2)) for m in minutes}
    start = dt.datetime(2022, 3, 1)
    df = readings(spark, [reading(str(start + dt.timedelta(minutes=m)), co2=v, cfe=None) for m, v in values.items()])
    want = {}
    for m, value in values.items():
        near = [v for n, v in values.items() if v is not None and abs(n - m) <= 180]
        if value is not None and len(near) >= 4:
            usual = float(np.median(near))
            spread = float(np.median(np.abs(np.array(near) - usual)))
            if round(abs(value - usual), 6) > round(3 * spread, 6):
                want[start + dt.timedelta(minutes=m)] = ("co2_intensity", value, usual, spread)
    found = hourly.unusual_readings(df, reach=3, factor=3.0, fewest=4)
    assert want and {r.ts: (r.metric, r.value, r.usual, r.spread) for r in found.collect()} == want
    # No list of all values around is made for every reading.
    assert "collect_list" not in found._jdf.queryExecution().toString()
