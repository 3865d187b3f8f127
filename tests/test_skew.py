"""Hot keys: one group of copies holding a third of the rows and one country holding most of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridstats.plans import curation, reports
from tests.builders import reading, readings


def skewed(spark):
    # Made-up readings: 300 copies of one landed line, 600 hourly readings of the hot country, 100 of another.
    copy = reading("2021-01-01 00:00:00", country="Hot", co2=10.0, source="landing/hot.csv", line=7)
    rows = [copy] * 300
    rows += [reading(f"2021-01-{1 + h // 24:02d} {h % 24:02d}:00:00", country="Hot", co2=20.0, zone="H-2", source="landing/h2.csv", line=h + 1) for h in range(600)]
    rows += [reading(f"2021-02-01 {h % 24:02d}:00:00", country="Cold", co2=30.0, zone="C-1", source="landing/c.csv", line=h + 1) for h in range(100)]
    return readings(spark, rows).repartition(7)


def test_results_with_hot_keys(spark):
    df = skewed(spark)
    yearly = {r.country: r for r in reports.yearly_stats(df).collect()}
    assert yearly["Hot"].co2_intensity_avg == (300 * 10 + 600 * 20) / 900
    assert curation.dedupe_readings(df).count() == 1 + 600 + 100
    latest = curation.latest_readings(df)
    assert latest.count() == 1 + 600 + 24
    assert latest.where(F.col("zone_id") == "VT-00001").count() == 1
