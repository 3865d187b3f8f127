"""Approximate statistics stay within their stated error against exact values."""

from __future__ import annotations

import math

from gridstats.functions.timeparse import parse_reading_time, year_of
from gridstats.plans import reports
from gridstats.sources.tables import read_table
from tests.helpers import data_dir


def rank_ok(values, picked, q):
    """Some position of ``picked`` in the sorted values is within the allowed rank error."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_intensity_percentiles_rank_bound(spark):
    readings = read_table(spark, data_dir("odd"), "grid_readings")
    groups = {}
    rows = readings.select("country", year_of(parse_reading_time("datetime_utc")).alias("year"), "co2_intensity_direct").collect()
    for r in rows:
        if r.co2_intensity_direct is not None:
            groups.setdefault((r.country, r.year), []).append(r.co2_intensity_direct)
    out = reports.approx_intensity_percentiles(readings).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.country, r.year)])
        assert r.n == len(values)
        assert r.co2_p10 <= r.co2_p50 <= r.co2_p90
        for q, v in ((0.1, r.co2_p10), (0.5, r.co2_p50), (0.9, r.co2_p90)):
            assert rank_ok(values, v, q)


def test_distinct_zone_hours_within_five_percent(spark):
    readings = read_table(spark, data_dir("odd"), "grid_readings")
    exact = {}
    for r in readings.select("country", "zone_id", "datetime_utc").collect():
        exact.setdefault(r.country, set()).add((r.zone_id, r.datetime_utc))
    out = reports.approx_distinct_zone_hours(readings).collect()
    assert len(out) == len(exact)
    for r in out:
        true = len(exact[r.country])
        assert abs(r.zone_hours_estimate - true) <= 0.05 * true
        assert r.zone_hours_estimate <= r.rows * 1.05
