"""Properties of the reports on generated readings: exact means, bounds, and independence of partitioning."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridstats.plans import reports
from tests.builders import reading, readings

COUNTRIES = ["A", "a", "B ", None]
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2021, 1, 1), max_value=dt.datetime(2024, 12, 31, 23)).map(lambda t: t.strftime("%Y-%m-%d %H:00:00")),
    st.sampled_from(["n/a", "", None, "2021-02-30 00:00:00"]),
)
hundredths = st.one_of(st.none(), st.integers(min_value=-5000, max_value=99999).map(lambda c: c / 100))
rows = st.lists(st.tuples(times, st.sampled_from(COUNTRIES), hundredths, hundredths), min_size=1, max_size=40)


def build(spark, data):
    return readings(spark, [reading(t, country=c, co2=x, cfe=y) for t, c, x, y in data])


def brute_yearly(data):
    groups = {}
    for t, c, x, y in data:
        year = None
        if t:
            try:
                year = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").year
            except ValueError:
                year = None
        g = groups.setdefault((year, c), ([], []))
        if x is not None:
            g[0].append(x)
        if y is not None:
            g[1].append(y)

    def mean(vs):
        return float(sum(Fraction(round(v * 100)) for v in vs) / (100 * len(vs))) if vs else None

    return {k: (mean(a), min(a, default=None), max(a, default=None), mean(b)) for k, (a, b) in groups.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_yearly_stats_exact_and_bounded(spark, data):
    want = brute_yearly(data)
    got = {(r.year, r.country): r for r in reports.yearly_stats(build(spark, data)).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert (r.co2_intensity_avg, r.co2_intensity_min, r.co2_intensity_max, r.cfe_pct_avg) == want[key]
        if r.co2_intensity_avg is not None:
            assert r.co2_intensity_min <= r.co2_intensity_avg <= r.co2_intensity_max


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    df = build(spark, data)
    for report in (reports.yearly_stats, reports.monthly_trend, reports.mean_from_partials):
        one = report(df.coalesce(1)).collect()
        many = report(df.repartition(parts)).collect()
        assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_merged_partials_equal_yearly_means(spark, data):
    df = build(spark, data)
    yearly = {(r.country, r.year): r for r in reports.yearly_stats(df).collect()}
    for r in reports.mean_from_partials(df).collect():
        y = yearly[(r.country, r.year)]
        assert (r.co2_intensity_avg, r.cfe_pct_avg) == (y.co2_intensity_avg, y.cfe_pct_avg)
