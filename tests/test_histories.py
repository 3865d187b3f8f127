"""Run times followed from day to day, and points pruned, against plain calculations."""

from __future__ import annotations

import datetime as dt
from math import ceil

from gridstats.plans import series
from gridstats.sources.points import read_points, write_points
from tests.builders import points


def rank_error(values: list[float], found: float, q: float) -> int:
    """How far the nearest rank of ``found`` is from the wanted one."""
    assert found in values
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == found]
    return min(abs(r - ceil(q * len(values))) for r in ranks)


def test_pruning_again_removes_nothing_and_keeps_all_tags(spark, tmp_path):
    tags = {"Country": "Valtoria", "note": "kept"}
    at = lambda day: dt.datetime(2025, 3, day)
    rows = [("query1_df", at(d), tags, f, None, y, None) for d, y in ((1, 2022), (2, 2022), (1, 2023)) for f in ("Year",)]
    rows += [("query1_df", at(2), tags, "CO2_int_avg", 1.5, None, None)] * 2
    rows += [("perf_query1_df_csv", at(d), {"workers": "1"}, "job_time", 0.5, None, None) for d in (1, 2)]
    path = str(tmp_path / "points")
    write_points(points(spark, rows), path)
    found = [sorted(series.prune_points(spark, path).collect(), key=str) for _ in range(2)]
    assert found[0] == found[1]
    # The result of 1 March also names 2023, its largest year, so it is not outdated.
    assert len(found[0]) == 6 and all(r.tags == tags for r in read_points(spark, path).where("measurement = 'query1_df'").collect())
