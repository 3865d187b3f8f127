"""The command-line report jobs: inputs in either format, outputs in the input's format, points, clear errors."""

from __future__ import annotations

import pytest

from gridstats.__main__ import main
from gridstats.sources.files import read_readings, write_table
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    readings = read_readings(spark, f"{data_dir('sf0.001')}/grid_readings.parquet")
    write_table(readings, str(folder / "readings.csv"), "csv")
    return {"parquet": f"{data_dir('sf0.001')}/grid_readings.parquet", "csv": str(folder / "readings.csv")}


def test_ingest_command(spark, tmp_path):
    from gridstats.plans.ingest import ingested_readings
    from gridstats.schema import LANDED_HEADER

    # A made-up landed file.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(LANDED_HEADER + "\n2021-01-01 00:00:00,Valtoria,Z,VT-1,1.5,2,3,4,src,false,\nbroken\n", encoding="utf-8")
    assert main(["ingest", "--landing", str(landing), "--state", str(tmp_path / "state")]) == 0
    rows = ingested_readings(spark, str(tmp_path / "state")).collect()
    assert [(r.zone_id, r.co2_intensity_direct, r.line_no) for r in rows] == [("VT-1", 1.5, 2)]
