"""DuckDB SQL stating what each report returns, used to test the Spark jobs.

Each ``<name>.sql`` computes the result of the job of that name over the
tables registered as views under their table names (``grid_readings``,
``landed_lines``, ``grid_zones``, ``series_points``, ``job_runs``).  Means are
written as exact sums of hundredths over counts, like the jobs, so both
engines give the same doubles.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
