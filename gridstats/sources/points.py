"""Long-format time-series points as stored for dashboards.

A point is (measurement, ts, tags, field, value); exactly one of the three
typed value columns is set, so text and numeric fields can share one
measurement.  The points table is partitioned by measurement: republishing
a result replaces only its own partition, and a dashboard query on one
measurement reads only that partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.schema import POINTS
from gridstats.sources.tables import read_path

# Tag keys flattened into columns: output column -> tag key.
KNOWN_TAGS = {"country": "Country", "zone": "Zone", "workers": "workers", "batch": "batch"}


def tag(key: str, tags: str = "tags") -> Column:
    """Value of tag ``key`` (exact match), null when absent."""
    return F.try_element_at(F.col(tags), F.lit(key))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read stored points with their declared schema."""
    return read_path(spark, path, POINTS)


def flatten_tags(points: DataFrame, known: Mapping[str, str] = KNOWN_TAGS) -> DataFrame:
    """Points with the known tags as columns and the tag count; nothing filtered or cast."""
    return points.select(
        "measurement",
        "ts",
        *[tag(key).alias(name) for name, key in known.items()],
        F.size("tags").alias("tag_count"),
        "field",
        "value_double",
        "value_long",
        "value_string",
    )


def write_points(points: DataFrame, path: str, append: bool = False) -> None:
    """Store points partitioned by measurement.

    Results replace their measurement's partition (dynamic overwrite); run
    logs append.
    """
    writer = points.select(*[f.name for f in POINTS.fields]).write.partitionBy("measurement")
    if append:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
