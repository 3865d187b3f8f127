"""A folder of named Parquet tables (``<folder>/<name>.parquet``).

Every read declares the table's schema, so Spark never samples the files to
infer types, and a missing input fails at once with a clear error instead of
deep inside a job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridstats.schema import TABLES


class InputNotFoundError(FileNotFoundError):
    """The input path of a job does not exist."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read ``path`` in ``fmt`` with a declared schema; InputNotFoundError when it is missing."""
    reader = spark.read.schema(schema).options(**(options or {}))
    try:
        return reader.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise InputNotFoundError(f"input path does not exist: {path}") from err
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table of a table folder with its declared schema."""
    return read_path(spark, table_path(tables_dir, name), TABLES[name])
