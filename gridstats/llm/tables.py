"""Reading the text and vector tables, and writing intermediate ones.

Intermediate tables go to a fresh folder under the session's shared work
folder, so a lost executor never loses them and nothing before them is
computed twice.  They stay there as long as results may be read from them.
The shuffle files that a table was made from are not needed once it is stored
and go at once, so a job of several steps holds those of one step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridstats.session import new_run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings that hold for one write only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, batch_bytes: int = 1 << 22) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    Python functions in its plan get their rows in batches of ``batch_bytes``,
    so long texts do not add up in a task's memory.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    # Not for the whole session: a plan that runs more than once still needs its shuffle files.
    with _settings(spark, **{FREE_SHUFFLES: "true", BATCH_BYTES: str(batch_bytes)}):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
