"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a written table survives the loss of any one of them.  A local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "gridstats", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions; the session clock is UTC because readings
    are stored on a UTC wall clock; checkpoint files are cleaned up once
    unreferenced.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Merges and medians checkpoint intermediate tables; let Spark remove
        # those files once nothing refers to them, so a long-running stream
        # does not accumulate them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared work folder of the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    SparkContext).  Only a local-mode session without one gets a new temporary
    folder, which is then also set as its checkpoint folder; a cluster session
    without the setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="gridstats-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{shared_folder(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
