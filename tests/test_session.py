"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from gridstats.session import new_run_folder, shared_folder


def test_shared_folder_is_the_checkpoint_setting(spark):
    folder = shared_folder(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(folder + "/runs/job-") and first != second
