"""SparkSession builder with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Tables have only a few partition directories, so a task can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A study runs a few hundred small query plans, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode: split small files across all cores, and limit the memory used by short tasks and retained job history.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=256m",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with ``local_cores`` cores or, if that is None, use the master set by ``spark-submit``."""
    conf = dict(COMMON_SETTINGS)
    if local_cores is not None:
        conf.update(LOCAL_SETTINGS)
        conf.update(
            {
                "spark.master": f"local[{local_cores}]",
                "spark.sql.shuffle.partitions": str(local_cores),
            }
        )
    conf.update(settings or {})
    return SparkSession.builder.appName("effectframe").config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_CONF_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF_KEY} to a folder that every executor can read and write."
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="effectframe-", ignore_cleanup_errors=True)
