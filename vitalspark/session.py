"""Session construction and shared working folders.

Jobs that write tables (feature tables, quarantines, exports, stream state)
place them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, unless the caller passes an explicit path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vitalspark", **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins at run time: it turns a sort-merge join
    into a broadcast join only when the measured shuffle output of one side is
    small, and splits skewed partitions of large joins.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting, the same in every session.

    Spark adds a folder of the session's own to the setting, which is left off here. A
    local session without the setting gets a temporary folder of its own.
    """
    found = spark.sparkContext.getCheckpointDir()
    found = found and found.rstrip("/").rpartition("/")[0]
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitalspark-"))
        found = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "shared folder visible to every executor")
    return found.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_base(spark), "vitalspark", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared checkpoint folder, for one run."""
    return shared_path(spark, *parts, uuid.uuid4().hex[:12])
