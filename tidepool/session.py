"""Session helpers: a tuned local session for tests and tools, and a shared work folder.

Jobs that write (snapshots, streams, checkpoints) need a folder every executor can reach: the
one in ``spark.checkpoint.dir``. A cluster session sets it; ``local_session`` takes a new
temporary folder where Spark's defaults name none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

#: Rows that one task groups or sorts in memory, on average.
TASK_ROWS = 1_000_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidepool") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    if not SparkConf().get(WORK_DIR_CONF, None):
        builder = builder.config(WORK_DIR_CONF, tempfile.mkdtemp(prefix="tidepool-"))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which the driver and every executor share.

    Spark fixes this setting when a session starts, so a session without it cannot run jobs
    that write; they stop here with an explanation instead of failing on one executor.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        raise ValueError(f"set {WORK_DIR_CONF} to a folder that the driver and all executors share")
    return root


def partitions_for(rows: DataFrame) -> int:
    """A number of partitions by rows. Spark goes by compressed bytes, of which repetitive rows have few, and then gives a task too many."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared root for one run of one job."""
    path = f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path
