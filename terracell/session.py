"""Session defaults and the shared work folder.

Jobs that write tables (warehouse loads, exports, stream sinks and checkpoints) put them under the folder
named by ``spark.checkpoint.dir``, which a cluster points at shared storage. Only a local session
without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "terracell") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, skew-join splitting)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the ``spark.checkpoint.dir`` setting (or a checkpoint folder already set on the context).
    When neither is set and the session is local, a private folder is created and registered as the
    checkpoint folder; a cluster session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running terracell jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terracell-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the work folder; ``fresh`` appends a unique run id so runs never collide."""
    path = "/".join([work_root(spark), *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
