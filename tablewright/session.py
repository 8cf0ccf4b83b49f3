"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "tablewright") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on,
    no web UI, UTC session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``, or else a folder under the
    session's warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder, for tables a job writes."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def input_tag(spark: SparkSession, *paths: str) -> str:
    """A short name for the work folders of a job over these inputs, so jobs
    over different inputs never share tables. A file that was replaced counts as
    another input; a folder that receives files stays the same one."""
    parts = []
    for path in paths:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(hadoop_path)
        parts.append(f"{path} {status.getLen()} {status.getModificationTime()}" if status.isFile() else path)
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


def input_work_path(spark: SparkSession, parts: Sequence[str], *inputs: str) -> str:
    """Like :func:`work_path`, in a folder of its own for these inputs."""
    return work_path(spark, *parts, input_tag(spark, *inputs))
