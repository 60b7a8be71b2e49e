"""SparkSession helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Scratch folders that this process has named.
_made: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cohortcast",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE with skew-join splitting."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this names shared storage and is used as given; without it, a
    cluster's executors would each write to a disk of their own, so that is an
    error.  A local run without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="cohortcast-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str, beside: str | None = None) -> str:
    """A new, unused folder path (URI) under the checkpoint folder; Spark creates it when writing.

    With ``beside``, it lies next to that table instead, for rows that a later run may still need.
    """
    base = f"{beside.rstrip('/')}_" if beside else checkpoint_dir(spark).rstrip("/") + "/"
    path = f"{base}{name}/run-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``scratch_path`` once nothing reads it any more; other paths are refused."""
    if path not in _made:
        raise ValueError("not a scratch folder of this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the checkpoint folder and read back, for steps that read it many times."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
