"""Session-level helpers: shared work folders and stored intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Folder taken for a local session without spark.checkpoint.dir, reused for the process.
_LOCAL_FALLBACK: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put staged tables and streaming progress under it, so that every
    executor and a restarted driver see the same files.  When the setting is
    missing on a local session (tests, notebooks) a fresh local folder is
    taken and registered as the checkpoint folder; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    if _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="viewlytics-")
    _LOCAL_FALLBACK.append(path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/viewlytics/{name}-{uuid.uuid4().hex[:12]}"


def work_table(spark: SparkSession, name: str) -> str:
    """A new, unused table name in the ``viewlytics`` database, which is kept under the shared folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS viewlytics LOCATION '{shared_dir(spark)}/viewlytics/tables'")
    return f"viewlytics.{name}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Spark SQL settings that hold for what runs inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back; Spark then knows its size, and broadcasts it only if small."""
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
