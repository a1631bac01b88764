"""Session settings every job relies on, and where jobs write their outputs.

Days are UTC days, so each job pins the session time zone before it builds a
plan. Jobs that write tables put them under the shared folder the cluster names
in ``spark.checkpoint.dir``; a fresh sub-folder per run keeps reruns apart.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone of every stored timestamp."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir``, or a checkpoint
    folder already set on the context). Raises when neither is set: on a
    cluster that folder must be shared storage, so the library never invents a
    machine-local one.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/stratus/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    That cuts lineage, survives the loss of an executor, and gives Catalyst the
    true size. The folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def run_time() -> dt.datetime:
    """The current time as an aware UTC datetime, used as a run's load time.

    Aware values convert to Spark timestamps without reference to the Python
    process's local zone.
    """
    return dt.datetime.now(dt.timezone.utc)
