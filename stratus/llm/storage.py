"""Intermediate tables on the shared folder.

A stored table cuts lineage, survives the loss of an executor, and gives
Catalyst its true size, so small results are broadcast and large ones are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
