"""From raw documents to a training mix: rules, deduplication, decontamination, mixing.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``
and returns what is left; ``run`` writes every result to the shared folder
named by ``spark.checkpoint.dir`` and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from stratus.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.without_rejected(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; documents left without words go."""
    return line_dedup.without_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    gone = near_duplicates.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages, and documents that mostly consist of them."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix in order; a document that is taken repeatedly is a row each time."""
    return mixing.mixed(docs, mixing.repeating_weights(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicates", near_deduplication),
    ("decontamination", benchmark_decontamination),
    ("source mix", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
