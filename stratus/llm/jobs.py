"""The text operators applied to a folder of stored tables.

Every job takes ``(spark, data_dir)``, reads whole tables from
``data_dir/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chat_format, decontamination, html_extraction, line_dedup, mixing, passage_dedup, quality, secret_scan, token_counts, url_filter
from . import near_duplicates as near


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stays."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words belong to benchmark passages, and to which items."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort("items"), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, distances from its language, and verdict."""
    found = quality.judged(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return found.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighing 1, 2, 3 in turn, takes from every document."""
    docs = _table(spark, data_dir, "documents")
    return mixing.queued(docs, mixing.repeating_weights(docs)).drop("times")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat blocks of lines of earlier ones, and the numbers of these lines."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


#: Sites that are known to be wanted or not.
SITE_RULES = (
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by trees trained on the urls that rules cover."""
    pages = _table(spark, data_dir, "pages")
    rule = url_filter.matching_rule(SITE_RULES, url_filter.host(F.col("url")), url_filter.path(F.col("url")))
    labelled = pages.select("url", (rule["verdict"] == "block").alias("blocked"))
    found = url_filter.judged(pages, SITE_RULES, url_filter.train(labelled))
    return found.select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation of ``turns`` (conv_id, turn, role, text), read back from its text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    record = F.to_variant_object(F.struct(F.array(F.struct("role", "text")).alias("turns")))
    records = turns.select(F.struct("conv_id", "turn").alias("conv_id"), record.alias("record"))
    canonical = chat_format.canonical_turns(records).select("conv_id.conv_id", "conv_id.turn", "role", "text")
    done = chat_format.formatted(canonical)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescaped(s["text"]))
    done = done.select("conv_id", whole.alias("whole"), F.array_join(learnt, "").alias("learnt"))
    done = done.withColumn("turns", chat_format.parsed(F.col("whole")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials; a source counts as both repository and owner."""
    found = secret_scan.secrets(_table(spark, data_dir, "documents"), repository="source", owner="source")
    told = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    digest = lambda spans: F.array_join(F.transform(spans, told), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[number(kind) for kind in secret_scan.PATTERNS],
        F.sha2(digest(F.col("base")), 256).alias("base_sha256"),
        digest(F.sort_array(F.concat("base", "live"))).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    found = html_extraction.main_text(pages, html_extraction.train(html_extraction.sample_texts(pages)))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 words or more that an earlier document has as well."""
    return passage_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of ``limit`` tokens.

    ``vocabulary`` is a file's path; by default it is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts.token_counts(_table(spark, data_dir, "documents"), vocabulary)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
