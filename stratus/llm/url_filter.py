"""URL filters: host and path rules, and gradient-boosted trees for urls that no rule covers.

The trees are trained on labelled urls and see only the url itself: its length,
path depth, share of digits, character entropy, number of parameters, and how
often urls with the same domain suffix or the same first path segment were
blocked. These rates come from one half of the labelled urls and the trees from
the other, so that no tree sees a rate its own label is part of.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Labelled urls used for training at most; the ones with the smallest hashes.
MOST_LABELLED = 20_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_rate", "section_rate")


class Rule(NamedTuple):
    """``site`` is a host and the start of a path, such as ``example.org/news/``; it covers subdomains too."""

    site: str
    verdict: str


class UrlModel(NamedTuple):
    """Trained trees (none without labelled urls) and the block rates of suffixes and sections."""

    trees: GBTClassificationModel | None
    rates: DataFrame


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (site, verdict); null if none does."""
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, slash, start = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(url: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.char_length(url), F.lit(1))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda a, c: a - F.coalesce(share(c) * F.log2(F.nullif(share(c), F.lit(0.0))), F.lit(0.0)))


def _lexical(rows: DataFrame) -> DataFrame:
    """``rows`` (``_url`` and more) with the lexical features and the keys of the rates."""
    url, where = F.col("_url"), path(F.col("_url"))
    query = F.regexp_extract(url, "(?s)\\?([^#]*)", 1)
    return rows.withColumns(
        {
            "length": F.char_length(url).cast("double"),
            "depth": F.size(F.array_remove(F.split(where, "/"), "")).cast("double"),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
            "suffix": F.concat(F.lit("."), F.substring_index(host(url), ".", -2)),
            "section": F.concat(F.lit("/"), F.split(where, "/")[F.when(where == "", 0).otherwise(1)]),
        }
    )


def _with_features(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Rates are one row per key of the training rows, so their number is bounded."""
    for key in ("suffix", "section"):
        rate = F.broadcast(rates.select(F.col("key").alias(key), F.col("rate").alias(f"{key}_rate")))
        rows = rows.join(rate, key, "left").fillna(0.5, [f"{key}_rate"])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)


def train(labelled: DataFrame, seed: int = 0) -> UrlModel:
    """Fit the trees on ``labelled`` (url, blocked: boolean); null urls and labels are left out.

    At most ``MOST_LABELLED`` distinct rows are used.
    """
    rows = labelled.select(F.col("url").alias("_url"), F.col("blocked").cast("double").alias("label")).dropna().distinct()
    half = F.pmod(F.xxhash64(F.lit("half"), "_url"), F.lit(2)).alias("half")
    rows = stored(_lexical(rows.orderBy(F.xxhash64("_url"), "label").limit(MOST_LABELLED)).select("*", half), "labelled-urls")
    keys = rows.where("half = 0").select(F.explode(F.array("suffix", "section")).alias("key"), "label")
    rates = keys.groupBy("key").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("rate"))
    rates = stored(rates, "url-rates")
    fitted = rows.where("half = 1")
    if fitted.isEmpty():
        return UrlModel(None, rates)
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=10, maxDepth=4, seed=seed)
    trees.setPredictionCol("_blocked").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return UrlModel(trees.fit(_with_features(fitted, rates)), rates)


def judged(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every page.

    The longest fitting rule decides, else the trees; without trained trees the
    verdict is ``allow``. Null urls and urls without ``://`` have an empty host
    and path and are judged by the trees as they are.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("_url"))
    rows = rows.withColumns({"host": host(F.col("_url")), "path": path(F.col("_url"))})
    rows = rows.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    blocked = F.lit(False)
    if model.trees:
        rows = model.trees.transform(_with_features(_lexical(rows), model.rates))
        blocked = F.col("_blocked") == 1
    verdict = F.coalesce("_rule.verdict", F.when(blocked, "block").otherwise("allow"))
    return rows.select("page_id", "url", "host", "path", F.col("_rule.site").alias("rule"), verdict.alias("verdict"))
