"""Secret scans: find credentials, and use how widely a value is copied to tell live ones from examples.

Three patterns always count. Other long mixed tokens are candidates: their
hashes are counted over the whole corpus by distinct repository and owner. A
value that one owner has in few repositories looks live and is reported; one
that many owners share is a copied example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Kind: (pattern, group that is measured, its least length). They apply left to right without overlap.
PATTERNS = {
    "assign": (
        "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
LEAST_CANDIDATE = 20
#: Long tokens with a digit, a small and a capital letter.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}"
_SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int) -> Column:
    """All matches in order: what is measured of them, their length and that of the text before each since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.struct(F.split(text, pattern).alias("gaps"), found.alias("found"), measured.alias("measured"))

    def told(parts: Column) -> Column:
        gaps = F.slice(parts["gaps"], F.lit(1), F.size(parts["found"]))
        zipped = F.arrays_zip(gaps.alias("gap"), parts["found"].alias("found"), parts["measured"].alias("measured"))
        return F.transform(
            zipped,
            lambda m, at: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                at.alias("at"),
                F.char_length(m["gap"]).alias("gap"),
                F.char_length(m["found"]).alias("length"),
                m["measured"].alias("value"),
            ),
        )

    none = F.array().cast("array<struct<rank:int,kind:string,at:int,gap:int,length:int,value:string>>")
    return F.when(text.rlike(pattern), F.transform(F.array(parts), told)[0]).otherwise(none)


def _placed(found: DataFrame) -> DataFrame:
    """One row per match of enough length with its ``span``; places are running sums over a text's matches."""
    each = found.select("row", "repository", "owner", F.explode("matches").alias("match")).select("*", "match.*").drop("match")
    upto = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "rank").orderBy("at")).cast("int")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in PATTERNS.values()], F.lit(LEAST_CANDIDATE)), F.col("rank") + 1)
    span = F.struct((upto - F.col("length")).alias("start"), "rank", "kind", upto.alias("end"), "value")
    return each.select("row", "repository", "owner", "rank", span.alias("span"), (F.char_length("value") >= least).alias("long")).where("long")


def secrets(docs: DataFrame, repository: str, owner: str, most_owners: int = 1, most_repositories: int = 3) -> DataFrame:
    """(doc_id, base, live) for every document: spans by the patterns, and further live-looking ones.

    Spans are arrays of (start, rank, kind, end, value), in order; places count
    code points. ``repository`` and ``owner`` name columns of ``docs``; null is
    a value of its own. A candidate is live if at most ``most_owners`` owners and
    ``most_repositories`` repositories have it, and no span of the patterns
    overlaps it. Null texts have no spans. Work grows with the length of a text,
    however many matches it has; ``doc_id`` may be null or repeat.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = [(kind, pattern, group) for kind, (pattern, group, _) in PATTERNS.items()] + [("live", CANDIDATE, 0)]
    matches = F.concat(*[_matches(text, kind, rank, pattern, group) for rank, (kind, pattern, group) in enumerate(kinds)])
    name = lambda column: F.xxhash64(F.col(column), F.col(column).isNull())
    found = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        name(repository).alias("repository"),
        name(owner).alias("owner"),
        matches.alias("matches"),
    )
    found = stored(found, "secrets")
    spans = stored(_placed(found.where(F.size("matches") > 0)), "secret-spans")

    # A candidate is apart from all other spans if those that start before it end by then, and the next one starts after it.
    is_base = F.col("rank") < len(PATTERNS)
    ahead = Window.partitionBy("row").orderBy("span.start", "rank")
    behind = Window.partitionBy("row").orderBy(F.desc("span.start"), F.desc("rank"))
    ended = F.coalesce(F.max(F.when(is_base, F.col("span.end"))).over(ahead) <= F.col("span.start"), F.lit(True))
    free = F.coalesce(F.min(F.when(is_base, F.col("span.start"))).over(behind) >= F.col("span.end"), F.lit(True))
    candidates = spans.withColumns({"ended": ended, "free": free}).where(~is_base & F.col("ended") & F.col("free"))
    each = candidates.select("row", "repository", "owner", "span", F.sha2("span.value", 256).alias("hash"))
    count = lambda column: each.select("hash", column).distinct().groupBy("hash").agg(F.count("*").alias(f"n_{column}"))
    few = count("owner").join(count("repository"), "hash")
    few = few.where((F.col("n_owner") <= most_owners) & (F.col("n_repository") <= most_repositories))
    live = each.join(few.select("hash"), "hash").select("row", F.lit(False).alias("base"), "span")

    told = spans.where(is_base).select("row", F.lit(True).alias("base"), "span").unionByName(live)
    listed = lambda base: F.sort_array(F.collect_list(F.when(F.col("base") == base, F.col("span"))))
    told = told.groupBy("row").agg(listed(True).alias("base"), listed(False).alias("live"))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.select("doc_id", "row").join(told, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("live", none).alias("live")
    )
