"""Quality rules: how far a document's characters and common words diverge from its language.

Each document gets two histograms, one of character classes and one of its
language's most common words. Their Jensen-Shannon distances from the language
reference (the mean histograms over the whole corpus) decide, next to plain
rules on length and repetition. Short documents are judged by the plain rules
only, since their histograms are noise. Which words are common is learned from
the corpus, so any language with enough documents is judged.

Everything is built-in column expressions; the shuffles are the counts per word
and the mean per language. Each text is measured once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import unused
from .storage import stored

#: Words of each language that have a class of their own.
N_COMMON = 12
#: ASCII characters that are counted by class; the other classes are small letters and non-ASCII characters.
CLASSES = ("[A-Z]", "[0-9]", "[!-/:-@\\[-`{-~]")
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW_WORDS = 8
#: Share of the distance of a text without common words from which a text counts as one: a stray common word changes little.
NO_COMMON_WORDS = 0.95


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False))
            | F.coalesce((i > 0) & (x["hash"] == F.get(ordered, i - 1)["hash"]), F.lit(False)),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        state = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
        step = lambda s, at: F.struct(
            (s["total"] + F.least(F.lit(WINDOW_WORDS), at - s["last"])).alias("total"), at.alias("last")
        )
        return F.aggregate(starts, state, step, lambda s: s["total"])

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, repeated)).otherwise(0)


def _repeated_words(words: Column) -> Column:
    """Words in windows that are found twice or more; window hashes are built by doubling pairs of hashes."""

    def joined(keys: Column, apart: int) -> Column:
        size = F.greatest(F.size(keys) - apart, F.lit(0))
        rest = F.slice(keys, F.lit(apart + 1), size)
        return F.zip_with(F.slice(keys, F.lit(1), size), rest, lambda a, b: F.xxhash64(a, b))

    pairs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda k: joined(k, 1))
    return _let(_let(_let(pairs, lambda k: joined(k, 2)), lambda k: joined(k, 4)), _covered)


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common): the most common words of each language of ``docs`` (lang, text), the most common first.

    A word's weight is its mean share of the words of a document, so long texts
    weigh no more than others; equal weights go by the word. Only words of letters
    count. Languages with too few different words are left out.
    """
    share = (F.lit(10**9) / F.size("words")).cast("long")
    words = docs.select("lang", _words(F.col("text")).alias("words")).select("lang", share.alias("share"), F.explode("words").alias("word"))
    weights = words.where(F.col("word").rlike("^[\\p{L}\\p{M}]+$")).groupBy("lang", "word").agg(F.sum("share").alias("weight"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "word"))
    first = weights.withColumn("place", place).where(F.col("place") <= N_COMMON)
    listed = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return first.groupBy("lang").agg(listed.alias("common")).where(F.size("common") == N_COMMON)


def _shares(text: Column, common: Column) -> Column:
    """Two histograms that sum to 1: ``characters`` by class, and ``words`` by common word.

    Non-ASCII characters weigh as many as they have further bytes. Common words
    count as they are written, where no punctuation touches them; the last class
    and the last word stand for all others.
    """

    def shares(counts: Column, total: Column) -> Column:
        def divided(known: Column) -> Column:
            listed = F.aggregate(known["counts"], F.lit(0), lambda a, b: a + b)
            filled = F.concat(known["counts"], F.array(known["total"] - listed))
            return F.transform(filled, lambda c: c / F.greatest(known["total"], F.lit(1)))

        return _let(F.struct(counts.alias("counts"), total.alias("total")), divided)

    pattern = F.concat(F.lit("[\\x20\\x09-\\x0D]("), F.array_join(common, "|"), F.lit(")(?![^\\x20\\x09-\\x0D])"))
    found = F.regexp_extract_all(F.concat(F.lit(" "), text), pattern, F.lit(1))
    words = _let(found, lambda f: F.transform(common, lambda w: F.size(F.filter(f, lambda x: x == w))))
    classes = [F.regexp_count(text, F.lit(x)) for x in CLASSES]
    classes = F.array(*classes, F.octet_length(text) - F.char_length(text))
    return F.struct(
        shares(classes, F.octet_length(text)).alias("characters"), shares(words, F.size(_words(text))).alias("words")
    )


def _counts(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]"))
    return F.struct(
        _let(_words(text), of_words).alias("words"),
        symbols.cast("long").alias("n_symbols"),
        _duplicate_lines(text).cast("long").alias("n_dup_lines"),
    )


def _distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms that each sum to 1."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(one, other, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)) / 2)


def references(shares: DataFrame, least_documents: int = 1) -> DataFrame:
    """(lang, reference): the mean histograms of each language of ``shares`` (lang, own) with enough documents."""
    mean = lambda name, n: F.array(*[F.avg(F.col("own")[name][k]) for k in range(n)]).alias(name)
    means = shares.groupBy("lang").agg(
        F.struct(mean("characters", len(CLASSES) + 2), mean("words", N_COMMON + 1)).alias("reference"),
        F.count(F.lit(1)).alias("n_documents"),
    )
    return means.where(F.col("n_documents") >= least_documents).drop("n_documents")


def judged(
    docs: DataFrame,
    least_chars: int = 500,
    least_documents: int = 20,
    most_character_distance: float = 0.3,
    most_word_distance: float = 0.29,
    name: str = "quality",
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """``docs`` with a struct column ``name``: counts, both distances, ``base_failed`` and ``kept``.

    A document fails the plain rules with fewer than 20 words or with over 30 %
    of its words in repeated windows. One of at least ``least_chars`` characters,
    in a language with ``least_documents`` of them, is also rejected when a distance exceeds its limit, or
    when it has fewer common words than usual and is as far from the reference
    as a text without any; how far that is depends on the language.
    Shorter documents and those of a rare language or none have null distances and
    are not judged by them. Null texts count as empty. The columns of ``docs``
    to ``carry`` (all of them) stay as they are; none may be called ``name``.
    Every text is measured once, and its measures are stored with these columns.
    The tables per language are stored as well, so Spark knows their size and
    sends them to all tasks only if they are small.
    """
    needed = [F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang")]
    text, lang = F.col("text"), F.col("lang")
    long_enough = F.char_length(text) >= least_chars
    common = stored(common_words(docs.select(*needed).where(long_enough & lang.isNotNull())), "common-words")
    rows = docs.select(F.struct(*carry).alias("row"), *needed).join(common.withColumnRenamed("lang", "_lang"), lang == F.col("_lang"), "left")
    own = F.when(long_enough & F.col("common").isNotNull(), _shares(text, F.col("common")))
    rows = stored(rows.select("row", "lang", _counts(text).alias("_counts"), own.alias("own")), "measured-texts")

    no_common = F.array(*[F.lit(0.0)] * N_COMMON, F.lit(1.0))
    reference = references(rows.where("own IS NOT NULL").select("lang", "own"), least_documents).toDF("_lang", "_reference")
    reference = stored(reference.withColumn("_farthest", _distance(no_common, F.col("_reference.words"))), "language-references")
    rows = rows.join(reference, (lang == F.col("_lang")) & F.col("own").isNotNull(), "left")
    distances = [_distance(F.col("own")[k], F.col("_reference")[k]) for k in ("characters", "words")]
    rows = rows.withColumn("_distances", F.array(*distances))
    n_words, n_repeat = F.col("_counts.words.n_words"), F.col("_counts.words.n_repeat_words")
    base_failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    characters, words = F.col("_distances")[0], F.col("_distances")[1]
    usual = F.element_at("own.words", -1) < F.element_at("_reference.words", -1)
    has_common = usual | (words < NO_COMMON_WORDS * F.col("_farthest"))
    fits = F.coalesce((characters <= most_character_distance) & (words <= most_word_distance) & has_common, F.lit(True))
    result = F.struct(
        n_words.alias("n_words"),
        F.col("_counts.words.word_chars").alias("word_chars"),
        F.col("_counts.n_symbols").alias("n_symbols"),
        F.col("_counts.n_dup_lines").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
        characters.alias("character_distance"),
        words.alias("word_distance"),
        base_failed.alias("base_failed"),
        (~base_failed & fits).alias("kept"),
    )
    return rows.select("row.*", result.alias(name))


def without_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns."""
    verdict = unused(docs, "quality")
    return judged(docs, name=verdict).where(F.col(verdict)["kept"]).drop(verdict)
