"""Repeated passages: shared seeds are chained in order and aligned, so edited copies are found too.

Seeds are runs of five words, thinned to the smallest hash of every eight
neighbours; two texts that agree in 12 words in a row share one, and a single
one is enough to compare the words around it. A seed leads
every later document to the first place that has it, so a passage in very many
documents gives one match per seed and document, not per pair.

Matches of two documents are chained where they ascend in both: a Fenwick tree
over places in the earlier document gives each match its best predecessor, less
a cost per skipped word. Chains are then aligned word by word: over the gaps
between seeds, and outwards from both ends until the texts differ. A chain that
runs on over other text is split there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .textscan import Hasher, constants, mixed, ragged, slices, texts

SEED_WORDS, NEIGHBOURS = 5, 8
LEAST_WORDS = 50
SEED_GAIN, SKIP_COST = 10.0, 0.1
#: Further words that are read beyond both ends of a chain, for aligning; chains of one passage overlap or touch then.
MARGIN = 64
#: Share of a passage's words that must be equal in both documents.
LEAST_EQUAL = 0.75
#: Equal words that make up for a changed one at that share.
CHANGE_COST = LEAST_EQUAL / (1 - LEAST_EQUAL)
#: More changed words than this between two long passages are text of their own.
OTHER_TEXT = 16


def _seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in all words) and hashes of the seeds."""
    n, text = len(hashes), np.repeat(np.arange(len(first) - 1), np.diff(first))
    if n < SEED_WORDS:
        return np.zeros(0, np.int64), hashes[:0]
    keys = np.zeros(n, np.uint64)
    for k, weight in enumerate(constants(SEED_WORDS, 23)):
        keys[: n - k] += hashes[k:] * weight
    keys = mixed(keys)
    whole = np.flatnonzero(np.arange(n) + SEED_WORDS <= first[1:][text])
    spread = np.full(n + len(first) * NEIGHBOURS + NEIGHBOURS, np.iinfo(np.uint64).max)
    places = whole + (text[whole] + 1) * NEIGHBOURS
    spread[places] = keys[whole]
    least = np.lib.stride_tricks.sliding_window_view(spread, NEIGHBOURS).min(1)
    best = np.lib.stride_tricks.sliding_window_view(least, NEIGHBOURS).max(1)
    chosen = whole[best[places - NEIGHBOURS + 1] == spread[places]]
    return chosen, keys[chosen]


def _scan_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            words = hasher.words(column[low:high])
            places, keys = _seeds(words.hashes, words.first)
            rows = np.searchsorted(words.first, places, side="right") - 1
            docs = batch.column(0)[low:high].take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array((places - words.first[rows]).astype(np.int32)), pa.array(keys.view(np.int64))],
                ["doc_id", "place", "seed"],
            )


def _scan_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            words = hasher.words(column[low:high])
            short = (words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[low:high], ragged(short, words.first, pa.int32())], ["doc_id", "words"]
            )


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Disjoint ascending chains of (place, earlier place) matches, best first; matches that stand alone come last.

    A seed that recurs in a row, as in a text of one repeated word, leads to one
    earlier place only and can't ascend; only some of its matches become chains.
    """
    matches = sorted(set(matches))
    rank = {place: n for n, place in enumerate(sorted({old for _, old in matches}), 1)}
    tree = [(-np.inf, -1)] * (len(rank) + 1)
    scores, before = [], []
    waiting: list[int] = []
    for n, (new, old) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < new:
            for m in waiting:
                value, at = (scores[m] + SKIP_COST * sum(matches[m]), m), rank[matches[m][1]]
                while at < len(tree):
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (-np.inf, -1), rank[old] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - SKIP_COST * (new + old)
        scores.append(SEED_GAIN + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(n)
    found, single, used = [], [], [False] * len(matches)
    for n in sorted(range(len(matches)), key=lambda n: -scores[n]):
        chain = []
        while n >= 0 and not used[n]:
            used[n] = True
            chain.append(matches[n])
            n = before[n]
        if len(chain) > 1:
            found.append(chain[::-1])
        else:
            single.extend(chain)
    return found + _recurring(sorted(single))


def _recurring(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Of matches with one earlier place, one for every stretch that aligning covers."""
    found: list[list[tuple[int, int]]] = []
    covered: dict[int, int] = {}
    for new, old in matches:
        if new >= covered.get(old, 0):
            found.append([(new, old)])
            covered[old] = new + MARGIN - NEIGHBOURS
    return found


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, source, matches in zip(*(column.to_pylist() for column in batch.columns)):
            rows += [(doc, source, chain) for chain in chains([(m["place"], m["old"]) for m in matches])]
        docs, sources, found = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(docs, pa.int64()),
                pa.array(sources, pa.int64()),
                pa.array([[new for new, _ in chain] for chain in found], pa.list_(pa.int32())),
                pa.array([[old for _, old in chain] for chain in found], pa.list_(pa.int32())),
            ],
            ["doc_id", "source_id", "places", "olds"],
        )


def _equal_run(new: list[int], old: list[int], i: int, j: int, step: int) -> int:
    """How many words agree from (i, j) on in one direction."""
    n = 0
    while 0 <= i < len(new) and 0 <= j < len(old) and new[i] == old[j]:
        n, i, j = n + 1, i + step, j + step
    return n


def _outwards(new: list[int], old: list[int], i: int, j: int, step: int) -> tuple[int, int]:
    """Words to add from the unequal words at (i, j) on, and how many are equal.

    A changed, added or dropped word is crossed where enough equal ones follow to
    keep the share of ``LEAST_EQUAL``; four without any end the search.
    """
    added = equal = score = best = 0
    result = 0, 0
    while score > best - 4 * CHANGE_COST and 0 <= i < len(new) and 0 <= j < len(old):
        run, a, b = max((_equal_run(new, old, i + a * step, j + b * step, step), a, b) for a, b in ((0, 1), (1, 0), (1, 1)))
        i, j = i + (a + run) * step, j + (b + run) * step
        added, equal, score = added + a + run, equal + run, score + run - CHANGE_COST
        if score >= best:
            best, result = score, (added, equal)
    return result


def _equal_runs(new: list[int], old: list[int], places: list[int], olds: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, distance to the place in ``old``) of the equal words around each seed, ascending and disjoint."""
    found = []
    end = old_end = 0
    for i, j in zip(places, olds):
        shift = j - i
        at = max(i, end, old_end - shift)
        if at < i + SEED_WORDS:
            start = at - min(_equal_run(new, old, at - 1, at - 1 + shift, -1), at - end, at + shift - old_end)
            end = at + _equal_run(new, old, at, at + shift, 1)
            old_end = end + shift
            found.append((start, end, shift))
    return found


def _common(new: list[int], old: list[int]) -> int:
    """Length of the longest common subsequence; a bit of ``row`` stands for a word of ``old``."""
    places: dict[int, int] = {}
    for n, word in enumerate(old):
        places[word] = places.get(word, 0) | 1 << n
    row = full = (1 << len(old)) - 1
    for word in new:
        hit = row & places.get(word, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(old) - row.bit_count()


def aligned(
    new: list[int], old: list[int], places: list[int], olds: list[int], least_words: int = LEAST_WORDS
) -> list[tuple[int, int]]:
    """(start, end) of the passages in ``new`` around the chain of seeds at ``places`` and ``olds``.

    The chain is one passage if enough of its words are equal. Otherwise it is
    split where most words differ, and each part is judged by itself; so are two
    long passages with other text between them.
    """
    runs = _equal_runs(new, old, places, olds)
    same = [_common(new[a:b], old[a + s : b + t]) for (_, a, s), (b, _, t) in zip(runs, runs[1:])]
    changed = [b - a - n for (_, a, _), (b, _, _), n in zip(runs, runs[1:], same)]
    found, todo = [], [(0, len(runs))] if runs else []
    while todo:
        a, b = todo.pop()
        (start, _, shift), (_, end, last) = runs[a], runs[b - 1]
        before, n = _outwards(new, old, start - 1, start - 1 + shift, -1)
        after, m = _outwards(new, old, end, end + last, 1)
        equal = n + m + sum(e - s for s, e, _ in runs[a:b]) + sum(same[a : b - 1])
        whole = equal >= LEAST_EQUAL * (end + after - start + before)
        if b - a > 1:
            k = max(range(a, b - 1), key=lambda k: CHANGE_COST * changed[k] - same[k])
            sides = min(runs[k][1] - start, end - runs[k + 1][0])
            if not whole or changed[k] > max(same[k], OTHER_TEXT) and sides >= least_words:
                todo += [(a, k + 1), (k + 1, b)]
                continue
        if whole:
            found.append((start - before, end + after))
    return found


def _align(least_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, source, places, olds, new, old, at, old_at in zip(*(column.to_pylist() for column in batch.columns)):
            for start, end in aligned(new, old, [p - at for p in places], [p - old_at for p in olds], least_words):
                rows.append({"doc_id": doc, "start": start + at, "end": end + at, "source_id": source})
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64())])
        )


def _join(least_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of a document as one, with the source of its longest part."""
    for batch in batches:
        rows = []
        for doc, spans in zip(*(column.to_pylist() for column in batch.columns)):
            joined: list[list[int]] = []
            for start, end, source in sorted((s["start"], s["end"], s["source_id"]) for s in spans):
                if joined and start <= joined[-1][1]:
                    last = joined[-1]
                    last[1] = max(last[1], end)
                    if end - start > last[3]:
                        last[2:] = source, end - start
                else:
                    joined.append([start, end, source, end - start])
            rows += [
                {"doc_id": doc, "start": start, "end": end, "source_id": source}
                for start, end, source, _ in joined
                if end - start >= least_words
            ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64())])
        )


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, end, source_id): passages that an earlier document has as well.

    ``start`` and ``end`` count the words of the text between white space; A-Z
    and a-z are equal. ``source_id`` is the earlier document (smaller ``doc_id``)
    that shares the longest part. Null and short texts have no passages;
    ``doc_id`` must be unique and not null, other columns are not read.
    """
    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seeds = stored(needed.mapInArrow(_scan_seeds, "doc_id long, place int, seed long"), "seeds")
    place = F.struct("doc_id", "place")
    first = seeds.groupBy("seed").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first.doc_id < last").select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("old"))
    matches = seeds.join(first, "seed").where("source_id < doc_id")
    pairs = matches.groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("place", "old")).alias("matches"))
    chain_type = "doc_id long, source_id long, places array<int>, olds array<int>"
    found = stored(pairs.mapInArrow(_chain, chain_type), "chains")

    words = needed.mapInArrow(_scan_words, "doc_id long, words array<int>")
    part = lambda column, at: F.slice(
        F.col("words"), F.col(at) + 1, F.element_at(column, -1) - F.col(at) + SEED_WORDS + MARGIN
    )
    begin = lambda column: F.greatest(F.col(column)[0] - MARGIN, F.lit(0))
    found = found.withColumns({"at": begin("places"), "old_at": begin("olds")})
    found = found.join(words, "doc_id").withColumn("new_words", part("places", "at")).drop("words")
    found = found.join(words.withColumnRenamed("doc_id", "source_id"), "source_id").withColumn("old_words", part("olds", "old_at"))
    sides = found.select("doc_id", "source_id", "places", "olds", "new_words", "old_words", "at", "old_at")
    span_type = "doc_id long, start int, end int, source_id long"
    spans = sides.mapInArrow(partial(_align, least_words), span_type).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "source_id")).alias("spans"))
    return spans.mapInArrow(partial(_join, least_words), span_type)
