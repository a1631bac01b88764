"""Line deduplication: align documents that share lines and delete common blocks from the later one.

The shortest runs of lines that have enough words lead every later document to the
first that has them, so the number of document pairs grows with the number of lines,
however common a run is, and blocks of short lines are found wherever each line was
first. For each pair a patience diff aligns the line hashes: lines
that are rare (found once in both) anchor the alignment in order, and each anchor
grows over equal neighbours. Blocks that stay unaligned, as they recur or stand in
another order, are looked up by their lines. Common blocks of enough words are
deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import unused
from .storage import stored
from .textscan import WHITE_SPACE, Hasher, constants, mixed, ragged, runs, slices, text_bytes, texts

LEAST_WORDS = 8
_NEW_LINE = np.arange(256) == 10


def _run_keys(lines: np.ndarray, words: np.ndarray, first: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of ``least_words`` words from every line on and up to every line.

    Returns their hashes, their first and last-plus-one lines, and where the runs of each text start.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(lines))
    ends = np.searchsorted(total, total[:-1] + least_words)
    starts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    on, upto = ends <= first[1:][text], starts >= first[:-1][text]
    start, end = np.concatenate([at[on], starts[upto]]), np.concatenate([ends[on], at[upto] + 1])
    keys = np.zeros(len(start), np.uint64)
    for k, weight in enumerate(constants(int((end - start).max(initial=0)), 29)):
        inside = np.flatnonzero(start + k < end)
        keys[inside] += lines[start[inside] + k] * weight
    order = np.argsort(start, kind="stable")
    return mixed(keys[order]), start[order], end[order], np.searchsorted(start[order], first)


def _scan_lines(least_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            data, bounds = text_bytes(column[low:high])
            start, end = runs(data, bounds, _NEW_LINE)
            opens, _ = runs(data, bounds, WHITE_SPACE)
            words = np.searchsorted(opens, end) - np.searchsorted(opens, start)
            filled = words > 0
            start, end, words = start[filled], end[filled], words[filled]
            first = np.searchsorted(start, bounds)
            lines = hasher.spans(data, start, end, fold=False)
            keys, opening, closing, first_key = _run_keys(lines, words, first, least_words)
            before = np.repeat(first[:-1], np.diff(first_key))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[low:high],
                    ragged(lines.view(np.int64), first, pa.int64()),
                    ragged(words.astype(np.int32), first, pa.int32()),
                    ragged(keys.view(np.int64), first_key, pa.int64()),
                    ragged((opening - before).astype(np.int32), first_key, pa.int32()),
                    ragged((closing - before).astype(np.int32), first_key, pa.int32()),
                ],
                ["doc_id", "lines", "words", "runs", "opens", "closes"],
            )


def patience(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Aligned (old, new) line positions, ascending in both."""
    matches: list[tuple[int, int]] = []
    todo = [(0, len(old), 0, len(new))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and old[a] == new[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        anchors = _anchors(old, a, b, new, c, d)
        if anchors:
            for (i, j), (k, m) in zip([(a, c), *anchors], [*anchors, (b, d)]):
                todo.append((i, k, j, m))
    return sorted(matches)


def _anchors(old: list[int], a: int, b: int, new: list[int], c: int, d: int) -> list[tuple[int, int]]:
    """The longest ascending chain of lines that occur once on either side."""

    def once(lines: list[int], low: int, high: int) -> dict[int, int]:
        places: dict[int, int] = {}
        for i in range(low, high):
            places[lines[i]] = -1 if lines[i] in places else i
        return {line: i for line, i in places.items() if i >= 0}

    here = once(old, a, b)
    pairs = [(here[line], j) for line, j in once(new, c, d).items() if line in here]
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (i, _) in enumerate(pairs):
        at = bisect_left(tails, i)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [i]
        ends[at : at + 1] = [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def _least_runs(words: list[int], least_words: int) -> set[tuple[int, int]]:
    """(start, end) of the shortest run of ``least_words`` words from every line on, and up to every line.

    Together they cover every longer run, and lie inside it.
    """
    found, start, total = set(), 0, 0
    for end, n in enumerate(words, 1):
        total += n
        while total >= least_words:
            found.add((start, end))
            total -= words[start]
            start += 1
        if start:
            low, size = start, total
            while size < least_words and low:
                low -= 1
                size += words[low]
            if size >= least_words:
                found.add((low, end))
    return found


def common_lines(old: list[int], new: list[int], words: list[int], least_words: int) -> set[int]:
    """Lines of ``new`` inside blocks of ``least_words`` words that ``old`` has; ``words`` are counted per new line."""
    found: set[int] = set()
    block: list[int] = []
    matches = patience(old, new)
    for n, (i, j) in enumerate(matches):
        block.append(j)
        if n + 1 == len(matches) or matches[n + 1] != (i + 1, j + 1):
            if sum(words[k] for k in block) >= least_words:
                found.update(block)
            block = []
    known = set(old)
    if any(line in known and j not in found for j, line in enumerate(new)):
        size = dict(zip(new, words))
        there = {tuple(old[a:b]) for a, b in _least_runs([size.get(line, least_words) for line in old], least_words)}
        for a, b in _least_runs(words, least_words):
            if tuple(new[a:b]) in there:
                found.update(range(a, b))
    return found


def _align(least_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = [], []
        for doc, skipped, old, new, words in zip(*(column.to_pylist() for column in batch.columns)):
            lines = common_lines(old, new, words, least_words)
            ids += [doc] * len(lines)
            found += [skipped + line for line in lines]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int32())], ["doc_id", "line"])


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, lines): per document with any, the numbers of its lines to delete, ascending.

    Lines with a word are counted from 0; a line is deleted if it lies in a
    block of consecutive lines, ``least_words`` words long at least, that an
    earlier document (smaller ``doc_id``) has as well. ``doc_id`` must be unique.
    """
    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "doc_id long, lines array<long>, words array<int>, runs array<long>, opens array<int>, closes array<int>"
    lines = stored(needed.mapInArrow(partial(_scan_lines, least_words), kind), "lines")
    runs = lines.select("doc_id", F.inline(F.arrays_zip("runs", "opens", "closes"))).withColumnRenamed("runs", "run")
    place = F.struct("doc_id", "opens", "closes")
    first = runs.groupBy("run").agg(F.min(place).alias("old"), F.max("doc_id").alias("last")).where("old.doc_id < last").drop("last")
    shared = runs.join(stored(first, "shared-runs"), "run").where("old.doc_id < doc_id")

    # A pair only needs the lines from its first to its last shared run.
    pairs = shared.groupBy("doc_id", F.col("old.doc_id").alias("source")).agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes"), F.min("old.opens").alias("old_opens"), F.max("old.closes").alias("old_closes")
    )
    pairs = stored(pairs, "line-pairs")
    part = lambda column, opens, closes: F.slice(column, F.col(opens) + 1, F.col(closes) - F.col(opens))
    new = lines.select("doc_id", F.col("lines").alias("new"), F.col("words").alias("new_words"))
    sides = pairs.join(new, "doc_id").select(
        "doc_id", "source", "opens", "old_opens", "old_closes",
        part("new", "opens", "closes").alias("new"), part("new_words", "opens", "closes").alias("words"),
    )
    sides = sides.join(lines.select(F.col("doc_id").alias("source"), F.col("lines").alias("old")), "source")
    sides = sides.select("doc_id", "opens", part("old", "old_opens", "old_closes").alias("old"), "new", "words")
    found = sides.mapInArrow(partial(_align, least_words), "doc_id long, line int")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def _delete(gone_lines: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        marked = batch.schema.get_field_index(gone_lines)
        new, keep = [], []
        for text, lines in zip(batch.column(place).to_pylist(), batch.column(marked).to_pylist()):
            left = True
            if lines:
                gone, n, kept = set(lines), -1, []
                for line in text.split("\n"):
                    filled = bool(line.strip(" \t\n\x0b\x0c\r"))
                    n += filled
                    if not (filled and n in gone):
                        kept.append(line)
                text, left = "\n".join(kept), n + 1 > len(gone)
            new.append(text)
            keep.append(left)
        text = pa.array(new, batch.schema.field(place).type)
        yield batch.set_column(place, batch.schema.field(place), text).remove_column(marked).filter(pa.array(keep, pa.bool_()))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without blocks of lines that an earlier document has.

    All columns stay. A document that loses its last line with a word is
    dropped; other documents keep their blank lines. Null and empty texts pass
    unchanged.
    """
    key, gone = unused(docs, "key"), unused(docs, "gone_lines")
    found = repeated_lines(docs, least_words).toDF(key, gone)
    marked = docs.join(found, F.col("doc_id") == F.col(key), "left").drop(key)
    return marked.mapInArrow(partial(_delete, gone), docs.schema)
