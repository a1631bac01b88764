"""Hard negatives: rows of another label that an anchor scores nearly as high as its positives.

An anchor's positives are the best-scored other rows of its label. Each positive
asks for the best rows of other labels inside a window of scores below its own.
The windows overlap, so the positives' scores, as upper limits, split all scores
into disjoint slots. Tasks and the shuffle after them keep the best few rows of
each slot only. A window is then answered by merging the slots from its own
upper limit downwards.

Scores are inner products of whole numbers, so they are exact and ties are real.
Anchors are sent to the tasks in blocks of bounded size and meet all rows there;
rows themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Anchors that are compared with all rows in one pass, about; they are sent to every task.
BLOCK_ANCHORS = 20_000
#: Scores that a task holds at once.
BLOCK_SCORES = 2_000_000
_LOWEST, _LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """A block of anchors. ``limits`` are the scores of their positives, descending, unused places lowest."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray | None = None


class Best:
    """The best few rows of every anchor and slot: highest score first, ties by the smaller id."""

    def __init__(self, anchors: int, slots: int, most: int) -> None:
        self.slots = slots
        self.scores = np.full((anchors * slots, most), _LOWEST)
        self.ids = np.full((anchors * slots, most), _LAST)

    def add(self, cell: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Offer rows; ``cell`` is anchor * slots + slot. A row offered again counts once."""
        last = self.scores[cell, -1]
        better = (score > last) | ((score == last) & (row < self.ids[cell, -1]))
        if not better.any():
            return
        touched = np.unique(cell[better])
        most = self.ids.shape[1]
        cell = np.concatenate([np.repeat(touched, most), cell[better]])
        score = np.concatenate([self.scores[touched].ravel(), score[better]])
        row = np.concatenate([self.ids[touched].ravel(), row[better]])
        self.scores[touched], self.ids[touched] = _LOWEST, _LAST

        order = np.lexsort((row, -np.maximum(score, _LOWEST + 1), cell))
        cell, score, row = cell[order], score[order], row[order]
        new = np.ones(len(cell), bool)
        new[1:] = (cell[1:] != cell[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        cell, score, row = cell[new], score[new], row[new]
        place = np.arange(len(cell)) - np.searchsorted(cell, cell)
        kept = place < most
        self.scores[cell[kept], place[kept]] = score[kept]
        self.ids[cell[kept], place[kept]] = row[kept]

    def batch(self, anchors: np.ndarray) -> pa.RecordBatch:
        cell, place = np.nonzero(self.scores > _LOWEST)
        columns = [anchors[cell // self.slots], (cell % self.slots).astype(np.int32), self.ids[cell, place], self.scores[cell, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "row_id", "score"])


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled with zeros, longer ones cut, which no score can tell."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products."""
    most = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if most < 2**53:
        return rows @ anchors.T
    if most < 2**62:
        return rows.astype(np.int64) @ anchors.astype(np.int64).T
    raise OverflowError("components are too large for exact scores")


def _positives(anchors: Anchors, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best other rows of each anchor's label."""
    best = Best(len(anchors.ids), 1, most)
    for ids, labels, vectors in _blocks(anchors, batches):
        for label in np.intersect1d(labels, anchors.labels):
            here, there = np.flatnonzero(labels == label), np.flatnonzero(anchors.labels == label)
            scores = _scores(vectors[here], anchors.vectors[there])
            fits = (scores >= best.scores[there, -1]) & (ids[here, None] != anchors.ids[there])
            row, anchor = np.nonzero(fits)
            best.add(there[anchor], scores[row, anchor].astype(np.int64), ids[here[row]])
    yield best.batch(anchors.ids)


def _negatives(anchors: Anchors, percent: int, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels in every slot between the limits."""
    best = Best(len(anchors.ids), anchors.limits.shape[1], most)
    # No score is both below a negative limit and at least a share of it.
    hundreds, rest = np.divmod(anchors.limits, 100)
    least = np.where(anchors.limits >= 0, hundreds * percent - (-rest * percent // 100), _LAST).min(1)
    for ids, labels, vectors in _blocks(anchors, batches):
        scores = _scores(vectors, anchors.vectors)
        fits = (scores >= least) & (scores <= anchors.limits[:, 0]) & (labels[:, None] != anchors.labels)
        row, anchor = np.nonzero(fits)
        score = scores[row, anchor].astype(np.int64)
        slot = (anchors.limits[anchor] >= score[:, None]).sum(1) - 1
        best.add(anchor * best.slots + slot, score, ids[row])
    yield best.batch(anchors.ids)


def _blocks(anchors: Anchors, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    rows = max(1, BLOCK_SCORES // max(1, len(anchors.ids)))
    for batch in batches:
        for low in range(0, len(batch), rows):
            ids, labels, vectors = batch.slice(low, rows).columns
            yield ids.to_numpy(), labels.to_numpy(), _matrix(vectors, anchors.vectors.shape[1])


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a whole finite vector; components become whole numbers, ``scale`` times as large."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    return rows.where(known).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def _best_of(partial_results: DataFrame, most: int) -> DataFrame:
    """The best rows of each anchor and slot over all tasks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return partial_results.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= most).drop("_place")


def _listed(best: DataFrame) -> DataFrame:
    """(anchor_id, rows): at most a few rows per anchor, the best first."""
    row = F.struct((-F.col("score")).alias("below"), "row_id", "score")
    return best.groupBy("anchor_id").agg(F.sort_array(F.collect_set(row)).alias("rows"))


def _mined(rows: DataFrame, block: DataFrame, percent: int, positives: int, negatives: int) -> DataFrame:
    """Hard negatives for one block of anchors."""
    kind = "anchor_id long, slot int, row_id long, score long"
    table = block.toArrow().combine_chunks()
    vectors = table["vector"].combine_chunks()
    width = int(vectors.value_lengths().to_numpy().max(initial=0))
    anchors = Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(vectors, width))

    chosen = _listed(_best_of(rows.mapInArrow(partial(_positives, anchors, positives), kind), positives))
    chosen = stored(chosen, "positives")
    known = chosen.select("anchor_id", F.col("rows.score").alias("scores")).toArrow()
    limits = np.full((len(anchors.ids), positives), _LOWEST)
    place = {anchor: n for n, anchor in enumerate(anchors.ids.tolist())}
    for anchor, scores in zip(known["anchor_id"].to_pylist(), known["scores"].to_pylist()):
        limits[place[anchor], : len(scores)] = scores

    scan = partial(_negatives, anchors._replace(limits=limits), percent, negatives)
    found = _listed(_best_of(rows.mapInArrow(scan, kind), negatives)).withColumnRenamed("rows", "others")
    pairs = chosen.select("anchor_id", F.explode("rows").alias("positive")).join(found, "anchor_id")
    whole = lambda score: score.cast("decimal(30,0)")
    below = F.filter("others", lambda o: o["score"] <= F.col("positive.score"))
    window = F.filter(F.slice(below, 1, negatives), lambda o: percent * whole(F.col("positive.score")) <= 100 * whole(o["score"]))
    pairs = pairs.select("anchor_id", "positive", F.posexplode(window).alias("place", "negative"))
    return pairs.select(
        "anchor_id",
        F.col("positive.row_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.row_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def hard_negatives(
    rows: DataFrame, anchor: Column, percent: int = 80, positives: int = 5, negatives: int = 5, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``rows`` needs ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``anchor`` is a condition on ``vec_id`` that chooses the anchors. An anchor's
    positives are its ``positives`` best-scored other rows of the same label.
    Each one gets the ``negatives`` best-scored rows of other labels whose score
    is at least ``percent`` per cent of the positive's and not above it, ranked
    from 1. Ties go to the smaller ``vec_id``; fewer rows are returned where there
    are fewer.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part. Vectors of different lengths are compared as if the
    shorter one ended in zeros. A row that is repeated counts once; an anchor
    whose id has several different rows is its smallest one. No rows or no
    anchors give an empty result.
    """
    rows = stored(usable(rows, scale), "vectors")
    chosen = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = stored(chosen.select("vec_id", "row.label", "row.vector"), "anchors")
    blocks = chosen.count() // BLOCK_ANCHORS + 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    mined = [_mined(rows, chosen.where(part == n), percent, positives, negatives) for n in range(blocks)]
    return reduce(DataFrame.unionByName, mined if blocks == 1 else [stored(one, "negatives") for one in mined])
