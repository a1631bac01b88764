"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows: list[tuple], percent: int = 80) -> set[tuple]:
    """By sorting all other rows for each anchor; rows with equal ids are equal."""
    whole = {}
    for key, vector, label, _ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for anchor, (vector, label) in whole.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key) for key, (other, _) in whole.items() if key != anchor)
        positives = [(-score, key) for score, key in scored if whole[key][1] == label][:5]
        for high, positive in positives:
            near = [(-s, k) for s, k in scored if whole[k][1] != label and percent * high <= -100 * s <= 100 * high]
            found |= {(anchor, positive, rank, k, high, s) for rank, (s, k) in enumerate(near[:5], 1)}
    return found


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters of close vectors with mixed labels, many copies of one vector, and unusable rows."""
    rng = random.Random(2)
    centres = [[rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for _ in range(5)]
    near = lambda centre: [x + rng.choice([0.0, 0.0, 0.125]) for x in centre]
    made = [(n, near(rng.choice(centres)), rng.randrange(4), "x") for n in range(400)]
    made += [(1000 + n, centres[0], n % 3, "x") for n in range(300)]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.5, 0.5]]
    made += [(2000 + 10 * n, vector, 1, "x") for n, vector in enumerate(odd)]
    made += [(2100, centres[1], None, "x"), (None, centres[1], 1, "x"), *made[:40]]
    return made


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ANCHORS, 20])
def test_negatives_equal_those_of_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    found = [tuple(row) for row in hard_negatives.hard_negatives(_frame(spark, rows), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 1000
    assert set(found) == _expected(rows)


def test_few_or_no_rows(spark):
    anchor = F.col("vec_id") % 10 == 0
    # Anchor 0 has one positive and one negative; anchor 10 has no other row of its label.
    rows = [(0, [1.0], 0, ""), (1, [1.0], 0, ""), (10, [0.9], 1, "")]
    assert {tuple(r) for r in hard_negatives.hard_negatives(_frame(spark, rows), anchor).collect()} == {(0, 1, 1, 10, 65536, 58880)}
    assert hard_negatives.hard_negatives(_frame(spark, rows[2:]), anchor).collect() == []
    assert hard_negatives.hard_negatives(_frame(spark, []), anchor).collect() == []
