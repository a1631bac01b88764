"""Appending several staged files, each all or nothing. All files and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from stratus import schemas
from stratus.operators import appends
from stratus.sources import staged_csv

T0 = dt.datetime(2026, 1, 2, 9, 0, tzinfo=dt.timezone.utc)


def _line(key: str, hour: int, place: str = "L1") -> str:
    return f"{key},{place},2024-01-01T{hour:02d}:00,1.5,0.5,81.0,1012.0,3.2,3.0,Clear"


def _lines(spark, files: dict[tuple[str, str], list[str]]):
    rows = [(*file, n, text) for file, lines in files.items() for n, text in enumerate([staged_csv.HEADER, *lines], 1)]
    return spark.createDataFrame(rows, schemas.STAGED_CSV_LINE)


@pytest.fixture(scope="module")
def locations(spark):
    rows = [("L1", "Portland", "OR", "USA", Decimal("1"), Decimal("2"), T0), ("L2", "Bothell", None, "USA", Decimal("3"), Decimal("4"), T0)]
    return spark.createDataFrame(rows, schemas.LOCATION)


@pytest.mark.parametrize("seed", [1, 2])
def test_files_are_decided_as_if_one_after_another(spark, seed):
    rng = random.Random(seed)
    claims = {("f", f"{n:03d}"): {f"k{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 3]))} for n in range(60)}
    claims |= {("chain", f"{n:03d}"): {f"c{n}", f"c{n + 1}"} for n in range(12)}
    claims |= {("hot", f"{n:03d}"): {"hot"} for n in range(40)}
    taken, refused = set(), set()
    for file, keys in sorted(claims.items()):
        if keys & taken:
            refused.add(file)
        else:
            taken |= keys
    rows = [(*file, key) for file, keys in claims.items() for key in keys]
    found = appends.first_come(spark.createDataFrame(rows, "folder string, file_name string, key string")).collect()
    assert {tuple(r) for r in found} == refused and len(found) == len(refused)
