"""Vectorised scanning of text columns inside Arrow tasks.

Whole record batches are scanned at once with numpy: words are found from byte
classes and get 64-bit hashes, without a Python object per word. Batches are
cut into slices of a few megabytes of text (never inside a text), so memory
does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95

#: Bytes that separate words: blank and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that separate normalised words: all ASCII but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of some texts in order. ``first[i]:first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(seed)
    return mixed(steps) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _byte_values() -> np.ndarray:
    """A random value per byte, equal for A-Z and a-z."""
    values = constants(256, 7)
    values[65:91] = values[97:123]
    return values


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each, at least one row."""
    offsets = _offsets(column)
    row = 0
    while row < len(column):
        upto = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        upto = min(max(upto, row + 1), len(column))
        yield row, upto
        row = upto


def _offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    return offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text starts (one more entry for the end)."""
    offsets = _offsets(column)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one position of every run without separators; runs end where a text ends."""
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class Hasher:
    """Hashes runs of bytes; keeps its tables from slice to slice."""

    def __init__(self) -> None:
        self.values = _byte_values()
        self.exact = constants(256, 7)
        self.up = self.down = np.zeros(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            self.up = _powers(_BASE, max(n, SLICE_BYTES + 1))
            self.down = _powers(pow(_BASE, -1, 1 << 64), len(self.up))

    def spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
        """One hash per span, equal for equal bytes; with ``fold``, A-Z count as a-z."""
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.values if fold else self.exact)[data] * self.up[: len(data)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * self.down[start])

    def words(self, column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
        """All words of a column without nulls."""
        data, bounds = text_bytes(column)
        start, end = runs(data, bounds, separators)
        return Words(self.spans(data, start, end), np.searchsorted(start, bounds), start, end)


def texts(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls as empty texts."""
    return batch.column(batch.schema.get_field_index(name)).fill_null("")


def ragged(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the position where each row's part starts."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))
