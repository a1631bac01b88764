"""Benchmark decontamination: match documents against a suffix automaton of all test items.

Words are lower-cased runs of digits, letters and non-ASCII characters. The
automaton is built once from the benchmark and sent to every task; documents
are streamed through it and never shuffled. At each word it knows the longest
run of words ending there that also occurs in some item. A run as long as the
window (or an item shorter than the window, whole) is contamination.

Automata are built from a part of the items at a time and then packed into
arrays. Those of up to ``BLOCK_CHARS`` of text are applied together; a larger
benchmark takes several passes over the documents, so the memory of a task stays
bounded. Texts are cut once, when the hits of all passes are known.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .columns import unused
from .textscan import NOT_ALPHANUMERIC, Hasher, ragged, slices, text_bytes, texts

WINDOW = 10
#: Text of the items that one pass over the documents covers; its packed automata take about 8 bytes a character.
BLOCK_CHARS = 20_000_000
#: Text that one automaton is built from; while it is built, it takes about 180 bytes a character.
PART_CHARS = 2_000_000


class Automaton:
    """Generalised suffix automaton over the words of the items."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> None:
        items = [(None if key is None else str(key), text or "") for key, text in items]
        words = Hasher().words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        self.window, self.step, self.link, self.length = window, [{}], [-1], [0]
        self.keys = [key for key, _ in items]
        spans = [codes[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        for span in spans:
            last = 0
            for code in span:
                last = self._extend(last, code)
        self.shortest = min([window, *(len(span) for span in spans if span)])
        self.whole: dict[int, list[tuple[int, int]]] = {}
        windows = []
        for item, span in enumerate(spans):
            state = 0
            for n, code in enumerate(span, 1):
                state = self.step[state][code]
                if n >= window:
                    windows.append((self._top(state), item))
            if 0 < len(span) < window:
                self.whole.setdefault(state, []).append((len(span), item))
        self._pack(windows)

    def _pack(self, windows: list[tuple[int, int]]) -> None:
        """Replace the tables of the construction by arrays."""
        sizes = np.fromiter(map(len, self.step), np.int64, len(self.step))
        n = int(sizes.sum())
        codes = np.fromiter((code for step in self.step for code in step), np.int64, n)
        targets = np.fromiter((target for step in self.step for target in step.values()), np.int32, n)
        moves = np.repeat(np.arange(len(sizes)), sizes) * max(1, len(self.vocabulary)) + codes
        order = np.argsort(moves)
        self.moves, self.targets = array("q", moves[order].tobytes()), array("i", targets[order].tobytes())
        del self.step
        self.link, self.length = array("i", self.link), array("i", self.length)
        self.top = array("i", map(self._top, range(len(self.link))))
        found = np.unique(np.array(windows, np.int64).reshape(-1, 2), axis=0)
        self.window_states, self.window_items = array("q", found[:, 0].tobytes()), array("i", found[:, 1].astype(np.int32).tobytes())

        # The longest suffix of each state that is a whole short item.
        self.short = array("i", [-1]) * len(self.link)
        if self.whole:
            for state in np.argsort(np.array(self.length), kind="stable")[1:].tolist():
                self.short[state] = state if state in self.whole else self.short[self.link[state]]

    def _next(self, state: int, code: int) -> int:
        """Where a word leads from a state, -1 if nowhere."""
        move = state * len(self.vocabulary) + code
        at = bisect_left(self.moves, move)
        return self.targets[at] if at < len(self.moves) and self.moves[at] == move else -1

    def _items(self, state: int) -> set:
        """Keys of the items with the window that ends at ``state``."""
        low = bisect_left(self.window_states, self.top[state])
        return {self.keys[item] for item in self.window_items[low : bisect_right(self.window_states, self.top[state])]}

    def _add(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, source: int, code: int, target: int) -> int:
        """A state for exactly the strings of ``target`` that are reached from ``source`` and its suffixes."""
        clone = self._add(self.length[source] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while source >= 0 and self.step[source].get(code) == target:
            self.step[source][code] = clone
            source = self.link[source]
        return clone

    def _extend(self, last: int, code: int) -> int:
        target = self.step[last].get(code)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, code, target)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.step[last]:
            self.step[last][code] = new
            last = self.link[last]
        if last >= 0:
            target = self.step[last][code]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, code, target)
        return new

    def _top(self, state: int) -> int:
        """The state of the window that ends where ``state`` does."""
        while self.length[max(self.link[state], 0)] >= self.window:
            state = self.link[state]
        return state

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the automaton, -1 for words of no item."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def match(self, codes: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Overlapping (start, end) ranges of words inside occurring windows, and the items these belong to."""
        state = length = 0
        spans, keys = [], set()
        for end, code in enumerate(codes, 1):
            target = self._next(state, code)
            while state and target < 0:
                state = self.link[state]
                length = self.length[state]
                target = self._next(state, code)
            if target >= 0:
                state = target
                length += 1
            if length >= self.window:
                spans.append((end - self.window, end))
                keys |= self._items(state)
            short = self.short[state]
            while short >= 0:
                for size, item in self.whole[short]:
                    if size <= length:
                        spans.append((end - size, end))
                        keys.add(self.keys[item])
                short = self.short[self.link[short]]
        return spans, keys


def _matches(automata: list[Automaton], hasher: Hasher, column: pa.Array):
    """Words of a column, which of them are hit, and the items found per row."""
    words = hasher.words(column, NOT_ALPHANUMERIC)
    hit = np.zeros(len(words.hashes), bool)
    items: dict[int, set] = {}
    cut = np.zeros(len(hit) + 1, bool)
    cut[words.first] = True
    for automaton in automata:
        codes = automaton.codes(words.hashes)
        known = np.concatenate([[False], codes >= 0, [False]])
        opens = np.flatnonzero(known[1:-1] & (~known[:-2] | cut[:-1]))
        closes = np.flatnonzero(known[1:-1] & (~known[2:] | cut[1:])) + 1
        long = closes - opens >= automaton.shortest
        rows = np.searchsorted(words.first, opens[long], side="right") - 1
        for row, low, high in zip(rows.tolist(), opens[long].tolist(), closes[long].tolist()):
            spans, keys = automaton.match(codes[low:high].tolist())
            for a, b in spans:
                hit[low + a : low + b] = True
            if spans:
                items.setdefault(row, set()).update(keys)
    return words, hit, items


def _scan(automata: list[Automaton], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            words, hit, items = _matches(automata, hasher, column[low:high])
            places = np.flatnonzero(hit)
            first = words.first
            within = places - first[np.searchsorted(first, places, side="right") - 1]
            keys = [sorted(k for k in items.get(row, ()) if k is not None) for row in range(high - low)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[low:high],
                    pa.array(np.diff(first).astype(np.int64)),
                    ragged(within, np.searchsorted(places, first), pa.int64()),
                    pa.array(keys, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "hit_words", "items"],
            )


def _automata(benchmark: DataFrame, window: int) -> Iterator[list[Automaton]]:
    """The automata of each pass; items come to the Spark driver one part at a time."""
    size = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = size // PART_CHARS + 1
    together = max(1, BLOCK_CHARS // PART_CHARS)
    for first in range(0, parts, together):
        found = []
        for part in range(first, min(first + together, parts)):
            rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
            found.append(Automaton(((row.item_id, row.text) for row in rows.toLocalIterator()), window))
        yield found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, hit_words, items) for every document.

    ``hit_words`` are the positions of words inside an occurring window,
    ``items`` the ids (as text) of the items the windows come from. Null texts
    have no words; an empty benchmark hits nothing; items with a null id hit
    words but are not listed. ``docs`` needs ``doc_id`` (unique) and ``text``,
    ``benchmark`` needs ``item_id`` and ``text``; other columns are not read.
    """
    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "doc_id long, n_words long, hit_words array<long>, items array<string>"
    found = [needed.mapInArrow(partial(_scan, automata), kind) for automata in _automata(benchmark, window)]
    if len(found) == 1:
        return found[0]
    together = found[0]
    for one in found[1:]:
        together = together.unionByName(one)
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit_words", "items")]
    return together.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged)


def _add_marked(marks: str, rows: pa.RecordBatch, first: np.ndarray, hit: np.ndarray) -> None:
    """Add the hit words that earlier passes have marked, if any."""
    at = rows.schema.get_field_index(marks)
    if at >= 0:
        marked = rows.column(at)
        row = np.repeat(np.arange(len(marked)), marked.value_lengths().to_numpy())
        hit[first[row] + marked.flatten().to_numpy()] = True


def _mark(automata: list[Automaton], marks: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the positions of all words hit so far; texts stay as they are."""
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            rows = batch.slice(low, high - low)
            words, hit, _ = _matches(automata, hasher, column[low:high])
            _add_marked(marks, rows, words.first, hit)
            places = np.flatnonzero(hit)
            within = places - words.first[np.searchsorted(words.first, places, side="right") - 1]
            marked = ragged(within, np.searchsorted(places, words.first), pa.int64())
            kept = [name for name in rows.schema.names if name != marks]
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in kept), marked], [*kept, marks])


def _cut(automata: list[Automaton], marks: str, most: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        place = batch.schema.get_field_index("text")
        column = texts(batch, "text")
        for low, high in slices(column):
            part = column[low:high]
            words, hit, _ = _matches(automata, hasher, part)
            rows = batch.slice(low, high - low)
            _add_marked(marks, rows, words.first, hit)
            if marks in rows.schema.names:
                rows = rows.drop_columns([marks])
            if hit.any():
                data, bounds = text_bytes(part)
                new, keep = rows.column(place).to_pylist(), np.ones(len(rows), bool)
                for row in np.unique(np.searchsorted(words.first, np.flatnonzero(hit), side="right") - 1).tolist():
                    span = slice(words.first[row], words.first[row + 1])
                    keep[row] = hit[span].mean() <= most
                    new[row] = _without(data, bounds[row : row + 2], words.start[span], words.end[span], hit[span])
                rows = rows.set_column(place, "text", pa.array(new, rows.schema.field(place).type)).filter(pa.array(keep))
            yield rows


def _without(data: np.ndarray, bounds: np.ndarray, start: np.ndarray, end: np.ndarray, hit: np.ndarray) -> str:
    """A text without its hit words and what stands between them."""
    edges = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    froms, tos = [bounds[0], *end[closes]], [*start[opens], bounds[1]]
    return b"".join(data[a:b].tobytes() for a, b in zip(froms, tos)).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages; documents that consist of them by more than ``most`` go whole.

    All columns stay; documents without a hit are unchanged, null texts included.
    """
    schema, marks = docs.schema, unused(docs, "hit_words")
    marked = StructType([*schema.fields, StructField(marks, ArrayType(LongType()))])
    first, *others = _automata(benchmark, window)
    for automata in others:
        docs = docs.mapInArrow(partial(_mark, automata, marks), marked)
    return docs.mapInArrow(partial(_cut, first, marks, most), schema)
