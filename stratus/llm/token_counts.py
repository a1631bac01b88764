"""Token counts of whole texts, by the library a vocabulary file belongs to.

Texts are encoded in batches of bounded size, and only the number of tokens
leaves a batch. Every text is first split at safe boundaries: a lone separator
between two words, which no token crosses. So a very long text needs no more
memory than a short one, and a word that a task has met before is not encoded
again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textscan import WHITE_SPACE, slices, text_bytes, texts

#: Different parts a task remembers the counts of, at most; then it starts anew.
MOST_KNOWN = 500_000
#: Bytes of text in one call of the library, about.
CALL_BYTES = 1 << 20

Encode = Callable[[list[str]], list[int]]


class Library(NamedTuple):
    """How to count tokens, and where texts can be split: at a lone ``separators`` byte with no ``unsafe`` one beside it.

    ``added`` separators are put before every text by the library itself.
    """

    encode: Encode
    separators: np.ndarray
    unsafe: np.ndarray
    added: int


def _json_counts(content: bytes) -> Library:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda parts: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
    return Library(encode, WHITE_SPACE, WHITE_SPACE, 0)


def _model_counts(content: bytes) -> Library:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    # Some characters beyond ASCII are read as blanks.
    codes = np.arange(256)
    encode = lambda parts: [len(ids) for ids in processor.encode(parts, num_threads=1)]
    return Library(encode, codes == 32, WHITE_SPACE | (codes >= 128), 1)


LIBRARIES = {".json": _json_counts, ".model": _model_counts}


class Counter:
    """Counts tokens with one vocabulary."""

    def __init__(self, suffix: str, content: bytes) -> None:
        self.library = LIBRARIES[suffix](content)
        self.known: dict[tuple[str, int], int] = {}

    def _starts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where parts start, and which of them follow another part of their text."""
        cut = np.zeros(len(data), bool)
        unsafe = self.library.unsafe[data]
        cut[1:-1] = self.library.separators[data[1:-1]] & ~unsafe[:-2] & ~unsafe[2:]
        edges = bounds[bounds < len(data)]
        cut[np.maximum(edges, 1) - 1] = False
        cut[edges] = False
        inner = cut.copy()
        cut[edges] = True
        starts = np.flatnonzero(cut)
        return starts, inner[starts]

    def _learn(self, parts: list[str], skip: int) -> None:
        """Encode parts that were not met before, in calls of bounded size."""
        new = [part for part in parts if (part, skip) not in self.known]
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known, new = {}, parts
        call, size = [], 0
        for n, part in enumerate(new, 1):
            call.append(part)
            size += len(part)
            if size >= CALL_BYTES or n == len(new):
                counts = self.library.encode([p[skip:] for p in call])
                self.known.update(zip(((p, skip) for p in call), counts))
                call, size = [], 0

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text of a column without nulls."""
        data, bounds = text_bytes(column)
        totals = np.zeros(len(data) + 1, np.int64)
        starts, inner = self._starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        for follows in (False, True):
            chosen = inner == follows
            if chosen.any():
                codes, parts = _distinct(data, starts[chosen], ends[chosen])
                skip = self.library.added if follows else 0
                self._learn(parts, skip)
                totals[starts[chosen] + 1] = np.array([self.known[part, skip] for part in parts])[codes]
        totals = np.cumsum(totals)
        return totals[bounds[1:]] - totals[bounds[:-1]]


def _distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The different strings among spans of ``data``, and each span's place in their list."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    if offsets[-1] < len(data):
        inside = np.zeros(len(data) + 1, np.int8)
        inside[start] += 1
        inside[end] -= 1
        data = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.Array.from_buffers(pa.large_string(), len(start), buffers).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_pylist()


def _count(suffix: str, content: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = None
    for batch in batches:
        counter = counter or Counter(suffix, content)
        column = texts(batch, "text")
        for low, high in slices(column):
            part = column[low:high]
            size = np.diff(text_bytes(part)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[low:high], pa.array(size), pa.array(counter(part))], ["doc_id", "n_bytes", "n_tokens"]
            )


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document of ``docs``.

    ``vocabulary`` is the path of a ``.json`` file of the tokenizers library or
    a ``.model`` file of sentencepiece; the Spark driver reads it and sends it to
    the tasks. Counts are those of the library for the whole text, without
    tokens at its begin or end, truncation or padding; special tokens written
    out in a text are read as the library does by default. Null texts count as
    empty and have no tokens. ``doc_id`` may repeat or be null; columns other
    than ``doc_id`` and ``text`` are not read.

    Tokens of a ``.json`` vocabulary may not hold white space except as their
    first character, which is so if its words are split before they are merged.
    """
    path = Path(vocabulary)
    if path.suffix not in LIBRARIES:
        raise ValueError(f"no library is known for {path.name}")
    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    count = partial(_count, path.suffix, path.read_bytes())
    return needed.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
