"""Token counts of split texts against those of whole ones; vocabularies come from ``TOKENIZER_DIR``."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratus.llm import token_counts

#: Made-up pieces of text with what vocabularies treat specially: blanks of all kinds, marks, special tokens.
PIECES = [
    " ", " ", "  ", "\n", "\t", "a", "B", "word", "é", "é", "́", "Σ", "12", "中文", "...", "don't", "'s", "'ll",
    "<|endoftext|>", "<s>", "\x1c", "\x85", " ", " ", "▁", "🙂",
]


def _whole(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "MOST_KNOWN", 3000)
    rng = random.Random(4)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["", " ", "a ", " a", " a b", "long text " * 300_000, "x" * 20_000, None]
    rows = [(n, text, "x", None) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    found = token_counts.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], name)).collect()
    filled = [text or "" for text in texts]
    expected = {n: (len(text.encode()), count) for n, (text, count) in enumerate(zip(filled, _whole(name, filled)))}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected
    assert token_counts.token_counts(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], name)).collect() == []


def test_unknown_vocabulary(spark):
    with pytest.raises(ValueError, match="no library"):
        token_counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), str(Path("ranks.tiktoken")))
