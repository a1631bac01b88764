"""Near-duplicates, lines and passages against brute-force versions on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from stratus.llm import line_dedup, near_duplicates, passage_dedup
from stratus.llm.components import components

SCHEMA = "doc_id long, text string, kept string, key string"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _random_text(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, edited copies, a shared passage, short, empty, null and non-ASCII texts."""
    rng = random.Random(3)
    texts = [_random_text(rng, rng.choice([30, 80, 200])) for _ in range(40)]
    for base in texts[:12]:
        for edits in (0, 1, 2, 5):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    passage = _random_text(rng, 70)
    texts += [f"{_random_text(rng, 40)} {passage} {_random_text(rng, 40)}" for _ in range(8)]
    texts += [None, "", " \n\t", "one two", "ONE two", "one", "ä ö ü ß é", "ä ö ü ß é", "same " * 120, "same " * 120]
    rng.shuffle(texts)
    return [(n, text, "x", None) for n, text in enumerate(texts)]


def _shingles(text: str | None) -> set[tuple]:
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, rows, percent):
    sets = {n: _shingles(text) for n, text, *_ in rows}
    part = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if all(part[part[n]] == part[n] for n in part):
            break
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        n: (len(sets[n]), part[n], part[n] == n) for n in sets
    }


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain_a_star_and_loops(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(50, 60)] + [(7, 7), (3, 2), (None, 4)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {n: 0 for n in range(31)} | {n: 50 for n in [*range(50, 60), 100]}
    assert {r.vertex: r.component for r in found} == expected and len(found) == len(expected)


def test_passages_cover_exact_repeats(spark, rows):
    found: dict[int, set] = {}
    for r in passage_dedup.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.source_id < r.doc_id and r.end - r.start >= 50
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    seen: dict[tuple, int] = {}
    repeated: dict[int, set] = {}
    for n, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), n) != n:
                repeated.setdefault(n, set()).update(range(i, i + 50))
    missed = {n: len(places - found.get(n, set())) for n, places in repeated.items()}
    assert len(repeated) > 30 and set(repeated) <= set(found)
    assert sum(missed.values()) <= 0.01 * sum(map(len, repeated.values()))
    clean = {n for n, text, *_ in rows if len(_words(text)) < 50}
    assert not clean & set(found)


def test_chains_skip_what_is_out_of_order():
    ordered = [(10, 110), (20, 120), (30, 130)]
    assert passage_dedup.chains([*ordered, (15, 500), (25, 5)])[0] == ordered


@pytest.mark.parametrize(("n_words", "apart"), [(60, 80), (500, 1500), (500, 40)])
def test_passages_with_other_text_between_are_found_apart(spark, n_words, apart):
    rng = random.Random(n_words + apart)
    one, two = _random_text(rng, n_words), _random_text(rng, n_words)
    texts = [f"{_random_text(rng, 30)} {one} {_random_text(rng, apart)} {two} {_random_text(rng, 30)}" for _ in range(2)]
    docs = spark.createDataFrame([(n, text, "x", None) for n, text in enumerate(texts)], SCHEMA)
    found = sorted((r.start, r.end) for r in passage_dedup.repeated_passages(docs).collect())
    expected = [(30, 30 + n_words), (30 + n_words + apart, 30 + 2 * n_words + apart)]
    assert len(found) == 2
    assert all(abs(a - b) <= 3 for span, right in zip(found, expected) for a, b in zip(span, right))


@pytest.mark.parametrize(("percent", "least"), [(5, 0.99), (10, 0.97), (15, 0.9)])
def test_passages_with_changed_words_are_found(spark, percent, least):
    rng = random.Random(percent)
    texts = []
    for _ in range(300):
        passage = _random_text(rng, 60).split()
        edited = [f"edited{rng.randrange(3000)}" if 100 * rng.random() < percent else word for word in passage]
        texts += [f"{_random_text(rng, 50)} {' '.join(words)} {_random_text(rng, 50)}" for words in (passage, edited)]
    docs = spark.createDataFrame([(n, text, "x", None) for n, text in enumerate(texts)], SCHEMA)
    found = passage_dedup.repeated_passages(docs, least_words=40).collect()
    assert all(r.source_id == r.doc_id - 1 and r.start >= 45 and r.end <= 115 for r in found)
    assert len({r.doc_id for r in found}) >= least * 300


def test_patience_aligns_around_changes():
    assert line_dedup.patience([1, 2, 3, 4, 5], [1, 9, 3, 4, 8]) == [(0, 0), (2, 2), (3, 3)]
    assert line_dedup.patience([7, 7, 1], [1, 7, 7]) == [(2, 0)]
    assert line_dedup.patience([], [1]) == []


def test_blocks_of_lines_go_from_the_later_document(spark):
    block = "a line of the shared block has words\nand so has the one below it"
    texts = [
        f"first document\n{block}\nits end",
        f"second document\n\n{block}\nanother end",
        block,
        "short line\nfirst document",
        None,
        "",
        "short line\nits end",
    ]
    docs = spark.createDataFrame([(n, text, "x", None) for n, text in enumerate(texts)], SCHEMA)
    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert {n: r.text for n, r in left.items()} == {
        0: texts[0],
        1: "second document\n\nanother end",
        3: texts[3],
        4: None,
        5: "",
        6: texts[6],
    }
    assert left[1].kept == "x"


def _common_lines(docs: list[list[str]], n: int) -> set[int]:
    """Lines of document ``n`` in a block of eight words that an earlier one has, by comparing all blocks."""
    found = set()
    for old in docs[:n]:
        blocks = {tuple(old[a:b]) for a in range(len(old)) for b in range(a + 1, len(old) + 1)}
        for a in range(len(docs[n])):
            for b in range(a + 1, len(docs[n]) + 1):
                if tuple(docs[n][a:b]) in blocks and sum(len(line.split()) for line in docs[n][a:b]) >= 8:
                    found.update(range(a, b))
    return found


def test_recurring_and_moved_lines_are_found(spark):
    rng = random.Random(5)
    long = [f"line {n} has as many words as a block needs" for n in range(12)]
    docs = [[*rng.choices(long, k=8), f"{n} ends"] for n in range(40)]
    found = line_dedup.repeated_lines(spark.createDataFrame([(n, "\n".join(d), "x", None) for n, d in enumerate(docs)], SCHEMA))
    expected = {n: sorted(_common_lines(docs, n)) for n in range(len(docs))}
    assert {r.doc_id: r.lines for r in found.collect()} == {n: lines for n, lines in expected.items() if lines}


def test_blocks_of_short_lines_are_found_wherever_each_line_was_first(spark):
    rng = random.Random(6)
    short = [f"{n} short line"[: rng.choice([2, 8, 13])] for n in range(10, 24)]
    docs = [[line, f"{n} ends"] for n, line in enumerate(short)]
    docs += [[f"{n} opens", *short[a : a + 7], f"{n} ends"] for n, a in enumerate([0, 3, 0, 5, 7, 1], 50)]
    found = line_dedup.repeated_lines(spark.createDataFrame([(n, "\n".join(d), "x", None) for n, d in enumerate(docs)], SCHEMA))
    expected = {n: sorted(_common_lines(docs, n)) for n in range(len(docs))}
    assert {r.doc_id: r.lines for r in found.collect()} == {n: lines for n, lines in expected.items() if lines}


def test_long_document_with_lines_of_many_others(spark):
    """Every line of the last document, one of 6,000, comes from another document."""
    lines = [" ".join(f"w{n}x{k}" for k in range(8)) for n in range(6000)]
    rows = [(n, line, "", None) for n, line in enumerate(lines)] + [(9999, "\n".join([*lines, "its own last line"]), "", None)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.lines) for r in found] == [(9999, list(range(6000)))]


def test_columns_of_any_name_survive_line_deduplication(spark):
    text = "one two three four five six seven eight nine\nown line"
    docs = spark.createDataFrame([(1, text, 5, "a"), (2, f"{text} here", 6, "b")], "doc_id long, text string, key int, gone_lines string")
    assert sorted(map(tuple, line_dedup.without_repeated_lines(docs).collect())) == [(1, text, 5, "a"), (2, "own line here", 6, "b")]
