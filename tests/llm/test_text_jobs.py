"""Decontamination, quality, mixing, chat format, urls, secrets and page texts on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import chat_format, decontamination, html_extraction, mixing, quality, secret_scan, url_filter
from stratus.llm import jobs


def _windows(text: str | None, size: int = 10) -> list[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


@pytest.mark.parametrize("seed", range(3))
def test_contamination_equals_window_search(spark, seed, monkeypatch):
    rng = random.Random(seed)
    text = lambda sizes: " ".join(rng.choices(["a", "B", "c", "ü"], k=rng.choice(sizes)))
    items = [(n, text([1, 5, 12, 20][seed > 0 :])) for n in range(8)] + [(99, None), (98, ""), (None, "a b c ü " * 4)]
    docs = [(n, text([0, 3, 30, 200])) for n in range(60)] + [(60, None)]
    if seed == 2:
        monkeypatch.setattr(decontamination, "PART_CHARS", 20)
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", 40)
    found = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    windows: dict[tuple, set] = {}
    for key, item in items:
        for window in _windows(item):
            windows.setdefault(window, set()).add(str(key))
    expected = {}
    for n, doc in docs:
        words, hit, keys = [w for w, in _windows(doc, 1)], set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    keys |= own
        expected[n] = (len(words), hit, keys - {"None"})
    assert {r.doc_id: (r.n_words, set(r.hit_words), set(r.items)) for r in found.collect()} == expected


def test_decontamination_cuts_passages_and_leaves_clean_texts(spark):
    item = "one two three four five six seven eight nine ten"
    long = "clean words stand here before the passage and more of them make it a small part"
    docs = [(1, f"{long}. {item}; {long}", 5), (2, f"{item} end", 5), (3, long, 5), (4, None, 5)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, items int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert left == {1: f"{long}. ; {long}", 3: long, 4: None}


def test_decontamination_is_the_same_with_several_automata(spark, monkeypatch):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(500)}" for _ in range(14)] for _ in range(12)]
    docs = []
    for n in range(60):
        words = []
        for item in rng.sample(items, 3):
            words += [*item[: rng.choice([8, 12, 14])], *(f"own{rng.randrange(99)}" for _ in range(rng.choice([0, 5, 15])))]
        docs.append((n, " ".join(words)))
    docs = spark.createDataFrame([*docs, (99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    once = sorted(map(tuple, decontamination.decontaminate(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "PART_CHARS", 100)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    assert 1 < len(once) < 61
    assert sorted(map(tuple, decontamination.decontaminate(docs, benchmark).collect())) == once


COMMON_WORDS = {
    "de": "der die und in den von zu das mit ist nicht ein",
    "en": "the of and to in a is that for it was with",
    "fr": "de la le et les des en un du une que est",
    "hi": "के में है की और से को का एक यह पर भी",
    "nl": "de van een het en in is dat op te zijn met",
}


def test_common_words_weigh_each_document_alike(spark):
    words = "the of and to in is that for it was with by".split()
    rows = [("en", " ".join(words[: n + 1] * 3 + ["|", "a1", "x."])) for n in range(12)] + [("en", " ".join(words))] * 19
    rows += [("en", "spam " * 9000), ("en", ""), ("hi", COMMON_WORDS["hi"]), ("xx", "too few words"), ("yy", None)]
    found = {r.lang: r.common for r in quality.common_words(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert found == {"en": words, "hi": sorted(COMMON_WORDS["hi"].split())}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    usual = [*COMMON_WORDS["en"].split(), *(f"word{chr(97 + k)}" for k in range(20))]
    good = [(n, "\n".join(" ".join(rng.choices(usual, k=12)) for _ in range(15)), "en") for n in range(30)]
    odd = [
        (100, " | ".join(f"{k}{k}#%" for k in range(200)), "en"),
        (101, "spam and eggs for all of us here " * 20, "en"),
        (102, None, "en"),
        (103, "too short", None),
        (104, good[0][1], "xx"),
        (105, "line one\nline one\n \n \nline one", "en"),
    ]
    rows = quality.judged(spark.createDataFrame(good + odd, "doc_id long, text string, lang string")).select("doc_id", "quality.*")
    found = {r.doc_id: r for r in rows.collect()}
    assert all(found[n].kept for n, *_ in good) and found[104].kept and found[104].word_distance is None
    assert not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[101].n_repeat_words == found[101].n_words == 160
    assert (found[102].n_words, found[102].base_failed, found[103].base_failed) == (0, True, True)
    assert found[105].n_dup_lines == 2


def test_quality_counts_equal_a_count_by_word(spark):
    rng = random.Random(9)
    parts = ["a", "B", "#x", "ü|", " ", "\n", "\n", "\t ", "one two three four five six seven eight nine ", "$%&<>*", "\x1c", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)] + ["w " * 50_000, None]
    expected = {}
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[n] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    docs = spark.createDataFrame([(n, text, "en") for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = quality.judged(docs).select("doc_id", "quality.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[name] for name in names) for r in found} == expected


@pytest.mark.parametrize("n_menus", [1, 20])
def test_texts_without_common_words_are_rejected_in_every_language(spark, n_menus):
    rng = random.Random(2)
    other = [f"wort{chr(97 + a)}{chr(97 + b)}" for a in range(26) for b in range(20)]
    rows = []
    for lang, common in COMMON_WORDS.items():
        common = common.split()
        for n in range(20):
            words = [rng.choice(common if rng.random() < 0.15 else other) for _ in range(200)]
            rows.append((f"{lang} text {n}", " ".join(words), lang))
        rows += [(f"{lang} menu {n}", " ".join(rng.sample(other, 200)), lang) for n in range(n_menus)]
    found = quality.judged(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()
    assert {r.doc_id for r in found if r.quality.kept} == {key for key, *_ in rows if "text" in key}


def test_mix_meets_targets_with_uneven_and_null_sources(spark):
    rows = [(n, "w " * (1 + n % 40), source) for n, source in enumerate(["a"] * 2000 + ["b"] * 300 + [None] * 300 + ["c"] * 20)]
    docs = spark.createDataFrame(rows + [(9999, None, "a")], "doc_id long, text string, source string")
    plan = mixing.queued(docs, mixing.repeating_weights(docs))
    assert plan.count() == len(rows) + 1 and plan.where("taken > 3 * size or rounds > 3").isEmpty()
    per = plan.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 60 and r.target <= 3 * r.source_size for r in per)
    assert abs(sum(r.target for r in per) - sum(r.source_size for r in per)) < 1
    again = mixing.queued(docs, mixing.repeating_weights(docs))
    assert plan.exceptAll(again).isEmpty()
    order = [r.finish for r in mixing.mixed(docs, mixing.repeating_weights(docs)).collect()]
    assert order == sorted(order)
    assert mixing.queued(docs.limit(0), mixing.repeating_weights(docs.limit(0))).isEmpty()


def test_repeated_documents_are_spread_over_the_mix(spark):
    """The small source is taken three times, so every third of the order holds it whole."""
    rows = [(n, "w " * 10, "big", 1.0, "x") for n in range(900)] + [(1000 + n, "w " * 10, "small", 2.0, "x") for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, finish double, mixed_id string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    mix = mixing.mixed(docs, weights)
    assert mix.columns == [*docs.columns, "_finish"]
    order = [(r["_finish"], r.doc_id, r.finish) for r in mix.collect()]
    assert order == sorted(order) and {finish for *_, finish in order} == {1.0, 2.0}
    assert abs(len(order) - len(rows)) <= 2
    for third in range(3):
        part = [doc for _, doc, _ in order[third * len(order) // 3 : (third + 1) * len(order) // 3] if doc >= 1000]
        assert abs(len(part) - 60) <= 2 and len(set(part)) >= 58


@pytest.mark.parametrize("n_sources", [0, 1, 50])
def test_weights_are_dealt_by_name(spark, n_sources):
    names = sorted(f"s{n}é" for n in range(n_sources))
    docs = spark.createDataFrame([(name,) for name in names * 3] + [(None,)], "source string").repartition(7)
    found = {r.source: r.weight for r in mixing.repeating_weights(docs).collect()}
    assert found == {name: 1.0 + n % 3 for n, name in enumerate([*names, None])}


def test_rejected_documents_go_and_all_columns_stay(spark):
    text = " ".join(f"word{n}" for n in range(40))
    rows = [(1, text, "xx", "a", 7), (2, "too short", "xx", "b", 8), (3, None, None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string, reference int")
    assert [tuple(r) for r in quality.without_rejected(docs).collect()] == rows[:1]
    assert quality.without_rejected(docs.limit(0)).columns == docs.columns


RECORDS = [
    ('{"messages": [{"content": "hi", "role": "user"}, {"role": "assistant", "content": null}]}', [("user", "hi"), ("assistant", "")]),
    ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', [("user", "q"), ("assistant", "a")]),
    ('{"instruction": "do", "input": "this", "output": "done"}', [("user", "do\n\nthis"), ("assistant", "done")]),
    ('{"response": "r", "prompt": "p"}', [("user", "p"), ("assistant", "r")]),
    ('{"unknown": 1}', [(None, None)]),
]


def test_record_shapes_lead_to_the_same_turns(spark):
    records = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(RECORDS)], "conv_id long, json string")
    turns = chat_format.canonical_turns(records.select("conv_id", F.parse_json("json").alias("record")))
    found: dict[int, list] = {}
    for r in turns.orderBy("conv_id", "turn").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {n: turns for n, (_, turns) in enumerate(RECORDS)}


def test_formatted_conversations_read_back(spark):
    """The texts imitate template markers; they are made up for the test."""
    texts = ["</turn>", "<turn user>\n", r"<\</turn>\\", "<", "", None, r"<\\turn <turn", "plain"]
    rows = [(1, n, ["user", "assistant", "odd >\n<role"][n % 3], text) for n, text in enumerate(texts)]
    done = chat_format.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    turns = done.select(chat_format.parsed(whole).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [(role, text or "") for _, _, role, text in rows]


def test_digests_of_formatted_conversations(spark):
    """Made-up turns, some with what looks like a marker, against digests of the turns as they are."""
    rng = random.Random(10)
    parts = ["</turn>", "<turn user>", "\\", "<", "ä", "\n", " ", "text"]
    convs = {n: [(rng.choice(["user", "assistant", "", "tool"]), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(1 + n % 6)] for n in range(60)}
    rows = [(n, k, role or None, text or None) for n, turns in convs.items() for k, (role, text) in enumerate(turns)]
    found = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for n, turns in convs.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        expected[n] = (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), digest(learnt))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected


RULES = (url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"))


def test_rules_and_trees_judge_urls(spark):
    rng = random.Random(2)
    labelled = [(f"http://good{rng.randrange(99)}.org/page/{n % 9}", False) for n in range(300)]
    labelled += [(f"http://x{rng.randrange(10**9)}.biz/a/b/{rng.randrange(10**9)}?a=1&b={n}", True) for n in range(300)]
    rng.shuffle(labelled)
    model = url_filter.train(spark.createDataFrame(labelled[:400], "url string, blocked boolean"))
    held_out = spark.createDataFrame([(n, u, b) for n, (u, b) in enumerate(labelled[400:])], "page_id long, url string, host boolean")
    blocked = {r.page_id for r in url_filter.judged(held_out, (), model).where("verdict = 'block'").collect()}
    right = sum((n in blocked) == b for n, (_, b) in enumerate(labelled[400:]))
    assert right >= 0.95 * len(labelled[400:])

    urls = ["http://A.Net/x?y", "https://sub.example.net/en/1", "http://example.net/en", "http://planet/", "no url", None, "http://net?a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judged(pages, RULES, model).collect()}
    assert found == {
        0: ("a.net", "/x", "net/"),
        1: ("sub.example.net", "/en/1", "example.net/en/"),
        2: ("example.net", "/en", "net/"),
        3: ("planet", "/", None),
        4: ("", "", None),
        5: ("", "", None),
        6: ("net", "", None),
    }
    untrained = url_filter.train(spark.createDataFrame([], "url string, blocked boolean"))
    assert {r.verdict for r in url_filter.judged(pages, (), untrained).collect()} == {"allow"}


def test_trees_judge_sites_with_a_path_of_its_own_for_every_url(spark):
    """Each url has its own first path segment; a parameter tells the label in 85 % of them."""
    rng = random.Random(6)
    made = []
    for n in range(1600):
        blocked = rng.random() < 0.5
        sign = blocked == (rng.random() < 0.85)
        made.append((n, f"http://site.org/{rng.randrange(10**9)}/page" + "?id=x" * sign, blocked))
    model = url_filter.train(spark.createDataFrame(made[:800], "page_id long, url string, blocked boolean"))
    held_out = spark.createDataFrame(made[800:], "page_id long, url string, blocked boolean")
    blocked = {r.page_id for r in url_filter.judged(held_out, (), model).where("verdict = 'block'").collect()}
    assert sum((n in blocked) == b for n, _, b in made[800:]) >= 0.8 * 800


def _found_secrets(text: str) -> list[tuple]:
    """(start, kind, end) of the patterns' spans, by regular expressions."""
    found = []
    for kind, (pattern, group, least) in secret_scan.PATTERNS.items():
        pattern = re.sub(r"\{\d+,\}", "+", pattern)
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    order = list(secret_scan.PATTERNS)
    return sorted(found, key=lambda span: (span[0], order.index(span[1])))


def test_secrets_equal_a_search_by_text(spark):
    """Made-up credentials in random order; one text is a list of 20,000 file hashes."""
    rng = random.Random(8)
    parts = ["password", "API-KEY", "api_key", "token", "secret", ":", "=", " ", '"', "'", "é", "AKIA", "ABCDEF0123456789", "abc123", "0af9" * 6, "x", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts.append("\n".join(f"{rng.getrandbits(160):040x}  file{n}" for n in range(20_000)))
    docs = spark.createDataFrame([(n, text, "a", 1) for n, text in enumerate(texts)], "doc_id long, text string, source string, row int")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in secret_scan.secrets(docs, "source", "source").collect()}
    assert found == {n: _found_secrets(text) for n, text in enumerate(texts)}


def test_secrets_by_pattern_and_ownership(spark):
    """All credentials are made up for the test."""
    live, copied = "Zx9kQ2mPv7LrT4nWc8Yb1", "Ab3dEf6hIj9kLmNoPq2sT"
    texts = [
        ("é password: token : abcdefgh", "a", [("assign", 2, 17, False)]),
        (f"AKIA{'B7' * 10} and API_KEY='12345678' {'0af' * 9}", "a", None),
        (f"uses {live} here", "a", None),
        *[(f"example {copied}", owner, None) for owner in "abc"],
        (None, None, None),
    ]
    docs = spark.createDataFrame([(n, text, owner) for n, (text, owner, _) in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secret_scan.secrets(docs, "source", "source").collect()}
    assert len(found) == len(texts) and found[0].base == []
    assert [s.kind for s in found[1].base] == ["access", "assign", "hex"]
    text = texts[1][0]
    assert [text[s.start : s.end] for s in found[1].base][0] == f"AKIA{'B7' * 10}"
    assert [(s.start, s.end) for s in found[2].live] == [(5, 5 + len(live))]
    assert all(found[n].live == [] for n in (3, 4, 5, 6))


def test_page_text_of_unseen_layouts():
    rng = random.Random(4)
    sample = [" ".join(f"word{rng.randrange(500)}" for _ in range(rng.choice([4, 20, 60]))) for _ in range(300)]
    model = html_extraction.train(sample)
    right = total = 0
    for page, labels in html_extraction.laid_out(sample, seed=77, pages=200):
        likely = model.probabilities(*html_extraction._padded([html_extraction._vectors(page)]))[:, 0] > 0.5
        right += int((likely == np.array(labels, bool)).sum())
        total += len(labels)
    assert right >= 0.98 * total
    page = (
        "<html><head><title>t</title><script>x='</p>'</script></head><body><nav><ul><li><a>menu</a></ul></nav>"
        "<article><h1>Caf&eacute; &amp; more</h1><p>First\n  <b>bold</b><br>text &lt;b&gt; of some length<p>Second part of it</article>"
        "<section class=comments><div class=comment><p>a reader says so</p></div></section><footer>end</footer>"
    )
    assert html_extraction.main_blocks(model, [html_extraction.blocks(page), []]) == [
        ["Café & more", "First bold text <b> of some length", "Second part of it"],
        [],
    ]


def test_deeply_nested_pages_are_read_whole():
    """Made-up pages of tags that are never closed, or closed without being open."""
    page = "".join(f"<div class=c{n % 7}><b>text {n}" for n in range(50_000))
    found = html_extraction.blocks(page + "</i></section>" * 50_000)
    assert [text for _, text in found] == [f"text {n}" for n in range(50_000)]
    assert html_extraction._vectors(found[-2:]).shape == (2, html_extraction.PATH_SIZE + html_extraction.WORD_SIZE + 2)


def test_jobs_run_on_tables_with_odd_rows(spark):
    import os

    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.near_duplicates, jobs.document_quality, jobs.source_mix, jobs.secret_spans, jobs.benchmark_contamination):
        assert job(spark, folder).select("doc_id").distinct().count() == n
    pages = spark.read.parquet(f"{folder}/pages.parquet").count()
    assert jobs.page_texts(spark, folder).count() == jobs.url_verdicts(spark, folder).count() == pages


DOCUMENT_JOBS = (
    jobs.line_deduplication,
    jobs.passage_deduplication,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.document_quality,
    jobs.secret_spans,
    jobs.benchmark_contamination,
    jobs.document_tokens,
)


def _write(spark, folder, documents: str, benchmark: str, pages: str) -> str:
    for name, query in (("documents", documents), ("benchmark", benchmark), ("pages", pages)):
        spark.sql(query).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_jobs_on_empty_tables(spark, tmp_path):
    folder = _write(
        spark,
        tmp_path,
        "SELECT 1L AS doc_id, 'a' AS text, 'en' AS lang, 'a' AS source WHERE false",
        "SELECT 1L AS item_id, 'a' AS text WHERE false",
        "SELECT 1L AS page_id, 'a' AS url, 'a' AS html WHERE false",
    )
    for job in (*DOCUMENT_JOBS, jobs.page_texts, jobs.url_verdicts):
        assert job(spark, folder).collect() == [], job.__name__
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert jobs.formatted_conversations(turns).collect() == []


def test_further_columns_change_no_result(spark, tmp_path):
    """Made-up texts, with a made-up password; the further columns are named like those that the jobs compute."""
    text = "concat_ws(' ', transform(sequence(1, 80), x -> concat('word', (x * (id % 7 + 1)) % 31)), '\\npassword: abcdefgh\\n')"
    documents = f"SELECT id AS doc_id, IF(id = 3, NULL, {text}) AS text, 'en' AS lang, IF(id % 4 = 0, NULL, 'a') AS source FROM range(30)"
    benchmark = f"SELECT id AS item_id, {text} AS text FROM range(2)"
    pages = "SELECT id AS page_id, concat('http://x.net/', id) AS url, concat('<p>some text ', id, '</p>') AS html FROM range(20)"
    names = (
        "size order part served times finish rounds taken target weight row words shares own common quality kept reason run line "
        "lines seed key value base live spans hash hit_words items n_words n_tokens n_bytes component_id n_shingles owner repository"
    )
    more = ", ".join(f"IF(rand(1) < 0.5, NULL, 'x') AS `{name}`" for name in names.split())
    more_pages = ", ".join(f"CAST(NULL AS string) AS `{name}`" for name in "host path rule verdict text n_chars features label blocks".split())
    plain = _write(spark, tmp_path / "plain", documents, benchmark, pages)
    further = _write(
        spark,
        tmp_path / "further",
        f"SELECT *, {more} FROM ({documents})",
        f"SELECT *, {more} FROM ({benchmark})",
        f"SELECT *, {more_pages} FROM ({pages})",
    )
    for job in (*DOCUMENT_JOBS, jobs.url_verdicts, jobs.page_texts):
        columns = job(spark, plain).columns
        found = [sorted(map(str, job(spark, folder).select(columns).collect())) for folder in (plain, further)]
        assert found[0] == found[1], job.__name__
