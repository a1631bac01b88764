"""Main text of web pages: a recurrent network labels every text block in the context of its page.

A page is cut into leaf blocks. Each one becomes a vector of its tag path (tags,
class and id words of all its ancestors) and of its hashed words; a
bidirectional LSTM reads the whole sequence and decides block by block.

The network is trained on a bounded sample of the pages themselves: their texts
are laid out anew in page skeletons whose containers are known to hold an
article or not, so the labels need no annotation and cover more layouts than the
sample shows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from html.parser import HTMLParser
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence_labeller import BiLstm
from .textscan import slices, texts

#: Pages whose texts are used for training at most; the ones with the smallest hashes.
TRAINING_PAGES = 200
PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
BATCH_BLOCKS = 20_000

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head noscript script style svg template title".split())
CONTAINERS = frozenset("article aside body div dl fieldset footer form header main nav ol section table ul".split())
#: The open tags inside the same container that an opening tag ends.
ENDED_BY = {container: frozenset(["p"]) for container in CONTAINERS} | {"body": frozenset(["p", "head"])}
ENDED_BY |= {tag: frozenset(group.split()) for group in ("p", "li", "dt dd", "tr", "td th", "option") for tag in group.split()}

#: Containers with and without main text, as tags with class words.
ARTICLE = (
    "article", "main", "main article", "div.post", "div.entry.content", "div.content", "section.story", "div.article.body",
    "article.post div.text", "main div.page section", "td.content",
)
OTHER = {
    "before": (
        "nav ul li a", "header", "header div.logo", "header nav ul li a", "div.menu ul li a", "div.nav a", "div.ad", "div.advert",
        "div.banner", "div.cookie.notice", "div.notice", "div.alert", "div.breadcrumbs a", "form.search label", "aside", "div.promo",
    ),
    "inside": ("div.ad", "aside", "div.advert", "form", "form.newsletter label", "div.notice", "figure.sponsored", "div.share a", "aside.related ul li a"),
    "after": (
        "footer", "footer p", "footer ul li a", "aside", "aside.sidebar p", "div.sidebar ul li a", "div.ad", "section.comments p",
        "div.comments div.comment p", "section.comments article.comment p", "ul.comments li p", "div.related a", "form.comment label",
        "form p", "form button", "div.footer", "div.copyright", "div.widget p", "div.disqus div.reply",
    ),
}
LEAVES = ("p", "p", "p", "p b", "h1", "h2", "h3", "li", "blockquote p", "p a", "pre", "div")


def _bits(tag: str, names: str) -> int:
    """A tag's hashed features, one bit each: its name and its class and id words; the last bit marks links."""
    words = [tag, *("." + word for word in re.findall("[a-z]+", names.lower()))]
    return reduce(or_, (1 << zlib.crc32(word.encode()) % PATH_SIZE for word in words), (tag == "a") << PATH_SIZE)


class _Blocks(HTMLParser):
    """Collects (path features, text) of every leaf block.

    Every open tag holds the features of its whole path, so a block costs the
    same however deep it lies.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.n_open: Counter[str] = Counter()
        self.unseen = 0
        self.path: int | None = None
        self.parts: list[str] = []
        self.blocks: list[tuple[int, str]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.path or 0, text))
        self.parts, self.path = [], None

    def _pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.n_open[tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            ended = ENDED_BY.get(tag, ())
            for at in range(len(self.open) - 1, -1, -1) if any(self.n_open[other] for other in ended) else ():
                if self.open[at][0] in ended:
                    self._pop(at)
                    break
                if self.open[at][0] in CONTAINERS:
                    break
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.open.append((tag, _bits(tag, names) | (self.open[-1][1] if self.open else 0)))
            self.n_open[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1) if self.n_open[tag] else ():
            if self.open[at][0] == tag:
                self._pop(at)
                break
            if tag in INLINE and self.open[at][0] in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            if self.path is None and not data.isspace():
                self.path = self.open[-1][1] if self.open else 0
            self.parts.append(data)


def blocks(html: str) -> list[tuple[int, str]]:
    """Leaf blocks in page order, with character references decoded and white space reduced."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def _vectors(page: list[tuple[int, str]]) -> np.ndarray:
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 2), np.float32)
    size = PATH_SIZE // 8 + 1
    paths = np.frombuffer(b"".join(path.to_bytes(size, "little") for path, _ in page), np.uint8).reshape(-1, size)
    paths = np.unpackbits(paths, axis=1, bitorder="little")
    out[:, :PATH_SIZE], out[:, -1] = paths[:, :PATH_SIZE], paths[:, PATH_SIZE]
    for row, (_, text) in zip(out, page):
        words = text.lower().encode("utf-8", "replace").split()
        hashed = np.bincount([zlib.crc32(word) % WORD_SIZE for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-2] = hashed / len(words)
        row[-2] = np.log1p(len(words)) / 5
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for n, page in enumerate(pages):
        x[: len(page), n], mask[: len(page), n] = page, 1
    return x, mask


def _path(*containers: str) -> int:
    tags = (tag.partition(".") for part in containers for tag in part.split())
    return reduce(or_, (_bits(tag, names) for tag, _, names in tags))


def laid_out(sample: list[str], seed: int, pages: int) -> list[tuple[list, list[int]]]:
    """Made pages: texts of ``sample`` in skeletons, each block with its label (1: main text)."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    made = []
    for _ in range(pages):
        frame = pick(("html body", "html body div.wrapper", "html body div.container div.row", "body div.page", "html body table tr"))
        page, labels = [], []

        def other(kind: str, *around: str) -> None:
            where = _path(frame, *around, pick(OTHER[kind]))
            for _ in range(rng.integers(1, 7)):
                text = pick(sample)
                page.append((where, text if rng.random() < 0.3 else " ".join(text.split()[: rng.integers(1, 12)])))
                labels.append(0)

        for _ in range(rng.integers(0, 4)):
            other("before")
        article = pick(ARTICLE)
        for _ in range(rng.integers(1, 12)):
            page.append((_path(frame, article, pick(LEAVES)), pick(sample)))
            labels.append(1)
            if rng.random() < 0.1:
                other("inside", article)
        for _ in range(rng.integers(0, 5)):
            other("after", *([article] if rng.random() < 0.2 else []))
        made.append((page, labels))
    return made


def train(sample: list[str], pages: int = 1024, rounds: int = 6, seed: int = 0) -> BiLstm:
    """A network fitted on made pages with the texts of ``sample``."""
    made = sorted(laid_out(sample or ["text"], seed, pages), key=lambda page: len(page[1]))
    batches = []
    for at in range(0, len(made), 32):
        x, mask = _padded([_vectors(page) for page, _ in made[at : at + 32]])
        y = np.zeros_like(mask)
        for n, (_, labels) in enumerate(made[at : at + 32]):
            y[: len(labels), n] = labels
        batches.append((x, mask, y))
    order = np.random.default_rng(seed).permutation(len(batches))
    model = BiLstm(PATH_SIZE + WORD_SIZE + 2, HIDDEN, seed)
    model.fit([batches[k] for k in order], rounds)
    return model


def main_blocks(model: BiLstm, pages: list[list]) -> list[list[str]]:
    """The texts of each page's blocks that the network takes for main text."""
    found: list[list[str]] = [[] for _ in pages]
    order = sorted((n for n in range(len(pages)) if pages[n]), key=lambda n: len(pages[n]))
    while order:
        longest = len(pages[order[-1]])
        part = [order.pop() for _ in range(min(len(order), max(1, BATCH_BLOCKS // longest)))]
        likely = model.probabilities(*_padded([_vectors(pages[n]) for n in part])) > 0.5
        for k, n in enumerate(part):
            found[n] = [text for (_, text), main in zip(pages[n], likely[:, k]) if main]
    return found


def _extract(model: BiLstm, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = texts(batch, "html")
        for low, high in slices(column):
            found = main_blocks(model, [blocks(html) for html in column[low:high].to_pylist()])
            text = pa.array(["\n".join(page) for page in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns[:2], text], ["page_id", "url", "text"])


def sample_texts(pages: DataFrame, most: int = TRAINING_PAGES) -> list[str]:
    """Block texts of at most ``most`` different pages; only these pages' html reaches the Spark driver."""
    keys = pages.select("html", F.xxhash64("html").alias("key")).where("html is not null")
    last = keys.select("key").distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    rows = keys.where(F.col("key") <= last).select("html").distinct().collect() if last is not None else []
    return [text for row in rows for _, text in blocks(row.html)]


def main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """(page_id, url, text) for every page; blocks are joined by line feeds, null html gives an empty text."""
    needed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return needed.mapInArrow(partial(_extract, model), "page_id long, url string, text string")
