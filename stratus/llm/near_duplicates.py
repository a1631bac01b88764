"""Near-duplicate documents: MinHash signatures joined by Hamming distance through several indexes.

A document is the set of its word shingles. Its signature holds 60 minima of
16 bits; two documents of similarity s differ in about 60 * (1 - s) of them.
The signature is cut into 10 chunks of 6. By the pigeonhole principle two
signatures that differ in at most 19 places have a chunk with at most one
difference, so each chunk is indexed six times, each time without one of its
places: equal index keys then find every such pair, whatever its chunk errors.
A pair of similarity 0.85 shares no key with probability 3e-7, one of 0.8 with 2e-5.

Documents that share a key are not all paired. First each one is compared with
the smallest document of its key; only documents of a key that are still in
different components and whose signatures are close are then compared with each
other. Every comparison uses the full shingle sets. Equal sets are merged before all this, so thousands of
copies cost one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .textscan import Hasher, constants, mixed, ragged, slices, texts

CHUNKS, PLACES = 10, 6
#: Pairs whose signatures differ in more places are not compared; one of similarity 0.8 does so with probability 1e-6.
MOST_DIFFERENCES = 28
#: Documents of one key that are compared with as many others in one step.
BLOCK_ROWS = 1000
#: Document ids that are broadcast at most (16 MB).
MOST_BROADCAST = 2_000_000
SHINGLE_WORDS = 5


def _shingles(hasher: Hasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, grouped by text and sorted within it, and where each text's part starts."""
    words = hasher.words(column)
    first, count = words.first, np.diff(words.first)
    weights = constants(SHINGLE_WORDS, 11)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    n = len(words.hashes)
    text = np.repeat(np.arange(len(count)), count)
    left = first[1:][text] - np.arange(n)
    hashes = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes += np.where(left > k, padded[k : k + n] * weights[k], np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | ((count < SHINGLE_WORDS) & (count > 0))[text] & (left == count[text])
    hashes = mixed(hashes + np.minimum(left, SHINGLE_WORDS).astype(np.uint64))[whole]
    text = text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(count) + 1))


def _minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of minima per non-empty set."""
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(filled), CHUNKS * PLACES), np.uint16)
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        factors = (constants(out.shape[1], 13) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        shifts = constants(out.shape[1], 17).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(factors, shifts)):
            least = np.minimum.reduceat(short * factor + shift, first[filled])
            out[:, k] = (least ^ (least >> np.uint32(16))) & np.uint32(0xFFFF)
    return out


def _scan_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            hashes, first = _shingles(hasher, column[low:high])
            count = np.diff(first)
            filled = count > 0
            minima = _minima(hashes, first)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
            again = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
            places = np.concatenate([[0], np.cumsum(filled)]) * minima.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[low:high],
                    pa.array(count.astype(np.int64)),
                    pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    pa.array((again[first[1:]] - again[first[:-1]]).view(np.int64)),
                    ragged(minima.reshape(-1).view(np.int16), places, pa.int16()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _scan_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        column = texts(batch, "text")
        for low, high in slices(column):
            hashes, first = _shingles(hasher, column[low:high])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[low:high], ragged(hashes.view(np.int64), first, pa.int64())], ["doc_id", "shingles"]
            )


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature) per document; ``set_a`` and ``set_b`` identify the set."""
    kind = "doc_id long, n_shingles long, set_a long, set_b long, signature array<smallint>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan_signatures, kind)


def _index_keys(signature: Column) -> Column:
    """Each chunk once without each of its places."""
    keys = []
    for chunk in range(CHUNKS):
        places = [chunk * PLACES + k for k in range(PLACES)]
        keys += [F.xxhash64(F.lit(out), *[signature[k] for k in places if k != out]) for out in places]
    return F.array(*keys)


def _members(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, component and signature of all listed members, and where each row's part starts."""
    flat = column.flatten()
    signature = flat.field("signature").flatten().to_numpy().reshape(-1, CHUNKS * PLACES)
    first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    return flat.field("doc").to_numpy(), flat.field("part").to_numpy(), signature, first


def _first_index(differs: np.ndarray) -> np.ndarray:
    """The first index in which pairs with these differing places meet."""
    errors = differs.reshape(-1, CHUNKS, PLACES)
    chunk = (errors.sum(2) <= 1).argmax(1)
    return chunk * PLACES + errors[np.arange(len(chunk)), chunk].argmax(1)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a key that are close to one of another component, each pair seen in its first index only."""
    for batch in batches:
        keys, indexes = (batch.column(k).to_pylist() for k in (0, 1))
        docs, parts, signs, first = _members(batch.column(2))
        docs2, parts2, signs2, first2 = _members(batch.column(3))
        out_keys, out_docs = [], []
        for row in range(len(batch)):
            there = slice(first2[row], first2[row + 1])
            rows = max(1, 50_000 // (there.stop - there.start))
            found = [np.zeros(0, np.int64)]
            for low in range(first[row], first[row + 1], rows):
                here = slice(low, min(low + rows, first[row + 1]))
                differs = signs[here, None] != signs2[None, there]
                near = differs.sum(2, dtype=np.uint8) <= MOST_DIFFERENCES
                one, other = np.nonzero(near & (parts[here, None] != parts2[None, there]))
                new = _first_index(differs[one, other]) == indexes[row]
                found += [docs[here][one[new]], docs2[there][other[new]]]
            found = np.unique(np.concatenate(found))
            out_keys += [keys[row]] * len(found)
            out_docs.append(found)
        docs = np.concatenate([np.zeros(0, np.int64), *out_docs])
        yield pa.RecordBatch.from_arrays([pa.array(out_keys, pa.int64()), pa.array(docs)], ["key", "doc"])


def _linked(percent: int, group: pa.Table) -> pa.Table:
    """Links between components of a group, by its full shingle sets; at most one fewer than documents."""
    group = group.combine_chunks()
    docs, parts = group["doc"].to_numpy(), group["part"].to_pylist()
    sets = group["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    values, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(docs)), sizes)
    order = np.argsort(values, kind="stable")
    starts = np.searchsorted(values[order], values, side="left")
    ends = np.searchsorted(values[order], values, side="right")
    owners, first = owner[order], np.concatenate([[0], np.cumsum(sizes)])
    root = {part: part for part in parts}

    def find(part: int) -> int:
        while root[part] != part:
            root[part] = part = root[root[part]]
        return part

    links = []
    for n in range(len(docs)):
        span = slice(first[n], first[n + 1])
        shared = [owners[a:b] for a, b in zip(starts[span], ends[span])]
        common = np.bincount(np.concatenate(shared), minlength=len(docs))
        for m in np.flatnonzero(100 * common >= percent * (sizes + sizes[n] - common)):
            one, other = find(parts[n]), find(parts[m])
            if one != other:
                root[one] = other
                links.append((docs[n], docs[m]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _between_components(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one key but different components, compared in blocks of bounded size."""

    def with_blocks(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        return rows.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))

    listed = F.collect_list(F.struct("doc", "part", "signature")).alias("members")
    blocks = with_blocks(members).groupBy("key", "index", "block").agg(listed)
    others = blocks.select("key", F.col("block").alias("other_block"), F.col("members").alias("others"))
    pairs = blocks.join(others, "key").where("block <= other_block").select("key", "index", "members", "others")
    close = stored(pairs.mapInArrow(_close, "key long, doc long").distinct(), "close")

    sets = _sets(docs, close.select(F.col("doc").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "doc")
    rows = with_blocks(close.join(members.select("key", "doc", "part"), ["key", "doc"]))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).join(sets, "doc")
    group = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def linked(members: pa.Table) -> pa.Table:
        return _linked(percent, members)

    return rows.groupBy("key", *group).applyInArrow(linked, "a long, b long")


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``; texts are only shuffled if there are too many ids to broadcast."""
    ids = stored(ids, "needed")
    if ids.count() <= MOST_BROADCAST:
        ids = F.broadcast(ids)
    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    return needed.mapInArrow(_scan_sets, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` of similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets(docs, ids)
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return (
        pairs.join(sets.toDF("b", "set_b"), "b")
        .join(sets.toDF("a", "set_a"), "a")
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document of ``docs``.

    Documents whose shingle sets have an intersection of at least ``percent``
    per cent of their union are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document. Texts of
    fewer than five words are one shingle; null texts and texts without words
    have none and are linked with nothing. ``doc_id`` must be unique and not
    null; columns other than ``doc_id`` and ``text`` are not read.
    """
    known = stored(signatures(docs), "signatures")
    sets = known.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
    classes = sets.agg(F.min("doc_id").alias("first"), F.min_by("signature", "doc_id").alias("signature"))
    classes = stored(classes, "classes")

    keys = classes.select(F.col("first").alias("doc"), F.posexplode(_index_keys(F.col("signature"))).alias("index", "key"))
    hubs = keys.groupBy("key").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(keys.join(stored(hubs, "hubs"), "key"), "shared-keys")
    near = _confirmed(shared.select("a", F.col("doc").alias("b")).where("a < b").distinct(), docs, percent)
    near = stored(near, "near-links")

    parts = components(near, "a", "b")
    member = shared.join(parts.withColumnRenamed("vertex", "doc"), "doc", "left").select(
        "key", "index", "doc", F.coalesce("component", "doc").alias("part")
    )
    split = member.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    signed = classes.select(F.col("first").alias("doc"), "signature")
    member = stored(member.join(split.select("key"), "key").join(signed, "doc"), "split-keys")
    links = near.unionByName(_between_components(member, docs, percent))

    parts = components(links, "a", "b").withColumnRenamed("vertex", "first")
    owners = classes.join(parts, "first", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "first").alias("component")
    )
    found = known.drop("signature").join(owners, ["n_shingles", "set_a", "set_b"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
