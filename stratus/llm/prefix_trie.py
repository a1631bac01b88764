"""Prefix trie of conversations: how many of them share their first turns, and what a shared cache would save.

Every distinct sequence of first turns is a node. Equal conversations are
merged first. The rest is range-partitioned by turn ids, so that conversations
that start alike meet in one shard. A shard pads its turn ids to matrices, sorts
their rows, and marks where a node starts: at every depth, a row whose
id there or before differs from the row above. Sums over the rows of each node
then give its figures for all depths at once.

A node whose conversations lie in several shards is a prefix of a shard's first
or last row. Only such nodes are combined afterwards, with a correction for what
neighbouring shards have both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Turns in one shard, about.
SHARD_TURNS = 1_000_000
#: Depths that are sorted at a time, so that one long conversation does not widen the matrix of all others.
PANEL = 16
#: Span of conversation ids whose list is built in one piece.
LISTED_IDS = 10_000

_NODE = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary"
)
_EDGE = "shard int, low array<long>, low_sizes array<long>, high array<long>, high_sizes array<long>"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, ids, sizes) per conversation of ``turns`` (conv_id, turn, role, text).

    ``ids`` are hashes of role and text in the order of ``turn``, null first, and
    ``sizes`` the UTF-8 bytes of the texts. Null roles and texts count as empty;
    rows with a null ``conv_id`` are left out. Turns with the same number are
    ordered by their hash. Texts are not shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class of equal conversations, from the pieces of its list of ids in order."""
    held, held_key, digest, total = None, None, hashlib.sha256(), 0
    names = ["ids", "sizes", "conv_id"]

    def finished(rows: pa.RecordBatch, totals: list[int], digests: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(totals, pa.int64()), pa.array(digests, pa.string())], [*names, "n_convs", "ends"])

    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column("key").to_numpy(), batch.column("key2").to_numpy()], 1)
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]).any(1)
        new[0] = held is None or (keys[0] != held_key).any()
        totals, digests = [], []
        for starts, members, n in zip(new.tolist(), batch.column("members").to_pylist(), batch.column("n").to_pylist()):
            if starts:
                totals.append(total)
                digests.append(digest.hexdigest())
                digest, total = hashlib.sha256(members.encode()), n
            else:
                digest.update(b"," + members.encode())
                total += n
        rows = batch.select(names).take(pa.array(np.flatnonzero(new)))
        if held is None:
            totals, digests = totals[1:], digests[1:]
        else:
            rows = pa.concat_batches([held, rows])
        yield finished(rows.slice(0, len(rows) - 1), totals, digests)
        held, held_key = rows.slice(len(rows) - 1), keys[-1]
    if held is not None:
        yield finished(held, [total], [digest.hexdigest()])


def _classes(conversations: DataFrame) -> DataFrame:
    """(ids, sizes, conv_id, n_convs, ends): equal conversations once, with the digest of their ids in order.

    The digest needs all ids of a class in one place, one after the other. They
    arrive as ready lists of bounded length and are not kept.
    """
    part = F.floor(F.col("conv_id") / LISTED_IDS)
    keyed = conversations.select(
        F.xxhash64("ids", "sizes").alias("key"), F.xxhash64(F.lit(1), "ids", "sizes").alias("key2"), part.alias("part"), "*"
    )
    members = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = keyed.groupBy("key", "key2", "part").agg(
        F.first("ids").alias("ids"),
        F.first("sizes").alias("sizes"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n"),
        members.alias("members"),
    )
    pieces = pieces.repartition("key", "key2").sortWithinPartitions("key", "key2", "part")
    return pieces.mapInArrow(_digested, "ids array<long>, sizes array<long>, conv_id long, n_convs long, ends string")


def _by_depth(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all turns, depth by depth with those of a node together, and which of them start a node."""
    places, starts = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    rows, group, at = np.flatnonzero(size), np.zeros(np.count_nonzero(size), np.int64), 0
    while len(rows):
        columns = at + np.arange(min(PANEL, size[rows].max() - at))
        present = columns < size[rows, None]
        matrix = np.where(present, ids[np.minimum(first[rows, None] + columns, len(ids) - 1)], 0)
        order = np.lexsort((*matrix.T[::-1], group))
        rows, group, present, matrix = rows[order], group[order], present[order], matrix[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1) | (group[1:] != group[:-1])[:, None]
        node = np.cumsum(changed, axis=0)
        for k, column in enumerate(columns):
            here = present[:, k]
            places.append(first[rows[here]] + column)
            starts.append(np.diff(node[here, k], prepend=0) > 0)
        at += len(columns)
        longer = size[rows] > at
        rows, group = rows[longer], node[longer, -1]
    return np.concatenate(places), np.concatenate(starts)


def _outermost(ids: np.ndarray, first: np.ndarray, size: np.ndarray, last: bool) -> int:
    """The row that comes first or last by turn ids; a row comes before those that it starts."""
    rows, at = np.arange(len(size)), 0
    while len(rows) > 1:
        ended = size[rows] == at
        if ended.any() and not last:
            return int(rows[ended][0])
        rows = rows[~ended]
        value = ids[first[rows] + at]
        rows = rows[value == (value.max() if last else value.min())]
        at += 1
    return int(rows[0])


def _keys(path: np.ndarray) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *(turn.tobytes() for turn in path)]:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, its root with the first and last row."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    table = table.combine_chunks()
    column = lambda name: table[name].combine_chunks()
    size = column("ids").value_lengths().to_numpy().astype(np.int64)
    ids, sizes = column("ids").flatten().to_numpy(), column("sizes").flatten().to_numpy()
    convs, members = column("conv_id").to_numpy(), column("n_convs").to_numpy()
    first = np.cumsum(size) - size
    row = np.repeat(np.arange(len(size)), size)
    end = (first + size)[row] - 1

    order, starts = _by_depth(ids, first, size)
    begin = np.flatnonzero(starts)
    node = np.zeros(len(ids), np.int64)
    node[order] = np.cumsum(starts) - 1
    opens = np.zeros(len(ids) + 1, np.int64)
    opens[order[begin]] = 1

    def total(values: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
        return add.reduceat(values[order], begin) if len(begin) else np.zeros(0, np.int64)

    # What a row adds to a node's subtree: its own turns from there on, and each node below where it starts.
    saved = members[row] * sizes - opens[:-1] * sizes
    upto = np.cumsum(saved)
    rest = upto[end] - upto + saved
    child = np.where(np.arange(len(ids)) < end, opens[1:], 0)
    n_rows = np.bincount(node, minlength=len(begin))
    leaf = np.full(len(size), len(size) == 1)
    filled = np.flatnonzero(size)
    tip = node[first[filled] + size[filled] - 1]
    leaf[filled] = n_rows[tip] == 1
    ends = np.full(len(begin) + 1, None, object)
    digests = np.array(column("ends").to_pylist(), object)
    ends[tip] = digests[filled]
    whole = digests[size == 0]

    low, high = (_outermost(ids, first, size, last) for last in (False, True))
    place = order[begin]
    depth = place - first[row[place]] + 1
    smallest = total(convs[row], np.minimum)
    above = node[np.maximum(place - 1, 0)]
    parent = np.where(depth > 1, smallest[above] if len(above) else 0, 0)
    keys = np.full(len(begin) + 1, None, object)
    for outer in (low, high):
        path = slice(first[outer], first[outer] + size[outer])
        root, *others = _keys(ids[path])
        for n, key in zip(node[path].tolist(), others):
            keys[n] = key
    parent_keys = np.where(depth > 1, keys[above], None)
    parent_keys[depth == 1] = root

    edge = lambda outer, values: [values[first[outer] : first[outer] + size[outer]].tolist()]
    top = {
        "depth": [0],
        "conv_id": [convs.min()],
        "parent_conv_id": [None],
        "n_convs": [members.sum()],
        "n_children": [int((depth == 1).sum())],
        "n_leaves": [int(leaf.sum())],
        "saved_tokens": [saved.sum()],
        "ends_sha256": [whole[0] if len(whole) else None],
        "key": [root],
        "parent_key": [None],
        "shard": [TaskContext.get().partitionId()],
        "low": edge(low, ids),
        "low_sizes": edge(low, sizes),
        "high": edge(high, ids),
        "high_sizes": edge(high, sizes),
    }
    schema = _arrow_schema()
    yield pa.RecordBatch.from_pydict(top, schema)
    if len(begin):
        hidden = np.array([key is not None for key in parent_keys])
        nodes = [depth, smallest, pa.array(parent, mask=hidden), total(members[row]), total(child), total(leaf[row].astype(np.int64)), total(rest)]
        nodes = [pa.array(values).cast(field.type) for values, field in zip(nodes, schema)]
        nodes += [pa.array(values.tolist(), field.type) for values, field in zip((ends[:-1], keys[:-1], parent_keys), list(schema)[7:])]
        nodes += [pa.nulls(len(begin), field.type) for field in list(schema)[10:]]
        yield pa.RecordBatch.from_arrays(nodes, schema=schema)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in f"{_NODE}, {_EDGE}".split(", "))])


def _twice_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For neighbouring shards, what each node on their common path was given twice, negated."""
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("depth", "key", "n_children", "n_leaves", "saved_tokens")}
        for before, after, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            shared = next((n for n, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
            below = np.cumsum(np.array([0, *sizes[:shared]], np.int64)[::-1])[::-1]
            out["depth"] += range(shared + 1)
            out["key"] += _keys(np.array(after[:shared], np.int64))
            out["n_children"] += [-1] * shared + [0]
            out["n_leaves"] += [-int(len(before) == shared)] * (shared + 1)
            out["saved_tokens"] += below.tolist()
        yield pa.RecordBatch.from_pydict(out, pa.schema([_arrow_schema().field(name) for name in out]))


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: every distinct sequence of first turns of ``conversations`` (conv_id, ids, sizes).

    :func:`sequences` gives such rows; ``conv_id`` must be unique. The root, at
    depth 0, has no turn; conversations without turns end there. Columns:

    - ``conv_id``: the smallest conversation that starts with the sequence; with ``depth`` it names the node
    - ``parent_conv_id``: that of the node one turn shorter; null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns and childless nodes below or at the node
    - ``saved_tokens``: bytes of text that need not be read again if all conversations share one cache, summed over the subtree
    - ``ends_sha256``: digest of the ids of the conversations that end here, ascending and joined by commas

    No conversations give no rows. A conversation's turn ids have to fit into a task.
    """
    classes = stored(_classes(conversations), "classes")
    turns = classes.agg(F.sum(F.size("ids"))).first()[0] or 0
    sharded = classes.repartitionByRange(turns // shard_turns + 1, "ids")
    found = stored(sharded.mapInArrow(_shard, f"{_NODE}, {_EDGE}"), "nodes")

    before = Window.orderBy("shard")
    edges = found.where("depth = 0").select(F.lag("high").over(before).alias("before"), "low", "low_sizes").where("before IS NOT NULL")
    twice = edges.mapInArrow(_twice_counted, "depth long, key binary, n_children long, n_leaves long, saved_tokens long")
    parts = found.where("key IS NOT NULL").unionByName(twice, allowMissingColumns=True)
    shared = parts.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _SUMS],
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent_key").alias("parent_key"),
    )
    shared = stored(shared, "shared-nodes")

    inner = found.where("key IS NULL")
    columns = ["depth", "conv_id", *_SUMS, "ends_sha256", "parent_key"]
    below = inner.where("parent_key IS NOT NULL").select(columns).unionByName(shared.select(columns))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.where("parent_key IS NULL").unionByName(below.join(parents, "parent_key", "left"), allowMissingColumns=True)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
