"""The tree of shared beginnings of conversations: what a cache of prompt prefixes could save, and where.

Every distinct sequence of first turns is a node. Conversations are reduced to digests of their turns and dealt into
range shards by these digests, so nearly every node lies within one shard. There a padded matrix of turn digests is
sorted; accumulated changes from row to row mark where nodes start, and reductions between the starts aggregate one
depth after another. The few nodes on a shard's first and last conversation may go on in other shards: they are merged
afterwards, and their children learn who their parent is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

#: Turns and conversations in a shard, on average.
SHARD = 1 << 20
#: Turns in the first matrix of a shard. Each further one is as wide as all before it, and holds only conversations that reach it.
WIDTH = 8
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _digest(role: Column, text: Column) -> Column:
    """128 bits that stand for a turn; the length of the role keeps it apart from the text."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def _sorted_order(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Conversations in the order of their turns, a beginning before what goes on from it and equal ones by id.

    Also, for each depth, whether a node starts at each of the places (in that order) that reach the depth.
    """
    order, news = np.arange(len(ids)), []
    at, group, done, width = order.copy(), np.zeros(len(ids), np.int64), 0, WIDTH
    while len(at):
        rows = order[at]
        steps = done + np.arange(min(width, int(lengths[rows].max()) - done))
        there = steps < lengths[rows][:, None]
        cells = np.where(there, starts[rows][:, None] + steps, 0)
        matrix = np.where(there[..., None], digests[cells], 0) if len(steps) else np.zeros((len(rows), 0, 2), np.uint64)
        keys = [ids[rows]]
        for j in reversed(range(len(steps))):
            keys += [matrix[:, j, 1], matrix[:, j, 0], there[:, j]]
        some = np.lexsort((*keys, group))
        order[at], matrix, there = rows[some], matrix[some], there[some]
        change = np.zeros((len(rows), len(steps) + 1), bool)
        change[0] = True
        change[1:, 0] = group[1:] != group[:-1]
        change[1:, 1:] = (matrix[1:] != matrix[:-1]).any(axis=2) | (there[1:] != there[:-1])
        new = np.logical_or.accumulate(change, axis=1)
        if not done:
            news.append(new[:, 0])
        news += [new[there[:, j], j + 1] for j in range(len(steps))]
        done += len(steps)
        longer = lengths[order[at]] > done
        # Groups keep their numbers apart, not their order: places stay sorted by the turns before.
        group, at, width = np.cumsum(new[:, -1])[longer], at[longer], done
    return order, news


def _chain(digests: np.ndarray) -> list[bytes]:
    """Keys of all beginnings of one conversation, the empty one first."""
    state, keys = hashlib.md5(), []
    keys.append(state.digest())
    for turn in digests:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def _inherit(values: np.ndarray, parents: np.ndarray, count: int) -> np.ndarray:
    """Sums of the children's values for each of ``count`` parents; children of a parent are neighbours."""
    total = np.zeros(count, np.int64)
    if len(values):
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        total[parents[first]] = np.add.reduceat(values, first)
    return total


_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("n_ends", pa.int64()), ("ends", pa.string()),
         ("key", pa.binary()), ("parent_key", pa.binary())]
_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "words long, n_ends long, ends string, key binary, parent_key binary"
)


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, digests: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, depth by depth from the deepest.

    A node that may go on in another shard has a ``key``, and counts only what lies below its children without one; its
    ``ends`` are the ids themselves instead of their digest. ``parent_key`` names such a parent.
    """
    starts = np.cumsum(lengths) - lengths
    order, news = _sorted_order(ids, starts, lengths, digests)
    ids, lengths, starts = ids[order], lengths[order], starts[order]
    edges = [_chain(digests[starts[i] : starts[i] + lengths[i]]) for i in (0, -1)]

    def places(depth: int) -> tuple[np.ndarray, np.ndarray]:
        reach = np.flatnonzero(lengths >= depth)
        return reach, np.flatnonzero(news[depth])

    below = None  # first place, leaves, saved tokens and openness of the nodes one level deeper
    reach, first = places(len(news) - 1)
    for depth in range(len(news) - 1, -1, -1):
        n_convs, smallest = np.diff(first, append=len(reach)), np.minimum.reduceat(ids[reach], first)
        ends = np.add.reduceat((lengths[reach] == depth).astype(np.int64), first)
        size = words[starts[reach[first]] + depth - 1] if depth else np.zeros(1, np.int64)
        keys: list[bytes | None] = [None] * len(first)
        if reach[0] == 0:
            keys[0] = edges[0][depth]
        if reach[-1] == len(ids) - 1:
            keys[-1] = edges[1][depth]
        closed = np.array([k is None for k in keys])
        children = leaves = saved = np.zeros(len(first), np.int64)
        if below:
            parents = np.searchsorted(reach[first], below[0], "right") - 1
            inner = below[3]
            children = np.bincount(parents[inner], minlength=len(first))
            leaves, saved = (_inherit(v[inner], parents[inner], len(first)) for v in below[1:3])
        leaves = np.where(closed & (children == 0), 1, leaves)
        saved = saved + np.where(closed, (n_convs - 1) * size, 0)
        lists = [",".join(map(str, ids[reach[a : a + n]].tolist())) if n else "" for a, n in zip(first, ends, strict=True)]
        shown = [(hashlib.sha256(x.encode()).hexdigest() if x else NO_ENDS) if k is None else x for x, k in zip(lists, keys, strict=True)]
        if depth:
            up_reach, up_first = places(depth - 1)
            up = np.searchsorted(up_reach[up_first], reach[first], "right") - 1
            above = np.minimum.reduceat(ids[up_reach], up_first)[up]
            up_keys = {0: edges[0][depth - 1]} if up_reach[0] == 0 else {}
            if up_reach[-1] == len(ids) - 1:
                up_keys[len(up_first) - 1] = edges[1][depth - 1]
            parent_keys = [up_keys.get(u) for u in up.tolist()]
        else:
            up_reach, up_first, above, parent_keys = reach, first, np.zeros(1, np.int64), [None]
        unknown = np.array([k is not None or not depth for k in parent_keys])
        values = [smallest, np.full(len(first), depth), pa.array(above, mask=unknown), n_convs, children, leaves, saved, size, ends, shown, keys, parent_keys]
        yield pa.RecordBatch.from_arrays([pa.array(v, kind) if not isinstance(v, pa.Array) else v for v, (_, kind) in zip(values, _NODE, strict=True)], [n for n, _ in _NODE])
        below, reach, first = (reach[first], leaves, saved, closed), up_reach, up_first


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    table = table.combine_chunks()
    turns, words = (table.column(name).combine_chunks() for name in ("turns", "words"))
    lengths = np.diff(turns.offsets.to_numpy())
    digests = np.frombuffer(b"".join(turns.flatten().to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
    yield from shard_nodes(table.column("id").to_numpy(), lengths, digests, words.flatten().to_numpy(zero_copy_only=False))


def _merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes that several shards share, from all their parts: two paths for each shard."""
    if not (some := list(frames)):
        return
    parts = pd.concat(some, ignore_index=True)
    sums = dict.fromkeys(["n_convs", "n_children", "n_leaves", "saved_tokens"], "sum")
    nodes = parts.groupby("key").agg({"conv_id": "min", "depth": "first", "words": "first", "parent_key": "first", **sums})
    rows = nodes.sort_values("depth", ascending=False).to_dict("index")
    for row in rows.values():  # the deepest first, so a node is whole before its parent needs it
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if parent := rows.get(row["parent_key"]):
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = parent["conv_id"]
    merged = pd.DataFrame.from_dict(rows, "index").rename_axis("key").reset_index()
    merged["parent_conv_id"] = merged.get("parent_conv_id", pd.Series(index=merged.index)).astype("Int64")
    yield merged[["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]]


@dataclass
class _Open:
    key: bytes
    digest: "hashlib._Hash"
    empty: bool = True


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of id lists that come in several parts, sorted by key and order; one part is in memory at a time."""
    now: _Open | None = None
    names = ["key", "ends_sha256"]
    for batch in batches:
        for key, ends in zip(batch.column(0), batch.column(1), strict=True):
            key = key.as_py()
            if now is None or now.key != key:
                if now:
                    yield pa.RecordBatch.from_arrays([pa.array([now.key], pa.binary()), pa.array([now.digest.hexdigest()])], names)
                now = _Open(key, hashlib.sha256())
            now.digest.update(("" if now.empty else ",").encode() + ends.as_py().encode())
            now.empty = False
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([now.key], pa.binary()), pa.array([now.digest.hexdigest()])], names)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has the columns conv_id (a whole number), turn, role and text. Turns are taken in the order of ``turn``, null first;
    turns with the same number by their digest. A null role or text counts as empty. ``conversations`` may name further
    conv_ids, which have no turns. Rows without conv_id take no part; without any conversation there is no node.
    Other columns are not read. The turns of one conversation must fit into a task, as 30 bytes each.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (conv_id of the node without the last
    turn, null at the root), n_convs (conversations that begin so), n_children, n_leaves (nodes without children in
    the subtree, itself included), saved_tokens (words that need not be read again if each node of the subtree is read
    once) and ends_sha256 (digest of the comma-separated ascending ids of conversations that end here).
    """
    spark, folder = turns.sparkSession, new_run_folder(turns.sparkSession, "prefix-tree")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.struct("turn", _digest(F.col("role"), F.col("text")).alias("digest"), words.alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    sequence = F.sort_array(F.collect_list("t"))
    rows.where("id is not null").groupBy("id").agg(sequence.alias("t")).select("id", F.col("t.digest").alias("turns"), F.col("t.words").alias("words")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    size = paths.agg(F.count("*") + F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size / SHARD))
    paths.repartitionByRange(shards, "turns", "id").mapInArrow(_build, _NODE_SCHEMA).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    shared = nodes.where("key is not null")
    merged = "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    shared.drop("ends").repartition(1).mapInPandas(_merge, merged).write.parquet(f"{folder}/shared")
    whole = spark.read.parquet(f"{folder}/shared")
    ends = (
        shared.where("n_ends > 0")
        .select("key", "ends", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"))
        .repartition("key").sortWithinPartitions("key", "first").select("key", "ends")
        .mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = whole.join(ends, "key", "left").fillna(NO_ENDS, ["ends_sha256"]).select(columns)
    inner = nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    return top.unionByName(below.select(columns)).unionByName(inner.where("parent_key is null").select(columns))
