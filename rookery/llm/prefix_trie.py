"""The trie of prefixes that conversations share, from sorted sequences of turns.

Sorted conversations that start alike lie together, so each prefix is an interval of
them.  How many turns neighbours have in common (their LCP) says where an interval
ends: a sparse table of range minima lets every prefix search its left and right end
by itself.  Blocks of the sorted order are worked on alone; only prefixes at a block's
edge can go on in another block, and those few are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.common import written

# Turns in one block of the sorted order, a single conversation at least.
BLOCK_TURNS = 1 << 18
# Bytes of conversation ids that one row carries to the digest of a node's ends.
IDS_BYTES = 1 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ends_sha256 string, n_bytes bigint, key binary, parent_key binary, block bigint, sides int"
)


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the key and text bytes of each in order.

    Turns go by ``turn``, those without one first, then by role and text.  A null role
    or text counts as empty.  Rows without a conversation are left out.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    )
    # Texts decide between equal turns here, so that lists can hold their keys alone.
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")))
    keyed = said.select("conv_id", F.struct("turn", place, key.alias("key"), F.octet_length("text").cast("bigint").alias("n_bytes")).alias("said"))
    ordered = F.sort_array(F.collect_list("said"))
    return keyed.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["key"].alias("key"), t["n_bytes"].alias("n_bytes"))).alias("turns")
    )


def _runs(values: list) -> Iterator[tuple[int, int]]:
    start = 0
    for end in range(1, len(values) + 1):
        if end == len(values) or values[end] != values[start]:
            yield start, end
            start = end


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (sequence, conv_id) rows as few rows with many ids each."""
    for batch in batches:
        sequences, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        step = IDS_BYTES // 20
        rows = [
            (sequences[at], ids[at], min(step, end - at), ",".join(map(str, ids[at : min(at + step, end)])))
            for start, end in _runs(sequences)
            for at in range(start, end, step)
        ]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["sequence", "conv_id", "n", "ids"])


def _digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from sorted rows of joined ids, whose texts are digested as they pass."""
    own = None
    for batch in batches:
        done = []
        for sequence, first, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if own and own[0] == sequence:
                own[2] += n
                own[3].update(b"," + ids.encode())
                continue
            if own:
                done.append((*own[:3], own[3].hexdigest()))
            own = [sequence, first, n, hashlib.sha256(ids.encode())]
        if done:
            yield _sequence_rows(done)
    if own:
        yield _sequence_rows([(*own[:3], own[3].hexdigest())])


def _sequence_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in zip(*rows)], names=["sequence", "first", "n", "ends"])


def distinct_sequences(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Each distinct list of turns once: ``turns``, the least conversation that has it
    (``conv_id``), their number ``n`` and the digest of all their ids (``ends``).

    Ids are sorted and joined by many tasks, so that a sequence that a large part of
    all conversations has leaves only few rows to digest in order.
    """
    said = F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "")
    listed = written(spark, conversations.select("conv_id", "turns", F.md5(said).alias("sequence")), "turn-lists")
    ids = listed.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    joined = ids.mapInArrow(_joined_ids, "sequence string, conv_id bigint, n bigint, ids string")
    ends = (
        joined.repartition("sequence").sortWithinPartitions("sequence", "conv_id")
        .mapInArrow(_digested_ids, "sequence string, first bigint, n bigint, ends string")
    )
    return listed.join(ends.drop("sequence"), F.col("conv_id") == F.col("first")).select("conv_id", "n", "ends", "turns")


class RangeMinima:
    """A sparse table: the minimum of every run of 2 ** k values, for all k."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def over(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of ``values[start:end]``; no run is empty."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k, least in enumerate(self.levels):
            own = level == k
            out[own] = np.minimum(least[start[own]], least[end[own] - (1 << k)])
        return out

    def right_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is below ``least``, else the end."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at + (1 << k) <= len(self.levels[0]))
            at[inside[self.levels[k][at[inside]] >= least[inside]]] += 1 << k
        return at

    def left_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to ``start`` whose value is below ``least``; there is one."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at + 1 >= 1 << k)
            at[inside[self.levels[k][at[inside] + 1 - (1 << k)] >= least[inside]]] -= 1 << k
        return at


def _common_turns(keys: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The LCP of each sequence with the one before it; -1 for the first."""
    shorter = np.minimum(lengths[1:], lengths[:-1])
    place = np.arange(shorter.sum()) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    same = keys[np.repeat(offsets[1:-1], shorter) + place] == keys[np.repeat(offsets[:-2], shorter) + place]
    differs = np.flatnonzero(~same)
    of = np.repeat(np.arange(len(shorter)), shorter)[differs]
    common = shorter.copy()
    np.minimum.at(common, of, place[differs])
    return np.concatenate([[-1], common])


def _prefix_keys(keys: np.ndarray) -> list[bytes]:
    """A key of every prefix of a sequence, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    out = [running.digest()]
    for key in keys:
        running.update(key.tobytes())
        out.append(running.digest())
    return out


def block_nodes(conv: np.ndarray, n: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> dict:
    """The nodes of one block of sorted, distinct sequences, parents before children.

    Counts cover this block alone.  ``first`` and ``last`` tell the nodes that the
    block's first and last sequence start with.
    """
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    common = _common_turns(keys, lengths, offsets)
    # A sequence is the first to have the prefixes longer than what it shares with the one before.
    made = lengths - common
    node_of = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(np.arange(len(conv)), made)
    depth = np.arange(node_of[-1]) - node_of[start] + common[start] + 1
    table = RangeMinima(common)
    end = table.right_end(start + 1, depth)
    parent = np.arange(node_of[-1]) - 1
    later = np.arange(1, len(conv))
    holder = table.left_end(later, common[later])
    parent[node_of[later]] = node_of[holder] + common[later] - common[holder] - 1
    weight = np.concatenate([[0], np.cumsum(n)])
    members = weight[end] - weight[start]
    size = np.where(depth > 0, np.concatenate([sizes, [0]])[offsets[start] + depth - 1], 0)
    children = np.bincount(parent[1:], minlength=len(parent))
    # Nodes are in the order of a walk through the tree, so a subtree is a run of them.
    leaves, saved = (
        (sums := np.concatenate([[0], np.cumsum(own)]))[node_of[end]] - sums[:-1]
        for own in (children == 0, (members - 1) * size)
    )
    least = RangeMinima(conv).over(start, end)
    return {
        "conv_id": least, "depth": depth, "parent": parent, "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_bytes": saved, "n_bytes": size, "terminal": node_of[1:] - 1,
        "first": start == 0, "last": end == len(conv),
    }


def _block_rows(rows: pa.RecordBatch, block: int) -> pa.RecordBatch:
    conv, n = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("conv_id", "n"))
    turns = rows.column("turns")
    lengths = np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    keys = np.frombuffer(b"".join(flat.field("key").to_pylist()), "V16")
    nodes = block_nodes(conv, n, lengths, keys, flat.field("n_bytes").to_numpy(zero_copy_only=False))
    ends = np.full(len(nodes["depth"]), NO_ENDS, object)
    ends[nodes["terminal"]] = rows.column("ends").to_pylist()
    names = np.full(len(ends), None, object)
    names[nodes["first"]] = _prefix_keys(keys[: lengths[0]])
    names[nodes["last"]] = _prefix_keys(keys[len(keys) - lengths[-1] :])
    above = nodes["parent"]
    known = np.where(above >= 0, nodes["conv_id"][above], 0)
    return pa.record_batch([
        pa.array(nodes["conv_id"]), pa.array(nodes["depth"]), pa.array(known, mask=above < 0),
        *(pa.array(nodes[name]) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        pa.array(ends, pa.string()), pa.array(nodes["n_bytes"]), pa.array(names, pa.binary()),
        pa.array(np.where(above >= 0, names[above], None), pa.binary()), pa.array(np.full(len(ends), block)),
        pa.array((nodes["first"] + 2 * nodes["last"]).astype(np.int32)),
    ], names=[field.split()[0] for field in NODES.split(", ")])


def _nodes_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    held, n_turns = [], 0
    for batch in batches:
        counts = np.diff(batch.column("turns").offsets.to_numpy())
        start = 0
        for row, count in enumerate(counts.tolist()):
            if n_turns and n_turns + count + 1 > BLOCK_TURNS:
                held.append(batch.slice(start, row - start))
                yield _block_rows(_together(held), block)
                held, n_turns, start, block = [], 0, row, block + 1
            n_turns += count + 1
        held.append(batch.slice(start))
    if n_turns:
        yield _block_rows(_together(held), block)


def _together(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _shared_nodes(edges: DataFrame) -> DataFrame:
    """Prefixes at the edges of blocks, added up over the blocks that have them.

    A prefix in q blocks was counted q times by what is above it: its saved bytes lack
    q - 1 copies, its parent has q - 1 children too many, and where it looked childless
    it is no leaf.  What a subtree lacks is summed along the sequences at the edges.
    """
    whole = edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"),
        (F.count(F.lit(1)) - 1).alias("more"), F.max("n_bytes").alias("n_bytes"),
        F.count_if(F.col("n_children") == 0).alias("childless"),
    )
    shared = whole.where("more > 0")
    paths = edges.select(
        "key", "depth", "block", F.explode(F.expr("filter(array(1, 2), s -> sides & s <> 0)")).alias("side")
    ).join(shared.select("key", (F.col("more") * F.col("n_bytes")).alias("saved"), "childless"), "key")
    once = F.row_number().over(Window.partitionBy("key").orderBy("block", "side")) == 1
    below = Window.partitionBy("block", "side").orderBy(F.desc("depth"))
    lacking = (
        paths.withColumn("once", once)
        .select("key", *(F.sum(F.when(F.col("once"), F.col(x)).otherwise(0)).over(below).alias(x) for x in ("saved", "childless")))
        .groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("childless").alias("no_leaves"))
    )
    twice = shared.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.sum("more").alias("twice"))
    return (
        whole.join(lacking, "key", "left").join(twice, "key", "left").na.fill(0, ["saved", "no_leaves", "twice"])
        .select(
            "conv_id", "depth", "key", "parent_key", "n_convs", (F.col("n_children") - F.col("twice")).alias("n_children"),
            (F.col("n_leaves") - F.col("no_leaves")).alias("n_leaves"),
            (F.col("saved_bytes") + F.col("saved")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )


def prefix_nodes(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations' turns, the empty prefix included.

    ``conversations`` has one row per ``conv_id`` with its ``turns`` (see
    :func:`turn_lists`); a list without turns belongs to the root alone.  A node is
    named by its least member ``conv_id`` and its ``depth``.  ``n_convs`` are the
    conversations that start with it, ``n_children`` the prefixes one turn longer,
    ``n_leaves`` the childless nodes from it down, ``saved_bytes`` the text bytes that
    storing every turn of the subtree once saves, and ``ends_sha256`` the digest of the
    ids that end there.  No conversations give no nodes.
    """
    sequences = written(spark, distinct_sequences(spark, conversations), "sequences")
    ordered = sequences.repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = written(spark, ordered.mapInArrow(_nodes_of_blocks, NODES), "nodes")
    edges = written(spark, _shared_nodes(nodes.where("key IS NOT NULL")), "edge-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    inner = nodes.where("key IS NULL").select(*columns, "parent_key")
    every = inner.unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns, "parent_key"))
    above = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return every.join(above, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id")
    ).select(*columns)
