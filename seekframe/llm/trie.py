"""Prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns.
A node's totals tell how much of a corpus repeats under it, for instance how
many tokens a cache of prefixes saves.

1. Turns are sorted over all tasks, and each gets a hash of its conversation up
   to there.  Turns with equal hashes are one node.
2. Parallel tree contraction adds up the subtrees.  A round *rakes* all leaves,
   whose totals go to their parents, and *compresses* chains of nodes with one
   child by taking out every other one.  The number of rounds grows with the
   logarithm of the tree's size, also for one very long conversation.
3. The nodes taken out of chains are put back: each knows the node below it and
   what lay between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from seekframe.llm import bytehash
from seekframe.llm.tables import join_facts, saved

#: Two hashes of 64 bits, each with a base of its own, tell nodes apart.
BASES = np.array([bytehash.BASE, 0xD6E8FEB86659FD93], np.uint64)
LONGS = ("before_a", "before_b", "path_a", "path_b")


def power(places: np.ndarray) -> np.ndarray:
    """The bases to the power of each place, modulo 2^64: one row a place."""
    return np.power(BASES, places.astype(np.uint64)[:, None])


def node_names(sums: np.ndarray, depths: np.ndarray) -> pa.Array:
    """16 bytes for each prefix."""
    held = np.column_stack([bytehash.mix(sums[:, 0] + depths.astype(np.uint64)), sums[:, 1]])
    return pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer((np.arange(len(held) + 1) * 16).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(held))])


ROOT = node_names(np.zeros((1, 2), np.uint64), np.zeros(1))[0].as_py()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) in the order of
    their conversations: ``conv_id``, ``place`` from 1, ``role``, ``text``, and
    the nodes ``node`` and ``parent`` of the conversation with and without the turn.

    Turns without a number come first, those with the same one by role and
    text.  A null role or text is empty; rows without ``conv_id`` are left out.
    A conversation may span many tasks: each numbers its own part, and one row
    a task tells the next ones how far the conversation had got.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("bigint").alias("turn"), text("role"), text("text"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", "role", "text", F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"))
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("part", T.IntegerType()), *(T.StructField(n, T.LongType()) for n in ("place", *LONGS))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done, total = None, 0, np.zeros(2, np.uint64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0)
            new = np.concatenate([[conv[0] != last], np.asarray(pc.not_equal(conv[1:], conv[:-1]))]).astype(bool)
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            going_on = ~np.logical_or.accumulate(new)  # rows of the conversation that the last batch ended with
            place = np.arange(len(new)) - start + np.where(going_on, done, 0)
            turn = np.column_stack([np.asarray(batch.column(i)).view(np.uint64) for i in (3, 4)]) * power(place)
            sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(turn, axis=0, dtype=np.uint64)])
            offset = np.where(going_on[:, None], total, np.uint64(0)) - sums[start]
            before, path = sums[:-1] + offset, sums[1:] + offset
            last, done, total = conv[-1], int(place[-1]) + 1, path[-1]
            longs = [pa.array(np.ascontiguousarray(x[:, i]).view(np.int64)) for x in (before, path) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.full(len(new), part, np.int32)), pa.array(place + 1), *longs], schema.names)

    numbered = saved(rows.mapInArrow(number, schema), "turns")
    ends = numbered.groupBy("part").agg(F.max(F.struct("conv_id", "place", "path_a", "path_b")).alias("end")).orderBy("part").collect()  # one row a task
    carried, state = {}, None
    for row in ends:
        conv, n, a, b = row["end"]
        carried[row["part"]] = state
        total = np.array([a, b], np.int64).view(np.uint64)
        if state and state[0] == conv:
            total = state[2] + power(np.array([state[1]]))[0] * total
            n += state[1]
        state = conv, n, total
    final = T.StructType([*schema.fields[:1], schema["place"], *schema.fields[1:3], T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.array(batch.column(4))
            before, path = (np.column_stack([np.asarray(batch.column(i)).view(np.uint64) for i in two]) for two in ((5, 6), (7, 8)))
            for part in np.unique(np.asarray(batch.column(3))).tolist():
                if carried[part]:
                    conv, n, total = carried[part]
                    more = np.asarray(pc.equal(batch.column(0), pa.scalar(conv, batch.column(0).type))) & (np.asarray(batch.column(3)) == part)
                    scale = power(np.array([n]))
                    place[more] += n
                    before[more], path[more] = total + scale * before[more], total + scale * path[more]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(place), *batch.columns[1:3], node_names(path, place), node_names(before, place - 1)], final.names)

    return numbered.mapInArrow(join, final)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """For each row of ``nodes`` (``node``, ``parent``, ``depth``, ``children``,
    ``weight``), how many leaves its subtree has and the sum of its weights:
    ``node``, ``leaves``, ``total``.  The root has no parent and depth 0."""
    zero = F.lit(0).cast("bigint")
    # up_* is added to a node's totals on their way to its parent, for nodes taken out between them
    active = nodes.select(
        "node", "parent", "depth", F.greatest(F.lit(0), F.col("depth") - 1).alias("parent_depth"), "children", F.when(F.col("children") == 0, 1).otherwise(0).cast("bigint").alias("leaves"),
        F.col("weight").alias("total"), zero.alias("up_leaves"), zero.alias("up_total"), F.lit(None).cast("struct<node: binary, leaves: bigint, total: bigint>").alias("over"))
    raked, chained, bit = [], [], 0
    bits = max(1, int(nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]).bit_length())
    while True:
        leaves = active.where("children = 0")
        raked.append(leaves.select("node", "leaves", "total"))
        given = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("raked"), F.sum(F.col("leaves") + F.col("up_leaves")).alias("new_leaves"), F.sum(F.col("total") + F.col("up_total")).alias("new_total"))
        plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        rest = active.where("children > 0").join(given, "node", "left").select(
            "node", "parent", "depth", "parent_depth", (F.col("children") - F.coalesce("raked", F.lit(0))).alias("children"),
            plus("leaves", "new_leaves"), plus("total", "new_total"), "up_leaves", "up_total")
        # a node leaves its chain if this bit of its depth is set and that of its parent's is not, so its neighbours stay
        has_bit = lambda c: F.col(c).bitwiseAND(F.lit(1 << bit % bits)) != 0
        leaves_chain = (F.col("children") == 1) & F.col("parent").isNotNull() & has_bit("depth") & ~has_bit("parent_depth")
        out = rest.where(leaves_chain).select(
            F.col("node").alias("parent"), F.col("parent").alias("above"), F.col("parent_depth").alias("above_depth"), F.col("leaves").alias("own_leaves"), F.col("total").alias("own_total"),
            (F.col("leaves") + F.col("up_leaves")).alias("out_leaves"), (F.col("total") + F.col("up_total")).alias("out_total"))
        taken = F.col("above").isNotNull()
        active = saved(rest.where(~leaves_chain).join(out, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "depth", F.coalesce("above_depth", "parent_depth").alias("parent_depth"), "children", "leaves", "total",
            plus("up_leaves", "out_leaves"), plus("up_total", "out_total"),
            F.when(taken, F.struct(F.col("parent").alias("node"), (F.col("own_leaves") + F.col("up_leaves")).alias("leaves"), (F.col("own_total") + F.col("up_total")).alias("total"))).alias("over")), "contracted")
        if active.isEmpty():
            break
        chained.append(active.where("over IS NOT NULL").select("over.*", F.col("node").alias("below")))
        bit += 1
    found = saved(reduce(DataFrame.union, raked), "subtrees")
    if not chained:
        return found
    waiting = saved(reduce(DataFrame.union, chained), "chains")
    further = lambda: waiting.select(F.col("node").alias("below"), F.col("leaves").alias("more_leaves"), F.col("total").alias("more_total"), F.col("below").alias("next"))
    while not waiting.join(further(), "below", "left_semi").isEmpty():  # each step doubles how far a node looks down
        waiting = saved(waiting.join(further(), "below", "left").select("node", plus("leaves", "more_leaves"), plus("total", "more_total"), F.coalesce("next", "below").alias("below")), "chains")
    below = found.select(F.col("node").alias("below"), F.col("leaves").alias("more_leaves"), F.col("total").alias("more_total"))
    return found.union(waiting.join(below, "below").select("node", F.col("leaves") + F.col("more_leaves"), F.col("total") + F.col("more_total")))


def joined_ids(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``.

    Ids are first joined piece by piece wherever they are, so the task that
    works out a node's digest reads a few long texts one after the other and
    never holds them together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, ids = batch.column(0), batch.column(1)
            if batch.num_rows:
                edges = [0, *(np.flatnonzero(np.asarray(pc.not_equal(node[1:], node[:-1]))) + 1).tolist(), len(ids)]
                held = ids.to_pylist()
                texts = [",".join(map(str, held[a:b])) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([node.take(pa.array(edges[:-1])), ids.take(pa.array(edges[:-1])), pa.array(texts)], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            nodes, texts = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != now:
                    if now is not None:
                        nodes.append(now)
                        texts.append(state.hexdigest())
                    now, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(texts, pa.string())], ["node", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    kind = T.StructType([T.StructField("node", T.BinaryType()), T.StructField("first", rows.schema["conv_id"].dataType), T.StructField("ids", T.StringType())])
    packed = rows.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(pack, kind)
    return packed.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, *, tokens: Column | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included:

    * ``conv_id``, the smallest conversation that begins so, and ``depth``, its
      number of turns; together they name the node;
    * ``parent_conv_id``, the same for the node above (null for the root);
    * ``n_convs``, conversations that begin so, and ``n_children``;
    * ``n_leaves``, nodes without children in its subtree, itself included;
    * ``saved_tokens``: over its subtree, the tokens of each node's last turn
      times the conversations that share it beyond the first;
    * ``ends_sha256``, a digest of the conversations that end here, ascending
      and joined by commas.

    Tokens are those of ``tokens``, a column over ``text``, or else code points.
    ``conversations`` may list ids (``conv_id``) that have no turns; they end at
    the root.  Order and odd rows are as in :func:`ordered_turns`; a repeated
    row is a turn of its own.  Without any conversation there are no nodes.
    """
    paths = saved(ordered_turns(turns).select("conv_id", F.col("place").alias("depth"), "node", "parent", (F.length("text") if tokens is None else tokens).cast("bigint").alias("tokens")), "paths")
    whole = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        whole = conversations.select(F.col("conv_id").cast(paths.schema["conv_id"].dataType)).where("conv_id IS NOT NULL").distinct().join(whole, "conv_id", "full")
    whole = saved(whole.select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "conversations")
    inner = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("tokens").alias("tokens"))
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("binary").alias("parent"), "n_convs", F.lit(0).cast("bigint").alias("tokens"))
    nodes = saved(inner.unionByName(root), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    totals = subtree_totals(nodes.select("node", "parent", "depth", F.col("n_children").alias("children"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("weight")))
    named = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    above = join_facts(nodes.where("parent IS NOT NULL").select("node", "parent"), named, "parent", "n_children").select("node", "parent_conv_id")
    full = nodes.join(totals, "node").join(above, "node", "left").join(joined_ids(whole), "node", "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("total").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
