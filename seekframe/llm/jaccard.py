"""Exact Jaccard join of documents by their word shingles, as groups of linked documents.

Documents are points in the metric space of Jaccard distance.  The join

1. keeps one document of each set of equal shingle sets;
2. gathers documents into regions around pivots.  Unrelated texts all lie at
   distance one from each other, so no fixed set of pivots parts them; a pivot
   is therefore the most typical of the documents that share a *rare* shingle.
   Two linked documents differ in a bounded share of their shingles, so they
   must share one among that many of their rarest: replicating a document to
   the regions of those few shingles loses no link;
3. drops members that cannot link to any other of their region: the parities
   of shingle counts, one or two bits a shingle, differ in no more places than
   the sets do.  Possible links part a region into clusters;
4. gathers the members left that possible links connect, over all regions:
   near copies meet in many regions, and each set is then sent once.  Long
   chains of them stay apart by region;
5. compares them by their differences from a pivot and returns a spanning
   forest of the links, never all pairs.

What is too large for a task, in steps 3 and 5, is dealt into blocks, and each
pair of blocks is a task.  So memory is bounded, and the work for a very large
group of similar texts is spread.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from seekframe.llm import bytehash
from seekframe.llm.components import connected_components
from seekframe.llm.tables import bound_batches, lean, saved

#: Words are separated by a space and the characters 9 to 13.
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Shingles are counted in so many cells (a power of two) to tell common ones from rare ones.
CELL_BITS = 18
#: Parities kept of each document at least; of longer ones one or two for each shingle.
PARITIES = 256
#: Members that one task compares at once, by their parities and by their shingles.
POSSIBLE_MEMBERS = 40_000
REGION_MEMBERS = 10_000
#: Shingles that one task compares at once; it needs about 60 bytes for each, or 100 MB.
REGION_SHINGLES = 1_600_000
#: Parities take less than a hundredth of that memory.
PARITY_SHARE = 32
#: Connected members are compared together up to so many times what a task takes, beyond it by region.
CHAIN = 8


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than
    ``width`` words has its whole sequence as one shingle."""
    for block in bytehash.text_blocks(column):
        found = bytehash.words(block, SEPARATOR)
        full = bytehash.windows(found.hash, width)
        for a, b in zip(found.of_text.tolist(), found.of_text[1:].tolist()):
            yield np.unique(full[a : b - width + 1]) if b - a >= width else bytehash.windows(found.hash[a:b], b - a) if b > a else full[:0]


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Documents' shingles by cell, over all documents.  Tasks send a table of
    fixed size each, and these are added up in two levels."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for found in shingle_sets(batch.column(1), width):
                np.add.at(total, cells(found), 1)
        for i, part in enumerate(np.split(total, parts)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": [part.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << CELL_BITS) // parts, np.uint64)
        for x in table.column("counts"):
            held = np.frombuffer(x.as_buffer(), np.uint8)
            total += held.view(np.uint32 if held.size == 4 * total.size else np.uint64)
        return pa.table({"part": table.column("part")[:1].cast(pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    counted = texts.mapInArrow(lean(count), schema).withColumn("share", F.spark_partition_id() % 32)
    added = counted.groupBy("part", "share").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    total = np.zeros((parts, (1 << CELL_BITS) // parts), np.uint64)
    for row in added.collect():  # one row a part
        total[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return total.reshape(-1)


def rarest(shingles: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` shingles in one order for all documents, rare ones first."""
    common = counts[cells(shingles)]
    if n < len(shingles):
        near = np.flatnonzero(common <= np.partition(common, n - 1)[n - 1])
        shingles, common = shingles[near], common[near]
    return shingles[np.lexsort((shingles, common))[:n]]


def parities(shingles: np.ndarray) -> bytes:
    """For each cell of a power of two, whether it holds an odd number of shingles."""
    size = max(PARITIES, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def connect(group: np.ndarray, members: np.ndarray) -> None:
    """Make the groups of ``members`` one, named by its first member."""
    joined = np.unique(group[members])
    if len(joined) > 1:
        group[np.isin(group, joined)] = joined[0]


def possible_members(table: pa.Table, percent: int) -> pa.Table:
    """Members of a region that may link to another one, by sizes and parities,
    and the first member that such links connect each with (``near``)."""
    size = np.asarray(table.column("n"))
    held = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("parities")]
    words, group = np.array([len(x) for x in held]), np.arange(len(size))
    by_size = np.argsort(size, kind="stable")
    for level in np.unique(words).tolist():
        at = by_size[words[by_size] >= level]
        # halves of a larger table, added up, are the smaller table
        bits = np.stack([np.bitwise_xor.reduce(held[i].reshape(-1, level), axis=0) for i in at.tolist()])
        # linked sets are of similar size
        first = np.searchsorted(100 * size[at], percent * size[at], "left")
        last = np.searchsorted(percent * size[at], 100 * size[at], "right")
        for place in np.flatnonzero(words[at] == level).tolist():
            near = slice(first[place], last[place])
            apart = np.bitwise_count(bits[near] ^ bits[place]).sum(axis=1, dtype=np.int64)
            connect(group, at[near][apart * (100 + percent) <= (100 - percent) * (size[at[near]] + size[at[place]])])
    near = table.column("doc").take(pa.array(group))
    return table.select(["pivot", "doc", "n"]).append_column("near", near).filter(pa.array(np.bincount(group)[group] > 1))


def region_links(table: pa.Table, percent: int) -> pa.Table:
    """Spanning forest of the links among the documents of one region.

    Linked sets are of similar size, so members are compared in windows of
    sizes; windows overlap, and each link lies in one of them."""
    keys, sets = table.column("doc").combine_chunks(), [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    size, group = np.array([len(x) for x in sets]), np.arange(len(sets))
    order, begin = np.argsort(size, kind="stable"), 0
    ranked = size[order]
    while begin < len(sets):
        end = int(np.searchsorted(ranked * percent**2, 10_000 * ranked[begin], "right"))
        link_window(order[begin:end], sets, size, group, percent)
        if end == len(sets):
            break
        begin = int(np.searchsorted(ranked * percent, 100 * ranked[begin], "right"))
    moved = np.flatnonzero(group != np.arange(len(sets)))
    return pa.table({"a": keys.take(pa.array(moved)), "b": keys.take(pa.array(group[moved]))})


def link_window(members: np.ndarray, sets: list[np.ndarray], size: np.ndarray, group: np.ndarray, percent: int) -> None:
    """Connect the linked ``members`` in ``group``, by their differences from the
    one of middle size, or from the empty set if that is nearer to them."""
    pivot, size = sets[members[len(members) // 2]], size[members]
    apart = [np.setxor1d(sets[i], pivot, assume_unique=True) for i in members.tolist()]
    if sum(map(len, apart)) > size.sum():
        apart = [sets[i] for i in members.tolist()]
    far = np.array([len(x) for x in apart])
    ends, flat = np.cumsum(far), np.concatenate(apart)
    del apart
    order = np.argsort(flat)
    flat = flat[order]
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]])) if len(flat) else np.zeros(0, np.int64)
    del flat
    count = np.diff(first, append=len(order))
    element = np.empty(len(order), np.int32)
    element[order] = np.repeat(np.arange(len(first), dtype=np.int32), count)
    holders = np.repeat(np.arange(len(members), dtype=np.int32), far)[order]
    del order
    for i, own in enumerate(np.split(element, ends[:-1])):
        many = count[own]
        place = np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(holders[place], minlength=len(members))
        both = (size[i] + size - (far[i] + far - 2 * shared)) // 2
        connect(group, members[100 * both >= percent * (size[i] + size - both)])


def similar_documents(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Groups of documents connected by links, where two documents link if
    their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Words are separated by white space; A-Z is lower-cased.

    Returns, for each row of ``docs``: ``key``; ``n_shingles``, the size of its
    set; ``component_id``, the smallest key it is connected with, itself
    included.  ``key`` must be unique.  A document without words (or with a
    null text) has no shingles and is alone.  Other columns are ignored.

    ``region_shingles`` bounds what one task compares at once.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    context, kind = docs.sparkSession.sparkContext, docs.schema[key].dataType
    bound_batches(docs.sparkSession)
    counts = context.broadcast(count_shingles(texts, width))
    schema = T.StructType([
        T.StructField("doc", kind), T.StructField("n", T.LongType()), T.StructField("same", T.BinaryType()),
        T.StructField("common", T.LongType()), T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("parities", T.BinaryType()),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, common, rare, odd = [], [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                # |x - y| <= (1 - s) |x| for a linked y, so x and y share one of so many
                first = rarest(found, counts.value, len(found) * (100 - percent) // 100 + 1) if len(found) else found
                n.append(len(found))
                places = bytehash.powers(len(found))[0][: len(found)]
                same.append(np.array([(found * places).sum(), bytehash.mix(found).sum()], np.uint64).tobytes() if len(found) else None)
                common.append(int(counts.value[cells(first[:1])][0]) if len(found) else 0)
                rare.append(first.view(np.int64))
                odd.append(parities(found))
            columns = [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(common, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(odd, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    described = saved(texts.mapInArrow(lean(describe), schema), "shingles")
    classes = described.where("n > 0").groupBy("same").agg(F.min("doc").alias("doc"))
    entries = described.join(classes.select("doc"), "doc").select("doc", "n", "common", F.explode("rare").alias("shingle"))
    edge = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    member = T.StructType([T.StructField("pivot", kind), T.StructField("doc", kind), T.StructField("n", T.LongType()), T.StructField("near", kind)])
    pivots = entries.groupBy("shingle").agg(F.count("*").alias("members"), F.min(F.struct(-F.col("common"), -F.col("n"), "doc"))["doc"].alias("pivot")).where("members > 1")
    regions = saved(entries.join(pivots, "shingle").select("pivot", "doc", "n").distinct(), "regions")
    known = in_blocks(regions, PARITY_SHARE * region_shingles, POSSIBLE_MEMBERS).join(described.select("doc", "parities"), "doc")
    members = saved(known.groupBy("pivot", "part").applyInArrow(lambda table: possible_members(table, percent), member), "regions")
    alike = saved(in_blocks(joined_regions(members, region_shingles), region_shingles, REGION_MEMBERS), "regions")
    compared = alike.join(sets_of(texts, alike.select("doc"), width), "doc").select("pivot", "part", "doc", "shingles")
    groups = connected_components(compared.groupBy("pivot", "part").applyInArrow(lambda table: region_links(table, percent), edge))
    of_class = classes.join(groups, F.col("doc") == F.col("node"), "left").select("same", F.coalesce("component", "doc").alias("component"))
    return described.join(of_class, "same", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def loads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pivot").agg(F.sum("n").alias("load"), F.count("*").alias("members"))


def in_blocks(rows: DataFrame, shingles: int, members: int) -> DataFrame:
    """``pivot, part, doc, n``: rows by pivot, in parts that a task can take.

    A pivot with more ``shingles`` or ``members`` is dealt into blocks of half
    that size, and a part holds two of them: any two rows meet in a part."""
    share = F.ceil(2 * F.greatest(F.col("load") / shingles, F.col("members") / members))
    blocks = loads(rows).where((F.col("members") > 2) & (share > 2)).select("pivot", F.least("members", share).alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    part = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    return rows.join(blocks, "pivot", "left").select("pivot", F.explode(part).alias("part"), "doc", "n")


def joined_regions(members: DataFrame, region_shingles: int) -> DataFrame:
    """``pivot, doc, n``: members by the possible links that connect them over
    all regions; those of long chains by the links within their region."""
    groups = connected_components(members.select("near", "doc")).select(F.col("node").alias("doc"), "component")
    named = members.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    joined = named.select(F.col("component").alias("pivot"), "doc", "n").distinct()
    chains = loads(joined).where((F.col("load") > CHAIN * region_shingles) | (F.col("members") > CHAIN * REGION_MEMBERS)).select("pivot")
    apart = named.join(chains.withColumnRenamed("pivot", "component"), "component", "left_semi")
    return joined.join(chains, "pivot", "left_anti").union(apart.select(F.col("near").alias("pivot"), "doc", "n").distinct())


def sets_of(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets of (at least) the ``wanted`` documents.  A bitmap of
    hashed keys, of 32 MB at most, keeps the others' texts out of the shuffle."""
    wanted = wanted.distinct()
    bits = min(28, max(15, math.ceil(math.log2(64 * wanted.count() + 1))))
    slot = F.pmod(F.xxhash64("doc"), F.lit(1 << bits))
    rows = wanted.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect()
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in rows:
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column(2))
            batch = batch.filter(pa.array((known.value[at >> 3] >> (at & 7)) & 1 == 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1), width)], pa.binary())], ["doc", "shingles"])

    return texts.select("doc", "text", slot.alias("slot")).mapInArrow(lean(keep), T.StructType([texts.schema["doc"], T.StructField("shingles", T.BinaryType())]))


def one_of_each_group(docs: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """Rows of ``docs``, unchanged, whose key is the smallest of their group.

    Of rows with the same key one stays; rows without a key all stay."""
    named = docs.where(F.col(key).isNotNull())
    first = similar_documents(named, key=key, **options).where(F.col(key) == F.col("component_id")).select(key)
    kept = named.join(first, key, "left_semi")
    repeated = named.groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").union(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.union(docs.where(F.col(key).isNull()))
