"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into ``slices`` of their components, and tasks see one slice
at a time, so a local score is a part of the whole.

1. Every slice gathers its ``k`` highest local scores of each query.  The
   whole scores of these candidates are worked out; the k-th best of them is a
   safe cutoff, since the answer cannot be worse.
2. A whole score reaches the cutoff only if one of its parts reaches the
   cutoff divided by the number of slices.  That threshold goes to all tasks,
   which look at every entry that reaches it.  Each part carries the row's other
   parts in one byte a component; an entry is returned unless these show that
   the whole score stays below the cutoff, so few beyond the answer are.
3. The whole scores of those entries are worked out and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from seekframe.llm.tables import saved

PAIRS = "query bigint, id bigint"
#: Below every score, and with a negative that int64 can hold.
LOWEST = -np.iinfo(np.int64).max


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer ``a @ b.T``."""
    size = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64) if size < 1 << 53 else a @ b.T


def part_of(number: int, width: int, slices: int) -> Column:
    """One slice of ``v``, and the others rounded to multiples of ``step``."""
    part = F.slice("v", number * width + 1, width)
    rest = F.concat(F.slice("v", 1, number * width), F.slice("v", (number + 1) * width + 1, (slices - number - 1) * width))
    step = F.greatest(F.lit(1.0), F.array_max(F.transform(rest, lambda x: F.abs(x.cast("double")))) / 127) if slices > 1 else F.lit(1.0)
    return F.struct(part.alias("part"), F.transform(rest, lambda x: F.round(x / step).cast("tinyint")).alias("rest"), step.alias("step"))


def top_k(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding", scale: int = 1024, k: int = 10, slices: int = 2, block: int = 2048) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows of highest inner
    product: ``query_id``, ``rank`` from 1, ``key``, ``score``.

    A component x counts as floor(``scale`` * x); scores are integers.  A row
    is never its own result; equal scores go to the smaller key; a query with
    fewer than ``k`` other rows gets them all.  A table without a row to ask for
    gives no rows.  Vectors that are null or hold a
    null, infinite or NaN component take no part; a shorter vector counts as
    filled up with zeros.  ``key`` is a unique integer.

    Queries are taken in blocks of about ``block``, each against all rows.
    """
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).where(sound)
    rows = saved(rows.withColumn("v", F.transform("v", lambda x: F.floor(scale * x).cast("bigint"))), "vectors")
    size, queries = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count_if("asks")).first()
    width, blocks = max(1, -(-size // slices)), max(1, math.ceil(queries / block))
    filled = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), width * slices)), 1, width * slices)
    # of equal vectors only the first k + 1 can be results, a query itself being one of them
    same = Window.partitionBy("v").orderBy("id")
    held = saved(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).select("id", filled.alias("v")), "vectors")
    parts = held.select("id", F.posexplode(F.array(*(part_of(i, width, slices) for i in range(slices)))).alias("slice", "of")).select("id", "slice", "of.*")
    parts = saved(parts.repartition("slice", F.pmod("id", F.lit(64))), "vectors")
    out = []
    for number in range(blocks):
        asked = rows.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).select("id", filled.alias("v")).toArrow()
        ids = np.asarray(asked.column("id"))
        out.append(answers(held, parts, ids, np.asarray(asked.column("v").combine_chunks().flatten()).reshape(len(ids), width * slices), k, slices, width))
    found = out[0]
    for more in out[1:]:
        found = found.union(more)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")


def answers(held: DataFrame, parts: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int, slices: int, width: int) -> DataFrame:
    """The three phases for one block of queries."""
    context = held.sparkSession.sparkContext
    queries = context.broadcast((ids, asked))

    def local(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Slice, keys and local scores (a row for each query) of a batch, and which of its rows they are."""
        part = np.asarray(batch.column(2).flatten()).reshape(batch.num_rows, width)
        for i in np.unique(np.asarray(batch.column(1))).tolist():
            mine = np.asarray(batch.column(1)) == i
            yield i, np.asarray(batch.column(0))[mine], product(queries.value[1][:, i * width : (i + 1) * width], part[mine]), mine

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, keys, scores, _ in local(batch):
                scores = np.where(keys == queries.value[0][:, None], LOWEST, scores)
                keys = np.broadcast_to(keys, scores.shape)
                if i in best:
                    keys, scores = (np.hstack(x) for x in zip(best[i], (keys, scores)))
                first = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
                best[i] = np.take_along_axis(keys, first, 1), np.take_along_axis(scores, first, 1)
        for i, (keys, scores) in best.items():
            real = scores > LOWEST
            query = np.broadcast_to(queries.value[0][:, None], keys.shape)[real]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(keys[real]), pa.array(np.full(len(query), i)), pa.array(scores[real])], ["query", "id", "slice", "score"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole scores of (query, id, v)."""
        order = np.argsort(queries.value[0])
        for batch in batches:
            if batch.num_rows:
                own = queries.value[1][order[np.searchsorted(queries.value[0][order], np.asarray(batch.column(0)))]]
                other = np.asarray(batch.column(2).flatten()).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((own * other).sum(axis=1))], ["query", "id", "score"])

    def ranked(pairs: DataFrame) -> DataFrame:
        scored = pairs.join(held, "id").select("query", "id", "v").mapInArrow(resolve, f"{PAIRS}, score bigint")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    of_slice = Window.partitionBy("query", "slice").orderBy(F.desc("score"), "id")
    gathered = parts.mapInArrow(highest, f"{PAIRS}, slice bigint, score bigint")
    first = gathered.withColumn("place", F.row_number().over(of_slice)).where(F.col("place") <= k).select("query", "id").distinct()
    cutoffs = ranked(first).where(F.col("rank") == k).select("query", "score").toArrow()  # one row a query of the block
    cutoff = np.full(len(ids), LOWEST)  # stays for queries with fewer than k other rows, which get them all
    order = np.argsort(ids)
    cutoff[order[np.searchsorted(ids[order], np.asarray(cutoffs.column("query")))]] = np.asarray(cutoffs.column("score"))
    cutoff_of = context.broadcast(cutoff)
    least = context.broadcast(np.where(cutoff == LOWEST, LOWEST, -(-cutoff // slices)))  # rounded up: local scores are integers

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, keys, scores, mine in local(batch):
                query, at = np.nonzero((scores >= least.value[:, None]) & (keys != queries.value[0][:, None]))
                others = np.delete(queries.value[1], slice(i * width, (i + 1) * width), axis=1).astype(float)
                rest = np.asarray(batch.column(3).flatten()).reshape(batch.num_rows, -1)[mine].astype(float)
                step = np.asarray(batch.column(4))[mine]
                # each component is off by half a step at most; one more for rounding
                most = scores + (others @ rest.T + 0.51 * np.abs(others).sum(axis=1)[:, None]) * step + 1
                may = most[query, at] >= cutoff_of.value[query]
                yield pa.RecordBatch.from_arrays([pa.array(queries.value[0][query[may]]), pa.array(keys[at[may]])], ["query", "id"])

    return ranked(parts.mapInArrow(sufficient, PAIRS).distinct())
