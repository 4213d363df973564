"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from seekframe.sources import storage


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before, and every later reader sees the same rows.
    """
    path = storage.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return to the system what Arrow and the C library keep for reuse."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def lean(work: Callable) -> Callable:
    """``work`` on Arrow batches; the worker gives back the memory it keeps for
    reuse after each batch and at the end.  Workers stay for later tasks, and
    idle ones would hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                del batch
                give_back_memory()

        yield from work(each())
        give_back_memory()

    return run


def bound_batches(spark: SparkSession) -> None:
    """Send fewer rows of text to a worker at a time, unless the session already says how many."""
    if spark.conf.get(BATCH_ROWS) == "10000":  # Spark's own number
        spark.conf.set(BATCH_ROWS, "4000")


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


#: Keys with at least this part of all rows are joined by broadcast; there are no more of them than this.
HOT_KEYS = 4096


def join_facts(rows: DataFrame, facts: DataFrame, key: str, times: str) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has a row for each key and in
    ``times`` how many rows have it.

    Keys that many rows share would meet in one task of a shuffle.  At most
    HOT_KEYS keys can each hold a share of 1 / HOT_KEYS of the rows, so those
    are broadcast and their rows stay where they are.
    """
    facts = saved(facts, "facts")
    total = facts.agg(F.coalesce(F.sum(times), F.lit(0))).first()[0]
    is_hot = F.col(times) * HOT_KEYS >= total
    hot = F.broadcast(facts.where(is_hot))
    rest = rows.join(hot, key, "left_anti").join(facts.where(~is_hot), key, "left")
    return rows.join(hot, key).unionByName(rest)


def shared_file(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path as Spark writes it, and the path in it."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            uri = "s3://" + uri.removeprefix(scheme)
    return pafs.FileSystem.from_uri(uri)
