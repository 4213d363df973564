"""Resumable backfill: copy source rows into a search table page by page.

The job copies the source rows with a key above the saved cursor, in pages of
``page_size`` rows in key order, and saves the highest key of each page as a
cursor.

1. One pass over the key column ranks the keys, which numbers the pages.
2. Pages are written side by side, a folder each, named after the cursor it
   starts from and the key it ends at.  A run reads the source once for every
   ``pages_at_once`` pages, and then only their range of keys, whatever the
   page size.
3. Once written, pages are entered in a log beside the table, and their cursors
   are saved in page order.

A page counts once it is in the log, so after a stop at any point

* a restart continues from the last saved cursor;
* pages whose cursors were not saved are found in the log and not copied twice;
* folders that a failed run left behind are not read.

A page that does not move the cursor forward stops the job with an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seekframe.operators.search import rank_all
from seekframe.sources.cursors import CursorLog
from seekframe.sources.storage import FileSystem, write_once

PAGE_LOG = "after string, attempt string, last_key bigint, run_ends_at bigint"


class CursorDidNotAdvance(RuntimeError):
    """A page's highest key is not above the cursor it started from."""


def _log_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}_pages"


def _name(cursor: int | None) -> str:
    return "start" if cursor is None else str(cursor)


def page_log(spark: SparkSession, table_root: str) -> DataFrame:
    """Pages copied so far: the cursor each starts after, its folder, its last
    key and that of the last page written with it."""
    path = _log_path(table_root)
    return spark.read.schema(PAGE_LOG).parquet(path) if FileSystem(spark).exists(path) else spark.createDataFrame([], PAGE_LOG)


def _copied_after(spark: SparkSession, table_root: str, cursor: int | None) -> int | None:
    """Where pages end that were copied from ``cursor`` on without saving theirs."""
    found = page_log(spark, table_root).where(F.col("after") == _name(cursor)).agg(F.max("run_ends_at")).first()[0]
    if found is None:  # a page may also be marked as complete in its own folder
        fs, folder = FileSystem(spark), f"{table_root.rstrip('/')}/after={_name(cursor)}"
        whole = [n for n in sorted(fs.children(folder)) if n.startswith("attempt=") and fs.committed(f"{folder}/{n}")]
        if whole:
            attempt = whole[0].removeprefix("attempt=")
            found = int(attempt.rpartition("-")[0])
            if cursor is None or found > cursor:
                spark.createDataFrame([(_name(cursor), attempt, found, found)], PAGE_LOG).write.mode("append").parquet(_log_path(table_root))
    return found


def _numbered_keys(pending: DataFrame, key: str, page_size: int, max_pages: int | None) -> DataFrame:
    """``key`` and ``page`` (from 0) of every row to copy."""
    ranked = rank_all(pending.select(key), [F.col(key).asc()], "_rank", kind="bigint")
    pages = ranked.select(key, F.floor((F.col("_rank") - 1) / page_size).alias("page"))
    return pages if max_pages is None else pages.where(F.col("page") < max_pages)


def run_backfill(
    source: DataFrame,
    key: str,
    to_rows: Callable[[DataFrame], DataFrame],
    table_root: str,
    cursors: CursorLog,
    index_name: str,
    page_size: int = 5000,
    max_pages: int | None = None,
    pages_at_once: int = 10_000,
) -> int:
    """Copy pages until the source is exhausted (or ``max_pages`` were copied).

    ``key`` is unique and not null; ``to_rows`` may drop rows but keeps it.
    Returns the number of pages copied in this call.
    """
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    spark, cursor = source.sparkSession, cursors.current(index_name)
    while (done := _copied_after(spark, table_root, cursor)) is not None:
        if cursor is not None and done <= cursor:
            raise CursorDidNotAdvance(f"page after {cursor} ends at {done}")
        cursors.save(index_name, done)
        cursor = done
    pending = source.where(F.col(key).isNotNull() if cursor is None else F.col(key) > F.lit(cursor))
    keys = _numbered_keys(pending, key, page_size, max_pages)
    pages = write_once(keys.groupBy("page").agg(F.max(key).cast("bigint").alias("last_key")), "backfill_pages")
    before = pages.select((F.col("page") + 1).alias("page"), F.col("last_key").cast("string").alias("after"))
    pages = pages.join(before, "page", "left").fillna(_name(cursor), ["after"])
    count = pages.count()
    for first in range(0, count, pages_at_once):
        here = F.col("page").between(first, min(first + pages_at_once, count) - 1)
        last = pages.where(here).agg(F.max("last_key")).first()[0]
        attempt = F.concat_ws("-", "last_key", F.lit(uuid.uuid4().hex))
        written = pages.where(here).withColumn("attempt", attempt)
        of_pages = pending.where(F.col(key) <= F.lit(last)) if cursor is None else pending.where((F.col(key) > F.lit(cursor)) & (F.col(key) <= F.lit(last)))
        placed = to_rows(of_pages).join(keys.where(here), key).join(F.broadcast(written.select("page", "after", "attempt")), "page").drop("page")
        (placed.repartition("after").write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .partitionBy("after", "attempt").parquet(table_root))
        written.select("after", "attempt", "last_key", F.lit(last).cast("bigint").alias("run_ends_at")).write.mode("append").parquet(_log_path(table_root))
        in_order = written.select((F.col("page") - first).alias("place"), F.col("last_key").alias("last_id"))
        cursors.save_in_order(index_name, in_order, last, min(pages_at_once, count - first))
        cursor = last
    return count


def read_pages(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """The backfilled table: every page in the log."""
    if not FileSystem(spark).exists(table_root):
        if schema is None:
            raise FileNotFoundError(f"no committed page under {table_root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("after", T.StringType()), T.StructField("attempt", T.StringType())]))
    return reader.parquet(table_root).join(page_log(spark, table_root).select("attempt").distinct(), "attempt", "left_semi").drop("after", "attempt")
