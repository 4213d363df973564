"""Sorting, ranking, paging and joining results back to their sources.

Order rules: NULL is the lowest value, and ties follow the sort direction on
the key (ascending keys for an ascending sort, descending for descending).
Without a sort field results come back in key order.

Ranks are assigned without pulling the result into one task:

* a *page* is cut with ``orderBy().offset().limit()`` (a per-partition top-k
  followed by a merge) and ranked afterwards, when it is already small;
* ranking *all* matches range-partitions them on the sort keys, numbers rows
  inside each partition and adds the row counts of the partitions before it
  (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.sources.storage import write_once

# Bits of monotonically_increasing_id() that hold the row index in a partition.
_ROW_BITS = 33


def order_by(field: str | None, desc: bool, key: str) -> list[Column]:
    """Sort keys with NULL lowest and ties following the direction."""
    if field is None or field == key:
        return [F.col(key).desc()] if desc else [F.col(key).asc()]
    if desc:
        return [F.col(field).desc_nulls_last(), F.col(key).desc()]
    return [F.col(field).asc_nulls_first(), F.col(key).asc()]


def check_sort_field(df: DataFrame, field: str | None, sortable: Sequence[str] | None = None) -> None:
    """Reject a sort on a field the table lacks or does not allow sorting by.

    Without an explicit list, the column metadata written by
    :func:`seekframe.spec.project` decides.
    """
    if field is None:
        return
    if field not in df.columns:
        raise ValueError(f"unknown sort field {field!r}")
    if sortable is None:
        meta = df.schema[field].metadata
        if meta and not meta.get("sortable", False):
            raise ValueError(f"field {field!r} is not sortable")
    elif field not in sortable:
        raise ValueError(f"field {field!r} is not sortable")


def rank_page(page_df: DataFrame, order: Sequence[Column], first_rank: int = 1, name: str = "rank") -> DataFrame:
    """Number the rows of an already-bounded result (a page) in ``order``."""
    w = Window.orderBy(*order)
    return page_df.withColumn(name, (F.row_number().over(w) + F.lit(first_rank - 1)).cast("int"))


def page(df: DataFrame, order: Sequence[Column], page_no: int | None = 1, size: int | None = None) -> DataFrame:
    """One page (from 1) of ``df`` in ``order``, with a ``rank`` column.

    ``size=None`` returns every row ranked (see :func:`rank_all`).
    """
    if size is None:
        return rank_all(df, order)
    if size <= 0:
        raise ValueError("page size must be positive")
    page_no = max(1, int(page_no or 1))
    offset = (page_no - 1) * size
    cut = df.orderBy(*order)
    if offset:
        cut = cut.offset(offset)
    return rank_page(cut.limit(size), order, first_rank=offset + 1)


def top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, ranked."""
    return page(df, order, 1, k)


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Rank every row of ``df`` in ``order`` (1, 2, ...) without a single-task window.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered by ``monotonically_increasing_id``.  The row count of each
    partition gives the rank offset of the next one; that table has one row per
    partition.  Range boundaries come from a sample and may differ each time
    they are computed, so the numbered rows are stored before they are counted.
    ``kind`` is the rank's type; tables beyond two billion rows need ``bigint``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = sorted_df.withColumn("_mid", mid)
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    numbered = write_once(numbered, "ranked_rows")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    return out.withColumn(name, (F.col("_off") + F.col("_row") + 1).cast(kind)).drop("_mid", "_part", "_row", "_off")


def count_matches(matches: DataFrame, name: str = "matches") -> DataFrame:
    """One row with the number of matches (0 if none)."""
    return matches.agg(F.count(F.lit(1)).alias(name))


def with_total(page_df: DataFrame, matches: DataFrame, name: str = "total") -> DataFrame:
    """Add the match count before paging to every row of a page.

    The count is a scalar subquery, evaluated once and inlined.
    """
    return page_df.withColumn(name, matches.select(F.count(F.lit(1))).scalar())


def first(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row in ``order``, or no row; uniqueness is not checked."""
    return df.orderBy(*order).limit(1)


def hydrate(page_df: DataFrame, source: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """Full source rows of a page's keys, in page order (late materialisation).

    A lazy join on the key for a page of any size: Spark broadcasts a small
    page at run time, so the source is scanned once and not shuffled.
    """
    return source.join(page_df.select(key, rank), on=key, how="inner").orderBy(rank)


def _referenced(page_df: DataFrame, ids: DataFrame, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``ref`` whose key is among a page's referenced ids.

    The page's ids are bounded by the page size, so they are broadcast and the
    referenced table is filtered in one pass without shuffling it.
    """
    wanted = ids.where(F.col("_ref_id").isNotNull()).distinct()
    return ref.join(F.broadcast(wanted), ref[ref_key] == wanted["_ref_id"], "inner").drop("_ref_id")


def attach_one(page_df: DataFrame, ref: DataFrame, fk: str, ref_key: str, ref_cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Left-join the referenced row of a to-one reference to a page."""
    hits = _referenced(page_df, page_df.select(F.col(fk).alias("_ref_id")), ref, ref_key)
    r = hits.select(F.col(ref_key).alias("_ref_key"), *[F.col(c).alias(prefix + c) for c in ref_cols])
    return page_df.join(r, page_df[fk] == r["_ref_key"], "left").drop("_ref_key")


def attach_many(
    page_df: DataFrame,
    key: str,
    ids_col: str,
    ref: DataFrame,
    ref_key: str,
    value_col: str,
    out: str,
) -> DataFrame:
    """Collect referenced values of a to-many reference, in list order.

    Ids without a referenced row are skipped; a NULL or empty list gives NULL.
    """
    exploded = page_df.select(key, F.posexplode(ids_col).alias("_pos", "_ref_id"))
    hits = _referenced(page_df, exploded.select("_ref_id"), ref, ref_key)
    r = hits.select(F.col(ref_key).alias("_ref_id"), F.col(value_col).alias("_val"))
    matched = exploded.join(r, on="_ref_id", how="inner")
    collected = matched.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_val"))), lambda x: x["_val"]).alias(out)
    )
    has_ids = page_df.select(key, (F.coalesce(F.size(ids_col), F.lit(0)) > 0).alias("_has"))
    res = page_df.join(collected, on=key, how="left").join(has_ids, on=key, how="left")
    empty = F.array().cast(f"array<{ref.schema[value_col].dataType.simpleString()}>")
    return res.withColumn(out, F.when(F.col("_has"), F.coalesce(F.col(out), empty))).drop("_has")
