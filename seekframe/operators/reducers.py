"""Group reducers.

Most reducers are single aggregate ``Column``s for ``groupBy().agg()``; Spark
runs them with a partial (map-side) phase, so a hot group is pre-aggregated
in every input partition before the shuffle.  Two reducers need more than
one aggregate and are ``DataFrame`` functions: the exact discrete quantile
and the seeded random sample.  ``groupBy`` treats NULL keys as one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.sources.storage import write_once


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count(alias: str = "count") -> Column:
    """Rows per group."""
    return F.count(F.lit(1)).alias(alias)


def count_distinct(c: Column | str, alias: str) -> Column:
    """Exact number of distinct non-NULL values (0 if none)."""
    return F.count_distinct(_col(c)).alias(alias)


def count_distinct_approx(c: Column | str, alias: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct non-NULL values.

    ``rsd`` is the relative standard deviation; 0.01 keeps the error of every
    group well inside 5 %.  The sketch has a fixed size per group, so this is
    the reducer to use for very large groups.
    """
    return F.approx_count_distinct(_col(c), rsd=rsd).alias(alias)


def sum_(c: Column | str, alias: str) -> Column:
    return F.sum(_col(c)).alias(alias)


def min_(c: Column | str, alias: str) -> Column:
    return F.min(_col(c)).alias(alias)


def max_(c: Column | str, alias: str) -> Column:
    return F.max(_col(c)).alias(alias)


def avg(c: Column | str, alias: str) -> Column:
    return F.avg(_col(c)).alias(alias)


def stddev(c: Column | str, alias: str) -> Column:
    """Sample standard deviation (n - 1); NULL for fewer than two values."""
    return F.stddev_samp(_col(c)).alias(alias)


def to_list(c: Column | str, alias: str) -> Column:
    """Distinct non-NULL values, ascending; empty if none."""
    return F.array_sort(F.collect_set(_col(c))).alias(alias)


def first_value(c: Column | str, by: Column | str, alias: str) -> Column:
    """Value of the row with the lowest ``by`` (the group's first row)."""
    return F.min_by(_col(c), _col(by)).alias(alias)


def first_value_by(c: Column | str, by: Column | str, alias: str, desc: bool = False, tie: Column | str | None = None) -> Column:
    """Value at the lowest (or, with ``desc``, highest) ``by``.

    ``tie`` breaks equal ``by`` values in the same direction; rows with a NULL
    ``by`` are not considered.
    """
    order = F.when(_col(by).isNotNull(), F.struct(_col(by), _col(tie))) if tie is not None else _col(by)
    return (F.max_by(_col(c), order) if desc else F.min_by(_col(c), order)).alias(alias)


def quantile_approx(c: Column | str, q: float, alias: str, accuracy: int = 10000) -> Column:
    """A value whose rank is within ``n / accuracy`` of rank ``ceil(q * n)``.

    Fixed-size sketch per group; the reducer for very large groups.
    """
    return F.percentile_approx(_col(c), q, accuracy).alias(alias)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def quantile_exact(
    df: DataFrame, keys: Sequence[str], value: str, q: float, alias: str, partitions: int | None = None
) -> DataFrame:
    """Discrete quantile per group: the smallest ``v`` with at least ``q`` of
    the group's non-NULL values ``<= v`` (the median of 10, 20, 30, 40 is 20).

    Exact, and safe for a group that holds a large share of all rows:

    1. values are counted per (group, value) with a map-side combine;
    2. the counts are range-partitioned on (group, value), which splits a
       large group over many partitions in value order;
    3. running counts are taken inside each (partition, group) slice, whose
       size is bounded by the partition size, and each slice is offset by
       the totals of the same group's earlier partitions (a table with at
       most one row per partition and group);
    4. the answer is the smallest value whose running count reaches
       ``ceil(q * n)``, a map-side combined minimum per group.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must be within [0, 1]")
    keys = list(keys)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Stored, since range boundaries may differ each time they are computed.
    ranged = write_once(counted.repartitionByRange(n_parts, *keys, value).withColumn("_pid", F.spark_partition_id()), "quantile_counts")
    slice_w = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_n").over(slice_w))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_n").alias("_slice"))
    by_group = Window.partitionBy(*keys)
    offsets = totals.select(
        "_pid",
        *keys,
        F.coalesce(
            F.sum("_slice").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_slice").over(by_group).alias("_total"),
    )
    on = _null_safe_on(local, offsets, ["_pid", *keys])
    joined = local.join(offsets, on, "inner").select(
        *[local[k] for k in keys], local[value], (local["_cum"] + offsets["_off"]).alias("_cum"), offsets["_total"]
    )
    target = F.greatest(F.ceil(F.col("_total") * F.lit(q)), F.lit(1))
    return joined.groupBy(*keys).agg(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(alias))


def random_sample(df: DataFrame, keys: Sequence[str], value: str, alias: str, size: int = 1, seed: int = 0) -> DataFrame:
    """Up to ``size`` distinct values per group, chosen by a seeded hash.

    The same data and seed give the same sample.  The per-group limit is a
    ``row_number() <= size`` filter, which Spark turns into a partial top-k
    in every input partition before the shuffle, so a hot group sends at
    most ``size`` rows per partition.  The sample is sorted.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    h = F.xxhash64(F.col(value), F.lit(seed))
    w = Window.partitionBy(*keys).orderBy(h, F.col(value))
    picked = vals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size)
    return picked.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(alias))
