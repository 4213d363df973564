"""Checking a stored search table: drift against the expected rows, and a
profile of its size and vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.functions import text as tx


def drift(expected: DataFrame, stored: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that differ: ``(key, status, fields)``.

    ``missing`` is expected only, ``extra`` stored only, ``stale`` both with
    some column different (NULL equals NULL); ``fields`` lists the differing
    columns of a stale row, sorted, and is empty otherwise.  One sort-merge
    full outer join on the key.
    """
    cols = [c for c in (columns or expected.columns) if c != key]
    e = expected.select(F.col(key), F.lit(True).alias("_e"), *[F.col(c).alias(f"e_{c}") for c in cols])
    s = stored.select(F.col(key), F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in cols])
    j = e.join(s, on=key, how="full")
    diff = F.array_compact(
        F.array(*[F.when(~F.col(f"e_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in cols])
    )
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_e").isNull(), F.lit("extra"))
        .when(F.size(diff) > 0, F.lit("stale"))
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(F.col(key), status.alias("status"), F.when(F.col("_e").isNotNull() & F.col("_s").isNotNull(), F.array_sort(diff)).otherwise(empty).alias("fields"))
        .where(F.col("status").isNotNull())
    )


def profile(df: DataFrame, key: str, text_fields: Sequence[Column], failed: Column) -> DataFrame:
    """One row: documents, max id, distinct terms, postings, postings per
    document, positions per posting and rows that failed conversion.

    Postings and positions are per-row array sizes summed in one pass; only
    the vocabulary needs a shuffle (a distinct count of tokens, combined
    map-side first).
    """
    toks = [tx.tokens(c) for c in text_fields]
    per_row = df.select(
        F.col(key),
        *[t.alias(f"_t{i}") for i, t in enumerate(toks)],
        failed.cast("int").alias("_failed"),
    )
    post = sum((F.coalesce(F.size(F.array_distinct(F.col(f"_t{i}"))), F.lit(0)) for i in range(len(toks))), F.lit(0))
    occ = sum((F.coalesce(F.size(F.col(f"_t{i}")), F.lit(0)) for i in range(len(toks))), F.lit(0))
    main = per_row.agg(
        F.count(F.lit(1)).alias("documents"),
        F.max(key).alias("max_id"),
        F.sum(post.cast("long")).alias("postings"),
        F.sum(occ.cast("long")).alias("_occ"),
        F.sum("_failed").cast("long").alias("failed_rows"),
    )
    all_terms = F.flatten(F.array(*[F.coalesce(F.col(f"_t{i}"), F.array().cast("array<string>")) for i in range(len(toks))]))
    vocab = per_row.select(F.explode(F.array_distinct(all_terms)).alias("term")).agg(F.count_distinct("term"))
    return main.select(
        "documents",
        "max_id",
        vocab.scalar().alias("distinct_terms"),
        F.coalesce(F.col("postings"), F.lit(0)).alias("postings"),
        F.try_divide(F.col("postings").cast("double"), F.col("documents").cast("double")).alias("postings_per_doc"),
        F.try_divide(F.col("_occ").cast("double"), F.when(F.col("postings") > 0, F.col("postings")).cast("double")).alias(
            "positions_per_posting"
        ),
        F.coalesce(F.col("failed_rows"), F.lit(0)).alias("failed_rows"),
    )
