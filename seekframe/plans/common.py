"""Shared pieces of the listing and member jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import convert, filters, refs
from seekframe.functions import text as tx
from seekframe.sources.tables import LISTING_COLUMNS, read_table

LISTING_KEY = "listing_id"
LISTING_SOURCE_COLUMNS = [c for c, _ in LISTING_COLUMNS]
# Text fields of the listing index, in scoring order.
LISTING_TEXT_FIELDS = ("title", "subtitle")

# Columns of the listing search table, in order.
LISTING_SEARCH_COLUMNS = [
    "listing_id", "seller_id", "stock", "discount_pct", "price", "rating", "title", "subtitle", "status",
    "item_condition", "tags", "is_featured", "ships_free", "created_at", "expires_at", "category_id",
    "extra_category_ids", "pickup", "lang", "rank_boost", "deleted",
]


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def visible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that are not soft-deleted (``fake_delete = 0``)."""
    return listings(spark, data_dir).where(filters.live_source("fake_delete"))


def listing_search_rows(src: DataFrame) -> DataFrame:
    """Listing source rows converted to search-table rows (see ``convert``)."""
    return src.select(
        "listing_id", "seller_id", "stock", "discount_pct", "price", "rating", "title", "subtitle",
        convert.empty_as_null("status").alias("status"),
        "item_condition",
        convert.clean_tags("tags").alias("tags"),
        "is_featured", "ships_free",
        convert.whole_seconds("created_at").alias("created_at"),
        convert.whole_seconds("expires_at").alias("expires_at"),
        "category_id",
        refs.ref_ids_or_null("extra_categories").alias("extra_category_ids"),
        convert.point("pickup_lon", "pickup_lat").alias("pickup"),
        "lang", "rank_boost",
        convert.soft_deleted("fake_delete").alias("deleted"),
    )


def with_spaced(df: DataFrame, *fields: str) -> DataFrame:
    """Add the spaced form ``_sp_<field>`` of text fields (see ``text``)."""
    for f in fields:
        df = df.withColumn(f"_sp_{f}", tx.spaced(f))
    return df


def sp(field: str):
    return F.col(f"_sp_{field}")


def drop_spaced(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_sp_")])


# DuckDB spellings shared by the SQL statements of the jobs.
def sql_tokens(x: str) -> str:
    """DuckDB expression for the token list of ``x`` (NULL stays NULL)."""
    return f"list_filter(regexp_split_to_array(lower({x}), '[ \\t\\n\\r\\f]+'), lambda t: t <> '')"


VISIBLE_SQL = "(SELECT * FROM listings WHERE fake_delete = 0)"
