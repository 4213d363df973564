"""Catalog search table: live listings with the names that their ids refer to.

Seller, seller's city, category, parent category and extra categories are
joined once when the table is built, so that searches need no joins.  Rows
without an id on the way are dealt out by their own key (negative, so it meets
no referenced row) instead of gathering in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import refs
from seekframe.plans.common import visible_listings
from seekframe.plans.listing_index import REF_IDS_SQL
from seekframe.sources.storage import new_run_dir, publish_version
from seekframe.sources.tables import read_table


def _id_or_own(ref: str, key: str) -> Column:
    return F.coalesce(ref, -1 - F.col(key))


def catalog_rows(listings: DataFrame, members: DataFrame, addresses: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per row of ``listings`` with referenced names; an id that is NULL
    or refers to nothing gives NULL, or is left out of ``extra_category_names``."""
    cities = addresses.select(F.col("address_id").alias("_address"), F.col("city").alias("seller_city"))
    sellers = members.join(cities, _id_or_own("address_id", "member_id") == F.col("_address"), "left").select(
        F.col("member_id").alias("_seller"), F.col("display_name").alias("seller_name"), "seller_city")
    parents = categories.select(F.col("category_id").alias("_parent"), F.col("name").alias("parent_category"))
    named = categories.join(parents, F.col("parent_id") == F.col("_parent"), "left").select(
        F.col("category_id").alias("_category"), F.col("name").alias("category_name"), "parent_category")
    extra = (
        listings.select("listing_id", F.posexplode(refs.ref_ids_raw("extra_categories")).alias("place", "_category"))
        .join(named, "_category")
        .groupBy("listing_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "category_name")))["category_name"].alias("extra_category_names"))
    )
    return (
        listings.join(sellers, _id_or_own("seller_id", "listing_id") == F.col("_seller"), "left")
        .join(named, F.col("category_id") == F.col("_category"), "left")
        .join(extra, "listing_id", "left")
        .select("listing_id", "title", "price", "seller_name", "seller_city", "category_name", "parent_category",
                F.coalesce("extra_category_names", F.array().cast("array<string>")).alias("extra_category_names"))
    )


def listing_catalog_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh catalog search table of the live listings, read back from storage."""
    rows = catalog_rows(visible_listings(spark, data_dir), *(read_table(spark, data_dir, t) for t in ("members", "addresses", "categories")))
    root = new_run_dir(spark, "listing_catalog_index_build")
    return spark.read.parquet(publish_version(rows, f"{root}/listing_catalog"))


LISTING_CATALOG_SQL = f"""
WITH ids AS (SELECT listing_id, unnest(ref_ids) AS id, generate_subscripts(ref_ids, 1) AS place FROM ({REF_IDS_SQL})),
extra AS (SELECT listing_id, list(name ORDER BY place) AS names FROM ids JOIN categories ON category_id = id GROUP BY listing_id)
SELECT l.listing_id, l.title, l.price, m.display_name AS seller_name, a.city AS seller_city,
  c.name AS category_name, p.name AS parent_category, coalesce(e.names, []::VARCHAR[]) AS extra_category_names
FROM listings l
LEFT JOIN members m ON m.member_id = l.seller_id
LEFT JOIN addresses a ON a.address_id = m.address_id
LEFT JOIN categories c ON c.category_id = l.category_id
LEFT JOIN categories p ON p.category_id = c.parent_id
LEFT JOIN extra e ON e.listing_id = l.listing_id
WHERE l.fake_delete = 0
"""
