"""Aggregation jobs over the visible listings.

Groups are keyed by ``category_id`` unless stated otherwise, and a NULL key
is a group of its own.  Reducers run with map-side partial aggregation (see
:mod:`seekframe.operators.reducers`), so a category holding a large share of
all listings is pre-reduced in every input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import text as tx
from seekframe.operators import aggregate as ag
from seekframe.operators import reducers as rd
from seekframe.plans.common import VISIBLE_SQL, sp, sql_tokens, visible_listings, with_spaced

KEY = ["category_id"]
SAMPLE_SIZE = 3
SAMPLE_SEED = 42


def _by_category(spark: SparkSession, data_dir: str, *reducers) -> DataFrame:
    return ag.group_by(visible_listings(spark, data_dir), KEY, *reducers)


def _sql(select: str) -> str:
    return f"SELECT category_id, {select} FROM {VISIBLE_SQL} GROUP BY category_id"


def reduce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per category."""
    return _by_category(spark, data_dir, rd.count("listings"))


LISTINGS_PER_CATEGORY_SQL = _sql("count(*) AS listings")


def reduce_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sellers per category."""
    return _by_category(spark, data_dir, rd.count_distinct("seller_id", "sellers"))


SELLERS_PER_CATEGORY_SQL = _sql("count(DISTINCT seller_id) AS sellers")


def reduce_count_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sellers per category (fixed-size sketch per group)."""
    return _by_category(spark, data_dir, rd.count_distinct_approx("seller_id", "sellers"))


def reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock per category."""
    return _by_category(spark, data_dir, rd.sum_("stock", "total_stock"))


STOCK_PER_CATEGORY_SQL = _sql("CAST(sum(stock) AS BIGINT) AS total_stock")


def reduce_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest price per category."""
    return _by_category(spark, data_dir, rd.min_("price", "min_price"))


MIN_PRICE_SQL = _sql("min(price) AS min_price")


def reduce_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest price per category."""
    return _by_category(spark, data_dir, rd.max_("price", "max_price"))


MAX_PRICE_SQL = _sql("max(price) AS max_price")


def reduce_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per category."""
    return _by_category(spark, data_dir, rd.avg("price", "avg_price"))


AVG_PRICE_SQL = _sql("avg(price) AS avg_price")


def reduce_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of ratings per category."""
    return _by_category(spark, data_dir, rd.stddev("rating", "stddev_rating"))


RATING_STDDEV_SQL = _sql("stddev_samp(rating) AS stddev_rating")


def reduce_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete median price per category (no interpolation)."""
    return rd.quantile_exact(visible_listings(spark, data_dir), KEY, "price", 0.5, "median_price")


MEDIAN_PRICE_SQL = _sql("quantile_disc(price, 0.5) AS median_price")


def reduce_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th-percentile price per category (fixed-size sketch)."""
    return _by_category(spark, data_dir, rd.quantile_approx("price", 0.9, "p90_price"))


def reduce_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item conditions per category, sorted."""
    return _by_category(spark, data_dir, rd.to_list("item_condition", "conditions"))


CONDITIONS_PER_CATEGORY_SQL = _sql(
    "coalesce(list_sort(list_distinct(list(item_condition) FILTER (WHERE item_condition IS NOT NULL))), []) AS conditions"
)


def reduce_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of the lowest listing id per category."""
    return _by_category(spark, data_dir, rd.first_value("title", "listing_id", "first_title"))


FIRST_TITLE_SQL = _sql("arg_min(title, listing_id) AS first_title")


def reduce_first_value_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing with the highest price per category (ties: highest id)."""
    return _by_category(spark, data_dir, rd.first_value_by("listing_id", "price", "top_listing", desc=True, tie="listing_id"))


TOP_PRICED_LISTING_SQL = _sql("arg_max(listing_id, (price, listing_id)) AS top_listing")


def reduce_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three listing ids per category, chosen by a seeded hash."""
    df = visible_listings(spark, data_dir)
    return rd.random_sample(df, KEY, "listing_id", "sample", SAMPLE_SIZE, SAMPLE_SEED)


def agg_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (category, item condition)."""
    return ag.group_by(visible_listings(spark, data_dir), ["category_id", "item_condition"], rd.count("listings"))


LISTINGS_PER_CATEGORY_CONDITION_SQL = (
    f"SELECT category_id, item_condition, count(*) AS listings FROM {VISIBLE_SQL} GROUP BY ALL"
)


def agg_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per status, most first, then status by code point; ranked."""
    a = ag.Aggregation().group_by(["status"], rd.count("listings")).sort_by([("listings", True), ("status", False)])
    return a.run(visible_listings(spark, data_dir)).select("rank", "status", "listings")


LISTINGS_PER_STATUS_RANKED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY listings DESC, status) AS INT) AS rank, status, listings "
    f"FROM (SELECT status, count(*) AS listings FROM {VISIBLE_SQL} GROUP BY status)"
)


def agg_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads listing_id and price, and price again as list_price."""
    return ag.Aggregation().load(["listing_id", "price"], {"price": "list_price"}).run(visible_listings(spark, data_dir))


LOADED_FIELDS_SQL = f"SELECT listing_id, price, price AS list_price FROM {VISIBLE_SQL}"


def agg_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds has_rating = 1 when the listing is rated, else 0."""
    a = ag.Aggregation().load(["listing_id", "rating"]).apply(F.col("rating").isNotNull().cast("int"), "has_rating")
    return a.run(visible_listings(spark, data_dir)).select("listing_id", "has_rating")


HAS_RATING_SQL = f"SELECT listing_id, CAST(rating IS NOT NULL AS INT) AS has_rating FROM {VISIBLE_SQL}"


def agg_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose visible stock totals less than 1000."""
    a = ag.Aggregation().group_by(["category_id"], rd.sum_("stock", "total_stock")).filter(F.col("total_stock") < 1000)
    return a.run(visible_listings(spark, data_dir))


LOW_STOCK_CATEGORIES_SQL = (
    f"SELECT category_id, CAST(sum(stock) AS BIGINT) AS total_stock FROM {VISIBLE_SQL} GROUP BY category_id "
    "HAVING sum(stock) < 1000"
)


def listing_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item condition: listings matching 'zubelux' and their price summary."""
    df = with_spaced(visible_listings(spark, data_dir), "title", "subtitle")
    matches = df.where(tx.match_terms([sp("title"), sp("subtitle")], ["zubelux"]))
    return ag.group_by(
        matches,
        ["item_condition"],
        rd.count("listings"),
        rd.min_("price", "min_price"),
        rd.max_("price", "max_price"),
        rd.avg("price", "avg_price"),
    )


CONDITION_FACETS_SQL = (
    "SELECT item_condition, count(*) AS listings, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price "
    f"FROM {VISIBLE_SQL} WHERE coalesce(list_contains({sql_tokens('title')}, 'zubelux'), false) "
    f"OR coalesce(list_contains({sql_tokens('subtitle')}, 'zubelux'), false) GROUP BY item_condition"
)


def seller_listing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sellers have each number of visible listings, with their stock.

    Two groupings: per seller (combined map-side, so a seller with a huge
    catalogue is pre-reduced), then per listing count (a handful of groups).
    """
    per_seller = ag.group_by(
        visible_listings(spark, data_dir).where(F.col("seller_id").isNotNull()),
        ["seller_id"],
        rd.count("n"),
        rd.sum_("stock", "stock"),
    )
    return ag.group_by(
        per_seller, ["n"], rd.count("sellers"), rd.sum_("stock", "stock_total")
    ).select(F.col("n").alias("listings_per_seller"), "sellers", "stock_total")


SELLER_ROLLUP_SQL = f"""
SELECT n AS listings_per_seller, count(*) AS sellers, CAST(sum(stock) AS BIGINT) AS stock_total
FROM (SELECT seller_id, count(*) AS n, sum(stock) AS stock FROM {VISIBLE_SQL} WHERE seller_id IS NOT NULL GROUP BY seller_id)
GROUP BY n
"""


PIPELINE_TERM = "zubelux"
PIPELINE_PAGE_SIZE = 10


def agg_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A multi-step aggregation over the matches of a term query, paged.

    Matches of 'zubelux' (title or subtitle) -> group by (category, item
    condition) with listings and mean price -> keep groups of at least two
    listings -> group by category: conditions, listings and the dearest mean
    -> sort by listings descending, then category ascending -> page 1 of 10.
    Each grouping is a shuffle with a map-side combine.
    """
    df = with_spaced(visible_listings(spark, data_dir), "title", "subtitle")
    matches = df.where(tx.match_terms([sp("title"), sp("subtitle")], [PIPELINE_TERM]))
    steps = (
        ag.Aggregation()
        .load(["listing_id", "category_id", "item_condition", "price"])
        .group_by(["category_id", "item_condition"], rd.count("n"), rd.avg("price", "avg_price"))
        .filter(F.col("n") >= 2)
        .group_by(["category_id"], rd.count("conditions"), rd.sum_("n", "listings"), rd.max_("avg_price", "top_avg_price"))
    )
    order = [F.col("listings").desc(), F.col("category_id").asc_nulls_first()]
    return steps.run(matches, page_no=1, size=PIPELINE_PAGE_SIZE, order=order).select(
        "rank", "category_id", "conditions", "listings", "top_avg_price"
    )


PIPELINE_SQL = f"""
WITH m AS (
  SELECT * FROM {VISIBLE_SQL} WHERE coalesce(list_contains({sql_tokens('title')}, 'zubelux'), false)
     OR coalesce(list_contains({sql_tokens('subtitle')}, 'zubelux'), false)
),
g1 AS (SELECT category_id, item_condition, count(*) AS n, avg(price) AS avg_price FROM m GROUP BY ALL HAVING count(*) >= 2),
g2 AS (SELECT category_id, count(*) AS conditions, CAST(sum(n) AS BIGINT) AS listings, max(avg_price) AS top_avg_price
       FROM g1 GROUP BY category_id)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, category_id NULLS FIRST) AS INT) AS rank, *
FROM g2 ORDER BY listings DESC, category_id NULLS FIRST LIMIT 10
"""
