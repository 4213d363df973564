"""Result-shaping jobs over the listing index: projections, ids, counts,
first match, sorting, paging with totals, hydration and references.

Pages are cut with a top-k (``orderBy().offset().limit()``), ranked after
the cut, and carry the pre-paging total as a scalar subquery.  Ranking a
whole result uses :func:`seekframe.operators.search.rank_all`, which never
funnels all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import filters as fl
from seekframe.functions import geo, refs
from seekframe.functions import text as tx
from seekframe.operators import search
from seekframe.plans.common import VISIBLE_SQL, listings, sp, sql_tokens, visible_listings, with_spaced
from seekframe.sources.tables import read_table

TERM = "zubelux"
# Centre (lon, lat) and radius in metres of the nearby search.
NEARBY_CENTRE = (13.40, 52.52)
NEARBY_RADIUS_M = 5000.0
PAGE_SIZE = 20
SELLER = 4


def _term_anywhere(df: DataFrame, term: str = TERM) -> DataFrame:
    s = with_spaced(df, "title", "subtitle")
    return s.where(tx.match_terms([sp("title"), sp("subtitle")], [term]))


_TERM_ANYWHERE_SQL = (
    f"(coalesce(list_contains({sql_tokens('title')}, 'zubelux'), false) "
    f"OR coalesce(list_contains({sql_tokens('subtitle')}, 'zubelux'), false))"
)


def search_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only listing_id, title and price of the listings matching 'zubelux'."""
    return _term_anywhere(visible_listings(spark, data_dir)).select("listing_id", "title", "price")


TERM_MATCH_FIELDS_SQL = f"SELECT listing_id, title, price FROM {VISIBLE_SQL} WHERE {_TERM_ANYWHERE_SQL}"


def search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of active listings in id order, ranked from 1."""
    matches = visible_listings(spark, data_dir).where(fl.tag_in("status", ["active"])).select("listing_id")
    return search.rank_all(matches, search.order_by(None, False, "listing_id")).select("rank", "listing_id")


ACTIVE_IDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INT) AS rank, listing_id FROM {VISIBLE_SQL} WHERE status = 'active'"
)


def search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings match 'zubelux' with a price of at least 50."""
    df = visible_listings(spark, data_dir).where(fl.greater("price", 50, inclusive=True))
    return search.count_matches(_term_anywhere(df))


TERM_COUNT_SQL = f"SELECT count(*) AS matches FROM {VISIBLE_SQL} WHERE price >= 50 AND {_TERM_ANYWHERE_SQL}"


def search_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller 4's most recently created listing, or nothing."""
    df = visible_listings(spark, data_dir).where(fl.int_in("seller_id", [SELLER]))
    return search.first(df, search.order_by("created_at", True, "listing_id")).select("listing_id", "created_at")


LATEST_OF_SELLER_SQL = (
    f"SELECT listing_id, created_at FROM {VISIBLE_SQL} WHERE seller_id = 4 "
    "ORDER BY created_at DESC NULLS LAST, listing_id DESC LIMIT 1"
)


def search_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visible listings by rating, highest first, unrated last."""
    df = visible_listings(spark, data_dir).select("listing_id", "rating")
    return search.rank_all(df, search.order_by("rating", True, "listing_id")).select("rank", "listing_id", "rating")


BY_RATING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, listing_id DESC) AS INT) AS rank, "
    f"listing_id, rating FROM {VISIBLE_SQL}"
)


def search_page(spark: SparkSession, data_dir: str, page_no: int = 3, size: int = 50) -> DataFrame:
    """Page 3 (size 50) of the visible listings by price, with the total."""
    df = visible_listings(spark, data_dir).select("listing_id", "price")
    order = search.order_by("price", False, "listing_id")
    pg = search.page(df, order, page_no, size)
    return search.with_total(pg, df).select("rank", "listing_id", "price", "total")


PRICE_PAGE_3_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY price ASC NULLS FIRST, listing_id) AS INT) AS rank, "
    f"listing_id, price, count(*) OVER () AS total FROM {VISIBLE_SQL}) WHERE rank BETWEEN 101 AND 150"
)


def listing_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of 20 active or paused listings priced 10..100 whose title
    holds 'zubelux', dearest first, with the total before paging."""
    df = visible_listings(spark, data_dir).where(
        fl.tag_in("status", ["active", "paused"]) & fl.between("price", 10, 100)
    )
    matches = with_spaced(df, "title").where(tx.has_token(sp("title"), TERM)).select("listing_id", "title", "price")
    pg = search.page(matches, search.order_by("price", True, "listing_id"), 1, PAGE_SIZE)
    return search.with_total(pg, matches).select("rank", "listing_id", "title", "price", "total")


TITLE_TERM_PAGE_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY price DESC, listing_id DESC) AS INT) AS rank, "
    f"listing_id, title, price, count(*) OVER () AS total FROM {VISIBLE_SQL} "
    f"WHERE status IN ('active', 'paused') AND price BETWEEN 10 AND 100 "
    f"AND list_contains({sql_tokens('title')}, 'zubelux')) WHERE rank <= 20"
)


def search_hydrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 1 (size 20) of 'zubelux' matches by price, as full source rows.

    The page is computed on three columns; only its 20 keys are joined
    (broadcast) back to the source for the full rows.
    """
    src = listings(spark, data_dir)
    hits = _term_anywhere(src.where(fl.live_source())).select("listing_id", "price")
    pg = search.page(hits, search.order_by("price", True, "listing_id"), 1, PAGE_SIZE)
    full = search.hydrate(pg, src, "listing_id")
    return full.select("rank", *src.columns)


TERM_PAGE_FULL_ROWS_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY price DESC, listing_id DESC) AS INT) AS rank, * "
    f"FROM {VISIBLE_SQL} WHERE {_TERM_ANYWHERE_SQL}) WHERE rank <= 20"
)


def search_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller 4's first 20 listings with their category and extra category names."""
    df = visible_listings(spark, data_dir).where(fl.int_in("seller_id", [SELLER]))
    pg = search.page(df.select("listing_id", "category_id", "extra_categories"), search.order_by(None, False, "listing_id"), 1, PAGE_SIZE)
    pg = pg.withColumn("_extra_ids", refs.ref_ids_raw("extra_categories"))
    cats = read_table(spark, data_dir, "categories")
    out = search.attach_one(pg, cats, "category_id", "category_id", ["name"], prefix="category_")
    out = search.attach_many(out, "listing_id", "_extra_ids", cats, "category_id", "name", "extra_names")
    return out.select("rank", "listing_id", F.col("category_name"), "extra_names")


def geo_nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings tagged 'vintage' within 5 km of central Berlin, cheapest first."""
    lon0, lat0 = NEARBY_CENTRE
    df = visible_listings(spark, data_dir).where(
        fl.tags_holds_any("tags", ["vintage"]) & geo.within_radius("pickup_lon", "pickup_lat", lon0, lat0, NEARBY_RADIUS_M)
    )
    return search.rank_all(df.select("listing_id", "price"), search.order_by("price", False, "listing_id")).select(
        "rank", "listing_id", "price"
    )


def _nearby_sql() -> str:
    lon0, lat0 = NEARBY_CENTRE
    dist = (
        f"2 * {geo.EARTH_RADIUS_M!r} * asin(least(1.0, sqrt(pow(sin((radians(pickup_lat) - radians({lat0!r})) / 2), 2) "
        f"+ cos(radians(pickup_lat)) * cos(radians({lat0!r})) * pow(sin((radians(pickup_lon) - radians({lon0!r})) / 2), 2))))"
    )
    return (
        "SELECT CAST(row_number() OVER (ORDER BY price, listing_id) AS INT) AS rank, listing_id, price "
        f"FROM {VISIBLE_SQL} WHERE list_contains(tags, 'vintage') AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL "
        f"AND {dist} <= {NEARBY_RADIUS_M!r}"
    )


VINTAGE_NEAR_BERLIN_SQL = _nearby_sql()


def _references_sql() -> str:
    from seekframe.plans.listing_filters import _REFS_SQL

    return f"""
WITH page AS (
  SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INT) AS rank, listing_id, category_id, extra_categories
  FROM {VISIBLE_SQL} WHERE seller_id = 4 ORDER BY listing_id LIMIT 20
),
ids AS (SELECT listing_id, {_REFS_SQL} AS ids FROM page),
ex AS (SELECT listing_id, unnest(ids) AS cid, generate_subscripts(ids, 1) AS pos FROM ids),
names AS (
  SELECT ex.listing_id, list(c.name ORDER BY ex.pos) AS extra_names
  FROM ex JOIN categories c ON c.category_id = ex.cid GROUP BY ex.listing_id
)
SELECT p.rank, p.listing_id, c.name AS category_name,
       CASE WHEN len(i.ids) > 0 THEN coalesce(n.extra_names, []) END AS extra_names
FROM page p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN ids i ON i.listing_id = p.listing_id
LEFT JOIN names n ON n.listing_id = p.listing_id
"""


SELLER_PAGE_WITH_CATEGORIES_SQL = _references_sql()
