"""Filter jobs over the visible listings.

Every job returns the ``listing_id`` of the visible listings (not
soft-deleted) that satisfy one filter of the search index.  The predicates
come from :mod:`seekframe.functions.filters` and keep the index's semantics:
NULL is the lowest number, negation is set complement, float bounds carry a
tolerance, date arguments are cut to midnight and times compare at whole
seconds.  All predicates are on bare columns, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seekframe.functions import filters as fl
from seekframe.functions import geo, refs
from seekframe.functions import text as tx
from seekframe.plans.common import VISIBLE_SQL, listings, sql_tokens, visible_listings
from seekframe.sources.tables import read_table

# Categories referenced by the reference-list filters.
REF_FILTER_IDS = (1000, 1003)
REF_EXCLUDE_IDS = (1000,)
# Centre (lon, lat) and radius in km of the radius filter.
RADIUS_CENTRE = (2.35, 48.86)
RADIUS_KM = 25.0


def _ids(df: DataFrame) -> DataFrame:
    return df.select("listing_id")


def filter_int_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount is 10, 20 or 50."""
    return _ids(visible_listings(spark, data_dir).where(fl.int_in("discount_pct", [10, 20, 50])))


DISCOUNT_IN_SET_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE discount_pct IN (10, 20, 50)"


def filter_int_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount is none of 10, 20, 50; NULL is kept."""
    return _ids(visible_listings(spark, data_dir).where(fl.int_not_in("discount_pct", [10, 20, 50])))


DISCOUNT_NOT_IN_SET_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE discount_pct IS NULL OR discount_pct NOT IN (10, 20, 50)"
)


def filter_int_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount between 20 and 40 inclusive."""
    return _ids(visible_listings(spark, data_dir).where(fl.between("discount_pct", 20, 40)))


DISCOUNT_BETWEEN_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE discount_pct BETWEEN 20 AND 40"


def filter_int_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount of at least 30; NULL is dropped."""
    return _ids(visible_listings(spark, data_dir).where(fl.greater("discount_pct", 30, inclusive=True)))


DISCOUNT_AT_LEAST_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE discount_pct >= 30"


def filter_int_less(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount below 30, NULL counting as lowest."""
    return _ids(visible_listings(spark, data_dir).where(fl.less("discount_pct", 30)))


DISCOUNT_BELOW_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE discount_pct < 30 OR discount_pct IS NULL"


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrated listings."""
    return _ids(visible_listings(spark, data_dir).where(fl.is_null("rating")))


UNRATED_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE rating IS NULL"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with an expiry time."""
    return _ids(visible_listings(spark, data_dir).where(fl.not_null("expires_at")))


EXPIRING_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE expires_at IS NOT NULL"


def filter_float_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating between 2.0 and 3.0 with tolerance."""
    return _ids(visible_listings(spark, data_dir).where(fl.float_range("rating", 2.0, 3.0)))


RATING_BETWEEN_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE rating BETWEEN {2.0 - fl.FLOAT_TOLERANCE!r} AND {3.0 + fl.FLOAT_TOLERANCE!r}"
)


def filter_float_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating below 2.5 with tolerance; NULL counts as lowest."""
    return _ids(visible_listings(spark, data_dir).where(fl.float_less("rating", 2.5)))


RATING_BELOW_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE rating < {2.5 - fl.FLOAT_TOLERANCE!r} OR rating IS NULL"


def filter_date_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expires exactly at midnight of 2026-08-15 (argument 14:30 that day)."""
    return _ids(visible_listings(spark, data_dir).where(fl.date_equal("expires_at", dt.datetime(2026, 8, 15, 14, 30))))


EXPIRES_ON_DAY_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE date_trunc('second', expires_at) = TIMESTAMP '2026-08-15 00:00:00'"
)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expires between midnight of July 1 and midnight of July 31, 2026."""
    cond = fl.date_range("expires_at", dt.datetime(2026, 7, 1, 9, 0), dt.datetime(2026, 7, 31, 18, 0))
    return _ids(visible_listings(spark, data_dir).where(cond))


EXPIRES_IN_JULY_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE date_trunc('second', expires_at) "
    "BETWEEN TIMESTAMP '2026-07-01 00:00:00' AND TIMESTAMP '2026-07-31 00:00:00'"
)


def filter_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created during March 2024, at one-second precision."""
    cond = fl.datetime_range("created_at", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31, 23, 59, 59))
    return _ids(visible_listings(spark, data_dir).where(cond))


CREATED_IN_MARCH_2024_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE date_trunc('second', created_at) "
    "BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'"
)


def filter_tag_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status is 'sold' or unset."""
    return _ids(visible_listings(spark, data_dir).where(fl.tag_in("status", ["sold", ""])))


SOLD_OR_UNSET_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE status = 'sold' OR status = '' OR status IS NULL"


def filter_tag_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags hold neither 'vintage' nor 'sale'; untagged listings are kept."""
    return _ids(visible_listings(spark, data_dir).where(fl.tags_holds_none("tags", ["vintage", "sale"])))


NOT_VINTAGE_OR_SALE_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE tags IS NULL "
    "OR NOT coalesce(list_has_any(tags, ['vintage', 'sale']), false)"
)


def filter_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping is not free (NULL matches neither value)."""
    return _ids(visible_listings(spark, data_dir).where(fl.bool_is("ships_free", False)))


NOT_SHIPPING_FREE_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE ships_free = false"


def filter_geo_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup point within 25 km of central Paris."""
    lon0, lat0 = RADIUS_CENTRE
    cond = geo.within_radius("pickup_lon", "pickup_lat", lon0, lat0, RADIUS_KM, "km")
    return _ids(visible_listings(spark, data_dir).where(cond))


def _haversine_sql(lon0: float, lat0: float) -> str:
    return (
        f"2 * {geo.EARTH_RADIUS_M!r} * asin(least(1.0, sqrt(pow(sin((radians(pickup_lat) - radians({lat0!r})) / 2), 2) "
        f"+ cos(radians(pickup_lat)) * cos(radians({lat0!r})) * pow(sin((radians(pickup_lon) - radians({lon0!r})) / 2), 2))))"
    )


PICKUP_NEAR_PARIS_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL "
    f"AND {_haversine_sql(*RADIUS_CENTRE)} <= {RADIUS_KM * 1000.0!r}"
)


def _with_refs(df: DataFrame) -> DataFrame:
    return df.withColumn("_refs", refs.ref_ids_raw("extra_categories"))


def filter_refs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra categories include 1000 or 1003."""
    df = _with_refs(visible_listings(spark, data_dir))
    return _ids(df.where(fl.refs_holds_any("_refs", REF_FILTER_IDS)))


_REFS_SQL = (
    "CASE WHEN (CASE WHEN json_valid(extra_categories) THEN json_type(extra_categories) = 'ARRAY' ELSE false END) "
    "THEN list_transform(list_filter(CAST(json_extract(extra_categories, '$[*].ID') AS DOUBLE[]), lambda x: x IS NOT NULL), "
    "lambda x: CAST(trunc(x) AS BIGINT)) END"
)

REFERENCES_1000_OR_1003_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE coalesce(list_has_any({_REFS_SQL}, [1000, 1003]), false)"
)


def filter_refs_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra categories do not include 1000; listings without references are kept."""
    df = _with_refs(visible_listings(spark, data_dir))
    return _ids(df.where(fl.refs_holds_none("_refs", REF_EXCLUDE_IDS)))


NOT_REFERENCING_1000_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE NOT coalesce(list_contains({_REFS_SQL}, 1000), false)"
)


def filter_soft_delete(spark: SparkSession, data_dir: str, show_deleted: bool = False) -> DataFrame:
    """Listings with soft-deleted ones hidden (the default) or shown."""
    df = listings(spark, data_dir)
    if not show_deleted:
        df = df.where(fl.live_source("fake_delete"))
    return _ids(df)


LIVE_LISTINGS_SQL = "SELECT listing_id FROM listings WHERE fake_delete = 0"


def filter_in_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible listings restricted to the keys that have change events.

    The keys are made distinct first (a map-side combined aggregation, so a
    listing with a large share of all events collapses to one row per
    partition), then applied as a semi join that Spark broadcasts when the
    run-time size allows and shuffles otherwise.
    """
    keys = read_table(spark, data_dir, "listing_changes").select("listing_id").distinct()
    return _ids(visible_listings(spark, data_dir).join(keys, "listing_id", "left_semi"))


CHANGED_LISTINGS_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE listing_id IN (SELECT listing_id FROM listing_changes)"
)


def filter_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stock > 100 OR stock <= 2) AND active AND tagged 'eco' AND discount not 0."""
    cond = fl.compose(
        ored_numeric=[fl.greater("stock", 100), fl.less("stock", 2, inclusive=True)],
        anded=[fl.tag_in("status", ["active"]), fl.tags_holds_any("tags", ["eco"]), fl.int_not_in("discount_pct", [0])],
    )
    return _ids(visible_listings(spark, data_dir).where(cond))


COMPOSED_FILTER_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE (stock > 100 OR stock <= 2) AND status = 'active' "
    "AND list_contains(tags, 'eco') AND (discount_pct IS NULL OR discount_pct <> 0)"
)


def filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """('zubelux' in the title OR tagged 'rare') AND NOT rating >= 4.0."""
    df = visible_listings(spark, data_dir)
    cond = (tx.has_token(tx.spaced("title"), "zubelux") | fl.tags_holds_any("tags", ["rare"])) & fl.negate(
        fl.greater("rating", 4.0, inclusive=True)
    )
    return _ids(df.where(cond))


NESTED_EXPRESSION_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE (list_contains({sql_tokens('title')}, 'zubelux') "
    "OR coalesce(list_contains(tags, 'rare'), false)) AND NOT coalesce(rating >= 4.0, false)"
)
