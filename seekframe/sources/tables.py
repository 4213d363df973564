"""Declared schemas of the marketplace source tables and their change feeds.

Sources are always read with a declared schema, so a job never depends on
schema inference and a column that changes type fails the read instead of
silently changing the search table.  Times are wall-clock values without a
zone (``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, B, TS = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()
STR_LIST = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source columns of a listing other than its key, in source order.
LISTING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("seller_id", L), ("stock", L), ("discount_pct", L), ("price", D), ("rating", D),
    ("title", S), ("subtitle", S), ("status", S), ("item_condition", S), ("tags", STR_LIST),
    ("is_featured", B), ("ships_free", B), ("created_at", TS), ("expires_at", TS),
    ("category_id", L), ("extra_categories", S), ("pickup_lon", D), ("pickup_lat", D),
    ("lang", S), ("rank_boost", D), ("fake_delete", L),
]
LISTINGS = _schema(("listing_id", L), *LISTING_COLUMNS)

CHANGE_HEAD: list[tuple[str, T.DataType]] = [
    ("seq", L), ("op", S),
]
CHANGE_META: list[tuple[str, T.DataType]] = [
    ("changed", STR_LIST), ("committed_at", TS), ("received_at", TS),
]
LISTING_CHANGES = _schema(*CHANGE_HEAD, ("listing_id", L), *CHANGE_META, *LISTING_COLUMNS)

MEMBER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("display_name", S), ("email", S), ("address_id", L), ("joined_at", TS), ("fake_delete", L),
]
MEMBERS = _schema(("member_id", L), *MEMBER_COLUMNS)
# The member change feed carries these columns (it has no joined_at).
MEMBER_CHANGE_COLUMNS = [c for c in MEMBER_COLUMNS if c[0] != "joined_at"]
MEMBER_CHANGES = _schema(*CHANGE_HEAD, ("member_id", L), *CHANGE_META, *MEMBER_CHANGE_COLUMNS)

ADDRESSES = _schema(
    ("address_id", L), ("line1", S), ("line2", S), ("city", S), ("postcode", S),
    ("country_code", S), ("lon", D), ("lat", D), ("updated_at", TS),
)
CATEGORIES = _schema(("category_id", L), ("name", S), ("parent_id", L), ("created_at", TS))
SEARCH_REQUESTS = _schema(
    ("request_id", L), ("received_at", TS), ("index_name", S), ("query_text", S), ("mode", S),
    ("in_fields", STR_LIST), ("page", T.IntegerType()), ("page_size", T.IntegerType()),
    ("sort_field", S), ("sort_desc", B), ("session_id", S),
)
MEMBER_SEARCHES = _schema(
    ("request_id", L), ("received_at", TS), ("query_text", S), ("mode", S), ("near_lon", D), ("near_lat", D), ("radius_km", D),
)
INDEX_CURSORS = _schema(("index_name", S), ("last_id", L), ("saved_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "members": MEMBERS,
    "member_changes": MEMBER_CHANGES,
    "addresses": ADDRESSES,
    "categories": CATEGORIES,
    "search_requests": SEARCH_REQUESTS,
    "member_searches": MEMBER_SEARCHES,
    "index_cursors": INDEX_CURSORS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a change feed stored as Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
