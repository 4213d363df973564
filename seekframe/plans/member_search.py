"""Searches over the member-address table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import geo
from seekframe.functions import text as tx
from seekframe.operators import conjunction, nearby
from seekframe.operators.postings import exploded_tokens
from seekframe.plans.common import sql_tokens, visible_listings
from seekframe.plans.member_index import MEMBER_KEY, live_members, member_address_rows
from seekframe.sources.storage import write_once
from seekframe.sources.tables import read_table

PAGE_SIZE = 20
MIN_PREFIX_BYTES = 2
TEXT_FIELDS = ("name", "address_line1", "city")
NEAREST_LISTINGS = 10
NEARBY_M = 2000.0
CIRCLE = ["near_lon", "near_lat", "radius_km"]


def _queries(requests: DataFrame) -> DataFrame:
    """``request_id, qkey, mode, words`` and the circle (all NULL for none).

    Every document counts as holding the empty word, which stands for a term
    search without words."""
    words = F.array_sort(F.array_distinct(F.coalesce(tx.tokens("query_text"), F.array().cast("array<string>"))))
    whole = F.col("near_lon").isNotNull() & F.col("near_lat").isNotNull() & F.col("radius_km").isNotNull()
    prefixes = F.filter(words, lambda w: F.octet_length(w) >= MIN_PREFIX_BYTES)
    q = requests.where(F.col("mode").isin("terms", "prefix")).dropDuplicates(["request_id"]).select(
        "request_id",
        "mode",
        F.when(F.col("mode") == "prefix", prefixes).when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words).alias("words"),
        *[F.when(whole, F.col(c)).alias(c) for c in CIRCLE],
    )
    parts = ["mode", "words", *CIRCLE]
    # 128 bits: two queries never share a key in practice.  NULLs are hashed as a flag, as a hash skips them.
    flag = F.col("radius_km").isNull()
    return q.withColumn("qkey", F.struct(F.xxhash64(flag, *parts).alias("h1"), F.xxhash64(F.lit("second"), flag, *parts).alias("h2")))


def _held_words(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """``(word, member_id)`` for every word or prefix of the queries that a document holds,
    and with the empty word the document's place ``x, y, z``.

    Prefixes are marked with a trailing space, which no token has.  They are
    looked up among the distinct tokens, cut to the lengths in use."""
    tokens = exploded_tokens(docs, MEMBER_KEY, {f: F.col(f) for f in TEXT_FIELDS}).select("term", MEMBER_KEY).distinct()
    prefixes = queries.where(F.col("mode") == "prefix").select(F.explode("words").alias("word")).distinct()
    lengths = prefixes.select(F.collect_set(F.length("word") - 1)).scalar()
    cut = tokens.select("term").distinct().withColumn("_length", F.explode(lengths)).where(F.col("_length") <= F.length("term"))
    starts = cut.select("term", F.concat(F.expr("left(term, _length)"), F.lit(" ")).alias("word")).join(prefixes, "word", "left_semi")
    return (
        tokens.withColumnRenamed("term", "word")
        .unionByName(tokens.join(starts, "term").select("word", MEMBER_KEY).distinct())
        .unionByName(docs.select(F.lit("").alias("word"), MEMBER_KEY, *[c.alias(n) for n, c in zip("xyz", geo.position("geo.lon", "geo.lat"))]), allowMissingColumns=True)
    )


def search_members(docs: DataFrame, requests: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """First ``k`` members by id, and the number of all, for every request.

    ``docs`` has the columns of the member-address table.  Equal requests are
    searched once.  A search by place alone is answered from the points; one
    by words, from the words, and its matches are then measured."""
    requests = _queries(requests)
    mark = F.when(F.col("mode") == "prefix", F.transform("words", lambda w: F.concat(w, F.lit(" ")))).otherwise(F.col("words"))
    queries = requests.drop("request_id").dropDuplicates(["qkey"]).withColumn("words", mark)
    centre = dict(zip(("cx", "cy", "cz"), geo.position("near_lon", "near_lat")))
    circles = queries.where(F.col("radius_km").isNull() | (F.col("radius_km") >= 0)).select(
        "qkey", "words", *[c.alias(n) for n, c in centre.items()], geo.straight_m(F.col("radius_km") * 1000).alias("reach")
    )
    held = write_once(_held_words(docs, queries), "member_words")
    pages = conjunction.ranked(conjunction.holding_all(circles, held, MEMBER_KEY, k), MEMBER_KEY)
    return requests.select("request_id", "qkey").join(pages, "qkey").select("request_id", "rank", MEMBER_KEY, "total")


def member_address_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page and total of every logged member search."""
    docs = member_address_rows(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "addresses"))
    return search_members(write_once(docs, "member_address_search"), read_table(spark, data_dir, "member_searches"))


def member_nearby_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest visible listings within 2 km of every live member's address.

    Members at one address share one search."""
    places = read_table(spark, data_dir, "addresses").select("address_id", F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat")).dropna()
    members = live_members(read_table(spark, data_dir, "members")).select(MEMBER_KEY, "address_id").dropna()
    homes = members.join(places, "address_id").select(MEMBER_KEY, "near_lon", "near_lat")
    goods = visible_listings(spark, data_dir).select("listing_id", F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat"))
    found = nearby.nearest(goods, "listing_id", homes.select("near_lon", "near_lat").distinct(), NEAREST_LISTINGS, NEARBY_M)
    return homes.join(found, ["near_lon", "near_lat"]).select(MEMBER_KEY, "rank", "listing_id", "distance_m")


def _words_sql(column: str) -> str:
    return f"list_distinct({sql_tokens(f"coalesce({column}, '')")})"


_METRES = """2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians({lat}) - radians({lat0})) / 2), 2)
  + cos(radians({lat})) * cos(radians({lat0})) * pow(sin((radians({lon}) - radians({lon0})) / 2), 2))))"""

MEMBER_SEARCH_SQL = f"""
WITH d AS (
  SELECT member_id, round(a.lon, 6) AS lon, round(a.lat, 6) AS lat,
         list_concat({_words_sql('display_name')}, {_words_sql('a.line1')}, {_words_sql('a.city')}) AS held
  FROM members m LEFT JOIN addresses a ON a.address_id = m.address_id WHERE m.fake_delete IS NULL OR m.fake_delete = 0),
r AS (
  SELECT DISTINCT ON (request_id) request_id, mode, near_lon, near_lat, radius_km, {_words_sql('query_text')} AS words
  FROM member_searches),
q AS (
  SELECT request_id, mode, near_lon, near_lat, radius_km,
         CASE WHEN mode = 'prefix' THEN list_filter(words, lambda w: strlen(w) >= {MIN_PREFIX_BYTES}) ELSE words END AS words
  FROM r WHERE mode IN ('terms', 'prefix')),
hit AS (
  SELECT request_id, member_id FROM q, d
  WHERE (CASE WHEN mode = 'terms' THEN list_has_all(held, words)
              ELSE len(words) > 0 AND len(list_filter(words, lambda w: len(list_filter(held, lambda t: starts_with(t, w))) = 0)) = 0 END)
    AND (near_lon IS NULL OR near_lat IS NULL OR radius_km IS NULL
         OR {_METRES.format(lon='lon', lat='lat', lon0='near_lon', lat0='near_lat')} <= radius_km * 1000))
SELECT request_id, CAST(row_number() OVER w AS INT) AS rank, member_id, count(*) OVER (PARTITION BY request_id) AS total
FROM hit WINDOW w AS (PARTITION BY request_id ORDER BY member_id) QUALIFY rank <= {PAGE_SIZE}
"""

NEARBY_LISTINGS_SQL = f"""
WITH h AS (
  SELECT member_id, a.lon, a.lat FROM members m JOIN addresses a USING (address_id)
  WHERE (m.fake_delete IS NULL OR m.fake_delete = 0) AND a.lon IS NOT NULL AND a.lat IS NOT NULL),
p AS (
  SELECT member_id, listing_id, {_METRES.format(lon='pickup_lon', lat='pickup_lat', lon0='lon', lat0='lat')} AS distance_m
  FROM h JOIN listings ON pickup_lat BETWEEN lat - 0.02 AND lat + 0.02 AND fake_delete = 0)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY distance_m, listing_id) AS INT) AS rank, listing_id, distance_m
FROM p WHERE distance_m <= {NEARBY_M} QUALIFY rank <= {NEAREST_LISTINGS}
"""
