"""Jobs over the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.operators import search
from seekframe.sources.tables import read_table

TOP_QUERIES = 100
# Unicode white space (tab, LF, VT, FF, CR, the separators 1C-1F, space, NEL,
# no-break space, and the Zs/Zl/Zp spaces), the set Python's str.split uses.
UNICODE_WHITESPACE = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def normalised_query(c: str = "query_text"):
    """Lower-cased, white-space runs collapsed to one space, trimmed.

    Free text typed by users can carry any Unicode space (a pasted no-break
    space, say), so every Unicode white-space character counts here.
    """
    return F.trim(F.regexp_replace(F.lower(F.col(c)), UNICODE_WHITESPACE + "+", " "))


def search_request_top_queries(spark: SparkSession, data_dir: str, k: int = TOP_QUERIES) -> DataFrame:
    """The ``k`` most requested normalised queries with their session counts.

    A request logged twice counts once.  Counting is a map-side combined
    aggregation, so a query that makes up a large share of traffic is
    pre-counted in every partition; the top ``k`` is a per-partition top-k.
    """
    reqs = read_table(spark, data_dir, "search_requests").dropDuplicates(["request_id"])
    q = reqs.select(normalised_query().alias("query"), "request_id", "session_id").where(F.col("query") != F.lit(""))
    # Requests are unique after the de-duplication, so a plain count counts them.
    counts = q.groupBy("query").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"))
    return search.top(counts, [F.col("requests").desc(), F.col("query").asc()], k).select(
        "rank", "query", "requests", "sessions"
    )


_DUCK_WS = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
TOP_QUERIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
q AS (SELECT trim(regexp_replace(lower(query_text), '{_DUCK_WS}+', ' ', 'g')) AS query, request_id, session_id FROM r),
c AS (SELECT query, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions FROM q WHERE query <> '' GROUP BY query)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, query) AS INT) AS rank, query, requests, sessions
FROM c ORDER BY requests DESC, query LIMIT {TOP_QUERIES}
"""
