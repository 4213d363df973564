"""The catalog search table agrees with its SQL statement."""

from __future__ import annotations

from comparing import duck_for, rows_of_duck, rows_of_spark
from seekframe.plans import listing_catalog as lc


def test_catalog_equals_sql(spark, sf001):
    rows = rows_of_spark(lc.listing_catalog_index_build(spark, sf001))
    assert rows and rows == rows_of_duck(duck_for(sf001), lc.LISTING_CATALOG_SQL)
