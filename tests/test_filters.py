"""Filter jobs agree with their SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from seekframe.plans import listing_filters as lf

from comparing import duck_for, rows_of_duck, rows_of_spark

CASES = [
    (lf.filter_int_in, lf.DISCOUNT_IN_SET_SQL),
    (lf.filter_int_not_in, lf.DISCOUNT_NOT_IN_SET_SQL),
    (lf.filter_int_range, lf.DISCOUNT_BETWEEN_SQL),
    (lf.filter_int_greater, lf.DISCOUNT_AT_LEAST_SQL),
    (lf.filter_int_less, lf.DISCOUNT_BELOW_SQL),
    (lf.filter_null, lf.UNRATED_SQL),
    (lf.filter_not_null, lf.EXPIRING_SQL),
    (lf.filter_float_range, lf.RATING_BETWEEN_SQL),
    (lf.filter_float_compare, lf.RATING_BELOW_SQL),
    (lf.filter_date_equal, lf.EXPIRES_ON_DAY_SQL),
    (lf.filter_date_range, lf.EXPIRES_IN_JULY_SQL),
    (lf.filter_datetime, lf.CREATED_IN_MARCH_2024_SQL),
    (lf.filter_tag_in, lf.SOLD_OR_UNSET_SQL),
    (lf.filter_tag_not_in, lf.NOT_VINTAGE_OR_SALE_SQL),
    (lf.filter_bool, lf.NOT_SHIPPING_FREE_SQL),
    (lf.filter_geo_radius, lf.PICKUP_NEAR_PARIS_SQL),
    (lf.filter_refs_in, lf.REFERENCES_1000_OR_1003_SQL),
    (lf.filter_refs_not_in, lf.NOT_REFERENCING_1000_SQL),
    (lf.filter_soft_delete, lf.LIVE_LISTINGS_SQL),
    (lf.filter_in_keys, lf.CHANGED_LISTINGS_SQL),
    (lf.filter_compose, lf.COMPOSED_FILTER_SQL),
    (lf.filter_expression, lf.NESTED_EXPRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), sql)
    assert got == want
    assert len(got) > 0
