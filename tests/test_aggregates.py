"""Aggregation jobs: SQL statements, error bounds for sketches, and the
reducer cases with hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seekframe.operators import aggregate as ag
from seekframe.operators import reducers as rd
from seekframe.plans import listing_aggregates as la

from comparing import duck_for, rows_of_duck, rows_of_spark

CASES = [
    (la.reduce_count, la.LISTINGS_PER_CATEGORY_SQL),
    (la.reduce_count_distinct, la.SELLERS_PER_CATEGORY_SQL),
    (la.reduce_sum, la.STOCK_PER_CATEGORY_SQL),
    (la.reduce_min, la.MIN_PRICE_SQL),
    (la.reduce_max, la.MAX_PRICE_SQL),
    (la.reduce_avg, la.AVG_PRICE_SQL),
    (la.reduce_stddev, la.RATING_STDDEV_SQL),
    (la.reduce_quantile, la.MEDIAN_PRICE_SQL),
    (la.reduce_to_list, la.CONDITIONS_PER_CATEGORY_SQL),
    (la.reduce_first_value, la.FIRST_TITLE_SQL),
    (la.reduce_first_value_by, la.TOP_PRICED_LISTING_SQL),
    (la.agg_group_by, la.LISTINGS_PER_CATEGORY_CONDITION_SQL),
    (la.agg_sort, la.LISTINGS_PER_STATUS_RANKED_SQL),
    (la.agg_load, la.LOADED_FIELDS_SQL),
    (la.agg_apply, la.HAS_RATING_SQL),
    (la.agg_filter, la.LOW_STOCK_CATEGORIES_SQL),
    (la.listing_facet_counts, la.CONDITION_FACETS_SQL),
    (la.seller_listing_rollup, la.SELLER_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_aggregate_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), sql)
    assert got == want
    assert len(got) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r[0]: r[1] for r in duck_for(data_dir).execute(la.SELLERS_PER_CATEGORY_SQL).fetchall()}
    got = {r.category_id: r.sellers for r in la.reduce_count_distinct_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantile_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck_for(data_dir)
    prices = {}
    for cat, price in con.execute("SELECT category_id, price FROM listings WHERE fake_delete = 0").fetchall():
        prices.setdefault(cat, []).append(price)
    got = {r.category_id: r.p90_price for r in la.reduce_quantile_approx(spark, data_dir).collect()}
    assert got.keys() == prices.keys()
    for k, vs in prices.items():
        vs.sort()
        n = len(vs)
        target = math.ceil(0.9 * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == got[k]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (k, got[k])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_random_sample_is_a_stable_subset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck_for(data_dir)
    groups = {}
    for cat, lid in con.execute("SELECT category_id, listing_id FROM listings WHERE fake_delete = 0").fetchall():
        groups.setdefault(cat, set()).add(lid)
    first = {r.category_id: r.sample for r in la.reduce_random_sample(spark, data_dir).collect()}
    again = {r.category_id: r.sample for r in la.reduce_random_sample(spark, data_dir).collect()}
    assert first == again
    assert first.keys() == groups.keys()
    for k, members in groups.items():
        assert len(first[k]) == min(la.SAMPLE_SIZE, len(members)) == len(set(first[k]))
        assert set(first[k]) <= members


FLAT = [(1, 1, 10.0), (2, 1, 10.0), (3, 1, 10.0), (4, 1, 10.0), (5, 2, 10.0), (6, 2, 10.0)]
SPREAD = [(1, 1, 10.0), (2, 1, 20.0), (3, 1, 30.0), (4, 1, 40.0), (5, 2, 20.0), (6, 2, 30.0)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, int_val long, float_val double")


def _per_group(df, *reducers):
    return {r[0]: tuple(r[1:]) for r in ag.group_by(df, ["int_val"], *reducers).collect()}


def test_reducer_cases(spark):
    flat, spread = _df(spark, FLAT), _df(spark, SPREAD)
    assert _per_group(flat, rd.sum_("float_val", "s")) == {1: (40.0,), 2: (20.0,)}
    assert _per_group(flat, rd.count("n")) == {1: (4,), 2: (2,)}
    assert _per_group(flat, rd.count_distinct_approx("id", "d")) == {1: (4,), 2: (2,)}
    assert _per_group(spread, rd.min_("float_val", "m")) == {1: (10.0,), 2: (20.0,)}
    assert _per_group(spread, rd.max_("float_val", "m")) == {1: (40.0,), 2: (30.0,)}
    assert _per_group(spread, rd.avg("float_val", "m")) == {1: (25.0,), 2: (25.0,)}
    sd = _per_group(spread, rd.stddev("float_val", "m"))
    assert abs(sd[1][0] - 12.9099444874) < 1e-9 and abs(sd[2][0] - 7.07106781187) < 1e-9
    q = {r.int_val: r.q for r in rd.quantile_exact(spread, ["int_val"], "float_val", 0.5, "q").collect()}
    assert q == {1: 20.0, 2: 20.0}
    lists = _per_group(spread, rd.to_list("float_val", "l"))
    assert lists == {1: ([10.0, 20.0, 30.0, 40.0],), 2: ([20.0, 30.0],)}
    assert _per_group(spread, rd.first_value("float_val", "id", "f")) == {1: (10.0,), 2: (20.0,)}
    filtered = ag.Aggregation().group_by(["int_val"], rd.sum_("float_val", "s")).filter(F.col("int_val") < 2).run(flat)
    assert [tuple(r) for r in filtered.collect()] == [(1, 40.0)]


def test_quantile_edges(spark):
    rows = [(1, None, 5.0), (2, None, None), (3, 7, 1.0), (4, 7, 1.0), (5, 7, 9.0)]
    df = spark.createDataFrame(rows, "id long, g long, v double")
    got = {r.g: r.q for r in rd.quantile_exact(df, ["g"], "v", 0.5, "q").collect()}
    assert got == {None: 5.0, 7: 1.0}
    top = {r.g: r.q for r in rd.quantile_exact(df, ["g"], "v", 1.0, "q").collect()}
    assert top == {None: 5.0, 7: 9.0}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pipeline_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(la.agg_pipeline(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), la.PIPELINE_SQL)
    assert got == want and got


def test_exact_quantile_hot_group_over_many_partitions(spark):
    import random

    rnd = random.Random(7)
    # A made-up hot group holding most rows, with repeated and NULL values.
    rows = [(1 if rnd.random() < 0.7 else rnd.choice([2, 3, None]), rnd.choice([None, *range(50)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long")
    for q in (0.0, 0.1, 0.5, 0.9, 1.0):
        got = {r.g: r.x for r in rd.quantile_exact(df, ["g"], "v", q, "x", partitions=7).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            vs = sorted(v for gg, v in rows if gg == g and v is not None)
            if vs:
                want[g] = vs[max(math.ceil(q * len(vs)), 1) - 1]
        assert got == want, q
