"""Plan checks and properties: pushdown, no Python in hot paths, complements
partition a table, pages concatenate to the full ranking."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seekframe.functions import filters as fl
from seekframe.functions import text as tx
from seekframe.operators import search
from seekframe.plans import listing_filters as lf
from seekframe.plans import listing_results as lres


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,pushed",
    [
        (lf.filter_int_in, "In(discount_pct"),
        (lf.filter_int_range, "GreaterThanOrEqual(discount_pct"),
        (lf.filter_datetime, "created_at"),
        (lf.filter_date_range, "expires_at"),
        (lf.filter_geo_radius, "GreaterThanOrEqual(pickup_lat"),
        (lf.filter_int_less, "Or(IsNull(discount_pct)"),
        (lf.filter_tag_in, "status"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    plan = plan_of(job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and any(pushed in line for line in scan), scan


def test_projection_is_pruned(spark, sf001):
    plan = plan_of(lf.filter_int_in(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<listing_id:bigint,discount_pct:bigint,fake_delete:bigint>" in scan


@pytest.mark.parametrize(
    "job", [lf.filter_expression, lf.filter_refs_in, lres.search_return, lres.listing_search_page, lres.geo_nearby_search]
)
def test_no_python_in_filters(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_page_cut_is_a_top_k(spark, sf001):
    plan = plan_of(lres.search_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-5, 5)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "", "A"])),
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", ""])), max_size=3)),
    ),
    max_size=25,
)


@settings(max_examples=20, deadline=None)
@given(rows=rows_strategy)
def test_filter_and_negation_partition_the_rows(spark, rows):
    data = [(i, n, t, ts) for i, (n, t, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, n long, tag string, tags array<string>")
    total = {r.id for r in df.collect()}
    pairs = [
        (fl.int_in("n", [1, 2]), fl.int_not_in("n", [1, 2])),
        (fl.tag_in("tag", ["a", ""]), fl.tag_not_in("tag", ["a", ""])),
        (fl.tags_holds_any("tags", ["x"]), fl.tags_holds_none("tags", ["x"])),
        (fl.less("n", 0, nulls="sql"), fl.negate(fl.less("n", 0, nulls="sql"))),
    ]
    for pos, neg in pairs:
        a = {r.id for r in df.where(pos).collect()}
        b = {r.id for r in df.where(neg).collect()}
        assert a | b == total and not (a & b)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=40), size=st.integers(1, 7))
def test_pages_concatenate_to_the_full_ranking(spark, values, size):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    order = search.order_by("v", True, "id")
    full = [r.id for r in sorted(search.rank_all(df, order, partitions=3).collect(), key=lambda r: r["rank"])]
    assert sorted(r["rank"] for r in search.rank_all(df, order, partitions=3).collect()) == list(range(1, len(values) + 1))
    pages = []
    for p in range(1, len(values) // size + 2):
        pages += [r.id for r in sorted(search.page(df, order, p, size).collect(), key=lambda r: r["rank"])]
    assert pages == full
    want = [i for i, _ in sorted(enumerate(values), key=lambda t: (t[1] is not None, t[1] if t[1] is not None else 0, t[0]), reverse=True)]
    assert full == want


def test_time_filters_at_second_precision(spark):
    t = dt.datetime(2000, 5, 12, 3, 0, 0)
    rows = [(i, t + dt.timedelta(hours=h - 2, microseconds=us)) for i, (h, us) in enumerate([(0, 0), (1, 0), (1, 999999), (2, 1), (3, 0)])]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    ids = lambda c: sorted(r.id for r in df.where(c).collect())
    assert ids(fl.datetime_greater("ts", t)) == [4]
    assert ids(fl.datetime_equal("ts", t)) == [3]
    assert ids(fl.datetime_range("ts", t - dt.timedelta(hours=1), t)) == [1, 2, 3]
    assert ids(fl.date_equal("ts", t)) == []
    assert ids(fl.date_less("ts", t)) == []


def test_text_forms_small_rows(spark):
    # Made-up titles with mixed case, punctuation and odd white space.
    rows = [(1, "Red  Bolt,\tbig"), (2, "red bolt"), (3, None), (4, "   "), (5, "BOLT red")]
    df = spark.createDataFrame(rows, "id long, t string").withColumn("s", tx.spaced("t"))
    ids = lambda c: sorted(r.id for r in df.where(c).collect())
    assert ids(tx.has_token(F.col("s"), "bolt")) == [2, 5]
    assert ids(tx.has_phrase(F.col("s"), "red bolt")) == [2]
    assert ids(tx.match_prefix(F.col("s"), "bo r x")) == [1, 2, 5]
    toks = {r.id: r.k for r in df.select("id", tx.tokens("t").alias("k")).collect()}
    assert toks[3] is None and toks[4] == [] and toks[1] == ["red", "bolt,", "big"]
    hl = {r.id: r.h for r in df.select("id", tx.highlight("t", ["red"]).alias("h")).collect()}
    assert hl[1] == "<b>Red</b>  Bolt,\tbig" and hl[5] == "BOLT <b>red</b>"


def test_hydration_of_a_large_page(spark):
    from seekframe.operators import search

    source = spark.range(30_000).withColumn("wide", F.repeat(F.lit("x"), F.lit(20)))
    page = source.where("id < 12000").select("id", (12_000 - F.col("id")).alias("rank"))
    got = search.hydrate(page, source, "id").select("id").collect()
    assert [r.id for r in got] == list(range(11_999, -1, -1))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_and_quantiles_of_many_rows_with_payload(spark, tmp_path, reuse):
    from seekframe.operators import reducers, search

    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(500_000).select("id", F.hash("id").alias("v"), F.concat(F.lit("row "), "id").alias("payload"))
        search.rank_all(rows, search.order_by("v", False, "id")).write.parquet(str(tmp_path / "ranked"))
        ranked = spark.read.parquet(str(tmp_path / "ranked"))
        assert tuple(ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (500_000, 1, 500_000)
        want = rows.orderBy("v", "id").limit(250_000).agg(F.max("v")).first()[0]
        assert ranked.where("rank = 250000").first().v == want
        assert reducers.quantile_exact(rows, [], "v", 0.5, "median").first().median == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
