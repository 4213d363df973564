"""Member searches, nearest listings and searches without results, against SQL and brute force."""

from __future__ import annotations

import math
import random
import re

import pytest
from comparing import duck_for, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F
from seekframe.functions import text as tx
from seekframe.operators import nearby
from seekframe.plans import member_search as ms
from seekframe.sources.tables import read_table
from test_text import py_summary


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_member_search_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(ms.member_address_search(spark, data_dir))
    assert got and got == rows_of_duck(duck_for(data_dir), ms.MEMBER_SEARCH_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nearby_listings_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def rounded(rows):
        return sorted((m, r, i, round(d, 3)) for m, r, i, d in rows)

    got = rounded(ms.member_nearby_listings(spark, data_dir).collect())
    assert got and got == rounded(duck_for(data_dir).execute(ms.NEARBY_LISTINGS_SQL).fetchall())


def _metres(a, b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_circles_over_poles_date_line_and_the_whole_earth(spark):
    rnd = random.Random(5)
    points = [(rnd.uniform(-180, 180), rnd.choice([-1, 1]) * rnd.uniform(0, 90)) for _ in range(300)]
    points += [(rnd.choice([-180, 179.99]) + rnd.uniform(0, 0.01), rnd.uniform(-1, 1)) for _ in range(50)]
    circles = [(*rnd.choice(points), r) for r in (0.0, 7.996, 900.0, 63_968.0, 2e6, 9e6, 2.1e7) for _ in range(4)]
    p = spark.createDataFrame([(i, *q) for i, q in enumerate(points)] + [(-1, None, 1.0)], "id long, lon double, lat double")
    c = spark.createDataFrame([(i, *q) for i, q in enumerate(circles)] + [(-1, 1.0, 1.0, None)], "c long, near_lon double, near_lat double, radius_m double")
    got = sorted((r.c, r.id) for r in nearby.within_circles(p, c).select("c", "id").collect())
    assert got == sorted((i, j) for i, q in enumerate(circles) for j, x in enumerate(points) if _metres(q[:2], x) <= q[2])


def test_nearest_where_points_are_dense_and_where_they_are_few(spark):
    rnd = random.Random(6)
    points = [(13.4 + rnd.gauss(0, 0.0005), 52.5 + rnd.gauss(0, 0.0005)) for _ in range(400)]
    points += [(13.4, 52.5)] * 30 + [(13.4 + rnd.uniform(-0.05, 0.05), 52.5 + rnd.uniform(-0.05, 0.05)) for _ in range(100)]
    places = sorted(set(points[::17]))
    p = spark.createDataFrame([(i, *q) for i, q in enumerate(points)], "id long, lon double, lat double")
    q = spark.createDataFrame(places, "near_lon double, near_lat double")
    got = {(r.near_lon, r.near_lat, r["rank"]): r.id for r in nearby.nearest(p, "id", q, 5, 1500.0).collect()}
    want = {}
    for place in places:
        near = sorted((round(_metres(place, x), 6), i) for i, x in enumerate(points) if _metres(place, x) <= 1500)
        want |= {(*place, n + 1): i for n, (_, i) in enumerate(near[:5])}
    assert got == want


def test_member_search_without_members_or_requests(spark, odd):
    none = read_table(spark, odd, "member_searches").where(F.lit(False))
    docs = ms.member_address_rows(read_table(spark, odd, "members"), read_table(spark, odd, "addresses"))
    assert ms.search_members(docs, none).count() == 0
    assert ms.search_members(docs.where(F.lit(False)), read_table(spark, odd, "member_searches")).count() == 0


def test_summary_of_a_long_text(spark):
    text = " ".join(["word"] * 30_000 + ["tor"] + ["word"] * 30_000)
    df = spark.createDataFrame([(text,), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.summarize("t", ["tor"])).collect()]
    assert got == [py_summary(text, ["tor"]), "", None]
