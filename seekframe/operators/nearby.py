"""Join points to the circles that hold them, and find the nearest points.

Space is cut into cubes whose side is a power of two.  A circle uses the size
that is at least twice its radius, so it touches at most two cubes in each
direction, and points are filed under the sizes in use.  The join is then an
equality on the cube, followed by the exact distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.functions import geo

# Two cubes of 2^25 m hold the Earth; below 2^3 m more sizes gain nothing.
SMALLEST, LARGEST = 3, 25


def _cubes(position: list[Column], size: Column, reach: Column | float = 0.0) -> Column:
    """The cubes of side ``2^size`` m that lie within ``reach`` of a position."""
    side = F.pow(F.lit(2.0), size)
    x, y, z = [
        F.array_distinct(F.array(F.floor((p - reach) / side), F.floor((p + reach) / side))) for p in position
    ]
    return F.flatten(
        F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.struct(
            size.cast("int").alias("size"), i.alias("x"), j.alias("y"), k.alias("z")
        )))))
    )


def within_circles(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Every pair of a point and a circle that holds it, with ``distance_m``.

    ``points`` has ``lon`` and ``lat``; ``circles`` has ``near_lon``,
    ``near_lat`` and ``radius_m``.  Rows with a NULL among these match nothing.
    """
    # A centimetre more than the radius, for rounding.
    reach = F.least(F.col("radius_m"), F.lit(2.0 * geo.EARTH_RADIUS_M)) + F.lit(0.01)
    size = F.ceil(F.log2(reach * 2))
    sized = circles.where(F.col("radius_m") >= 0).withColumn(
        "_size", F.least(F.greatest(size, F.lit(SMALLEST)), F.lit(LARGEST)).cast("int")
    )
    tiled = sized.dropna(subset=["near_lon", "near_lat"]).withColumn(
        "_cube", F.explode(_cubes(geo.position("near_lon", "near_lat"), F.col("_size"), reach))
    )
    sizes = sized.select(F.collect_set("_size")).scalar()
    filed = (
        points.dropna(subset=["lon", "lat"])
        .withColumn("_filed", F.explode(sizes))
        .withColumn("_cube", _cubes(geo.position("lon", "lat"), F.col("_filed"))[0])
    )
    return (
        filed.join(tiled, "_cube")
        .withColumn("distance_m", geo.distance_m("lon", "lat", "near_lon", "near_lat"))
        .where(F.col("distance_m") <= F.col("radius_m"))
        .drop("_cube", "_filed", "_size")
    )


def nearest(points: DataFrame, key: str, places: DataFrame, k: int, radius_m: float) -> DataFrame:
    """The ``k`` nearest points of every place, at most ``radius_m`` away:
    ``(near_lon, near_lat, rank, <key>, distance_m)``.

    ``places`` holds distinct ``near_lon, near_lat``.  Points at the same spot
    count by ``key``.  A place in a dense area looks no further than the
    smallest cube around it that holds ``k`` points, so the work for each
    place does not grow with the density.
    """
    spot = Window.partitionBy("lon", "lat").orderBy(key)
    some = (
        points.dropna(subset=["lon", "lat"])
        .select(key, "lon", "lat")
        .withColumn("_nth", F.row_number().over(spot))
        .where(F.col("_nth") <= k)
        .drop("_nth")
    )
    widest = max(SMALLEST, int(radius_m).bit_length())
    sizes = F.array(*[F.lit(s) for s in range(SMALLEST, widest + 1)])

    def filed(rows: DataFrame, lon: str, lat: str) -> DataFrame:
        sized = rows.withColumn("_size", F.explode(sizes))
        return sized.withColumn("_cube", _cubes(geo.position(lon, lat), F.col("_size"))[0])

    full = filed(some, "lon", "lat").groupBy("_cube").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    dense = filed(places, "near_lon", "near_lat").join(full, "_cube").groupBy("near_lon", "near_lat").agg(F.min("_size").alias("_size"))
    # The way over the ground along the longest line in a cube, a little more for rounding.
    across = F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), F.col("_size")) / (2 * geo.EARTH_RADIUS_M)
    diagonal = F.asin(F.least(across, F.lit(1.0))) * F.lit(2 * geo.EARTH_RADIUS_M * 1.0001)
    circles = places.join(dense, ["near_lon", "near_lat"], "left").select(
        "near_lon", "near_lat", F.least(F.lit(float(radius_m)), diagonal).alias("radius_m")
    )
    order = Window.partitionBy("near_lon", "near_lat").orderBy("distance_m", "lon", "lat", key)
    return (
        within_circles(some, circles)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("near_lon", "near_lat", "rank", key, "distance_m")
    )
