"""Countries for locations that lack one, from the nearest location that has one.

Locations are points on a unit sphere in space, so neither the poles nor the 180th
meridian are special. Known points are indexed by cubes, each split into 64 smaller
ones on the next level. A search starts with the cube around the whole sphere. On
each level it goes on with the occupied cubes inside those it has, and keeps only the
ones that can hold the nearest point: those no farther away than the far corner of the
closest one. So it stays with a few cubes on each level, however far away the
nearest known point is, and never meets all known points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.cleaning import clean_geo
from postpulse.session import materialize, new_work_folder
from postpulse.sources.sinks import store_table
from postpulse.sources.tables import read_raw

EARTH_RADIUS = 6_371_000
#: Levels of cubes; the smallest are about 50 m wide.
LEVELS = 9
AXES = ("x", "y", "z")
#: Points that are this much farther than the nearest still count: their distance may
#: round to the same metre.
ONE_METRE = 1.5 / EARTH_RADIUS


def _on_sphere(points: DataFrame) -> DataFrame:
    """``points`` with their place in space, ``x``, ``y`` and ``z`` from -1 to 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.select("*", (F.cos(lat) * F.cos(lon)).alias("x"),
                         (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cube(level: int) -> list[Column]:
    """The cube of a point on a level, by its number along each axis."""
    last = 4 ** level - 1
    return [F.least(F.floor((F.col(axis) + 1) / 2 * 4 ** level), F.lit(last)).alias(f"c{axis}")
            for axis in AXES]


def _range_to_cube(level: int) -> tuple[Column, Column]:
    """The smallest and largest distance of a point to a cube."""
    width = 2 / 4 ** level
    near, far = [], []
    for axis in AXES:
        low = F.col(f"c{axis}") * width - 1
        below, above = low - F.col(axis), F.col(axis) - (low + width)
        near.append(F.pow(F.greatest(below, above, F.lit(0.0)), F.lit(2)))
        far.append(F.pow(F.greatest(F.abs(below), F.abs(above)), F.lit(2)))
    return F.sqrt(sum(near[1:], near[0])), F.sqrt(sum(far[1:], far[0]))


def great_circle(latitude: Column, longitude: Column, other_latitude: Column,
                 other_longitude: Column) -> Column:
    """Metres between two points, given in degrees."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    turn = F.radians(other_longitude) - F.radians(longitude)
    half = F.pow(F.sin((b - a) / 2), F.lit(2)) \
        + F.cos(a) * F.cos(b) * F.pow(F.sin(turn / 2), F.lit(2))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_country(points: DataFrame, known: DataFrame) -> DataFrame:
    """``latitude``, ``longitude``, ``country`` and ``distance_m`` of the nearest of ``known``
    for every distinct one of ``points``; no rows if there is none.

    Distances are rounded to whole metres. Of known points at the same one, the
    smallest country counts.
    """
    place = ["latitude", "longitude"]
    known = materialize(_on_sphere(known.groupBy(*place).agg(F.min("country").alias("country"))))
    cubes = materialize(known.select(*_cube(LEVELS)).distinct())
    searches = materialize(_on_sphere(points.select(*place).distinct()))
    numbers = [f"c{axis}" for axis in AXES]
    found = searches.select("*", *[F.lit(0).cast("bigint").alias(name) for name in numbers])
    of_search = Window.partitionBy(*place)
    for level in range(1, LEVELS + 1):
        up = LEVELS - level
        inner = cubes.select(*[F.shiftright(name, 2 * up).alias(name) for name in numbers]) \
            .distinct().select("*", *[F.shiftright(name, 2).alias(f"in_{name}") for name in numbers])
        near, far = _range_to_cube(level)
        found = found.withColumnsRenamed({name: f"in_{name}" for name in numbers}) \
            .join(inner, [f"in_{name}" for name in numbers]) \
            .select(*place, *AXES, *numbers, near.alias("near"), far.alias("far")) \
            .withColumn("enough", F.min("far").over(of_search)) \
            .where(F.col("near") <= F.col("enough") + ONE_METRE).drop("near", "far", "enough")
        if level % 3 == 0:
            found = materialize(found)
    inside = known.select(F.col("latitude").alias("known_latitude"), "country",
                          F.col("longitude").alias("known_longitude"), *_cube(LEVELS))
    distance = great_circle(*map(F.col, (*place, "known_latitude", "known_longitude")))
    return found.join(inside, numbers).groupBy(*place) \
        .agg(F.min(F.struct(F.round(distance).cast("bigint").alias("distance_m"), "country"))
             .alias("nearest")).select(*place, "nearest.*")


def impute_missing_country(geo: DataFrame, target: str) -> DataFrame:
    """The country found for each location without one, and how far away it is.

    ``geo`` has clean locations. One row per distinct (``ind``, ``latitude``, ``longitude``)
    without a country; ``country`` and ``distance_m`` are NULL if no location has one.
    Locations without usable coordinates take no part. All clean locations are stored at
    ``target`` with the found countries filled in.
    """
    latitude, longitude = F.col("coordinates")[0], F.col("coordinates")[1]
    usable = latitude.between(-90, 90) & (F.abs(longitude) < float("inf"))
    # Adding zero makes -0.0 and 0.0 one place.
    placed = geo.select("*", F.when(usable, latitude + 0.0).alias("latitude"),
                        F.when(usable, longitude + 0.0).alias("longitude"))
    points = placed.where("latitude is not null")
    missing = points.where("country is null").select("ind", "latitude", "longitude").distinct()
    found = materialize(nearest_country(missing, points.where("country is not null")))
    filled = placed.join(found.withColumnRenamed("country", "found"), ["latitude", "longitude"], "left") \
        .withColumn("country", F.coalesce("country", "found")).select(geo.columns)
    store_table(filled, target)
    return missing.join(found, ["latitude", "longitude"], "left") \
        .select("ind", "latitude", "longitude", "country", "distance_m")


def run_impute_missing_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries for all landed locations that lack one."""
    return impute_missing_country(clean_geo(read_raw(spark, source_dir, "geo")),
                                  f"{new_work_folder(spark, 'countries')}/clean_geo")
