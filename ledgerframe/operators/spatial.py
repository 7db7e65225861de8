"""Spatial operators without all-pairs joins.

* closest_pair: the nearest pair of points with different labels inside each
  group, found with a bound from sorted neighbours and a cube-grid equi-join.
* points_in_areas: exact point-in-polygon test, as an equijoin on strips of latitude.
* grid_cells / in_cells: point-in-rectangle containment as an equi-join on the
  grid cell, followed by an exact strict-inequality test.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.geo import ecef, geodesic_distance

NEIGHBOURS = 3  # sorted neighbours per order used for the distance bound
MIN_CELL_M = 1.0
CELL_DEGREES = (0.02, 1.0)  # cells to look for neighbours in, small ones first


def _neighbour_bound(reps: DataFrame, partition: list) -> float | None:
    """Smallest distance between a point and one of its next few neighbours with a
    different label, in longitude and in latitude order inside each partition. Any
    such distance is a real pair, so the minimum bounds the closest pair from above."""
    cands = []
    for order in ("x_lon", "x_lat"):
        w = Window.partitionBy(*partition).orderBy(order, "x_lon", "x_lat", "lbl")
        here = F.struct("lbl", "x_lon", "x_lat")
        ahead = F.array(*[F.lead(here, k).over(w) for k in range(1, NEIGHBOURS + 1)])
        cands.append(reps.select("lbl", "x_lon", "x_lat", ahead.alias("_near")).select(
            "x_lon", "x_lat", F.explode(F.filter("_near", lambda other: other["lbl"] != F.col("lbl"))).alias("y")))
    pairs = reduce(lambda a, b: a.unionByName(b), cands)
    d = geodesic_distance(F.col("x_lon"), F.col("x_lat"), F.col("y.x_lon"), F.col("y.x_lat"))
    return pairs.select(d.alias("d")).agg(F.min("d")).first()[0]


def closest_pair(points: DataFrame, group: str, label: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The closest pair of points with different labels in the same group.

    Returns at most one row (grp, label1, label2, distance) with label1 < label2;
    among equal distances the smallest (label1, label2) wins.

    1. Each place keeps only its two smallest labels: the best pair between two
       places, or at one place, never needs a third label. A place holding two
       labels is a pair at distance 0 and needs no pairing at all.
    2. An upper bound on the answer from sorted neighbours: first inside small cells, so
       that no task sorts a whole group; wider ones, and last the whole group, only when
       no cell holds two labels.
    3. Earth-centred coordinates are bucketed in cubes of that side. A chord is
       never longer than its geodesic, so every pair within the bound shares a cube
       or sits in adjacent ones: an equi-join on the 27 neighbouring cubes finds
       them all, and only those pairs are measured.
    """
    pts = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
           .select(F.col(group).alias("grp"), F.col(label).alias("lbl"),
                   F.col(lon).alias("x_lon"), F.col(lat).alias("x_lat")))
    place = ["grp", "x_lon", "x_lat"]
    first = pts.groupBy(*place).agg(F.min("lbl").alias("l1"))
    second = (pts.join(first, place).where(F.col("lbl") > F.col("l1"))
              .groupBy(*place).agg(F.min("lbl").alias("l2")))
    places = first.join(second, place, "left")
    zero = places.where(F.col("l2").isNotNull()).select(
        "grp", F.col("l1").alias("label1"), F.col("l2").alias("label2"), F.lit(0.0).alias("distance"))
    reps = (places.select(*place, F.explode(F.array_compact(F.array("l1", "l2"))).alias("lbl"))
            .checkpoint(eager=True))

    bound = None
    for width in CELL_DEGREES:
        bound = _neighbour_bound(reps, ["grp", F.floor(F.col("x_lon") / width), F.floor(F.col("x_lat") / width)])
        if bound is not None:
            break
    else:
        bound = _neighbour_bound(reps, ["grp"])
    if bound is None:
        return zero.limit(0)
    side = max(bound * (1 + 1e-9) + 1e-6, MIN_CELL_M)

    x, y, z = ecef(F.col("x_lon"), F.col("x_lat"))
    cells = reps.select("grp", "lbl", "x_lon", "x_lat", F.floor(x / side).alias("cx"),
                        F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    shifted = (cells.select(F.col("grp"), F.col("lbl").alias("l2"), F.col("x_lon").alias("lon2"),
                            F.col("x_lat").alias("lat2"), "cx", "cy", "cz", F.explode(offsets).alias("o"))
               .select("grp", "l2", "lon2", "lat2", (F.col("cx") + F.col("o.dx")).alias("cx"),
                       (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cz") + F.col("o.dz")).alias("cz")))
    near = (cells.withColumnRenamed("lbl", "l1").join(shifted, ["grp", "cx", "cy", "cz"])
            .where(F.col("l1") < F.col("l2")))
    near = near.select("grp", F.col("l1").alias("label1"), F.col("l2").alias("label2"),
                       geodesic_distance(F.col("x_lon"), F.col("x_lat"), F.col("lon2"), F.col("lat2")).alias("distance"))
    found = near.where(F.col("distance") <= F.lit(side)).unionByName(zero)
    return found.orderBy(F.asc("distance"), F.asc("label1"), F.asc("label2"), F.asc("grp")).limit(1)


def _dec(v: str):
    return F.lit(Decimal(v)).cast("decimal(20,10)")


def grid_cells(name_prefix: str, lon0: str, lat0: str, width: str, height: str, cols: int, rows: int,
               spark) -> DataFrame:
    """Rectangles of a regular grid: name prefix || i || j, i west to east, j south to north.

    Bounds are exact decimals so that a point on a border is recognised exactly.
    """
    cells = spark.range(cols * rows).select((F.col("id") / rows).cast("int").alias("i"),
                                            (F.col("id") % rows).cast("int").alias("j"))
    return cells.select(
        F.concat(F.lit(name_prefix), F.col("i").cast("string"), F.col("j").cast("string")).alias("name"),
        "i", "j",
        (_dec(lon0) + F.col("i") * _dec(width)).cast("decimal(20,10)").alias("min_lon"),
        (_dec(lon0) + (F.col("i") + 1) * _dec(width)).cast("decimal(20,10)").alias("max_lon"),
        (_dec(lat0) + F.col("j") * _dec(height)).cast("decimal(20,10)").alias("min_lat"),
        (_dec(lat0) + (F.col("j") + 1) * _dec(height)).cast("decimal(20,10)").alias("max_lat"))


def in_cells(points: DataFrame, cells: DataFrame, lon0: str, lat0: str, width: str, height: str,
             lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points joined to the grid rectangle that strictly contains them.

    The candidate cell comes from floor division, so the join is an equi-join on
    (i, j); the exact strict test then drops points on a border.
    """
    placed = (points.withColumn("_plon", F.col(lon).cast("decimal(20,10)"))
              .withColumn("_plat", F.col(lat).cast("decimal(20,10)"))).select(
        "*",
        F.floor((F.col("_plon") - F.lit(Decimal(lon0))) / F.lit(Decimal(width))).cast("int").alias("i"),
        F.floor((F.col("_plat") - F.lit(Decimal(lat0))) / F.lit(Decimal(height))).cast("int").alias("j"))
    inside = placed.join(F.broadcast(cells.withColumnRenamed("name", "cell_name")), ["i", "j"]).where(
        (F.col("_plon") > F.col("min_lon")) & (F.col("_plon") < F.col("max_lon"))
        & (F.col("_plat") > F.col("min_lat")) & (F.col("_plat") < F.col("max_lat")))
    return inside.drop("_plon", "_plat", "i", "j", "min_lon", "max_lon", "min_lat", "max_lat")


MICRO = 1_000_000  # coordinates are compared in millionths of a degree
STRIP = 1_000  # height of the strips that edges and points meet in, in the same unit


def _micro(degrees: Column) -> Column:
    """Millionths of a degree as an integer; NULL when null, not finite or beyond 1000 degrees."""
    return F.when(F.abs(degrees) <= 1000, F.round(F.round(degrees, 6) * MICRO)).cast("bigint")


def area_edges(areas: DataFrame, key: str) -> DataFrame:
    """The lines of all rings: key, x1, y1, x2, y2. Rings are closed. An area with an unusable
    value anywhere has none. `area` is a list of rings of (lon, lat)."""
    rings = F.transform("area", lambda ring: F.transform(ring, lambda p: F.struct(_micro(p["lon"]).alias("x"), _micro(p["lat"]).alias("y"))))
    broken = F.exists("_rings", lambda ring: ring.isNull() | F.exists(ring, lambda p: p["x"].isNull() | p["y"].isNull()))
    usable = areas.withColumn("_rings", rings).where(~F.coalesce(broken, F.lit(True)))
    ring = usable.select(key, F.explode("_rings").alias("_a"))
    ahead = F.concat(F.slice("_a", F.lit(2), F.size("_a")), F.slice("_a", 1, 1))
    return ring.select(key, F.explode(F.arrays_zip(F.col("_a").alias("a"), ahead.alias("b"))).alias("e")).select(
        key, F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"), F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def points_in_areas(points: DataFrame, areas: DataFrame, key: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """`points` with the `key` of every area that holds them: one row per point and area.

    A point is inside when it lies on no line of the area and a ray from it to the east
    crosses the lines an odd number of times, so inner rings are holes. The test is exact,
    in integers. Lines are cut up by strips of latitude, and each distinct point meets only
    the lines of its own strip: an equijoin that grows with the points, not with all pairs.
    """
    x, y, x1, y1, x2, y2 = (F.col(c) for c in ("_x", "_y", "x1", "y1", "x2", "y2"))
    placed = points.withColumn("_x", _micro(F.col(lon))).withColumn("_y", _micro(F.col(lat)))
    distinct = placed.select("_x", "_y").where("_x is not null and _y is not null").distinct().withColumn("_strip", F.floor(y / STRIP))
    low, high = F.least(y1, y2), F.greatest(y1, y2)
    edges = area_edges(areas, key).withColumn("_strip", F.explode(F.sequence(F.floor(low / STRIP), F.floor(high / STRIP))))
    side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    on_line = (side == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2))
    crossed = ((y1 > y) != (y2 > y)) & F.when(y2 > y1, side > 0).otherwise(side < 0)
    inside = (distinct.join(edges, "_strip").where(y.between(low, high)).groupBy("_x", "_y", key)
              .agg(F.count_if(crossed).alias("_crossed"), F.bool_or(on_line).alias("_on_line"))
              .where("_crossed % 2 = 1 and not _on_line").select("_x", "_y", key))
    return placed.join(inside, ["_x", "_y"]).drop("_x", "_y")
