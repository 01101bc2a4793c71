"""Boxes around sites and the point-in-box join.

``radius_boxes`` turns each site centre into a latitude-longitude box per
radius on the GRS80 ellipsoid. ``points_in_boxes`` tags each point with every
box that holds it strictly inside.

The join is an equi-join on grid cells: each box is exploded into the cells it
overlaps and each point computes its own cell, so the work stays proportional
to the points and the boxes rather than their product. ``tile_counts`` counts
points per web-map tile, and ``nearest_site`` finds the closest site of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import stored

# GRS80 ellipsoid: semi-major axis in metres and flattening.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101

DEFAULT_RADII = (250, 500, 1000, 2000)
# Size of a grid cell in degrees.
CELL_DEGREES = 0.01

# Mean radius of the earth in metres, for distances on a sphere.
EARTH_RADIUS = 6371008.8


def radius_boxes(sites: DataFrame, radii=DEFAULT_RADII) -> DataFrame:
    """``(site, radius_m, lat_min, lat_max, lon_min, lon_max)`` per site and radius.

    ``sites`` has ``site``, ``latitude`` and ``longitude``; the half sizes are
    ``degrees(r / M)`` and ``degrees(r / (N cos phi))`` with M and N the
    meridian and prime-vertical radii of curvature at the centre latitude.
    """
    e2 = GRS80_F * (2 - GRS80_F)
    phi = F.radians("lat")
    w = 1 - F.lit(e2) * F.pow(F.sin(phi), 2)
    m = F.lit(GRS80_A * (1 - e2)) / F.pow(w, 1.5)
    n = F.lit(GRS80_A) / F.sqrt(w)
    r = F.col("radius_m").cast("double")
    dlat = F.degrees(r / m)
    dlon = F.degrees(r / (n * F.cos(phi)))
    centres = sites.groupBy("site").agg(F.first("latitude").alias("lat"),
                                        F.first("longitude").alias("lon"))
    return (centres.select("site", "lat", "lon",
                           F.explode(F.array(*[F.lit(int(x)) for x in radii])).alias("radius_m"))
            .select("site", F.col("radius_m").cast("int").alias("radius_m"),
                    (F.col("lat") - dlat).alias("lat_min"), (F.col("lat") + dlat).alias("lat_max"),
                    (F.col("lon") - dlon).alias("lon_min"), (F.col("lon") + dlon).alias("lon_max")))


def envelope(boxes: DataFrame):
    """``(lat_min, lat_max, lon_min, lon_max)`` around all boxes, or None without boxes."""
    found = boxes.agg(F.min("lat_min"), F.max("lat_max"), F.min("lon_min"), F.max("lon_max")).first()
    return None if found[0] is None else tuple(found)


def _inside(lat: str, lon: str):
    return ((F.col(lat) > F.col("lat_min")) & (F.col(lat) < F.col("lat_max"))
            & (F.col(lon) > F.col("lon_min")) & (F.col(lon) < F.col("lon_max")))


def points_in_boxes(points: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude",
                    cell: float = CELL_DEGREES) -> DataFrame:
    """Each point once per box that holds it strictly inside; ``site`` and ``radius_m`` added.

    An equi-join on grid cells finds the boxes near a point, for any number of boxes.
    """
    def idx(c):
        return F.floor(c / F.lit(cell)).cast("long")

    cells = boxes.select(
        "*",
        F.explode(F.sequence(idx(F.col("lat_min")), idx(F.col("lat_max")))).alias("cy"))
    cells = cells.select("*", F.explode(F.sequence(idx(F.col("lon_min")), idx(F.col("lon_max")))).alias("cx"))
    keyed = points.select("*", idx(F.col(lat)).alias("cy"), idx(F.col(lon)).alias("cx"))
    joined = keyed.join(cells, ["cy", "cx"], "inner").where(_inside(lat, lon))
    return joined.select(*points.columns, "site", "radius_m")


def tile_counts(points: DataFrame, zooms: tuple[int, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Points per web-map tile at every zoom, and per column of ``by``.

    ``points`` has ``latitude`` and ``longitude`` in degrees; points beyond 85
    degrees of latitude or without a place are left out. Tiles are counted once
    at the finest zoom and summed up from there, as each coarser tile holds
    whole finer ones.
    """
    finest, lat = max(zooms), F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2
    fine = (points.where(F.col("latitude").between(-85, 85) & (F.col("longitude") >= -180) & (F.col("longitude") < 180))
            .groupBy(F.floor(across * 2 ** finest).cast("int").alias("x"), F.floor(down * 2 ** finest).cast("int").alias("y"), *by)
            .agg(F.count(F.lit(1)).alias("n")))
    tiles = F.array(*(F.struct(F.lit(z).alias("zoom"), F.shiftright("x", finest - z).alias("tile_x"),
                               F.shiftright("y", finest - z).alias("tile_y")) for z in zooms))
    return (fine.select(F.inline(tiles), *by, "n").groupBy("zoom", "tile_x", "tile_y", *by)
            .agg(F.sum("n").alias("n")))


def sphere_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    up, across = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(up), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(across), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _on_sphere(lat: str, lon: str) -> list[Column]:
    """A place as a point of the unit sphere, which has neither poles nor a date line to mind."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [(F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z")]


def nearest_site(points: DataFrame, sites: DataFrame, cell: float = 0.001) -> DataFrame:
    """Each point with its closest ``site`` and the ``distance`` to it in metres.

    ``points`` and ``sites`` have ``latitude`` and ``longitude`` in degrees; of
    equally close sites the first by name counts. Without sites no point is
    returned.

    The search runs over the cells of a cube grid that hold points, not over the
    points: rings of cells around each are searched for sites, with cells eight
    times as large in every round, until no site outside can be the closest to
    any place of the cell. The points then choose among their cell's few sites.
    """
    axes = ["x", "y", "z"]

    def placed(size: float) -> list[Column]:
        return [F.floor(F.col(a) / size).cast("long").alias(f"c{a}") for a in axes]

    keys = [f"c{a}" for a in axes]
    centres = sites.groupBy("site").agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))
    fixed = centres.select(F.struct("site", "latitude", "longitude").alias("found"), *_on_sphere("latitude", "longitude"))
    located = points.select("*", *_on_sphere("latitude", "longitude")).select(*points.columns, *placed(cell))
    waiting = located.select(*keys).distinct().select(
        F.struct(*keys).alias("cell"), *((F.col(f"c{a}") + 0.5) * cell for a in axes)).toDF("cell", *axes)
    # From the middle of a cell to its corners, there and back.
    slack = cell * 3 ** 0.5
    size, chosen = 8 * cell, None
    while True:
        around = F.array(*(F.lit(k) for k in (-1, 0, 1)))
        near = fixed.withColumnsRenamed({a: f"s{a}" for a in axes})
        near = near.select("*", *(F.floor(F.col(f"s{a}") / size).cast("long").alias(f"c{a}") for a in axes))
        for key in keys:
            near = near.withColumn("_step", F.explode(around)).withColumn(key, F.col(key) + F.col("_step")).drop("_step")
        apart = F.sqrt(sum(F.pow(F.col(a) - F.col(f"s{a}"), 2) for a in axes))
        candidates = (waiting.select("*", *placed(size)).join(near, keys, "left").groupBy("cell", *axes)
                      .agg(F.collect_list(F.when(F.col("found").isNotNull(), F.struct(apart.alias("apart"), "found"))).alias("near")))
        closest = F.array_min(F.transform("near", lambda s: s["apart"]))
        everything = size > 2 + slack  # one cell reaches over the whole sphere
        whole = F.lit(True) if everything else F.coalesce(closest + slack <= size, F.lit(False))
        done = candidates.withColumn("whole", whole).withColumn(
            "near", F.transform(F.filter("near", lambda s: s["apart"] <= closest + slack), lambda s: s["found"]))
        done = stored(done, "cell_sites")
        part = done.where("whole").select(*(F.col("cell")[k].alias(k) for k in keys), "near")
        chosen = part if chosen is None else chosen.unionByName(part)
        waiting = done.where("not whole").select("cell", *axes)
        if everything or waiting.isEmpty():
            break
        size *= 8
    lat, lon = F.col("latitude"), F.col("longitude")
    best = F.array_min(F.transform("near", lambda s: F.struct(
        sphere_distance(lat, lon, s["latitude"], s["longitude"]).alias("distance"), s["site"].alias("site"))))
    return (located.join(chosen.where(F.size("near") > 0), keys).withColumn("_best", best)
            .select(*points.columns, "_best.site", "_best.distance"))
