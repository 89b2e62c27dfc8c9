"""Distance joins between points: all pairs within a radius, nearest neighbour.

Spark has no spatial index, and a distance predicate on its own plans as a nested
loop.  Here every site is put in one cell of a regular longitude/latitude grid, and
every probe lists the cells its search box covers; the two meet in an equi-join on
the cell, so the work grows with the number of candidate pairs, not with
probes x sites.  The box is exact for a sphere: its latitude span is the radius, its
longitude span widens with latitude, wraps at the 180th meridian and covers every
longitude when it reaches a pole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.columns import EARTH_RADIUS_MILES, haversine_miles
from zonal.session import materialize


def grid_size_for(radius_miles: float) -> float:
    """A cell size (degrees) near the radius's latitude span that divides 360."""
    span = math.degrees(radius_miles / EARTH_RADIUS_MILES)
    cells = max(1, min(3600, math.ceil(360.0 / max(span, 0.1))))
    return 360.0 / cells


def _lon_cell(lon, cell: float, nx: int):
    """Longitude cell on a grid anchored at -180 degrees, wrapped into [0, nx)."""
    return F.pmod(F.floor((lon + F.lit(180.0)) / cell), F.lit(nx)).cast("int")


def site_cells(sites: DataFrame, lon: str, lat: str, cell: float) -> DataFrame:
    """Each site with the one cell holding it."""
    nx = int(round(360.0 / cell))
    return sites.withColumn("_cx", _lon_cell(F.col(lon), cell, nx)) \
        .withColumn("_cy", F.floor(F.col(lat) / cell).cast("int"))


def probe_cells(probes: DataFrame, lon: str, lat: str, radius_miles: float, cell: float) -> DataFrame:
    """Each probe once per grid cell its search box covers."""
    nx = int(round(360.0 / cell))
    ang = radius_miles / EARTH_RADIUS_MILES
    dlat = math.degrees(ang)
    la, lo = F.col(lat), F.col(lon)
    lat_lo, lat_hi = F.greatest(la - dlat, F.lit(-90.0)), F.least(la + dlat, F.lit(90.0))
    polar = (la + dlat >= 90.0) | (la - dlat <= -90.0) | F.lit(ang >= math.pi / 2)
    sin_ang = math.sin(min(ang, math.pi / 2))
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(sin_ang) / F.cos(F.radians(la)))))
    full = polar | (dlon >= 180.0)
    shifted = lo + F.lit(180.0)
    x_lo = F.when(full, F.lit(0)).otherwise(F.floor((shifted - dlon) / cell)).cast("int")
    x_hi = F.when(full, F.lit(nx - 1)).otherwise(F.floor((shifted + dlon) / cell)).cast("int")
    xs = F.array_distinct(F.transform(F.sequence(x_lo, x_hi), lambda x: F.pmod(x, F.lit(nx))))
    ys = F.sequence(F.floor(lat_lo / cell).cast("int"), F.floor(lat_hi / cell).cast("int"))
    return probes.withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys))


def within_radius(probes: DataFrame, sites: DataFrame, radius_miles: float,
                  probe_lon: str = "plon", probe_lat: str = "plat",
                  site_lon: str = "lon", site_lat: str = "lat",
                  cell: float | None = None, out: str = "distance_miles") -> DataFrame:
    """Every (probe, site) pair strictly closer than ``radius_miles``, with the
    great-circle distance.  Probe and site coordinate columns must have different
    names.  Rows with a NULL coordinate match nothing."""
    # A cell much smaller than the radius would list a huge number of cells per probe;
    # the size is kept at least a quarter of the radius's latitude span.
    auto = grid_size_for(radius_miles)
    cell = max(cell, auto / 4) if cell else auto
    # Longitude cells wrap at the 180th meridian, so the size must divide 360.
    cell = 360.0 / max(1, int(round(360.0 / cell)))
    p = probe_cells(probes.filter(F.col(probe_lon).isNotNull() & F.col(probe_lat).isNotNull()),
                    probe_lon, probe_lat, radius_miles, cell)
    s = site_cells(sites.filter(F.col(site_lon).isNotNull() & F.col(site_lat).isNotNull()),
                   site_lon, site_lat, cell)
    j = p.join(s, ["_cx", "_cy"]).drop("_cx", "_cy")
    d = haversine_miles(probe_lon, probe_lat, site_lon, site_lat)
    return j.withColumn(out, d).filter(F.col(out) < radius_miles)


def nearest_per_probe(pairs: DataFrame, probe_key: Sequence[str], site_key: str,
                      distance: str = "distance_miles", keep: Sequence[str] = ()) -> DataFrame:
    """Per probe, the pair with the smallest distance, ties to the lowest site key.
    A ``min`` over a struct: partial aggregation per task, one row per probe."""
    best = pairs.groupBy(*probe_key).agg(
        F.min(F.struct(F.col(distance).alias("d"), F.col(site_key).alias("k"),
                       *[F.col(c).alias(c) for c in keep])).alias("_b")
    )
    return best.select(*probe_key, F.col("_b.k").alias(site_key), F.col("_b.d").alias(distance),
                       *[F.col(f"_b.{c}").alias(c) for c in keep])


def nearest_in_rounds(probes: DataFrame, sites: DataFrame, probe_key: Sequence[str], site_key: str,
                      start_miles: float = 6.25, limit_miles: float | None = None, probe_lon: str = "plon",
                      probe_lat: str = "plat", site_lon: str = "lon", site_lat: str = "lat",
                      out: str = "distance_miles") -> DataFrame:
    """Nearest site per probe, strictly within ``limit_miles`` if that is given.

    Searches a small radius, keeps the probes whose nearest site lies within it (those are
    final: every site inside the radius was compared) and searches four times as far for the
    rest, up to the limit or the whole sphere.  A probe near many sites is so never paired with
    those far away.  Each round is one distributed join; the driver only learns whether
    probes remain.
    """
    furthest = limit_miles or math.pi * EARTH_RADIUS_MILES * 1.0001
    pending = materialize(probes.filter(F.col(probe_lon).isNotNull() & F.col(probe_lat).isNotNull()))
    sites = materialize(sites)
    found: DataFrame | None = None
    radius = min(start_miles, furthest)
    while True:
        pairs = within_radius(pending, sites, radius, probe_lon, probe_lat, site_lon, site_lat, out=out)
        best = materialize(nearest_per_probe(pairs, probe_key, site_key, out))
        found = best if found is None else found.unionByName(best)
        if radius >= furthest:
            return found
        pending = materialize(pending.join(best.select(*probe_key), list(probe_key), "left_anti"))
        if pending.isEmpty():
            return found
        radius = min(4 * radius, furthest)


UNITS_IN_MILES = {"mile": 1.0, "km": 1000.0 / 1609.344, "metre": 1.0 / 1609.344}


def nearest_sites(probes: DataFrame, sites: DataFrame, probe_key: Sequence[str], site_key: str,
                  radius: float, unit: str = "mile", k: int = 1, probe_lon: str = "plon",
                  probe_lat: str = "plat", site_lon: str = "lon", site_lat: str = "lat") -> DataFrame:
    """The ``k`` nearest sites strictly within ``radius`` (in ``unit``: mile, km or
    metre) of each probe, ordered by distance then site key, with ``distance`` in
    that unit and ``rank`` 1..k.  Probes without a site in range give no row."""
    from pyspark.sql import Window
    miles = radius * UNITS_IN_MILES[unit]
    pairs = within_radius(probes, sites, miles, probe_lon, probe_lat, site_lon, site_lat, out="_miles")
    w = Window.partitionBy(*probe_key).orderBy("_miles", site_key)
    ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.withColumn("distance", F.col("_miles") / UNITS_IN_MILES[unit]).drop("_miles")
