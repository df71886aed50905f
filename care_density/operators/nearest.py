"""Exact nearest neighbour on the sphere without comparing all pairs.

Points become unit vectors; the straight-line (chord) distance between unit
vectors grows with the great-circle distance, so both have the same nearest
point.  Space is cut into cubes of side ``s``.  A point's candidates are the
targets in its own and the 26 surrounding cubes; any target outside that
block differs by more than ``s`` on some axis, so when the best candidate
lies within ``s`` it is the true nearest, ties included.  Points not settled
are retried with cubes three times larger, until a cube spans the whole
sphere.  Each round is one equi-join on the cube key.

Work is done per distinct coordinate: many points at one spot search once,
and targets at one spot are represented by their least id (the tie winner).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from care_density.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from care_density.session import work_root

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
_AXES = ("ux", "uy", "uz")


def _with_unit(df: DataFrame) -> DataFrame:
    ux, uy, uz = unit_vector(F.col("lon"), F.col("lat"))
    return df.withColumn("ux", ux).withColumn("uy", uy).withColumn("uz", uz)


def _cells(df: DataFrame, side: float, prefix: str = "") -> DataFrame:
    return df.select("*", *[F.floor(F.col(f"{prefix}{a}") / side).alias(f"c{a}") for a in _AXES])


def _first_side(targets: DataFrame) -> float:
    """A starting cube side giving about one target per cell: the square root
    of the targets' extent (the two widest axes of their bounding box) per
    target.  One small aggregate."""
    row = targets.agg(F.count(F.lit(1)).alias("n"),
                      *[(F.max(f"t{a}") - F.min(f"t{a}")).alias(a) for a in _AXES]).first()
    if not row["n"]:
        return 2.0
    widths = sorted((row[a] or 0.0 for a in _AXES), reverse=True)
    area = max(widths[0] * widths[1], 1e-12)
    return min(2.0, max(1e-4, (area / row["n"]) ** 0.5))


def _search(spots: DataFrame, targets: DataFrame, first_side: float | None,
            skip_same_spot: bool, by: list[str] | None = None) -> DataFrame:
    """(lon, lat, nearest_id, distance_km) for every spot (lon, lat, ux, uy, uz)
    that has a target; targets are (tlon, tlat, tid, tux, tuy, tuz).  With
    ``by``, both sides carry those columns and a spot only meets targets of
    equal ``by`` values (they join with the cube key).

    Each target is copied into the 27 cells around its own, so the query
    side joins on its own cell without being multiplied; the copied target
    side is the one Spark broadcasts when it is small."""
    by = list(by or [])
    found = []
    pending, pending_rows = spots, None
    side = first_side if first_side is not None else _first_side(targets)
    while True:
        whole = side >= 2.0
        near = _cells(targets, side, prefix="t").select(
            "*", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])).alias("_o"))
        near = near.select(*by, "tlon", "tlat", "tid", *[f"t{a}" for a in _AXES],
                           *[(F.col(f"c{a}") + F.col("_o")[i]).alias(f"c{a}")
                             for i, a in enumerate(_AXES)])
        pairs = _cells(pending, side).join(near, [*by, *[f"c{a}" for a in _AXES]])
        if skip_same_spot:
            pairs = pairs.where((F.col("lon") != F.col("tlon")) | (F.col("lat") != F.col("tlat")))
        dist = haversine_km(F.col("lon"), F.col("lat"), F.col("tlon"), F.col("tlat"))
        chord = F.sqrt(sum(F.pow(F.col(a) - F.col(f"t{a}"), 2) for a in _AXES))
        best = pairs.groupBy(*by, "lon", "lat").agg(
            F.min(F.struct(dist.alias("d"), F.col("tid").alias("tid"), chord.alias("c"))).alias("_b"))
        # Settled spots are pending spots, so the search is over when as
        # many settle as were pending; both counts are observed while the
        # checkpoints are written, costing no extra job.
        settled_rows = Observation()
        settled = (best.where(F.lit(whole) | (F.col("_b.c") <= F.lit(side)))
                   .observe(settled_rows, F.count(F.lit(1)).alias("n")).checkpoint())
        found.append(settled.select(*by, "lon", "lat", F.col("_b.tid").alias("nearest_id"),
                                    F.col("_b.d").alias("distance_km")))
        if whole or (pending_rows is not None
                     and settled_rows.get["n"] == pending_rows.get["n"]):
            break
        pending_rows = Observation()
        pending = (pending.join(settled.select(*by, "lon", "lat"), [*by, "lon", "lat"], "left_anti")
                   .observe(pending_rows, F.count(F.lit(1)).alias("n")).checkpoint())
        if pending_rows.get["n"] == 0:
            break
        side = min(2.0, side * 3.0)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _target_spots(targets: DataFrame, by: list[str] | None = None) -> DataFrame:
    spots = (targets.groupBy(*(by or []), "lon", "lat")
             .agg(F.min("id").alias("tid"), F.count(F.lit(1)).alias("n")))
    return _with_unit(spots)


def _as_targets(spots: DataFrame, by: list[str] | None = None) -> DataFrame:
    return spots.select(*(by or []), F.col("lon").alias("tlon"), F.col("lat").alias("tlat"), "tid",
                        *[F.col(a).alias(f"t{a}") for a in _AXES])


def nearest_neighbour(points: DataFrame, first_side: float | None = None) -> DataFrame:
    """(id, nearest_id, distance_km) for points (id, lon, lat) in degrees,
    the nearest being another point of the same set.

    Ties in distance go to the least id.  A point gets a row when at least
    one other point exists.  ``first_side`` is the first cube side in
    Earth radii (0.0016 is about 10 km); by default it is chosen from the
    points' spread.  Points sharing a coordinate are
    settled by aggregation (distance 0, the least other id), so a crowd at
    one spot never meets itself in a join."""
    work_root(points.sparkSession)
    spots = _target_spots(points).checkpoint()

    shared = spots.where(F.col("n") >= 2).select("lon", "lat", F.col("tid").alias("first_id"))
    second = (points.join(shared, ["lon", "lat"]).where(F.col("id") != F.col("first_id"))
              .groupBy("lon", "lat").agg(F.min("id").alias("second_id")))
    at_shared = (points.join(shared, ["lon", "lat"]).join(second, ["lon", "lat"])
                 .select("id", F.when(F.col("id") == F.col("first_id"), F.col("second_id"))
                         .otherwise(F.col("first_id")).alias("nearest_id"),
                         F.lit(0.0).alias("distance_km")))

    lone = spots.where(F.col("n") == 1).select("lon", "lat", *_AXES)
    found = _search(lone, _as_targets(spots), first_side, skip_same_spot=True)
    at_lone = points.join(found, ["lon", "lat"]).select("id", "nearest_id", "distance_km")
    return at_shared.unionByName(at_lone)


def nearest_target(queries: DataFrame, targets: DataFrame,
                   first_side: float | None = None, by: list[str] | None = None) -> DataFrame:
    """Each query row (any columns with lon, lat) with ``nearest_id`` and
    ``distance_km``: the nearest target point (id, lon, lat), ties to the
    least target id.  Each distinct query coordinate is searched once;
    queries are never paired with each other, and with no target there is
    no row.  With ``by`` (columns on both sides), a query's nearest target
    is searched among targets with the same non-null ``by`` values only."""
    by = list(by or [])
    work_root(queries.sparkSession)
    spots = _with_unit(queries.select(*by, "lon", "lat").distinct()).checkpoint()
    target_spots = _as_targets(_target_spots(targets, by), by).checkpoint()
    found = _search(spots, target_spots, first_side, skip_same_spot=False, by=by)
    return queries.join(found, [*by, "lon", "lat"])


def within_distance(points: DataFrame, centres: DataFrame, km: float) -> DataFrame:
    """Every pair of a point (lon, lat) and a centre (clon, clat) at most ``km``
    apart, with the columns of both, which must differ in name.

    Cubes are as wide as the chord of ``km``, so a centre's partners lie in its
    own and the 26 surrounding cubes."""
    side = 2 * math.sin(km / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9)
    unit = unit_vector(F.col("clon"), F.col("clat"))
    around = centres.select("*", F.explode(F.array(*[
        F.struct(*[(F.floor(u / side) + shift).alias(f"c{a}") for a, u, shift in zip(_AXES, unit, offset)])
        for offset in _OFFSETS])).alias("_cell")).select("*", "_cell.*").drop("_cell")
    pairs = _cells(_with_unit(points), side).join(around, [f"c{a}" for a in _AXES])
    near = haversine_km(F.col("lon"), F.col("lat"), F.col("clon"), F.col("clat")) <= km
    return pairs.where(near).select(*points.columns, *centres.columns)


def nearest_several(points: DataFrame, k: int, first_km: float = 40.0) -> DataFrame:
    """(id, other, distance_km, place) of the ``k`` nearest other points of each
    point (id, lon, lat), ties to the least id; all others where there are fewer.

    Points that have ``k`` others within the first distance are settled; the
    rest look three times as far, and so on around the sphere."""
    work_root(points.sparkSession)
    others = points.select(F.col("id").alias("other"), F.col("lon").alias("clon"), F.col("lat").alias("clat"))
    distance = haversine_km(F.col("lon"), F.col("lat"), F.col("clon"), F.col("clat")).alias("distance_km")
    order = Window.partitionBy("id").orderBy("distance_km", "other")
    found, pending, km = None, points.select("id", "lon", "lat"), first_km
    while True:
        whole = km >= math.pi * EARTH_RADIUS_KM
        near = (within_distance(pending, others, min(km, math.pi * EARTH_RADIUS_KM)).where("id != other")
                .select("id", "other", distance).withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= k).checkpoint())
        settled = near.where(F.col("place") == k).select("id")
        ranked = near if whole else near.join(settled, "id", "left_semi")
        found = ranked if found is None else found.unionByName(ranked)
        pending = pending.join(settled, "id", "left_anti").checkpoint()
        if whole or pending.isEmpty():
            return found
        km *= 3
