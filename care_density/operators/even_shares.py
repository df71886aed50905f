"""Spread people over the places in their reach as evenly as distance allows.

In an even state nobody uses a place while another in reach is less crowded.  That
state has the least sum of people² / capacity, a convex problem, so it can be
solved part by part: each round cuts the map into cells and settles those
origins whose places all lie in one cell, while the others stay as they are.
No two cells share a place, so all are settled at once, each in its own task.
The cells lie elsewhere in each round, so that every origin gets its turn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from care_density.session import work_root

CELL_DEGREES = 10.0
UNEVEN = 1e-7        # share of an origin's crowding that a better choice of places would save
_STEPS = 20_000


def _onto_shares(wish: np.ndarray, weight: np.ndarray, origin: np.ndarray, people: np.ndarray) -> np.ndarray:
    """The nearest shares to ``wish`` that are not negative and add up to each
    origin's people; distances are weighted."""
    order = np.lexsort((-wish * weight, origin))
    starts = np.searchsorted(origin, np.arange(len(people)))
    first = starts[origin]
    sums = [np.concatenate(([0.0], np.cumsum(v[order]))) for v in (wish, 1 / weight)]
    total, room = [s[1:] - s[first] for s in sums]
    level = (total - people[origin]) / room
    used = np.add.reduceat((wish * weight)[order] > level, starts, dtype=np.int64)
    return np.maximum(0.0, wish - level[starts + np.maximum(used, 1) - 1][origin] / weight)


def _unevenness(share: np.ndarray, crowding: np.ndarray, origin: np.ndarray, starts: np.ndarray) -> float:
    cost = np.add.reduceat(share * crowding, starts)
    least = np.minimum.reduceat(crowding, starts) * np.add.reduceat(share, starts)
    return float(np.max(1 - least / cost))


def settle(origin: np.ndarray, place: np.ndarray, share: np.ndarray, capacity: np.ndarray,
           fixed: np.ndarray) -> np.ndarray:
    """Even shares of origins among places, by accelerated projected gradients.

    ``origin`` (ascending) and ``place`` number the ends of each link; ``capacity``
    and ``fixed`` (people who stay) are per place."""
    starts = np.searchsorted(origin, np.arange(origin[-1] + 1))
    people = np.add.reduceat(share, starts)
    weight = (np.bincount(place, minlength=len(capacity)) / capacity)[place]
    ahead, speed = share, 1.0
    for step in range(_STEPS):
        crowding = (fixed + np.bincount(place, ahead, len(capacity))) / capacity
        moved = _onto_shares(ahead - crowding[place] / weight, weight, origin, people)
        if np.dot((ahead - moved) * weight, moved - share) > 0:   # overshot: start again from here
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, share, speed = moved + (speed - 1) / faster * (moved - share), moved, faster
        if step % 20 == 0:
            crowding = (fixed + np.bincount(place, share, len(capacity))) / capacity
            if _unevenness(share, crowding[place], origin, starts) < UNEVEN / 10:
                break
    return share


def _settle_cell(links: pd.DataFrame) -> pd.DataFrame:
    links = links.sort_values(["origin", "place"], ignore_index=True)
    place, names = pd.factorize(links["place"])
    capacity = np.zeros(len(names))
    capacity[place] = links["capacity"]
    free = links["free"].to_numpy()
    if free.any():
        share = links["share"].to_numpy(copy=True)
        fixed = np.bincount(place[~free], share[~free], len(names))
        share[free] = settle(pd.factorize(links["origin"][free])[0], place[free], share[free], capacity, fixed)
        links["share"] = share
    return links[["origin", "place", "capacity", "lon", "lat", "share"]]


def spread_evenly(links: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """(origin, place, share) for links (origin, people, place, capacity, lon, lat), the
    position being the place's: how many of an origin's people use each place.

    People and capacities must be positive.  A place has few origins beside the
    whole map, and a cell's links must fit one task; smaller cells take more rounds."""
    work_root(links.sparkSession)
    by_origin, by_place = Window.partitionBy("origin"), Window.partitionBy("place")
    shares = links.select(
        "origin", "place", F.col("capacity").cast("double").alias("capacity"), "lon", "lat",
        (F.col("people") / F.count("*").over(by_origin)).alias("share")).checkpoint()
    crowding = F.sum("share").over(by_place) / F.col("capacity")
    turn = 0
    while True:
        uneven = (shares.withColumn("crowding", crowding).groupBy("origin")
                  .agg((1 - F.min("crowding") * F.sum("share") / F.sum(F.col("share") * F.col("crowding"))).alias("u"))
                  .agg(F.max("u")).first()[0])
        if uneven is None or uneven <= UNEVEN:
            return shares.select("origin", "place", "share")
        # Multiples of irrational numbers never put the borders where they were before.
        east, north = [cell_degrees * (turn * step % 1) for step in (0.7548776662, 0.5698402910)]
        cell = F.struct(F.floor(F.pmod(F.col("lon") + east, F.lit(360.0)) / cell_degrees).alias("east"),
                        F.floor((F.col("lat") + north) / cell_degrees).alias("north"))
        shares = (shares.withColumn("cell", cell)
                  .withColumn("free", F.min("cell").over(by_origin) == F.max("cell").over(by_origin))
                  .groupBy("cell").applyInPandas(_settle_cell, shares.schema).checkpoint())
        turn += 1
