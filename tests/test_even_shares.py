"""Even spreading of people over places, against a search through all sets of places."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from care_density.operators.even_shares import settle, spread_evenly
from care_density.plans import reach


def crowding_by_sets(people: dict, capacity: dict, reach_of: dict) -> dict:
    """The most crowded places are the set whose own people (those who reach nothing
    else) are most per capacity; they are settled, and the rest follows likewise."""
    places, left, out = set(capacity), dict(people), {}
    while places:
        def ratio(group):
            return sum(n for o, n in left.items() if reach_of[o] & places <= set(group)) / sum(
                capacity[p] for p in group)
        group = max((g for k in range(1, len(places) + 1) for g in itertools.combinations(sorted(places), k)),
                    key=lambda g: (round(ratio(g), 9), len(g)))
        level = ratio(group)
        out |= dict.fromkeys(group, level)
        left = {o: n for o, n in left.items() if not reach_of[o] & places <= set(group)}
        places -= set(group)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_equals_search_through_all_sets(spark, seed):
    rng = np.random.default_rng(seed)
    capacity = {f"h{i}": int(rng.integers(1, 500)) for i in range(8)}
    at = {h: (float(rng.uniform(-30, 30)), float(rng.uniform(20, 50))) for h in capacity}
    people = {f"z{i}": int(10 ** rng.uniform(0, 5)) for i in range(12)}
    reach_of = {z: set(rng.choice(sorted(capacity), rng.integers(1, 4), replace=False)) for z in people}
    reached = set().union(*reach_of.values())
    links = spark.createDataFrame(
        [(z, people[z], str(h), capacity[h], *at[h]) for z in people for h in reach_of[z]],
        "origin string, people int, place string, capacity int, lon double, lat double")
    # Cells of the whole map settle all at once; smaller ones need several rounds.
    rows = spread_evenly(links, 360.0 if seed % 2 else 90.0).collect()
    expected = crowding_by_sets(people, {h: capacity[h] for h in reached}, reach_of)
    used = {h: sum(r["share"] for r in rows if r["place"] == h) / capacity[h] for h in reached}
    assert used == pytest.approx(expected, rel=0.001)
    for z, n in people.items():
        assert sum(r["share"] for r in rows if r["origin"] == z) == pytest.approx(n)


def test_long_chain_of_places_levels_out():
    n = 300   # all people live at one end, and each origin reaches two neighbouring places
    origin, place = np.repeat(np.arange(n), 2), np.repeat(np.arange(n), 2) + np.tile([0, 1], n)
    share = np.repeat(np.where(np.arange(n) < 10, 1000.0, 1.0), 2)
    used = np.bincount(place, settle(origin, place, share, np.ones(n + 1), np.zeros(n + 1)))
    assert used[:11] == pytest.approx(np.full(11, 20_000 / 11), rel=0.001)
    assert used[11:] == pytest.approx(np.full(n - 10, 2.0), rel=0.001)


def test_no_links(spark):
    empty = spark.createDataFrame([], "origin string, people int, place string, capacity int, lon double, lat double")
    assert spread_evenly(empty).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hospital_load_counts_everyone_in_reach(spark, data_root, tables):
    census, locations, hospitals = reach._inputs(spark, f"{data_root}/{tables}")
    rows = reach.even_hospital_load(census, locations, hospitals).collect()
    reached = reach.doctors_within_reach(census, locations, hospitals.where(
        "numberofdoctors > 0")).where("hospitals > 0 and pop > 0").agg({"pop": "sum"}).first()[0]
    assert sum(r["people"] for r in rows) == pytest.approx(reached or 0)
    assert len({r["providernumber"] for r in rows}) == len(rows) > 0
