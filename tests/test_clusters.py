"""Clusters of poor access against exact enumeration on small made-up maps."""

from __future__ import annotations

import math
import random
from itertools import combinations

from care_density.operators.nearest import nearest_several
from care_density.plans import clusters


def km(a: tuple, b: tuple) -> float:
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[0]) - math.radians(a[0])) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def nearest(places: dict[str, tuple], k: int) -> dict[str, list[str]]:
    return {a: sorted((b for b in places if b != a), key=lambda b: (km(places[a], places[b]), b))[:k]
            for a in places}


def test_nearest_several_equals_brute_force(spark):
    rng = random.Random(1)
    places = {f"{i:03d}": (rng.uniform(-120, -70), rng.uniform(25, 48)) for i in range(120)}
    places |= {f"9{i:02d}": places[f"{i % 3:03d}"] for i in range(12)} | {"far": (100.0, -40.0)}   # ties
    for some, k in ((places, 4), (dict(list(places.items())[:3]), 4)):
        found: dict[str, list] = {}
        df = spark.createDataFrame([(i, *p) for i, p in some.items()], "id string, lon double, lat double")
        for row in nearest_several(df, k).orderBy("id", "place").collect():
            found.setdefault(row["id"], []).append(row["other"])
        assert found == nearest(some, k)


def test_clusters_equal_exact_enumeration(spark):
    rng = random.Random(4)
    places = {f"{i:05d}": (-100 + i % 6 + rng.uniform(0, 0.3), 30 + i // 6 + rng.uniform(0, 0.3)) for i in range(30)}
    figures = {z: (rng.randint(100, 900), 0 if i % 6 < 3 and i < 18 else rng.randint(20, 60))
               for i, z in enumerate(places)}
    found = {r["zipcode"]: r for r in clusters.poor_access_clusters(
        spark.createDataFrame([(z, *f) for z, f in figures.items()], "zipcode string, pop int, providers long"),
        spark.createDataFrame([(z, *p) for z, p in places.items()] + [("other", 0.0, 0.0)],
                              "zipcode string, x double, y double"), neighbours=3, draws=2_000_000).collect()}

    def ratio(group) -> float:
        return 10_000.0 * sum(figures[z][1] for z in group) / sum(figures[z][0] for z in group)

    groups = [ratio(group) for group in combinations(places, 4)]
    near = nearest(places, 3)
    exact = {z: sum(r <= ratio([z, *near[z]]) for r in groups) / len(groups) for z in places}
    assert found.keys() == places.keys()
    for z, p in exact.items():
        assert found[z]["per_10k"] == ratio([z, *near[z]]) and abs(found[z]["p"] - p) <= 1e-4 + 0.05 * p
    ps = [r["p"] for r in found.values()]
    limit = max((p for p in ps if p <= 0.05 * sum(q <= p for q in ps) / len(ps)), default=-1)
    poor = {z for z in found if found[z]["p"] <= limit}
    label = {z: z for z in poor}
    for _ in poor:
        for a in poor:
            for b in set(near[a]) & poor:
                label[a] = label[b] = min(label[a], label[b])
    assert poor and {z: r["cluster"] for z, r in found.items()} == {z: label.get(z) for z in found}
