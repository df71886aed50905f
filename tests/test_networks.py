"""Networks against the definition of modularity, with every move and join tried."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from care_density.operators.networks import networks
from care_density.plans import quality


def modularity(group: dict, links: list[tuple]) -> float:
    total = sum(w for _, _, w in links)
    inside, degree = {}, {}
    for a, b, w in links:
        for end in (a, b):
            degree[group[end]] = degree.get(group[end], 0) + w
        if group[a] == group[b]:
            inside[group[a]] = inside.get(group[a], 0) + w
    return sum(inside.get(g, 0) / total - (d / (2 * total)) ** 2 for g, d in degree.items())


def assert_settled(group: dict, links: list[tuple]) -> None:
    names, best = sorted(set(group.values())), modularity(group, links) + 1e-6
    for name in names:   # connected, and named by the least member
        members = {n for n, g in group.items() if g == name}
        reached, edge = {name}, {name}
        while edge:
            edge = {b for a, b, _ in links + [(b, a, w) for a, b, w in links] if a in edge and b in members} - reached
            reached |= edge
        assert reached == members and name == min(members)
    for node, name in itertools.product(group, [*names, "a new one"]):
        assert modularity(group | {node: name}, links) <= best
    for one, other in itertools.combinations(names, 2):
        assert modularity({n: one if g == other else g for n, g in group.items()}, links) <= best


def found(spark, links: list[tuple], part_links: int = 1_000_000) -> dict:
    rows = networks(spark.createDataFrame(links, "a string, b string, weight long"), part_links).collect()
    return {r["node"]: r["network"] for r in rows}


def test_groups_held_by_weak_links(spark):
    cliques = [[f"{g}{i}" for i in range(5)] for g in "abcd"]
    links = [(x, y, 10) for clique in cliques for x, y in itertools.combinations(clique, 2)]
    links += [(one[0], other[1], 1) for one, other in itertools.pairwise(cliques)]
    assert found(spark, links) == {n: clique[0] for clique in cliques for n in clique}


@pytest.mark.parametrize("part_links", [1_000_000, 60])   # one part, and several that take turns
def test_random_links_and_a_hub(spark, part_links):
    rng = np.random.default_rng(3)
    pairs = {tuple(sorted(map(int, rng.choice(24, 2, replace=False)))) for _ in range(50)}
    pairs |= {(24, n) for n in range(25, 45)}   # all of these have one partner only
    links = [(f"{a:02}", f"{b:02}", int(rng.integers(1, 9))) for a, b in sorted(pairs)]
    group = found(spark, links, part_links)
    assert_settled(group, links)
    assert {group[f"{n}"] for n in range(24, 45)} == {"24"}


def test_no_links(spark):
    assert found(spark, []) == {}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hospital_networks_are_settled(spark, data_root, tables):
    links = [tuple(r)[:3] for r in quality.hospitals_sharing_providers_job(spark, f"{data_root}/{tables}").collect()]
    rows = quality.hospital_networks_job(spark, f"{data_root}/{tables}").collect()
    group = {r["providernumber"]: r["network"] for r in rows}
    assert len(rows) == len(group) == len({end for a, b, _ in links for end in (a, b)})
    assert all(r["hospitals"] == list(group.values()).count(r["network"]) for r in rows)
    if links:
        assert_settled(group, links)
