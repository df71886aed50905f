"""Groups of records that are linked more among themselves than with others.

Modularity compares the weight of links inside each group with what the members'
total weights would give by chance.  Groups start as single nodes.  In each round
groups are dealt into parts at random, and each task moves nodes and joins groups
within its part.  What a change gains depends on the groups that it touches only,
so the gains of all parts add up.  Rounds end when no change in the whole graph
gains, which is computed for all linked groups, whatever part they are in.
"""

from __future__ import annotations

import itertools
import uuid
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from care_density.operators.components import connected_components
from care_density.session import work_root

LEAST_GAIN = 5e-7
PART_LINKS = 1_000_000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` from a table of its own.  Checkpoints would keep the estimated size, which
    every join of every round multiplies."""
    path = f"{work_root(df.sparkSession)}/networks-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def regroup(group: dict, degree: dict, links: list[tuple], total: float) -> dict:
    """Better groups for the nodes of ``group``, by moving nodes and then whole groups to
    the group where they gain most, until nothing gains.  Groups take their least node's name.

    ``links`` (a, b, weight) has both directions; ``degree`` counts links to all nodes."""
    new = (f"\0{i}" for i in itertools.count())   # no node has such a name
    while True:
        before = dict(group)
        for whole in (False, True):
            unit = dict(group) if whole else {n: n for n in group}   # what moves as one
            at = {unit[n]: group[n] for n in group}
            weight, size, beside = defaultdict(float), defaultdict(float), defaultdict(lambda: defaultdict(float))
            for n in group:
                weight[unit[n]] += degree[n]
                size[group[n]] += degree[n]
            for a, b, w in links:
                if unit[a] != unit[b]:
                    beside[unit[a]][unit[b]] += w
            moved = True
            while moved:
                moved = False
                for u in sorted(at):
                    to = defaultdict(float, {None: 0.0})   # None is a new group
                    for other, w in beside[u].items():
                        to[at[other]] += w
                    size[at[u]] -= weight[u]
                    worth = {g: w / total - weight[u] * (size[g] if g else 0.0) / (2 * total * total)
                             for g, w in to.items()}
                    best = max(worth, key=lambda g: (worth[g], g or ""))
                    stay = worth.get(at[u], -weight[u] * size[at[u]] / (2 * total * total))
                    if worth[best] - stay > LEAST_GAIN / 2:
                        at[u], moved = best or next(new), True
                    size[at[u]] += weight[u]
            group = {n: at[unit[n]] for n in group}
        if group == before:
            least = {g: n for n, g in sorted(group.items(), reverse=True)}
            return {n: least[g] for n, g in group.items()}


def _between(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Links with the groups of both ends."""
    return (links.join(nodes.select(F.col("node").alias("a"), F.col("group").alias("group_a")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("group").alias("group_b")), "b"))


def _joins(nodes: DataFrame, links: DataFrame, total: float) -> DataFrame:
    """What joining each two linked groups would gain."""
    sizes = nodes.groupBy("group").agg(F.sum("degree").alias("degree"))
    return (_between(nodes, links).where("group_a != group_b").groupBy("group_a", "group_b")
            .agg(F.sum("weight").alias("weight"))
            .join(sizes.toDF("group_a", "degree"), "group_a").join(sizes.toDF("group_b", "_other"), "group_b")
            .select((F.col("weight") / total - F.col("degree") * F.col("_other") / (2 * total * total)).alias("gain")))


def _moves(nodes: DataFrame, links: DataFrame, total: float) -> DataFrame:
    """What moving each node to a linked group, or to one of its own (null), would gain."""
    sizes = nodes.groupBy("group").agg(F.sum("degree").alias("size"))
    to_group = (_between(nodes, links).groupBy(F.col("a").alias("node"), F.col("group_b").alias("target"))
                .agg(F.sum("weight").alias("weight")))
    own = to_group.select("node", F.col("target").alias("group"), F.col("weight").alias("_inside"))
    here = (nodes.join(own, ["node", "group"], "left").join(sizes.withColumnRenamed("size", "_here"), "group")
            .select("node", "group", "degree", F.coalesce("_inside", F.lit(0.0)).alias("_inside"),
                    (F.col("_here") - F.col("degree")).alias("_rest")))
    there = (to_group.join(sizes.withColumnRenamed("group", "target"), "target")
             .unionByName(nodes.select("node", F.lit(None).cast("string").alias("target"),
                                       F.lit(0.0).alias("weight"), F.lit(0.0).alias("size"))))
    gain = ((F.col("weight") - F.col("_inside")) / total
            - F.col("degree") * (F.col("size") - F.col("_rest")) / (2 * total * total))
    return there.join(here, "node").where("target is null or target != group").select(gain.alias("gain"))


def _connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node's part of its group that links inside the group hold together."""
    inside = _between(nodes, links).where("group_a = group_b and a < b")
    pairs = inside.select(F.struct("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    return (nodes.join(connected_components(nodes.select("node"), pairs), "node")
            .select("node", "degree", F.col("component").alias("group")))


def _regrouped(nodes: DataFrame, links: DataFrame, total: float, parts: int, turn: int) -> DataFrame:
    """One round: groups of the same part exchange nodes and join."""
    def part(group: str) -> Column:
        return F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(parts)).alias("part")

    # Members come as links to themselves without weight, so that those without links have a row.
    rows = (_between(nodes, links).where(part("group_a") == part("group_b"))
            .select(part("group_a"), "a", "b", "weight", F.lit(None).cast("string").alias("group"),
                    F.lit(0.0).alias("degree"))
            .unionByName(nodes.select(part("group"), F.col("node").alias("a"), F.col("node").alias("b"),
                                      F.lit(0.0).alias("weight"), "group", "degree")))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["a"] == rows["b"]
        members = rows[own].sort_values("a")
        between = rows[~own].sort_values(["a", "b"])
        group = regroup(dict(zip(members["a"], members["group"])), dict(zip(members["a"], members["degree"])),
                        list(zip(between["a"], between["b"], between["weight"])), total)
        return pd.DataFrame({"node": members["a"], "degree": members["degree"], "group": members["a"].map(group)})

    return rows.groupBy("part").applyInPandas(settle, "node string, degree double, group string")


def networks(links: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """(node, network) for every end of ``links`` (a, b, weight), one row for each linked
    pair of different strings, with positive weights.

    Networks are connected and named by their least node.  Neither moving a node nor
    joining two networks raises modularity by more than ``LEAST_GAIN``.  A task takes
    about ``part_links`` links, or those of one network where it has more."""
    weight = F.col("weight").cast("double").alias("weight")
    links = _stored(links.select("a", "b", weight).unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), weight)))
    nodes = _stored(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
                    .withColumn("group", F.col("node")))
    count, total = links.agg(F.count("*"), F.sum("weight") / 2).first()
    if not count:
        return nodes.select("node", F.col("group").alias("network"))
    turn = 0
    while True:
        turn += 1
        nodes = _stored(_regrouped(nodes, links, total, -(-count // part_links), turn))
        gains = _joins(nodes, links, total).unionByName(_moves(nodes, links, total))
        if gains.agg(F.max("gain")).first()[0] > LEAST_GAIN:
            continue
        # A node that left may have held its group together; parts gain by separating.
        parts = _stored(_connected(nodes, links))
        if parts.select("group").distinct().count() == nodes.select("group").distinct().count():
            return parts.select("node", F.col("group").alias("network"))
        nodes = parts
