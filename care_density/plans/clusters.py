"""Groups of neighbouring ZIP codes with fewer providers than chance explains.

A single ZIP has few people, so its ratio says little.  Each ZIP is judged with
the ones around it, and compared with as many ZIPs drawn at random from the whole
country.  A limit on false discoveries decides which are poor, and poor ones
that lie beside each other form a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from care_density.operators.components import connected_components
from care_density.operators.nearest import nearest_several
from care_density.plans.access import providers_per_10k_by_zip
from care_density.plans.loads import clean_census, clean_providers
from care_density.session import work_root
from care_density.sources.deliveries import read_delivery

NEIGHBOURS = 10
DRAWS = 4_000_000          # random groups of ZIPs; p is then within 0.0001 plus 5 % of its true value
FALSE_DISCOVERIES = 0.05
_DRAWN_TOGETHER = 100_000


def random_groups(rng: np.random.Generator, n: int, size: int, draws: int) -> np.ndarray:
    """``draws`` groups of ``size`` different numbers below ``n``."""
    groups = np.sort(rng.integers(0, n, (draws, size)), axis=1)
    while len(again := np.flatnonzero((groups[:, 1:] == groups[:, :-1]).any(axis=1))):
        groups[again] = np.sort(rng.integers(0, n, (len(again), size)), axis=1)
    return groups


def chance_of_ratios(zips: DataFrame, ratios: DataFrame, size: int, draws: int = DRAWS) -> DataFrame:
    """(per_10k, p) for each different per_10k in ``ratios``: the share of random groups of ``size``
    ZIPs (pop, providers) whose ratio is as low or lower.

    Every task draws its own groups.  The ZIPs' figures go to all tasks; there
    are fewer than 100,000 five-digit codes."""
    spark = zips.sparkSession
    pop, providers = np.array([tuple(row) for row in zips.select("pop", "providers").collect()], np.int64).T
    if size >= len(pop):   # there is one group only
        return ratios.select("per_10k", F.lit(1.0).alias("p")).distinct()
    observed = np.array(sorted(row[0] for row in ratios.select("per_10k").distinct().collect()))
    shared = spark.sparkContext.broadcast((pop, providers, observed))

    def drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pop, providers, observed = shared.value
        for batch in batches:
            as_low = np.zeros(len(observed), np.int64)
            for seed in batch["id"].to_pylist():
                groups = random_groups(np.random.default_rng(seed), len(pop), size, _DRAWN_TOGETHER)
                found = np.sort(10_000.0 * providers[groups].sum(axis=1) / pop[groups].sum(axis=1))
                as_low += np.searchsorted(found, observed, "right")
            yield pa.RecordBatch.from_pydict({"per_10k": observed, "as_low": as_low})

    parts = max(1, draws // _DRAWN_TOGETHER)
    return (spark.range(0, parts, 1, min(parts, 40)).mapInArrow(drawn, "per_10k double, as_low long")
            .groupBy("per_10k").agg((F.sum("as_low") / F.lit(parts * _DRAWN_TOGETHER)).alias("p")))


def poor_access_clusters(ratios: DataFrame, locations: DataFrame, neighbours: int = NEIGHBOURS,
                         draws: int = DRAWS) -> DataFrame:
    """One row per located ZIP of ``ratios`` (zipcode, pop, providers): people, providers and
    ratio of its surroundings, how likely chance gives as low a ratio, and its
    cluster, named by the least ZIP; null unless it is poor."""
    work_root(ratios.sparkSession)
    zips = ratios.join(locations, "zipcode").select(
        "zipcode", "pop", "providers", F.col("x").alias("lon"), F.col("y").alias("lat")).checkpoint()
    places = zips.select(F.col("zipcode").alias("id"), "lon", "lat")
    near = nearest_several(places, neighbours).select("id", "other").checkpoint()
    around = near.unionByName(places.select("id", F.col("id").alias("other")))
    sums = (around.join(zips.select(F.col("zipcode").alias("other"), "pop", "providers"), "other")
            .groupBy("id").agg(F.sum("pop").alias("people"), F.sum("providers").alias("providers"))
            .withColumn("per_10k", F.lit(10_000.0) * F.col("providers") / F.col("people")).checkpoint())
    if sums.isEmpty():
        return sums.select(F.col("id").alias("zipcode"), "people", "providers", "per_10k",
                           F.lit(0.0).alias("p"), F.lit("").alias("cluster"))
    judged = sums.join(chance_of_ratios(zips, sums, neighbours + 1, draws), "per_10k").checkpoint()

    # The largest p that keeps false discoveries low; one row for each different p is ordered.
    upto = F.sum("count").over(Window.orderBy("p"))
    n = judged.count()
    limit = (judged.groupBy("p").count().withColumn("upto", upto)
             .where(F.col("p") <= FALSE_DISCOVERIES * F.col("upto") / n).agg(F.max("p")).first()[0])
    poor = judged.where(F.col("p") <= F.lit(-1.0 if limit is None else limit)).select("id")
    links = (near.join(poor, "id").join(poor.select(F.col("id").alias("other")), "other")
             .select(F.concat_ws("|", "id", "other").alias("group"), F.explode(F.array("id", "other")).alias("node")))
    clusters = connected_components(poor.select(F.col("id").alias("node")), links)
    return (judged.join(clusters.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias("zipcode"), "people", "providers", "per_10k", "p",
                    F.col("component").alias("cluster")))


def poor_access_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ratios = providers_per_10k_by_zip(clean_census(read_delivery(spark, source_dir, "census_file")),
                                      clean_providers(read_delivery(spark, source_dir, "provider_file")))
    return poor_access_clusters(ratios, read_delivery(spark, source_dir, "zip_location"))
