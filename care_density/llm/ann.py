"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a bounded sample turns each vector into a binary code
whose bits split the data evenly.  Codes are cut into substrings and each
substring is indexed.  By the pigeonhole principle a code within a Hamming
radius of the query's agrees with it in at least one substring up to that
substring's share of the radius, so probing the near values of every index
retrieves every code within the radius.  Those are ranked by their exact inner
product.

Rows are dealt to blocks of bounded size and queries to groups of bounded
size; a task indexes one block and answers one group of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 64
SUBSTRING = 8             # bits of a substring
RADIUS = 31               # Hamming radius that is retrieved completely
SAMPLE_ROWS = 20_000      # vectors that the rotation is learned from, at most
BLOCK_ROWS = 8192         # rows indexed together
GROUP_QUERIES = 4096      # queries answered together

# The number of set bits of each byte, and so the distance of two substrings.
DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(centre, rotation) for which signs of the rotated vectors lose least.

    Directions are whitened by repetition: where there are fewer dimensions
    than bits, further rotations of the same data fill the code."""
    centre = sample.mean(axis=0)
    centred, rng, parts = sample - centre, np.random.default_rng(seed), []
    while sum(p.shape[1] for p in parts) < BITS:
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
            rotation = (left @ right).T
        parts.append(rotation)
    return centre, np.hstack(parts)[:, :BITS]


def codes_of(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The code of each vector as one byte per substring."""
    return np.packbits((vectors - centre) @ rotation > 0, axis=1)


class MultiIndex:
    """An index over each substring of a block's codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.packed = codes.view(np.uint64).ravel()
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.ends = [np.searchsorted(column[order], np.arange(257))
                     for column, order in zip(codes.T, self.order)]
        self.near: dict[tuple[int, int, int], np.ndarray] = {}

    def probe(self, substring: int, value: int, distance: int) -> np.ndarray:
        """Rows whose substring is within ``distance`` of ``value``."""
        key = substring, value, distance
        if key not in self.near:
            order, ends = self.order[substring], self.ends[substring]
            values = np.flatnonzero(DISTANCE[value] <= distance)
            self.near[key] = np.concatenate([order[ends[v]:ends[v + 1]] for v in values])
        return self.near[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is within ``radius`` of ``code``."""
        # The shares plus one each add up to the radius plus one: were all
        # substrings further away, the codes would be, too.
        share, more = divmod(radius + 1, len(code))
        found = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code.tolist()):
            own = share - 1 + (i < more)
            if own >= 0:
                found[self.probe(i, value, own)] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.packed[rows] ^ code.view(np.uint64)[0]) <= radius]


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, model: tuple, k: int,
                 radius: int) -> Iterator[tuple]:
    """(query, row, score) for the nearest rows of a block to each query."""
    centre, rotation, longest = model
    vectors, asked = np.stack(rows["vector"]), np.stack(queries["vector"])
    ids = rows["id"].to_numpy()

    def coded(values: np.ndarray, lift: bool) -> np.ndarray:
        # With one more dimension all rows are equally long, and the largest
        # inner product is the smallest angle.
        length = np.linalg.norm(values, axis=1, keepdims=True)
        scaled = values / (longest if lift else length)
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))
        return codes_of(np.hstack([scaled, rest if lift else 0 * rest]), centre, rotation)

    index = MultiIndex(coded(vectors, True))
    rough = vectors.astype(np.float32)
    for query, vector, code in zip(queries["id"].tolist(), asked, coded(asked, False)):
        reach = radius
        near = index.within(code, reach)
        while len(near) <= k and len(near) < len(ids):   # the query itself may be among them
            reach = min(BITS, reach + 8)
            near = np.arange(len(ids)) if reach == BITS else index.within(code, reach)
        if len(near) > 4 * k:   # single precision settles all but the close ones
            scores = rough[near] @ vector.astype(np.float32)
            slack = 1e-5 * np.linalg.norm(vector) * longest
            near = near[scores >= np.partition(scores, -k - 1)[-k - 1] - slack]
        near = near[ids[near] != query]
        scores = (vectors[near] * vector).sum(axis=1)   # row by row: equal vectors score equally
        for i in np.lexsort((ids[near], -scores))[:k].tolist():
            yield query, int(ids[near[i]]), float(scores[i])


def usable(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is finite, not zero, and as long as
    most vectors are."""
    vectors = df.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.col("id").isNotNull() & finite
                          & F.exists("vector", lambda x: x != 0))
    sizes = clean.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.col("count").desc(), "size").first()
    return clean.where(F.size("vector") == (sizes["size"] if sizes else 0))


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector: str = "embedding", radius: int = RADIUS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a row with the query's own id is no candidate.  Null, zero and
    non-finite vectors and null ids take no part.  Rows that repeat an id and
    vector count once.  Where a block has fewer than ``k`` rows within the
    radius, the radius grows until it has, so that no query comes up short."""
    rows = usable(df, id_column, vector).distinct()
    asked = usable(queries, id_column, vector).distinct()
    schema = "query_id long, vec_id long, score double"
    empty = "query_id long, rank int, vec_id long, score double"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = rows.agg(F.count("*").alias("rows"), F.max(length).alias("longest")).first()
    n_asked = asked.count()
    if not size["rows"] or not n_asked:
        return df.sparkSession.createDataFrame([], empty)
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS)
                       .select("vector").collect()]) / size["longest"]
    rest = np.sqrt(np.maximum(0, 1 - (sample ** 2).sum(axis=1, keepdims=True)))
    model = (*learn_rotation(np.hstack([sample, rest])), size["longest"])
    shared = df.sparkSession.sparkContext.broadcast(model)   # a square matrix of the dimensions
    n_blocks, n_groups = -(-size["rows"] // BLOCK_ROWS), -(-n_asked // GROUP_QUERIES)

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")).withColumn(
        "group", everywhere(n_groups))
    sent = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")).withColumn(
        "block", everywhere(n_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_block(left, right, shared.value, k, radius) if len(left) and len(right) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (dealt.groupBy("block", "group").cogroup(sent.groupBy("block", "group"))
             .applyInPandas(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
