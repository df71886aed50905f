"""Ranked lexical search of all documents for each of a set of items.

An item's score depends only on how often a document holds the items' terms and
on its length.  So each document is restricted to the items' vocabulary, and
documents with equal counts and lengths form a class, however many copies there
are.  A class is scored once for every item; only the best classes of an item
are expanded to their documents, smallest id first.

All of the score is integer arithmetic, except the logarithm in a term's weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from care_density.llm.storage import written

TOP = 20
ITEM_TERMS = 2_000_000      # terms of the items that are searched for together
CELLS = 4_000_000           # numbers that a task computes at once

# Terms are runs of ASCII letters, ASCII digits and all other characters
# beyond ASCII; in UTF-8 these have bytes from 0x80 on only.
_TERM_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b in _TERM_BYTES else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A to Z in lower case."""
    return (text or "").encode().translate(_SPACED).split()


def bags(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str, text: str) -> DataFrame:
    """doc_id, n_terms (all of the text) and bag: the numbers of the document's
    terms in the vocabulary, ascending, and then how often it has each, as
    32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, packed = [], []
            for value in batch["text"]:
                found = terms(value.as_py())
                counts = Counter(found)
                held = sorted((number[term], counts[term]) for term in counts.keys() & number.keys())
                sizes.append(len(found))
                packed.append(np.array(held, "<u4").reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_terms", "bag"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(counted, "doc_id long, n_terms long, bag binary"))


def document_frequencies(bagged: DataFrame, n_vocabulary: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_vocabulary, np.int64)
        for batch in batches:
            held = [np.frombuffer(bag.as_py(), "<u4") for bag in batch["bag"]]
            total += np.bincount(np.concatenate([x[:len(x) // 2] for x in held] or [[]]).astype(np.int64),
                                 minlength=n_vocabulary)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": term, "df": total[term]})

    out = np.zeros(n_vocabulary, np.int64)
    for term, df in bagged.select("bag").mapInArrow(added, "term long, df long").groupBy("term").sum("df").collect():
        out[term] = df
    return out


class ItemScores:
    """The best classes for each item among those that a task has met."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, top: int):
        self.items, self.weights, self.top = items, weights, top
        self.scores = np.zeros((len(items), 0), np.int64)
        self.classes = np.zeros((len(items), 0), np.int64)
        self.least = np.zeros((len(items), 0), np.int64)

    def add(self, bags: list[bytes], m: np.ndarray, least: np.ndarray, numbers: np.ndarray) -> None:
        """Score classes: their bags, m, smallest document and number."""
        held = [np.frombuffer(bag, "<u4").reshape(2, -1).astype(np.int64) for bag in bags]
        sizes = [x.shape[1] for x in held]
        term, tf = np.concatenate(held, axis=1)
        shares = np.zeros((len(self.weights), len(bags)), np.int64)
        at = np.repeat(np.arange(len(bags)), sizes)
        shares[term, at] = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[at]))
        found = np.stack([repeats @ shares[own] for own, repeats in self.items])
        scores = np.hstack([self.scores, found])
        least = np.hstack([self.least, np.broadcast_to(least, found.shape)])
        numbers = np.hstack([self.classes, np.broadcast_to(numbers, found.shape)])
        best = np.lexsort((least, -scores), axis=1)[:, :self.top]
        self.scores, self.least, self.classes = (
            np.take_along_axis(x, best, axis=1) for x in (scores, least, numbers))


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id",
           text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item:
    item_id, rank, doc_id, score.

    With N documents that have terms, L terms in them, and df documents with a
    term, the term weighs floor(1000 ln((2N + 2) / (2df + 1))).  A document with n terms
    has m = 75 + 25nN div L, and each term of the item, repeats included, adds
    its weight times (10^9 tf) div (1000 tf + 12m).  Equal scores are in order of doc_id.

    Null texts have no terms; items without terms, or with none that occurs,
    give no row.  Each row counts as a document or an item of its own, repeated ids too; null doc_ids
    come last.  The items are collected to the driver in portions of bounded
    size, and each portion is one pass over the documents."""
    found = None
    for portion in _portions(items.select(item_id, item_text)):
        part = _search(docs, portion, top, id_column, text, items.schema[item_id].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame(
            [], f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, doc_id long, score long")
    return found


def _portions(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    some, size = [], 0
    for name, text in items.toLocalIterator():
        some.append((name, Counter(terms(text))))
        size += len(some[-1][1])
        if size >= ITEM_TERMS:
            yield some
            some, size = [], 0
    if some:
        yield some


def _search(docs: DataFrame, items: list[tuple[object, Counter]], top: int, id_column: str,
            text: str, item_type: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in items))))}
    bagged = written(bags(docs, vocabulary, id_column, text))
    n_docs, n_terms = bagged.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in document_frequencies(bagged, len(vocabulary)).tolist()], np.int64)
    wanted = [(np.array([vocabulary[term] for term in own], np.int64), np.array([*own.values()], np.int64))
              for _, own in items]
    shared = spark.sparkContext.broadcast((wanted, weights))

    # One row for each class, with the documents that could be among the best.
    m = F.expr(f"75 + (25 * n_terms * {n_docs}L) div {n_terms}L").alias("m")
    order = Window.partitionBy("bag", "m").orderBy(F.col("doc_id").asc_nulls_last())
    classes = written(
        bagged.where(F.octet_length("bag") > 0).select("doc_id", "bag", m)
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
        .groupBy("bag", "m").agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
        .withColumn("class", F.monotonically_increasing_id()))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        scores = ItemScores(wanted, weights, top)
        step = max(1, CELLS // max(len(weights), len(wanted)))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                scores.add(part["bag"].to_pylist(), *(part[name].to_numpy() for name in ("m", "least", "class")))
        item, place = np.nonzero(scores.scores > 0)
        yield pa.RecordBatch.from_pydict({"item": item, "class": scores.classes[item, place],
                                          "score": scores.scores[item, place]})

    least = F.coalesce(F.col("members")[0]["doc_id"], F.lit(2**63 - 1)).alias("least")
    scored = classes.select("bag", "m", least, "class").mapInArrow(best, "item long, class long, score long")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)],
                                  f"item long, item_id {item_type}")
    return (scored.join(classes.select("class", F.explode("members.doc_id").alias("doc_id")), "class")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that come closest to each item of the benchmark."""
    return search(spark.read.parquet(f"{source_dir}/documents.parquet"),
                  spark.read.parquet(f"{source_dir}/benchmark.parquet"))
