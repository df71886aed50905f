"""Near-duplicate documents: an exact join of word shingles by Jaccard distance.

A document is the set of its distinct five-word shingles, and two documents
link when their Jaccard distance is within a bound.  The distance is a metric,
which the join uses twice.

Regions first.  Nearly all documents are at the greatest distance from each
other, so pivots among documents would separate nothing.  The first pivots are
shingles: a document lies in the regions of its rarest ones.  Each shingle that
only one of two documents has adds to their distance, so linked documents must
meet within the first few shingles that both order alike, and a document is
replicated to exactly so many regions.  Documents with too many shingles of
their own have no partner and drop out here.

Then every connected group of regions is joined by pivot documents.  Each
document belongs to the nearer of two pivots, and by the triangle inequality only
documents near the border need to lie in both regions; these are joined in the
same way.  Where regions don't separate, each document is a pivot in turn, until
all that remain are connected.  Groups too large for a task are dealt into blocks
that meet in pairs.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm.storage import written
from care_density.operators.components import connected_components

SHINGLE = 5
PERCENT = 80                    # least similarity of linked documents, in hundredths
BUCKET_SHINGLES = 1_500_000     # shingles counted together
BATCH_DOCUMENTS = 20_000        # documents numbered together, by two bytes
BATCH_BYTES = 8_000_000         # text of such documents, unless one alone has more
REMEMBERED_WORDS = 400_000
TASK_LINKS = 1_000_000          # links whose components one task finds; more take rounds of joins
GROUP_DOCUMENTS = 3000          # documents joined inside one task
# Odd multipliers, one for each word of a shingle.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F], np.uint64)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordHashes(dict):
    """The hash of each word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


class Shingler:
    """The sorted distinct shingle hashes of texts."""

    def __init__(self) -> None:
        self.words = WordHashes()

    def word_hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))

    def shingles(self, text: str) -> np.ndarray:
        """Shorter texts are one shingle as a whole; without words there is none."""
        words = self.word_hashes(text.encode().translate(LOWER).split())
        if not len(words):
            return words
        width = min(SHINGLE, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total += words[i:i + count] * MIX[i]
        total ^= total >> np.uint64(29)
        total *= MIX[1]
        return np.unique(total ^ total >> np.uint64(32))


def packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.array([], int)
    return starts, np.diff(np.r_[starts, len(values)])


# Two kinds of rows travel together.  The shingles of a bucket that a batch of
# documents has: for each the document's place in the batch (2 bytes), how many
# documents have it (4 bytes, once known) and the hash without the bits that the
# bucket gives (5 bytes).  And the documents of a batch, bucket -1: their ids,
# the hash of their set, its size and the place of the document that stands for
# the set in the batch.
_TRAVEL = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("places", pa.binary()),
                     ("counts", pa.binary()), ("shingles", pa.binary()), ("ids", pa.binary())])
_TRAVEL_SQL = "bucket int, batch long, places binary, counts binary, shingles binary, ids binary"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)],
        schema=schema)


def five_bytes(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def from_five_bytes(data: bytes) -> np.ndarray:
    eight = np.zeros((len(data) // 5, 8), np.uint8)
    eight[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return eight.view("<u8").ravel()


def _to_buckets(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                ends = np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(), dtype=np.int64)
                for start, size in zip(*run_lengths(ends // BATCH_BYTES)):
                    number += 1
                    yield dealt(number, part.slice(start, size), shingler)

    def dealt(number: int, batch: pa.RecordBatch, shingler: Shingler) -> pa.RecordBatch:
        first, sets, documents = {}, [], []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            own = shingler.shingles(text.as_py() or "")
            name = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(),
                                  "little", signed=True)
            if name not in first:
                first[name] = len(sets)
                sets.append(own)
            documents.append((doc_id, name, len(own), first[name]))
        ids, names, sizes, places = np.array(documents, np.int64).reshape(-1, 4).T
        out = [(-1, number, packed(places, "<i8"), packed(sizes, "<i8"), packed(names, "<i8"),
                packed(ids, "<i8"))]
        shingles = np.concatenate(sets) if sets else np.array([], np.uint64)
        place = np.repeat(np.arange(len(sets), dtype=np.uint16), [*map(len, sets)])
        bucket = (shingles >> np.uint64(64 - bits)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        low = shingles << np.uint64(bits) >> np.uint64(24)
        for at, size in zip(*run_lengths(bucket[order])):
            mine = order[at:at + size]
            out.append((int(bucket[mine[0]]), number, packed(place[mine], "<u2"), None,
                        five_bytes(low[mine]), None))
        return _rows(out, _TRAVEL)
    return run


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of sorted batches, gathered by ``key``."""
    current, rows = None, []
    for batch in batches:
        for i, value in enumerate(batch[key].to_pylist()):
            if value != current and rows:
                yield current, rows
                rows = []
            current = value
            rows.append({name: batch[name][i].as_py() for name in batch.schema.names})
    if rows:
        yield current, rows


def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the shingles that two documents or more have, each with their
    number.  Copies within a batch count once."""
    for bucket, rows in grouped(batches, "bucket"):
        if bucket < 0:   # documents pass as they are
            yield _rows([tuple(r.values()) for r in rows], _TRAVEL)
            continue
        shingles = from_five_bytes(b"".join(r["shingles"] for r in rows))
        order = np.argsort(shingles)
        _, sizes = run_lengths(shingles[order])
        counts = np.empty(len(shingles), np.uint32)
        counts[order] = np.repeat(sizes, sizes)
        del order
        start, out = 0, []
        for row in rows:
            places = np.frombuffer(row["places"], "<u2")
            own = slice(start, start + len(places))
            start += len(places)
            shared = counts[own] > 1
            if shared.any():
                out.append((bucket, row["batch"], packed(places[shared], "<u2"),
                            packed(counts[own][shared], "<u4"), five_bytes(shingles[own][shared]), None))
        yield _rows(out, _TRAVEL)


_SETS = pa.schema([("id", pa.int64()), ("name", pa.int64()), ("size", pa.int64()),
                   ("regions", pa.list_(pa.int64())), ("shared", pa.binary())])


def least_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` has in common with any set it links to."""
    return -(-size * percent // 100)


def _to_regions(percent: int):
    """Documents, and sets that may have a partner with the regions they lie in."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in grouped(batches, "batch"):
            documents = next(r for r in rows if r["bucket"] < 0)
            ids, names, sizes, places = (np.frombuffer(documents[c], "<i8")
                                         for c in ("ids", "shingles", "counts", "places"))
            yield _rows([(*d, None, None) for d in zip(ids.tolist(), names.tolist(), sizes.tolist())], _SETS)
            rows = [r for r in rows if r["bucket"] >= 0]
            if not rows:
                continue
            own = np.concatenate([np.frombuffer(r["places"], "<u2") for r in rows])
            often = np.concatenate([np.frombuffer(r["counts"], "<u4") for r in rows])
            shingles = np.concatenate([from_five_bytes(r["shingles"]) | np.uint64(r["bucket"] << 40)
                                       for r in rows])
            order = np.lexsort((shingles, often, own))
            own, shingles = own[order], shingles[order]
            document_at = dict(zip(places.tolist(), range(len(places))))
            out = []
            for start, count in zip(*run_lengths(own)):
                at = document_at[int(own[start])]
                size = int(sizes[at])
                spare = count - least_common(size, percent)   # how many may be missing in a partner
                if spare >= 0:
                    mine = shingles[start:start + count]
                    out.append((None, int(names[at]), size, mine[:spare + 1].astype(np.int64).tolist(),
                                packed(np.sort(mine), "<u8")))
                if len(out) == 2000:
                    yield _rows(out, _SETS)
                    out = []
            yield _rows(out, _SETS)
    return run


def join_region(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray],
                percent: int) -> list[tuple[int, int]]:
    """Links (set, pivot) that connect all sets of a region that links connect."""
    bound = 1 - percent / 100
    first = np.cumsum([0, *map(len, sets)])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owners = np.repeat(np.arange(len(sets)), np.diff(first))[order]
    starts, counts = run_lengths(every[order])
    shingle = np.empty(len(every), int)
    shingle[order] = np.repeat(np.arange(len(starts)), counts)
    component = np.arange(len(sets))
    links = []

    def distances(pivot: int, here: np.ndarray) -> np.ndarray:
        """Distances to the pivot, whose links are noted."""
        having = [owners[starts[s]:starts[s] + counts[s]] for s in shingle[first[pivot]:first[pivot + 1]]]
        common = np.bincount(np.concatenate(having), minlength=len(sets))[here]
        union = sizes[here] + sizes[pivot] - common
        for i in here[100 * common >= percent * union]:
            if component[i] != component[pivot]:
                links.append((int(names[i]), int(names[pivot])))
                component[component == component[i]] = component[pivot]
        return 1 - common / union

    parts = [np.arange(len(sets))]
    while parts:
        here = parts.pop()
        if (component[here] == component[here[0]]).all():
            continue
        one = distances(here[0], here)
        other = distances(here[np.argmax(one)], here)
        # Each set belongs to the nearer pivot. One that links across the border
        # is at most two bounds nearer to its own pivot, and lies in both regions.
        near_one = here[one <= other + 2 * bound + 1e-9]
        near_other = here[other <= one + 2 * bound + 1e-9]
        if max(len(near_one), len(near_other)) <= 0.8 * len(here):
            parts += [near_one, near_other]
            continue
        for at, pivot in enumerate(here):   # too close together for regions
            rest = here[at:]
            if (component[rest] == component[pivot]).all():
                break
            distances(pivot, rest)
    return links


def links_in_regions(sets: DataFrame, percent: int) -> DataFrame:
    """(name, pivot) links of sets (region, name, size, shared).

    The sets of a large region are dealt into blocks, and every two blocks meet
    in a task."""
    blocks = F.when(F.col("_n") <= GROUP_DOCUMENTS, 1).otherwise(F.ceil(2 * F.col("_n") / GROUP_DOCUMENTS))
    dealt = (sets.join(sets.groupBy("region").agg(F.count("*").alias("_n")), "region")
             .withColumn("_blocks", blocks.cast("int"))
             .withColumn("_own", F.pmod(F.xxhash64("name"), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.expr(
                 "filter(sequence(0, _blocks - 1), b -> b != _own or _blocks = 1)")))
             .select("region", F.least("_own", "_other").alias("_low"),
                     F.greatest("_own", "_other").alias("_high"), "name", "size", "shared"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = join_region(rows["name"].to_numpy(), rows["size"].to_numpy(),
                            [np.frombuffer(s, "<u8") for s in rows["shared"]], percent)
        return pd.DataFrame(found, columns=["name", "pivot"], dtype="int64")

    return written(dealt.groupBy("region", "_low", "_high").applyInPandas(join, "name long, pivot long"))


def least_connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) for the links (node, to) of one task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["node"].to_pylist(), batch["to"].to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()),
                                      pa.array([*map(top, nodes)], pa.int64())], ["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (node, to)."""
    links = written(links.distinct())
    if links.count() <= TASK_LINKS:
        return written(links.coalesce(1).mapInArrow(least_connected, "node long, component long"))
    ends = F.explode(F.array("node", "to")).alias("node")
    return written(connected_components(
        links.select(ends), links.select(ends, F.struct("node", "to").alias("group"))))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, n_shingles, component_id.

    Documents link when their similarity is ``percent`` hundredths or more, and
    component_id is the smallest id reachable by links.  Letters A-Z are
    lowered, and words end at ASCII white space.  Null texts and texts without
    words have no shingles and link to nothing.  Null ids are left out; rows
    that repeat an id give a row each."""
    docs = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")).first()
    shingles = (size["bytes"] or 0) // 6
    bits = min(24, max(3, (shingles // BUCKET_SHINGLES).bit_length()))
    parts = 1 << bits
    counted = (docs.mapInArrow(_to_buckets(bits), _TRAVEL_SQL)
               .repartition(parts, F.when(F.col("bucket") < 0, -F.col("batch")).otherwise(F.col("bucket")))
               .sortWithinPartitions("bucket").mapInArrow(count_buckets, _TRAVEL_SQL))
    sets = written(counted.repartition(parts, "batch").sortWithinPartitions("batch").mapInArrow(
        _to_regions(percent), "id long, name long, size long, regions array<long>, shared binary"))
    documents = sets.where("id is not null").select("id", "name", "size")
    partners = sets.where("id is null")
    lying = partners.select("name", F.explode("regions").alias("shingle"))
    least = lying.groupBy("shingle").agg(F.min("name").alias("to"))
    regions = components(lying.join(least, "shingle").where("name != to")
                         .select(F.col("name").alias("node"), "to"))
    members = (partners.dropDuplicates(["name"])
               .join(regions.select(F.col("node").alias("name"), F.col("component").alias("region")), "name")
               .select("region", "name", "size", "shared"))
    links = links_in_regions(written(members), percent)
    joined = components(links.select(F.col("name").alias("node"), F.col("pivot").alias("to")))
    classed = (documents.join(joined.withColumnRenamed("node", "name"), "name", "left")
               .withColumn("_class", F.when(F.col("size") > 0, F.coalesce("component", "name"))))
    smallest = classed.where("_class is not null").groupBy("_class").agg(F.min("id").alias("_first"))
    return classed.join(smallest, "_class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("_first", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups among the documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
