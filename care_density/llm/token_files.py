"""Token id files with constant-time access by document key.

Documents are encoded in ascending key order and stored in shard files.  A shard
is a raw array of little-endian ids, which a trainer can map into memory, and
behind it the shard's index:

    ids | key of each document | where each document ends | hash levels |
    fingerprints | document of each hash number | place of the index | mark

The index is a minimal perfect hash: each of the n keys of a shard has a number
of its own below n, found with a few reads at any n.  A fingerprint at that number tells
keys that the shard doesn't hold.  The names of a shard's folders carry its
first key and its number of ids, so that a key's shard is known without reading
a file.

Spark writes and reads the files, on any file system that it knows, and commits
them as a whole; a lost task writes its shards again.
"""

from __future__ import annotations

import functools
import io
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm.encoding import TextEncoder
from care_density.llm.storage import new_folder

SHARD_IDS = 4_000_000       # a shard ends with the document that reaches so many ids
ENCODED_BYTES = 8_000_000   # text that is encoded together, unless one document has more
MARK = "IDS1"               # ends each file
NO_KEY = -2**63             # stands for a null key

_DOCUMENTS = "doc_id long, start long, token_ids binary"


# --- the index of a shard ------------------------------------------------

def scattered(keys: np.ndarray, level: int) -> np.ndarray:
    """64-bit hashes of the keys, another one at each level.  Different keys
    never share a hash."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bits that give each of the different ``keys`` a number of its own.

    A key that is alone at its place of a level has the bit there; the others
    go on to the next level.  Its number is the count of bits before its own."""
    levels: list[np.ndarray] = []
    while len(keys):
        at = scattered(keys, len(levels)) % np.uint64(2 * len(keys))
        alone = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def hash_numbers(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each key.  An unknown key has any number, or -1."""
    numbers, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = scattered(keys[left], level) % np.uint64(len(bits))
        upto, found = np.cumsum(bits), bits[at]
        numbers[left[found]] = before + upto[at[found]] - 1
        left, before = left[~found], before + int(upto[-1])
    return numbers


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (scattered(keys, -1) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Reads one shard file."""

    def __init__(self, content: bytes):
        tail = len(content) - len(MARK) - 8
        if content[tail + 8:] != MARK.encode():
            raise ValueError("not a token id file")
        place = int.from_bytes(content[tail:tail + 8], "little")
        arrays = io.BytesIO(content[place:tail])
        self.keys, self.ends, sizes, bits, self.marks, self.document, kind = (
            np.load(arrays) for _ in range(7))
        bits = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self.levels = np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else []
        self.ids = np.frombuffer(content, kind.dtype, count=place // kind.dtype.itemsize)

    @staticmethod
    def packed(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        """The file of documents in ascending key order, without the mark."""
        different, first = np.unique(keys, return_index=True)
        levels = hash_levels(different)
        numbers = hash_numbers(different, levels)
        marks, document = np.empty(len(numbers), np.uint32), np.empty(len(numbers), np.uint32)
        marks[numbers], document[numbers] = fingerprints(different), first
        out = io.BytesIO()
        out.write(ids.tobytes())
        for part in (keys, np.cumsum(lengths), np.array([len(x) for x in levels], np.int64),
                     np.packbits(np.concatenate(levels)), marks, document, np.empty(0, ids.dtype)):
            np.save(out, part)
        return out.getvalue() + ids.nbytes.to_bytes(8, "little")

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(key, ids before it in the shard, ids) for each document of each key
        that the shard holds; documents that share a key lie side by side."""
        numbers = hash_numbers(keys, self.levels)
        held = numbers >= 0
        held[held] = self.marks[numbers[held]] == fingerprints(keys[held])
        for key, at in zip(keys[held].tolist(), self.document[numbers[held]].tolist()):
            while at < len(self.keys) and self.keys[at] == key:
                start = int(self.ends[at - 1]) if at else 0
                yield key, start, self.ids[start:self.ends[at]]
                at += 1


# --- writing -------------------------------------------------------------

@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(tokenizer_json)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, pa.Array]]:
    """Keys and texts of some documents at a time."""
    for batch in batches:
        sizes = np.cumsum(batch["size"].to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // ENCODED_BYTES)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
            part = batch.slice(first, last - first)
            yield part["key"].to_pylist(), part["text"]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text: str = "text", end_id: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` into token id files under the new folder ``path``.

    Documents follow each other in ascending order of ``id_column`` (a whole
    number), each ended by ``end_id``.  Null and empty texts have the end id
    only.  Documents without a key come first.  Repeated keys are all kept, side
    by side in one shard, so they should be few.  Ids take two bytes where the
    vocabulary allows it, else four.  An empty table gives a folder without
    shards."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        kind = np.dtype("<u2" if max(end_id, encoder.largest_id) < 2**16 else "<u4")
        end = np.array([end_id], kind)
        number = TaskContext.get().partitionId() << 32
        keys, coded, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(coded)
            content = Shard.packed(np.array(keys), np.array([len(x) for x in coded]), ids)
            return pa.RecordBatch.from_pydict({"shard": [number], "first_key": [keys[0]],
                                               "n_ids": [len(ids)], "content": [content]})

        for some, texts in _texts(batches):
            encoded = encoder.encode(texts)
            ids, ends = encoded.values.to_numpy().astype(kind), encoded.offsets.to_numpy()
            for key, first, last in zip(some, ends, ends[1:]):
                if size >= shard_ids and key != keys[-1]:
                    yield packed()
                    number, keys, coded, size = number + 1, [], [], 0
                keys.append(key)
                coded.append(np.append(ids[first:last], end))
                size += len(coded[-1])
        if keys:
            yield packed()

    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key")
    body = F.coalesce(F.col(text), F.lit("")).alias("text")
    ordered = (docs.select(key, body).withColumn("size", F.octet_length("text").cast("long"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    # The writer of text files puts bytes down as they are and the mark behind them.
    (ordered.mapInArrow(shards, "shard long, first_key long, n_ids long, content binary")
     .withColumn("content", F.col("content").cast("string"))
     .write.partitionBy("shard", "first_key", "n_ids").option("lineSep", MARK).text(path))


# --- reading -------------------------------------------------------------

class ShardPlaces(NamedTuple):
    """What the folder names tell about the shards, in ascending order: 24 bytes
    for each shard."""

    shards: np.ndarray
    first_keys: np.ndarray
    starts: np.ndarray     # ids before the shard


def _files(spark: SparkSession, path: str) -> DataFrame:
    named = [F.regexp_extract("path", f"/{name}=(-?[0-9]+)/", 1).cast("long").alias(name)
             for name in ("shard", "first_key", "n_ids")]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "part-*").load(path))
    return files.select(*named, "content")


def shard_places(spark: SparkSession, path: str) -> ShardPlaces:
    rows = sorted(map(tuple, _files(spark, path).drop("content").collect()))
    shards, first_keys, n_ids = np.array(rows, np.int64).reshape(-1, 3).T
    return ShardPlaces(shards, first_keys, np.cumsum(n_ids) - n_ids)


def _found(places: ShardPlaces, rows: Iterable[tuple[int, bytes, np.ndarray | None]],
           ) -> Iterator[pa.RecordBatch]:
    """The documents of (shard, content, keys); without keys, of all that it holds."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary())])
    for number, content, keys in rows:
        before = int(places.starts[np.searchsorted(places.shards, number)])
        shard, found, size = Shard(content), [], 0
        for key, start, ids in shard.find(np.unique(shard.keys) if keys is None else keys):
            found.append((None if key == NO_KEY else key, before + start, ids.astype("<u4").tobytes()))
            size += len(ids)
            if size > SHARD_IDS // 4:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), schema=schema)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, field.type) for x, field in zip(zip(*found), schema)], schema=schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: doc_id, start (ids of all
    documents before it) and token_ids (little-endian unsigned 32-bit integers,
    the end id included)."""
    places = shard_places(spark, path)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _found(places, ((batch["shard"][i].as_py(), batch["content"][i].as_py(), None)
                                   for batch in batches for i in range(batch.num_rows)))

    return _files(spark, path).select("shard", "content").mapInArrow(documents, _DOCUMENTS)


def find_documents(keys: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents with the given keys, as ``read_token_files`` returns them.

    Only shards that can hold a key are read.  Keys that no shard holds, and null ones, give no
    row; repeated keys count once."""
    spark = keys.sparkSession
    places = shard_places(spark, path)
    if not len(places.shards):
        return spark.createDataFrame([], _DOCUMENTS)

    @F.arrow_udf("long")
    def shard_of(wanted: pa.Array) -> pa.Array:
        at = np.searchsorted(places.first_keys, wanted.to_numpy(zero_copy_only=False), "right") - 1
        return pa.array(places.shards[np.maximum(at, 0)])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _found(places, (
            (batch["shard"][i].as_py(), batch["content"][i].as_py(), np.array(batch["keys"][i].as_py()))
            for batch in batches for i in range(batch.num_rows)))

    wanted = (keys.select(F.col(id_column).cast("long").alias("key")).dropna().distinct()
              .groupBy(shard_of("key").alias("shard")).agg(F.collect_list("key").alias("keys")))
    return (_files(spark, path).select("shard", "content").join(wanted, "shard")
            .mapInArrow(documents, _DOCUMENTS))


def document_token_files(spark: SparkSession, source_dir: str,
                         tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of each document in the token id files, read
    back from them.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names."""
    vocabulary = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark)
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path, vocabulary)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
