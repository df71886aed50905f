"""Exact deduplication by Grace hashing over complete contents.

Texts are equal when they are identical without their white space.  Each scan
task first collapses its own copies, so a text that fills a third of the table
leaves a task as one row.  The remaining texts are shuffled by content hash.
Within a task an open-addressing table compares complete contents; when it is
full, rows with other contents go to spill files by the next bits of their
hash, and each file is taken up in the same way until everything fits.
Only ids are shuffled after that.

Spill files are anonymous and belong to one task: if its executor is lost, the
task starts again from the shuffled rows.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm.storage import written

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 64 << 20     # contents that one table holds
FAN_OUT = 16               # spill files at each level

_GROUPS = "bucket long, digest binary, content binary, ids array<long>, points array<int>"
_MEMBERS = "digest binary, variant int, ids array<long>, points array<int>"


class ContentTable:
    """Open addressing with linear probing over complete contents."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []
        self.size = 0

    def find(self, digest: bytes, content: bytes) -> tuple[int, int, int]:
        """(entry or -1, entries with this digest but other contents, free slot)."""
        at, variants = int.from_bytes(digest[8:16], "little") % len(self.slots), 0
        while (entry := int(self.slots[at])) >= 0:
            if self.digests[entry] == digest:
                if self.contents[entry] == content:
                    return entry, variants, at
                variants += 1
            at = (at + 1) % len(self.slots)
        return -1, variants, at

    def add(self, digest: bytes, content: bytes, slot: int) -> int:
        self.slots[slot] = len(self.contents)
        self.digests.append(digest)
        self.contents.append(content)
        self.size += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, np.int64)
            for entry, own in enumerate(self.digests):
                at = int.from_bytes(own[8:16], "little") % len(self.slots)
                while self.slots[at] >= 0:
                    at = (at + 1) % len(self.slots)
                self.slots[at] = entry
        return len(self.contents) - 1


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def collapse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct content of a scan task, with its documents."""
    schema = pa.schema([("bucket", pa.int64()), ("digest", pa.binary()), ("content", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.int32()))])

    def flush() -> pa.RecordBatch:
        return _batch([(int.from_bytes(d[:8], "little", signed=True), d, c, *m)
                       for d, c, m in zip(table.digests, table.contents, members)], schema)

    table, members = ContentTable(), []
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            content = text.encode().translate(None, WHITE_SPACE)
            digest = hashlib.sha256(content).digest()
            entry, _, slot = table.find(digest, content)
            if entry < 0:
                if table.size > TABLE_BYTES // 4:
                    yield flush()
                    table, members = ContentTable(), []
                    slot = table.find(digest, content)[2]
                entry = table.add(digest, content, slot)
                members.append(([], []))
            members[entry][0].append(doc_id)
            members[entry][1].append(len(text))
    if members:
        yield flush()


def grace_hash(rows: Iterable[tuple], limit: int = TABLE_BYTES, level: int = 0,
               ) -> Iterator[tuple[bytes, int, list, list]]:
    """(digest, variant, ids, points) for each row of (digest, content, ids,
    points, variants seen).  Equal contents, and only they, share digest and
    variant."""
    table, variant_of, spilled = ContentTable(), [], {}
    for digest, content, ids, points, seen in rows:
        entry, variants, slot = table.find(digest, content)
        if entry < 0 and table.contents and table.size > limit and level < 24:
            bucket = digest[16 + level // 2] >> 4 * (level % 2) & FAN_OUT - 1
            if bucket not in spilled:
                spilled[bucket] = tempfile.TemporaryFile()
            pickle.dump((digest, content, ids, points, seen + variants), spilled[bucket])
            continue
        if entry < 0:
            entry = table.add(digest, content, slot)
            variant_of.append(seen + variants)
        yield digest, variant_of[entry], ids, points
    del table
    for file in spilled.values():
        with file:
            file.seek(0)
            yield from grace_hash(_unpickled(file), limit, level + 1)


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def match_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("digest", pa.binary()), ("variant", pa.int32()),
                        ("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.int32()))])
    rows = ((*(column[i].as_py() for column in batch.columns), 0)
            for batch in batches for i in range(batch.num_rows))
    found = []
    for row in grace_hash(rows):
        found.append(row)
        if len(found) == 5000:
            yield _batch(found, schema)
            found = []
    if found:
        yield _batch(found, schema)


def exact_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest
    id.  Null texts count as empty, and all empty texts are equal.  Rows that
    repeat an id and its text give one row but count in group_size; null ids
    are passed on and stay only where a group has no other."""
    groups = (df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
              .mapInArrow(collapse_partition, _GROUPS))
    matched = (groups.repartition("bucket").select("digest", "content", "ids", "points")
               .mapInArrow(match_contents, _MEMBERS))
    members = written(matched.select("digest", "variant", F.explode(F.arrays_zip("ids", "points"))
                                     .alias("m"))
                      .select("digest", "variant", F.col("m.ids").alias("id"),
                              F.col("m.points").alias("points")))
    documents = members.groupBy("digest", "variant", "id").agg(F.max("points").alias("points"))
    best = members.groupBy("digest", "variant").agg(
        F.max_by("id", F.struct("points", -F.col("id"))).alias("keep_id"),
        F.count("*").alias("group_size"))
    return documents.join(best, ["digest", "variant"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copies among the documents, and which of each group stays."""
    return exact_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
