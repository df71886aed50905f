"""The prefix trie of conversations, by truncation peeling.

Conversations that begin with the same turns share the cost of these turns when
they are trained on or served together; the trie shows where and how much.

The trie is discovered from its deepest nodes up.  At each depth the
conversations that end there join the nodes that survive from below, equal
prefixes merge into one node, which is counted and summed up at once, and every
node loses its last turn and goes on to the next depth.

Conversations are ordered by their turns and dealt out in ranges, so that a task
peels whole branches by itself, however many conversations share their first
turns.  Only the prefixes of the first and the last conversation of a block can go on
in another block.  These few meet in one more, small peeling at the end.

A prefix is known by 128 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from care_density.llm.storage import written

BLOCK_TURNS = 1_000_000   # turns that are peeled together, unless one conversation has more
IDS_TOGETHER = 10_000     # conversation ids that are put into one text

_KEY = "struct<a:long,b:long>"
_NODE = (f"node {_KEY}, parent {_KEY}, depth long, open boolean, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, n_bytes long, ends binary")
_COLUMNS = [column.split(" ")[0] for column in _NODE.split(", ")]
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and path: the prefixes of each conversation from one turn to all,
    as (place, a, b, n_bytes of the last text)."""
    body = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.lit(True).alias("said"),
        F.xxhash64(*body).alias("a"), F.xxhash64(F.lit(1), *body).alias("b"),
        F.octet_length(body[1]).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
                                .distinct().withColumn("said", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy(
        F.desc("said"), F.col("turn").asc_nulls_first(), "a", "b")
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.dropna(subset=["conv_id"]).withColumn("place", F.row_number().over(order))
    for name in ("a", "b"):   # a turn's hash depends on its place, so the sum does on the order
        placed = placed.withColumn(name, F.xxhash64("place", name))
    prefix = F.struct("place", *(F.bit_xor(name).over(so_far).alias(name) for name in ("a", "b")),
                      "n_bytes")
    return (placed.select("conv_id", F.when(F.col("said"), prefix).alias("prefix"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("prefix")).alias("path")))


def _end(path: str) -> Column:
    """The node at which a conversation ends."""
    last = F.try_element_at(path, F.lit(-1))
    return F.struct(F.coalesce(last["a"], F.lit(0)).alias("a"), F.coalesce(last["b"], F.lit(0)).alias("b"))


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order and in portions."""
    rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()))

    def digests() -> Iterator[dict]:
        for node, portions in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(portions)[1].encode())
            for _, ids in portions:
                digest.update(b"," + ids.encode())
            yield {"node": node, "ends": digest.digest()}

    for some in batched(digests(), 5000):
        yield pa.RecordBatch.from_pylist(list(some))


def _ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids."""
    portions = (paths.groupBy(_end("path").alias("node"),
                              F.floor(F.col("conv_id") / IDS_TOGETHER).alias("portion"))
                .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
                     .alias("ids")))
    return (portions.repartition("node").sortWithinPartitions("node", "portion")
            .select("node", "ids").mapInArrow(_digest_ids, f"node {_KEY}, ends binary"))


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in rows whose equal keys lie side by side."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def peel_block(rows: pa.Table) -> Iterator[pd.DataFrame]:
    """The nodes of the conversations ``rows``, which come in the order of their
    paths, from the greatest depth up.  Open nodes may go on in other blocks:
    their sums leave out what open children will add."""
    path = rows["path"].combine_chunks()
    lengths = np.diff(path.offsets.to_numpy())
    before = np.cumsum(lengths) - lengths
    a, b, n_bytes = (path.flatten().field(name).to_numpy(zero_copy_only=False)
                     for name in ("a", "b", "n_bytes"))
    own = pd.DataFrame({
        "first": np.arange(len(lengths)), "last": np.arange(len(lengths)),
        "n_convs": rows["n_convs"].to_numpy(), "conv_id": rows["conv_id"].to_numpy(),
        "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ending": np.arange(len(lengths))})
    by_depth = {depth: part for depth, part in own.groupby(lengths)}
    digests = np.array(rows["ends"].to_pylist(), object)

    def key(at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        if not depth:
            return np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        return a[before[at] + depth - 1], b[before[at] + depth - 1]

    def as_structs(keys: tuple[np.ndarray, np.ndarray]) -> list[dict]:
        return [{"a": x, "b": y} for x, y in zip(*(k.tolist() for k in keys))]

    surviving, below = own.iloc[:0], None
    for depth in range(int(lengths.max()), -1, -1):
        merged = pd.concat([surviving, by_depth.get(depth, own.iloc[:0])]).sort_values("first")
        starts = _groups(*key(merged["first"].to_numpy(), depth))
        nodes = pd.DataFrame({name: how.reduceat(merged[name].to_numpy(), starts) for name, how in (
            ("first", np.minimum), ("last", np.maximum), ("conv_id", np.minimum), ("ending", np.maximum),
            *((name, np.add) for name in _SUMS))})
        nodes["open"] = (nodes["first"] == 0) | (nodes["last"] == len(lengths) - 1)
        at = nodes["first"].to_numpy()
        nodes["n_bytes"] = n_bytes[before[at] + depth - 1] if depth else 0
        closed = ~nodes["open"]
        nodes["n_leaves"] += closed & (nodes["n_children"] == 0)
        nodes["saved_tokens"] += closed * (nodes["n_convs"] - 1) * nodes["n_bytes"]
        if below is not None:   # the nodes below know their parents now
            parent = np.searchsorted(at, below.pop("first").to_numpy(), "right") - 1
            below["parent_conv_id"] = nodes["conv_id"].to_numpy()[parent]
            yield below
        below = nodes.drop(columns=["last", "ending"]).assign(
            node=as_structs(key(at, depth)), parent=as_structs(key(at, depth - 1)) if depth else None,
            depth=depth, ends=np.where(nodes["ending"] >= 0, digests[nodes["ending"]], None))
        surviving = nodes[own.columns].assign(n_children=closed.astype(np.int64), ending=-1)
        surviving.loc[nodes["open"], ["n_leaves", "saved_tokens"]] = 0
    yield below.drop(columns="first").assign(parent_conv_id=None)


def _as_batches(frames: Iterable[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    kinds = {"node": key, "parent": key, "open": pa.bool_(), "ends": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.int64())) for name in _COLUMNS])
    for nodes in frames:
        yield from pa.Table.from_pandas(nodes, schema, preserve_index=False).to_batches()


def _peel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield from _as_batches(peel_block(block))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    some, turns = [], 0
    for batch in batches:
        sizes = np.cumsum(np.diff(batch["path"].offsets.to_numpy()))
        cuts = np.flatnonzero(np.diff(sizes // BLOCK_TURNS)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
            some.append(batch.slice(first, last - first))
            turns += int(sizes[last - 1] - (sizes[first - 1] if first else 0))
            if turns >= BLOCK_TURNS:
                yield pa.Table.from_batches(some)
                some, turns = [], 0
    if some:
        yield pa.Table.from_batches(some)


def _peel_open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all blocks, each there once, peeled in the same way."""
    rows = list(batches)
    if rows:
        nodes = pa.Table.from_batches(rows)
        keys = {name: nodes[name].to_pylist() for name in ("node", "parent")}
        yield from _as_batches(peel_nodes(nodes.drop_columns([*keys]).to_pandas().assign(**keys)))


def peel_nodes(nodes: pd.DataFrame) -> Iterator[pd.DataFrame]:
    nodes["key"], nodes["above"] = nodes["node"].map(str), nodes["parent"].map(str)
    surviving, below = None, None
    for depth in range(int(nodes["depth"].max()), -1, -1):
        level = nodes[nodes["depth"] == depth].set_index("key")
        if surviving is not None:
            level[_SUMS[1:]] = level[_SUMS[1:]].add(surviving, fill_value=0).astype(np.int64)
            yield below.assign(parent_conv_id=level["conv_id"][below["above"]].to_numpy())
        level["n_leaves"] += level["n_children"] == 0
        level["saved_tokens"] += (level["n_convs"] - 1) * level["n_bytes"]
        surviving, below = level.assign(n_children=1).groupby("above")[_SUMS[1:]].sum(), level
    yield below.assign(parent_conv_id=None)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations ``turns`` (conv_id,
    turn, role, text), the empty one included.

    conv_id is the smallest conversation that begins so, and with depth (turns
    so far) names the node; parent_conv_id names the one above.  n_convs
    conversations begin so.  n_children nodes continue it, n_leaves nodes
    at or below it have no continuation.  saved_tokens are the bytes of text that
    need not be repeated at or below it.  ends_sha256 is the digest of the ids,
    ascending and joined by commas, of the conversations that end here.

    Turns are ordered by ``turn``, nulls first, and equal ones by a hash of what
    they say.  Null roles and texts count as empty; rows without conv_id take no
    part, repeated rows are turns of their own.  ``conversations`` (conv_id) may
    name conversations without turns.  Other columns are ignored.  An empty
    table gives no row."""
    paths = written(_paths(turns, conversations))
    different = paths.groupBy(_end("path").alias("node")).agg(
        F.min(F.struct("conv_id", "path")).alias("least"), F.count("*").alias("n_convs"))
    rows = (different.join(_ends(paths), "node")
            .select("least.path", "least.conv_id", "n_convs", "ends")
            .repartitionByRange("path").sortWithinPartitions("path"))
    nodes = written(rows.mapInArrow(_peel, _NODE))
    merged = nodes.where("open").groupBy("node", "depth").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUMS), F.any_value("n_bytes").alias("n_bytes"),
        F.max("ends").alias("ends"))
    kept = written(merged.withColumn("open", F.lit(True)).withColumn("parent_conv_id", F.lit(None).cast("long"))
                   .select(*_COLUMNS).coalesce(1).mapInArrow(_peel_open, _NODE))
    above = kept.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"),
                        F.col("conv_id").alias("_above"))
    closed = (nodes.where("not open").join(above, ["parent", "depth"], "left")
              .withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id")).select(*_COLUMNS))
    return closed.unionByName(kept).select(
        "conv_id", "depth", "parent_conv_id", *_SUMS,
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
