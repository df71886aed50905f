"""Token id files against the tokenizers library, and access by key."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from care_density.llm import token_files
from care_density.llm.storage import new_folder

# Made up: null, empty and repeated texts, repeated and negative keys, a null key.
ROWS = [(i * 7 - 50, f"text {i} " * (i % 40)) for i in range(300)]
ROWS += [(9, None), (11, ""), (11, "again"), (11, "again"), (None, "no key"), (2**62, "! ! \x00\x00")]


@pytest.fixture(scope="module")
def written(spark, tokenizer_file):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("key", F.lit("x"))
    path = new_folder(spark)
    token_files.write_token_files(docs.repartition(5), path, tokenizer_file, shard_ids=500)
    return path


def expected(tokenizer_file):
    """(doc_id, ids) in ascending order, each with its end id."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ordered = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    return [(key, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
            for key, text in ordered]


def test_all_documents_come_back_in_order(spark, written, tokenizer_file):
    found = sorted(token_files.read_token_files(spark, written).collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["token_ids"], "<u4").tolist() for r in found]
    wanted = expected(tokenizer_file)
    assert [r["doc_id"] for r in found] == [key for key, _ in wanted]
    assert sorted(map(str, zip((r["doc_id"] for r in found), ids))) == sorted(map(str, wanted))
    assert [r["start"] for r in found] == [0, *itertools.accumulate(map(len, ids))][:-1]


def test_shards_are_raw_arrays(spark, written, tokenizer_file):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(written)
    rows = sorted((int(r["path"].split("shard=")[1].split("/")[0]), r["path"], r["content"])
                  for r in files.collect() if "shard=" in r["path"])
    assert len(rows) > 5
    raw = np.concatenate([np.frombuffer(content, "<u2", int(path.split("n_ids=")[1].split("/")[0]))
                          for _, path, content in rows])
    assert len(raw) == sum(len(ids) for _, ids in expected(tokenizer_file))


def test_documents_are_found_by_key(spark, written, tokenizer_file):
    keys = [(-50,), (11,), (11,), (12,), (-10**9,), (2**62,), (2**62 + 1,), (None,), (2043,)]
    found = token_files.find_documents(spark.createDataFrame(keys, "doc_id long"), written).collect()
    wanted = [(key, ids) for key, ids in expected(tokenizer_file) if (key,) in keys and key is not None]
    assert sorted((r["doc_id"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in found) == sorted(wanted)


def test_each_key_has_a_number_of_its_own():
    keys = np.unique(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000))
    levels = token_files.hash_levels(keys)
    assert sorted(token_files.hash_numbers(keys, levels)) == list(range(len(keys)))
    assert sum(map(len, levels)) < 5 * len(keys)


def test_an_empty_table_has_no_shards(spark, tokenizer_file):
    path = new_folder(spark)
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, path, tokenizer_file)
    assert token_files.read_token_files(spark, path).count() == 0
    assert token_files.find_documents(none, path).count() == 0
