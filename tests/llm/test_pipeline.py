"""The corpus pipeline from end to end, and its stages on odd documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from care_density.llm import corpus, mixing


@pytest.fixture(scope="module")
def small(spark, data_root, tmp_path_factory):
    """Two folders with the same tables, rows in another order and other files."""
    folders = []
    for parts in (1, 5):
        folder = tmp_path_factory.mktemp("tables")
        for name in ("documents", "labels"):
            table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
            order = F.xxhash64("doc_id", F.lit(parts))
            table.repartition(parts, order).sortWithinPartitions(order).write.parquet(f"{folder}/{name}.parquet")
        folders.append(str(folder))
    return folders


def test_result_does_not_depend_on_files_and_order(spark, small):
    one, other = [Counter((r["doc_id"], r["text"], r["n_tokens"]) for r in corpus_pipeline.run(spark, s).collect())
                  for s in small]
    assert one == other and one


def test_stages_accept_an_empty_table_and_keep_its_columns(spark, small):
    nothing = spark.read.parquet(f"{small[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, nothing, small[0])
        assert out.columns == nothing.columns and out.count() == 0


# Documents made up for the test: nulls, empty text, repeated rows, one near copy.
WORDS = " ".join(f"word{i}" for i in range(60))
ODD = [(1, WORDS, "a"), (1, WORDS, "a"), (2, WORDS + " end", "b"), (3, None, None), (4, "", "a"), (5, "short", "b")]


def test_odd_documents(spark, small):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    kept = corpus.keep_one_of_near_duplicates(spark, docs, small[0]).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4, 5]
    assert corpus.drop_shared_lines(spark, docs, small[0]).count() == len(ODD)
    tokens = {r["doc_id"]: r["n_tokens"] for r in corpus.count_tokens(spark, docs, small[0]).collect()}
    assert tokens[3] == tokens[4] == 0 < tokens[5]


def test_mixing_does_not_shuffle_documents_by_source(spark, small):
    docs = spark.read.parquet(f"{small[1]}/documents.parquet")
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
