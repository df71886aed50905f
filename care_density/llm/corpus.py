"""Stages that turn raw documents into a training corpus.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; all but the
last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.llm import bpe, line_dedup, mixing, near_dedup, quality
from care_density.llm.storage import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the quality network accepts."""
    network = quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = quality.with_quality(docs, network, into="_score")
    return scored.where(F.col("_score") >= quality.ACCEPTED).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    cleaned = line_dedup.remove_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id.

    Rows are told apart by a number of their own, as ids may repeat.  It is
    written down, so that it stays the same whenever the rows are read."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_dedup.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row"))["_row"].alias("_row"))
    others = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their share, in random order."""
    return mixing.mix(docs, copy_column=None)


def count_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their token ids and the number of tokens.

    The vocabulary is the byte-level one in the folder that the environment
    variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode(docs, path)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
