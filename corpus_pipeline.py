"""The corpus pipeline: documents to token counts in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
each stage's result as Parquet in the shared working folder and reads it again
for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from care_density.llm import corpus
from care_density.llm.storage import written

STAGES = [
    ("quality", corpus.keep_good_documents),
    ("shared_lines", corpus.drop_shared_lines),
    ("near_duplicates", corpus.keep_one_of_near_duplicates),
    ("mix", corpus.mix_sources),
    ("tokens", corpus.count_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last stage's result over the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir))
    return docs
