"""Structured Streaming jobs: deliveries arriving as files, and the request log.

Every job keeps its progress in a checkpoint folder and marks what it writes
with its stream id and batch number, so a job stopped at any point resumes
where it stopped and never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream of ``checkpoint_dir`` at its first start."""
    metadata = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata")
    return metadata.select(F.get_json_object("value", "$.id")).first()[0]
