"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from care_density.session import work_root


def new_folder(spark: SparkSession) -> str:
    """The path of a new folder in the shared working folder."""
    return f"{work_root(spark)}/llm/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared working folder.

    Later steps read the table instead of computing it again, also after an
    executor is lost."""
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
