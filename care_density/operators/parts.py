"""Stored tables in parts, of which a correction rewrites only some.

A table is a folder of Parquet files partitioned by a part of its key, such as
the first digits of a ZIP code or a hash.  Replacing the rows of some keys
rewrites the parts that these keys lie in and leaves all other files as they
are (Spark's dynamic partition overwrite).

Spark leaves a part alone when nothing is written to it, and a part may lose all
its rows.  So a rewritten part also gets one row of nulls, which ``read_parts`` skips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density.session import work_root

PART = "_part"


def hashed_part(key: str, parts: int) -> Column:
    """One of ``parts`` parts, about equal in size."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


def write_parts(df: DataFrame, path: str, part: Column) -> None:
    """Store ``df`` under ``path``, a new folder; ``part`` is text computed from its columns."""
    df.withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(path)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    columns = [T.StructField(f.name, f.dataType, True) for f in schema.fields]
    return spark.read.schema(T.StructType([*columns, T.StructField(PART, T.StringType())])).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    return _stored(spark, path, schema).dropna(subset=key).drop(PART)


def replace_keys(spark: SparkSession, path: str, keys: DataFrame, rows: DataFrame, part: Column) -> None:
    """Replace all stored rows whose key is in ``keys`` by ``rows``.

    ``keys`` has key columns that also determine the part.  ``rows`` has the
    stored columns, and only keys of ``keys``; a key without new rows
    disappears.  What the touched parts will hold is written down before they
    are replaced, so that no task reads a file that is about to go.  A run
    that stops in between can be repeated."""
    work_root(spark)
    keys = keys.distinct()
    touched = keys.select(part.alias(PART)).distinct()   # never more than the parts of the table
    stored = _stored(spark, path, rows.schema)
    # Parts are found by the files' folders: others aren't read.
    kept = (stored.join(F.broadcast(touched), PART, "left_semi").join(keys, keys.columns, "left_anti")
            .dropna(subset=keys.columns).select(*rows.columns, PART))
    content = (kept.unionByName(rows.withColumn(PART, part)).unionByName(touched, allowMissingColumns=True)
               .repartition(PART).checkpoint())
    (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))
