"""Tables stored by key, so that joins on the key leave them where they are.

Spark puts the rows of such a table into buckets by a hash of the key.  A join or
an upsert on that key then moves the other side only, however large the
table is.  The number of buckets is fixed when a table is written.  A bucket should fit a
task, and there should be no fewer buckets than ``spark.sql.shuffle.partitions``: Spark
deals both sides out anew where the other one has more partitions.

The files lie under a path of the caller's choice.  Another session, which does not
know the table's name yet, opens it with ``open_by_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_by_key(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as the new ``table`` under the new folder ``path``."""
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def open_by_key(spark: SparkSession, table: str, path: str, schema: T.StructType, key: str,
                buckets: int) -> DataFrame:
    """The table that ``store_by_key`` wrote with the same key and buckets."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({columns}) USING parquet CLUSTERED BY (`{key}`) "
              f"SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Every row of ``batch``, and the rows of the stored table whose key it lacks.

    ``batch`` must be unique on ``key``.  Only the batch is shuffled."""
    old, new = stored.alias("old"), batch.withColumn("_new", F.lit(True)).alias("new")
    rows = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    return rows.select(*[F.when(F.col("new._new"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                         for c in stored.columns])
