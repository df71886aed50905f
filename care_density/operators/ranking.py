"""Ranking without funnelling a whole table through one task.

* ``top_n``: Spark's ordered ``limit`` keeps the best ``n`` rows of every
  partition and merges those, so only ``n`` rows per partition move.
* ``global_row_number``: the 1-based position of every row in a total order.
  Rows are range-partitioned on the order, numbered inside each partition,
  and shifted by the row counts of the partitions before it; the only
  gathered data is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from care_density.session import work_root


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n as ``rank``.
    ``order`` should be total (end with a unique column) for a stable result."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with the 1-based position of each row in ``order`` (which must
    be total).  The numbered rows are checkpointed to the shared folder so a
    recomputed task gets the same numbers."""
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_pid")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    # One row per partition: a bounded broadcast.
    return (numbered.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))
