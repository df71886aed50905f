"""Versioned Parquet tables in the shared working folder.

A table ``name`` is a series of version folders under ``root/name``.  A
write goes to a fresh folder; only after Spark has committed it is the
version appended to the store's commit log (``root/_log``, small JSON files
also written by Spark).  Versions are numbered by write time.  Readers open
the newest logged version of a table (the log is partitioned by table name,
so a lookup reads only that table's entries),
so a failed write leaves the previous version current and a reader never
sees half a table.  This is how stored tables are replaced without losing
the old one, and it works on any file system Spark writes to.  One job
writes a given table at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density.session import work_root

_LOG_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("tag", T.LongType(), True),
    T.StructField("stream", T.StringType(), True),
])

_STARTED: set[str] = set()
_LAST_VERSION = [0]


def _next_version() -> int:
    """Microseconds since the epoch, strictly increasing within the process,
    so a write needs no look at the log to number its version."""
    _LAST_VERSION[0] = max(time.time_ns() // 1000, _LAST_VERSION[0] + 1)
    return _LAST_VERSION[0]


def _log_entry(spark: SparkSession, name: str, version: int, path: str,
               tag: int | None, stream: str | None = None) -> DataFrame:
    """One log row, built in the JVM (no Python worker for a single row)."""
    return spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"),
                                 F.lit(version).cast("long").alias("version"),
                                 F.lit(path).alias("path"), F.lit(tag).cast("long").alias("tag"),
                                 F.lit(stream).cast("string").alias("stream"))


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/tables").rstrip("/")
        self.log_path = f"{self.root}/_log"
        if self.log_path not in _STARTED:
            # An empty append creates the log folder (or leaves it as it is).
            (_log_entry(spark, "", 0, "", None).where(F.lit(False)).write.mode("append")
             .partitionBy("name").json(self.log_path))
            _STARTED.add(self.log_path)

    def _newest(self, name: str) -> Row | None:
        rows = (self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
                .where(F.col("name") == name)
                .orderBy(F.col("version").desc()).limit(1).collect())
        return rows[0] if rows else None

    def current(self, name: str) -> tuple[int, str] | None:
        """(version, folder) of the newest committed version, or None."""
        row = self._newest(name)
        return (row["version"], row["path"]) if row else None

    def applied(self, name: str, stream: str, tag: int) -> bool:
        """Whether batch ``tag`` of ``stream`` has been written to the table.

        Batch numbers count within one stream, so other streams that write to
        the table don't matter."""
        return not (self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
                    .where((F.col("name") == name) & (F.col("stream") == stream)
                           & (F.col("tag") >= tag)).isEmpty())

    def exists(self, name: str) -> bool:
        return self._newest(name) is not None

    def read(self, name: str) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(cur[1])

    def write(self, df: DataFrame, name: str, sort_by: list[str] | None = None,
              tag: int | None = None, stream: str | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and make it current.

        ``sort_by`` clusters rows by those columns inside each file, so a
        Parquet reader skips row groups for key lookups.  ``tag`` and
        ``stream`` are stored with the version; streaming jobs record their
        batch number and their id there, so that a batch replayed after a
        failure is recognised.
        """
        version = _next_version()
        path = f"{self.root}/{name}/v{version:d}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        (_log_entry(self.spark, name, version, path, tag, stream)
         .write.mode("append").partitionBy("name").json(self.log_path))
        return path

    def replace(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current table and return it read back."""
        return self.spark.read.parquet(self.write(df, name, sort_by))
