"""Exports: JSON lines with the exported field names, and plain text lines.

Exports are written by the executors into a new folder; nothing passes
through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density import schemas
from care_density.session import work_root


def export_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one export of ``name`` in the working folder."""
    return f"{work_root(spark)}/exports/{name}/{uuid.uuid4().hex}"


def export_json(df: DataFrame, path: str, schema: T.StructType) -> str:
    """Write ``df`` (stored column names) as JSON lines with export names.

    Null values are omitted from their objects; read the export back with
    ``read_json_export`` to get them as nulls again.
    """
    df.select(*[F.col(f.name).alias(schemas.EXPORT_NAMES[f.name])
                for f in schema.fields]).write.mode("errorifexists").json(path)
    return path


def read_json_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schemas.export_schema(schema)).json(path)


def export_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one string column, one value per line."""
    df.select(F.col(column).cast("string")).write.mode("errorifexists").text(path)
    return path
