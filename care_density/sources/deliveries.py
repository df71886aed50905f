"""Readers of the raw deliveries.

Deliveries arrive as Parquet (the default) or as CSV files with a header.
Either way columns bind by position to the declared layout, so a file whose
header names differ still loads, and text columns are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density import schemas

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("logged_at", T.TimestampType(), True),
    T.StructField("path", T.StringType(), True),
])

ZIP_LOCATION = T.StructType([
    T.StructField("zipcode", T.StringType(), True),
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
])


def delivery_path(source_dir: str, table: str) -> str:
    """Path of delivery ``table`` (for example ``census_file``) in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_layout(spark: SparkSession, path: str | list[str], schema: T.StructType,
                fmt: str | None = None, mode: str = "PERMISSIVE",
                multi_line: bool = False) -> DataFrame:
    """Read ``path`` (or the parts of one delivery) bound by position to ``schema``.

    CSV is read with the declared schema (empty fields are null, doubled
    quotes escape); Parquet columns are renamed by position and converted
    with ``try_cast``.  ``multi_line`` accepts line breaks inside quoted CSV
    fields, at the cost of one task for each file.
    """
    paths = [path] if isinstance(path, str) else path
    fmt = fmt or ("csv" if paths[0].endswith(".csv") else "parquet")
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("escape", '"').option("mode", mode)
                .option("multiLine", multi_line).csv(paths))
    df = spark.read.parquet(*paths)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{path}: expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").try_cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, schema.fields)])


def read_census_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_layout(spark, path, schemas.CENSUS_RAW, fmt)


def read_hospital_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_layout(spark, path, schemas.HOSPITALS_RAW, fmt)


def read_provider_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_layout(spark, path, schemas.PROVIDERS_RAW, fmt)


def read_lookup_requests(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_layout(spark, path, LOOKUP_REQUESTS, fmt)


def read_delivery(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one of the named deliveries of ``source_dir`` with its layout."""
    layouts = {
        "census_file": schemas.CENSUS_RAW, "census_update": schemas.CENSUS_RAW,
        "hospital_file": schemas.HOSPITALS_RAW, "hospital_update": schemas.HOSPITALS_RAW,
        "provider_file": schemas.PROVIDERS_RAW, "provider_update": schemas.PROVIDERS_RAW,
        "lookup_requests": LOOKUP_REQUESTS, "zip_location": ZIP_LOCATION,
    }
    return read_layout(spark, delivery_path(source_dir, table), layouts[table])
