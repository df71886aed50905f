"""ZIP codes that lost leading zeros or carry suffixes, hyphens or spaces.

Reports join on the exact ZIP text, so a census row of '731' and the hospitals of
'00731' miss each other.  A repaired ZIP has its five digits again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.functions.cleaning import truncate_postal_code
from care_density.plans.loads import clean_census, clean_hospitals, clean_providers
from care_density.session import work_root
from care_density.sources.deliveries import read_delivery

_SOURCES = {"census_file": ("zipcode", clean_census), "hospital_file": ("zipcode", clean_hospitals),
            "provider_file": (schemas.POSTAL, clean_providers)}


def repaired_zip(delivered: str) -> Column:
    """Five digits for a ZIP of 3 to 5 digits, or of 7 to 9 with its suffix, hyphens
    and outer spaces aside; null for anything else."""
    bare = F.replace(F.trim(F.col(delivered)), F.lit("-"), F.lit(""))
    return (F.when(bare.rlike(r"^[0-9]{3,5}\z"), F.lpad(bare, 5, "0"))
            .when(bare.rlike(r"^[0-9]{7,9}\z"), F.substring(F.lpad(bare, 9, "0"), 1, 5)))


def zip_in_use(source: str, delivered: str) -> Column:
    """The ZIP that reports take from a delivered value."""
    return truncate_postal_code(delivered) if source == "provider_file" else F.col(delivered)


def zip_repairs(deliveries: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Each ZIP that a repair changes, with its rows and whether the repaired ZIP is known."""
    found = []
    for source, raw in deliveries.items():
        column = _SOURCES[source][0]
        today = zip_in_use(source, column)
        found.append(raw.where(F.col(column) != "").groupBy(
            F.lit(source).alias("source"), today.alias("zipcode"),
            F.coalesce(repaired_zip(column), today).alias("repaired")).agg(F.count("*").alias("rows"))
            .where("zipcode != repaired"))
    known = locations.select(F.col("zipcode").alias("repaired"), F.lit(True).alias("known")).distinct()
    return (reduce(DataFrame.unionByName, found).join(known, "repaired", "left")
            .select("source", "zipcode", "repaired", "rows", F.coalesce("known", F.lit(False)).alias("known")))


def load_repaired(source: str, raw: DataFrame) -> DataFrame:
    """The loaded table of a delivery whose ZIPs are repaired first.

    Census rows that then share a ZIP are reduced to one, as in every load."""
    column, clean = _SOURCES[source]
    return clean(raw.withColumn(column, F.coalesce(repaired_zip(column), F.col(column))))


def repair_zip_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three loaded tables with repaired ZIPs, and list the repairs."""
    deliveries = {source: read_delivery(spark, source_dir, source) for source in _SOURCES}
    folder = f"{work_root(spark)}/repaired/{uuid.uuid4().hex}"
    for source, raw in deliveries.items():
        load_repaired(source, raw).write.parquet(f"{folder}/{source}")
    return zip_repairs(deliveries, read_delivery(spark, source_dir, "zip_location"))


# ------------------------------------------ the same result in plain SQL (DuckDB)

ZIP_REPAIRS_SQL = r"""
WITH delivered AS (
  SELECT 'census_file' AS source, zipcode AS z, zipcode FROM census_file UNION ALL
  SELECT 'hospital_file', zipcode, zipcode FROM hospital_file UNION ALL
  SELECT 'provider_file', businesspracticelocationpostalcode, left(businesspracticelocationpostalcode, 5)
  FROM provider_file),
bare AS (SELECT *, replace(trim(z, ' '), '-', '') AS b FROM delivered WHERE z <> ''),
repaired AS (SELECT source, zipcode,
    CASE WHEN regexp_full_match(b, '[0-9]{3,5}') THEN lpad(b, 5, '0')
         WHEN regexp_full_match(b, '[0-9]{7,9}') THEN left(lpad(b, 9, '0'), 5) ELSE zipcode END AS repaired
  FROM bare)
SELECT source, zipcode, repaired, count(*) AS rows,
       repaired IN (SELECT zipcode FROM zip_location) AS known
FROM repaired WHERE zipcode <> repaired GROUP BY ALL"""
