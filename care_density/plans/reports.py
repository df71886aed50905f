"""The ZIP reports and the two list jobs.

* ``pop_doctor_ratio``           people per hospital doctor in each ZIP.
* ``pop_doctor_ratio_hospital``  people per doctor at each hospital, a ZIP's
                                 people split equally among its hospitals.
* ``taxonomy_count``             providers per ZIP and primary specialty.
* ``taxonomy_count_hospital``    that count repeated on each hospital of the ZIP.
* ``hospital_numberofdoctors``   doctors per hospital name (namesakes merge).
* ``distinct_taxonomies``        the specialty pick list.

Every join is an inner equi-join on the exact ZIP text.  Counting happens
before joining: providers are counted per (ZIP, specialty) with map-side
partial aggregation, and only those counts meet the census and the hospitals,
so the busiest ZIP never fans out into hospital x provider pairs.  The
hospital side is small (thousands of rows at the largest scale); Spark's
size-checked broadcast (``autoBroadcastJoinThreshold``, re-checked at run
time by adaptive execution) ships it, and falls back to a shuffle join above
the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.functions.cleaning import (apportioned_people_per_doctor,
                                             float_text, people_per_doctor)
from care_density.plans.loads import (CENSUS_SQL_CTE, HOSPITALS_SQL_CTE,
                                      PROVIDERS_SQL_CTE, clean_census,
                                      clean_hospitals, clean_providers)
from care_density.operators.keyed import upsert
from care_density.sources.deliveries import read_delivery
from care_density.sources.sinks import export_folder, export_json, export_lines
from care_density.sources.store import TableStore

POSTAL = schemas.POSTAL


def provider_zip(providers: DataFrame) -> DataFrame:
    """Providers with their ZIP (the five-character postal code) as ``zipcode``."""
    return providers.withColumnRenamed(POSTAL, "zipcode")


def doctors_by_zip(hospitals: DataFrame) -> DataFrame:
    """Loaded hospitals and their summed doctors per non-null ZIP (64-bit sum)."""
    return (hospitals.where(F.col("zipcode").isNotNull())
            .groupBy("zipcode")
            .agg(F.count(F.lit(1)).alias("numberofhospitals"),
                 F.sum(F.col("numberofdoctors").cast("bigint")).alias("numberofdoctors")))


def pop_doctor_ratio(census: DataFrame, hospitals: DataFrame) -> DataFrame:
    by_zip = doctors_by_zip(hospitals)
    return (census.join(by_zip, "zipcode", "inner")
            .select("zipcode", "pop", "meanincome",
                    F.col("numberofdoctors").try_cast("int").alias("numberofdoctors"),
                    people_per_doctor("pop", "numberofdoctors").alias("ratio")))


def hospitals_with_zip_counts(hospitals: DataFrame) -> DataFrame:
    """Each hospital with a ZIP, with the number of loaded hospitals in that ZIP."""
    placed = hospitals.where(F.col("zipcode").isNotNull())
    counts = placed.groupBy("zipcode").agg(F.count(F.lit(1)).alias("numberofhospitals"))
    return placed.join(counts, "zipcode", "inner")


def pop_doctor_ratio_hospital(census: DataFrame, hospitals: DataFrame) -> DataFrame:
    return (hospitals_with_zip_counts(hospitals)
            .join(census, "zipcode", "inner")
            .select("zipcode", "providernumber",
                    F.col("numberofhospitals").cast("int").alias("numberofhospitals"),
                    "hospitalname", float_text("x").alias("x"), float_text("y").alias("y"),
                    "numberofdoctors", "pop", "meanincome",
                    apportioned_people_per_doctor("pop", "numberofhospitals",
                                                  "numberofdoctors").alias("ratio")))


def count_by_zip_taxonomy(providers: DataFrame) -> DataFrame:
    return provider_zip(providers).groupBy("zipcode", "taxonomycode1").agg(
        F.count(F.lit(1)).alias("count"))


def taxonomy_count(census: DataFrame, providers: DataFrame) -> DataFrame:
    return (count_by_zip_taxonomy(providers)
            .join(census, "zipcode", "inner")
            .select("zipcode", "taxonomycode1", "pop", "meanincome",
                    F.col("count").cast("int").alias("count")))


def taxonomy_count_hospital(census: DataFrame, hospitals: DataFrame, providers: DataFrame,
                            counts: DataFrame | None = None) -> DataFrame:
    """``counts`` may pass a computed ``taxonomy_count`` to reuse it."""
    counts = counts if counts is not None else taxonomy_count(census, providers)
    return (counts.join(hospitals_with_zip_counts(hospitals), "zipcode", "inner")
            .select("zipcode", "taxonomycode1", "providernumber", "pop", "meanincome",
                    "hospitalname", float_text("x").alias("x"), float_text("y").alias("y"),
                    "count", F.col("numberofhospitals").cast("int").alias("numberofhospitals")))


def hospital_numberofdoctors(hospitals: DataFrame) -> DataFrame:
    return (hospitals.where(F.col("hospitalname").isNotNull())
            .groupBy("hospitalname")
            .agg(F.sum(F.col("numberofdoctors").cast("bigint")).try_cast("int")
                 .alias("numberofdoctors")))


def distinct_taxonomies(providers: DataFrame) -> DataFrame:
    return providers.select("taxonomycode1").distinct()


# ------------------------------------------------------------------ jobs


def _loaded(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    cleaners = {"census": ("census_file", clean_census),
                "hospitals": ("hospital_file", clean_hospitals),
                "providers": ("provider_file", clean_providers)}
    return [cleaners[n][1](read_delivery(spark, source_dir, cleaners[n][0])) for n in names]


def publish_report(spark: SparkSession, report: DataFrame, name: str, schema,
                   mode: str = "replace", store: TableStore | None = None) -> DataFrame:
    """Store the report, export it as JSON lines from the stored copy (no
    recomputation), and return the stored table.

    ``mode="replace"`` (the default) makes the new rows the whole table, so
    no stale group survives a rerun; ``mode="upsert"`` replaces rows by the
    report's key and keeps stored rows whose key the new report lacks."""
    store = store or TableStore(spark)
    key = schemas.KEYS[name]
    if mode == "upsert" and store.exists(name):
        report = upsert(store.read(name), report, key)
    elif mode not in ("replace", "upsert"):
        raise ValueError(f"mode must be 'replace' or 'upsert', not {mode!r}")
    stored = store.replace(report, name, sort_by=key)
    export_json(stored, export_folder(spark, name), schema)
    return stored


def pop_doctor_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    census, hospitals = _loaded(spark, source_dir, "census", "hospitals")
    return publish_report(spark, pop_doctor_ratio(census, hospitals), "pop_doctor_ratio",
                          schemas.POP_DOCTOR_RATIO)


def pop_doctor_ratio_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    census, hospitals = _loaded(spark, source_dir, "census", "hospitals")
    return publish_report(spark, pop_doctor_ratio_hospital(census, hospitals),
                          "pop_doctor_ratio_hospital", schemas.POP_DOCTOR_RATIO_HOSPITAL)


def taxonomy_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    census, providers = _loaded(spark, source_dir, "census", "providers")
    return publish_report(spark, taxonomy_count(census, providers), "taxonomy_count",
                          schemas.TAXONOMY_COUNT)


def taxonomy_count_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    census, hospitals, providers = _loaded(spark, source_dir, "census", "hospitals", "providers")
    return publish_report(spark, taxonomy_count_hospital(census, hospitals, providers),
                          "taxonomy_count_hospital", schemas.TAXONOMY_COUNT_HOSPITAL)


def hospital_numberofdoctors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    (hospitals,) = _loaded(spark, source_dir, "hospitals")
    return publish_report(spark, hospital_numberofdoctors(hospitals),
                          "hospital_numberofdoctors", schemas.HOSPITAL_NUMBEROFDOCTORS)


def distinct_taxonomies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the pick list, write it as text lines, and return it."""
    (providers,) = _loaded(spark, source_dir, "providers")
    stored = TableStore(spark).replace(distinct_taxonomies(providers), "distinct_taxonomies")
    export_lines(stored, "taxonomycode1", export_folder(spark, "distinct_taxonomies"))
    return stored


def doctors_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    (hospitals,) = _loaded(spark, source_dir, "hospitals")
    return doctors_by_zip(hospitals)


# ------------------------------------------ the same results in plain SQL (DuckDB)
# Written in the order the original jobs used (join hospitals to providers,
# then count), so comparing with the count-first plans above checks that
# rewrite.

_BASE = f"WITH {CENSUS_SQL_CTE}, {HOSPITALS_SQL_CTE}, {PROVIDERS_SQL_CTE}"


def report_sql_ctes(census: str = "census", hospitals: str = "hospitals",
                    providers: str = "providers", prefix: str = "") -> str:
    """CTEs r1..r4 (the four reports) over the named loaded relations."""
    return f"""
{prefix}zip_counts AS (SELECT zipcode, count(*) AS n, sum(numberofdoctors) AS d FROM {hospitals}
               WHERE zipcode IS NOT NULL GROUP BY zipcode),
{prefix}r1 AS (
  SELECT c.zipcode, c.pop, c.meanincome, CAST(h.d AS INTEGER) AS numberofdoctors,
         CAST(CAST(c.pop AS DOUBLE) / NULLIF(CAST(h.d AS DOUBLE), 0) AS FLOAT) AS ratio
  FROM {census} c JOIN {prefix}zip_counts h USING (zipcode)),
{prefix}r2 AS (
  SELECT h.zipcode, h.providernumber, CAST(k.n AS INTEGER) AS numberofhospitals, h.hospitalname,
         CAST(h.x AS VARCHAR) AS x, CAST(h.y AS VARCHAR) AS y, h.numberofdoctors, c.pop,
         c.meanincome,
         CAST(CAST(c.pop AS DOUBLE) / NULLIF(CAST(k.n AS DOUBLE) * h.numberofdoctors, 0) AS FLOAT)
             AS ratio
  FROM {hospitals} h JOIN {prefix}zip_counts k USING (zipcode) JOIN {census} c USING (zipcode)),
{prefix}r3 AS (
  SELECT c.zipcode, p.taxonomycode1, c.pop, c.meanincome, CAST(count(*) AS INTEGER) AS count
  FROM {census} c JOIN {providers} p ON p.businesspracticelocationpostalcode = c.zipcode
  GROUP BY c.zipcode, c.pop, c.meanincome, p.taxonomycode1),
{prefix}pairs AS (
  SELECT c.zipcode, c.pop, c.meanincome, h.providernumber, h.hospitalname, h.x, h.y,
         p.taxonomycode1
  FROM {census} c JOIN {hospitals} h USING (zipcode)
  JOIN {providers} p ON p.businesspracticelocationpostalcode = c.zipcode),
{prefix}r4 AS (
  SELECT a.zipcode, a.taxonomycode1, a.providernumber, a.pop, a.meanincome, a.hospitalname,
         CAST(a.x AS VARCHAR) AS x, CAST(a.y AS VARCHAR) AS y, CAST(a.cnt AS INTEGER) AS count,
         CAST(k.n AS INTEGER) AS numberofhospitals
  FROM (SELECT zipcode, pop, meanincome, providernumber, hospitalname, x, y, taxonomycode1,
               count(*) AS cnt FROM {prefix}pairs GROUP BY ALL) a
  JOIN {prefix}zip_counts k USING (zipcode))"""


REPORTS_SQL_BASE = f"{_BASE}, {report_sql_ctes()}"
POP_DOCTOR_RATIO_SQL = f"{REPORTS_SQL_BASE} SELECT * FROM r1"
POP_DOCTOR_RATIO_HOSPITAL_SQL = f"{REPORTS_SQL_BASE} SELECT * FROM r2"
TAXONOMY_COUNT_SQL = f"{REPORTS_SQL_BASE} SELECT * FROM r3"
TAXONOMY_COUNT_HOSPITAL_SQL = f"{REPORTS_SQL_BASE} SELECT * FROM r4"

HOSPITAL_NUMBEROFDOCTORS_SQL = f"""{_BASE}
SELECT hospitalname, CAST(sum(numberofdoctors) AS INTEGER) AS numberofdoctors
FROM hospitals WHERE hospitalname IS NOT NULL GROUP BY hospitalname
"""

DISTINCT_TAXONOMIES_SQL = f"{_BASE} SELECT DISTINCT taxonomycode1 FROM providers"

DOCTORS_BY_ZIP_SQL = f"""{_BASE}
SELECT zipcode, count(*) AS numberofhospitals, CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
FROM hospitals WHERE zipcode IS NOT NULL GROUP BY zipcode
"""
