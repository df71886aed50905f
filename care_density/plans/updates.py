"""Correction batches: upserts into stored tables and what they change.

A batch is cleaned and reduced by the same rules as its load, so an invalid
batch row never replaces a stored row.  Each upsert writes a new version of
the stored table; the previous version stays readable until the new one is
committed (see ``sources.store``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.keyed import upsert
from care_density.plans.loads import (census_sql_cte, clean_census, clean_hospitals,
                                      clean_providers, hospitals_sql_cte, providers_sql_cte)
from care_density.plans.reports import (pop_doctor_ratio, publish_report, report_sql_ctes,
                                        taxonomy_count)
from care_density.sources.deliveries import read_delivery
from care_density.sources.sinks import export_folder, export_json, read_json_export
from care_density.sources.store import TableStore

POSTAL = schemas.POSTAL

_TABLES = {
    "census": ("census_file", "census_update", clean_census),
    "hospitals": ("hospital_file", "hospital_update", clean_hospitals),
    "providers": ("provider_file", "provider_update", clean_providers),
}


def loaded_and_batch(spark: SparkSession, source_dir: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(first load, cleaned batch) of ``table``: census, hospitals or providers."""
    first, update, clean = _TABLES[table]
    return (clean(read_delivery(spark, source_dir, first)),
            clean(read_delivery(spark, source_dir, update)))


def upserted(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    stored, batch = loaded_and_batch(spark, source_dir, table)
    return upsert(stored, batch, schemas.KEYS[table])


def apply_batch(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a cleaned batch into the current stored ``table`` as a new version."""
    key = schemas.KEYS[table]
    return store.replace(upsert(store.read(table), batch, key), table, sort_by=key)


def _upsert_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    store = TableStore(spark)
    stored, batch = loaded_and_batch(spark, source_dir, table)
    store.write(stored, table, sort_by=schemas.KEYS[table])
    return apply_batch(store, table, batch)


def upsert_census_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load census_file, then apply census_update to the stored census table."""
    return _upsert_job(spark, source_dir, "census")


def upsert_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load hospital_file, then apply hospital_update to the stored hospital table."""
    return _upsert_job(spark, source_dir, "hospitals")


def upsert_providers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load provider_file, then apply provider_update to the stored provider table."""
    return _upsert_job(spark, source_dir, "providers")


def pop_doctor_ratio_after_update_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report over the corrected census and hospitals.  It
    replaces the stored report, so no stale ZIP survives."""
    report = pop_doctor_ratio(upserted(spark, source_dir, "census"),
                              upserted(spark, source_dir, "hospitals"))
    return publish_report(spark, report, "pop_doctor_ratio", schemas.POP_DOCTOR_RATIO)


def export_pop_doctor_ratio_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flagship report as JSON lines and read the files back."""
    census = clean_census(read_delivery(spark, source_dir, "census_file"))
    hospitals = clean_hospitals(read_delivery(spark, source_dir, "hospital_file"))
    path = export_json(pop_doctor_ratio(census, hospitals),
                       export_folder(spark, "pop_doctor_ratio_json"), schemas.POP_DOCTOR_RATIO)
    return read_json_export(spark, path, schemas.POP_DOCTOR_RATIO)


def provider_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Providers in both whose eight non-key columns differ (null equals null)."""
    others = [c for c in schemas.PROVIDER_COLUMNS if c != "npi"]
    o, n = old.alias("o"), new.alias("n")
    changed = reduce(lambda a, b: a | b, [~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
                                          for c in others])
    return (o.join(n, "npi", "inner").where(changed)
            .select("npi",
                    F.col(f"o.{POSTAL}").alias("old_zipcode"),
                    F.col(f"n.{POSTAL}").alias("new_zipcode"),
                    F.col("o.taxonomycode1").alias("old_taxonomycode1"),
                    F.col("n.taxonomycode1").alias("new_taxonomycode1"),
                    (~F.col(f"o.{POSTAL}").eqNullSafe(F.col(f"n.{POSTAL}"))).alias("moved"),
                    (~F.col("o.taxonomycode1").eqNullSafe(F.col("n.taxonomycode1")))
                    .alias("respecialized")))


def provider_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return provider_changes(*loaded_and_batch(spark, source_dir, "providers"))


def _per_zip(providers: DataFrame, name: str) -> DataFrame:
    return providers.groupBy(F.col(POSTAL).alias("zipcode")).agg(F.count(F.lit(1)).alias(name))


def provider_moves_by_zip(before: DataFrame, after: DataFrame) -> DataFrame:
    return (_per_zip(before, "before").join(_per_zip(after, "after"), "zipcode", "full_outer")
            .select("zipcode", F.coalesce("before", F.lit(0)).alias("before"),
                    F.coalesce("after", F.lit(0)).alias("after"))
            .withColumn("delta", F.col("after") - F.col("before")))


def provider_moves_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    stored, batch = loaded_and_batch(spark, source_dir, "providers")
    return provider_moves_by_zip(stored, upsert(stored, batch, ["npi"]))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two versions of taxonomy_count that differ or exist on one side."""
    key = ["zipcode", "taxonomycode1"]
    vals = ["pop", "meanincome", "count"]
    b = before.select(*key, *[F.col(v).alias(f"old_{v}") for v in vals], F.lit(True).alias("_b"))
    a = after.select(*key, *[F.col(v).alias(f"new_{v}") for v in vals], F.lit(True).alias("_a"))
    same = (F.col("_b").isNotNull() & F.col("_a").isNotNull()
            & reduce(lambda x, y: x & y,
                     [F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}")) for v in vals]))
    return (b.join(a, key, "full_outer").where(~same)
            .select(*key, "old_pop", "new_pop", "old_meanincome", "new_meanincome",
                    "old_count", "new_count"))


def report_changes_after_update_job(spark: SparkSession, source_dir: str) -> DataFrame:
    census, census_batch = loaded_and_batch(spark, source_dir, "census")
    providers, provider_batch = loaded_and_batch(spark, source_dir, "providers")
    before = taxonomy_count(census, providers)
    after = taxonomy_count(upsert(census, census_batch, ["zipcode"]),
                           upsert(providers, provider_batch, ["npi"]))
    return report_changes(before, after)


# ------------------------------------------ the same results in plain SQL (DuckDB)

UPDATE_SQL_BASE = "WITH " + ", ".join([
    census_sql_cte(), census_sql_cte("census_batch", "census_update"),
    hospitals_sql_cte(), hospitals_sql_cte("hospitals_batch", "hospital_update"),
    providers_sql_cte(), providers_sql_cte("providers_batch", "provider_update"),
    """census_after AS (SELECT * FROM census_batch UNION ALL
      SELECT * FROM census WHERE zipcode NOT IN (SELECT zipcode FROM census_batch))""",
    """hospitals_after AS (SELECT * FROM hospitals_batch UNION ALL
      SELECT * FROM hospitals WHERE providernumber NOT IN (SELECT providernumber FROM hospitals_batch))""",
    """providers_after AS (SELECT * FROM providers_batch UNION ALL
      SELECT * FROM providers WHERE npi NOT IN (SELECT npi FROM providers_batch))""",
    report_sql_ctes(),
    report_sql_ctes("census_after", "hospitals_after", "providers_after", prefix="after_"),
])

UPSERT_CENSUS_SQL = f"{UPDATE_SQL_BASE} SELECT * FROM census_after"
UPSERT_HOSPITALS_SQL = f"{UPDATE_SQL_BASE} SELECT * FROM hospitals_after"
UPSERT_PROVIDERS_SQL = f"{UPDATE_SQL_BASE} SELECT * FROM providers_after"
POP_DOCTOR_RATIO_AFTER_UPDATE_SQL = f"{UPDATE_SQL_BASE} SELECT * FROM after_r1"
EXPORT_POP_DOCTOR_RATIO_JSON_SQL = f"""{UPDATE_SQL_BASE}
SELECT zipcode AS ZipCode, pop AS Pop, meanincome AS MeanIncome,
       numberofdoctors AS NumberOfDoctors, ratio AS Ratio FROM r1"""

_P = "businesspracticelocation"
PROVIDER_CHANGES_SQL = f"""{UPDATE_SQL_BASE}
SELECT o.npi, o.{_P}postalcode AS old_zipcode, n.{_P}postalcode AS new_zipcode,
       o.taxonomycode1 AS old_taxonomycode1, n.taxonomycode1 AS new_taxonomycode1,
       o.{_P}postalcode IS DISTINCT FROM n.{_P}postalcode AS moved,
       o.taxonomycode1 IS DISTINCT FROM n.taxonomycode1 AS respecialized
FROM providers o JOIN providers_batch n USING (npi)
WHERE o.credential IS DISTINCT FROM n.credential
   OR o.{_P}line1 IS DISTINCT FROM n.{_P}line1 OR o.{_P}line2 IS DISTINCT FROM n.{_P}line2
   OR o.{_P}city IS DISTINCT FROM n.{_P}city OR o.{_P}state IS DISTINCT FROM n.{_P}state
   OR o.{_P}postalcode IS DISTINCT FROM n.{_P}postalcode
   OR o.{_P}telephonenumber IS DISTINCT FROM n.{_P}telephonenumber
   OR o.taxonomycode1 IS DISTINCT FROM n.taxonomycode1"""

PROVIDER_MOVES_BY_ZIP_SQL = f"""{UPDATE_SQL_BASE},
b AS (SELECT {_P}postalcode AS zipcode, count(*) AS before FROM providers GROUP BY 1),
a AS (SELECT {_P}postalcode AS zipcode, count(*) AS after FROM providers_after GROUP BY 1)
SELECT coalesce(b.zipcode, a.zipcode) AS zipcode, coalesce(before, 0) AS before,
       coalesce(after, 0) AS after, coalesce(after, 0) - coalesce(before, 0) AS delta
FROM b FULL OUTER JOIN a ON a.zipcode = b.zipcode"""

REPORT_CHANGES_AFTER_UPDATE_SQL = f"""{UPDATE_SQL_BASE},
after_r3b AS (SELECT * FROM after_r3)
SELECT coalesce(o.zipcode, n.zipcode) AS zipcode,
       coalesce(o.taxonomycode1, n.taxonomycode1) AS taxonomycode1,
       o.pop AS old_pop, n.pop AS new_pop, o.meanincome AS old_meanincome,
       n.meanincome AS new_meanincome, o.count AS old_count, n.count AS new_count
FROM r3 o FULL OUTER JOIN after_r3b n
  ON o.zipcode = n.zipcode AND o.taxonomycode1 = n.taxonomycode1
WHERE o.zipcode IS NULL OR n.zipcode IS NULL
   OR o.pop IS DISTINCT FROM n.pop OR o.meanincome IS DISTINCT FROM n.meanincome
   OR o.count IS DISTINCT FROM n.count"""
