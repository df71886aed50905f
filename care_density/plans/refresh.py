"""One run that loads the three deliveries and rebuilds the four reports.

Loads write the keyed base tables; the reports then read those stored
tables (not the raw files), and the hospital report reuses the stored
provider counts.  Every table is a new version in the store, so a failed
run leaves the previous tables current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.plans.loads import (census_valid, clean_census, clean_hospitals,
                                      hospitals_valid, load_with_audit, narrow_providers,
                                      providers_valid, reduce_providers)
from care_density.plans.reports import (pop_doctor_ratio, pop_doctor_ratio_hospital,
                                        publish_report, taxonomy_count, taxonomy_count_hospital)
from care_density.sources.deliveries import read_delivery
from care_density.sources.store import TableStore

TABLES = ["census", "hospitals", "providers", "pop_doctor_ratio", "pop_doctor_ratio_hospital",
          "taxonomy_count", "taxonomy_count_hospital"]


def refresh_all(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load, report, and return (table, rows) for the seven written tables."""
    store = store or TableStore(spark)
    census_raw = read_delivery(spark, source_dir, "census_file")
    census = load_with_audit(spark, census_raw, census_valid(census_raw), "census_file",
                             clean_census, "census", schemas.KEYS["census"], store)
    hospital_raw = read_delivery(spark, source_dir, "hospital_file")
    hospitals = load_with_audit(spark, hospital_raw, hospitals_valid(hospital_raw),
                                "hospital_file", clean_hospitals, "hospitals",
                                schemas.KEYS["hospitals"], store)
    narrow = narrow_providers(read_delivery(spark, source_dir, "provider_file"))
    providers = load_with_audit(spark, narrow, providers_valid(narrow), "provider_file",
                                reduce_providers, "providers", schemas.KEYS["providers"], store)
    r1 = publish_report(spark, pop_doctor_ratio(census, hospitals), "pop_doctor_ratio",
                        schemas.POP_DOCTOR_RATIO, store=store)
    r2 = publish_report(spark, pop_doctor_ratio_hospital(census, hospitals),
                        "pop_doctor_ratio_hospital", schemas.POP_DOCTOR_RATIO_HOSPITAL, store=store)
    r3 = publish_report(spark, taxonomy_count(census, providers), "taxonomy_count",
                        schemas.TAXONOMY_COUNT, store=store)
    r4 = publish_report(spark, taxonomy_count_hospital(census, hospitals, providers, counts=r3),
                        "taxonomy_count_hospital", schemas.TAXONOMY_COUNT_HOSPITAL, store=store)
    written = [census, hospitals, providers, r1, r2, r3, r4]
    sizes = [df.agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
             for t, df in zip(TABLES, written)]
    return reduce(DataFrame.unionByName, sizes)


def refresh_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_all(spark, source_dir)
