"""Physical plans: native expressions only, no pair products, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from care_density.plans import access, loads, quality, reports, requests, updates
from care_density.sources.store import TableStore

JOBS = [reports.pop_doctor_ratio_job, reports.taxonomy_count_hospital_job,
        updates.upsert_providers_job, requests.lookup_miss_rate_job,
        requests.lookup_specialty_hospitals_job, access.zip_access_profile_job,
        access.specialty_deserts_job, access.affiliated_providers_per_hospital_job,
        quality.duplicate_npis_job, loads.load_row_counts_job, access.all_taxonomy_count_job]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pair_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan


def test_counts_are_combined_before_the_shuffle(spark, sf001):
    census = loads.clean_census(spark.read.parquet(f"{sf001}/census_file.parquet"))
    providers = loads.clean_providers(spark.read.parquet(f"{sf001}/provider_file.parquet"))
    plan = reports.taxonomy_count(census, providers)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_max" in plan


def test_duplicate_keys_do_not_shuffle_whole_rows(spark, sf001):
    found = quality.duplicate_npis_job(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_zip_lookup_reaches_the_parquet_scan(spark, sf001):
    stored = reports.pop_doctor_ratio_job(spark, sf001)
    one = stored.where(F.col("zipcode") == "60319")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(zipcode), EqualTo(zipcode,60319)]" in plan


def test_narrow_scan_reads_only_needed_columns(spark, sf001):
    providers = loads.clean_providers(spark.read.parquet(f"{sf001}/provider_file.parquet"))
    plan = reports.distinct_taxonomies(providers)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "medschool" not in scan and "hospitalaffiliationccn1" not in scan


def test_store_keeps_old_version_when_a_write_fails(spark):
    store = TableStore(spark)
    store.write(spark.range(3).withColumnRenamed("id", "k"), "failing_table")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        store.write(bad, "failing_table")
    assert sorted(r["k"] for r in store.read("failing_table").collect()) == [0, 1, 2]
