"""Tables stored by key, and ZIP codes that are repaired before they are loaded."""

from __future__ import annotations

from care_density import schemas
from care_density.plans import by_key, updates, zip_repair
from care_density.sources.buckets import open_by_key, store_by_key, upsert_by_key
from care_density.sources.deliveries import read_delivery
from care_density.plans.steps import JOIN_CENSUS_PROVIDERS_SQL
from tests.compare import assert_same


def shuffled_scans(plan: str, table: str) -> bool:
    """Whether the stored table's scan has an exchange above it, in a plan printed as a tree."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "Scan" in line and table in line)
    depth = len(lines[at]) - len(lines[at].lstrip(" :|"))
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :|"))
        if own < depth:
            depth = own
            if "Exchange" in line:
                return True
            if "Join" in line:
                return False
    return False


def test_upsert_moves_the_batch_only(spark, sf001, tmp_path):
    assert_same(by_key.upsert_providers_by_key_job(spark, sf001), updates.UPSERT_PROVIDERS_SQL, sf001)
    stored, batch = updates.loaded_and_batch(spark, sf001, "providers")
    store_by_key(stored, "stored_providers", f"{tmp_path}/t", "npi", 16)
    again = open_by_key(spark, "opened_providers", f"{tmp_path}/t", schemas.PROVIDERS, "npi", 16)
    assert again.count() == stored.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in ("stored_providers", "opened_providers"):
            rows = upsert_by_key(spark.table(table), batch, "npi")
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" in plan and not shuffled_scans(plan, table)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_census_join_on_providers_stored_by_zip(spark, sf001):
    assert_same(by_key.join_census_providers_by_key_job(spark, sf001), JOIN_CENSUS_PROVIDERS_SQL, sf001)


def test_zip_repairs(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        assert_same(zip_repair.repair_zip_codes_job(spark, source), zip_repair.ZIP_REPAIRS_SQL, source)


def test_repaired_census_has_one_row_per_zip(spark):
    raw = spark.createDataFrame([("731", 1, 5), ("00731", 2, 6), (" 00731-0001", 0, 7), ("K1A", 3, 1), (None, 1, 1),
                                 ("", 1, 1), ("123456", 1, 1)], schemas.CENSUS_RAW)
    loaded = zip_repair.load_repaired("census_file", raw)
    assert {tuple(r) for r in loaded.collect()} == {("00731", 2, 6), ("K1A", 3, 1), ("123456", 1, 1)}
    assert zip_repair.load_repaired("census_file", loaded).exceptAll(loaded).count() == 0


def test_repairs_of_the_loaded_tables_leave_nothing_to_repair(spark, odd_dir):
    raw = read_delivery(spark, odd_dir, "hospital_file")
    loaded = zip_repair.load_repaired("hospital_file", raw)
    locations = read_delivery(spark, odd_dir, "zip_location")
    assert zip_repair.zip_repairs({"hospital_file": loaded}, locations).count() == 0
