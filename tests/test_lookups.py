"""Providers of the requested ZIP codes."""

from __future__ import annotations

import datetime

from care_density import schemas
from care_density.plans.requests import lookup_providers_by_zip_job
from care_density.sources.deliveries import LOOKUP_REQUESTS


def test_providers_stay_where_they_are(spark, sf001):
    """However large the tables are, providers are shuffled for their npi only."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lookup_providers_by_zip_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_odd_postal_codes_are_found(spark, tmp_path):
    """Made up: codes with a suffix, too few digits, a space or a letter, and requests that match none."""
    codes = {"suffix": "12345-678", "short": "123", "space": "1 2", "letter": "1Bé", "unasked": "54321", "null": None}
    filled = {name: "A" for name in schemas.PROVIDER_RAW_NAMES}
    rows = [tuple((filled | {"npi": npi, schemas.POSTAL: code}).values()) for npi, code in codes.items()]
    spark.createDataFrame(rows, schemas.PROVIDERS_RAW).write.parquet(f"{tmp_path}/provider_file.parquet")
    now = datetime.datetime(2024, 1, 1)
    paths = ["/1a&12345", "/1a&12345", "/1b&123", "/2a&1 2&A", "/2b&1Bé&A", "/1a&54321-0000", "/1a&", "/2a&54321",
             "/9a&54321", None]
    (spark.createDataFrame([(i, now, now, path) for i, path in enumerate(paths)], LOOKUP_REQUESTS)
     .write.parquet(f"{tmp_path}/lookup_requests.parquet"))
    found = lookup_providers_by_zip_job(spark, str(tmp_path)).collect()
    assert sorted(r["npi"] for r in found) == ["letter", "short", "space", "suffix"]
