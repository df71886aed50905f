"""Provider jobs on tables stored by key: the large side is not shuffled again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from care_density.plans.loads import clean_census, clean_providers
from care_density.plans.reports import provider_zip
from care_density.plans.updates import loaded_and_batch
from care_density.session import work_root
from care_density.sources.buckets import store_by_key, upsert_by_key
from care_density.sources.deliveries import read_delivery

BUCKETS = 16


def _new_table(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    unique = f"{name}_{uuid.uuid4().hex}"
    return store_by_key(df, unique, f"{work_root(df.sparkSession)}/by_key/{unique}", key, buckets)


def upsert_providers_by_key_job(spark: SparkSession, source_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Store the providers by NPI, then apply the later delivery to that table."""
    first, batch = loaded_and_batch(spark, source_dir, "providers")
    return upsert_by_key(_new_table(first, "providers", "npi", buckets), batch, "npi")


def join_census_providers_by_key_job(spark: SparkSession, source_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Store the providers by ZIP, then put the census figures beside each of them."""
    providers = clean_providers(read_delivery(spark, source_dir, "provider_file"))
    stored = _new_table(provider_zip(providers), "providers_by_zip", "zipcode", buckets)
    return clean_census(read_delivery(spark, source_dir, "census_file")).join(stored, "zipcode")
