"""Loads: raw deliveries to keyed census, hospital and provider tables.

Every load filters first and de-duplicates second, so an invalid row never
replaces a valid one.  Duplicate keys keep the row whose other columns, in
schema order, are greatest (nulls lowest); see ``operators.keyed``.
"""

from __future__ import annotations

from functools import reduce

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.functions.cleaning import (empty_as_null, is_blank_key,
                                             starts_with_ascii_digit,
                                             starts_with_ascii_letter, strict_int,
                                             truncate_postal_code)
from care_density.operators.keyed import keep_greatest
from care_density.sources.deliveries import read_delivery
from care_density.sources.store import TableStore

POSTAL = schemas.POSTAL
log = logging.getLogger(__name__)

# ------------------------------------------------------------------ census


def census_valid(raw: DataFrame) -> Column:
    return ~is_blank_key(raw["zipcode"])


def clean_census(raw: DataFrame) -> DataFrame:
    """One row per non-empty zipcode (exact text); values pass unchanged."""
    return keep_greatest(raw.where(census_valid(raw)), ["zipcode"])


# --------------------------------------------------------------- hospitals


def parse_hospitals(raw: DataFrame) -> DataFrame:
    """Raw hospitals with the doctor count parsed (null when unusable)."""
    return raw.withColumn("numberofdoctors", strict_int("numberofdoctors"))


def hospital_reject_reason(raw: DataFrame) -> Column:
    """Why the hospital load drops a raw row, or null when it keeps it."""
    doctors = raw["numberofdoctors"]
    return (F.when(is_blank_key(raw["providernumber"]), F.lit("no_key"))
            .when(is_blank_key(doctors), F.lit("no_doctor_count"))
            .when(strict_int(doctors).isNull(), F.lit("bad_doctor_count")))


def hospitals_valid(raw: DataFrame) -> Column:
    return ~is_blank_key(raw["providernumber"]) & strict_int(raw["numberofdoctors"]).isNotNull()


def clean_hospitals(raw: DataFrame) -> DataFrame:
    """Hospitals with a key and a usable doctor count, one row per number."""
    valid = parse_hospitals(raw.where(hospitals_valid(raw)))
    return keep_greatest(valid, ["providernumber"])


# --------------------------------------------------------------- providers


def narrow_providers(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The nine kept columns by position, '' as null, postal code cut to five
    characters.  ``carry`` names further raw columns to keep alongside."""
    names = schemas.PROVIDER_RAW_NAMES
    cols = []
    for pos in schemas.PROVIDER_KEPT_POSITIONS:
        c = empty_as_null(raw[raw.columns[pos]])
        if names[pos] == POSTAL:
            c = truncate_postal_code(c)
        cols.append(c.alias(names[pos]))
    cols += [raw[c] for c in (carry or [])]
    return raw.select(*cols)


def provider_reject_reason(narrow: DataFrame) -> Column:
    """First rule a narrowed provider row breaks, or null when it passes."""
    missing = reduce(lambda a, b: a | b, [narrow[c].isNull() for c in schemas.PROVIDER_REQUIRED])
    return (F.when(missing, F.lit("missing_field"))
            .when(~starts_with_ascii_letter(narrow["taxonomycode1"]), F.lit("specialty_not_letter"))
            .when(~starts_with_ascii_digit(narrow[POSTAL]), F.lit("postal_not_digit")))


def providers_valid(narrow: DataFrame) -> Column:
    filled = reduce(lambda a, b: a & b, [narrow[c].isNotNull() for c in schemas.PROVIDER_REQUIRED])
    return (filled & starts_with_ascii_letter(narrow["taxonomycode1"])
            & starts_with_ascii_digit(narrow[POSTAL]))


def reduce_providers(narrow: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Valid narrowed providers, one row per npi."""
    valid = narrow.where(providers_valid(narrow))
    order = [c for c in schemas.PROVIDER_COLUMNS if c != "npi"] + list(carry or [])
    return keep_greatest(valid, ["npi"], order)


def clean_providers(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Valid providers, one row per npi.

    With ``carry``, the extra raw columns of the row kept for each npi come
    along; they only break ties between rows equal on the nine columns, so the
    nine columns are exactly those of the plain load.
    """
    return reduce_providers(narrow_providers(raw, carry), carry)


# --------------------------------------------------------------- audits


def quarantine_providers(raw: DataFrame) -> DataFrame:
    """Every narrowed provider row the load rejects, with its first failing rule."""
    narrow = narrow_providers(raw)
    return (narrow.withColumn("reason", provider_reject_reason(narrow))
            .where(F.col("reason").isNotNull()))


def quarantine_hospitals(raw: DataFrame) -> DataFrame:
    """Every raw hospital row the load's filters drop, unchanged, with the reason."""
    return (raw.withColumn("reason", hospital_reject_reason(raw))
            .where(F.col("reason").isNotNull()))


def _row_count(source: str, raw: DataFrame, valid: Column, key: Column) -> DataFrame:
    return raw.agg(F.lit(source).alias("source"),
                   F.count(F.lit(1)).alias("rows_read"),
                   F.count_if(valid).alias("rows_valid"),
                   F.count_distinct(F.when(valid, key)).alias("rows_stored"))


def load_row_counts(census_raw: DataFrame, hospital_raw: DataFrame,
                    provider_raw: DataFrame) -> DataFrame:
    """Rows read, rows passing the filters, and distinct valid keys per load.

    One scan per source; the stored count is the distinct count of valid keys,
    which is what de-duplication leaves."""
    narrow = narrow_providers(provider_raw)
    return (_row_count("census_file", census_raw, census_valid(census_raw), census_raw["zipcode"])
            .unionByName(_row_count("hospital_file", hospital_raw, hospitals_valid(hospital_raw),
                                    hospital_raw["providernumber"]))
            .unionByName(_row_count("provider_file", narrow, providers_valid(narrow), narrow["npi"])))


# ------------------------------------------------------------------ jobs


def load_with_audit(spark: SparkSession, raw: DataFrame, valid: Column, source: str,
                    clean, table: str, key: list[str],
                    store: TableStore | None = None) -> DataFrame:
    """Clean ``raw``, store it as ``table``, and record the load's counts.

    Rows read, rows passing the filters and rows stored are observed while
    the table is written (``DataFrame.observe``), so counting costs no extra
    scan.  The counts go to ``<table>_load_audit`` beside the table and to
    the log."""
    read_counts, stored_counts = Observation(f"{table}_read"), Observation(f"{table}_stored")
    observed = raw.observe(read_counts, F.count(F.lit(1)).alias("rows_read"),
                           F.count_if(valid).alias("rows_valid"))
    cleaned = clean(observed).observe(stored_counts, F.count(F.lit(1)).alias("rows_stored"))
    store = store or TableStore(spark)
    stored = store.replace(cleaned, table, sort_by=key)
    seen = {**read_counts.get, **stored_counts.get}
    audit = spark.range(0, 1, 1, 1).select(
        F.lit(source).alias("source"),
        *[F.lit(seen[c]).cast("bigint").alias(c) for c in ("rows_read", "rows_valid", "rows_stored")])
    store.write(audit, f"{table}_load_audit")
    log.info("%s: %s rows read, %s valid, %s stored", source, seen["rows_read"],
             seen["rows_valid"], seen["rows_stored"])
    return stored


def load_census_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load census_file into the stored census table and return it."""
    raw = read_delivery(spark, source_dir, "census_file")
    return load_with_audit(spark, raw, census_valid(raw), "census_file", clean_census,
                           "census", ["zipcode"])


def load_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load hospital_file into the stored hospital table and return it."""
    raw = read_delivery(spark, source_dir, "hospital_file")
    return load_with_audit(spark, raw, hospitals_valid(raw), "hospital_file", clean_hospitals,
                           "hospitals", ["providernumber"])


def load_providers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load provider_file into the stored provider table and return it."""
    narrow = narrow_providers(read_delivery(spark, source_dir, "provider_file"))
    return load_with_audit(spark, narrow, providers_valid(narrow), "provider_file",
                           reduce_providers, "providers", ["npi"])


def load_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_row_counts(read_delivery(spark, source_dir, "census_file"),
                           read_delivery(spark, source_dir, "hospital_file"),
                           read_delivery(spark, source_dir, "provider_file"))


def quarantine_providers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the provider quarantine table next to the loaded one and return it."""
    bad = quarantine_providers(read_delivery(spark, source_dir, "provider_file"))
    return TableStore(spark).replace(bad, "providers_quarantine")


def quarantine_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the hospital quarantine table next to the loaded one and return it."""
    bad = quarantine_hospitals(read_delivery(spark, source_dir, "hospital_file"))
    return TableStore(spark).replace(bad, "hospitals_quarantine")


# ------------------------------------------ the same results in plain SQL (DuckDB)
# The same rules written plainly in SQL over the raw deliveries, used by the
# tests as an independent statement of each load.  They are CTE fragments
# other plain-SQL statements build on.

_WS = r"[\x09-\x0D ]"


def census_sql_cte(name: str = "census", source: str = "census_file") -> str:
    return f"""
{name} AS (
  SELECT zipcode, meanincome, pop FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode
      ORDER BY meanincome DESC NULLS LAST, pop DESC NULLS LAST) AS rn
    FROM {source} WHERE zipcode IS NOT NULL AND zipcode <> '') WHERE rn = 1)"""


def hospitals_sql_cte(name: str = "hospitals", source: str = "hospital_file") -> str:
    return rf"""
{name}_parsed AS (
  SELECT providernumber, hospitalname, address, city, state, zipcode, countyname, x, y,
         phonenumber,
         CASE WHEN regexp_full_match(numberofdoctors, '{_WS}*[+-]?[0-9]+{_WS}*')
              THEN TRY_CAST(ltrim(regexp_replace(numberofdoctors, '{_WS}', '', 'g'), '+') AS HUGEINT)
         END AS nd
  FROM {source}),
{name} AS (
  SELECT providernumber, hospitalname, address, city, state, zipcode, countyname, x, y,
         phonenumber, CAST(nd AS INTEGER) AS numberofdoctors FROM (
    SELECT *, row_number() OVER (PARTITION BY providernumber ORDER BY
        hospitalname DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, zipcode DESC NULLS LAST, countyname DESC NULLS LAST,
        x DESC NULLS LAST, y DESC NULLS LAST, phonenumber DESC NULLS LAST,
        nd DESC NULLS LAST) AS rn
    FROM {name}_parsed
    WHERE providernumber IS NOT NULL AND providernumber <> ''
      AND nd BETWEEN -2147483648 AND 2147483647) WHERE rn = 1)"""


PROVIDER_VALID_SQL = """npi IS NOT NULL AND credential IS NOT NULL
      AND businesspracticelocationline1 IS NOT NULL AND businesspracticelocationcity IS NOT NULL
      AND businesspracticelocationstate IS NOT NULL
      AND businesspracticelocationpostalcode IS NOT NULL
      AND businesspracticelocationtelephonenumber IS NOT NULL AND taxonomycode1 IS NOT NULL
      AND regexp_matches(taxonomycode1, '^[A-Za-z]')
      AND regexp_matches(businesspracticelocationpostalcode, '^[0-9]')"""

PROVIDER_ORDER_SQL = """credential DESC NULLS LAST, businesspracticelocationline1 DESC NULLS LAST,
        businesspracticelocationline2 DESC NULLS LAST, businesspracticelocationcity DESC NULLS LAST,
        businesspracticelocationstate DESC NULLS LAST,
        businesspracticelocationpostalcode DESC NULLS LAST,
        businesspracticelocationtelephonenumber DESC NULLS LAST,
        taxonomycode1 DESC NULLS LAST"""


def providers_sql_cte(name: str = "providers", source: str = "provider_file") -> str:
    return f"""
{name}_narrow AS (
  SELECT NULLIF(npi, '') AS npi, NULLIF(credential, '') AS credential,
         NULLIF(businesspracticelocationline1, '') AS businesspracticelocationline1,
         NULLIF(businesspracticelocationline2, '') AS businesspracticelocationline2,
         NULLIF(businesspracticelocationcity, '') AS businesspracticelocationcity,
         NULLIF(businesspracticelocationstate, '') AS businesspracticelocationstate,
         substr(NULLIF(businesspracticelocationpostalcode, ''), 1, 5)
             AS businesspracticelocationpostalcode,
         NULLIF(businesspracticelocationtelephonenumber, '')
             AS businesspracticelocationtelephonenumber,
         NULLIF(taxonomycode1, '') AS taxonomycode1
  FROM {source}),
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY npi ORDER BY {PROVIDER_ORDER_SQL}) AS rn
    FROM {name}_narrow WHERE {PROVIDER_VALID_SQL}) WHERE rn = 1)"""


CENSUS_SQL_CTE = census_sql_cte()
HOSPITALS_SQL_CTE = hospitals_sql_cte()
PROVIDERS_SQL_CTE = providers_sql_cte()

LOADED_CENSUS_SQL = f"WITH {CENSUS_SQL_CTE} SELECT * FROM census"
LOADED_HOSPITALS_SQL = f"WITH {HOSPITALS_SQL_CTE} SELECT * FROM hospitals"
LOADED_PROVIDERS_SQL = f"WITH {PROVIDERS_SQL_CTE} SELECT * FROM providers"

LOAD_ROW_COUNTS_SQL = f"""
WITH {CENSUS_SQL_CTE}, {HOSPITALS_SQL_CTE}, {PROVIDERS_SQL_CTE}
SELECT 'census_file' AS source, (SELECT count(*) FROM census_file) AS rows_read,
       (SELECT count(*) FROM census_file WHERE zipcode <> '') AS rows_valid,
       (SELECT count(*) FROM census) AS rows_stored
UNION ALL
SELECT 'hospital_file', (SELECT count(*) FROM hospital_file),
       (SELECT count(*) FROM hospitals_parsed WHERE providernumber <> ''
          AND nd BETWEEN -2147483648 AND 2147483647),
       (SELECT count(*) FROM hospitals)
UNION ALL
SELECT 'provider_file', (SELECT count(*) FROM provider_file),
       (SELECT count(*) FROM providers_narrow WHERE {PROVIDER_VALID_SQL}),
       (SELECT count(*) FROM providers)
"""

QUARANTINE_PROVIDERS_SQL = f"""WITH {PROVIDERS_SQL_CTE}
SELECT *, CASE
    WHEN npi IS NULL OR credential IS NULL OR businesspracticelocationline1 IS NULL
      OR businesspracticelocationcity IS NULL OR businesspracticelocationstate IS NULL
      OR businesspracticelocationpostalcode IS NULL
      OR businesspracticelocationtelephonenumber IS NULL OR taxonomycode1 IS NULL
      THEN 'missing_field'
    WHEN NOT regexp_matches(taxonomycode1, '^[A-Za-z]') THEN 'specialty_not_letter'
    WHEN NOT regexp_matches(businesspracticelocationpostalcode, '^[0-9]') THEN 'postal_not_digit'
  END AS reason
FROM providers_narrow WHERE NOT ({PROVIDER_VALID_SQL})
"""

QUARANTINE_HOSPITALS_SQL = rf"""
SELECT *, CASE
    WHEN providernumber IS NULL OR providernumber = '' THEN 'no_key'
    WHEN numberofdoctors IS NULL OR numberofdoctors = '' THEN 'no_doctor_count'
    ELSE 'bad_doctor_count' END AS reason
FROM hospital_file
WHERE providernumber IS NULL OR providernumber = ''
   OR NOT coalesce(regexp_full_match(numberofdoctors, '{_WS}*[+-]?[0-9]+{_WS}*')
                   AND TRY_CAST(ltrim(regexp_replace(numberofdoctors, '{_WS}', '', 'g'), '+') AS HUGEINT)
                       BETWEEN -2147483648 AND 2147483647, false)
"""
