"""The individual steps of the loads and reports, each runnable as a job.

The loads and reports in ``loads.py`` and ``reports.py`` compose these
steps; here each one runs on its own over a delivery folder, to inspect an
intermediate result or to reuse a step in another pipeline.  Every job reads
the deliveries, so its work grows with them.

One step of the original report chain is deliberately absent: pairing every
hospital with every provider of its ZIP.  ``taxonomy_count_hospital`` gets
the same counts by counting providers first and then joining hospitals, so
no step ever lists hospital x provider pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density import schemas
from care_density.functions.cleaning import (apportioned_people_per_doctor, is_blank_key,
                                             people_per_doctor, starts_with_ascii_digit,
                                             starts_with_ascii_letter, truncate_postal_code)
from care_density.plans.loads import (clean_census, clean_hospitals, clean_providers,
                                      narrow_providers)
from care_density.plans.reports import (REPORTS_SQL_BASE, count_by_zip_taxonomy, doctors_by_zip,
                                        hospitals_with_zip_counts, provider_zip,
                                        taxonomy_count_hospital)
from care_density.sources.deliveries import read_delivery
from care_density.sources.sinks import export_folder, export_lines
from care_density.sources.store import TableStore

POSTAL = schemas.POSTAL


def _census(spark, d):
    return clean_census(read_delivery(spark, d, "census_file"))


def _hospitals(spark, d):
    return clean_hospitals(read_delivery(spark, d, "hospital_file"))


def _providers(spark, d):
    return clean_providers(read_delivery(spark, d, "provider_file"))


# ---------------------------------------------------------- scans and sinks


def scan_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the loaded hospitals, then scan two of their columns back; the
    column choice reaches the Parquet reader as its read schema."""
    store = TableStore(spark)
    store.write(_hospitals(spark, source_dir), "hospitals", sort_by=["providernumber"])
    return store.read("hospitals").select("zipcode", "numberofdoctors")


def export_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the specialty pick list as text lines and read the lines back."""
    path = export_lines(_providers(spark, source_dir).select("taxonomycode1").distinct(),
                        "taxonomycode1", export_folder(spark, "specialty_lines"))
    return spark.read.text(path).withColumnRenamed("value", "taxonomycode1")


# ----------------------------------------------------- projections, filters


def project_provider_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine kept provider columns, chosen by position, values unchanged."""
    raw = read_delivery(spark, source_dir, "provider_file")
    return raw.select(*[raw[raw.columns[p]] for p in schemas.PROVIDER_KEPT_POSITIONS])


def conform_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hospitals converted to the stored hospital schema with ``try_cast``
    (a doctor count that is not an integer becomes null)."""
    return schemas.conform(read_delivery(spark, source_dir, "hospital_file"), schemas.HOSPITALS)


def filter_reported_doctors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hospitals that report some doctor count (not null, not empty)."""
    raw = read_delivery(spark, source_dir, "hospital_file")
    return raw.where(~is_blank_key("numberofdoctors"))


def filter_required_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrowed providers whose eight required columns are all filled."""
    narrow = narrow_providers(read_delivery(spark, source_dir, "provider_file"))
    return narrow.dropna(subset=schemas.PROVIDER_REQUIRED)


def filter_starts_with_letter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    narrow = narrow_providers(read_delivery(spark, source_dir, "provider_file"))
    return narrow.where(starts_with_ascii_letter("taxonomycode1"))


def filter_starts_with_digit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    narrow = narrow_providers(read_delivery(spark, source_dir, "provider_file"))
    return narrow.where(starts_with_ascii_digit(POSTAL))


# ---------------------------------------------------------- scalar functions


def truncate_postal_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw postal code with its first five characters."""
    raw = read_delivery(spark, source_dir, "provider_file")
    return raw.select(F.col(POSTAL).alias("postalcode"),
                      truncate_postal_code(POSTAL).alias("zipcode"))


def people_per_doctor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    by_zip = doctors_by_zip(_hospitals(spark, source_dir))
    return (_census(spark, source_dir).join(by_zip, "zipcode")
            .select("zipcode", "pop", "numberofdoctors",
                    people_per_doctor("pop", "numberofdoctors").alias("ratio")))


def apportioned_people_per_doctor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    hosp = hospitals_with_zip_counts(_hospitals(spark, source_dir))
    return (hosp.join(_census(spark, source_dir), "zipcode")
            .select("zipcode", "providernumber", "pop", "numberofhospitals", "numberofdoctors",
                    apportioned_people_per_doctor("pop", "numberofhospitals", "numberofdoctors")
                    .alias("ratio")))


# ------------------------------------------------------------------- joins


def join_census_doctors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census rows with their ZIP's doctor total (ZIPs with hospitals only)."""
    return _census(spark, source_dir).join(doctors_by_zip(_hospitals(spark, source_dir)), "zipcode")


def join_hospital_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hospitals_with_zip_counts(_hospitals(spark, source_dir))


def join_counted_hospitals_census_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hospitals_with_zip_counts(_hospitals(spark, source_dir)).join(
        _census(spark, source_dir), "zipcode")


def join_census_providers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded provider with its census ZIP's population and income."""
    return _census(spark, source_dir).join(provider_zip(_providers(spark, source_dir)), "zipcode")


def join_census_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _census(spark, source_dir).join(_hospitals(spark, source_dir), "zipcode")


def join_taxonomy_hospital_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital and specialty, the ZIP's provider count with the ZIP's
    hospital count: the hospital report without census columns."""
    report = taxonomy_count_hospital(_census(spark, source_dir), _hospitals(spark, source_dir),
                                     _providers(spark, source_dir))
    return report.select("zipcode", "providernumber", "taxonomycode1", "count", "numberofhospitals")


# -------------------------------------------------------------- aggregates


def sum_doctors_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors_by_zip(_hospitals(spark, source_dir)).select("zipcode", "numberofdoctors")


def count_hospitals_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors_by_zip(_hospitals(spark, source_dir)).select("zipcode", "numberofhospitals")


def count_providers_by_zip_taxonomy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers per (ZIP, specialty) with census population and income."""
    counts = count_by_zip_taxonomy(_providers(spark, source_dir))
    return (counts.join(_census(spark, source_dir), "zipcode")
            .select("zipcode", "pop", "meanincome", "taxonomycode1", "count"))


def count_providers_by_hospital_taxonomy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital and specialty, the providers of that specialty in the
    hospital's census ZIP, counted before the hospitals are joined."""
    report = taxonomy_count_hospital(_census(spark, source_dir), _hospitals(spark, source_dir),
                                     _providers(spark, source_dir))
    return report.select("zipcode", "pop", "meanincome", "taxonomycode1", "providernumber",
                         "hospitalname", "x", "y", "count")


# ------------------------------------------ the same results in plain SQL (DuckDB)

_B = REPORTS_SQL_BASE
_KEPT = ", ".join(schemas.PROVIDER_COLUMNS)
_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in schemas.PROVIDER_REQUIRED)

SCAN_TABLE_SQL = f"{_B} SELECT zipcode, numberofdoctors FROM hospitals"
EXPORT_LINES_SQL = f"{_B} SELECT DISTINCT taxonomycode1 FROM providers"
PROJECT_PROVIDER_COLUMNS_SQL = f"SELECT {_KEPT} FROM provider_file"
FILTER_REPORTED_DOCTORS_SQL = "SELECT * FROM hospital_file WHERE numberofdoctors <> ''"
FILTER_REQUIRED_FIELDS_SQL = f"{_B} SELECT * FROM providers_narrow WHERE {_REQUIRED}"
FILTER_STARTS_WITH_LETTER_SQL = (f"{_B} SELECT * FROM providers_narrow "
                                 "WHERE regexp_matches(taxonomycode1, '^[A-Za-z]')")
FILTER_STARTS_WITH_DIGIT_SQL = (f"{_B} SELECT * FROM providers_narrow "
                                f"WHERE regexp_matches({POSTAL}, '^[0-9]')")
TRUNCATE_POSTAL_CODE_SQL = f"SELECT {POSTAL} AS postalcode, substr({POSTAL}, 1, 5) AS zipcode FROM provider_file"
PEOPLE_PER_DOCTOR_SQL = f"{_B} SELECT zipcode, pop, CAST(numberofdoctors AS BIGINT) AS numberofdoctors, ratio FROM r1"
APPORTIONED_PEOPLE_PER_DOCTOR_SQL = f"""{_B}
SELECT zipcode, providernumber, pop, CAST(numberofhospitals AS BIGINT) AS numberofhospitals,
       numberofdoctors, ratio FROM r2"""
JOIN_CENSUS_DOCTORS_SQL = f"""{_B}
SELECT c.zipcode, c.meanincome, c.pop, z.n AS numberofhospitals, CAST(z.d AS BIGINT) AS numberofdoctors
FROM census c JOIN zip_counts z USING (zipcode)"""
JOIN_CENSUS_PROVIDERS_SQL = f"""{_B}
SELECT c.zipcode, c.meanincome, c.pop, p.npi, p.credential, p.businesspracticelocationline1,
       p.businesspracticelocationline2, p.businesspracticelocationcity,
       p.businesspracticelocationstate, p.businesspracticelocationtelephonenumber, p.taxonomycode1
FROM census c JOIN providers p ON p.{POSTAL} = c.zipcode"""
SUM_DOCTORS_BY_ZIP_SQL = f"{_B} SELECT zipcode, CAST(d AS BIGINT) AS numberofdoctors FROM zip_counts"
COUNT_HOSPITALS_BY_ZIP_SQL = f"{_B} SELECT zipcode, n AS numberofhospitals FROM zip_counts"
COUNT_PROVIDERS_BY_ZIP_TAXONOMY_SQL = f"""{_B}
SELECT zipcode, pop, meanincome, taxonomycode1, CAST(count AS BIGINT) AS count FROM r3"""
COUNT_PROVIDERS_BY_HOSPITAL_TAXONOMY_SQL = f"""{_B}
SELECT zipcode, pop, meanincome, taxonomycode1, providernumber, hospitalname, x, y, count FROM r4"""
JOIN_HOSPITAL_COUNTS_SQL = f"""{_B}
SELECT h.zipcode, h.providernumber, h.hospitalname, h.address, h.city, h.state, h.countyname,
       h.x, h.y, h.phonenumber, h.numberofdoctors, z.n AS numberofhospitals
FROM hospitals h JOIN zip_counts z USING (zipcode)"""
JOIN_COUNTED_HOSPITALS_CENSUS_SQL = f"""{_B}
SELECT h.zipcode, h.providernumber, h.hospitalname, h.address, h.city, h.state, h.countyname,
       h.x, h.y, h.phonenumber, h.numberofdoctors, z.n AS numberofhospitals, c.meanincome, c.pop
FROM hospitals h JOIN zip_counts z USING (zipcode) JOIN census c USING (zipcode)"""
JOIN_CENSUS_HOSPITALS_SQL = f"""{_B}
SELECT c.zipcode, c.meanincome, c.pop, h.providernumber, h.hospitalname, h.address, h.city,
       h.state, h.countyname, h.x, h.y, h.phonenumber, h.numberofdoctors
FROM census c JOIN hospitals h USING (zipcode)"""
JOIN_TAXONOMY_HOSPITAL_COUNTS_SQL = f"""{_B}
SELECT zipcode, providernumber, taxonomycode1, count, numberofhospitals FROM r4"""
