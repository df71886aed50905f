"""The lookup request log: parsing, bulk answers and traffic measures.

The lookup server answers four routes from the stored reports:

* ``1a&ZIP``            the people-per-doctor row of a ZIP,
* ``1b&ZIP``            the per-hospital rows of a ZIP,
* ``2a&ZIP&SPECIALTY``  the provider count of a ZIP and specialty,
* ``2b&ZIP&SPECIALTY``  that count on each hospital of the ZIP.

Here the whole log is answered at once.  Requests are first reduced to one
row per request_id (the log repeats some rows) and, wherever only counts are
needed, to one row per distinct key, so the busiest ZIP costs one row in
every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.functions.requests import (SPECIALTY_ROUTES, ZIP_ROUTES, percent_decode,
                                             target_fields)
from care_density.operators.lookups import bulk_lookup
from care_density.operators.ranking import top_n
from care_density.plans.loads import clean_census, clean_hospitals, clean_providers
from care_density.plans.reports import (REPORTS_SQL_BASE, doctors_by_zip, pop_doctor_ratio,
                                        pop_doctor_ratio_hospital,
                                        provider_zip, taxonomy_count, taxonomy_count_hospital)
from care_density.sources.deliveries import read_delivery


def parse_lookup_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id with route, zipcode and specialty as the server reads them.

    Log rows that share a request_id are exact copies, so ``distinct`` over
    the whole row removes them; grouping on keys alone runs as a hash
    aggregation, combined map-side."""
    route, zipcode, specialty = target_fields(F.col("path"))
    return (raw.select("request_id", "requested_at", "logged_at", "path").distinct()
            .select("request_id", "requested_at", "logged_at", route.alias("route"),
                    zipcode.alias("zipcode"), specialty.alias("specialty")))


def specialty_key(route: Column, specialty: Column) -> Column:
    """Join key for the specialty: '' on ZIP-only routes, the text otherwise."""
    return F.when(route.isin(*ZIP_ROUTES), F.lit("")).otherwise(specialty)


class Reports:
    """The four stored reports computed from one set of deliveries."""

    def __init__(self, spark: SparkSession, source_dir: str):
        census = clean_census(read_delivery(spark, source_dir, "census_file"))
        hospitals = clean_hospitals(read_delivery(spark, source_dir, "hospital_file"))
        providers = clean_providers(read_delivery(spark, source_dir, "provider_file"))
        self.providers = providers
        self.r1 = pop_doctor_ratio(census, hospitals)
        self.r2 = pop_doctor_ratio_hospital(census, hospitals)
        self.r3 = taxonomy_count(census, providers)
        self.r4 = taxonomy_count_hospital(census, hospitals, providers, counts=self.r3)
        self.hospitals_by_zip = (doctors_by_zip(hospitals).select("zipcode", "numberofhospitals")
                                 .join(census.select("zipcode"), "zipcode", "left_semi"))

    def answer_index(self) -> DataFrame:
        """(route, zipcode, spec_key, rows_found): how many rows each key gets.

        One row per key that finds anything; a key absent here is a miss."""
        one = F.lit(1).cast("bigint").alias("rows_found")
        # A ZIP's hospitals each give a row, so counting them once is enough.
        hospitals = self.hospitals_by_zip.withColumnRenamed("numberofhospitals", "rows_found")
        specialty = F.col("taxonomycode1").alias("spec_key")
        no_specialty = F.lit("").alias("spec_key")
        return (self.r1.select(F.lit("1a").alias("route"), "zipcode", no_specialty, one)
                .unionByName(hospitals.select(F.lit("1b").alias("route"), "zipcode", no_specialty, "rows_found"))
                .unionByName(self.r3.select(F.lit("2a").alias("route"), "zipcode", specialty, one))
                .unionByName(self.r3.join(hospitals, "zipcode").select(
                    F.lit("2b").alias("route"), "zipcode", specialty, "rows_found")))


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_lookup_requests(read_delivery(spark, source_dir, "lookup_requests"))


def request_keys(raw: DataFrame) -> DataFrame:
    """(route, zipcode, specialty) of every raw log row, repeats included.

    A repeated log row cannot change a set of keys, so key lookups skip the
    de-duplication by request_id (a shuffle of the whole log) and only
    de-duplicate the keys themselves."""
    route, zipcode, specialty = target_fields(F.col("path"))
    return raw.select(route.alias("route"), zipcode.alias("zipcode"), specialty.alias("specialty"))


def _raw_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_keys(read_delivery(spark, source_dir, "lookup_requests").select("path"))


def _keys(requests: DataFrame, route: str, cols: dict[str, str]) -> DataFrame:
    return requests.where(F.col("route") == route).select(
        *[F.col(src).alias(dst) for src, dst in cols.items()])


# ------------------------------------------------------------------ jobs


def parse_lookup_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _requests(spark, source_dir)


def lookup_zip_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = Reports(spark, source_dir)
    keys = _keys(_raw_keys(spark, source_dir), "1a", {"zipcode": "zipcode"})
    return bulk_lookup(rep.r1, keys, ["zipcode"]).select("zipcode", "pop", "numberofdoctors", "ratio")


def lookup_hospital_ratios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = Reports(spark, source_dir)
    keys = _keys(_raw_keys(spark, source_dir), "1b", {"zipcode": "zipcode"})
    return bulk_lookup(rep.r2, keys, ["zipcode"]).select(
        "zipcode", "x", "y", "hospitalname", "providernumber", "pop", "numberofdoctors",
        "numberofhospitals", "ratio")


def lookup_specialty_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = Reports(spark, source_dir)
    keys = _keys(_raw_keys(spark, source_dir), "2a",
                 {"zipcode": "zipcode", "specialty": "taxonomycode1"})
    return bulk_lookup(rep.r3, keys, ["zipcode", "taxonomycode1"]).select(
        "zipcode", "taxonomycode1", "count")


def lookup_specialty_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = Reports(spark, source_dir)
    keys = _keys(_raw_keys(spark, source_dir), "2b",
                 {"zipcode": "zipcode", "specialty": "taxonomycode1"})
    return bulk_lookup(rep.r4, keys, ["zipcode", "taxonomycode1"]).select(
        "zipcode", "taxonomycode1", "x", "y", "hospitalname", "count")


def lookup_providers_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    providers = clean_providers(read_delivery(spark, source_dir, "provider_file"))
    # Postal codes are loaded with five characters at most.  So there are about 100,000 of them at
    # any table size, and the providers need not be shuffled to meet the requested ones.
    keys = (_raw_keys(spark, source_dir).where(F.col("route").isNotNull() & (F.length("zipcode") <= 5))
            .select("zipcode"))
    found = bulk_lookup(provider_zip(providers), F.broadcast(keys), ["zipcode"])
    return found.withColumnRenamed("zipcode", "businesspracticelocationpostalcode").select(
        *providers.columns)


def requests_per_key(requests: DataFrame) -> DataFrame:
    """Requests with a route, counted per (route, zipcode, spec_key)."""
    return (requests.where(F.col("route").isNotNull())
            .groupBy("route", "zipcode",
                     specialty_key(F.col("route"), F.col("specialty")).alias("spec_key"))
            .agg(F.count(F.lit(1)).alias("requests")))


def lookup_miss_rate(requests: DataFrame, index: DataFrame) -> DataFrame:
    per_key = requests_per_key(requests).join(index, ["route", "zipcode", "spec_key"], "left")
    return (per_key.groupBy("route")
            .agg(F.sum("requests").alias("requests"),
                 F.sum(F.when(F.col("rows_found").isNull(), F.col("requests")).otherwise(0))
                 .alias("misses"))
            .withColumn("miss_share", F.col("misses") / F.col("requests")))


def lookup_miss_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_miss_rate(_requests(spark, source_dir), Reports(spark, source_dir).answer_index())


def hot_lookup_zips(requests: DataFrame, n: int = 20) -> DataFrame:
    counts = (requests.where(F.col("zipcode").isNotNull())
              .groupBy("zipcode").agg(F.count(F.lit(1)).alias("requests")))
    return top_n(counts, n, [F.col("requests").desc(), F.col("zipcode").asc()]).select(
        "rank", "zipcode", "requests")


def hot_lookup_zips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_lookup_zips(_requests(spark, source_dir))


def logging_delay_seconds() -> Column:
    return (F.unix_micros("logged_at") - F.unix_micros("requested_at")).cast("double") / 1e6


def request_logging_delay_percentiles(requests: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of logging delay per route (null route included).

    ``percentile_approx`` keeps a mergeable sketch per route, combined
    map-side, with relative rank error 1/10000."""
    q = F.percentile_approx(logging_delay_seconds(), [0.5, 0.9, 0.99], 10000)
    return (requests.groupBy("route")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("route", "requests", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def request_logging_delay_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_logging_delay_percentiles(_requests(spark, source_dir))


def lookup_misses_from_encoding(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Specialty requests that miss as sent but hit once percent-decoded."""
    keys = ["route", "zipcode", "spec_key"]
    hits = index.select(*keys)
    per_key = (requests_per_key(requests.where(F.col("route").isin(*SPECIALTY_ROUTES)))
               .withColumn("decoded", percent_decode(F.col("spec_key")))
               .where(F.col("decoded").isNotNull()))
    raw_miss = per_key.join(hits, keys, "left_anti")
    decoded_hit = raw_miss.join(hits.withColumnRenamed("spec_key", "decoded"),
                                ["route", "zipcode", "decoded"], "left_semi")
    return decoded_hit.groupBy("route", "decoded").agg(F.sum("requests").alias("requests"))


def lookup_misses_from_encoding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_misses_from_encoding(_requests(spark, source_dir),
                                       Reports(spark, source_dir).answer_index())


def approx_top_requested_specialties(requests: DataFrame, support: float = 0.01) -> DataFrame:
    """Specialties asked by at least ``support`` of specialty requests.

    Counts per specialty are combined map-side (exact, so every estimate is
    within any error bound); the total is one scalar aggregate."""
    asked = requests.where(F.col("route").isin(*SPECIALTY_ROUTES) & F.col("specialty").isNotNull())
    total = asked.agg(F.count(F.lit(1))).first()[0]
    counts = asked.groupBy("specialty").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(support * total))


def approx_top_requested_specialties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_requested_specialties(_requests(spark, source_dir))


# ------------------------------------------ the same results in plain SQL (DuckDB)

REQUESTS_SQL_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests),
req_split AS (
  SELECT request_id, requested_at, logged_at,
         CASE WHEN regexp_matches(path, '^/(1a|1b|2a|2b)&') THEN substr(path, 2, 2) END AS route,
         substr(path, 5) AS rest
  FROM req),
parsed AS (
  SELECT request_id, requested_at, logged_at, route,
         CASE WHEN route IN ('1a', '1b') THEN rest
              WHEN route IN ('2a', '2b') AND strpos(rest, '&') > 0
                THEN substr(rest, 1, strpos(rest, '&') - 1) END AS zipcode,
         CASE WHEN route IN ('2a', '2b') AND strpos(rest, '&') > 0
                THEN substr(rest, strpos(rest, '&') + 1) END AS specialty
  FROM req_split)"""

_RQ = f"{REPORTS_SQL_BASE}, {REQUESTS_SQL_CTE}"
_POSTAL_SQL = "businesspracticelocationpostalcode"

PARSE_LOOKUP_REQUESTS_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT request_id, requested_at, logged_at, route, zipcode, specialty FROM parsed"""

LOOKUP_ZIP_RATIO_SQL = f"""{_RQ}
SELECT zipcode, pop, numberofdoctors, ratio FROM r1
WHERE zipcode IN (SELECT zipcode FROM parsed WHERE route = '1a' AND zipcode IS NOT NULL)"""

LOOKUP_HOSPITAL_RATIOS_SQL = f"""{_RQ}
SELECT zipcode, x, y, hospitalname, providernumber, pop, numberofdoctors, numberofhospitals, ratio
FROM r2 WHERE zipcode IN (SELECT zipcode FROM parsed WHERE route = '1b' AND zipcode IS NOT NULL)"""

LOOKUP_SPECIALTY_COUNT_SQL = f"""{_RQ}
SELECT zipcode, taxonomycode1, count FROM r3
WHERE EXISTS (SELECT 1 FROM parsed q WHERE q.route = '2a' AND q.zipcode = r3.zipcode
              AND q.specialty = r3.taxonomycode1)"""

LOOKUP_SPECIALTY_HOSPITALS_SQL = f"""{_RQ}
SELECT zipcode, taxonomycode1, x, y, hospitalname, count FROM r4
WHERE EXISTS (SELECT 1 FROM parsed q WHERE q.route = '2b' AND q.zipcode = r4.zipcode
              AND q.specialty = r4.taxonomycode1)"""

LOOKUP_PROVIDERS_BY_ZIP_SQL = f"""{_RQ}
SELECT * FROM providers WHERE {_POSTAL_SQL} IN
  (SELECT zipcode FROM parsed WHERE route IS NOT NULL AND zipcode IS NOT NULL)"""

LOOKUP_MISS_RATE_SQL = f"""{_RQ},
answered AS (
  SELECT route, CASE route
    WHEN '1a' THEN EXISTS (SELECT 1 FROM r1 WHERE r1.zipcode = q.zipcode)
    WHEN '1b' THEN EXISTS (SELECT 1 FROM r2 WHERE r2.zipcode = q.zipcode)
    WHEN '2a' THEN EXISTS (SELECT 1 FROM r3 WHERE r3.zipcode = q.zipcode
                           AND r3.taxonomycode1 = q.specialty)
    ELSE EXISTS (SELECT 1 FROM r4 WHERE r4.zipcode = q.zipcode AND r4.taxonomycode1 = q.specialty)
  END AS hit
  FROM parsed q WHERE route IS NOT NULL)
SELECT route, count(*) AS requests, count(*) FILTER (WHERE NOT hit) AS misses,
       CAST(count(*) FILTER (WHERE NOT hit) AS DOUBLE) / count(*) AS miss_share
FROM answered GROUP BY route"""

HOT_LOOKUP_ZIPS_SQL = f"""WITH {REQUESTS_SQL_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, zipcode) AS INTEGER) AS rank, zipcode,
       count(*) AS requests
FROM parsed WHERE zipcode IS NOT NULL GROUP BY zipcode QUALIFY rank <= 20"""

LOOKUP_MISSES_FROM_ENCODING_SQL = f"""{_RQ},
asked AS (SELECT route, zipcode, specialty, try(url_decode(specialty)) AS decoded FROM parsed
          WHERE route IN ('2a', '2b') AND specialty IS NOT NULL),
hits AS (SELECT '2a' AS route, zipcode, taxonomycode1 FROM r3
         UNION SELECT '2b', zipcode, taxonomycode1 FROM r4)
SELECT a.route, a.decoded, count(*) AS requests FROM asked a
WHERE a.decoded IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hits h WHERE h.route = a.route AND h.zipcode = a.zipcode
                  AND h.taxonomycode1 = a.specialty)
  AND EXISTS (SELECT 1 FROM hits h WHERE h.route = a.route AND h.zipcode = a.zipcode
              AND h.taxonomycode1 = a.decoded)
GROUP BY a.route, a.decoded"""
