"""Care within reach: measures by distance instead of by equal ZIP code.

People cross ZIP borders to see a doctor.  Both measures pair places at most
``REACH_KM`` apart, and census ZIPs lie where the ZIP location table puts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.functions.geo import haversine_km
from care_density.operators.even_shares import spread_evenly
from care_density.operators.nearest import within_distance
from care_density.plans.loads import HOSPITALS_SQL_CTE, CENSUS_SQL_CTE, clean_census, clean_hospitals
from care_density.session import work_root
from care_density.sources.deliveries import read_delivery

REACH_KM = 50.0


def located_census(census: DataFrame, locations: DataFrame) -> DataFrame:
    """Census ZIPs that have a location: (zipcode, pop, lon, lat)."""
    return census.join(locations, "zipcode").select(
        "zipcode", "pop", F.col("x").alias("lon"), F.col("y").alias("lat"))


def hospital_centres(hospitals: DataFrame) -> DataFrame:
    return hospitals.where("x is not null and y is not null").select(
        "providernumber", "numberofdoctors", F.col("x").cast("double").alias("clon"),
        F.col("y").cast("double").alias("clat"))


def doctors_within_reach(census: DataFrame, locations: DataFrame, hospitals: DataFrame,
                         km: float = REACH_KM) -> DataFrame:
    """Hospital doctors per 1,000 people for each located census ZIP, a hospital's
    doctors being shared by all people within ``km`` of it."""
    work_root(census.sparkSession)
    zips = located_census(census, locations)
    reached = within_distance(zips, hospital_centres(hospitals), km).select(
        "zipcode", "pop", "providernumber", "numberofdoctors").checkpoint()
    people = reached.groupBy("providernumber").agg(F.sum(F.coalesce("pop", F.lit(0))).alias("_people"))
    share = F.try_divide(F.col("numberofdoctors").cast("double"), F.col("_people").cast("double"))
    by_zip = (reached.join(people, "providernumber").groupBy("zipcode")
              .agg(F.count("*").alias("hospitals"), (1000 * F.sum(share)).alias("doctors_per_1000")))
    return zips.join(by_zip, "zipcode", "left").select(
        "zipcode", "pop", F.coalesce("hospitals", F.lit(0)).alias("hospitals"),
        F.coalesce("doctors_per_1000", F.lit(0.0)).alias("doctors_per_1000"))


def new_clinic_sites(census: DataFrame, locations: DataFrame, hospitals: DataFrame,
                     sites: int = 20, km: float = REACH_KM) -> DataFrame:
    """Up to ``sites`` ZIPs for new clinics, chosen one after another: each reaches
    the most people who have neither a hospital nor an earlier site within ``km``.

    Ties go to the least ZIP.  The pairs of possible sites and unserved ZIPs are
    stored once; each choice is one aggregation of them, of which one row reaches
    the driver."""
    spark = census.sparkSession
    work_root(spark)
    zips = located_census(census, locations).withColumn(
        "people", F.greatest(F.coalesce("pop", F.lit(0)), F.lit(0)).cast("bigint")).drop("pop")
    served = within_distance(zips, hospital_centres(hospitals), km).select("zipcode").distinct()
    unserved = zips.join(served, "zipcode", "left_anti").where("people > 0").drop("zipcode").checkpoint()
    places = zips.select("zipcode", F.col("lon").alias("clon"), F.col("lat").alias("clat"))
    pairs = within_distance(unserved, places, km).select(
        "zipcode", "clon", "clat", "people", "lon", "lat").checkpoint()
    left = unserved.agg(F.sum("people")).first()[0] or 0
    chosen = []
    while len(chosen) < sites:
        best = (pairs.groupBy("zipcode", "clon", "clat").agg(F.sum("people").alias("people"))
                .orderBy(F.desc("people"), "zipcode").first())
        if best is None:
            break
        left -= best["people"]
        chosen.append((len(chosen) + 1, best["zipcode"], best["people"], left))
        pairs = pairs.where(haversine_km(F.col("lon"), F.col("lat"), F.lit(best["clon"]),
                                         F.lit(best["clat"])) > km)
    return spark.createDataFrame(chosen, "site int, zipcode string, people bigint, unserved bigint")


def even_hospital_load(census: DataFrame, locations: DataFrame, hospitals: DataFrame,
                       km: float = REACH_KM) -> DataFrame:
    """People per doctor at each located hospital with doctors when people choose the
    least crowded hospital within ``km`` of their ZIP.

    ZIPs without people, location or hospital in reach count nowhere; a hospital
    that no ZIP reaches has no people."""
    centres = hospital_centres(hospitals).where("numberofdoctors > 0")
    links = within_distance(located_census(census, locations).where("pop > 0"), centres, km).select(
        F.col("zipcode").alias("origin"), F.col("pop").alias("people"), F.col("providernumber").alias("place"),
        F.col("numberofdoctors").alias("capacity"), F.col("clon").alias("lon"), F.col("clat").alias("lat"))
    people = spread_evenly(links).groupBy("place").agg(F.sum("share").alias("_people"))
    return (centres.join(people.withColumnRenamed("place", "providernumber"), "providernumber", "left")
            .withColumn("people", F.coalesce("_people", F.lit(0.0)))
            .select("providernumber", "numberofdoctors", "people",
                    (F.col("people") / F.col("numberofdoctors")).alias("ratio")))


# ------------------------------------------------------------------ jobs


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (clean_census(read_delivery(spark, source_dir, "census_file")),
            read_delivery(spark, source_dir, "zip_location"),
            clean_hospitals(read_delivery(spark, source_dir, "hospital_file")))


def doctors_within_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors_within_reach(*_inputs(spark, source_dir))


def new_clinic_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_clinic_sites(*_inputs(spark, source_dir))


def even_hospital_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return even_hospital_load(*_inputs(spark, source_dir))


# ------------------------------------------ the same results in plain SQL (DuckDB)

DOCTORS_WITHIN_REACH_SQL = f"""WITH {CENSUS_SQL_CTE}, {HOSPITALS_SQL_CTE},
z AS (SELECT zipcode, pop, l.x, l.y FROM census JOIN zip_location l USING (zipcode)),
near AS (
  SELECT z.zipcode, z.pop, h.providernumber, h.numberofdoctors FROM z JOIN hospitals h
  ON 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(CAST(h.y AS DOUBLE)) - radians(z.y)) / 2), 2)
     + cos(radians(z.y)) * cos(radians(CAST(h.y AS DOUBLE)))
       * pow(sin((radians(CAST(h.x AS DOUBLE)) - radians(z.x)) / 2), 2)))) <= 50),
shared AS (SELECT *, sum(coalesce(pop, 0)) OVER (PARTITION BY providernumber) AS people FROM near),
per_zip AS (SELECT zipcode, count(*) AS hospitals,
              1000 * sum(CAST(numberofdoctors AS DOUBLE) / nullif(CAST(people AS DOUBLE), 0)) AS d
            FROM shared GROUP BY 1)
SELECT zipcode, pop, coalesce(hospitals, 0) AS hospitals, coalesce(d, 0) AS doctors_per_1000
FROM z LEFT JOIN per_zip USING (zipcode)"""
