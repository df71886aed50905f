"""Access measures per ZIP code, state, map cell and income band.

All are aggregations and equi-joins on exact ZIP text over the loaded
tables.  Per-ZIP statistics are aggregated before they meet the census, so
each join sees at most one row per ZIP on its right-hand side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from care_density import schemas
from care_density.functions.cleaning import people_per_doctor
from care_density.functions.geo import grid_cell
from care_density.operators.nearest import nearest_target
from care_density.operators.ranking import global_row_number, top_n
from care_density.plans.loads import (PROVIDER_ORDER_SQL, PROVIDER_VALID_SQL, clean_census,
                                      clean_hospitals, clean_providers)
from care_density.plans.quality import affiliation_counts
from care_density.plans.reports import (REPORTS_SQL_BASE, doctors_by_zip, pop_doctor_ratio,
                                        taxonomy_count)
from care_density.sources.deliveries import read_delivery
from care_density.sources.store import TableStore

POSTAL = schemas.POSTAL


def provider_stats_by_zip(providers: DataFrame) -> DataFrame:
    """Loaded providers and their distinct primary specialties per ZIP."""
    return (providers.groupBy(F.col(POSTAL).alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.count_distinct("taxonomycode1").alias("specialties")))


def zips_without_hospital(census: DataFrame, hospitals: DataFrame, providers: DataFrame) -> DataFrame:
    lonely = census.join(hospitals.select("zipcode"), "zipcode", "left_anti")
    counts = providers.groupBy(F.col(POSTAL).alias("zipcode")).agg(F.count(F.lit(1)).alias("providers"))
    return (lonely.join(counts, "zipcode", "left")
            .select("zipcode", "pop", "meanincome",
                    F.coalesce("providers", F.lit(0)).alias("providers")))


def providers_per_10k_by_zip(census: DataFrame, providers: DataFrame) -> DataFrame:
    counts = providers.groupBy(F.col(POSTAL).alias("zipcode")).agg(F.count(F.lit(1)).alias("providers"))
    return (census.where(F.col("pop") > 0).join(counts, "zipcode", "left")
            .select("zipcode", "pop", F.coalesce("providers", F.lit(0)).alias("providers"))
            .withColumn("per_10k", F.col("providers") * 10000.0 / F.col("pop")))


def top_underserved_zips(ratio_report: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n(ratio_report.where(F.col("ratio").isNotNull()), n,
                   [F.col("ratio").desc(), F.col("zipcode").asc()])
    return ranked.select("rank", "zipcode", "pop", "numberofdoctors", "ratio")


def specialty_rank_in_zip(counts: DataFrame) -> DataFrame:
    """Dense rank of specialties by count within each ZIP, and their share.

    A ZIP's window holds one row per specialty practised there (bounded by
    the specialty vocabulary), not one row per provider."""
    in_zip = Window.partitionBy("zipcode")
    return counts.select(
        "zipcode", "taxonomycode1", "count",
        F.dense_rank().over(in_zip.orderBy(F.col("count").desc())).cast("int").alias("rank"),
        (F.col("count") / F.sum("count").over(in_zip)).cast("double").alias("share"))


def top_specialties_overall(providers: DataFrame, n: int = 20) -> DataFrame:
    counts = providers.groupBy("taxonomycode1").agg(F.count(F.lit(1)).alias("providers"))
    return top_n(counts, n, [F.col("providers").desc(), F.col("taxonomycode1").asc()]).select(
        "rank", "taxonomycode1", "providers")


def specialty_count_by_state(providers: DataFrame) -> DataFrame:
    return (providers.groupBy(F.col("businesspracticelocationstate").alias("state"), "taxonomycode1")
            .agg(F.count(F.lit(1)).alias("providers")))


def zip_states(zip_state_counts: DataFrame) -> DataFrame:
    """(zipcode, state): the practice state named by most loaded providers of
    each ZIP, ties to the least state.  Takes providers counted per (ZIP,
    state), so the busiest ZIP reaches this reduction as a handful of rows."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("state")))
    return (zip_state_counts.groupBy("zipcode").agg(best.alias("_best"))
            .select("zipcode", F.col("_best.state").alias("state")))


def specialty_access_by_state(census: DataFrame, providers: DataFrame, top: int = 10) -> DataFrame:
    """People per provider of each of the ``top`` most common primary
    specialties in each practice state.

    Providers count in the state where they practise.  The census has no
    state, so each census ZIP is placed in the state most of its providers
    name (``zip_states``); ZIPs without any loaded provider have no known
    state and add to no state's people.  A state with providers but no
    placed census ZIP has null ``pop`` and null ``people_per_provider``.

    Providers are counted once per (ZIP, state, specialty) with map-side
    partial aggregation; the specialty ranking, the state counts and the
    ZIP placement all read that one aggregate, so the provider table is
    scanned and shuffled once.  Only the ``top``-row leader list is
    broadcast."""
    base = (providers.groupBy(F.col(POSTAL).alias("zipcode"),
                              F.col("businesspracticelocationstate").alias("state"), "taxonomycode1")
            .agg(F.count(F.lit(1)).alias("n")))
    per_specialty = base.groupBy("taxonomycode1").agg(F.sum("n").alias("providers"))
    leaders = top_n(per_specialty, top, [F.col("providers").desc(), F.col("taxonomycode1").asc()])
    counts = (base.join(F.broadcast(leaders.select("taxonomycode1")), "taxonomycode1", "left_semi")
              .groupBy("state", "taxonomycode1").agg(F.sum("n").alias("providers")))
    placed = zip_states(base.groupBy("zipcode", "state").agg(F.sum("n").alias("n")))
    state_pop = (census.join(placed, "zipcode", "inner")
                 .groupBy("state").agg(F.sum(F.col("pop").cast("bigint")).alias("pop")))
    return (counts.join(state_pop, "state", "left")
            .select("state", "taxonomycode1", "providers", "pop",
                    F.try_divide(F.col("pop").cast("double"),
                                 F.col("providers").cast("double")).alias("people_per_provider")))


def doctors_by_state_county(hospitals: DataFrame) -> DataFrame:
    """County, state and grand-total rows in one ``rollup`` pass; ``grouping``
    tells a rolled-up level from a real null state or county."""
    rolled = hospitals.rollup("state", "countyname").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum(F.col("numberofdoctors").cast("bigint")).alias("numberofdoctors"),
        F.grouping_id("state", "countyname").alias("_g"))
    level = F.when(F.col("_g") == 0, "county").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "countyname", "hospitals",
                         "numberofdoctors")


def income_band_access(census: DataFrame, hospitals: DataFrame) -> DataFrame:
    """People per doctor by income decile of census ZIPs.

    Deciles come from each ZIP's exact position in (meanincome, zipcode)
    order, found without a single-task sort."""
    with_income = census.where(F.col("meanincome").isNotNull())
    numbered = global_row_number(with_income, [F.col("meanincome").asc(), F.col("zipcode").asc()], "_i")
    n = with_income.count()
    doctors = doctors_by_zip(hospitals).select("zipcode", "numberofdoctors")
    banded = (numbered.join(doctors, "zipcode", "left")
              # ceil(10 i / n) in exact integer arithmetic.
              .withColumn("decile", F.expr(f"CAST((_i * 10 + {n - 1}) DIV {n} AS INT)")))
    return (banded.groupBy("decile")
            .agg(F.count(F.lit(1)).alias("zips"), F.min("meanincome").alias("min_income"),
                 F.max("meanincome").alias("max_income"),
                 F.sum(F.col("pop").cast("bigint")).alias("pop"),
                 F.coalesce(F.sum("numberofdoctors"), F.lit(0)).cast("bigint").alias("doctors"))
            .withColumn("ratio", F.try_divide(F.col("pop").cast("double"),
                                              F.col("doctors").cast("double"))))


def pop_doctor_ratio_by_zip3(census: DataFrame, hospitals: DataFrame) -> DataFrame:
    pop = census.groupBy(F.substring("zipcode", 1, 3).alias("zip3")).agg(
        F.sum(F.col("pop").cast("bigint")).alias("pop"))
    docs = (hospitals.where(F.col("zipcode").isNotNull())
            .groupBy(F.substring("zipcode", 1, 3).alias("zip3"))
            .agg(F.sum(F.col("numberofdoctors").cast("bigint")).alias("numberofdoctors")))
    return (pop.join(docs, "zip3", "inner")
            .withColumn("ratio", F.try_divide(F.col("pop").cast("double"),
                                              F.col("numberofdoctors").cast("double"))))


def hospital_density_grid(hospitals: DataFrame) -> DataFrame:
    return (hospitals.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy(grid_cell(F.col("x")).alias("cell_x"), grid_cell(F.col("y")).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("hospitals"),
                 F.sum(F.col("numberofdoctors").cast("bigint")).alias("numberofdoctors")))


def credential_mix_by_zip(providers: DataFrame) -> DataFrame:
    return (providers.groupBy(F.col(POSTAL).alias("zipcode"), "credential")
            .agg(F.count(F.lit(1)).alias("providers")))


def affiliated_providers_per_hospital(hospitals: DataFrame, provider_raw: DataFrame) -> DataFrame:
    """Distinct providers naming each loaded hospital among their affiliations."""
    counts = affiliation_counts(provider_raw)
    return (hospitals.select("providernumber", "hospitalname", "numberofdoctors")
            .join(counts, "providernumber", "left")
            .withColumn("affiliated", F.coalesce("affiliated", F.lit(0)))
            .withColumn("gap", F.col("numberofdoctors").cast("bigint") - F.col("affiliated")))


def specialty_coverage_by_zip(census: DataFrame, providers: DataFrame) -> DataFrame:
    return (census.join(provider_stats_by_zip(providers), "zipcode", "left")
            .select("zipcode", "pop", F.coalesce("providers", F.lit(0)).alias("providers"),
                    F.coalesce("specialties", F.lit(0)).alias("specialties")))


def specialty_deserts(census: DataFrame, providers: DataFrame, top: int = 10) -> DataFrame:
    """Populated ZIPs lacking any provider of one of the ``top`` specialties.

    The top list is a ten-row result; each populated ZIP is paired with it by
    exploding a literal array, then practised pairs are removed by anti-join."""
    leaders = [r["taxonomycode1"] for r in top_specialties_overall(providers, top).collect()]
    if not leaders:
        return census.where(F.lit(False)).select("zipcode", F.col("zipcode").alias("taxonomycode1"), "pop")
    wanted = (census.where(F.col("pop") > 0)
              .select("zipcode", F.explode(F.array(*[F.lit(s) for s in leaders])).alias("taxonomycode1"),
                      "pop"))
    # Distinct pairs first: combined map-side, so the busiest ZIP and
    # specialty reaches the anti-join as one row.
    practised = providers.select(F.col(POSTAL).alias("zipcode"), "taxonomycode1").distinct()
    return wanted.join(practised, ["zipcode", "taxonomycode1"], "left_anti")


def provider_practice_grid(providers_with_xy: DataFrame) -> DataFrame:
    """Providers per one-degree cell of their practice coordinates (text)."""
    return (practice_coordinates(providers_with_xy)
            .select(grid_cell(F.col("lon")).alias("cell_x"), grid_cell(F.col("lat")).alias("cell_y"))
            .where("cell_x is not null and cell_y is not null")
            .groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("providers")))


def practice_coordinates(providers_with_xy: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Loaded providers whose practice x and y (text) read, after trimming
    spaces, as finite decimal numbers: (npi, zipcode, lon, lat), plus the
    ``carry`` columns."""
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    x = F.trim(F.col("businesspracticelocationx"))
    y = F.trim(F.col("businesspracticelocationy"))
    xd, yd = x.try_cast("double"), y.try_cast("double")
    finite = (x.rlike(number) & y.rlike(number) & ~F.isnan(xd) & ~F.isnan(yd)
              & (F.abs(xd) < float("inf")) & (F.abs(yd) < float("inf")))
    return providers_with_xy.where(finite).select(
        "npi", F.col(POSTAL).alias("zipcode"), xd.alias("lon"), yd.alias("lat"), *(carry or []))


def hospital_sites(hospitals: DataFrame) -> DataFrame:
    """Loaded hospitals with both coordinates, as nearest-search targets
    (id, lon, lat)."""
    return hospitals.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("providernumber").alias("id"), F.col("x").cast("double").alias("lon"),
        F.col("y").cast("double").alias("lat"))


def provider_distance_to_hospital(providers_with_xy: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Great-circle distance from each provider's practice to the nearest
    loaded hospital (ties to the least hospital number)."""
    practices = practice_coordinates(providers_with_xy)
    return nearest_target(practices, hospital_sites(hospitals)).select(
        "npi", "zipcode", F.col("nearest_id").alias("nearest_providernumber"), "distance_km")


def zip_centroids(providers_with_xy: DataFrame) -> DataFrame:
    """Where each ZIP is: the approximate median longitude and latitude of its
    providers' practices (sketch-based, so a busy ZIP never gathers its
    coordinates in one place)."""
    return (practice_coordinates(providers_with_xy).groupBy("zipcode")
            .agg(F.percentile_approx("lon", 0.5, 10000).alias("lon"),
                 F.percentile_approx("lat", 0.5, 10000).alias("lat"),
                 F.count(F.lit(1)).alias("located_providers")))


def population_density_grid(census: DataFrame, providers_with_xy: DataFrame) -> DataFrame:
    """People and providers per one-degree map cell, for the heat map.

    A census ZIP's people are placed at its centroid (``zip_centroids``); ZIPs
    without a located provider cannot be placed and are left out.  Providers
    count in the cell of their own practice.  people_per_provider is null
    where a cell has no provider."""
    placed = census.join(zip_centroids(providers_with_xy), "zipcode")
    people = (placed.groupBy(grid_cell(F.col("lon")).alias("cell_x"),
                             grid_cell(F.col("lat")).alias("cell_y"))
              .agg(F.count(F.lit(1)).alias("zips"),
                   F.coalesce(F.sum(F.col("pop").cast("bigint")), F.lit(0)).alias("pop")))
    return (people.join(provider_practice_grid(providers_with_xy), ["cell_x", "cell_y"], "full_outer")
            .select("cell_x", "cell_y", F.coalesce("zips", F.lit(0)).alias("zips"),
                    F.coalesce("pop", F.lit(0)).alias("pop"),
                    F.coalesce("providers", F.lit(0)).alias("providers"))
            .withColumn("people_per_provider",
                        F.try_divide(F.col("pop").cast("double"), F.col("providers").cast("double"))))


# Upper bounds, in km, of the distance bands of population_by_hospital_distance.
DISTANCE_BANDS_KM = (10, 25, 50, 100)


def zip_hospital_distance(census: DataFrame, providers_with_xy: DataFrame,
                          hospitals: DataFrame) -> DataFrame:
    """Every census ZIP with its location (``zip_centroids``; null when no
    provider of the ZIP has readable coordinates) and the great-circle
    distance to the nearest loaded hospital with coordinates (null when
    there is none).  Each distinct location is searched once, on the grid."""
    placed = census.join(zip_centroids(providers_with_xy), "zipcode", "left")
    located = placed.where(F.col("lon").isNotNull()).select("zipcode", "lon", "lat")
    near = nearest_target(located, hospital_sites(hospitals)).select(
        "zipcode", F.col("nearest_id").alias("nearest_providernumber"), "distance_km")
    return placed.join(near, "zipcode", "left")


def population_by_hospital_distance(census: DataFrame, providers_with_xy: DataFrame,
                                    hospitals: DataFrame) -> DataFrame:
    """Census ZIPs and people by distance from the ZIP to the nearest loaded
    hospital, in the bands of ``DISTANCE_BANDS_KM`` (a band holds distances
    above the previous bound up to its own), beyond the last bound, and two
    bands for ZIPs that cannot be measured: ``unplaced`` (no located
    provider) and ``no_located_hospital``.  Every census ZIP is in exactly
    one band, so the bands add up to the whole census."""
    dist = F.col("distance_km")
    band = F.when(F.col("lon").isNull(), F.lit("unplaced")).when(dist.isNull(),
                                                              F.lit("no_located_hospital"))
    upper = None
    for bound in DISTANCE_BANDS_KM:
        band = band.when(dist <= bound, F.lit(f"within_{bound}km"))
        upper = (F.when(dist <= bound, F.lit(float(bound))) if upper is None
                 else upper.when(dist <= bound, F.lit(float(bound))))
    band = band.otherwise(F.lit(f"over_{DISTANCE_BANDS_KM[-1]}km"))
    return (zip_hospital_distance(census, providers_with_xy, hospitals)
            .groupBy(band.alias("band"), upper.alias("upper_km"))
            .agg(F.count(F.lit(1)).alias("zips"),
                 F.coalesce(F.sum(F.col("pop").cast("bigint")), F.lit(0)).alias("pop")))


def hospital_catchment_ratio(census: DataFrame, providers_with_xy: DataFrame,
                             hospitals: DataFrame) -> DataFrame:
    """People per reported doctor in each loaded hospital's catchment: the
    located census ZIPs whose nearest loaded hospital it is (ties to the
    least hospital number, so of several hospitals at one spot only the
    least number has a catchment).  Unlike the ZIP report, ZIPs without a
    hospital of their own count too.  Every loaded hospital has a row;
    one without coordinates or nearer ZIPs has zero ZIPs and people.

    The catchment sum is a partial aggregation over ZIPs, so a hospital that
    is nearest to a third of the country still arrives as one row per map
    task."""
    zips = (zip_hospital_distance(census, providers_with_xy, hospitals)
            .where(F.col("nearest_providernumber").isNotNull())
            .groupBy(F.col("nearest_providernumber").alias("providernumber"))
            .agg(F.count(F.lit(1)).alias("catchment_zips"),
                 F.coalesce(F.sum(F.col("pop").cast("bigint")), F.lit(0)).alias("catchment_pop")))
    return (hospitals.select("providernumber", "hospitalname", "zipcode", "numberofdoctors")
            .join(zips, "providernumber", "left")
            .select("providernumber", "hospitalname", "zipcode", "numberofdoctors",
                    F.coalesce("catchment_zips", F.lit(0)).alias("catchment_zips"),
                    F.coalesce("catchment_pop", F.lit(0)).alias("catchment_pop"))
            .withColumn("people_per_doctor",
                        F.try_divide(F.col("catchment_pop").cast("double"),
                                     F.col("numberofdoctors").cast("double"))))


def specialty_travel_distance(census: DataFrame, locations: DataFrame, providers_with_xy: DataFrame,
                              top: int = 10) -> DataFrame:
    """For each located census ZIP and each of the ``top`` most common
    primary specialties: the great-circle distance from the ZIP's location
    (zipcode, x, y in ``locations``) to the nearest practice of that specialty,
    and its provider (ties to the least NPI).  ZIPs without a location have no rows.

    The leader list is a ``top``-row result; each located ZIP is paired with
    it by exploding a literal array, and the nearest search runs per
    specialty on the cube grid (the specialty joins with the cube key), so
    no ZIP is ever compared with all practices."""
    leaders = [r["taxonomycode1"] for r in top_specialties_overall(providers_with_xy, top).collect()]
    if not leaders:
        return census.where(F.lit(False)).select(
            "zipcode", F.col("zipcode").alias("taxonomycode1"), "pop",
            F.col("zipcode").alias("nearest_npi"), F.lit(0.0).alias("distance_km"))
    practices = (practice_coordinates(providers_with_xy, carry=["taxonomycode1"])
                 .where(F.col("taxonomycode1").isin(*leaders))
                 .select(F.col("npi").alias("id"), "lon", "lat", "taxonomycode1"))
    located = census.join(locations, "zipcode").select(
        "zipcode", "pop", F.col("x").alias("lon"), F.col("y").alias("lat"),
        F.explode(F.array(*[F.lit(v) for v in leaders])).alias("taxonomycode1"))
    return nearest_target(located, practices, by=["taxonomycode1"]).select(
        "zipcode", "taxonomycode1", "pop", F.col("nearest_id").alias("nearest_npi"), "distance_km")


def zip_access_profile(census: DataFrame, hospitals: DataFrame, providers: DataFrame) -> DataFrame:
    """One wide row per census ZIP.  ``ratio`` is the flagship report's value:
    it exists exactly where the ZIP has a loaded hospital."""
    docs = doctors_by_zip(hospitals)
    prov = provider_stats_by_zip(providers)
    return (census.join(docs, "zipcode", "left").join(prov, "zipcode", "left")
            .select("zipcode", "pop", "meanincome",
                    F.coalesce("numberofhospitals", F.lit(0)).alias("hospitals"),
                    F.coalesce("numberofdoctors", F.lit(0)).alias("doctors"),
                    F.when(F.col("numberofhospitals").isNotNull(),
                           people_per_doctor("pop", "numberofdoctors")).alias("ratio"),
                    F.coalesce("providers", F.lit(0)).alias("providers"),
                    F.coalesce("specialties", F.lit(0)).alias("specialties")))


def population_without_hospital_share(census: DataFrame, hospitals: DataFrame) -> DataFrame:
    served = hospitals.where(F.col("zipcode").isNotNull()).select("zipcode").distinct() \
        .withColumn("_served", F.lit(True))
    flagged = census.join(served, "zipcode", "left")
    alone = F.col("_served").isNull()
    pop = F.col("pop").cast("bigint")
    return (flagged.agg(F.count(F.lit(1)).alias("zips"),
                        F.coalesce(F.sum(pop), F.lit(0)).alias("pop"),
                        F.count_if(alone).alias("zips_without"),
                        F.coalesce(F.sum(F.when(alone, pop)), F.lit(0)).alias("pop_without"))
            .withColumn("share", F.try_divide(F.col("pop_without").cast("double"),
                                              F.col("pop").cast("double"))))


def ratio_deciles(ratio_report: DataFrame) -> DataFrame:
    """Approximate decile cut points of the non-null ratios (sketch-based,
    rank error 1/10000; each cut point is an input value)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    cuts = ratio_report.where(F.col("ratio").isNotNull()).agg(
        F.percentile_approx("ratio", qs, 10000).alias("_cuts"))
    return cuts.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                              F.col("_cuts").alias("ratio"))).alias("_p")
                       ).select(F.col("_p.q").alias("q"), F.col("_p.ratio").cast("float").alias("ratio"))


def approx_distinct_specialties_by_zip(providers: DataFrame) -> DataFrame:
    return (providers.groupBy(F.col(POSTAL).alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.approx_count_distinct("taxonomycode1", 0.01).alias("specialties")))


def approx_distinct_providers_by_state(provider_raw: DataFrame) -> DataFrame:
    return (provider_raw.where(F.col("npi").isNotNull() & (F.col("npi") != ""))
            .groupBy(F.col("businesspracticelocationstate").alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("npi", 0.01).alias("npis")))


def specialty_codes() -> Column:
    """The distinct codes among a provider's seven."""
    return F.array_distinct(F.filter(
        F.array(*[F.when(F.col(c) != "", F.col(c)) for c in schemas.TAXONOMY_COLUMNS]),
        lambda v: v.isNotNull()))


def all_taxonomy_count(census: DataFrame, providers_with_codes: DataFrame) -> DataFrame:
    """Providers per census ZIP and each distinct code among their seven."""
    pairs = providers_with_codes.select(F.col(POSTAL).alias("zipcode"),
                                        F.explode(specialty_codes()).alias("taxonomy"))
    return (pairs.groupBy("zipcode", "taxonomy").agg(F.count(F.lit(1)).alias("providers"))
            .join(census.select("zipcode"), "zipcode", "left_semi"))


# ------------------------------------------------------------------ jobs


def _load(spark: SparkSession, source_dir: str, table: str, **kw) -> DataFrame:
    cleaners = {"census_file": clean_census, "hospital_file": clean_hospitals,
                "provider_file": clean_providers}
    return cleaners[table](read_delivery(spark, source_dir, table), **kw)


def zips_without_hospital_job(spark, source_dir):
    return zips_without_hospital(_load(spark, source_dir, "census_file"),
                                 _load(spark, source_dir, "hospital_file"),
                                 _load(spark, source_dir, "provider_file"))


def providers_per_10k_by_zip_job(spark, source_dir):
    return providers_per_10k_by_zip(_load(spark, source_dir, "census_file"),
                                    _load(spark, source_dir, "provider_file"))


def top_underserved_zips_job(spark, source_dir):
    return top_underserved_zips(pop_doctor_ratio(_load(spark, source_dir, "census_file"),
                                                 _load(spark, source_dir, "hospital_file")))


def specialty_rank_in_zip_job(spark, source_dir):
    return specialty_rank_in_zip(taxonomy_count(_load(spark, source_dir, "census_file"),
                                                _load(spark, source_dir, "provider_file")))


def top_specialties_overall_job(spark, source_dir):
    return top_specialties_overall(_load(spark, source_dir, "provider_file"))


def specialty_count_by_state_job(spark, source_dir):
    return specialty_count_by_state(_load(spark, source_dir, "provider_file"))


def specialty_access_by_state_job(spark, source_dir):
    return specialty_access_by_state(_load(spark, source_dir, "census_file"),
                                     _load(spark, source_dir, "provider_file"))


def doctors_by_state_county_job(spark, source_dir):
    return doctors_by_state_county(_load(spark, source_dir, "hospital_file"))


def income_band_access_job(spark, source_dir):
    return income_band_access(_load(spark, source_dir, "census_file"),
                              _load(spark, source_dir, "hospital_file"))


def pop_doctor_ratio_by_zip3_job(spark, source_dir):
    return pop_doctor_ratio_by_zip3(_load(spark, source_dir, "census_file"),
                                    _load(spark, source_dir, "hospital_file"))


def hospital_density_grid_job(spark, source_dir):
    return hospital_density_grid(_load(spark, source_dir, "hospital_file"))


def credential_mix_by_zip_job(spark, source_dir):
    return credential_mix_by_zip(_load(spark, source_dir, "provider_file"))


def affiliated_providers_per_hospital_job(spark, source_dir):
    return affiliated_providers_per_hospital(_load(spark, source_dir, "hospital_file"),
                                             read_delivery(spark, source_dir, "provider_file"))


def specialty_coverage_by_zip_job(spark, source_dir):
    return specialty_coverage_by_zip(_load(spark, source_dir, "census_file"),
                                     _load(spark, source_dir, "provider_file"))


def specialty_deserts_job(spark, source_dir):
    return specialty_deserts(_load(spark, source_dir, "census_file"),
                             _load(spark, source_dir, "provider_file"))


def provider_practice_grid_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return provider_practice_grid(_load(spark, source_dir, "provider_file", carry=carry))


def zip_access_profile_job(spark, source_dir):
    """Write the profile table clustered by zipcode and return it."""
    profile = zip_access_profile(_load(spark, source_dir, "census_file"),
                                 _load(spark, source_dir, "hospital_file"),
                                 _load(spark, source_dir, "provider_file"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = profile.repartitionByRange(parts, "zipcode")
    return TableStore(spark).replace(clustered, "zip_access_profile", sort_by=["zipcode"])


def population_without_hospital_share_job(spark, source_dir):
    return population_without_hospital_share(_load(spark, source_dir, "census_file"),
                                             _load(spark, source_dir, "hospital_file"))


def ratio_deciles_job(spark, source_dir):
    return ratio_deciles(pop_doctor_ratio(_load(spark, source_dir, "census_file"),
                                          _load(spark, source_dir, "hospital_file")))


def approx_distinct_specialties_by_zip_job(spark, source_dir):
    return approx_distinct_specialties_by_zip(_load(spark, source_dir, "provider_file"))


def approx_distinct_providers_by_state_job(spark, source_dir):
    return approx_distinct_providers_by_state(read_delivery(spark, source_dir, "provider_file"))


def provider_distance_to_hospital_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return provider_distance_to_hospital(_load(spark, source_dir, "provider_file", carry=carry),
                                         _load(spark, source_dir, "hospital_file"))


def population_density_grid_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return population_density_grid(_load(spark, source_dir, "census_file"),
                                   _load(spark, source_dir, "provider_file", carry=carry))


def population_by_hospital_distance_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return population_by_hospital_distance(_load(spark, source_dir, "census_file"),
                                           _load(spark, source_dir, "provider_file", carry=carry),
                                           _load(spark, source_dir, "hospital_file"))


def hospital_catchment_ratio_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return hospital_catchment_ratio(_load(spark, source_dir, "census_file"),
                                    _load(spark, source_dir, "provider_file", carry=carry),
                                    _load(spark, source_dir, "hospital_file"))


def specialty_travel_distance_job(spark, source_dir):
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    return specialty_travel_distance(_load(spark, source_dir, "census_file"),
                                     read_delivery(spark, source_dir, "zip_location"),
                                     _load(spark, source_dir, "provider_file", carry=carry))


def all_taxonomy_count_job(spark, source_dir):
    return all_taxonomy_count(_load(spark, source_dir, "census_file"),
                              _load(spark, source_dir, "provider_file",
                                    carry=schemas.TAXONOMY_COLUMNS[1:]))


# ------------------------------------------ the same results in plain SQL (DuckDB)

_B = REPORTS_SQL_BASE
_PZ = "businesspracticelocationpostalcode"
_PROVIDER_ZIP_STATS = f"""pz AS (SELECT {_PZ} AS zipcode, count(*) AS providers,
                        count(DISTINCT taxonomycode1) AS specialties FROM providers GROUP BY 1)"""

ZIPS_WITHOUT_HOSPITAL_SQL = f"""{_B}, {_PROVIDER_ZIP_STATS}
SELECT c.zipcode, c.pop, c.meanincome, coalesce(pz.providers, 0) AS providers
FROM census c LEFT JOIN pz USING (zipcode)
WHERE c.zipcode NOT IN (SELECT zipcode FROM hospitals WHERE zipcode IS NOT NULL)"""

PROVIDERS_PER_10K_BY_ZIP_SQL = f"""{_B}, {_PROVIDER_ZIP_STATS}
SELECT c.zipcode, c.pop, coalesce(pz.providers, 0) AS providers,
       coalesce(pz.providers, 0) * 10000.0 / c.pop AS per_10k
FROM census c LEFT JOIN pz USING (zipcode) WHERE c.pop > 0"""

TOP_UNDERSERVED_ZIPS_SQL = f"""{_B}
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, zipcode) AS INTEGER) AS rank,
       zipcode, pop, numberofdoctors, ratio
FROM r1 WHERE ratio IS NOT NULL QUALIFY rank <= 100"""

SPECIALTY_RANK_IN_ZIP_SQL = f"""{_B}
SELECT zipcode, taxonomycode1, count,
       CAST(dense_rank() OVER (PARTITION BY zipcode ORDER BY count DESC) AS INTEGER) AS rank,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY zipcode) AS DOUBLE) AS share
FROM r3"""

TOP_SPECIALTIES_OVERALL_SQL = f"""{_B}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, taxonomycode1) AS INTEGER) AS rank,
       taxonomycode1, count(*) AS providers
FROM providers GROUP BY taxonomycode1 QUALIFY rank <= 20"""

SPECIALTY_COUNT_BY_STATE_SQL = f"""{_B}
SELECT businesspracticelocationstate AS state, taxonomycode1, count(*) AS providers
FROM providers GROUP BY ALL"""

SPECIALTY_ACCESS_BY_STATE_SQL = f"""{_B},
zs AS (SELECT zipcode, state FROM (
         SELECT businesspracticelocationpostalcode AS zipcode,
                businesspracticelocationstate AS state, count(*) AS n
         FROM providers GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY n DESC, state) = 1),
sp AS (SELECT zs.state, sum(census.pop) AS pop FROM census JOIN zs USING (zipcode) GROUP BY zs.state),
lead AS (SELECT taxonomycode1 FROM providers GROUP BY taxonomycode1
         ORDER BY count(*) DESC, taxonomycode1 LIMIT 10),
cnt AS (SELECT businesspracticelocationstate AS state, taxonomycode1, count(*) AS providers
        FROM providers WHERE taxonomycode1 IN (SELECT taxonomycode1 FROM lead) GROUP BY ALL)
SELECT cnt.state, cnt.taxonomycode1, cnt.providers, sp.pop,
       CAST(sp.pop AS DOUBLE) / providers AS people_per_provider
FROM cnt LEFT JOIN sp USING (state)"""

DOCTORS_BY_STATE_COUNTY_SQL = f"""{_B}
SELECT CASE grouping(state, countyname) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END
         AS level, state, countyname, count(*) AS hospitals,
       CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
FROM hospitals GROUP BY ROLLUP (state, countyname)"""

INCOME_BAND_ACCESS_SQL = f"""{_B},
ranked AS (SELECT *, row_number() OVER (ORDER BY meanincome, zipcode) AS i, count(*) OVER () AS total
           FROM census WHERE meanincome IS NOT NULL)
SELECT CAST((10 * i + total - 1) // total AS INTEGER) AS decile, count(*) AS zips,
       min(meanincome) AS min_income, max(meanincome) AS max_income,
       CAST(sum(pop) AS BIGINT) AS pop, CAST(coalesce(sum(z.d), 0) AS BIGINT) AS doctors,
       CAST(sum(pop) AS DOUBLE) / NULLIF(CAST(coalesce(sum(z.d), 0) AS DOUBLE), 0) AS ratio
FROM ranked LEFT JOIN zip_counts z USING (zipcode) GROUP BY 1"""

POP_DOCTOR_RATIO_BY_ZIP3_SQL = f"""{_B},
p3 AS (SELECT substr(zipcode, 1, 3) AS zip3, CAST(sum(pop) AS BIGINT) AS pop FROM census GROUP BY 1),
h3 AS (SELECT substr(zipcode, 1, 3) AS zip3, CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
       FROM hospitals WHERE zipcode IS NOT NULL GROUP BY 1)
SELECT zip3, pop, numberofdoctors,
       CAST(pop AS DOUBLE) / NULLIF(CAST(numberofdoctors AS DOUBLE), 0) AS ratio
FROM p3 JOIN h3 USING (zip3)"""

HOSPITAL_DENSITY_GRID_SQL = f"""{_B}
SELECT CAST(floor(x) AS INTEGER) AS cell_x, CAST(floor(y) AS INTEGER) AS cell_y,
       count(*) AS hospitals, CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
FROM hospitals WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2"""

CREDENTIAL_MIX_BY_ZIP_SQL = f"""{_B}
SELECT {_PZ} AS zipcode, credential, count(*) AS providers FROM providers GROUP BY ALL"""

AFFILIATED_PROVIDERS_PER_HOSPITAL_SQL = f"""{_B},
links AS (SELECT DISTINCT npi, ccn FROM (
  SELECT npi, unnest([hospitalaffiliationccn1, hospitalaffiliationccn2, hospitalaffiliationccn3,
                      hospitalaffiliationccn4, hospitalaffiliationccn5]) AS ccn
  FROM provider_file WHERE npi IS NOT NULL AND npi <> '') WHERE ccn IS NOT NULL),
a AS (SELECT ccn AS providernumber, count(*) AS n FROM links GROUP BY 1)
SELECT h.providernumber, h.hospitalname, h.numberofdoctors, coalesce(a.n, 0) AS affiliated,
       CAST(h.numberofdoctors - coalesce(a.n, 0) AS BIGINT) AS gap
FROM hospitals h LEFT JOIN a USING (providernumber)"""

SPECIALTY_COVERAGE_BY_ZIP_SQL = f"""{_B}, {_PROVIDER_ZIP_STATS}
SELECT c.zipcode, c.pop, coalesce(pz.providers, 0) AS providers,
       coalesce(pz.specialties, 0) AS specialties
FROM census c LEFT JOIN pz USING (zipcode)"""

SPECIALTY_DESERTS_SQL = f"""{_B},
top10 AS (SELECT taxonomycode1 FROM providers GROUP BY 1 ORDER BY count(*) DESC, taxonomycode1
          LIMIT 10)
SELECT c.zipcode, t.taxonomycode1, c.pop FROM census c, top10 t
WHERE c.pop > 0 AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.{_PZ} = c.zipcode
                                AND p.taxonomycode1 = t.taxonomycode1)"""

ZIP_ACCESS_PROFILE_SQL = f"""{_B}, {_PROVIDER_ZIP_STATS}
SELECT c.zipcode, c.pop, c.meanincome, coalesce(z.n, 0) AS hospitals,
       CAST(coalesce(z.d, 0) AS BIGINT) AS doctors, r1.ratio,
       coalesce(pz.providers, 0) AS providers, coalesce(pz.specialties, 0) AS specialties
FROM census c LEFT JOIN zip_counts z USING (zipcode) LEFT JOIN r1 USING (zipcode)
LEFT JOIN pz USING (zipcode)"""

POPULATION_WITHOUT_HOSPITAL_SHARE_SQL = f"""{_B},
flagged AS (SELECT c.pop, c.zipcode IN (SELECT zipcode FROM zip_counts) AS served FROM census c)
SELECT count(*) AS zips, CAST(coalesce(sum(pop), 0) AS BIGINT) AS pop,
       count(*) FILTER (WHERE NOT served) AS zips_without,
       CAST(coalesce(sum(pop) FILTER (WHERE NOT served), 0) AS BIGINT) AS pop_without,
       CAST(coalesce(sum(pop) FILTER (WHERE NOT served), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(pop), 0) AS DOUBLE), 0) AS share
FROM flagged"""


def _kept_with(extra: list[str]) -> str:
    """Loaded providers carrying ``extra`` raw columns of the kept row."""
    cols = ", ".join(extra)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in extra)
    return f"""
kept_narrow AS (
  SELECT NULLIF(npi, '') AS npi, NULLIF(credential, '') AS credential,
         NULLIF(businesspracticelocationline1, '') AS businesspracticelocationline1,
         NULLIF(businesspracticelocationline2, '') AS businesspracticelocationline2,
         NULLIF(businesspracticelocationcity, '') AS businesspracticelocationcity,
         NULLIF(businesspracticelocationstate, '') AS businesspracticelocationstate,
         substr(NULLIF({_PZ}, ''), 1, 5) AS {_PZ},
         NULLIF(businesspracticelocationtelephonenumber, '')
             AS businesspracticelocationtelephonenumber,
         NULLIF(taxonomycode1, '') AS taxonomycode1, {cols}
  FROM provider_file),
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY {PROVIDER_ORDER_SQL}, {order}) AS rn
  FROM kept_narrow WHERE {PROVIDER_VALID_SQL}) WHERE rn = 1)"""


ALL_TAXONOMY_COUNT_SQL = f"""{_B}, {_kept_with(schemas.TAXONOMY_COLUMNS[1:])},
codes AS (SELECT DISTINCT npi, {_PZ} AS zipcode, code FROM (
  SELECT npi, {_PZ}, unnest([taxonomycode1, NULLIF(taxonomycode2, ''), NULLIF(taxonomycode3, ''),
                             NULLIF(taxonomycode4, ''), NULLIF(taxonomycode5, ''),
                             NULLIF(taxonomycode6, ''), NULLIF(taxonomycode7, '')]) AS code
  FROM kept) WHERE code IS NOT NULL)
SELECT zipcode, code AS taxonomy, count(*) AS providers FROM codes
WHERE zipcode IN (SELECT zipcode FROM census) GROUP BY ALL"""

PROVIDER_PRACTICE_GRID_SQL = f"""{_B},
{_kept_with(["businesspracticelocationx", "businesspracticelocationy"])},
xy AS (SELECT trim(businesspracticelocationx) AS tx, trim(businesspracticelocationy) AS ty FROM kept),
num AS (SELECT TRY_CAST(tx AS DOUBLE) AS x, TRY_CAST(ty AS DOUBLE) AS y FROM xy
        WHERE regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
SELECT CAST(floor(x) AS INTEGER) AS cell_x, CAST(floor(y) AS INTEGER) AS cell_y,
       count(*) AS providers
FROM num WHERE isfinite(x) AND isfinite(y) GROUP BY 1, 2"""

PROVIDER_DISTANCE_TO_HOSPITAL_SQL = f"""{_B},
{_kept_with(["businesspracticelocationx", "businesspracticelocationy"])},
xy AS (SELECT npi, {_PZ} AS zipcode, trim(businesspracticelocationx) AS tx,
              trim(businesspracticelocationy) AS ty FROM kept),
pr AS (SELECT npi, zipcode, TRY_CAST(tx AS DOUBLE) AS lon, TRY_CAST(ty AS DOUBLE) AS lat FROM xy
       WHERE regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
h AS (SELECT providernumber, CAST(x AS DOUBLE) AS lon, CAST(y AS DOUBLE) AS lat FROM hospitals
      WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (SELECT pr.npi, pr.zipcode, h.providernumber,
        2 * 6371.0 * asin(sqrt(least(1.0,
          pow(sin((radians(h.lat) - radians(pr.lat)) / 2), 2)
          + cos(radians(pr.lat)) * cos(radians(h.lat))
            * pow(sin((radians(h.lon) - radians(pr.lon)) / 2), 2)))) AS dist
      FROM pr, h WHERE isfinite(pr.lon) AND isfinite(pr.lat))
SELECT npi, zipcode, providernumber AS nearest_providernumber, dist AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY dist, providernumber) = 1"""
