"""Data-quality profiles of the raw deliveries and the loaded tables.

They size what each load drops or merges: repeated keys, dirty postal
codes, specialty spellings, hospitals and providers outside the census, and
hospital records that are one site under several numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from care_density import schemas
from care_density.functions.cleaning import people_per_doctor
from care_density.operators.components import connected_components
from care_density.operators.keyed import keep_greatest
from care_density.operators.nearest import nearest_neighbour
from care_density.operators.networks import networks
from care_density.plans.reports import REPORTS_SQL_BASE
from care_density.plans.loads import (clean_census, clean_hospitals, clean_providers,
                                      narrow_providers, providers_valid, quarantine_providers)
from care_density.sources.deliveries import read_delivery

POSTAL = schemas.POSTAL


def text_digest(columns: list[str]) -> Column:
    """SHA-256 of the named text columns of a row, equal only where all of them are.

    The lengths come first, with ``-`` for null, so that no two rows join to
    the same text.  Nulls equal each other."""
    lengths = F.array(*[F.octet_length(c) for c in columns]).cast("array<string>")
    return F.unhex(F.sha2(F.concat_ws(":", F.array_join(lengths, ",", "-"), F.concat_ws("", *columns)), 256))


def duplicate_keys(raw: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys on two or more raw rows: their row count and distinct ``compared``
    tuples (nulls equal).

    Only the key and a digest of the row's text are shuffled, not the row.
    Equal rows are counted together before the shuffle, and the different rows
    of a key are dealt over all tasks, so a key on a third of all rows does no harm."""
    text = [c for c in compared if raw.schema[c].dataType == T.StringType()]
    values = [F.col(c) for c in compared if c not in text] + ([text_digest(text)] if text else [])
    return (raw.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*values)).alias("_distinct"))
            .where(F.col("rows") >= 2))


def duplicate_hospital_numbers(raw: DataFrame) -> DataFrame:
    dup = duplicate_keys(raw, "providernumber", raw.columns)
    kept = clean_hospitals(raw).select("providernumber",
                                       F.col("numberofdoctors").alias("kept_numberofdoctors"))
    return (dup.join(kept, "providernumber", "left")
            .select("providernumber", "rows", F.col("_distinct").alias("distinct_rows"),
                    "kept_numberofdoctors"))


def duplicate_npis(raw: DataFrame) -> DataFrame:
    return duplicate_keys(raw, "npi", raw.columns).select(
        "npi", "rows", F.col("_distinct").alias("distinct_rows"))


def duplicate_census_zips(raw: DataFrame) -> DataFrame:
    dup = duplicate_keys(raw, "zipcode", ["meanincome", "pop"])
    kept = clean_census(raw).select("zipcode", F.col("meanincome").alias("kept_meanincome"),
                                    F.col("pop").alias("kept_pop"))
    return (dup.join(kept, "zipcode", "left")
            .select("zipcode", "rows", F.col("_distinct").alias("distinct_values"),
                    "kept_meanincome", "kept_pop"))


def postal_code_form(c) -> F.Column:
    return (F.when(c.isNull() | (c == ""), "missing")
            .when(c.rlike("^[0-9]{5}\\z"), "five_digit")
            .when(c.rlike("^[0-9]{9}\\z"), "nine_digit")
            .when(c.rlike("^[0-9]{5}-[0-9]{4}\\z"), "hyphen_plus4")
            .when(c.rlike("^[0-9]{1,4}\\z"), "short_digits")
            .when(c.rlike(r"^[\x09-\x0D\x20]"), "leading_space")
            .otherwise("other"))


def postal_code_forms(raw: DataFrame) -> DataFrame:
    return (raw.groupBy(postal_code_form(F.col(POSTAL)).alias("form"))
            .agg(F.count(F.lit(1)).alias("rows")))


def taxonomy_spelling_variants(raw: DataFrame) -> DataFrame:
    """Exact spellings whose trimmed, lower-cased form has several spellings."""
    normalized = F.lower(F.trim("taxonomycode1", F.lit(" \t")))
    spellings = (raw.where(F.col("taxonomycode1").isNotNull())
                 .groupBy(normalized.alias("normalized"), F.col("taxonomycode1").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("providers")))
    # The window holds the spellings of one normalized name, not its rows.
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spellings.withColumn("_n", variants).where(F.col("_n") >= 2).drop("_n")


def namesake_hospitals(hospitals: DataFrame) -> DataFrame:
    return (hospitals.where(F.col("hospitalname").isNotNull())
            .groupBy("hospitalname")
            .agg(F.count(F.lit(1)).alias("hospitals"),
                 F.count_distinct("zipcode").alias("zipcodes"),
                 F.sum(F.col("numberofdoctors").cast("bigint")).alias("numberofdoctors"))
            .where(F.col("zipcodes") >= 2))


def hospitals_outside_census(hospitals: DataFrame, census: DataFrame) -> DataFrame:
    """Anti-join on the ZIP: a null ZIP matches nothing and so is kept."""
    return (hospitals.join(census.select("zipcode"), "zipcode", "left_anti")
            .select("providernumber", "hospitalname", "zipcode", "numberofdoctors"))


def providers_outside_census(providers: DataFrame, census: DataFrame) -> DataFrame:
    return (providers.groupBy(F.col(POSTAL).alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("providers"))
            .join(census.select("zipcode"), "zipcode", "left_anti"))


def provider_rejects_by_rule(raw: DataFrame) -> DataFrame:
    """Rows lost per rule, plus valid rows that lose to another row of their npi."""
    rejected = quarantine_providers(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    narrow = narrow_providers(raw)
    dup = (narrow.where(providers_valid(narrow)).groupBy("npi").agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.sum(F.col("_n") - 1).alias("rows"))
           .select(F.lit("duplicate_npi").alias("reason"), "rows")
           .where(F.col("rows") > 0))
    return rejected.unionByName(dup)


def hospital_record_clusters(hospitals: DataFrame) -> DataFrame:
    """Hospitals linked by a shared phone, or a shared name within one ZIP.

    Each shared value is a group; a hospital's cluster is the connected
    component over those groups, labelled by its least providernumber."""
    phone = F.when(F.col("phonenumber").isNotNull() & (F.col("phonenumber") != ""),
                   F.concat(F.lit("p:"), F.col("phonenumber")))
    name_zip = F.when(F.col("hospitalname").isNotNull() & F.col("zipcode").isNotNull(),
                      F.concat(F.lit("n:"), F.to_json(F.array("hospitalname", "zipcode"))))
    memberships = (hospitals.select("providernumber",
                                    F.explode(F.array(phone, name_zip)).alias("group"))
                   .where(F.col("group").isNotNull()))
    labels = connected_components(hospitals.select(F.col("providernumber").alias("node")),
                                  memberships.select(F.col("providernumber").alias("node"), "group"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("providernumber"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def nearest_hospital_distance(hospitals: DataFrame) -> DataFrame:
    placed = hospitals.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("providernumber").alias("id"), F.col("x").cast("double").alias("lon"),
        F.col("y").cast("double").alias("lat"))
    return nearest_neighbour(placed).select(
        F.col("id").alias("providernumber"), F.col("nearest_id").alias("nearest_providernumber"),
        "distance_km")


def affiliations(provider_raw: DataFrame) -> DataFrame:
    """Distinct (npi, providernumber): the hospitals that a provider names on any row."""
    return (provider_raw.where(F.col("npi").isNotNull() & (F.col("npi") != ""))
            .select("npi", F.explode(F.array(*schemas.AFFILIATION_COLUMNS)).alias("providernumber"))
            .where(F.col("providernumber").isNotNull()).distinct())


def affiliation_counts(provider_raw: DataFrame) -> DataFrame:
    """Distinct npis (non-empty) naming each hospital number as an affiliation."""
    return (affiliations(provider_raw)
            .groupBy("providernumber").agg(F.count(F.lit(1)).alias("affiliated")))


def hospitals_sharing_providers(hospitals: DataFrame, provider_raw: DataFrame) -> DataFrame:
    """Pairs of loaded hospitals with providers in common, and the share of their
    providers that is common: hospitals that work as one network.

    Pairs are made within one provider's few affiliations and counted map-side."""
    links = affiliations(provider_raw).join(hospitals.select("providernumber"), "providernumber", "left_semi")
    counts = links.groupBy("providernumber").agg(F.count("*").alias("n"))
    shared = (links.select("npi", F.col("providernumber").alias("hospital_a"))
              .join(links.select("npi", F.col("providernumber").alias("hospital_b")), "npi")
              .where("hospital_a < hospital_b")
              .groupBy("hospital_a", "hospital_b").agg(F.count("*").alias("shared")))
    return (shared.join(counts.toDF("hospital_a", "_a"), "hospital_a")
            .join(counts.toDF("hospital_b", "_b"), "hospital_b")
            .select("hospital_a", "hospital_b", "shared",
                    (F.col("shared") / (F.col("_a") + F.col("_b") - F.col("shared"))).alias("overlap")))


def hospital_networks(shared: DataFrame) -> DataFrame:
    """The network of each hospital in ``shared`` (pairs of hospitals with providers in
    common): its hospitals share many providers with each other and few with the rest."""
    found = networks(shared.select(F.col("hospital_a").alias("a"), F.col("hospital_b").alias("b"),
                                   F.col("shared").alias("weight")))
    sizes = found.groupBy("network").agg(F.count("*").alias("hospitals"))
    return found.join(sizes, "network").select(F.col("node").alias("providernumber"), "network", "hospitals")


def provider_delivery_profile(before: DataFrame, after: DataFrame) -> DataFrame:
    """How full and how varied each column of a provider delivery is against the
    current file, and how many of its values are new: shifted, emptied or re-coded
    columns stand out before the delivery is applied.

    Equal values of a column are counted map-side, so only distinct values move."""
    def values(df: DataFrame, is_after: int) -> DataFrame:
        filled = [F.when(F.col(c) != "", F.col(c)) for c in df.columns]
        return df.select(F.posexplode(F.array(*filled)).alias("_at", "value")).select(
            "_at", "value", F.lit(1 - is_after).alias("_b"), F.lit(is_after).alias("_a"))

    per_value = (values(before, 0).unionByName(values(after, 1)).groupBy("_at", "value")
                 .agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a")))
    filled, old, new = F.col("value").isNotNull(), F.col("_b") > 0, F.col("_a") > 0
    profile = per_value.groupBy("_at").agg(
        F.try_divide(F.sum(F.when(filled, F.col("_b")).otherwise(0)), F.sum("_b")).alias("filled_before"),
        F.try_divide(F.sum(F.when(filled, F.col("_a")).otherwise(0)), F.sum("_a")).alias("filled_after"),
        F.count_if(filled & old).alias("distinct_before"), F.count_if(filled & new).alias("distinct_after"),
        F.count_if(filled & new & ~old).alias("new_values"))
    names = before.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.array(*map(F.lit, before.columns))).alias("_at", "column"))
    return names.join(profile, "_at", "left").select(
        "column", (F.col("_at") + 1).alias("position"), "filled_before", "filled_after",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("distinct_before", "distinct_after", "new_values")])


IMPUTE_METHODS = ("all_median", "state_median", "affiliations")


def _fit(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (fold, state) and per fold: doctors per affiliated provider (a
    ratio of sums over hospitals named as an affiliation) and the median
    reported count."""
    named = F.col("affiliated") > 0
    rate = (F.sum(F.when(named, F.col("numberofdoctors").cast("double")))
            / F.sum(F.when(named, F.col("affiliated").cast("double"))))
    median = F.percentile_approx("numberofdoctors", 0.5, 10000)
    by_state = train.groupBy("fold", "state").agg(rate.alias("state_rate"),
                                                  median.alias("state_median"))
    pooled = train.groupBy("fold").agg(rate.alias("pooled_rate"), median.alias("pooled_median"))
    return by_state, pooled


def _estimate(rows: DataFrame, by_state: DataFrame, pooled: DataFrame | dict) -> DataFrame:
    """``rows`` (fold, state, affiliated, ...) with one estimate per method.
    Each method falls back to the next simpler one where it has no figure.
    ``pooled`` is the per-fold frame, or the two figures of a single fit."""
    fitted = rows.join(by_state, ["fold", "state"], "left")
    if isinstance(pooled, dict):
        fitted = fitted.select("*", F.lit(pooled["pooled_rate"]).cast("double").alias("pooled_rate"),
                               F.lit(pooled["pooled_median"]).cast("int").alias("pooled_median"))
    else:
        fitted = fitted.join(pooled, "fold", "left")
    all_median = F.col("pooled_median").cast("double")
    state_median = F.coalesce(F.col("state_median").cast("double"), all_median)
    rate = F.coalesce("state_rate", "pooled_rate")
    by_links = F.when((F.col("affiliated") > 0) & rate.isNotNull(),
                      F.round(F.col("affiliated") * rate))
    return fitted.select("*", all_median.alias("est_all_median"),
                         state_median.alias("est_state_median"),
                         F.coalesce(by_links, state_median).alias("est_affiliations"),
                         by_links.isNotNull().alias("_by_links"),
                         F.col("state_median").isNotNull().alias("_by_state"))


def impute_missing_doctor_counts(hospital_raw: DataFrame, provider_raw: DataFrame,
                                 folds: int = 5) -> DataFrame:
    """Estimated doctors for hospitals with a number but no usable count.

    Three estimators compete: the median reported count of all hospitals,
    the median of the hospital's state, and round(affiliated x rate), where
    ``affiliated`` counts providers naming the hospital as an affiliation and
    ``rate`` is the state's (else the pooled) doctors per affiliated
    provider.  Each is scored by ``folds``-fold cross-validation on the
    hospitals that do report a count: a hospital's fold is a hash of its
    number, and it is estimated from the other folds only.  The estimator
    with the least mean absolute error is refitted on all reporting
    hospitals and applied; ``cv_mae`` is its cross-validated error and
    ``method`` the path that gave each row its value (a row falls back to a
    simpler estimator where the chosen one has no figure).

    Hospitals are thousands of rows at the largest scale, so copying each
    reporting hospital into its ``folds - 1`` training folds stays small;
    the provider side is reduced to one count per hospital number first.
    Only the three error figures and the two pooled figures reach the driver.
    """
    links = affiliation_counts(provider_raw)
    reported = (clean_hospitals(hospital_raw)
                .join(links, "providernumber", "left")
                .select("providernumber", "state", "numberofdoctors",
                        F.coalesce("affiliated", F.lit(0)).alias("affiliated")))
    unreported = (hospital_raw
                  .where(F.col("providernumber").isNotNull() & (F.col("providernumber") != ""))
                  .join(reported.select("providernumber"), "providernumber", "left_anti"))
    missing = (keep_greatest(unreported.drop("numberofdoctors"), ["providernumber"])
               .join(links, "providernumber", "left")
               .withColumn("affiliated", F.coalesce("affiliated", F.lit(0))))

    own = F.pmod(F.xxhash64("providernumber"), F.lit(folds)).cast("int")
    held = reported.withColumn("fold", own)
    train = held.withColumn("fold", F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)),
                                                       lambda f: f != F.col("fold"))))
    scored = _estimate(held, *_fit(train))
    truth = F.col("numberofdoctors").cast("double")
    errors = scored.agg(*[F.avg(F.abs(F.col(f"est_{m}") - truth)).alias(m)
                          for m in IMPUTE_METHODS]).first()
    ranked = [(errors[m], i, m) for i, m in enumerate(IMPUTE_METHODS) if errors[m] is not None]
    cv_mae, _, chosen = min(ranked) if ranked else (None, 0, "all_median")

    by_state, pooled = _fit(reported.withColumn("fold", F.lit(-1)))
    # One fold: its two pooled figures are gathered as scalars.
    figures = pooled.first()
    estimated = _estimate(missing.withColumn("fold", F.lit(-1)), by_state,
                          figures.asDict() if figures else {"pooled_rate": None,
                                                            "pooled_median": None})
    simpler = F.when(F.col("_by_state"), F.lit("state_median")).otherwise(F.lit("all_median"))
    path = {"all_median": F.lit("all_median"),
            "state_median": simpler,
            "affiliations": F.when(F.col("_by_links"), F.lit("affiliations")).otherwise(simpler)}[chosen]
    value = F.col(f"est_{chosen}")
    return estimated.select("providernumber", "hospitalname", "state", "zipcode", "affiliated",
                            value.cast("int").alias("estimated_doctors"),
                            F.when(value.isNotNull(), path).alias("method"),
                            F.lit(cv_mae).cast("double").alias("cv_mae"))


def pop_doctor_ratio_with_estimates(census: DataFrame, hospitals: DataFrame,
                                    imputed: DataFrame) -> DataFrame:
    """People per hospital doctor of each ZIP, where hospitals without a usable count
    take part with their estimate (``impute_missing_doctor_counts``), and the share
    of the doctors that is estimated."""
    estimate = F.greatest(F.coalesce(F.col("estimated_doctors").cast("double"), F.lit(0.0)), F.lit(0.0))
    both = (hospitals.select("zipcode", F.col("numberofdoctors").cast("bigint").alias("_reported"),
                             F.lit(0.0).alias("_estimate"), F.lit(0).alias("_estimated"))
            .unionByName(imputed.select("zipcode", F.lit(0).cast("bigint").alias("_reported"),
                                        estimate.alias("_estimate"), F.lit(1).alias("_estimated"))))
    by_zip = both.groupBy("zipcode").agg(
        F.count("*").alias("hospitals"), F.sum("_estimated").alias("estimated_hospitals"),
        F.sum("_reported").alias("reported_doctors"), F.sum("_estimate").alias("_estimate"))
    return (census.join(by_zip, "zipcode")
            .withColumn("doctors", F.col("reported_doctors") + F.col("_estimate"))
            .select("zipcode", "pop", "meanincome", "hospitals", "estimated_hospitals", "reported_doctors",
                    "doctors", F.try_divide("_estimate", "doctors").alias("estimated_share"),
                    people_per_doctor("pop", "doctors").alias("ratio")))


# ------------------------------------------------------------------ jobs


def _raw(spark, source_dir, table):
    return read_delivery(spark, source_dir, table)


def duplicate_hospital_numbers_job(spark, source_dir):
    return duplicate_hospital_numbers(_raw(spark, source_dir, "hospital_file"))


def duplicate_npis_job(spark, source_dir):
    return duplicate_npis(_raw(spark, source_dir, "provider_file"))


def duplicate_census_zips_job(spark, source_dir):
    return duplicate_census_zips(_raw(spark, source_dir, "census_file"))


def postal_code_forms_job(spark, source_dir):
    return postal_code_forms(_raw(spark, source_dir, "provider_file"))


def taxonomy_spelling_variants_job(spark, source_dir):
    return taxonomy_spelling_variants(_raw(spark, source_dir, "provider_file"))


def namesake_hospitals_job(spark, source_dir):
    return namesake_hospitals(clean_hospitals(_raw(spark, source_dir, "hospital_file")))


def hospitals_outside_census_job(spark, source_dir):
    return hospitals_outside_census(clean_hospitals(_raw(spark, source_dir, "hospital_file")),
                                    clean_census(_raw(spark, source_dir, "census_file")))


def providers_outside_census_job(spark, source_dir):
    return providers_outside_census(clean_providers(_raw(spark, source_dir, "provider_file")),
                                    clean_census(_raw(spark, source_dir, "census_file")))


def provider_rejects_by_rule_job(spark, source_dir):
    return provider_rejects_by_rule(_raw(spark, source_dir, "provider_file"))


def hospital_record_clusters_job(spark, source_dir):
    return hospital_record_clusters(clean_hospitals(_raw(spark, source_dir, "hospital_file")))


def nearest_hospital_distance_job(spark, source_dir):
    return nearest_hospital_distance(clean_hospitals(_raw(spark, source_dir, "hospital_file")))


def impute_missing_doctor_counts_job(spark, source_dir):
    return impute_missing_doctor_counts(_raw(spark, source_dir, "hospital_file"),
                                        _raw(spark, source_dir, "provider_file"))


def hospitals_sharing_providers_job(spark, source_dir):
    return hospitals_sharing_providers(clean_hospitals(_raw(spark, source_dir, "hospital_file")),
                                       _raw(spark, source_dir, "provider_file"))


def hospital_networks_job(spark, source_dir):
    return hospital_networks(hospitals_sharing_providers_job(spark, source_dir))


def provider_delivery_profile_job(spark, source_dir):
    return provider_delivery_profile(_raw(spark, source_dir, "provider_file"),
                                     _raw(spark, source_dir, "provider_update"))


def pop_doctor_ratio_with_estimates_job(spark, source_dir):
    return pop_doctor_ratio_with_estimates(
        clean_census(_raw(spark, source_dir, "census_file")),
        clean_hospitals(_raw(spark, source_dir, "hospital_file")),
        impute_missing_doctor_counts_job(spark, source_dir))


# ------------------------------------------ the same results in plain SQL (DuckDB)

_B = REPORTS_SQL_BASE
_PZ = "businesspracticelocationpostalcode"
_WS_SQL = r"[\x09-\x0D ]"


def _duplicates_sql(table: str, key: str, compared: str, name: str) -> str:
    return f"""
dup AS (SELECT {key}, count(*) AS rows FROM {table} WHERE {key} IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 2),
dist AS (SELECT {key}, count(*) AS {name} FROM (SELECT DISTINCT {compared} FROM {table})
         WHERE {key} IS NOT NULL GROUP BY 1)"""


DUPLICATE_HOSPITAL_NUMBERS_SQL = f"""{_B}, {_duplicates_sql("hospital_file", "providernumber", "*", "distinct_rows")}
SELECT providernumber, rows, distinct_rows, h.numberofdoctors AS kept_numberofdoctors
FROM dup JOIN dist USING (providernumber) LEFT JOIN hospitals h USING (providernumber)"""

DUPLICATE_NPIS_SQL = f"""WITH {_duplicates_sql("provider_file", "npi", "*", "distinct_rows")}
SELECT npi, rows, distinct_rows FROM dup JOIN dist USING (npi)"""

DUPLICATE_CENSUS_ZIPS_SQL = f"""{_B}, {_duplicates_sql("census_file", "zipcode", "zipcode, meanincome, pop", "distinct_values")}
SELECT zipcode, rows, distinct_values, c.meanincome AS kept_meanincome, c.pop AS kept_pop
FROM dup JOIN dist USING (zipcode) LEFT JOIN census c USING (zipcode)"""

POSTAL_CODE_FORMS_SQL = rf"""
SELECT CASE
    WHEN {_PZ} IS NULL OR {_PZ} = '' THEN 'missing'
    WHEN regexp_full_match({_PZ}, '[0-9]{{5}}') THEN 'five_digit'
    WHEN regexp_full_match({_PZ}, '[0-9]{{9}}') THEN 'nine_digit'
    WHEN regexp_full_match({_PZ}, '[0-9]{{5}}-[0-9]{{4}}') THEN 'hyphen_plus4'
    WHEN regexp_full_match({_PZ}, '[0-9]{{1,4}}') THEN 'short_digits'
    WHEN regexp_matches({_PZ}, '^{_WS_SQL}') THEN 'leading_space'
    ELSE 'other' END AS form, count(*) AS rows
FROM provider_file GROUP BY 1"""

TAXONOMY_SPELLING_VARIANTS_SQL = r"""
WITH s AS (
  SELECT lower(regexp_replace(taxonomycode1, '^[ \t]+|[ \t]+$', '', 'g')) AS normalized,
         taxonomycode1 AS spelling, count(*) AS providers
  FROM provider_file WHERE taxonomycode1 IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE normalized IN (SELECT normalized FROM s GROUP BY 1 HAVING count(*) >= 2)"""

NAMESAKE_HOSPITALS_SQL = f"""{_B}
SELECT hospitalname, count(*) AS hospitals, count(DISTINCT zipcode) AS zipcodes,
       CAST(sum(numberofdoctors) AS BIGINT) AS numberofdoctors
FROM hospitals WHERE hospitalname IS NOT NULL GROUP BY 1 HAVING count(DISTINCT zipcode) >= 2"""

HOSPITALS_OUTSIDE_CENSUS_SQL = f"""{_B}
SELECT providernumber, hospitalname, zipcode, numberofdoctors FROM hospitals h
WHERE NOT EXISTS (SELECT 1 FROM census c WHERE c.zipcode = h.zipcode)"""

PROVIDERS_OUTSIDE_CENSUS_SQL = f"""{_B}
SELECT {_PZ} AS zipcode, count(*) AS providers FROM providers p
WHERE NOT EXISTS (SELECT 1 FROM census c WHERE c.zipcode = p.{_PZ}) GROUP BY 1"""

PROVIDER_REJECTS_BY_RULE_SQL = f"""{_B},
q AS (SELECT CASE
    WHEN npi IS NULL OR credential IS NULL OR businesspracticelocationline1 IS NULL
      OR businesspracticelocationcity IS NULL OR businesspracticelocationstate IS NULL
      OR {_PZ} IS NULL OR businesspracticelocationtelephonenumber IS NULL OR taxonomycode1 IS NULL
      THEN 'missing_field'
    WHEN NOT regexp_matches(taxonomycode1, '^[A-Za-z]') THEN 'specialty_not_letter'
    WHEN NOT regexp_matches({_PZ}, '^[0-9]') THEN 'postal_not_digit' END AS reason
  FROM providers_narrow),
d AS (SELECT (SELECT count(*) FROM q WHERE reason IS NULL) - (SELECT count(*) FROM providers) AS n)
SELECT reason, count(*) AS rows FROM q WHERE reason IS NOT NULL GROUP BY 1
UNION ALL SELECT 'duplicate_npi', n FROM d WHERE n > 0"""

HOSPITAL_RECORD_CLUSTERS_SQL = f"""{_B},
links AS (
  SELECT a.providernumber AS a, b.providernumber AS b FROM hospitals a JOIN hospitals b
    ON a.providernumber <> b.providernumber AND (
       (a.phonenumber IS NOT NULL AND a.phonenumber <> '' AND a.phonenumber = b.phonenumber)
    OR (a.hospitalname = b.hospitalname AND a.zipcode = b.zipcode))),
reach AS (SELECT providernumber AS node, providernumber AS other FROM hospitals),
label AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT node, other FROM reach
    UNION SELECT r.node, l.b FROM r JOIN links l ON l.a = r.other)
  SELECT node, min(other) AS cluster_id FROM r GROUP BY node)
SELECT node AS providernumber, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM label"""

NEAREST_HOSPITAL_DISTANCE_SQL = f"""{_B},
p AS (SELECT providernumber, CAST(x AS DOUBLE) AS lon, CAST(y AS DOUBLE) AS lat FROM hospitals
      WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (SELECT a.providernumber, b.providernumber AS other,
        2 * 6371.0 * asin(sqrt(least(1.0,
          pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS dist
      FROM p a JOIN p b ON a.providernumber <> b.providernumber)
SELECT providernumber, other AS nearest_providernumber, dist AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY providernumber ORDER BY dist, other) = 1"""

HOSPITALS_SHARING_PROVIDERS_SQL = f"""{_B},
links AS (SELECT DISTINCT npi, ccn FROM (
  SELECT npi, unnest([hospitalaffiliationccn1, hospitalaffiliationccn2, hospitalaffiliationccn3,
                      hospitalaffiliationccn4, hospitalaffiliationccn5]) AS ccn
  FROM provider_file WHERE npi <> '') WHERE ccn IN (SELECT providernumber FROM hospitals)),
n AS (SELECT ccn, count(*) AS n FROM links GROUP BY 1)
SELECT a.ccn AS hospital_a, b.ccn AS hospital_b, count(*) AS shared,
       count(*) / CAST(any_value(na.n) + any_value(nb.n) - count(*) AS DOUBLE) AS overlap
FROM links a JOIN links b ON a.npi = b.npi AND a.ccn < b.ccn
JOIN n na ON na.ccn = a.ccn JOIN n nb ON nb.ccn = b.ccn GROUP BY 1, 2"""

PROVIDER_DELIVERY_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", {i} AS position,
  (SELECT count(nullif({c}, '')) / nullif(CAST(count(*) AS DOUBLE), 0) FROM provider_file) AS filled_before,
  (SELECT count(nullif({c}, '')) / nullif(CAST(count(*) AS DOUBLE), 0) FROM provider_update) AS filled_after,
  (SELECT count(DISTINCT nullif({c}, '')) FROM provider_file) AS distinct_before,
  (SELECT count(DISTINCT nullif({c}, '')) FROM provider_update) AS distinct_after,
  (SELECT count(*) FROM (SELECT {c} FROM provider_update WHERE {c} <> ''
                         EXCEPT SELECT {c} FROM provider_file)) AS new_values"""
    for i, c in enumerate(schemas.PROVIDER_RAW_NAMES, 1))
