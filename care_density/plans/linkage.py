"""Hospital records that are one site under two numbers.

Two records are compared field by field.  How often a field agrees on records of
different sites is measured on pairs of records that are put together at random,
except for telephone numbers, which are known to have one subscriber.
How often it agrees on records of one site, and how many such pairs there are, is
learned by expectation maximisation: no pair needs a label.  Fields then add up to
the probability that two records are one site, so that a common name alone
weighs little and a shared telephone number much.

Only pairs that agree on something telling are looked at: a telephone number, or a name or an
address within a ZIP, or a place on the map.  Other pairs count as different sites.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from care_density.functions.geo import haversine_km
from care_density.operators.ranking import global_row_number
from care_density.plans.loads import clean_hospitals
from care_density.session import work_root
from care_density.sources.deliveries import read_delivery

FIELDS = ("name", "address", "phone", "zip", "place", "doctors")
CHANCE_PARTNERS = 40     # records that each record is put together with at random
NEAR_KM = 0.5
SIMILAR = 0.25           # share of characters that may differ in a similar text
WRONG_NUMBER = 1e-6      # chance that two sites give one telephone number; each has its own

Patterns = dict[tuple, int]


def _records(hospitals: DataFrame) -> DataFrame:
    def text(column: str) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]+", " "))
        return F.when(plain != "", plain)

    digits = F.regexp_replace("phonenumber", "[^0-9]", "")
    return hospitals.select(
        F.col("providernumber").alias("id"), text("hospitalname").alias("name"), text("address").alias("address"),
        F.when(digits != "", digits).alias("phone"), F.substring("zipcode", 1, 5).alias("zip"),
        F.col("x").cast("double").alias("lon"), F.col("y").cast("double").alias("lat"),
        F.col("numberofdoctors").alias("doctors"))


def _compared(pairs: DataFrame) -> DataFrame:
    """a_id, b_id and for each field 2 (equal), 1 (similar), 0 (different) or null (missing)."""
    def equal(field: str) -> Column:
        return F.when(F.col(f"a_{field}") == F.col(f"b_{field}"), 2).otherwise(0)

    def similar(field: str) -> Column:
        a, b = F.col(f"a_{field}"), F.col(f"b_{field}")
        return (F.when(a == b, 2)
                .when(F.levenshtein(a, b) <= SIMILAR * F.greatest(F.length(a), F.length(b)), 1).otherwise(0))

    km = haversine_km(*(F.col(c) for c in ("a_lon", "a_lat", "b_lon", "b_lat")))
    levels = {"name": similar("name"), "address": similar("address"), "phone": equal("phone"),
              "zip": equal("zip"), "place": F.when(km <= NEAR_KM, 2).otherwise(0), "doctors": equal("doctors")}
    sources = {field: [field] for field in FIELDS} | {"place": ["lon", "lat"]}
    known = {field: reduce(Column.__and__, [F.col(f"{side}_{c}").isNotNull() for side in "ab" for c in columns])
             for field, columns in sources.items()}
    return pairs.select("a_id", "b_id", *[F.when(known[f], levels[f]).alias(f) for f in FIELDS])


def _sided(records: DataFrame, side: str) -> DataFrame:
    return records.select(*[F.col(c).alias(f"{side}_{c}") for c in records.columns])


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs (a_id < b_id) that share a telling value.  A place is told by rounded
    coordinates and the cells around them."""
    def keys(kind: str, *columns: Column) -> Column:
        return F.when(reduce(Column.__and__, [c.isNotNull() for c in columns]),
                      F.concat_ws("|", F.lit(kind), *columns))

    col = F.col
    own = F.array(keys("phone", col("phone")), keys("name", col("name"), col("zip")),
                  keys("address", col("address"), col("zip")))
    cell = [F.floor(col(c) * 100) for c in ("lon", "lat")]
    around = [keys("place", cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    left = records.select(F.col("id").alias("a_id"), F.explode(F.concat(own, F.array(*around))).alias("key"))
    right = records.select(F.col("id").alias("b_id"), F.explode(F.concat(own, F.array(around[4]))).alias("key"))
    return (left.dropna().join(right.dropna(), "key")
            .select(F.least("a_id", "b_id").alias("a_id"), F.greatest("a_id", "b_id").alias("b_id"))
            .where("a_id < b_id").distinct())


def chance_pairs(records: DataFrame, partners: int = CHANCE_PARTNERS) -> DataFrame:
    """Each record with the ``partners`` that follow it in an order by hash."""
    placed = global_row_number(records, [F.xxhash64("id"), F.col("id")], "place")
    ahead = _sided(placed, "a").select("*", F.explode(F.sequence(F.lit(1), F.lit(partners))).alias("_step"))
    return ahead.join(_sided(placed, "b"), F.col("a_place") + F.col("_step") == F.col("b_place"))


def _patterns(compared: DataFrame) -> Patterns:
    """How often each combination of levels occurs: at most 4 to the power of the fields."""
    return {tuple(row)[:-1]: row["count"] for row in compared.groupBy(*FIELDS).count().collect()}


def _shares(patterns: dict[tuple, float]) -> list[dict[int, float]]:
    """For each field the share of each level among pairs that have both values."""
    shares = []
    for i in range(len(FIELDS)):
        counts = {level: 0.5 for level in (0, 1, 2)}   # no level is ruled out by a small sample
        for pattern, n in patterns.items():
            if pattern[i] is not None:
                counts[pattern[i]] += n
        shares.append({level: n / sum(counts.values()) for level, n in counts.items()})
    return shares


def learn(candidates: Patterns, chance: Patterns, pairs: int, rounds: int = 200,
          ) -> tuple[float, list[dict[int, float]]]:
    """Log odds that any two of the ``pairs`` are one site, and what each level of each field adds."""
    different = _shares(chance)
    different[FIELDS.index("phone")][2] = WRONG_NUMBER
    # At first, each candidate pair is one site or not with equal chance.
    same = _shares({pattern: n / 2 for pattern, n in candidates.items()})
    share = min(0.5, max(sum(candidates.values()) / 2 / max(pairs, 1), 1e-12))
    for _ in range(rounds):
        odds = math.log(share / (1 - share))
        weights = [{level: math.log(s[level] / d[level]) for level in s} for s, d in zip(same, different)]
        matched = {p: n * probability(odds, weights, p) for p, n in candidates.items()}
        before, share = share, min(0.5, max(sum(matched.values()) / max(pairs, 1), 1e-12))
        same = _shares(matched)
        if abs(math.log(share / before)) < 1e-6:
            break
    return odds, weights


def probability(odds: float, weights: list[dict[int, float]], pattern: tuple) -> float:
    total = odds + sum(w[level] for w, level in zip(weights, pattern) if level is not None)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def hospital_match_probability(hospitals: DataFrame) -> DataFrame:
    """Pairs of hospital records that agree on something telling, with the
    probability that they are one site and how each field compares."""
    spark = hospitals.sparkSession
    work_root(spark)
    records = _records(hospitals).checkpoint()
    n = records.count()
    pairs = (candidate_pairs(records).join(_sided(records, "a"), "a_id").join(_sided(records, "b"), "b_id"))
    compared = _compared(pairs).checkpoint()
    odds, weights = learn(_patterns(compared), _patterns(_compared(chance_pairs(records))), n * (n - 1) // 2)
    total = F.lit(odds)
    for field, added in zip(FIELDS, weights):
        total = total + F.when(F.col(field) == 2, added[2]).when(F.col(field) == 1, added[1]) \
            .when(F.col(field) == 0, added[0]).otherwise(0.0)
    return compared.select(F.col("a_id").alias("hospital_a"), F.col("b_id").alias("hospital_b"),
                           (1 / (1 + F.exp(-total))).alias("probability"), *FIELDS)


def hospital_match_probability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hospital_match_probability(clean_hospitals(read_delivery(spark, source_dir, "hospital_file")))
