"""Laws the reports obey, and operators checked against brute force.

Random inputs come from Hypothesis and include nulls, repeated keys and
repeated rows; each operator's result is compared with a direct Python
computation over the same rows.
"""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.components import connected_components
from care_density.operators.keyed import keep_greatest, upsert
from care_density.operators.nearest import nearest_neighbour, nearest_target
from care_density.operators.ranking import global_row_number
from care_density.plans import access, loads, quality, reports, updates
from care_density.plans.requests import Reports
from care_density.sources.deliveries import read_delivery

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _null_lowest(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.integers(-3, 3))), max_size=30))
def test_keep_greatest_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, x int, y int")
    got = sorted(tuple(r) for r in keep_greatest(df, ["k"]).collect())
    best = {}
    for k, x, y in rows:
        if k is None:
            continue
        cand = (_null_lowest(x), _null_lowest(y))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, x, y))
    assert got == sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["", "1", "11", "-", ",", None]),
                          st.sampled_from(["", "1", "11", "-", ",", None]),
                          st.sampled_from([0.0, -0.0, 1.5, None])), max_size=40))
def test_duplicate_keys_match_python(spark, rows):
    """Values that move to another column, empty text and null all count as different."""
    df = spark.createDataFrame(rows, "k string, x string, y string, z float")
    got = {tuple(r) for r in quality.duplicate_keys(df, "k", ["k", "x", "y", "z"]).collect()}
    of_key = {k: [r for r in rows if r[0] == k] for k in ("a", "b")}
    assert got == {(k, len(found), len(set(found))) for k, found in of_key.items() if len(found) > 1}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 5)), max_size=25),
       st.lists(st.tuples(st.integers(0, 12), st.integers(0, 5)), max_size=15))
def test_upsert_is_idempotent_and_batch_wins(spark, stored_rows, batch_rows):
    stored = keep_greatest(spark.createDataFrame(stored_rows or [(0, 0)], "k int, v int"), ["k"])
    batch = keep_greatest(spark.createDataFrame(batch_rows or [(0, 1)], "k int, v int"), ["k"])
    once = upsert(stored, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    b = dict(tuple(r) for r in batch.collect())
    s = dict(tuple(r) for r in stored.collect())
    assert dict(a) == {**s, **b}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 15), st.sampled_from(["p", "q", "r", "s", "t"])),
                max_size=25))
def test_components_match_union_find(spark, links):
    nodes = list(range(16))
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    by_group = {}
    for n, g in links:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node int"),
                               spark.createDataFrame(links or [(0, "p")], "node int, group string"))
    assert {r["node"]: r["component"] for r in got.collect()} == want


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([-120.0, -119.99, -75.5, 0.0, 179.9, -179.9]),
                          st.sampled_from([33.0, 33.01, 40.0, -10.0, 89.9])),
                min_size=2, max_size=12))
def test_nearest_neighbour_matches_brute_force(spark, coords):
    pts = [(f"h{i:02d}", lon, lat) for i, (lon, lat) in enumerate(coords)]
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in
           nearest_neighbour(spark.createDataFrame(pts, "id string, lon double, lat double")).collect()}
    for pid, lon, lat in pts:
        best = min((_haversine(lon, lat, ol, oa), oid) for oid, ol, oa in pts if oid != pid)
        assert got[pid][0] == best[1]
        assert math.isclose(got[pid][1], best[0], abs_tol=1e-6)


@SETTINGS
@given(st.lists(st.tuples(st.floats(-125, -65), st.floats(25, 49)), min_size=1, max_size=8),
       st.lists(st.tuples(st.floats(-125, -65), st.floats(25, 49)), min_size=1, max_size=6))
def test_nearest_target_matches_brute_force(spark, queries, targets):
    q = [(f"q{i}", lon, lat) for i, (lon, lat) in enumerate(queries)]
    t = [(f"t{i}", lon, lat) for i, (lon, lat) in enumerate(targets)]
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_target(
        spark.createDataFrame(q, "id string, lon double, lat double"),
        spark.createDataFrame(t, "id string, lon double, lat double")).collect()}
    assert set(got) == {i for i, _, _ in q}
    for qid, lon, lat in q:
        best = min((_haversine(lon, lat, tl, ta), tid) for tid, tl, ta in t)
        assert math.isclose(got[qid][1], best[0], abs_tol=1e-6)
        assert got[qid][0] == best[1] or math.isclose(
            _haversine(lon, lat, *[(tl, ta) for tid, tl, ta in t if tid == got[qid][0]][0]),
            best[0], abs_tol=1e-9)


def test_nearest_neighbour_with_a_crowd_at_one_point(spark):
    pts = [(f"c{i:03d}", -90.0, 30.0) for i in range(40)] + [("far", 10.0, 50.0)]
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in
           nearest_neighbour(spark.createDataFrame(pts, "id string, lon double, lat double")).collect()}
    assert got["c000"] == ("c001", 0.0) and got["c017"] == ("c000", 0.0)
    assert got["far"][0] == "c000"


def test_global_row_number_matches_sort(spark):
    rows = [(i % 7, f"z{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, z string")
    got = global_row_number(df, [F.col("v").asc(), F.col("z").asc()], "n")
    expected = {z: i + 1 for i, (v, z) in enumerate(sorted(rows))}
    assert {r["z"]: r["n"] for r in got.collect()} == expected


# ----------------------------------------------------------- report laws


def test_hospital_doctors_sum_to_zip_doctors(spark, sf001):
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    hospitals = loads.clean_hospitals(read_delivery(spark, sf001, "hospital_file"))
    r1 = {r["zipcode"]: r["numberofdoctors"] for r in
          reports.pop_doctor_ratio(census, hospitals).collect()}
    r2 = reports.pop_doctor_ratio_hospital(census, hospitals).groupBy("zipcode").agg(
        F.sum("numberofdoctors").alias("d"))
    assert {r["zipcode"]: r["d"] for r in r2.collect()} == r1


def test_hospital_rows_repeat_zip_counts(spark, sf001):
    rep = Reports(spark, sf001)
    per_key = rep.r4.groupBy("zipcode", "taxonomycode1").agg(
        F.count(F.lit(1)).alias("rows"), F.min("numberofhospitals").alias("h"),
        F.countDistinct("count").alias("counts"), F.first("count").alias("c"))
    r3 = {(r["zipcode"], r["taxonomycode1"]): r["count"] for r in rep.r3.collect()}
    for r in per_key.collect():
        assert r["rows"] == r["h"] and r["counts"] == 1
        assert r["c"] == r3[(r["zipcode"], r["taxonomycode1"])]


def test_deserts_and_served_zips_partition_census(spark, sf001):
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    hospitals = loads.clean_hospitals(read_delivery(spark, sf001, "hospital_file"))
    providers = loads.clean_providers(read_delivery(spark, sf001, "provider_file"))
    lonely = {r[0] for r in access.zips_without_hospital(census, hospitals, providers)
              .select("zipcode").collect()}
    served = {r[0] for r in reports.pop_doctor_ratio(census, hospitals).select("zipcode").collect()}
    assert lonely.isdisjoint(served)
    assert lonely | served == {r[0] for r in census.select("zipcode").collect()}


def test_provider_rows_are_accounted_for(spark, odd_dir):
    raw = read_delivery(spark, odd_dir, "provider_file")
    lost = sum(r["rows"] for r in quality.provider_rejects_by_rule(raw).collect())
    assert lost + loads.clean_providers(raw).count() == raw.count()
    quarantined = loads.quarantine_providers(raw).count()
    narrow = loads.narrow_providers(raw)
    assert quarantined + narrow.where(loads.providers_valid(narrow)).count() == raw.count()


def test_moves_add_up_to_new_npis(spark, sf001):
    stored, batch = updates.loaded_and_batch(spark, sf001, "providers")
    moves = updates.provider_moves_by_zip(stored, upsert(stored, batch, ["npi"]))
    new = batch.join(stored, "npi", "left_anti").count()
    assert moves.agg(F.sum("delta")).first()[0] == new


def test_results_do_not_depend_on_partitioning(spark, sf001):
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    providers = loads.clean_providers(read_delivery(spark, sf001, "provider_file"))
    a = sorted(tuple(r) for r in reports.taxonomy_count(census, providers).collect())
    b = sorted(tuple(r) for r in reports.taxonomy_count(census.repartition(3),
                                                         providers.repartition(13)).collect())
    assert a == b


def test_reports_unique_on_keys(spark, sf001):
    rep = Reports(spark, sf001)
    for df, key in [(rep.r1, ["zipcode"]), (rep.r2, ["zipcode", "providernumber"]),
                    (rep.r3, ["zipcode", "taxonomycode1"]),
                    (rep.r4, ["zipcode", "taxonomycode1", "providernumber"])]:
        assert df.count() == df.select(*key).distinct().count()


def test_one_shared_phone_makes_one_cluster(spark):
    # A made-up phone shared by many records: the result needs no pair list.
    rows = [(f"{i:06d}", "Same Name", None, None, None, f"{i:05d}", None, 1.0, 1.0, "5550000", 1)
            for i in range(60)]
    hospitals = spark.createDataFrame(
        rows, "providernumber string, hospitalname string, address string, city string, "
              "state string, zipcode string, countyname string, x float, y float, "
              "phonenumber string, numberofdoctors int")
    out = quality.hospital_record_clusters(hospitals)
    assert {(r["cluster_id"], r["cluster_size"]) for r in out.collect()} == {("000000", 60)}


def test_imputation_covers_every_unreported_hospital(spark, odd_dir):
    raw = read_delivery(spark, odd_dir, "hospital_file")
    out = quality.impute_missing_doctor_counts(raw, read_delivery(spark, odd_dir, "provider_file"))
    rows = out.collect()
    reported = {r[0] for r in loads.clean_hospitals(raw).select("providernumber").collect()}
    numbers = {r[0] for r in raw.select("providernumber").collect() if r[0]}
    assert sorted(r["providernumber"] for r in rows) == sorted(numbers - reported)
    for r in rows:
        assert (r["method"] is None) == (r["estimated_doctors"] is None)
        assert r["method"] in (None, "affiliations", "state_median", "all_median")


def test_imputation_beats_or_matches_the_median_on_held_out_hospitals(spark, sf001):
    """Hide the counts of a quarter of the reporting hospitals, impute them,
    and compare with the true counts.  Choosing by cross-validation may cost
    a little against the plain median of the other hospitals (selection
    noise), never much."""
    raw = read_delivery(spark, sf001, "hospital_file")
    truth = loads.clean_hospitals(raw).select("providernumber", F.col("numberofdoctors").alias("truth"))
    held = truth.where(F.pmod(F.xxhash64("providernumber", F.lit("held out")), F.lit(4)) == 0)
    hidden = set(r[0] for r in held.select("providernumber").collect())
    masked = raw.withColumn("numberofdoctors", F.when(F.col("providernumber").isin(*hidden), F.lit(""))
                            .otherwise(F.col("numberofdoctors")))
    est = {r["providernumber"]: r["estimated_doctors"] for r in quality.impute_missing_doctor_counts(
        masked, read_delivery(spark, sf001, "provider_file")).collect()}
    rows = {r[0]: r[1] for r in truth.collect()}
    train = sorted(v for k, v in rows.items() if k not in hidden)
    median = train[(len(train) - 1) // 2]
    assert hidden and all(est[k] is not None for k in hidden)
    mae = sum(abs(est[k] - rows[k]) for k in hidden) / len(hidden)
    mae_median = sum(abs(median - rows[k]) for k in hidden) / len(hidden)
    assert mae <= 1.1 * mae_median + 1e-9


def test_imputation_uses_affiliations_when_they_predict_the_count(spark):
    # Made-up hospitals whose reported doctors are exactly three per
    # affiliated provider; the selector must find and use that rate.
    hospital_rows, provider_rows = [], []
    for i in range(40):
        number, linked = f"H{i:05d}", 1 + i
        hospital_rows.append((number, f"hospital {i}", None, None, "AA" if i % 2 else "BB",
                              f"{10000 + i}", None, None, None, None, str(3 * linked)))
        provider_rows += [(f"{i:04d}{j:06d}", number) for j in range(linked)]
    for number, linked in (("M00001", 5), ("M00002", 10), ("M00003", 0)):
        hospital_rows.append((number, number, None, None, "AA", "20000", None, None, None, None, ""))
        provider_rows += [(f"9{number[1:]}{j:04d}", number) for j in range(linked)]
    hospitals = spark.createDataFrame(
        hospital_rows, "providernumber string, hospitalname string, address string, city string, "
                       "state string, zipcode string, countyname string, x float, y float, "
                       "phonenumber string, numberofdoctors string")
    providers = spark.createDataFrame(provider_rows, "npi string, hospitalaffiliationccn1 string")
    for c in ("hospitalaffiliationccn2", "hospitalaffiliationccn3", "hospitalaffiliationccn4",
              "hospitalaffiliationccn5"):
        providers = providers.withColumn(c, F.lit(None).cast("string"))
    got = {r["providernumber"]: (r["estimated_doctors"], r["method"], r["cv_mae"])
           for r in quality.impute_missing_doctor_counts(hospitals, providers).collect()}
    assert got["M00001"][:2] == (15, "affiliations")
    assert got["M00002"][:2] == (30, "affiliations")
    assert got["M00003"][1] == "state_median"
    assert got["M00001"][2] < 1.0


def test_hot_keys_give_exact_results(spark):
    """One NPI and one ZIP each hold a third of all rows, spread over many
    input partitions; loads and counts must still equal a direct computation.
    Every row here is made up for the test."""
    names = schemas.PROVIDER_RAW_NAMES
    specialties = ["family medicine", "nurse practitioner", "dentist", "pharmacist"]
    states = ["AA", "BB", "CC"]
    raw_rows = []
    for i in range(1800):
        hot_npi, hot_zip = i % 3 == 0, i % 3 == 1
        values = dict.fromkeys(names)
        values.update({
            "npi": "1000000000" if hot_npi else f"{2000000000 + i}",
            "credential": "md", "businesspracticelocationline1": f"{i} main st",
            "businesspracticelocationcity": "town",
            "businesspracticelocationstate": states[i % 3] if not hot_zip else "AA",
            schemas.POSTAL: "55555" if hot_zip else f"{10000 + i % 40:05d}",
            "businesspracticelocationtelephonenumber": f"555{i:07d}",
            "taxonomycode1": specialties[i % 4]})
        raw_rows.append(tuple(values[n] for n in names))
    raw = spark.createDataFrame(raw_rows, schemas.PROVIDERS_RAW).repartition(16)
    census_rows = [("55555", 1, 90000)] + [(f"{10000 + z:05d}", 2, 1000 * z) for z in range(40)]
    census = spark.createDataFrame(census_rows, "zipcode string, meanincome int, pop int")

    providers = loads.clean_providers(raw)
    kept = {}
    for r in raw_rows:
        row = dict(zip(names, r))
        key = row["npi"]
        cols = tuple(row[c] for c in schemas.PROVIDER_COLUMNS if c != "npi")
        kept[key] = max(kept.get(key, cols), cols, key=lambda t: [_null_lowest(v) for v in t])
    assert sorted(tuple(r) for r in providers.select(*schemas.PROVIDER_COLUMNS).collect()) == \
        sorted((k, *v) for k, v in kept.items())

    loaded = [dict(zip([c for c in schemas.PROVIDER_COLUMNS if c != "npi"], v)) for v in kept.values()]
    want_counts = {}
    for p in loaded:
        key = (p[schemas.POSTAL], p["taxonomycode1"])
        want_counts[key] = want_counts.get(key, 0) + 1
    got_counts = {(r["zipcode"], r["taxonomycode1"]): r["count"]
                  for r in reports.taxonomy_count(census, providers).collect()}
    assert got_counts == want_counts
    assert sum(n for (z, _), n in got_counts.items() if z == "55555") == 600

    by_zip_state = {}
    for p in loaded:
        key = (p[schemas.POSTAL], p["businesspracticelocationstate"])
        by_zip_state[key] = by_zip_state.get(key, 0) + 1
    placed = {}
    for (z, s), n in by_zip_state.items():
        if z not in placed or (-n, s) < (-by_zip_state[(z, placed[z])], placed[z]):
            placed[z] = s
    state_pop = {}
    for z, _, pop in census_rows:
        if z in placed:
            state_pop[placed[z]] = state_pop.get(placed[z], 0) + pop
    want_access = {}
    for p in loaded:
        key = (p["businesspracticelocationstate"], p["taxonomycode1"])
        want_access[key] = want_access.get(key, 0) + 1
    got_access = {(r["state"], r["taxonomycode1"]): (r["providers"], r["pop"])
                  for r in access.specialty_access_by_state(census, providers).collect()}
    assert got_access == {k: (n, state_pop.get(k[0])) for k, n in want_access.items()}


def test_a_long_chain_of_records_is_one_component(spark):
    """2000 records in random order, each sharing a value with the next only."""
    order = list(range(2000))
    random.Random(3).shuffle(order)
    rows = [(node, link) for link, pair in enumerate(zip(order, order[1:])) for node in pair]
    nodes = spark.createDataFrame([(n,) for n in order], "node long")
    labels = connected_components(nodes, spark.createDataFrame(rows, "node long, group long"))
    assert {tuple(r) for r in labels.collect()} == {(n, 0) for n in order}
