"""Sketch-based answers checked against exact answers within their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from care_density.plans import access, loads, requests
from care_density.plans.reports import pop_doctor_ratio
from care_density.sources.deliveries import read_delivery


def _requests(spark, d):
    return requests.parse_lookup_requests(read_delivery(spark, d, "lookup_requests"))


def test_delay_percentiles_within_rank_bounds(spark, sf001):
    reqs = _requests(spark, sf001)
    got = {r["route"]: r for r in requests.request_logging_delay_percentiles(reqs).collect()}
    delays = {}
    for r in reqs.select("route", requests.logging_delay_seconds().alias("d")).collect():
        delays.setdefault(r["route"], []).append(r["d"])
    assert set(got) == set(delays)
    for route, values in delays.items():
        values.sort()
        n = len(values)
        assert got[route]["requests"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got[route][name] <= hi


def test_ratio_deciles_within_rank_bounds(spark, sf001):
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    hospitals = loads.clean_hospitals(read_delivery(spark, sf001, "hospital_file"))
    report = pop_doctor_ratio(census, hospitals)
    values = sorted(r[0] for r in report.where(F.col("ratio").isNotNull()).select("ratio").collect())
    n = len(values)
    cuts = sorted((r["q"], r["ratio"]) for r in access.ratio_deciles(report).collect())
    assert [round(q, 1) for q, _ in cuts] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a[1] <= b[1] for a, b in zip(cuts, cuts[1:]))
    slack = max(1, 0.01 * n)
    for q, cut in cuts:
        ranks = [i + 1 for i, v in enumerate(values) if v == cut]
        assert ranks and any(abs(rk - q * n) <= slack for rk in ranks)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    providers = loads.clean_providers(read_delivery(spark, sf001, "provider_file"))
    got = access.approx_distinct_specialties_by_zip(providers)
    exact = providers.groupBy(F.col("businesspracticelocationpostalcode").alias("zipcode")).agg(
        F.count_distinct("taxonomycode1").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in got.join(exact, "zipcode").collect():
        assert r["providers"] == r["n"]
        assert abs(r["specialties"] - r["exact"]) <= max(1, 0.05 * r["exact"])
    raw = read_delivery(spark, sf001, "provider_file")
    by_state = access.approx_distinct_providers_by_state(raw)
    exact = (raw.where(F.col("npi").isNotNull() & (F.col("npi") != ""))
             .groupBy(F.col("businesspracticelocationstate").alias("state"))
             .agg(F.count_distinct("npi").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = by_state.join(exact, by_state["state"].eqNullSafe(exact["state"])).collect()
    assert len(joined) == by_state.count() == exact.count()
    for r in joined:
        assert r["rows"] == r["n"] and abs(r["npis"] - r["exact"]) <= 0.05 * r["exact"]


def test_heavy_specialties_include_every_one_percent_specialty(spark, sf001):
    reqs = _requests(spark, sf001)
    asked = [r["specialty"] for r in reqs.where(F.col("route").isin("2a", "2b")
                                                & F.col("specialty").isNotNull())
             .select("specialty").collect()]
    n = len(asked)
    exact = {}
    for s in asked:
        exact[s] = exact.get(s, 0) + 1
    got = {r["specialty"]: r["requests"] for r in
           requests.approx_top_requested_specialties(reqs).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    for s, c in got.items():
        assert exact[s] >= 0.009 * n and abs(c - exact[s]) <= 0.001 * n


def test_encoding_misses_against_python_decoding(spark, sf001):
    from urllib.parse import unquote_to_bytes
    rep = requests.Reports(spark, sf001)
    reqs = _requests(spark, sf001)
    got = {(r["route"], r["decoded"]): r["requests"] for r in
           requests.lookup_misses_from_encoding(reqs, rep.answer_index()).collect()}
    r3 = {(r["zipcode"], r["taxonomycode1"]) for r in rep.r3.collect()}
    r4 = {(r["zipcode"], r["taxonomycode1"]) for r in rep.r4.collect()}
    want = {}
    for r in reqs.where(F.col("route").isin("2a", "2b")).collect():
        if r["specialty"] is None:
            continue
        try:
            decoded = unquote_to_bytes(r["specialty"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        keys = r3 if r["route"] == "2a" else r4
        if (r["zipcode"], r["specialty"]) not in keys and (r["zipcode"], decoded) in keys:
            want[(r["route"], decoded)] = want.get((r["route"], decoded), 0) + 1
    assert got == want


def test_density_grid_places_each_located_zip_once(spark, sf001):
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    providers = loads.clean_providers(read_delivery(spark, sf001, "provider_file"), carry=carry)
    practices = access.practice_coordinates(providers)
    coords = {}
    for r in practices.collect():
        coords.setdefault(r["zipcode"], []).append((r["lon"], r["lat"]))
    centroids = {r["zipcode"]: r for r in access.zip_centroids(providers).collect()}
    assert set(centroids) == set(coords)
    for z, pts in coords.items():
        n = len(pts)
        for axis, name in [(0, "lon"), (1, "lat")]:
            values = sorted(p[axis] for p in pts)
            lo = values[max(0, math.floor(0.49 * n) - 1)]
            hi = values[min(n - 1, math.ceil(0.51 * n) - 1)]
            assert lo <= centroids[z][name] <= hi
    grid = access.population_density_grid(census, providers).collect()
    placed = {r["zipcode"]: r["pop"] for r in census.collect() if r["zipcode"] in coords}
    assert sum(r["zips"] for r in grid) == len(placed)
    assert sum(r["pop"] for r in grid) == sum(p or 0 for p in placed.values())
    assert sum(r["providers"] for r in grid) == practices.count()


def test_distance_bands_match_a_brute_force_search(spark, sf001):
    """Every census ZIP lands in one band; located ZIPs are banded by a
    direct search over all hospital sites from the same ZIP locations."""
    census = loads.clean_census(read_delivery(spark, sf001, "census_file"))
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    providers = loads.clean_providers(read_delivery(spark, sf001, "provider_file"), carry=carry)
    hospitals = loads.clean_hospitals(read_delivery(spark, sf001, "hospital_file"))
    centroids = {r["zipcode"]: (r["lon"], r["lat"]) for r in access.zip_centroids(providers).collect()}
    sites = [(r["lon"], r["lat"]) for r in access.hospital_sites(hospitals).collect()]

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[0]) - math.radians(a[0])) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = {}
    for r in census.collect():
        if r["zipcode"] not in centroids:
            band = "unplaced"
        elif not sites:
            band = "no_located_hospital"
        else:
            d = min(km(centroids[r["zipcode"]], s) for s in sites)
            band = next((f"within_{b}km" for b in access.DISTANCE_BANDS_KM if d <= b),
                        f"over_{access.DISTANCE_BANDS_KM[-1]}km")
        zips, pop = want.get(band, (0, 0))
        want[band] = (zips + 1, pop + (r["pop"] or 0))
    got = {r["band"]: (r["zips"], r["pop"])
           for r in access.population_by_hospital_distance(census, providers, hospitals).collect()}
    assert got == want
    assert sum(z for z, _ in got.values()) == census.count()


def test_catchments_match_a_brute_force_search(spark, odd_dir):
    """Each located census ZIP is given to its nearest hospital site by a
    direct search (ties to the least hospital number), from the same ZIP
    locations; the catchment sums must agree."""
    census = loads.clean_census(read_delivery(spark, odd_dir, "census_file"))
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    providers = loads.clean_providers(read_delivery(spark, odd_dir, "provider_file"), carry=carry)
    hospitals = loads.clean_hospitals(read_delivery(spark, odd_dir, "hospital_file"))
    centroids = {r["zipcode"]: (r["lon"], r["lat"]) for r in access.zip_centroids(providers).collect()}
    sites = [(r["id"], r["lon"], r["lat"]) for r in access.hospital_sites(hospitals).collect()]

    def km(lon1, lat1, lon2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = {}
    for r in census.collect():
        if r["zipcode"] in centroids and sites:
            lon, lat = centroids[r["zipcode"]]
            _, best = min((km(lon, lat, s[1], s[2]), s[0]) for s in sites)
            zips, pop = want.get(best, (0, 0))
            want[best] = (zips + 1, pop + (r["pop"] or 0))
    got = access.hospital_catchment_ratio(census, providers, hospitals).collect()
    assert len(got) == hospitals.count()
    assert {r["providernumber"]: (r["catchment_zips"], r["catchment_pop"])
            for r in got if r["catchment_zips"]} == want
    for r in got:
        if r["numberofdoctors"]:
            assert r["people_per_doctor"] == r["catchment_pop"] / r["numberofdoctors"]


def test_specialty_distances_match_a_brute_force_search(spark, odd_dir):
    """Nearest practice of each leading specialty from each located ZIP,
    against a direct search over all practices of that specialty."""
    census = loads.clean_census(read_delivery(spark, odd_dir, "census_file"))
    carry = ["businesspracticelocationx", "businesspracticelocationy"]
    providers = loads.clean_providers(read_delivery(spark, odd_dir, "provider_file"), carry=carry)
    leaders = [r["taxonomycode1"] for r in access.top_specialties_overall(providers, 3).collect()]
    locations = read_delivery(spark, odd_dir, "zip_location")
    centroids = {r["zipcode"]: (r["x"], r["y"]) for r in locations.collect()}
    practices = access.practice_coordinates(providers, carry=["taxonomycode1"]).collect()

    def km(lon1, lat1, lon2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = {}
    for r in census.collect():
        if r["zipcode"] not in centroids:
            continue
        lon, lat = centroids[r["zipcode"]]
        for s in leaders:
            cands = [(km(lon, lat, p["lon"], p["lat"]), p["npi"]) for p in practices
                     if p["taxonomycode1"] == s]
            if cands:
                want[(r["zipcode"], s)] = min(cands)
    got = {(r["zipcode"], r["taxonomycode1"]): (r["distance_km"], r["nearest_npi"])
           for r in access.specialty_travel_distance(census, locations, providers, top=3).collect()}
    assert set(got) == set(want)
    for key, (d, npi) in want.items():
        assert abs(got[key][0] - d) <= 1e-6 and got[key][1] == npi
