"""Clinic sites and estimates against brute force on the scale tables."""

from __future__ import annotations

import math
import os

from care_density.plans import quality, reach, reports


def km(a, b) -> float:
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_clinic_sites_equal_greedy_choice(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    census, locations, hospitals = reach._inputs(spark, folder)
    zips = {r["zipcode"]: ((r["lon"], r["lat"]), max(r["pop"] or 0, 0))
            for r in reach.located_census(census, locations).collect()}
    centres = [(r["clon"], r["clat"]) for r in reach.hospital_centres(hospitals).collect()]
    unserved = {z for z, (at, _) in zips.items() if all(km(at, c) > 50 for c in centres)}
    expected = []
    while len(expected) < 20:
        gain, site = min((-sum(zips[u][1] for u in unserved if km(zips[u][0], at) <= 50), z)
                         for z, (at, _) in zips.items())
        if gain == 0:
            break
        unserved = {u for u in unserved if km(zips[u][0], zips[site][0]) > 50}
        expected.append((len(expected) + 1, site, -gain, sum(zips[u][1] for u in unserved)))
    assert [tuple(r) for r in reach.new_clinic_sites(census, locations, hospitals).collect()] == expected


def test_estimates_keep_the_ratio_where_all_hospitals_report(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    plain = {r["zipcode"]: r["ratio"] for r in reports.pop_doctor_ratio_job(spark, folder).collect()}
    rows = {r["zipcode"]: r for r in quality.pop_doctor_ratio_with_estimates_job(spark, folder).collect()}
    assert plain.keys() < rows.keys()
    assert all(rows[z]["ratio"] == ratio for z, ratio in plain.items() if not rows[z]["estimated_hospitals"])
