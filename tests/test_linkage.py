"""One site under two numbers: learned without labels, measured with them."""

from __future__ import annotations

import random

from care_density import schemas
from care_density.plans import linkage
from care_density.plans.loads import clean_hospitals
from care_density.sources.deliveries import read_delivery


def made_up_hospitals(seed: int) -> tuple[list[tuple], set[tuple]]:
    """Made-up hospitals, many with common names; some sites appear again under
    another number, with typing errors and missing values."""
    rng = random.Random(seed)
    rows, same = [], set()
    for i in range(600):
        name = rng.choice(["General Hospital", "St. Mary", "Mercy", f"{rng.choice('ABCDEFGH')}{i} Clinic"])
        address, zipcode = f"{rng.randint(1, 999)} {rng.choice(['Main', 'Oak', 'Elm'])} Street", f"{rng.randint(10000, 10150)}"
        x, y, phone = rng.uniform(-120, -70), rng.uniform(25, 48), f"{rng.randint(10**9, 10**10 - 1)}"
        doctors = rng.randint(1, 400)
        rows.append((f"{i:06d}", name, address, "c", "s", zipcode, "n", x, y, phone, doctors))
        if i % 12 == 0:
            again = [name.upper(), address.replace("Street", "St"), "c", "s", zipcode, "n", x + 0.001, y, phone, doctors]
            for at, value in rng.sample([(0, name + "s"), (8, None), (6, None), (1, None), (9, doctors + 5)], 2):
                again[at] = value
            rows.append((f"9{i:05d}", *again))
            same.add((f"{i:06d}", f"9{i:05d}"))
    return rows, same


def test_sites_under_two_numbers_are_recognised(spark):
    rows, same = made_up_hospitals(1)
    found = linkage.hospital_match_probability(spark.createDataFrame(rows, schemas.HOSPITALS)).collect()
    likely = {(r["hospital_a"], r["hospital_b"]) for r in found if r["probability"] >= 0.5}
    assert len(found) == len({(r["hospital_a"], r["hospital_b"]) for r in found})
    assert len(likely & same) >= 0.95 * len(same) and len(likely - same) <= 0.05 * len(same)


def test_records_that_share_a_telephone_number_only(spark, sf001):
    """In these records a site's second number has a name and an address of its own."""
    hospitals = clean_hospitals(read_delivery(spark, sf001, "hospital_file"))
    phones = hospitals.where("phonenumber <> ''").groupBy("phonenumber").count().where("count > 1").count()
    found = linkage.hospital_match_probability(hospitals).where("phone = 2").collect()
    assert len(found) >= phones and all(r["probability"] > 0.5 for r in found)


def test_no_or_one_hospital_gives_no_pair(spark):
    rows, _ = made_up_hospitals(2)
    for some in ([], rows[:1]):
        assert linkage.hospital_match_probability(spark.createDataFrame(some, schemas.HOSPITALS)).count() == 0
