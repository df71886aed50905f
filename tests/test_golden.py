"""Hand-worked cases: small deliveries written as CSV, loaded, and reported.

The rows are made up for these tests; each one exercises a rule (a hospital
without a doctor count, a ZIP without population, postal codes in several
shapes, specialties with a leading space or a code).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.keyed import upsert
from care_density.plans import loads, reports
from care_density.plans.requests import parse_lookup_requests
from care_density.operators.lookups import bulk_lookup
from care_density.sources import deliveries
from care_density.sources.sinks import export_json, read_json_export

CENSUS_CSV = """ZipCode,MeanIncome,Pop
00501,50000,1000
10001,80000,5000
60601,70000,
73301,40000,700
92507,45000,9000
92521,60000,12000
"""

HOSPITALS_CSV = """ProviderNumber,HospitalName,Address,City,State,ZipCode,CountyName,X,Y,PhoneNumber,NumberOfDoctors
H1,General,1 A St,Alder,CA,92521,North,-117.25,33.75,5550101,10
H2,"Mercy, West",2 B St,Alder,CA,92521,North,-117.39,33.5,5550102,30
H3,Hillside,3 C St,Alder,CA,92521,North,-117.5,33.25,5550103,
H4,General,4 D St,Birch,NY,00501,East,-73.0,40.75,5550104,3
H5,Midtown,5 E St,Cedar,NY,10001,East,-74.0,40.5,5550105,0
H6,Outpost,6 F St,Dune,AK,99999,West,-131.5,55.25,5550106,7
H7,Lakeside,7 G St,Elm,IL,60601,South,-87.5,41.75,5550107,4
"""

# npi, credential, line1, line2, city, state, postal code, phone, specialty
PROVIDER_ROWS = [
    ("1", "MD", "1 Oak", "Suite 1", "Alder", "CA", "92521", "5550111", "Cardiology"),
    ("2", "MD", "2 Oak", "", "Alder", "CA", "925211234", "5550112", "Cardiology"),
    ("3", "DO", "3 Oak", "", "Alder", "CA", "92521-1234", "5550113", "Family Medicine"),
    ("4", "MD", "4 Oak", "", "Birch", "NY", "00501", "5550114", "Cardiology"),
    ("5", "MD", "5 Oak", "", "Alder", "CA", "92507", "5550115", "Pediatrics"),
    ("6", "MD", "6 Oak", "", "Dune", "AK", "99999", "5550116", "Oncology"),
    ("7", "MD", "7 Oak", "", "Alder", "CA", "92521", "5550117", "cardiology"),
    ("8", "MD", "8 Oak", "", "Alder", "CA", "9AB", "5550118", "Cardiology"),
    ("9", "MD", "9 Oak", "", "Birch", "NY", "501", "5550119", "Cardiology"),
    ("10", "", "10 Oak", "", "Alder", "CA", "92521", "5550120", "Cardiology"),
    ("11", "MD", "11 Oak", "", "Fir", "ON", "K1A0B1", "5550121", "Cardiology"),
    ("12", "MD", "12 Oak", "", "Alder", "CA", "92521", "5550122", "207X"),
    ("13", "MD", "13 Oak", "", "Alder", "CA", "92521", "5550123", " Cardiology"),
]


def _provider_csv() -> str:
    lines = [",".join(schemas.PROVIDER_RAW_NAMES)]
    for row in PROVIDER_ROWS:
        wide = [""] * 67
        for pos, value in zip(schemas.PROVIDER_KEPT_POSITIONS, row):
            wide[pos] = f'"{value}"' if value.startswith(" ") else value
        lines.append(",".join(wide))
    return "\n".join(lines) + "\n"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "census.csv").write_text(CENSUS_CSV)
    (d / "hospitals.csv").write_text(HOSPITALS_CSV)
    (d / "providers.csv").write_text(_provider_csv())
    census_raw = deliveries.read_census_file(spark, str(d / "census.csv"))
    hospital_raw = deliveries.read_hospital_file(spark, str(d / "hospitals.csv"))
    provider_raw = deliveries.read_provider_file(spark, str(d / "providers.csv"))
    return {
        "census_raw": census_raw, "hospital_raw": hospital_raw, "provider_raw": provider_raw,
        "census": loads.clean_census(census_raw).cache(),
        "hospitals": loads.clean_hospitals(hospital_raw).cache(),
        "providers": loads.clean_providers(provider_raw).cache(),
        "dir": d,
    }


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_csv_keeps_leading_zeros_and_binds_by_position(loaded):
    census = loaded["census"]
    assert census.columns == ["zipcode", "meanincome", "pop"]
    assert ("00501", 50000, 1000) in _rows(census, "zipcode", "meanincome", "pop")


def test_provider_load_keeps_and_drops_as_worked_out(loaded):
    kept = _rows(loaded["providers"], "npi", schemas.POSTAL)
    assert [k[0] for k in sorted(kept, key=lambda r: int(r[0]))] == [str(i) for i in range(1, 10)]
    assert dict(kept)["2"] == "92521" and dict(kept)["3"] == "92521" and dict(kept)["8"] == "9AB"


def test_hospital_without_count_is_dropped(loaded):
    assert sorted(r[0] for r in loaded["hospitals"].select("providernumber").collect()) == \
        ["H1", "H2", "H4", "H5", "H6", "H7"]


def test_pop_doctor_ratio(loaded):
    r1 = reports.pop_doctor_ratio(loaded["census"], loaded["hospitals"])
    got = _rows(r1, "zipcode", "pop", "numberofdoctors", "ratio")
    assert [g[:3] for g in got] == [("00501", 1000, 3), ("10001", 5000, 0), ("60601", None, 4),
                                    ("92521", 12000, 40)]
    assert got[0][3] == pytest.approx(333.33334, rel=1e-7)
    assert got[1][3] is None and got[2][3] is None and got[3][3] == 300.0


def test_pop_doctor_ratio_hospital(loaded):
    r2 = reports.pop_doctor_ratio_hospital(loaded["census"], loaded["hospitals"])
    got = _rows(r2, "zipcode", "providernumber", "x", "numberofhospitals", "numberofdoctors", "ratio")
    assert [g[:5] for g in got] == [
        ("00501", "H4", "-73.0", 1, 3), ("10001", "H5", "-74.0", 1, 0),
        ("60601", "H7", "-87.5", 1, 4), ("92521", "H1", "-117.25", 2, 10),
        ("92521", "H2", "-117.39", 2, 30)]
    assert [g[5] for g in got][3:] == [600.0, 200.0]


def test_taxonomy_count(loaded):
    r3 = reports.taxonomy_count(loaded["census"], loaded["providers"])
    assert _rows(r3, "zipcode", "taxonomycode1", "count") == [
        ("00501", "Cardiology", 1), ("92507", "Pediatrics", 1), ("92521", "Cardiology", 2),
        ("92521", "Family Medicine", 1), ("92521", "cardiology", 1)]


def test_taxonomy_count_hospital(loaded):
    r4 = reports.taxonomy_count_hospital(loaded["census"], loaded["hospitals"], loaded["providers"])
    assert _rows(r4, "zipcode", "taxonomycode1", "providernumber", "count", "numberofhospitals") == [
        ("00501", "Cardiology", "H4", 1, 1), ("92521", "Cardiology", "H1", 2, 2),
        ("92521", "Cardiology", "H2", 2, 2), ("92521", "Family Medicine", "H1", 1, 2),
        ("92521", "Family Medicine", "H2", 1, 2), ("92521", "cardiology", "H1", 1, 2),
        ("92521", "cardiology", "H2", 1, 2)]


def test_doctors_per_name_and_pick_list(loaded):
    a2 = reports.hospital_numberofdoctors(loaded["hospitals"])
    assert _rows(a2, "hospitalname", "numberofdoctors") == [
        ("General", 13), ("Lakeside", 4), ("Mercy, West", 30), ("Midtown", 0), ("Outpost", 7)]
    a6 = reports.distinct_taxonomies(loaded["providers"])
    assert _rows(a6, "taxonomycode1") == [("Cardiology",), ("Family Medicine",), ("Oncology",),
                                          ("Pediatrics",), ("cardiology",)]


def test_specialty_hospital_lookup_hit_and_miss(spark, loaded):
    r4 = reports.taxonomy_count_hospital(loaded["census"], loaded["hospitals"], loaded["providers"])
    # Made-up request log rows: one hit, one miss, one URL-encoded text.
    log = spark.createDataFrame(
        [(1, "/2b&92521&Cardiology"), (2, "/2b&92507&Pediatrics"), (3, "/2b&92521&Family%20Medicine")],
        "request_id long, path string").select(
        "request_id", F.current_timestamp().alias("requested_at"),
        F.current_timestamp().alias("logged_at"), "path")
    keys = parse_lookup_requests(log).where(F.col("route") == "2b").select(
        "zipcode", F.col("specialty").alias("taxonomycode1"))
    got = bulk_lookup(r4, keys, ["zipcode", "taxonomycode1"])
    assert _rows(got, "zipcode", "taxonomycode1", "x", "y", "hospitalname", "count") == [
        ("92521", "Cardiology", "-117.25", "33.75", "General", 2),
        ("92521", "Cardiology", "-117.39", "33.5", "Mercy, West", 2)]


def test_upsert_batch_rules(spark, loaded):
    batch_raw = spark.createDataFrame(
        [("92521", 55000, 11000), ("92521", 56000, 10000), ("30301", 52000, 800), (None, 1, 1)],
        schemas.CENSUS_RAW)
    batch = loads.clean_census(batch_raw)
    once = upsert(loaded["census"], batch, ["zipcode"])
    assert _rows(once, "zipcode", "meanincome", "pop") == [
        ("00501", 50000, 1000), ("10001", 80000, 5000), ("30301", 52000, 800),
        ("60601", 70000, None), ("73301", 40000, 700), ("92507", 45000, 9000),
        ("92521", 56000, 10000)]
    twice = upsert(once, batch, ["zipcode"])
    assert _rows(twice, "zipcode", "meanincome", "pop") == _rows(once, "zipcode", "meanincome", "pop")


def test_row_counts_before_collapse(loaded):
    counts = {r["source"]: (r["rows_read"], r["rows_valid"], r["rows_stored"]) for r in
              loads.load_row_counts(loaded["census_raw"], loaded["hospital_raw"],
                                    loaded["provider_raw"]).collect()}
    assert counts == {"census_file": (6, 6, 6), "hospital_file": (7, 6, 6),
                      "provider_file": (13, 9, 9)}


def test_json_export_round_trip(spark, loaded):
    r1 = reports.pop_doctor_ratio(loaded["census"], loaded["hospitals"])
    path = str(loaded["dir"] / "r1_json")
    export_json(r1, path, schemas.POP_DOCTOR_RATIO)
    back = read_json_export(spark, path, schemas.POP_DOCTOR_RATIO)
    assert back.columns == ["ZipCode", "Pop", "MeanIncome", "NumberOfDoctors", "Ratio"]
    assert _rows(back, "ZipCode", "Pop", "NumberOfDoctors", "Ratio") == \
        _rows(r1, "zipcode", "pop", "numberofdoctors", "ratio")


def test_report_upsert_mode_keeps_other_keys(spark, loaded):
    r1 = reports.pop_doctor_ratio(loaded["census"], loaded["hospitals"])
    reports.publish_report(spark, r1, "pop_doctor_ratio", schemas.POP_DOCTOR_RATIO)
    one = r1.where(F.col("zipcode") == "00501").withColumn("pop", F.lit(1))
    merged = reports.publish_report(spark, one, "pop_doctor_ratio", schemas.POP_DOCTOR_RATIO,
                                    mode="upsert")
    got = dict(_rows(merged, "zipcode", "pop"))
    assert got["00501"] == 1 and got["92521"] == 12000 and len(got) == 4
    replaced = reports.publish_report(spark, one, "pop_doctor_ratio", schemas.POP_DOCTOR_RATIO)
    assert _rows(replaced, "zipcode", "pop") == [("00501", 1)]
