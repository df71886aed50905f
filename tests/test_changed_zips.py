"""Reports corrected ZIP by ZIP equal reports computed anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.parts import read_parts, replace_keys, write_parts
from care_density.plans import changed_zips, updates
from care_density.plans.changed_zips import TABLES, StoredReports
from tests.compare import assert_same


def test_changed_zips_equal_plain_sql(spark, sf001):
    assert_same(changed_zips.refresh_changed_zips(spark, sf001), changed_zips.REFRESH_CHANGED_ZIPS_SQL, sf001)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stored_reports_equal_a_full_refresh(spark, request, tables, tmp_path):
    source = request.getfixturevalue(tables)
    loads = {name: updates.loaded_and_batch(spark, source, name) for name in TABLES}
    stored = StoredReports(spark, str(tmp_path))
    stored.create({name: first for name, (first, _) in loads.items()})
    batches = {name: batch for name, (_, batch) in loads.items()}
    assert stored.apply(batches).count() > 0
    corrected = {name: updates.upserted(spark, source, name) for name in TABLES}
    for name, rows in changed_zips.reports(**corrected).items():
        assert changed_zips.changed_zips(stored.report(name), rows).count() == 0
        assert stored.report(name).count() == rows.count()
    for name, rows in corrected.items():
        assert sorted(map(str, stored.table(name).collect())) == sorted(map(str, rows.collect()))
    assert stored.apply(batches).count() == 0


def test_a_hospital_that_moves_changes_both_zips(spark, tmp_path):
    """Made up: the only hospital of ZIP 11111 moves to 22222; 33333 stays as it is."""
    census = spark.createDataFrame([(z, 1, 10) for z in ("11111", "22222", "33333")], schemas.CENSUS)

    def hospitals(*places):
        rows = [(number, "h", None, None, None, place, None, 1.0, 2.0, None, 5) for number, place in places]
        return spark.createDataFrame(rows, schemas.HOSPITALS)

    none = spark.createDataFrame([], schemas.PROVIDERS)
    stored = StoredReports(spark, str(tmp_path))
    stored.create({"census": census, "hospitals": hospitals(("a", "11111"), ("b", "33333")), "providers": none})
    files = {path.name for path in (tmp_path / "pop_doctor_ratio").glob("*/*.parquet")}
    changes = stored.apply({"hospitals": hospitals(("a", "22222"))})
    assert {tuple(r) for r in changes.where("report = 'pop_doctor_ratio'").collect()} == {
        ("pop_doctor_ratio", "11111", 1, 0), ("pop_doctor_ratio", "22222", 0, 1)}
    assert {r["zipcode"] for r in stored.report("pop_doctor_ratio").collect()} == {"22222", "33333"}
    # The part of 33333 keeps its file.
    assert len(files & {path.name for path in (tmp_path / "pop_doctor_ratio").glob("*/*.parquet")}) == 1


def test_replaced_keys_and_emptied_parts(spark, tmp_path):
    rows = spark.createDataFrame([("a1", 1), ("a2", 2), ("b1", 3)], "k string, v int")
    part = F.substring("k", 1, 1)
    write_parts(rows, f"{tmp_path}/t", part)
    keys = spark.createDataFrame([("a1",), ("b1",), ("c1",)], "k string")
    new = spark.createDataFrame([("a1", 10), ("a1", 11), ("c1", None)], "k string, v int")
    replace_keys(spark, f"{tmp_path}/t", keys, new, part)
    found = read_parts(spark, f"{tmp_path}/t", rows.schema, ["k"]).collect()
    assert {tuple(r) for r in found} == {("a1", 10), ("a1", 11), ("a2", 2), ("c1", None)}


def test_specialty_counts_are_computed_once(spark, sf001):
    corrected = {name: updates.upserted(spark, sf001, name) for name in TABLES}
    both = changed_zips.reports(**corrected)["taxonomy_count_hospital"]
    assert schemas.POSTAL not in both._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_shuffled_only_to_write_them(spark, tmp_path, monkeypatch):
    """However many rows are stored, they stay where they are to meet a broadcast list of keys."""
    rows = spark.createDataFrame([("a1", 1), ("a2", 2), ("b1", 3)], "k string, v int")
    part = F.substring("k", 1, 1)
    write_parts(rows, f"{tmp_path}/t", part)
    plans, checkpoint = [], type(rows).checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(type(rows), "checkpoint", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replace_keys(spark, f"{tmp_path}/t", F.broadcast(rows.where("v = 1").select("k")), rows.where("v = 4"), part)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0] and plans[0].count("FileScan parquet") == 1
    assert {r["k"] for r in read_parts(spark, f"{tmp_path}/t", rows.schema, ["k"]).collect()} == {"a2", "b1"}
