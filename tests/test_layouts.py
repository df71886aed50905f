"""Layouts of deliveries: conversions, line breaks in quotes, names of arrived deliveries."""

from __future__ import annotations

import datetime

import pytest

from care_density import schemas
from care_density.sources.deliveries import read_layout
from care_density.streaming.deliveries import arrived_deliveries


def test_conform_orders_and_converts_columns(spark):
    df = spark.createDataFrame([("12", "x", "00731"), ("many", "y", None)], "pop string, extra string, zipcode string")
    wide = df.selectExpr("*", "'7' AS meanincome")
    found = schemas.conform(wide, schemas.CENSUS)
    assert found.schema == schemas.CENSUS or found.columns == schemas.CENSUS.names
    assert [tuple(r) for r in found.collect()] == [("00731", 7, 12), (None, 7, None)]


def test_line_breaks_in_quotes(spark, tmp_path):
    (tmp_path / "census.csv").write_text('zipcode,meanincome,pop\n"007\n31",5,6\n"say ""hi""",1,2\n')
    rows = read_layout(spark, f"{tmp_path}/census.csv", schemas.CENSUS_RAW, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("007\n31", 5, 6), ('say "hi"', 1, 2)]


@pytest.mark.parametrize("landing, root", [("/landing/landing", "file:/landing/landing"),
                                           ("hdfs://host:1/a/in/", "hdfs://host:1/a/in"),
                                           ("s3a://bucket/in/in", "s3a://bucket/in/in"), ("in/in", "file:/x/in/in")])
def test_deliveries_are_told_apart_below_the_whole_landing_path(spark, landing, root):
    early, late = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)
    rows = [(f"{root}/b/part-0.parquet", early), (f"{root}/b/part-1.parquet", early), (f"{root}/a.parquet", late)]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp")
    assert arrived_deliveries(files, landing) == [[rows[0][0], rows[1][0]], [rows[2][0]]]
