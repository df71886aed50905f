"""Column functions on hand-picked edge values.

The values are made up for these tests: dirty doctor counts, postal codes,
specialties and request targets of the shapes the deliveries contain.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from care_density.functions.cleaning import (float_text, starts_with_ascii_digit,
                                             starts_with_ascii_letter, strict_int,
                                             truncate_postal_code)
from care_density.functions.requests import percent_decode, target_fields

INT_CASES = [
    (None, None), ("", None), ("0", 0), ("N/A", None), ("12.5", None), ("1,024", None),
    (" 14", 14), ("45 ", 45), ("\t7\n", 7), ("-3", -3), ("+8", 8), ("2147483648", None),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("-2147483649", None),
    ("０", None), ("000000000000012", 12), ("1 2", None), ("--1", None), ("+", None),
]


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int, text) == expected


@pytest.mark.parametrize("text,letter,digit", [
    ("Cardiology", True, False), ("cardiology", True, False), (" Cardiology", False, False),
    ("207X00000X", False, True), ("9AB", False, True), ("K1A0B", True, False), ("", False, False),
    ("Émergency", False, False),
])
def test_first_character_rules(spark, text, letter, digit):
    assert _one(spark, starts_with_ascii_letter, text) is letter
    assert _one(spark, starts_with_ascii_digit, text) is digit


@pytest.mark.parametrize("text,expected", [
    ("925211234", "92521"), ("92521-1234", "92521"), ("501", "501"), (" 92521", " 9252"),
    (None, None)])
def test_truncate_postal_code(spark, text, expected):
    assert _one(spark, truncate_postal_code, text) == expected


def test_float_text(spark):
    assert _one(spark, float_text, -117.39, "float") == "-117.39"
    assert _one(spark, float_text, 33.5, "float") == "33.5"


@pytest.mark.parametrize("path,route,zipcode,specialty", [
    ("/1a&92521", "1a", "92521", None),
    ("/1b&92521&Cardiology", "1b", "92521&Cardiology", None),
    ("/2a&92521&Internal%20Medicine", "2a", "92521", "Internal%20Medicine"),
    ("/2b&92521&", "2b", "92521", ""),
    ("/2a&92521", "2a", None, None),
    ("/2b&&x&y", "2b", "", "x&y"),
    ("/3c&92521", None, None, None),
    ("/favicon.ico", None, None, None),
    ("/", None, None, None),
    ("/1a&", "1a", "", None),
])
def test_target_fields(spark, path, route, zipcode, specialty):
    df = spark.createDataFrame([(path,)], "path string")
    r, z, s = target_fields(F.col("path"))
    row = df.select(r.alias("r"), z.alias("z"), s.alias("s")).first()
    assert (row["r"], row["z"], row["s"]) == (route, zipcode, specialty)


@pytest.mark.parametrize("text,expected", [
    ("Family%20Medicine", "Family Medicine"), ("A+B", "A+B"), ("%C3%A9t%C3%A9", "été"),
    ("100%", "100%"), ("%zz", "%zz"), ("%E9", None), ("Obstetrics%20%26%20Gynecology",
                                                      "Obstetrics & Gynecology"),
    ("plain", "plain"),
])
def test_percent_decode(spark, text, expected):
    assert _one(spark, percent_decode, text) == expected


def test_whole_values_end_at_the_end_of_the_text(spark):
    """Made-up values with a line end behind them."""
    from care_density.functions.geo import grid_cell
    from care_density.functions.requests import percent_decode
    from care_density.plans.quality import postal_code_form
    df = spark.createDataFrame([("92521\n", "%EF%BF%BD", 1e10), ("92521", "�%FF", -1.5)],
                               "code string, path string, x double")
    rows = df.select(postal_code_form(F.col("code")), percent_decode(F.col("path")),
                     grid_cell(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [("other", "�", None), ("five_digit", None, -2)]
