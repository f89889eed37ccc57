"""Edge cases of the shared column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.functions.numbers import decimal_text, parse_number, round_half_even_2, round_half_up
from meterline.functions.text import mentions_keyword, word_tokens
from meterline.functions.times import parse_timestamp
from meterline.operators.geo import grid_label


def one(spark, column, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(column.alias("y")).first()["y"]


@pytest.mark.parametrize("value, expected", [(2.675, 2.67), (0.125, 0.12), (0.025, 0.03),
                                             (-2.105, -2.1), (33.333333, 33.33), (-0.001, 0.0)])
def test_round_half_even_on_binary_value(spark, value, expected):
    got = one(spark, round_half_even_2(F.col("x")), value, "double")
    assert got == expected and str(got) == str(expected)


@pytest.mark.parametrize("value, expected", [(100.0, "100"), (12.5, "12.5"), (0.0, "0"),
                                             (-2.1, "-2.1"), (0.83, "0.83")])
def test_decimal_text(spark, value, expected):
    assert one(spark, decimal_text(F.col("x")), value, "double") == expected


@pytest.mark.parametrize("text, expected", [("1", 1.0), (" -2.5e1 ", -25.0), (".5", 0.5),
                                            ("5.", 5.0), ("+3", 3.0), ("1d", None), ("NaN", None),
                                            ("inf", None), ("", None), ("1,5", None),
                                            ("x", None), ("0x10", None), (None, None)])
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number(F.col("x")), text, "string") == expected


@pytest.mark.parametrize("text, expected", [
    ("2013-01-06 11:30:00", dt.datetime(2013, 1, 6, 11, 30)),
    ("2013-02-30 11:30:00", None), ("2013-01-06 24:00:00", None),
    ("2013-01-06 11:30:60", None), ("2013-01-06T11:30:00", None), ("06-01-2013 11:30:00", None),
    ("", None)])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp(F.col("x")), text, "string") == expected


@pytest.mark.parametrize("lat, lon, label", [(40.7505, -73.9951, "40.751_-73.995"),
                                             (40.75, -74.0, "40.75_-74.0"),
                                             (40.7540, -73.99999, "40.754_-74.0"),
                                             (-0.0001, 0.0004, "0.0_0.0")])
def test_grid_label(spark, lat, lon, label):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    got = df.select(grid_label(round_half_up(F.col("lat"), 3), round_half_up(F.col("lon"), 3))).first()[0]
    assert got == label


@pytest.mark.parametrize("text, hit", [("#Data rocks", True), ("DATA, now", True),
                                       ("data||science", True), ("database", False),
                                       ("metadata", False), ("#dataviz", False), ("data_x", False),
                                       ("ödata", False), ("data❤️", True), (None, False)])
def test_keyword_whole_word(spark, text, hit):
    assert one(spark, mentions_keyword(F.col("x"), ["data"]), text, "string") is hit


def test_tokens(spark):
    line = "  time-again café 42 北京 a b\tX "
    assert one(spark, word_tokens(F.col("x")), line, "string") == ["TIMEAGAIN", "CAF", "AB", "X"]
