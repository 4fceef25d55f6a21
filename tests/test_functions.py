import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castfold.functions import (
    build_lookup_url,
    clean_text,
    first_result,
    genres_array,
    genres_literal_array,
    is_json_object,
    parse_timestamp_ntz,
    result_count,
    strict_double_ok,
    strict_int_ok,
    strict_timestamp_ok,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_rules(spark):
    assert one(spark, clean_text, "Café 😀 a\\b\tc\r\nd;e") == "Caf  ab. c. d,e"
    assert one(spark, clean_text, "日本語") == ""
    assert one(spark, clean_text, None) is None
    assert one(spark, clean_text, " pad  case ") == " pad  case "


@settings(max_examples=40, deadline=None)
@given(st.text(max_size=40))
def test_clean_text_is_ascii_and_idempotent(spark, text):
    once = one(spark, clean_text, text)
    assert all(ord(ch) < 128 for ch in once)
    assert not any(ch in once for ch in "\t\r\n;\\")
    assert one(spark, clean_text, once) == once


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-04T22:30:00-07:00", dt.datetime(2021, 3, 4, 22, 30)),
        ("2021-03-04T22:30:00+05:30", dt.datetime(2021, 3, 4, 22, 30)),
        ("2021-03-04T22:30:00Z", dt.datetime(2021, 3, 4, 22, 30)),
        ("2021-03-04 22:30:00", dt.datetime(2021, 3, 4, 22, 30)),
        ("  2021-03-04  ", dt.datetime(2021, 3, 4)),
        ("0001-01-01", dt.datetime(1, 1, 1)),
        ("1500-06-01T00:00:00Z", dt.datetime(1500, 6, 1)),
        ("2021-02-30", None),
        ("2021-02-30 00:00:00", None),
        ("03/04/2021", None),
        ("2021-03-04T22:30", None),
        ("10000-01-01", None),
        ("junk", None),
        ("", None),
        ("2021-03-04T22:30:00+19:00", dt.datetime(2021, 3, 4, 22, 30)),
        ("2021-03-04 22:30:00-99:99", dt.datetime(2021, 3, 4, 22, 30)),
        ("2021-03-04T25:30:00Z", None),
        (" ", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp_ntz, text) == expected


def test_parse_timestamp_extra_format(spark):
    def fn(c):
        return parse_timestamp_ntz(c, ["MM/dd/yyyy"])

    assert one(spark, fn, "03/04/2021") == dt.datetime(2021, 3, 4)
    assert one(spark, fn, "13/45/2021") is None


def test_json_answers(spark):
    body = '\n\n{"resultCount": 9, "results": [{"collectionId": 1}, {"collectionId": 2}]}\n'
    assert one(spark, is_json_object, body) is True
    assert one(spark, is_json_object, '{"results": [{"a": 1') is False
    assert one(spark, is_json_object, "<html>503</html>") is False
    assert one(spark, is_json_object, "[1, 2]") is False
    assert one(spark, is_json_object, None) is False
    assert one(spark, is_json_object, '{"a": 1} trailing') is False
    assert one(spark, is_json_object, '{"a": 1}] trailing') is False
    assert one(spark, is_json_object, '{"a": 1}, 2] trailing') is False
    assert one(spark, is_json_object, '{"a": 1}, 2') is False
    assert one(spark, is_json_object, ' {"a": 1}\n\t ') is True
    assert one(spark, result_count, body) == 2
    assert one(spark, result_count, '{"results": []}') == 0
    assert one(spark, result_count, '{"resultCount": 1}') == 0
    assert one(spark, first_result, body) == '{"collectionId":1}'
    assert one(spark, first_result, '{"results": []}') is None


def test_genres(spark):
    assert one(spark, genres_array, '{"genres": ["A", "B, C"]}') == ["A", "B, C"]
    assert one(spark, genres_array, '{"genres": []}') == []
    assert one(spark, genres_array, '{"x": 1}') is None
    assert one(spark, genres_literal_array, '["A", "B, C"]') == ['"A"', ' "B', ' C"']
    assert one(spark, genres_literal_array, "[]") == []


@pytest.mark.parametrize(
    "text, int_ok, double_ok",
    [("12", True, True), ("-5", True, True), ("12.0", False, True), ("3000000000", False, True),
     ("abc", False, False), ("NaN", False, False), (None, True, True)],
)
def test_strict_casts(spark, text, int_ok, double_ok):
    assert one(spark, strict_int_ok, text) is int_ok
    assert one(spark, strict_double_ok, text) is double_ok


def test_strict_timestamp(spark):
    assert one(spark, strict_timestamp_ok, "2022-02-14T08:00:00Z") is True
    assert one(spark, strict_timestamp_ok, "yesterday") is False
    assert one(spark, strict_timestamp_ok, None) is True


def test_lookup_url(spark):
    assert one(spark, lambda c: build_lookup_url("https://h.invalid/lookup", c), "00123") == "https://h.invalid/lookup?id=00123"
    assert one(spark, lambda c: build_lookup_url("https://h.invalid/lookup", c), "a b&c") == "https://h.invalid/lookup?id=a+b%26c"
