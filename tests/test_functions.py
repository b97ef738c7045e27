"""Tests for column expressions: timestamp and number parsing, tokenization and split buckets."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import (
    decimal_number,
    finite,
    parse_timestamp_ntz,
    time_of_day,
)
from blotter.functions.splitting import split_bucket
from blotter.functions.text import tokens


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parse_timestamp_ntz_requires_valid_time_and_exact_format(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-29 10:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00": None,
        "2024-01-01 10:00:00.5": None,
        "2024-01-01 10:00:00\n": None,
        "２０２４-01-01 10:00:00": None,
        None: None,
    }
    assert evaluate(spark, parse_timestamp_ntz(F.col("value")), cases) == list(
        cases.values()
    )


def test_time_of_day_preserves_time_in_dst_gap(spark):
    berlin_dst_gap_time = "2024-03-31 02:30:59"
    expression = time_of_day(parse_timestamp_ntz(F.col("value")))
    assert evaluate(spark, expression, [berlin_dst_gap_time]) == ["02:30"]


def test_decimal_number_is_stricter_than_cast(spark):
    cases = {" -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1e-2": 0.01}
    invalid_values = [
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "\t1",
        None,
    ]
    cases |= dict.fromkeys(invalid_values)
    assert evaluate(spark, decimal_number(F.col("value")), cases) == list(
        cases.values()
    )


def test_finite(spark):
    values = [1e308, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, finite(F.col("value")), values, "double")
        == [1e308] + [None] * 4
    )


def test_tokens_extracts_ascii_words_after_lowercasing(spark):
    kelvin_sign = "\u212a"
    texts = ["A/B, don't x_y café $20", f"THE {kelvin_sign}EY OF THEM", "", "?!", None]
    assert evaluate(spark, tokens("value"), texts) == [
        ["a", "b", "don", "x_y", "caf", "20"],
        ["key", "of", "them"],
        [],
        [],
        [],
    ]


def test_rejects_stop_word_that_is_not_a_valid_token(spark):
    with pytest.raises(ValueError, match="never be a token"):
        tokens("value", ["don't"])


def test_split_bucket_depends_only_on_key(spark):
    keys = [(-5, "0"), (2**62, "a:b"), (0, "")]
    df = spark.createDataFrame(keys, "line_id bigint, record_key string")
    digests = [
        hashlib.md5(f"100:{line}:{record}".encode()).hexdigest()
        for line, record in keys
    ]
    actual = [bucket for (bucket,) in df.select(split_bucket(df.columns)).collect()]
    assert actual == [int(digest[:8], 16) % 100 for digest in digests]
