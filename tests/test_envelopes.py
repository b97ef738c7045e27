"""Decoding feed lines. All lines are made up for the tests, and many are broken on purpose."""

import json
import random

import numpy as np
import pytest

from blotter.schema import TEXT_COLUMNS
from blotter.sources.envelopes import (
    decode_records,
    decode_records_by_position,
    field_quality,
    rejected_lines,
)
from blotter.storage import create_small_df
from tests.awkward_tables import envelope, generate_report
from tests.support import collect_sorted_tuples


def make_feed_df(spark, payloads):
    rows = [(n, 0, payload) for n, payload in enumerate(payloads)]
    return create_small_df(
        spark, rows, "line_id bigint, batch_id bigint, payload string"
    )


def reference_reject_reason(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if not (payload or "").strip(" \t\r\n"):
        return "blank"
    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(value, dict):
        return "not_object"
    return (
        None
        if all(isinstance(record, dict) for record in value.values())
        else "bad_record"
    )


@pytest.fixture(scope="module")
def damaged_lines():
    rng = random.Random(1)
    edge_case_record = {
        "Descript": 'say "hi" \\',
        "X": [1, {"k": None}],
        "Category": 1e30,
    }
    nested = json.dumps({"a": edge_case_record, "b": {}})
    lines = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"end":{}}]',
        '{},"end"]',
        "{}]",
        "null",
        '"x"',
    ]
    lines += [
        "{'0': {}}",
        '{"0": {"X": NaN}}',
        '{"0": {"X": 01}}',
        '{"0": {},}',
        '{"0": ""}',
    ]
    lines += [
        "\ufeff{}",
        " {}\n",
        '{"0": {"Descript": "a\tb"}}',
        '{"0": {"X": {"k": 1, "k": 2}}}',
    ]
    for _ in range(4_000):
        text = rng.choice([nested, envelope([generate_report(rng, 0)] * 2)])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'"\\{}[],: 0e-\n'])
            n_removed = rng.randrange(3)
            text = text[:pos] + inserted + text[pos + n_removed :]
        lines.append(text)
    return lines


def test_rejected_lines_match_strict_json_parser(spark, damaged_lines):
    reasons = [
        (n, reference_reject_reason(line)) for n, line in enumerate(damaged_lines)
    ]
    rejected_df = rejected_lines(make_feed_df(spark, damaged_lines)).select(
        "line_id", "reason"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (n, reason) for n, reason in reasons if reason
    ]


def test_decoded_records_match_strict_json_parser(spark, damaged_lines):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    expected = {
        (
            n,
            key,
            string_or_none(record.get("Category")),
            string_or_none(record.get("Descript")),
        )
        for n, line in enumerate(damaged_lines)
        if reference_reject_reason(line) is None
        for key, record in json.loads(line).items()
    }
    records_df = decode_records(make_feed_df(spark, damaged_lines))
    actual = collect_sorted_tuples(
        records_df.select("line_id", "record_key", "category", "descript")
    )
    assert len(actual) == len(expected) > 1_000
    assert set(actual) == expected


def test_duplicate_key_keeps_last_value(spark):
    line = '{"0": {"X": 1}, "1": {"X": 2, "Y": 5, "X": "3"}, "0": {"Y": 4}}'
    records_df = decode_records(make_feed_df(spark, [line])).select(
        "record_key", "x", "y"
    )
    assert collect_sorted_tuples(records_df) == [("0", None, 4.0), ("1", 3.0, 5.0)]


def test_positional_decoding_ignores_names_and_requires_nine_fields(spark):
    values = ["then", "THEFT", 7, None, "", "OPEN", "ELM ST", "0.1", 1e300]
    record = dict(zip("abcdefghi", values, strict=True))
    line = json.dumps({"nine": record, "ten": {**record, "j": 1}, "none": {}})
    records_df = decode_records_by_position(make_feed_df(spark, [line]))
    assert collect_sorted_tuples(
        records_df.select("record_key", *TEXT_COLUMNS, "x", "y")
    ) == [
        (
            "nine",
            "then",
            "THEFT",
            None,
            None,
            "",
            "OPEN",
            "ELM ST",
            float(np.float32(0.1)),
            None,
        )
    ]


def test_field_quality_distinguishes_missing_from_invalid(spark):
    records = [
        {"X": None, "Address": ""},
        {"X": "", "Address": 5},
        {"X": "1"},
        {"x": 1},
    ]
    quality_df = field_quality(
        make_feed_df(spark, [json.dumps(dict(enumerate(records)))])
    )
    assert collect_sorted_tuples(
        quality_df.filter("field_name IN ('X', 'Address')")
    ) == [
        (0, "Address", 4, 2, 1),
        (0, "X", 4, 2, 1),
    ]


def test_long_line_with_escapes_is_not_truncated(spark):
    text = 'a"\\\n' * 200_000
    line = json.dumps({"0": {"Descript": text}})
    lines_df = make_feed_df(spark, [line, line[:-4]])
    assert collect_sorted_tuples(decode_records(lines_df).select("descript")) == [
        (text,)
    ]
    assert collect_sorted_tuples(
        rejected_lines(lines_df).select("line_id", "reason")
    ) == [(1, "bad_json")]
