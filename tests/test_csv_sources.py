"""CSV exports and score sheets. All lines are made up for the tests, and many are broken."""

import csv
import io
import random

from blotter.schema import TEXT_COLUMNS
from blotter.sources.exports import (
    HEADER,
    parse_export_records,
    get_export_rejects,
    read_export_lines,
)
from blotter.sources.score_sheets import (
    read_score_sheets,
    unpivot_score_sheets,
    write_score_sheet,
)
from blotter.storage import create_small_df
from tests.support import collect_sorted_tuples


def make_export_df(spark, raw_lines):
    return create_small_df(
        spark, enumerate(raw_lines), "line_id bigint, raw_line string"
    )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(2)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🚲",
        "\x00",
        "\r",
        "\ufeff",
    ]
    expected, lines = [], []
    for line_id in range(3_000):
        fields = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(9)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
        expected.append((line_id, *(field or None for field in fields[1:7])))
    actual_df = parse_export_records(make_export_df(spark, lines)).select(
        "line_id", *TEXT_COLUMNS[1:]
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_every_line_is_loaded_skipped_or_rejected(spark):
    lines_df = make_export_df(
        spark,
        [
            HEADER,
            None,
            "",
            "x,,,,,,,y,z",
            "a,b",
            "," * 9,
            ',,"open,,,,,,',
            ',,a"b,,,,,,',
        ],
    )
    assert collect_sorted_tuples(
        parse_export_records(lines_df).select("line_id", "dates", "x")
    ) == [(3, None, None)]
    assert collect_sorted_tuples(
        get_export_rejects(lines_df).select("line_id", "reason")
    ) == [
        (4, "field_count"),
        (5, "field_count"),
        (6, "bad_quoting"),
        (7, "bad_quoting"),
    ]


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    line = ',,"' + 'a""' * 100_000 + '",,,,,,'
    assert collect_sorted_tuples(
        parse_export_records(make_export_df(spark, [line])).select("descript")
    ) == [('a"' * 100_000,)]


def test_line_ids_increase_within_files_split_across_partitions(spark, tmp_path):
    line_counts = {"a.csv": 4_000, "b.csv": 3, "c.csv": 700}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\r\n" for n in range(count)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines_df = read_export_lines(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    actual = collect_sorted_tuples(lines_df.select("file_name", "line_id", "raw_line"))
    assert len({row[:2] for row in actual}) == len(actual)
    assert [text for *_, text in actual] == [
        str(n) for count in line_counts.values() for n in range(count)
    ]


def test_score_sheet_round_trips(spark, output):
    runs = [
        (2, "lr", 0.5, 1e-5, None),
        (1, "lr", 0.1, 0.2, 0.3),
        (1, "rf", 0.4, None, 1.0),
    ]
    schema = "run_no int, model_name string, accuracy double, precision double, recall double"
    write_score_sheet(create_small_df(spark, runs, schema), output, "sheet")
    assert collect_sorted_tuples(
        unpivot_score_sheets(read_score_sheets(spark, f"{output}/sheet")).drop(
            "sheet_id"
        )
    ) == [
        (1, "lr", "accuracy", 0.1),
        (1, "lr", "precision", 0.2),
        (1, "lr", "recall", 0.3),
        (1, "rf", "accuracy", 0.4),
        (1, "rf", "recall", 1.0),
        (2, "lr", "accuracy", 0.5),
        (2, "lr", "precision", 1e-5),
    ]
