"""Small tables full of awkward rows. Every report, line and score here is made up for the tests."""

import json
import math
import random

from blotter.schema import FIELDS
from blotter.sources.exports import HEADER
from blotter.sources.tables import SCHEMAS
from tests.support import add_parquet_file

DESCRIPTIONS_BY_CATEGORY = {
    "THEFT": ["bike taken", "wallet taken at the pier", "TAKEN: phone, phone, phone"],
    "NOISE": ["loud music", "loud dog at the pier", "music http://t.co/x &amp; drums"],
    "Theft": ["wallet lost", "bike lost"],
    "FIRE": ["smoke in the café", "bin on fire"],
    "": ["form_7b filed"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "???",
    "the THE t c",
    "ÄÖÜ 看板 🚲",
    "\uffee",
    "bike " * 3_000,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-03-31 02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-1-1 10:00:00",
    "2024-01-01T10:00:00",
    "1582-10-10 10:00:00",
    "0000-01-01 10:00:00",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 90.0]


def generate_report(rng, edge_case_rate=0.15):
    """Generate a report in which each field is an edge case with the given probability."""

    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    category = rng.choices(list(DESCRIPTIONS_BY_CATEGORY), [8, 5, 2, 2, 1])[0]
    at_front_desk = rng.random() < 1 / 3
    day = f"202{rng.randrange(4)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return {
        "dates": maybe_edge_case(
            f"{day} {rng.randrange(24):02}:{rng.choice('03')}0:07", EDGE_CASE_DATES
        ),
        "category": maybe_edge_case(
            category, [None, None, "NOISE", "THEFT ", f"ODD {rng.randrange(9)}"]
        ),
        "descript": maybe_edge_case(
            rng.choice(DESCRIPTIONS_BY_CATEGORY[category]), EDGE_CASE_TEXTS
        ),
        "day_of_week": maybe_edge_case(
            rng.choice(["Monday", "Friday"]), [None, "", "friday", "Mon"]
        ),
        "pd_district": maybe_edge_case(
            rng.choice(["ASHQUAY", "IVYSTRAND"]), [None, "", "Ashquay"]
        ),
        "resolution": maybe_edge_case(
            "OPEN", [None, 'HELD, "CHARGED"', "🚲", "\uffee", "back\\slash"]
        ),
        "address": (
            "FRONT DESK"
            if at_front_desk
            else maybe_edge_case(f"{rng.randrange(60)} ELM", [None])
        ),
        "x": (
            1.5
            if at_front_desk
            else maybe_edge_case(rng.uniform(0, 4), EDGE_CASE_NUMBERS)
        ),
        "y": (
            2.5
            if at_front_desk
            else maybe_edge_case(rng.uniform(0, 4), EDGE_CASE_NUMBERS)
        ),
    }


def envelope(reports):
    """Serialize reports as a feed payload. JSON has no NaN or infinity, so they become strings."""

    def to_json_value(value):
        return (
            str(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    records = [
        {name: to_json_value(report.get(column)) for name, column in FIELDS.items()}
        for report in reports
    ]
    return json.dumps(dict(enumerate(records)))


def write_edge_case_tables(data_dir):
    """Write all six tables with edge-case rows in random order, using two files per table."""
    rng = random.Random(7)
    tables = {
        "incidents": [
            {"incident_id": 3 * n - 50, **generate_report(rng)} for n in range(1_203)
        ],
        "feed_lines": _generate_feed_lines(rng),
        "export_lines": _generate_export_lines(rng),
        "score_sheets": _generate_score_sheets(),
        "past_predictions": _generate_past_predictions(rng),
        "start_centres": [
            {"centre_id": centre_id, "x": x, "y": y}
            for centre_id, x, y in [
                (7, 1, 1),
                (-2, 1, 1),
                (2**40, 3, 3),
                (9, 1, 3),
                (5, -900, 0),
            ]
        ],
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        add_parquet_file(data_dir, table, rows[::2])
        add_parquet_file(data_dir, table, rows[1::2])


def write_minimal_tables(data_dir):
    """Write minimal tables with no words, one location, one category and no valid timestamps."""
    report = {"category": "THEFT", "descript": "???", "x": 2.0, "address": "FRONT DESK"}
    incidents = [{"incident_id": n, **report} for n in range(9)] + [
        {"incident_id": 9, "y": 1.0}
    ]
    add_parquet_file(
        data_dir, "incidents", [*incidents, {"incident_id": 10, "x": 2.0, "y": 1.0}]
    )
    payloads = [envelope([report] * 9), '{"0": {}}', None]
    lines = [
        {"line_id": n, "batch_id": n, "payload": text}
        for n, text in enumerate(payloads)
    ]
    add_parquet_file(data_dir, "feed_lines", lines)
    add_parquet_file(
        data_dir,
        "export_lines",
        [{"line_id": 1, "file_name": "a", "raw_line": "," * 8}],
    )
    add_parquet_file(
        data_dir, "score_sheets", [{"sheet_id": 1, "csv_text": "unknown\n1"}]
    )
    prediction_without_codes = {"prediction_id": 1, "batch_id": 1, "model_name": "lr"}
    add_parquet_file(data_dir, "past_predictions", [prediction_without_codes])
    add_parquet_file(data_dir, "start_centres", [{"centre_id": 0, "x": 0, "y": 0}])


def write_large_vocabulary_incidents(data_dir):
    """Write long incident descriptions with more frequent terms than the vocabulary size limit."""
    rng = random.Random(8)

    def generate_incident(incident_id):
        words = [f"w{word}" for word in rng.choices(range(12_000), k=1_500)]
        return {
            "incident_id": incident_id,
            "category": rng.choice("ABC"),
            "descript": " ".join(words),
        }

    add_parquet_file(data_dir, "incidents", map(generate_incident, range(150)))


def write_empty_tables(data_dir):
    """Write all six tables with no rows."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, [])


def _generate_feed_lines(rng):
    mistyped = {
        "Dates": 5,
        "Category": 5,
        "Descript": ["a"],
        "DayOfWeek": True,
        "PdDistrict": {},
    }
    mistyped |= {"resolution": "OPEN", "Address": None, "X": "1e1", "Y": True}
    batches = {
        -1: [envelope(generate_report(rng) for _ in range(n)) for n in (40, 1, 90)],
        3: [envelope({**generate_report(rng), "category": "THEFT"} for _ in range(40))],
        4: [
            "{}",
            None,
            "",
            " \t",
            "reset",
            "[]",
            "5",
            '{"0":null}',
            '{"0":{},"1":"busy"}',
            "{",
        ],
        2**40: [envelope(generate_report(rng) for _ in range(60)) for _ in range(4)],
        2
        ** 41: [
            json.dumps({"a:b": mistyped, "": {}}),
            envelope([generate_report(rng, 0)]),
        ],
    }
    flattened = [
        (batch_id, payload)
        for batch_id, payloads in batches.items()
        for payload in payloads
    ]
    lines = [
        {"line_id": n, "batch_id": b, "payload": text}
        for n, (b, text) in enumerate(flattened)
    ]
    return lines + lines[::3]


def _generate_export_lines(rng):
    def format_csv_field(value):
        text = "" if value is None else str(value).replace("\n", " ")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ",".join(map(format_csv_field, generate_report(rng).values()))
        for _ in range(300)
    ]
    lines += [
        HEADER,
        HEADER,
        None,
        "",
        " ",
        "a,b",
        "," * 9,
        ',,"open,,,,,,',
        ',,"a"b,,,,,,',
    ]
    lines += [
        ",,,,,,, 1.5 ,+.5e1",
        ",,,,,,,1e999,0x10",
        ",,,,,,,1d,1_0",
        "#,  a  ,,,,,,,",
    ]
    return [
        {"line_id": n, "file_name": f"{n % 2}.csv", "raw_line": s}
        for n, s in enumerate(lines)
    ]


def _generate_score_sheets():
    sheets = [
        None,
        "",
        "\n\r\n",
        "LogRegAcc,NaiveBayesAcc",
        "\nLogRecRe,LogRegAcc,LogRecRe,Note\r\n0.1, 0.2 ,0.3,x,surplus\r\n\r\n0.4\r\n,\r\n0.4",
        "logregacc, LogRegPre,RandomForestRe\n1,1,nan\n1,1,n/a\n1,1,1e-1\n1,1,inf\n \n",
    ]
    return [{"sheet_id": n, "csv_text": text} for n, text in enumerate(sheets)]


def _generate_past_predictions(rng):
    probabilities = [
        None,
        [],
        [math.nan, 1.0],
        [None, 1.0],
        [0.5, 0.5],
        [0.5, 0.5],
        [0.9, 0.1],
    ]
    rows = [
        {
            "prediction_id": 2 * n,
            "batch_id": min(n // 150, 2) if n < 500 else n,
            "model_name": rng.choices(["lr", "nb", "rf", "LR"], [5, 4, 3, 1])[0],
            "descript": rng.choice([None, "bike taken"]),
            "category": rng.choice([None, "THEFT"]),
            "label_code": rng.choice([None, 0, 0, 0, 1, 1, 2, 7]),
            "predicted_code": rng.choice([None, 0, 0, 0, 0, 1, 1, 2, 3]),
            "probability": rng.choice(probabilities),
        }
        for n in range(510)
    ]
    return rows + rows[::7]
