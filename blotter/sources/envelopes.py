"""Decode feed lines, each of which holds an envelope: a JSON object of incident records.

Parsing uses ``from_json``, which has two limitations here: it ignores trailing content after the
first value, and it does not distinguish ``5`` from ``"5"``. To work around them, the content of
every JSON string is prefixed, and the line is parsed as the first element of an array whose second
element is an unprefixed sentinel. The sentinel is only found in that position if the line contains
exactly one JSON value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import decimal_number, finite, parse_timestamp_ntz
from blotter.schema import COLUMNS, COORDINATES, FIELDS

LINE_KEY = ("batch_id", "line_id")
RECORD_KEY = ("line_id", "record_key")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "~"
_END_SENTINEL = "end"


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records from redelivered lines.

    Deduplication runs after decoding, so only the columns that a job selects are shuffled.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def with_envelope(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` into an ``envelope`` column, which is null for invalid lines.

    The other functions call this as needed. Call it directly only to cache and reuse the result.
    """
    if "envelope" in lines.columns:
        return lines

    def extract_envelope(parsed: Column) -> Column:
        is_single_value = (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), _END_SENTINEL
        )
        return F.when(is_single_value, _deduplicate_keys(F.get(parsed, 0)))

    def validate_records(envelope: Column) -> Column:
        return F.when(
            F.forall(F.map_values(envelope), lambda value: value.isNotNull()), envelope
        )

    parsed = _parse_with_sentinel(
        "map<string, map<string, string>>", f'{{"{_END_SENTINEL}": {{}}}}'
    )
    return lines.withColumn(
        "envelope",
        _evaluate_once(_evaluate_once(parsed, extract_envelope), validate_records),
    )


def decode_records(lines: DataFrame) -> DataFrame:
    """Return one typed row per record, with its ``record_key`` and its line's other columns.

    Fields are matched by exact name. Missing fields and values of the wrong type become null.
    """
    return _with_typed_fields(_explode_records(lines))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode like ``decode_records``, but keep rejects and add a zero-based ``record_no`` per line.

    A line without records yields one row with a null ``record_key``. If the line is invalid,
    ``rejected`` holds its non-key columns, including the raw payload.
    """
    non_key_cols = [name for name in lines.columns if name not in LINE_KEY]
    rejected = F.when(F.isnull("envelope"), F.struct(*non_key_cols)).alias("rejected")
    parsed = with_envelope(lines).select(*LINE_KEY, rejected, "envelope")
    return _with_typed_fields(
        parsed.select(*LINE_KEY, "rejected", F.posexplode_outer("envelope")).select(
            *LINE_KEY,
            _extract_string(F.col("key")).alias("record_key"),
            F.coalesce("pos", F.lit(0)).alias("record_no"),
            "rejected",
            _deduplicate_keys(F.col("value")).alias("fields"),
        )
    )


def decode_records_by_position(lines: DataFrame) -> DataFrame:
    """Decode records with exactly nine fields, matching fields by position instead of name.

    Use this for producers without agreed field names. The timestamp stays a string, and the
    coordinates are cast to float.
    """
    columns = {}
    for position, column in enumerate(COLUMNS):
        value = F.get(F.map_values("fields"), position)
        is_number = column in COORDINATES
        columns[column] = (
            finite(_extract_number(value).cast("float"))
            if is_number
            else _extract_string(value)
        )
    complete_records = _explode_records(lines).filter(F.size("fields") == len(COLUMNS))
    return complete_records.withColumns(columns).drop("fields")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines without a valid envelope, with their raw payload and rejection ``reason``."""
    return with_reject_reason(
        with_envelope(lines).filter(F.col("envelope").isNull()).drop("envelope")
    )


def with_reject_reason(invalid_lines: DataFrame) -> DataFrame:
    """Add the first matching rejection ``reason`` to lines without a valid envelope."""
    is_valid_json = _evaluate_once(
        _parse_with_sentinel("string", f'"{_END_SENTINEL}"'),
        lambda parsed: (F.size(parsed) == 2) & (F.get(parsed, 1) == _END_SENTINEL),
    )
    payload = F.coalesce("payload", F.lit(""))
    reason = (
        F.when(payload.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(~F.coalesce(is_valid_json, F.lit(False)), "bad_json")
        .when(~payload.rlike(r"\A[ \t\r\n]*+\{"), "not_object")
        .otherwise("bad_record")
    )
    return invalid_lines.withColumn("reason", reason)


def field_quality(
    lines: DataFrame, group_cols: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Count missing values and values that fail type conversion, per group and field."""
    status_exprs = [
        F.when(F.isnull(_get_field(name)), "missing").when(
            F.isnull(_get_typed_field(name)), "invalid"
        )
        for name in FIELDS
    ]
    records = _explode_records(lines).withColumns(
        dict(zip(FIELDS, status_exprs, strict=True))
    )
    records = deduplicate_records(records.drop("fields"))
    field_stats = []
    for name in FIELDS:
        field_stats.append(
            F.struct(
                F.lit(name).alias("field_name"),
                F.count("*").alias("n_records"),
                F.count_if(F.col(name) == "missing").alias("n_missing"),
                F.count_if(F.col(name) == "invalid").alias("n_invalid"),
            )
        )
    group_stats = records.groupBy(*group_cols).agg(
        F.array(*field_stats).alias("figures")
    )
    return group_stats.select(*group_cols, F.inline("figures"))


def _explode_records(lines: DataFrame) -> DataFrame:
    passthrough_cols = [
        name for name in lines.columns if name not in ("payload", "envelope")
    ]
    # Exploding the column directly would make Spark add a filter that parses every line again.
    records = with_envelope(lines).select(
        *passthrough_cols, F.inline(F.map_entries("envelope"))
    )
    return records.select(
        *passthrough_cols,
        _extract_string(F.col("key")).alias("record_key"),
        _deduplicate_keys(F.col("value")).alias("fields"),
    )


def _with_typed_fields(records: DataFrame) -> DataFrame:
    typed_cols = {column: _get_typed_field(name) for name, column in FIELDS.items()}
    return records.withColumns(typed_cols).drop("fields")


def _parse_with_sentinel(element_type: str, sentinel: str) -> Column:
    prefixed = F.regexp_replace("payload", _JSON_STRING, f'"{_STRING_PREFIX}$1')
    json_array = F.concat(F.lit("["), prefixed, F.lit(f",{sentinel}]"))
    return F.from_json(json_array, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _deduplicate_keys(json_map: Column) -> Column:
    """Deduplicate a parsed JSON object's keys, keeping each key's first position and last value."""
    keys = F.map_keys(json_map)
    values = F.map_values(json_map)

    def merge_duplicates(entries: Column) -> Column:
        def get_boundary_positions(offset: int) -> Column:
            def is_key_boundary(entry: Column, index: Column) -> Column:
                return ~F.get(entries, index + offset)["key"].eqNullSafe(entry["key"])

            return F.filter(entries, is_key_boundary)["at"]

        position_pairs = F.zip_with(
            get_boundary_positions(-1),
            get_boundary_positions(1),
            lambda first, last: F.array(first, last),
        )
        unique_entries = F.transform(
            F.sort_array(position_pairs),
            lambda pair: F.struct(keys[pair[0]], values[pair[1]]),
        )
        return F.map_from_entries(unique_entries)

    indexed_keys = F.transform(
        keys, lambda key, index: F.struct(key.alias("key"), index.alias("at"))
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(
        has_duplicates, _evaluate_once(F.sort_array(indexed_keys), merge_duplicates)
    ).otherwise(json_map)


def _get_field(name: str) -> Column:
    return F.col("fields")[_STRING_PREFIX + name]


def _get_typed_field(name: str) -> Column:
    if FIELDS[name] in COORDINATES:
        return _extract_number(_get_field(name))
    text = _extract_string(_get_field(name))
    return parse_timestamp_ntz(text) if FIELDS[name] == "dates" else text


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))


def _extract_number(value: Column) -> Column:
    return decimal_number(F.coalesce(_extract_string(value), value))
