"""Test column expressions against Python's built-in arithmetic and parsers."""

import csv
import io
import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions.hashing import (
    MERSENNE_PRIME,
    key_to_digits,
    digits_mod,
    trailing_zeros,
)
from starsift.functions.numbers import parse_decimal
from starsift.functions.records import (
    parse_csv_fields,
    json_number,
    parse_json_object,
    json_string,
)
from starsift.functions.times import batch_end, format_utc, parse_utc
from tests.helpers import create_df

few_large_examples = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, data_type="string"):
    rows = create_df(spark, zip(values), f"x {data_type}").select(expression).collect()
    return [value for (value,) in rows]


@few_large_examples
@given(
    st.lists(st.text(max_size=60), min_size=20),
    st.sampled_from([5, 14323, MERSENNE_PRIME]),
)
def test_digits_mod_matches_big_integer_arithmetic(spark, keys, modulus):
    expected = [int.from_bytes(key.encode(), "big") % modulus for key in keys]
    assert (
        evaluate_expression(spark, digits_mod(key_to_digits("x"), modulus), keys)
        == expected
    )


def test_trailing_zeros(spark):
    assert evaluate_expression(
        spark, trailing_zeros(F.col("x")), [0, 1, 2, 12, 512], "int"
    ) == [0, 0, 1, 2, 9]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text(' ,"a\\é', max_size=5), min_size=1, max_size=5), min_size=20
    )
)
def test_parse_csv_fields_round_trips_quoted_values(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, parse_csv_fields(F.col("x")), buffer.getvalue().splitlines()
        )
        == records
    )


def test_parse_json_object_accepts_same_inputs_as_strict_parser(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=int), dict)
        except ValueError:
            return False

    # Corrupt a synthetic record at every position by truncation, deletion and insertion.
    valid = '{"id": "a\\u00e9", "n": -1.5e2, "skipped": {"list": [1, "b\\n", true]}, "z": null}'
    lines = [
        valid,
        "{'id': 'a'}",
        '{"n": NaN}',
        f"{valid},{valid}",
        f"{valid}]}}",
        "7",
        '""',
        "null",
    ]
    for position in range(len(valid) + 1):
        lines += [valid[:position], valid[:position] + valid[position + 1 :]]
        lines += [
            valid[:position] + char + valid[position:] for char in '"\\,:{}[]0x \t'
        ]
    accepted = evaluate_expression(
        spark, parse_json_object(F.col("x"), ["id", "n"]).isNotNull(), lines
    )
    assert [
        line for line, ok in zip(lines, accepted) if ok != is_json_object(line)
    ] == []


def test_json_value_types_are_preserved(spark):
    values = [
        '"4.5"',
        "4",
        "0.1",
        "1e2",
        "1e999",
        "true",
        "null",
        '"n/a"',
        "[4]",
        '{"v": 4}',
    ]
    lines = [f'{{"V": "other", "v": "earlier", "v": {value}}}' for value in values]
    value = parse_json_object(F.col("x"), ["v"])["v"]
    assert (
        evaluate_expression(spark, json_number(value), lines)
        == [4.5, 4.0, 0.1, 100.0] + [None] * 6
    )
    assert evaluate_expression(spark, json_string(value), lines) == [
        "4.5",
        *[None] * 6,
        "n/a",
        None,
        None,
    ]


def test_parse_decimal_accepts_only_decimal_notation(spark):
    inputs = [
        "1",
        "-.5",
        "+2.",
        "1E3",
        "1d",
        "0x10",
        "Infinity",
        "nan",
        "1e999",
        "1\n",
        " 1",
        "",
    ]
    assert (
        evaluate_expression(spark, parse_decimal(F.col("x")), inputs)
        == [1, -0.5, 2, 1000] + [None] * 8
    )


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    inputs = [
        "2018-03-11 02:30:09",
        "1969-12-31 23:59:50",
        "2016-02-29",
        "2018-02-29",
        "2018-1-1",
    ]
    timestamp = parse_utc(F.col("x"))
    assert evaluate_expression(spark, timestamp, inputs)[0] == datetime(
        2018, 3, 11, 2, 30, 9
    )
    batch_ends = [
        "2018-03-11 02:30:10",
        "1970-01-01 00:00:00",
        "2016-02-29 00:00:10",
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, format_utc(batch_end(timestamp)), inputs)
        == batch_ends
    )
