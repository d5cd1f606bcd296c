"""Tests for parsing and formatting the line format. The malformed lines are synthetic."""

import math

import pytest
from pyspark.errors import PySparkException

from stationwatch import schemas
from stationwatch.functions.lines import FIELDS, format_line
from stationwatch.operators import parsing
from tests.support import (
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
)

VALID_INTEGERS = {
    "5": 5,
    "+05": 5,
    "-0": 0,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    "0" * 30 + "7": 7,
}
INVALID_INTEGERS = [
    "",
    " 5",
    "5 ",
    "5\n",
    "5.0",
    "1e1",
    "+",
    "+-5",
    "2147483648",
    "-2147483649",
    "\u0665",
]
VALID_NUMBERS = {
    "5": 5.0,
    "5.": 5.0,
    ".5": 0.5,
    "-52E-1": -5.2,
    "0x1p3": 8.0,
    "0X.8P+1f": 1.0,
    "1d": 1.0,
    "\t1.5F \x00": 1.5,
    "-9999": -9999.0,
    "1e999": math.inf,
    "-Infinity": -math.inf,
    "+NaN": math.nan,
}
INVALID_NUMBERS = [
    " ",
    ".",
    "e5",
    "1e",
    "0x1",
    "nan",
    "inf",
    "NaNd",
    "1_0",
    "1 0",
    "\u00a01",
    "1.2.3",
    "CLR",
]


def make_line_with_field(position: int, text: str) -> str:
    fields = line().split(",")
    fields[position] = text
    return ",".join(fields)


def messages(spark, values):
    return create_df(
        spark,
        [make_message(n, 0, "key", value) for n, value in enumerate(values)],
        schemas.MESSAGES_SCHEMA,
    )


def test_parses_all_valid_formats_for_each_field(spark):
    cases = [
        (make_line_with_field(position, text), name, value)
        for position, (name, data_type) in enumerate(FIELDS)
        for text, value in {
            "INT": VALID_INTEGERS,
            "DOUBLE": VALID_NUMBERS,
            "STRING": {"": "", " é": " é"},
        }[data_type].items()
    ]
    parsed_rows = (
        parsing.parse(messages(spark, [text for text, _, _ in cases]))
        .orderBy("msg_offset")
        .collect()
    )
    for row, (text, name, value) in zip(parsed_rows, cases, strict=True):
        assert repr(row[name]) == repr(value), text


def test_rejects_invalid_formats_with_reason_and_field_number(spark):
    invalid_by_type = {
        "INT": ("bad_integer", INVALID_INTEGERS),
        "DOUBLE": ("bad_number", INVALID_NUMBERS),
    }
    cases = [
        (make_line_with_field(position, text), invalid_by_type[data_type][0], position)
        for position, (_, data_type) in enumerate(FIELDS[1:], 1)
        for text in invalid_by_type[data_type][1]
    ]
    messages_df = messages(spark, [text for text, _, _ in cases])
    assert set(
        collect_sorted_rows(
            parsing.get_rejected_messages(messages_df),
            "msg_value",
            "reason",
            "field_no",
        )
    ) == set(cases)
    assert parsing.parse(messages_df).isEmpty()


def test_reports_first_applicable_rejection_reason(spark):
    line_with_two_errors = make_line_with_field(5, "").replace(",270,", ",west,")
    values = [
        None,
        "",
        make_line_with_field(12, ""),
        make_line_with_field(12, ",,"),
        make_line_with_field(12, ",x"),
        line_with_two_errors,
    ]
    assert collect_sorted_rows(
        parsing.get_rejected_messages(messages(spark, values)),
        "msg_offset",
        "reason",
        "field_no",
    ) == [
        (0, "null_value", None),
        (1, "too_few_fields", None),
        (2, "too_few_fields", None),
        (3, "too_few_fields", None),
        (4, "bad_number", 12),
        (5, "bad_number", 5),
    ]


def test_preserves_raw_text_and_does_not_validate_ranges(spark):
    row = parsing.parse(
        messages(spark, ["A,2008,2,+30,24,1,2,3,999,5,6, 0.50,8,more,"])
    ).first()
    assert (row.date, row.hour, row.wind_direction, row.reading_time) == (
        "2008-2-+30",
        24,
        999,
        None,
    )
    assert (row.sky_condition_text, row.one_hour_precip, row.six_hour_precip) == (
        " 0.50",
        0.5,
        8.0,
    )


def test_validates_very_long_fields(spark):
    digits = "0" * 20_000
    values = [
        make_line_with_field(5, digits + "1"),
        make_line_with_field(5, digits + "x"),
        make_line_with_field(8, digits + "x"),
    ]
    assert collect_sorted_rows(
        parsing.parse(messages(spark, values)), "msg_offset", "temperature"
    ) == [(0, 1.0)]


def test_strict_mode_raises_with_position_of_malformed_message(spark):
    assert parsing.parse(messages(spark, [line()]), strict=True).count() == 1
    with pytest.raises(
        PySparkException, match="weather.rawdata, partition 0, offset 1"
    ):
        parsing.get_rejected_messages(
            messages(spark, [line(), "broken"]), strict=True
        ).collect()


def test_format_and_parse_round_trip_preserves_values(spark):
    values = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        1e7,
        -9999.0,
        math.nan,
        -math.inf,
    ]
    readings_df = create_df(
        spark,
        [make_reading("A", hour, value) for hour, value in enumerate(values)],
        schemas.READINGS_SCHEMA,
    )
    parsed_df = parsing.parse(readings_df.select(format_line().alias("msg_value")))
    assert repr(collect_sorted_rows(parsed_df, "hour", "temperature")) == repr(
        list(enumerate(values))
    )
