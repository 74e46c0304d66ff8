"""Boundary-value tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from sparkroster.functions import json_values, numbers, text, times
from sparkroster.rules import Bands
from sparkroster.sources.storage import create_small_df
from tests.support.compare import collect_rows
from tests.support.rows import INFINITY, NAN, at

VALUE = "value"


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Provide a function that evaluates an expression on each value, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, sql_type="string"):
        df = create_small_df(
            session, [(value,) for value in values], f"{VALUE} {sql_type}"
        )
        return [
            result for (result,) in collect_rows(df.select(expression(F.col(VALUE))))
        ]

    return evaluate_expression


def test_integers_are_parsed_strictly(evaluate):
    valid = {"7": 7, "07": 7, " +5\t": 5, "-2147483648": -(2**31)}
    invalid = ["2147483648", "4.0", "1e2", "L4", "1 2", "\x005", "٣", "", None]
    assert evaluate(text.parse_integer, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_dates_are_parsed_strictly(evaluate):
    valid = {"2020-02-29": date(2020, 2, 29), " 0001-01-01 ": date.min}
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2021-2-3",
        "2021",
        "2021-02-03 x",
        "2021-02-03\n",
        None,
    ]
    assert evaluate(text.parse_iso_date, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_timestamps_are_parsed_strictly_as_utc(evaluate):
    valid = {
        "2026-01-01T00:00:00": at(),
        "2026-01-01T00:00:00.000001": at(microseconds=1),
    }
    invalid = [
        "2026-01-01T24:00:00",
        "2026-01-01 00:00:00",
        "2026-01-01T00:00:00+01:00",
    ]
    assert evaluate(text.parse_utc_time, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_calendar_fields_use_utc_before_and_after_epoch(evaluate):
    def format_fields(timestamp):
        extractors = (
            times.utc_date,
            times.utc_weekday,
            times.utc_hour,
            times.utc_minute,
        )
        return F.concat_ws(
            " ", *(extract(timestamp) for extract in (*extractors, times.utc_second))
        )

    timestamps = [
        at(hours=20, seconds=61.9),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    ]
    assert evaluate(format_fields, timestamps, "timestamp") == [
        "2026-01-01 Thu 20 1 1",
        "1969-12-31 Wed 23 59 59",
    ]


def test_json_integers_are_parsed_strictly(evaluate):
    def extract_integer(line):
        fields = json_values.extract_object_fields(
            json_values.parse_with_checksum(line), line, ["n"]
        )
        return json_values.json_integer(fields["n"])

    schema_mismatches = ['{"n": 5.0}', '{"n": "5"}', '{"N": 5}', f'{{"n": {2**63}}}']
    malformed = ["{'n': 5}", '{"n": 5} x', '{"n": 5}, 0]', '[{"n": 5}]']
    assert (
        evaluate(extract_integer, ['{"n": 5}', *schema_mismatches, *malformed])
        == [5] + [None] * 8
    )


def test_band_lower_bounds_are_inclusive(evaluate):
    def assign_band(value):
        return numbers.band_label(value, Bands((10, 20), ("low", "middle", "high")))

    labels = evaluate(assign_band, [9.9, 10.0, 20.0, NAN, None], "double")
    assert labels == ["low", "middle", "high", "high", "high"]


def test_magnitude_bands_preserve_sort_order(evaluate):
    values = [
        -INFINITY,
        -3e38,
        -1.0,
        -1e-45,
        0.0,
        1e-45,
        0.5,
        1.0,
        60e3,
        61e3,
        3e38,
        INFINITY,
    ]
    bands = evaluate(numbers.magnitude_band, [*values, NAN], "float")
    assert bands[:-1] == sorted(set(bands))
    assert bands[-1] == bands[-2]


def test_array_median(evaluate):
    arrays = [[], [4.0], [9.0, 1.0], [9.0, 1.0, 2.0]]
    assert evaluate(numbers.array_median, arrays, "array<double>") == [
        None,
        4.0,
        5.0,
        2.0,
    ]
