"""Test column expressions against Python's standard library, using synthetic malformed input."""

import csv
import json
import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.builders import frame
from tillcast.functions import amounts, csv_text, dates
from tillcast.functions.lists import split_items
from tillcast.operators.requests import parse_requests
from tillcast.schema import REQUEST_FIELDS


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


def test_amounts_match_decimal_half_up_rounding(session):
    rng = random.Random(1)
    ties = [
        (rng.randrange(10 ** rng.randint(1, 10)) + 0.5) / scale
        for scale in (1, 100)
        for _ in range(2000)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    numbers = (
        [sign * number for number in ties + near_ties for sign in (1, -1)]
        + odd_rows.QUANTITIES
        + odd_rows.PRICES
    )

    def round_half_up(number, decimals):
        if number is None or not abs(number) < 1e15:
            return None
        rounded = int(Decimal(repr(number)).scaleb(decimals).quantize(1, ROUND_HALF_UP))
        return rounded if abs(rounded) < 10**10 else None

    actual = (
        frame(session, zip(numbers), x="double")
        .select(amounts.units("x"), amounts.cents("x"))
        .collect()
    )
    assert actual == [
        (round_half_up(number, 0), round_half_up(number, 2)) for number in numbers
    ]


def test_truncated_units(session):
    cases = {
        2.5: 2,
        -2.9: -2,
        2147483647.5: 2147483647,
        2147483648.0: None,
        odd_rows.NAN: None,
        None: None,
    }
    actual = (
        frame(session, zip(cases), x="double")
        .select(amounts.truncated_units("x"))
        .collect()
    )
    assert actual == list(zip(cases.values()))


@pytest.mark.parametrize("decimals", [1, 2])
def test_percent_is_exact(session, decimals):
    pairs = [
        (part, whole)
        for part in range(-45, 46)
        for whole in (-4000, -7, 3, 800, 2000, 20000)
    ]
    pairs += [(10**13, 2 * 10**17 + offset) for offset in (-1, 0, 1)] + [
        (1, 0),
        (None, 1),
        (1, None),
    ]

    def exact_percent(part, whole):
        if part is None or not whole:
            return None
        scaled = Fraction(part * 10 ** (2 + decimals), whole)
        return Decimal(
            int(math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled))
        ).scaleb(-decimals)

    actual_df = frame(session, pairs, part="bigint", whole="bigint").select(
        amounts.percent("part", "whole", decimals)
    )
    assert actual_df.collect() == [(exact_percent(*pair),) for pair in pairs]


def test_each_dialect_parses_only_valid_dates(session):
    parts = [
        (a, b, year) for a in range(33) for b in range(33) for year in (1900, 2024)
    ]
    parts_by_text = {
        f"{a}{sep}{b:02}{sep}{year}": (a, b, year, sep)
        for a, b, year in parts
        for sep in "/-"
    }

    def date_or_none(year, month, day_of_month):
        try:
            return date(year, month, day_of_month)
        except ValueError:
            return None

    expected = [
        (
            date_or_none(year, b, a),
            date_or_none(year, a, b) if sep == "/" else None,
            date_or_none(year, b, a) or date_or_none(year, a, b),
        )
        for a, b, year, sep in parts_by_text.values()
    ]
    parsed_columns = (
        dates.parse_date("text", dialect)
        for dialect in ("day_first", "month_first", "mixed")
    )
    assert (
        frame(session, zip(parts_by_text), text="string")
        .select(*parsed_columns)
        .collect()
        == expected
    )


def test_malformed_dates_and_times_parse_to_null(session):
    valid_dates_df = frame(session, zip(odd_rows.DATES), text="string").filter(
        dates.parse_date("text").isNotNull()
    )
    assert [row.text for row in valid_dates_df.collect()] == [
        "1/2/2024",
        "01-02-2024",
        "1-2/2024",
        "29/2/2024",
    ]
    iso_dates_df = frame(session, zip(odd_rows.DATES), text="string").select(
        dates.parse_date("text", "year_first")
    )
    assert iso_dates_df.dropna().collect() == [(date(2024, 2, 1),)]
    hours_df = (
        frame(session, zip(odd_rows.TIMES), text="string")
        .select(dates.parse_hour("text"))
        .dropna()
    )
    assert hours_df.collect() == [(0,), (23,), (2,)]


def test_timestamp_in_dst_gap_is_not_shifted(session):
    df = frame(session, [("10/3/2024", "02:30:15")], day="string", time="string")
    timestamp = dates.parse_timestamp("day", "time")
    hour_starts = [dates.hour_start(timestamp), dates.parse_hour_start("day", "time")]
    actual = df.select(timestamp, dates.weekday_name(timestamp), *hour_starts).first()
    assert actual == (
        datetime(2024, 3, 10, 2, 30, 15),
        "Sunday",
        *[datetime(2024, 3, 10, 2)] * 2,
    )


def test_split_items_treats_separator_as_literal(spark):
    df = frame(spark, [("a|b||a",), ("",), (None,)], text="string")
    assert df.select(split_items("text", "|")).collect() == [
        (["a", "b", "", "a"],),
        ([""],),
        (None,),
    ]


def test_csv_parsing_matches_csv_module(session):
    rng = random.Random(2)
    lines = ["".join(rng.choices('a ,,""é', k=rng.randint(1, 9))) for _ in range(4000)]
    valid_csv_pattern = re.compile(r'(,("([^"]|"")*"|[^",]*))+')
    expected = [
        next(csv.reader([line])) if valid_csv_pattern.fullmatch("," + line) else None
        for line in lines
    ]
    fields = csv_text.split_raw_fields("line")
    values = F.transform(
        F.slice(fields, 1, csv_text.field_count(fields)), csv_text.unquoted
    )
    assert frame(session, zip(lines), line="string").select(values).collect() == list(
        zip(expected)
    )


def test_request_parsing_matches_json_module(session):
    rng = random.Random(3)
    bodies = list(odd_rows.REQUEST_BODIES)
    for _ in range(6000):
        body = list(rng.choice(odd_rows.REQUEST_BODIES[:9]))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body) + 1)
            body[position : position + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\ .-+e01n\x00\x0b']
            )
        bodies.append("".join(body))

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value):
        if isinstance(value, str) and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        ):
            value = float(value)
        return value if isinstance(value, float) and math.isfinite(value) else None

    def build_expected_row(body):
        try:
            document = json.loads(
                body or "", parse_constant=reject_constant, parse_int=float
            )
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return body, None, None, None, "not_an_object", None
        values = {name: parse_number(document.get(name)) for name in REQUEST_FIELDS}
        invalid_fields = (
            ",".join(name for name, value in values.items() if value is None) or None
        )
        error = invalid_fields and (
            "not_a_number" if document.keys() >= values.keys() else "missing_field"
        )
        return body, *values.values(), error, invalid_fields

    actual = parse_requests(
        frame(session, zip(bodies), request_body="string")
    ).collect()
    assert [row for row in actual if row != build_expected_row(row.request_body)] == []
