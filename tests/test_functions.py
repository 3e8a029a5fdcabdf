"""Tests for column expressions against known examples and pure Python reference implementations."""

import itertools
import re
import statistics
from datetime import date, datetime, timedelta

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql.functions import col, size

from nightyield.functions import dates, numbers, parsing
from tests.building import INF, NAN, evaluate

pytestmark = pytest.mark.usefixtures("spark")


def assert_rule_outputs(expr: Column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(expr, schema, cases))) == cases


def test_iso_date_accepts_only_valid_dates():
    # Synthetic, deliberately corrupted dates: substitute up to two characters of a valid date at every pair of positions.
    date_strings = {
        "2020-02-29",
        "2019-02-29",
        "0000-01-01",
        "0001-01-01",
        "2020-02-29 ",
        "2020-02-29\n",
        "2020-2-9",
        "",
    }
    for (i, j), replacements in itertools.product(
        itertools.combinations(range(10), 2), itertools.product("019-+ T\n٣", repeat=2)
    ):
        chars = list("2020-02-19")
        chars[i], chars[j] = replacements
        date_strings.add("".join(chars))

    def parse_strict(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    assert_rule_outputs(
        parsing.iso_date(col("x")),
        "x string",
        {text: parse_strict(text) for text in date_strings} | {None: None},
    )


def test_parses_money():
    valid = {
        "$1,250.00": 1250,
        "$95.10": 95.1,
        " $95.00 ": 95,
        "120": 120,
        "-$20.00": -20,
        "$0.00": 0,
        "$ 5": 5,
    }
    invalid = [
        "",
        "$",
        "nan",
        "Infinity",
        "$1.2.3",
        "€120,00",
        "1e3",
        "$5.",
        "$.5",
        "+5",
        "5d",
        "$5.00\n",
        "9" * 400,
        None,
    ]
    assert_rule_outputs(
        parsing.money(col("x")), "x string", valid | dict.fromkeys(invalid)
    )


def test_parses_percentages_and_flags():
    assert_rule_outputs(
        parsing.percentage(col("x")),
        "x string",
        {"95%": 95, " 7.5 %": 7.5, "100": 100, "N/A": None, "$5": None},
    )
    assert_rule_outputs(
        parsing.flag(col("x")),
        "x string",
        {"t": 1, "f": 0, "T": None, "t ": None, None: None},
    )
    assert_rule_outputs(
        parsing.booked_flag(col("x")), "x string", {"t": 0, "f": 1, "F": None}
    )


def test_parse_integer_returns_null_for_fractions_and_overflow():
    cases = {
        "3": 3,
        " 3.00 ": 3,
        "-0": 0,
        "3.5": None,
        "3.": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_rule_outputs(parsing.parse_integer(col("x")), "x string", cases)
    assert_rule_outputs(
        parsing.parse_integer(col("x"), "int"), "x string", {"1.0": 1, str(2**31): None}
    )


def test_day_first_timestamps_ignore_session_time_zone():
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30, 5)
    invalid = [
        "31/02/2020 10:00:00",
        "1/2/2020 10:00:00",
        "01/02/2020 24:00:00",
        "01/02/2020 10:00:60",
        "01/02/2020",
    ]
    valid = {"04/11/2018 00:30:05": dst_gap_timestamp}
    assert_rule_outputs(
        parsing.parse_day_first_timestamp(col("x")),
        "x string",
        valid | dict.fromkeys(invalid),
    )
    assert_rule_outputs(
        dates.format_day_first_timestamp(col("x")),
        "x timestamp_ntz",
        {dst_gap_timestamp: "04/11/2018 00:30:05"},
    )


def test_parses_days_ago():
    valid = {
        "today": 0,
        "yesterday": 1,
        "a week ago": 7,
        "1 days ago": 1,
        "12 month ago": 360,
    }
    invalid = ["never", "2  days ago", "12345 days ago", "a year ago"]
    assert_rule_outputs(
        parsing.parse_days_ago(col("x")), "x string", valid | dict.fromkeys(invalid)
    )


def test_parses_list_items():
    cases = {
        '{Wifi,"Pots, pans", wifi ,,""}': ["wifi", "pots, pans"],
        "{}": [],
        "{": [],
        "Wifi": [],
        None: [],
    }
    assert_rule_outputs(
        parsing.parse_list_items(col("x"), "{}", '"'), "x string", cases
    )
    assert_rule_outputs(
        parsing.parse_list_items(col("x"), "[]", "'"),
        "x string",
        {"['Email', 'a, b']": ["email", "a, b"], "None": []},
    )


def test_whole_months_between_matches_dateutil_at_month_boundaries():
    month_starts = [
        date(2019, 12, 1),
        date(2020, 1, 1),
        date(2020, 3, 1),
        date(2020, 7, 1),
        date(2021, 3, 1),
    ]
    days = [
        start + timedelta(offset)
        for start in month_starts
        for offset in (-4, -3, -2, -1, 0, 14)
    ]
    deltas = {
        (day, anchor): relativedelta(anchor, day)
        for day, anchor in itertools.product(days, days)
    }
    cases = {
        pair: abs(delta.years * 12 + delta.months) for pair, delta in deltas.items()
    }
    assert_rule_outputs(
        dates.whole_months_between(col("d"), col("a")),
        "d date, a date",
        cases | {(None, days[0]): None},
    )


def test_weeks_start_on_monday():
    cases = {date(2020, 1, 5): date(2019, 12, 30), date(2020, 1, 6): date(2020, 1, 6)}
    assert_rule_outputs(dates.week_start(col("d")), "d date", cases)


def test_medians():
    triples = {
        triple: statistics.median(triple)
        for triple in itertools.product([1.0, 2.0, 5.0], repeat=3)
    }
    median = numbers.median_of_three(col("a"), col("b"), col("c"))
    assert_rule_outputs(
        median, "a double, b double, c double", triples | {(1.0, None, 2.0): None}
    )
    arrays = [[], [4.0], [1.0, 2.0], [1.0, 2.0, 9.0], [1.0, 2.0, 4.0, 9.0]]
    median = numbers.median_of_sorted(col("x"), size("x"))
    assert evaluate(median, "x array<double>", arrays) == [None, 4, 1.5, 2, 3]


def test_to_whole_nights_truncates_and_clamps():
    cases = {7.9: 7, -2.3: 0, NAN: 0, INF: 0, -INF: 0, None: 0, 1e12: 2**31 - 1}
    assert_rule_outputs(numbers.to_whole_nights(col("x")), "x double", cases)


def test_number_formatting():
    assert_rule_outputs(
        numbers.format_integer(col("x")),
        "x double",
        {2.5: "2", 3.5: "4", -0.3: "0", 1e20: "1" + "0" * 20},
    )
    cases = {1.5: "1.5", 12345678.9: "12345678.9", 1.25e-5: "0.0000125"}
    assert_rule_outputs(numbers.format_plain_decimal(col("x")), "x double", cases)


def test_property_bucket_and_luxury_flag():
    buckets = {
        "loft": "apartment",
        "villa": "house",
        "kezhan (china)": "other",
        "hostel": "serviced",
    }
    assert_rule_outputs(
        parsing.property_bucket(col("x")),
        "x string",
        buckets | {"yurt": "yurt", " loft": " loft", None: None},
    )
    assert_rule_outputs(
        parsing.luxury_flag(col("x")),
        "x string",
        {"luxury_moderate": 1, "strict": 0, None: 0},
    )
