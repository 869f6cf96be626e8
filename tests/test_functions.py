"""Tests for column functions. All malformed input is synthetic."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from bathecast.functions import calendar, numbers, text, times
from tests.support.rows import collect_records, table


def assert_function_outputs(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    result_df = table(
        spark, f"given {input_type}", [(value,) for value in cases]
    ).withColumn("got", function(F.col("given")))
    assert {row["given"]: row["got"] for row in collect_records(result_df)} == cases


def test_number_accepts_only_finite_decimal_notation(spark):
    valid_cases = {" 1.5\t": 1.5, "+.5": 0.5, "-2.": -2.0, "1E3": 1000.0, "007": 7.0}
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "inf",
        "7d",
        "1f",
        "0x1p3",
        "4,5",
        "1e999",
        "1 2",
        "--1",
        ".",
        "e5",
        "٣",
        "\x0b1",
        None,
    ]
    assert_function_outputs(
        spark, numbers.number, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_function_outputs(
        spark,
        lambda value: numbers.parse_numbers(F.array(value))[0],
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_decimal_comma_with_and_without_thousands_separators(spark):
    assert_function_outputs(
        spark,
        numbers.decimal_comma,
        {"1.234,5": None, "8.4": 8.4, "7,25": 7.25, "<0,5": None},
    )
    assert_function_outputs(
        spark,
        lambda value: numbers.decimal_comma(value, thousands_dots=True),
        {"1.234,5": 1234.5, "8.4": 84.0},
    )


def test_germ_count_uses_bound_of_censored_result(spark):
    cases = {
        ">2400": 2400.0,
        "<10": 10.0,
        "3,5": 3.5,
        "15 KBE": 15.0,
        "n.a.": None,
        "1.234,5": None,
        "-4": None,
    }
    assert_function_outputs(spark, numbers.germ_count, cases)


@pytest.mark.parametrize(
    ("rule", "signed", "minus_three"),
    [
        (numbers.plausible, False, None),
        (numbers.plausible, True, -3),
        (numbers.clipped, False, 0),
        (numbers.clipped, True, -3),
    ],
)
def test_cleaning_rules_for_negative_readings(spark, rule, signed, minus_three):
    assert_function_outputs(
        spark,
        lambda value: rule(value, signed),
        {-999.0: None, -3.0: minus_three, 0.0: 0.0, None: None},
        "double",
    )


def test_truth_value_parses_booleans(spark):
    cases = {
        " YES": True,
        "t": True,
        "0.5": True,
        "2": True,
        "No ": False,
        "0.49": False,
        "-1": False,
        "maybe": None,
    }
    assert_function_outputs(spark, numbers.truth_value, cases)


def test_sigmoid_saturates_without_overflowing(spark):
    assert_function_outputs(
        spark,
        numbers.sigmoid,
        {0.0: 0.5, 1e4: 1.0, -1e4: 0.0, math.log(3): pytest.approx(0.75)},
        "double",
    )


def test_hour_stamp(spark):
    # 02:00 on 2024-03-10 falls in a DST gap in the session time zone.
    valid_cases = {
        "2024031002": datetime(2024, 3, 10, 2),
        "2024022923:59": datetime(2024, 2, 29, 23),
    }
    invalid_inputs = [
        "2023022912",
        "2024010124",
        "20240101",
        " 2024010100",
        "0000010100",
        "2024-01-01",
        None,
    ]
    assert_function_outputs(
        spark, times.hour_stamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_mixed_time_detects_format_per_value(spark):
    valid_cases = {
        "2025-06-01": datetime(2025, 6, 1),
        " 2025-06-01T08:05\r": datetime(2025, 6, 1, 8, 5),
        "2025-06-01 08:05:09": datetime(2025, 6, 1, 8, 5, 9),
        "2.6.2025": datetime(2025, 6, 2),
        "02.06.2025 8:05": datetime(2025, 6, 2, 8, 5),
    }
    invalid_inputs = [
        "2025-6-1",
        "2025-06-01 8:05",
        "2025-06-01T08:05Z",
        "2025-06-01 23:59:60",
        "31.6.2025",
        "2.6.25",
        "2025",
    ]
    assert_function_outputs(
        spark, times.mixed_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_hours_between_ignores_dst_transitions(spark):
    start = times.timestamp_ntz_literal(datetime(2024, 3, 9, 23))
    assert_function_outputs(
        spark,
        lambda end: times.hours_between(start, end),
        {datetime(2024, 3, 11, 1): 26},
        "timestamp_ntz",
    )


def test_build_series_code(spark):
    cases = {
        "Spez Leitfähigkeit bei 20 °C": "Mü_Ba_SpezLeitfaehigkeit",
        "Abfluß dabei": "Mü_Ba_Abflussdabei",
        None: None,
    }
    assert_function_outputs(
        spark,
        lambda parameter: text.build_series_code(
            F.lit("MÜHLE"), F.lit("bach"), parameter
        ),
        cases,
    )


def test_classify_by_keyword_uses_first_case_sensitive_match(spark):
    keywords = {"o2": "Sauerstoff", "wtemp": "Temperatur"}
    cases = {
        "Temperatur und Sauerstoff": "o2",
        "Temperatur": "wtemp",
        "Lufttemperatur": None,
    }
    assert_function_outputs(
        spark, lambda name: text.classify_by_keyword(name, keywords), cases
    )


def test_extracts_station_id_from_file_name(spark):
    cases = {
        "x_00731_20200101_00044_.zip": "731",
        "x_000731_.zip": None,
        "x-00731-.zip": None,
    }
    assert_function_outputs(spark, text.station_in_file_name, cases)


def test_resolve_local_time_falls_back_to_default_time_zone(spark):
    now = datetime(2025, 8, 16, 5, 30, tzinfo=timezone(timedelta(hours=2)))
    berlin_time = {"zone": "Europe/Berlin", "now_local": datetime(2025, 8, 16, 5, 30)}
    cases = {
        "America/Toronto": {
            "zone": "America/Toronto",
            "now_local": datetime(2025, 8, 15, 23, 30),
        }
    }
    invalid_zones = [None, "+02:00", "PST", "america/toronto", " UTC", "localtime"]
    assert_function_outputs(
        spark,
        lambda zone: calendar.resolve_local_time(now, zone),
        cases | dict.fromkeys(invalid_zones, berlin_time),
    )


@pytest.mark.parametrize(
    ("first", "last", "cases"),
    [
        (
            "11-01",
            "04-30",
            {
                date(2030, 4, 30): [date(2029, 11, 1), date(2030, 4, 30)],
                date(2030, 5, 1): [date(2030, 11, 1), date(2031, 4, 30)],
                date(2030, 11, 1): [date(2030, 11, 1), date(2031, 4, 30)],
            },
        ),
        (" 1-5", "2-28", {date(2028, 2, 29): [date(2029, 1, 5), date(2029, 2, 28)]}),
        ("02-29", "04-30", {date(2028, 3, 1): [None, None]}),
        ("11-01", "Apr", {date(2028, 3, 1): [None, None]}),
    ],
)
def test_annual_period_bounds(spark, first, last, cases):
    bounds = calendar.parse_month_day(F.lit(first)), calendar.parse_month_day(
        F.lit(last)
    )
    assert_function_outputs(
        spark,
        lambda day: F.array(*calendar.annual_period_bounds(day, *bounds)),
        cases,
        "date",
    )
