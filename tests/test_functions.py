from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from tests.rows import at, day, make_df, values
from wayledger.functions import json_values as js
from wayledger.functions import parsing, times
from wayledger.functions.money import money_change, to_money
from wayledger.functions.values import replace_values
from wayledger.schemas import DOUBLE


@pytest.fixture(params=["ansi", "legacy"])
def check(request, spark, set_setting):
    """Assert that a function maps each key of `cases` to its value, with ANSI mode on and off."""
    set_setting("spark.sql.ansi.enabled", request.param == "ansi")

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(spark, f"input {input_type}", [(case,) for case in cases])
        assert dict(zip(cases, values(input_df, column_fn(col("input"))))) == cases

    return assert_cases


def wrap_json_reader(reader):
    return lambda text: reader(js.parse_document(text))


def test_document_must_be_exactly_one_json_value(check):
    valid = ["{}", ' {"a": [1]} \n', "[]", "null", "0", '"text"', '{"a":1,"a":2}']
    invalid = [
        "",
        " ",
        "{",
        '{"a":1} x',
        '{"a":1}]',
        "{}{}",
        "1,2",
        "1,0]",
        "{'a':1}",
        '{"a":NaN}',
        "01",
        None,
    ]
    for is_valid in (js.is_document, wrap_json_reader(isnotnull)):
        check(is_valid, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_json_types(check):
    numbers = dict.fromkeys(["7", "7.5", "7e400"], "number")
    others = {
        '"7"': "string",
        "true": "boolean",
        "{}": "object",
        "[{}]": "array",
        "null": "null",
        None: None,
    }
    check(wrap_json_reader(js.json_type), numbers | others)


def test_json_fields_are_matched_by_exact_name(check):
    cases = {
        '{"a":{"b":"x"}}': "x",
        '{"\\u0061":{"b":true}}': "true",
        '{"A":{"b":1}}': None,
        '{"a.b":1}': None,
    }
    check(
        wrap_json_reader(lambda document: js.as_text(js.get_field(document, "a.b"))),
        cases,
    )
    check(
        wrap_json_reader(
            lambda document: js.as_text(
                js.get_field(js.fields_as_struct(document, ["a"])["a"], "b")
            )
        ),
        cases,
    )


def test_field_prefilter_allows_escaped_names(check):
    check(
        lambda text: js.may_contain_field(text, "id"),
        {'{"id":1}': True, '{"\\u0069d":1}': True, '{"x":1}': False},
    )


def test_json_amounts_round_half_away_from_zero(check):
    amounts = {
        "0.0000000005": Decimal("1e-9"),
        '"-0.0000000005"': Decimal("-1e-9"),
        "1e2": Decimal(100),
    }
    check(
        wrap_json_reader(js.as_money),
        amounts | dict.fromkeys(["1e29", "true", '"n/a"', "[1]", "null"]),
    )


def test_json_integers_must_be_whole_and_fit_in_long(check):
    integers = {"7": 7, "7.0": 7, '"-7.00"': -7, "7e2": 700, str(2**63 - 1): 2**63 - 1}
    check(
        wrap_json_reader(js.as_integer),
        integers | dict.fromkeys(["7.5", "7.0000000001", str(2**63), "true", '"7 "']),
    )
    check(
        wrap_json_reader(js.integer_only),
        {"7": 7} | dict.fromkeys(["7.0", '"7"', "7e0", str(2**63)]),
    )
    check(
        wrap_json_reader(js.is_whole_number),
        {"700.0": True, "1e30": True, "7.5": False, '"7"': False, "1e-3": False},
    )


def test_parse_number_accepts_only_decimal_literals(check):
    valid = {"1.5": 1.5, "-.5": -0.5, "+2e3": 2000.0}
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", "$1", " 1", "1\n", "", "0x1p3"])
    check(lambda text: parsing.parse_number(text, DOUBLE), valid | invalid)


def test_dates_and_timestamps_must_be_valid_and_complete(check):
    check(
        parsing.parse_day,
        {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(["2026-02-29", "2026-2-1", "2026"]),
    )
    check(
        parsing.parse_utc_time,
        {"2026-03-08 02:30:00": at(hours=26.5)}
        | dict.fromkeys(["2026-03-08 24:00:00", "2026-03-08"]),
    )
    valid = [
        "2026-03-07T00:00:00Z",
        "2026-03-07T09:00:00.000+09:00",
        "2026-03-06T17:00-0700",
        "2026-03-07T01:00+01",
    ]
    invalid = [
        "2026-03-07T00:00:00",
        "2026-03-07 00:00:00Z",
        "2026-03-41T00:00:00Z",
        "now",
    ]
    check(parsing.parse_instant, dict.fromkeys(valid, at()) | dict.fromkeys(invalid))


def test_dates_and_time_buckets_round_down_even_before_epoch(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(
        times.utc_day,
        {at(): date(2026, 3, 7), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        lambda ts: times.time_bucket(ts, timedelta(hours=1)),
        {before_epoch: -1},
        "timestamp",
    )


def test_date_range_is_inclusive_and_can_be_open_ended(check):
    cases = {
        at(microseconds=-1): False,
        at(): True,
        at(days=2, microseconds=-1): True,
        at(days=2): False,
    }
    check(lambda ts: times.is_within_days(ts, day(0), day(1)), cases, "timestamp")
    check(
        lambda ts: times.is_within_days(ts, day(0), None),
        cases | {at(days=2): True},
        "timestamp",
    )


def test_shift_timestamp_uses_24_hour_days_across_dst(check):
    check(
        lambda ts: times.shift_timestamp(ts, timedelta(days=2)),
        {at(): at(hours=48)},
        "timestamp",
    )


def test_weeks_start_on_monday(check):
    cases = {date(2026, 3, 8): date(2026, 3, 2), date(2026, 3, 9): date(2026, 3, 9)}
    check(lambda date_col: times.period_start(date_col, "week"), cases, "date")
    with pytest.raises(ValueError, match="Unknown grain"):
        times.period_start(col("day"), "fortnight")


def test_to_money_converts_floats_to_decimal_or_null(check):
    invalid = dict.fromkeys([float("nan"), float("inf"), 1e29])
    check(
        to_money,
        {0.1 + 0.2: Decimal("0.3"), -1.0000000005: Decimal("-1.000000001")} | invalid,
        "double",
    )


def test_money_change_preserves_nine_decimal_places(check):
    cases = {
        Decimal("1.000000001"): Decimal("0.000000001"),
        Decimal("5e28"): Decimal("4" + "9" * 28),
    }
    check(lambda after: money_change(to_money(lit(1)), after), cases, "decimal(38,9)")


def test_replace_values_does_not_chain_replacements(check):
    check(
        lambda status: replace_values(status, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "z": "z", None: None},
    )
