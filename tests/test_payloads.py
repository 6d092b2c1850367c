"""Test payload parsing against hand-computed results. Malformed payloads are synthetic."""

import json
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.brute_force import group_rows, nulls_first_sort_key, read_rows
from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    day,
    event,
    events,
    make_df,
    values,
)
from wayledger.events import payloads
from wayledger.plans.events.jobs import payload_flatten
from wayledger.schemas import PAYLOAD_REGISTRY

NESTED_PAYLOAD = r'{"amount_usd": 7.5, "items": [{"id": "x"}, [], null], "a.b": {"\"\\": true, "": {}}, "n": 0, "n": 1e-9}'


def make_payload_events(spark, texts):
    return events(spark, *(event(str(text), payload=text) for text in texts))


@pytest.fixture
def registry(spark):
    fields = [("nights", "integer", True), ("stay.from", "date", False)]
    return make_df(
        spark, PAYLOAD_REGISTRY, [("booking_viewed", 1, *field) for field in fields]
    )


def test_promoted_numbers_preserve_precision(spark):
    cases = {
        "1e-20": (None, Decimal(0)),
        "1e-999999999": (None, Decimal(0)),
        "7.00000000000000000001": (None, Decimal(7)),
        "7." + "0" * 50 + "1": (None, Decimal(7)),
        "9007199254740993e0": (9007199254740993, Decimal(9007199254740993)),
        "1234567890.123456789e0": (None, Decimal("1234567890.123456789")),
        "-1200E-2": (-12, Decimal(-12)),
        "1e400": (None, None),
        "01e1": (None, None),
    }
    expected = {
        f'{{"note": "\\" 1e5,", "results_count": {n}, "total_usd":{n} }}': parsed
        for n, parsed in cases.items()
    }
    promoted_df = payloads.promote_fields(make_payload_events(spark, expected))
    assert (
        collect_by_key(promoted_df, "event_id", "results_count", "total_usd")
        == expected
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    text = '{"destination": "2e5,", "check_in": "2026-03-07", "check_out": "soon", "filters": {"stars": "4"}}'
    promoted_df = payloads.promote_fields(
        make_payload_events(spark, [text, text[:-1], None])
    )
    actual = collect_by_key(
        promoted_df, "event_id", "destination", "check_in", "check_out", "filter_stars"
    )
    assert actual == {
        text: ("2e5,", day(0), None, 4),
        text[:-1]: (None,) * 4,
        "None": (None,) * 4,
    }


@pytest.mark.parametrize(
    "path, as_type, expected",
    [
        ("$.amount_usd", "money", Decimal("7.5")),
        ("items[0].id", "text", "x"),
        (r'$."a.b"."\"\\"', "boolean", True),
    ],
)
def test_extracts_field_by_json_path(spark, path, as_type, expected):
    assert values(
        payloads.extract_field(
            make_payload_events(spark, [NESTED_PAYLOAD]), path, as_type
        ),
        "value",
    ) == [expected]


@pytest.mark.parametrize(
    "path",
    ["", "$.", "$a", "a..b", "items[", "items[-1]", "items[*]", '$."open', "a b"],
)
def test_rejects_malformed_json_path(spark, path):
    with pytest.raises(ValueError, match="Malformed JSON path"):
        payloads.extract_field(events(spark), path, "text")
    with pytest.raises(ValueError, match="Malformed JSON path"):
        payloads.flatten_payloads(events(spark), path)


def test_flatten_returns_every_leaf_with_its_json_path(spark):
    events_df = make_payload_events(
        spark, [NESTED_PAYLOAD, '"\\u00e9"', "[" * 400 + "1e29" + "]" * 400, "{", None]
    )
    assert collect_by_key(
        payloads.flatten_payloads(events_df),
        "json_path",
        "json_type",
        "string_value",
        "number_value",
    ) == {
        "$.amount_usd": ("number", None, Decimal("7.5")),
        "$.items[0].id": ("string", "x", None),
        "$.items[1]": ("array", None, None),
        "$.items[2]": ("null", None, None),
        r'$."a.b"."\"\\"': ("boolean", None, None),
        '$."a.b".""': ("object", None, None),
        "$.n": ("number", None, Decimal("1e-9")),
        "$": ("string", "é", None),
        "$" + "[0]" * 400: ("number", None, None),
    }
    assert values(
        payloads.flatten_payloads(events_df, r'"a.b"."\"\\"'), "boolean_value"
    ) == [True]


def test_flatten_matches_brute_force(spark, messy_dir):
    def collect_leaves(path: str, value: object) -> list[tuple]:
        if value and isinstance(value, dict):
            return [
                leaf
                for name, child in value.items()
                for leaf in collect_leaves(f"{path}.{name}", child)
            ]
        if value and isinstance(value, list):
            return [
                leaf
                for index, child in enumerate(value)
                for leaf in collect_leaves(f"{path}[{index}]", child)
            ]
        if isinstance(value, Decimal):
            value = (
                value.quantize(Decimal("1e-9"), ROUND_HALF_UP) if value < 1e29 else None
            )
        return [
            (
                path,
                *(
                    value if isinstance(value, value_type) else None
                    for value_type in (str, Decimal, bool)
                ),
            )
        ]

    expected = []
    for (event_id,), deliveries in group_rows(
        read_rows(messy_dir, "bi_events"), "event_id"
    ).items():
        with suppress(ValueError):
            text = (
                min(deliveries, key=nulls_first_sort_key("received_at", "loaded_at"))[
                    "payload"
                ]
                or ""
            )
            document = json.loads(text, parse_int=Decimal, parse_float=Decimal)
            expected += [(event_id, *leaf) for leaf in collect_leaves("$", document)]
    assert collect_multiset(
        payload_flatten(spark, messy_dir).drop("event_name", "json_type")
    ) == dict.fromkeys(expected, 1)


def test_contract_violations(spark, registry):
    events_df = events(
        spark,
        event("fine", payload='{"nights": 2.0, "stay": null, "extra": 1}'),
        event("both", payload='{"nights": null, "stay": {"from": "2026-02-30"}}'),
        event("text", payload='{"nights": "2"}'),
        event("array", payload="[]"),
        event("newer", payload="[]", schema_version=2),
    )
    assert set(
        collect_multiset(
            payloads.contract_violations(events_df, registry),
            "event_id",
            "field_path",
            "problem",
        ).elements()
    ) == {
        ("both", "nights", "missing"),
        ("both", "stay.from", "wrong_type"),
        ("text", "nights", "wrong_type"),
        ("array", None, "not_object"),
        ("newer", None, "no_contract"),
    }


def test_profile_counts_events_by_field_and_type(spark, registry):
    first_event = event("a", payload='{"nights": 1, "Nights": "1"}')
    events_df = events(
        spark,
        first_event,
        first_event,
        event("b", payload='{"nights": 2}', occurred_at=at(days=1)),
    )
    profile_df = payloads.profile_payload_fields(events_df, registry)
    assert collect_by_key(
        profile_df,
        "field_name",
        "json_type",
        "event_count",
        "last_seen_at",
        "is_registered",
    ) == {
        "nights": ("number", 2, at(days=1), True),
        "Nights": ("string", 1, at(), False),
    }
