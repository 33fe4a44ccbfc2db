from __future__ import annotations

import json
from datetime import datetime

import pytest

from meteospark.operators.display import current_conditions
from meteospark.operators.payloads import (
    flatten_responses,
    get_rejected_responses,
    validate_responses,
)
from meteospark.operators.star import to_records
from tests.awkward_tables import EDGE_CASE_JSON_VALUES
from tests.builders import ABSENT, body, landing, replies, sorted_values, values
from tests.comparison import assert_same_rows

# Response bodies grouped by expected validation outcome. The malformed ones are synthetic.
BODIES = {
    "accepted": [
        body(),
        f" \n{body()}\t\r\n",
        body(main={}, wind={}, dt=ABSENT),
        body(weather=None),
        body(weather=[]),
        body(weather=[{}, 5, {"id": "x"}]),
        body(name=None, id=None, rain={"1h": None}),
        body(previous={"dt": None, "main": {"temp": None}}, Coord=3),
        body(name="1770", base="true"),
        body(notice="x" * 100_000),
        body(dt=253402300799),
        body(dt=-62135596800),
        body(id=2**63 - 1),
        '{"main": {"temp": 3E2}, "w\\u0069nd": {}}',
        '{"main": 5, "wind": {}, "main": {}}',
    ],
    "not_json": [
        None,
        "",
        "null",
        "<html>busy</html>",
        f"[{body()}]",
        body()[:-1],
        body() + " x",
        body() + "]",
        body() + ",1]",
        body() + "]}",
        body() + ',{"_hash": 1}]}',
        body() + body(),
        f"{body()},{body()}",
        "{'main': {}, 'wind': {}}",
        '{"main": {}, "wind": {},}',
        '{"main": {"temp": NaN}, "wind": {}}',
        '{"main": {}, "wind": {}, "name": "raw\nbreak"}',
    ],
    "missing_section": [
        "{}",
        body(main=ABSENT),
        body(wind=ABSENT, Wind={}),
        body(main=None, wind=ABSENT),
    ],
    "bad_section": [
        body(main=None),
        body(wind=[]),
        body(coord="here"),
        body(coord=""),
        body(sys=None),
        body(rain=0),
        body(clouds=[{"all": 1}], dt=None),
        body(weather={"id": 1}),
        body(weather=[None]),
        body(weather=[[{"id": 1}]]),
    ],
    "null_value": [body(dt=None), body(main={"temp_min": None, "humidity": "wet"})],
    "wrong_type": [
        body(main={"temp": "300"}),
        body(main={"temp": "NaN"}),
        body(main={"temp": True}),
        body(main={"temp": ""}),
        body(main={"humidity": 55.0}),
        body(main={"humidity": 55.5}),
        body(main={"humidity": 2**31}),
        body(id=2**63),
        body(name=5),
        body(name={"short": "A"}),
        body(name=["A"]),
        body(name=-0.5),
        body(sys={"country": False}),
        '{"main": {}, "wind": {}, "id": 1, "id": "1"}',
        body(cod="200"),
        body(weather=[{"id": 1.0}]),
        body(weather=[{"icon": 4}]),
        body(dt=1.7e12),
        '{"main": {"temp": 1e999}, "wind": {}}',
    ],
    "bad_time": [body(dt=1706500000000), body(dt=253402300800), body(dt=-62135596801)],
}


@pytest.mark.parametrize("outcome", BODIES)
def test_validation_outcome(outcome):
    validated_df = validate_responses(
        replies(*({"body": payload} for payload in BODIES[outcome]))
    ).orderBy("ingest_seq")
    assert dict(zip(BODIES[outcome], values(validated_df, "outcome"))) == dict.fromkeys(
        BODIES[outcome], outcome
    )


def test_fast_and_strict_parsing_paths_match():
    """Adding a null field forces the strict parsing path without changing the parsed values."""
    valid_payload = json.loads(body(rain={"1h": 0.5}, clouds={"all": 3}, cod=200))
    payloads = []
    for value in [*EDGE_CASE_JSON_VALUES, "", "Infinity", -1, 1e-7]:
        for key, section in valid_payload.items():
            fields = (
                section[0]
                if key == "weather"
                else section if isinstance(section, dict) else {}
            )
            mutations = [value, *(fields | {field: value} for field in fields)]
            payloads += [
                body(**valid_payload | {key: [new] if key == "weather" else new})
                for new in mutations
            ]
    fast_df, strict_df = (
        validate_responses(
            replies(*({"body": payload[:-1] + suffix} for payload in payloads))
        ).drop("body")
        for suffix in ("}", ', "extra": null}')
    )
    assert_same_rows(fast_df, strict_df)


def test_failed_requests_are_neither_loaded_nor_rejected():
    validated_df = validate_responses(
        replies({"status": None}, {"status": 404}, {"body": "{}"}, {})
    )
    assert sorted_values(validated_df, "outcome") == [
        "accepted",
        "missing_section",
        "not_fetched",
        "not_fetched",
    ]
    assert values(
        get_rejected_responses(validated_df), "ingest_seq", "body", "reject_reason"
    ) == [(2, "{}", "missing_section")]


def test_missing_fields_use_defaults_and_explicit_nulls_are_preserved():
    df = flatten_responses(
        replies({"body": body(main={}, dt=ABSENT, clouds={"all": None})})
    )
    assert values(df, "temperature", "rain", "wind_gust", "clouds", "humidity") == [
        (0.0, 0.0, 0.0, None, None)
    ]
    assert values(to_records(df), "temperature", "observation_time") == [
        (-273.15, datetime(1970, 1, 1))
    ]


def test_flatten_maps_json_paths_to_columns():
    payload = body(
        name='Café "\U0001f327"\n',
        weather=[{"id": 3, "main": "First"}, {"id": 4, "main": "Second"}],
    )
    df = flatten_responses(replies({"body": payload}))
    assert values(
        df,
        "latitude",
        "longitude",
        "observation_id",
        "weather_id",
        "weather_main",
        "city_name",
    ) == [(45.0, 9.0, 7, 3, "First", 'Café "\U0001f327"\n')]


def test_records_use_requested_time_zone():
    df = landing({"observation_time": 1729520151})
    assert values(to_records(df), "observation_time") == [
        datetime(2024, 10, 21, 14, 15, 51)
    ]
    assert values(to_records(df, "Europe/Rome"), "observation_time") == [
        datetime(2024, 10, 21, 16, 15, 51)
    ]


def test_current_conditions_use_only_latest_response():
    responses_df = replies(
        {"request_id": 1, "status": 500},
        {"request_id": 1, "body": body(name=None, dt="unchecked", coord=[1])},
        {"request_id": 2},
        {"request_id": 2, "status": 404},
        {"request_id": 3, "body": body(wind={})},
    )
    assert values(current_conditions(responses_df)) == [
        (1, None, 26.85, "Fair", "open blue", 2.5, 55, 28.1, 25.35, "k1")
    ]
