"""Test data builders. All values, including the API response bodies, are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteospark.schemas import (
    LANDING_SCHEMA,
    RESPONSES_SCHEMA,
    TEMPERATURE_COLUMNS,
    WIDE_SCHEMA,
)

NOON = datetime(2024, 1, 10, 12)
ABSENT = object()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method_name: str,
    fail_on_call: int = 1,
    after: bool = False,
) -> None:
    """Patch a method to raise ``SimulatedCrash`` on its nth call, before or after the original runs."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != fail_on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, wrapper)


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def table(schema: StructType, rows: Iterable[dict], **defaults: object) -> DataFrame:
    """Build a DataFrame from dicts. ``ingest_seq`` defaults to the row index, and unspecified columns are null."""
    records = [{"ingest_seq": seq, **defaults, **row} for seq, row in enumerate(rows)]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def wide(*rows: dict) -> DataFrame:
    return table(
        WIDE_SCHEMA, rows, observation_time=NOON, city_id=1, city_name="A", weather_id=1
    )


def landing(*rows: dict) -> DataFrame:
    kelvin_defaults = dict.fromkeys(TEMPERATURE_COLUMNS, 280.0)
    return table(
        LANDING_SCHEMA,
        rows,
        polled_at=NOON,
        observation_time=to_epoch_seconds(NOON),
        city_id=1,
        weather_id=1,
        **kelvin_defaults,
    )


def replies(*rows: dict) -> DataFrame:
    return table(
        RESPONSES_SCHEMA, rows, polled_at=NOON, request_id=1, status=200, body=body()
    )


def body(**overrides: object) -> str:
    """Build a valid JSON response body, then apply top-level overrides. Pass ``ABSENT`` to omit a key."""
    payload = {
        "id": 7,
        "name": "A",
        "dt": to_epoch_seconds(NOON),
        "coord": {"lon": 9, "lat": 45},
        "weather": [
            {"id": 1, "main": "Fair", "description": "open blue", "icon": "k1"}
        ],
        "main": {
            "temp": 300.0,
            "feels_like": 299,
            "temp_min": 298.5,
            "temp_max": 301.25,
            "humidity": 55,
        },
        "wind": {"speed": 2.5},
        "sys": {"country": "XA"},
    }
    return json.dumps(
        {
            key: value
            for key, value in (payload | overrides).items()
            if value is not ABSENT
        }
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if a single column is requested."""
    rows = [
        tuple(row.values())
        for row in df.select(*(columns or ["*"])).toArrow().to_pylist()
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def sorted_values(df: DataFrame, *columns: str) -> list:
    """Like ``values``, sorted by all selected columns with nulls first."""
    return values(df.orderBy(*(columns or df.columns)), *columns)
