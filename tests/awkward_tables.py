"""Generate small tables of edge cases. All content, including the corrupted text, is synthetic test data.

The data is skewed, with one city holding a third of the rows. It also includes boundary values, timestamps at midnight
and in a daylight saving gap, high-precision temperatures, and cities clustered near a pole and the antimeridian.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meteospark.schemas import TEMPERATURE_COLUMNS, WIDE_SCHEMA
from meteospark.sources.extracts import EXTRACT_SCHEMAS, extract_path

EPOCH = datetime(1970, 1, 1)
NAMES = [
    "Alba",
    "alba",
    "Alba ",
    " Alba",
    "Café",
    "Café",
    'Old, "Town"',
    "two\nlines",
    "a\r\nb",
    "\\",
    "",
    None,
]
COUNTRIES = ["XA", "XA", "xa", "all", "unknown", "", None]
CONDITIONS = ["Fair", "fair", "Cloudy", "Showers", "\U0001f327", "Ａ", "", None]
CENTRES = [(45.0, 9.0), (45.2, 9.3), (0.0, 180.0), (89.95, 0.0)]
EDGE_CASE_TIMESTAMPS = [
    None,
    EPOCH,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1500, 3, 1, 12),
    datetime(2024, 1, 1),
    datetime(2024, 1, 25),
    datetime(2024, 1, 25, 0, 0, 0, 1),
    datetime(2024, 1, 26, 23, 59, 59, 999999),
    datetime(2024, 1, 27),
    datetime(2024, 3, 10, 2, 30),
]
EDGE_CASE_JSON_VALUES = [
    None,
    None,
    "12",
    "text",
    True,
    55.0,
    55.5,
    7,
    2**31,
    2**63,
    1706500000000,
    [],
    [1],
    [None],
    {},
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>busy</html>",
    '"text"',
    "{'main': {}, 'wind': {}}",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    " 7 ",
    "68.0",
    "68.5",
    "+3",
    "1e3",
    ".5",
    "NaN",
    "1e999",
    "0x1F",
    '"open',
    "a,b",
    "99999999999",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every extract table as several Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        path = Path(extract_path(str(output_dir), name))
        path.mkdir()
        for part in range(3):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::3], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(output_dir)


class EdgeCaseTableGenerator:
    """Seeded random data generator for all extract tables."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.cities = [self._city(city_id) for city_id in range(-2, 38)]
        self.conditions = [self._condition(weather_id) for weather_id in range(10)]

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of every table, keyed by table name."""
        choice = self.random.choice
        return {
            "city_requests": [
                {
                    "request_id": request_id,
                    "city": choice(NAMES),
                    "country_code": choice(COUNTRIES),
                }
                for request_id in range(40)
            ],
            "api_responses": self._with_copies(
                [self._reply(seq) for seq in range(900)]
            ),
            "raw_data": self._with_copies(
                [self._landing_row(seq) for seq in range(900)]
            ),
            "cities": self.cities[:-3],
            "weather": self.conditions[:-2],
            "weather_observations": self._with_copies(
                [self._without_ids(self._reading(seq)) for seq in range(500, 1700)]
            ),
            "wide_observations": self._with_copies(
                [self._reading(seq) for seq in range(3000)]
            ),
            "export_lines": [self._export_line(line_id) for line_id in range(400)],
        }

    def _mostly(
        self, default: object, *edge_cases: object, odds: float = 0.1
    ) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < odds else default
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 20) + rows[:1] * 40
        return self.random.sample(rows, len(rows))

    def _city(self, city_id: int) -> dict:
        latitude, longitude = self.random.choice(CENTRES)
        if self.random.random() < 0.8:
            longitude = (
                longitude
                + self.random.uniform(-1, 1) * (180 if latitude > 89 else 0.2)
                + 180
            ) % 360 - 180
            latitude = min(latitude + self.random.uniform(-0.2, 0.2), 90.0)
        return {
            "city_id": city_id,
            "city_name": self._mostly(f"Town {city_id}", *NAMES, odds=0.6),
            "country": self.random.choice(COUNTRIES),
            "latitude": self._mostly(latitude, None, math.nan, 91.0),
            "longitude": self._mostly(longitude, None, math.inf, odds=0.05),
        }

    def _condition(self, weather_id: int) -> dict:
        condition = self.random.choice(CONDITIONS)
        description = self.random.choice(["épais FOG", *NAMES])
        return {
            "weather_id": weather_id,
            "weather_condition": condition,
            "weather_description": description,
        }

    def _time(self) -> datetime | None:
        base_time = datetime(2024, 1, 19) + timedelta(
            hours=self.random.randrange(9 * 24)
        )
        offset = self.random.choice([0, 0, 1, -1, self.random.randrange(3_600_000_000)])
        return self._mostly(
            base_time + timedelta(microseconds=offset), *EDGE_CASE_TIMESTAMPS, odds=0.05
        )

    def _temperature(self) -> float | None:
        temperature = self.random.choice(
            [
                self.random.gauss(20, 6),
                self.random.gauss(20, 0.004),
                round(self.random.gauss(20, 2), 2),
            ]
        )
        return self._mostly(
            temperature,
            None,
            math.nan,
            -273.15,
            40.0,
            40.01,
            44.0,
            45.5,
            60.0,
            150.0,
            293.15,
            odds=0.15,
        )

    def _reading(self, seq: int) -> dict:
        city = self._mostly(self.random.choice(self.cities), self.cities[0], odds=0.33)
        condition = self.random.choice(self.conditions)
        return {
            "ingest_seq": seq,
            "observation_id": city["city_id"],
            "observation_time": self._time(),
            **self._mostly(city, self._city(city["city_id"])),
            **self._mostly(condition, self._condition(condition["weather_id"])),
            **{name: self._temperature() for name in TEMPERATURE_COLUMNS},
            "temp_feels_like": self._mostly(
                self._temperature(), math.inf, -math.inf, -300.0, odds=0.03
            ),
            "humidity": self._mostly(self.random.randint(0, 100), None, 255, -1),
            "wind_speed": self._mostly(
                round(self.random.uniform(0, 20), 2),
                None,
                math.nan,
                0.0,
                -1.0,
                61.2,
                -math.inf,
            ),
            "wind_deg": self._mostly(
                self.random.randint(0, 360),
                None,
                22,
                23,
                337,
                338,
                360,
                361,
                -1,
                odds=0.3,
            ),
            "rain": self._mostly(
                0.0, None, math.nan, math.inf, -1.0, 0.1, 0.25, 3.0, 7.5, odds=0.5
            ),
            "clouds": self._mostly(
                float(self.random.randint(0, 100)), None, math.nan, 101.0
            ),
        }

    def _without_ids(self, row: dict) -> dict:
        return row | {
            name: self._mostly(row[name], None, odds=0.05)
            for name in ("city_id", "weather_id")
        }

    def _polled_at(self, seq: int) -> datetime:
        scheduled_at = datetime(2024, 1, 22, 0, 30) + timedelta(hours=6 * (seq // 45))
        return self._mostly(
            scheduled_at,
            scheduled_at + timedelta(microseconds=1),
            datetime(2024, 1, 19, 5),
        )

    def _landing_row(self, seq: int) -> dict:
        row = self._without_ids(self._reading(seq))
        epoch_seconds = row["observation_time"] and (
            row["observation_time"] - EPOCH
        ) // timedelta(seconds=1)
        if self.random.random() < 0.1:
            row["latitude"], row["longitude"] = row["longitude"], row["latitude"]
        return row | {
            **{
                name: row[name] and round(row[name] + 273.15, 2)
                for name in TEMPERATURE_COLUMNS
            },
            "polled_at": self._polled_at(seq),
            "weather_main": row["weather_condition"],
            "weather_icon": self._mostly("k1d", None, ""),
            "observation_time": self._mostly(
                epoch_seconds,
                2**63 - 1,
                -(2**63),
                253402300799,
                253402300800,
                -62135596800,
            ),
            "sunrise": self._mostly(
                (epoch_seconds or 0) + self.random.choice([-3600, 0, 1]), None, 0
            ),
            "sunset": self._mostly(
                (epoch_seconds or 0) + self.random.choice([0, 1, 7200]), None, 0
            ),
            "timezone": self._mostly(
                self.random.choice([0, 20700, -34200]), None, 64800, -64801
            ),
        }

    def _reply(self, seq: int) -> dict:
        row = self._landing_row(seq)
        kelvin = self.random.choice([280, 293.16, 313.15, 313.16, 320.5])
        payload = {
            "coord": {"lon": 9.5, "lat": self.random.choice([45, 45.25])},
            "weather": [
                {
                    "id": row["weather_id"],
                    "main": row["weather_main"],
                    "description": "fog",
                    "icon": "k1d",
                },
                5,
            ],
            "main": {
                "temp": kelvin,
                "feels_like": 281.5,
                "temp_min": 2.795e2,
                "temp_max": 322.0,
                "humidity": row["humidity"],
            },
            "wind": {
                "speed": self.random.randrange(900) / 100,
                "deg": row["wind_deg"],
                "gust": 9,
            },
            "rain": {"1h": 0.25},
            "clouds": {"all": 40},
            "dt": self._mostly(row["observation_time"], 1706000000, odds=0.2),
            "sys": {
                "type": 1,
                "id": 7,
                "country": row["country"],
                "sunrise": 5,
                "sunset": 6,
            },
            "id": row["city_id"],
            "name": row["city_name"],
            "cod": 200,
        }
        for _ in range(self.random.choice([0, 0, 1, 2])):
            self._corrupt(payload)
        body = json.dumps(
            payload,
            indent=self.random.choice([None, 1]),
            ensure_ascii=self.random.random() < 0.5,
        )
        return {
            "ingest_seq": seq,
            "polled_at": row["polled_at"],
            "request_id": self.random.randrange(2, 45),
            "status": self._mostly(200, None, 404, 429, 500),
            "body": self._mostly(
                body,
                *EDGE_CASE_BODIES,
                body[:-9],
                body + "]",
                body + body,
                f"{body},{body}",
                f"[{body}]",
                f" {body}\n",
            ),
        }

    def _corrupt(self, payload: dict) -> None:
        values = (
            value[0] if isinstance(value, list) and value else value
            for value in payload.values()
        )
        section = self.random.choice(
            [
                payload,
                payload,
                *(value for value in values if isinstance(value, dict) and value),
            ]
        )
        key = self.random.choice(list(section))
        if self.random.random() < 0.4:
            section[key.upper()] = section.pop(key)
        else:
            section[key] = self.random.choice(EDGE_CASE_JSON_VALUES)

    def _export_line(self, line_id: int) -> dict:
        row = self._reading(line_id)
        row["observation_time"] = self._mostly(
            "2024-03-10 02:30:00",
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
        )
        fields = [
            _format_csv_field(
                row[name], self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )
            for name in WIDE_SCHEMA.names[1:]
        ]
        line = ",".join(
            self._mostly(field, *EDGE_CASE_CSV_FIELDS, odds=0.02) for field in fields
        )
        return {
            "line_id": line_id,
            "file_name": f"download_{line_id // 100}.csv",
            "line_no": line_id % 100 + 1,
            "line_text": self._mostly(line, None, "", line[:30], line + ","),
        }


def _format_csv_field(value: object, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow([value])
    return buffer.getvalue().removesuffix("\r\n")
