from __future__ import annotations

import csv
import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from meteospark.operators.selection import DateRange
from meteospark.plans import exports
from meteospark.schemas import CITIES_SCHEMA, EXPORT_LINES_SCHEMA, MissingColumnsError
from meteospark.sources.downloads import WIDE_RECORD_SCHEMA, read_csv
from tests.builders import NOON, table, sorted_values, values, wide

JANUARY = DateRange(date(2024, 1, 1), date(2024, 2, 1))

# All strings of 1-3 characters drawn from CSV special characters and sample ASCII and non-ASCII characters.
SPECIAL_CHARACTER_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product(',"\n\r\\ \t#aé\U0001f327', repeat=length)
]


def read_csv_records(export_dir):
    """Return the header and records of a CSV export, parsed with Python's ``csv`` module."""
    headers, records = set(), []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_records = csv.reader(file, strict=True)
        headers.add(",".join(header))
        records += file_records
    (header,) = headers
    return header, records


@pytest.mark.parametrize(
    "columns", [["city_name"], ["city_name", "humidity"], ["humidity", "city_name"]]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, columns):
    export_dir = tmp_path / "out"
    schema = exports.export_date_range(
        wide(*({"city_name": text} for text in SPECIAL_CHARACTER_TEXTS)),
        JANUARY,
        str(export_dir),
        columns,
    )
    assert sorted(
        record[columns.index("city_name")] for record in read_csv_records(export_dir)[1]
    ) == sorted(SPECIAL_CHARACTER_TEXTS)
    assert sorted_values(
        read_csv(spark, str(export_dir), schema), "city_name"
    ) == sorted(SPECIAL_CHARACTER_TEXTS)


@pytest.mark.parametrize("columns", [["rain"], ["city_name"], ["city_name", "rain"]])
def test_csv_round_trip_keeps_rows_with_all_values_missing(spark, tmp_path, columns):
    export_dir = tmp_path / "out"
    df = wide({"city_name": None, "rain": math.nan}, {"city_name": "", "rain": None})
    schema = exports.export_date_range(df, JANUARY, str(export_dir), columns)
    assert read_csv_records(export_dir)[1] == [[""] * len(columns)] * 2
    assert (
        values(read_csv(spark, str(export_dir), schema)) == [(None,) * len(columns)] * 2
    )


def test_export_accepts_uppercase_columns_and_string_timestamps(tmp_path):
    df = wide(
        {"observation_time": NOON.replace(microsecond=999999)},
        {"observation_time": datetime(2023, 1, 1)},
    )
    df = df.select(
        F.col("observation_time").cast("string").alias("OBSERVATION_TIME"),
        F.col("city_id").alias("CITY_ID"),
    )
    exports.export_date_range(df, JANUARY, str(tmp_path / "out"))
    assert read_csv_records(tmp_path / "out") == (
        "OBSERVATION_TIME,CITY_ID",
        [["2024-01-10 12:00:00", "1"]],
    )


def test_export_raises_error_naming_unknown_column(tmp_path):
    with pytest.raises(MissingColumnsError, match="snow"):
        exports.export_date_range(
            wide({}), JANUARY, str(tmp_path / "out"), ["RAIN", "snow"]
        )


def test_export_skips_empty_tables(tmp_path):
    export_names = exports.export_tables(
        {"cities": table(CITIES_SCHEMA, []), "wide_observations": wide({})},
        str(tmp_path),
        NOON,
    )
    assert export_names == {
        "cities": None,
        "wide_observations": "weather_analysis_20240110_120000",
    }
    (export_dir,) = tmp_path.iterdir()
    assert read_csv_records(export_dir)[0] == ",".join(WIDE_RECORD_SCHEMA.names).upper()


def test_large_single_partition_export_is_fully_read_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    row_count, name = 250_001, ' a,\n"é" '
    cities_df = spark.range(row_count, numPartitions=1).select(
        F.col("id").alias("city_id"), F.lit(name).alias("city_name")
    )
    export_dir = (
        tmp_path
        / exports.export_tables({"cities": cities_df}, str(tmp_path), NOON)["cities"]
    )
    reloaded_df = read_csv(spark, str(export_dir), cities_df.schema)
    assert (
        max(values(reloaded_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 100_000
    )
    assert sorted_values(reloaded_df) == [
        (city_id, name) for city_id in range(row_count)
    ]
    assert read_csv_records(export_dir) == (
        "CITY_ID,CITY_NAME",
        [[str(city_id), name] for city_id in range(row_count)],
    )


def test_export_respects_session_max_records_per_file(tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    export_dir = tmp_path / "out"
    exports.export_date_range(
        wide(*[{}] * 5).coalesce(1), JANUARY, str(export_dir), ["city_name"]
    )
    assert len(list(export_dir.glob("*.csv"))) == 3
    assert read_csv_records(export_dir) == ("CITY_NAME", [["A"]] * 5)


def line(**fields):
    return ",".join(fields.get(name, "") for name in WIDE_RECORD_SCHEMA.names)


def import_lines(output_dir, csv_lines):
    line_rows = (
        {"line_id": i, "line_no": i + 1, "line_text": text}
        for i, text in enumerate(["HEADER", *csv_lines])
    )
    imported_table, rejects_table = exports.import_exports(
        table(EXPORT_LINES_SCHEMA, line_rows, file_name="old.csv"), str(output_dir), "a"
    )
    return imported_table.read(), rejects_table.read()


def test_valid_lines_are_imported(tmp_path):
    long_name = 'a "", ' * 20_000
    csv_lines = [
        line(
            city_name=' Old "Town ',
            humidity=" +68.0 ",
            rain='"-.5E1"',
            observation_time=" 2024-03-10 02:30:00",
        ),
        line(city_name=f'"{long_name}"', humidity='""'),
    ]
    imported_df, rejects_df = import_lines(tmp_path, csv_lines)
    assert sorted_values(
        imported_df, "line_id", "city_name", "humidity", "rain", "observation_time"
    ) == [
        (1, ' Old "Town ', 68, -5.0, datetime(2024, 3, 10, 2, 30)),
        (2, long_name.replace('""', '"'), None, None, None),
    ]
    assert rejects_df.isEmpty()


def test_malformed_lines_are_rejected_with_location_and_reason(tmp_path):
    # These test lines are intentionally malformed.
    reject_reasons = {
        None: "no_text",
        "": "wrong_field_count",
        line() + ",": "wrong_field_count",
        line(city_name='"open'): "unclosed_quote",
        line(humidity="68.5"): "bad_humidity",
        line(humidity="3000000000"): "bad_humidity",
        line(rain="NaN"): "bad_rain",
        line(rain="1e999"): "bad_rain",
        line(rain="1d"): "bad_rain",
        line(clouds="5\n"): "bad_clouds",
        line(observation_time="2023-02-29 00:00:00"): "bad_observation_time",
        line(observation_time="2024-01-01 00:00:60"): "bad_observation_time",
        line(observation_time="2024-01-01"): "bad_observation_time",
    }
    imported_df, rejects_df = import_lines(tmp_path, reject_reasons)
    assert imported_df.isEmpty()
    assert sorted_values(
        rejects_df, "line_no", "file_name", "line_text", "reject_reason"
    ) == [
        (line_no, "old.csv", text, reason)
        for line_no, (text, reason) in enumerate(reject_reasons.items(), start=2)
    ]
