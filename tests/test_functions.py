from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from meteospark.functions import numbers, text, times
from meteospark.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from tests.builders import table, values

# This local time does not exist in the test session's time zone because it falls in a DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 120000)


def apply(column_fn, data_type, inputs):
    df = table(schema_of(x=data_type), ({"x": value} for value in inputs))
    return values(df.select(column_fn(F.col("x")).alias("x")), "x")


def test_kelvin_conversion_matches_python_for_every_two_decimal_value():
    kelvins = [hundredths / 100 for hundredths in range(40_000)]
    assert apply(numbers.kelvin_to_celsius, DOUBLE, kelvins) == [
        round(kelvin - 273.15, 2) for kelvin in kelvins
    ]


def test_round_half_even_does_not_overflow_on_large_values():
    assert apply(numbers.round_half_even, DOUBLE, [1.7e308, float("inf"), None]) == [
        1.7e308,
        float("inf"),
        None,
    ]


def test_decimal_text_formats_infinity_as_inf():
    assert apply(text.decimal_text, DOUBLE, [float("inf"), float("-inf")]) == [
        "inf",
        "-inf",
    ]


def test_round_mean_rounds_half_to_even_despite_floating_point_error():
    means = [0.125, 0.375, 15.245 + 2e-15, 15.245 - 2e-15, 15.2451]
    assert apply(numbers.round_mean, DOUBLE, means) == [0.12, 0.38, 15.24, 15.24, 15.25]


def test_time_functions_ignore_session_time_zone():
    assert apply(times.epoch_to_time, BIGINT, [1710037805, 2**63 - 1]) == [
        DST_GAP_TIMESTAMP.replace(microsecond=0),
        None,
    ]
    assert apply(times.hour_start, TIMESTAMP, [DST_GAP_TIMESTAMP]) == [
        datetime(2024, 3, 10, 2)
    ]
    assert apply(times.next_midnight, TIMESTAMP, [DST_GAP_TIMESTAMP]) == [
        datetime(2024, 3, 11)
    ]
    assert apply(times.time_text, TIMESTAMP, [DST_GAP_TIMESTAMP]) == [
        "2024-03-10 02:30:05"
    ]
    assert apply(times.precise_time_text, TIMESTAMP, [DST_GAP_TIMESTAMP]) == [
        "2024-03-10 02:30:05.120000"
    ]


def test_text_functions_ignore_locale():
    assert apply(text.capitalize, STRING, ["icy ÉPAIS Mist", " x", "", None]) == [
        "Icy épais mist",
        " x",
        "",
        None,
    ]
    assert apply(text.decimal_text, DOUBLE, [41, -23.45, 2.5e9, 1e-5]) == [
        "41.0",
        "-23.45",
        "2500000000.0",
        "0.00001",
    ]


def test_format_fixed_point_rounds_from_exact_binary_value():
    inputs = [step / 1000 for step in range(-3000, 12_000, 5)] + [
        0.999,
        1e-300,
        1e15 + 0.125,
        2.0**62 + 1024,
        1e22,
    ]
    df = table(schema_of(x=DOUBLE), ({"x": number} for number in inputs))
    formatted_df = df.select(
        text.format_fixed_point(F.col("x")).alias("two"),
        text.format_fixed_point(F.col("x"), 1).alias("one"),
    )
    assert values(formatted_df) == [
        (f"{number:.2f}", f"{number:.1f}") for number in inputs
    ]
