from __future__ import annotations

from functools import partial

import pytest

from meteospark import cli
from meteospark.schemas import MissingColumnsError
from meteospark.sources.service import LiveService
from tests.builders import body, replies, values


@pytest.fixture
def run(tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command against a stubbed service and returns its stdout.

    Any ``~`` in the command is replaced with the test's temporary directory.
    """
    response_body = body()
    monkeypatch.setattr(
        cli, "LiveService", partial(LiveService, get=lambda url: (200, response_body))
    )
    # Dummy access key, used only for testing.
    monkeypatch.setenv(cli.ACCESS_KEY_VARIABLE, "made-up-key")

    def run_command(command):
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_daily_pipeline_end_to_end(spark, run, tmp_path):
    run(
        "poll --url https://weather.example --inbox ~/inbox --cities A B --now 2024-01-10T13:10+01:00"
    )
    run(
        "load --warehouse ~/by_batch --replies ~/inbox/poll_20240110_121000 --batch noon --no-wide"
    )
    run("stream --warehouse ~/by_stream --inbox ~/inbox")
    run("archive --warehouse ~/by_stream --archive ~/archive --now 2024-01-11T00:30")
    run("restore --warehouse ~/restored --archive ~/archive")
    run("report --warehouse ~/restored --output ~/report")
    assert values(spark.read.parquet(f"{tmp_path}/report/most_common_condition")) == [
        ("A", "Fair", 2)
    ]
    assert "**A** with a temperature of **26.85**" in str(
        values(spark.read.parquet(f"{tmp_path}/report/headlines"))
    )
    assert "|A        |26.85          |" in run("charts --warehouse ~/by_batch")
    assert "cities: cities_data_20240111_080000" in run(
        "export --warehouse ~/restored --downloads ~/csv --now 2024-01-11T08:00"
    )


def test_maintenance_browse_and_export_commands(run, tmp_path):
    replies({}, {"body": body(rain=None)}).write.parquet(str(tmp_path / "waiting"))
    run(
        "recover --warehouse ~/tables --archive ~/archive --replies ~/waiting --batch waiting"
    )
    assert "1 facts recovered" in run(
        "reload --warehouse ~/tables --forgive null_sections"
    )
    assert "raw_data: 3 batches merged" in run("compact --warehouse ~/tables --wide")
    browse_output = run(
        "browse --warehouse ~/tables --columns cities=country,city_name"
    )
    assert (
        "**Cities table** (1 rows)\n+-------+---------+\n|country|city_name|"
        in browse_output
    )
    assert "**Weather Analysis table** (2 rows)" in browse_output
    with pytest.raises(MissingColumnsError, match="mayor"):
        run("browse --warehouse ~/tables --columns cities=mayor")
    export_output = run(
        "export --warehouse ~/tables --downloads ~/csv --columns cities=country,city_name --end 2024-01-02"
    )
    assert "wide_observations: empty" in export_output
    assert [path.read_text() for path in tmp_path.glob("csv/cities_*/*.csv")] == [
        "COUNTRY,CITY_NAME\nXA,A\n"
    ]


def test_empty_report_prints_no_data_message(run):
    output = run("report --warehouse ~/nothing")
    assert output.count("No data available to analyze.") == 12
    assert "|" not in output


def test_current_shows_conditions_for_default_cities(run):
    output = run("current --url https://weather.example --country XA")
    assert output.count("open blue") == 7
    assert "High: 28.1°C | Low: 25.35°C" in output


def test_runs_query_by_name(run, small_dir):
    assert "condition_count" in run(f"query distinct_conditions {small_dir}")
