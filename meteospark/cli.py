"""Command-line interface with one subcommand per scheduled or manual job."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import display
from meteospark.operators.payloads import ParseOptions, flatten_responses
from meteospark.operators.selection import DateRange, filter_by_date_range
from meteospark.plans import archiving, exports, loading, maintenance, polling, reports
from meteospark.queries.catalog import QUERIES
from meteospark.schemas import RESPONSES_SCHEMA, REQUESTS_SCHEMA
from meteospark.session import build_session, materialize, scratch_scope
from meteospark.sources.service import LiveService
from meteospark.sources.warehouse import Warehouse
from meteospark.streaming.inbox import run_available_now, read_inbox
from meteospark.streaming.loading import load_stream

# Read the access key from the environment because command-line arguments end up in logs.
ACCESS_KEY_VARIABLE = "METEOSPARK_ACCESS_KEY"

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--archive": {"required": True, "help": "root folder of the daily archive"},
    "--inbox": {"required": True, "help": "folder in which polls are landed"},
    "--replies": {
        "required": True,
        "help": "one landed poll, or any other folder of replies",
    },
    "--batch": {
        "required": True,
        "help": "name of this batch; a name is loaded only once",
    },
    "--downloads": {"required": True, "help": "folder for the CSV downloads"},
    "--url": {"required": True, "help": "address of the weather service"},
    "--requests": {
        "help": "Parquet table of the places to ask for, instead of --cities"
    },
    "--cities": {
        "nargs": "+",
        "default": polling.DEFAULT_CITIES,
        "help": "names of the cities to ask for",
    },
    "--country": {"help": "country code of --cities"},
    "--tasks": {
        "type": int,
        "default": 4,
        "help": "tasks that ask the service at once (default: %(default)s)",
    },
    "--threads": {
        "type": int,
        "default": 8,
        "help": "requests that a task has under way (default: %(default)s)",
    },
    "--icons": {
        "default": display.ICON_BASE_URL,
        "help": "address under which the condition icons lie",
    },
    "--zone": {"default": "UTC", "help": "time zone of stored observation times"},
    "--no-wide": {
        "action": "store_true",
        "help": "do not store the wide table; reports then join the star schema",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when the inbox is worked off",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "archive every past day, not only yesterday",
    },
    "--forgive": {
        "required": True,
        "nargs": "+",
        "choices": [field.name for field in fields(ParseOptions)],
        "help": "the slips of the service to correct",
    },
    "--through": {"help": "name of the last batch to merge (default: all)"},
    "--wide": {
        "action": "store_true",
        "help": "also rebuild the wide table, which folds changed labels into it",
    },
    "--columns": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE=A,B",
        "help": "the columns to keep of a table, such as cities=city_name,country (default: all)",
    },
    "--start": {"type": date.fromisoformat, "help": "first date (default: 2024-01-01)"},
    "--end": {
        "type": date.fromisoformat,
        "help": "date whose midnight ends the range (default: tomorrow)",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to run for (default: the present)",
    },
    "--output": {
        "help": "new folder to write each result to as Parquet, instead of showing its first rows"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of Parquet tables"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    options.now = getattr(options, "now", None) or datetime.now(UTC).replace(
        microsecond=0
    )
    if options.now.tzinfo:
        options.now = options.now.astimezone(UTC).replace(tzinfo=None)
    with scratch_scope():
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meteospark", description="Load, archive and analyse weather observations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command(
        "poll",
        _poll,
        "--url",
        "--inbox",
        "--requests",
        "--cities",
        "--country",
        "--tasks",
        "--threads",
        "--now",
    )
    add_command(
        "current",
        _current,
        "--url",
        "--requests",
        "--cities",
        "--country",
        "--icons",
        "--output",
    )
    add_command(
        "load", _load, "--warehouse", "--replies", "--batch", "--zone", "--no-wide"
    )
    add_command(
        "stream", _stream, "--warehouse", "--inbox", "--follow", "--zone", "--no-wide"
    )
    add_command("reload", _reload, "--warehouse", "--forgive", "--zone")
    add_command("compact", _compact, "--warehouse", "--through", "--wide")
    add_command("archive", _archive, "--warehouse", "--archive", "--catch-up", "--now")
    add_command("restore", _restore, "--warehouse", "--archive", "--zone")
    add_command(
        "recover",
        _recover,
        "--warehouse",
        "--archive",
        "--replies",
        "--batch",
        "--zone",
        "--now",
    )
    add_command(
        "report", _report, "--warehouse", "--start", "--end", "--now", "--output"
    )
    add_command("charts", _charts, "--warehouse", "--output")
    add_command("browse", _browse, "--warehouse", "--columns")
    add_command(
        "export",
        _export,
        "--warehouse",
        "--downloads",
        "--columns",
        "--start",
        "--end",
        "--now",
    )
    add_command("query", _query, "name", "data_dir", "--output")
    return parser


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Ask the weather service for every place and land the replies."""
    service = LiveService(options.url, options.now, options.tasks, options.threads)
    for name in polling.poll(
        _build_requests(spark, options),
        service,
        os.environ.get(ACCESS_KEY_VARIABLE),
        options.inbox,
    ):
        print(f"{options.inbox}/{name}")


def _current(spark: SparkSession, options: Namespace) -> None:
    """Show the current conditions of every place, without loading them."""
    service = LiveService(options.url, options.now)
    responses_df = materialize(
        polling.fetch_responses(
            _build_requests(spark, options),
            service,
            os.environ.get(ACCESS_KEY_VARIABLE),
        )
    )
    cards_df = display.condition_cards(flatten_responses(responses_df), options.icons)
    _output_results(
        {
            "current_conditions": display.current_conditions(responses_df),
            "condition_cards": cards_df,
        },
        options,
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load one batch of replies into the stored tables."""
    warehouse = Warehouse(spark, options.warehouse)
    loading.hourly_load(
        warehouse, options.replies, options.batch, options.zone, not options.no_wide
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Load every poll in the inbox that has not been loaded from it yet."""
    writer = load_stream(
        read_inbox(spark, options.inbox, RESPONSES_SCHEMA),
        options.warehouse,
        options.zone,
        not options.no_wide,
    )
    if options.follow:
        writer.trigger(processingTime="1 minute").start().awaitTermination()
    else:
        run_available_now(writer)


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Load the stored rejects that the given corrections make acceptable."""
    parse_options = ParseOptions(**dict.fromkeys(options.forgive, True))
    facts_df = loading.reload_rejects(
        Warehouse(spark, options.warehouse), parse_options, options.zone
    )
    print(f"{facts_df.count()} facts recovered so far")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge small batches into a few files per day."""
    warehouse = Warehouse(spark, options.warehouse)
    for table, batches in maintenance.compact_warehouse(
        warehouse, options.through
    ).items():
        print(f"{table}: {len(batches)} batches merged")
    if options.wide:
        loading.rebuild_wide(warehouse)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive yesterday's landing rows and wide rows."""
    warehouse = Warehouse(spark, options.warehouse)
    today = options.now.date()
    if options.catch_up:
        archiving.catch_up(
            warehouse.landing.read(), warehouse.read_wide(), options.archive, today
        )
    else:
        wide_df = warehouse.read_wide(DateRange(today - archiving.ONE_DAY, today))
        archiving.archive_previous_day(
            warehouse.landing.read(), wide_df, options.archive, today
        )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the landing table, the star schema and the wide table from the archive."""
    archiving.restore(
        Warehouse(spark, options.warehouse), options.archive, options.zone
    )


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Restore the tables, load the replies that are waiting and catch up on the archive."""
    warehouse = Warehouse(spark, options.warehouse)
    responses_df = polling.read_landed_responses(spark, options.replies)
    archiving.recover(
        warehouse,
        options.archive,
        responses_df,
        options.batch,
        options.now.date(),
        options.zone,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run the twelve analyses over a date range, and say why if one is empty."""
    wide_df = Warehouse(spark, options.warehouse).read_wide()
    report = reports.analysis_report(
        wide_df, options.start, options.end, options.now.date()
    )
    notices = dict(
        report.notices()
        .filter("notice IS NOT NULL")
        .select("analysis", "notice")
        .collect()
    )
    headlines_df = display.headlines(*(report[name] for name in display.HEADLINES))
    has_headlines = not notices.keys() >= display.HEADLINES.keys()
    _output_results(
        {"headlines": headlines_df, **report} if has_headlines else report,
        options,
        notices,
    )


def _charts(spark: SparkSession, options: Namespace) -> None:
    """Compute the data of the six charts and the labels printed on them."""
    wide_df = Warehouse(spark, options.warehouse).read_wide()
    _output_results(
        {
            **reports.chart_datasets(wide_df),
            "chart_labels": reports.chart_labels(wide_df),
        },
        options,
    )


def _browse(spark: SparkSession, options: Namespace) -> None:
    """Show the size and the first rows of the four stored tables."""
    for view in exports.browse(
        Warehouse(spark, options.warehouse).browsable_tables(),
        _parse_column_options(options),
    ).values():
        print(view.caption)
        if view.row_count:
            view.rows.show(truncate=False)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the four stored tables as CSV; of the wide table only a date range, if one is given."""
    tables = Warehouse(spark, options.warehouse).browsable_tables()
    if options.start or options.end:
        date_range = DateRange.with_defaults(
            options.start, options.end, options.now.date()
        )
        tables["wide_observations"] = filter_by_date_range(
            tables["wide_observations"], date_range
        )
    for table, name in exports.export_tables(
        tables, options.downloads, options.now, _parse_column_options(options)
    ).items():
        print(f"{table}: {name or 'empty, not exported'}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one ready-made query over a folder of Parquet tables."""
    _output_results(
        {options.name: QUERIES[options.name](spark, options.data_dir)}, options
    )


def _build_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.requests:
        return spark.read.schema(REQUESTS_SCHEMA).parquet(options.requests)
    return polling.build_city_requests(spark, options.cities, options.country)


def _parse_column_options(options: Namespace) -> dict[str, list[str]]:
    return {
        table: columns.split(",")
        for table, _, columns in (spec.partition("=") for spec in options.columns)
    }


def _output_results(
    results: Mapping[str, DataFrame],
    options: Namespace,
    notices: Mapping[str, str] | None = None,
) -> None:
    for name, df in results.items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
        if notices and name in notices:
            print(f"{name}: {notices[name]}")
        elif not options.output:
            print(name)
            df.show(truncate=False)
