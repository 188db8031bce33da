"""Run the warehouse jobs from the command line: ``python -m lossbook COMMAND``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import queries as analytics
from lossbook.learning import queries as learning
from lossbook.models.book import Book
from lossbook.models.reports import table_summary
from lossbook.plans import build, export, history, ingest, layers, payments, release
from lossbook.plans.run import StageError, run_all
from lossbook.quality import queries as quality
from lossbook.quality.checks import WARN
from lossbook.quality.monitoring import source_freshness
from lossbook.quality.suites import override_severities
from lossbook.session import create_session
from lossbook.settings import Settings
from lossbook.sources.feeds import Feeds
from lossbook.sources.payment_files import read_file_lines
from lossbook.sources.schemas import FEEDS
from lossbook.sources.tables import MissingTableError, Warehouse
from lossbook.streaming.jobs import STREAMING_JOBS, start_from_landing

log = logging.getLogger("lossbook")

_READERS = {
    "parquet": Feeds.from_parquet,
    "csv": Feeds.from_csv,
    "catalog": Feeds.from_catalog,
}
_REPORTS = {
    name: query
    for module in (quality, analytics, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
# These reports also write a model, profiles or an extract to the path in their third argument.
_REPORTS_WITH_ARTIFACTS = {
    name
    for name, query in _REPORTS.items()
    if query.__module__ == learning.__name__ or query is analytics.reserving_extract
}
_MAX_DISPLAY_ROWS = 200

_OPTIONS = {
    "--output": {"required": True, "help": "folder for the CSV extracts"},
    "--strict": {
        "action": "store_true",
        "help": "build nothing on a table that fails a test",
    },
    "--warn": {
        "nargs": "+",
        "default": [],
        "metavar": "TEST",
        "help": "relations, or single tests as relation.subject.test, whose failures only warn",
    },
    "--schema": {
        "required": True,
        "help": "catalog schema in which to register the marts",
    },
    "--prefix": {
        "default": "",
        "help": "the catalog's schemas are PREFIX_raw, PREFIX_marts, ...",
    },
    "--views": {
        "nargs": "*",
        "default": layers.DEFAULT_VIEWS,
        "choices": layers.POSSIBLE_VIEWS,
        "metavar": "RELATION",
        "help": "staging and intermediate relations to be views (default: all but policy_versions)",
    },
    "--save-as": {
        "metavar": "TABLE",
        "help": "also store every row as this warehouse table",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the payment fact from scratch",
    },
    "--files": {"required": True, "help": "folder of delivered payment files"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the clock (default: this machine's)",
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder per streamed feed",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files that one batch takes from a feed",
    },
    "--stored": {
        "action": "store_true",
        "help": "read the last build's tables where possible",
    },
    "name": {
        "choices": sorted(_REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "statement": {"help": "a SELECT over the warehouse's tables"},
}


def run_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Load the feeds, replay policy history, build and test the marts, and export."""
    output = Warehouse(book.spark, args.output)
    check_options = (args.strict, args.severities)
    result, export_paths = run_all(
        book.feeds, warehouse, output, book.settings, *check_options
    )
    _show_check_results(result.report)
    _print_locations(export_paths)


def load_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Store the feeds as raw tables, and profile their columns."""
    raw_feeds = ingest.load_raw_feeds(book.feeds, warehouse)
    _show(ingest.column_profile(raw_feeds).orderBy("feed", "column_name"))


def ingest_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Add delivered payment files to the raw tables, and quarantine their bad lines."""
    validated_lines = ingest.ingest_payment_files(
        read_file_lines(book.spark, args.files), warehouse
    )
    _show(validated_lines.groupBy("verdict").count().orderBy("verdict"))


def history_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Replace the policy history with month-end snapshots from --history-start to --as-of."""
    start_date = book.settings.history_start
    end_date = book.settings.as_of
    history_df = history.backfill_history(
        book, warehouse, start_date, end_date, stop_on=end_date
    )
    _show(table_summary({history.HISTORY_TABLE: history_df}))


def snapshot_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Add one snapshot to the policy history."""
    _show(
        table_summary(
            {history.HISTORY_TABLE: history.snapshot_policies(book, warehouse)}
        )
    )


def payments_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Merge recently loaded payments into the payment fact."""
    fact_df = payments.load_payments(book, warehouse, args.full_refresh)
    _show(table_summary({payments.PAYMENT_FACT: fact_df}))


def repair_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Correct the payments that incremental loads left missing or out of date."""
    _show(
        payments.repair_payments(book, warehouse)
        .groupBy("drift")
        .count()
        .orderBy("drift")
    )


def build_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Build and test every table."""
    result = build.build_warehouse(
        book, warehouse, args.strict, args.full_refresh, args.severities
    )
    _show_check_results(result.report)
    if args.strict:
        result.raise_for_errors()


def close_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Run a month-end close and store its loss ratios alongside earlier closes."""
    closes_df = build.close_month(book, warehouse, args.strict, args.severities)
    _show(closes_df.groupBy("close_date").count().orderBy("close_date"))


def check_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Run the data tests on the stored tables. Fails on errors, but not on warnings."""
    result = build.retest_warehouse(book, warehouse, args.severities)
    _show_check_results(result.report)
    result.raise_for_errors()


def freshness_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Show how stale each feed is. Never fails."""
    _show(source_freshness(book.feeds, args.now or datetime.now()))


def export_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Write the reports as CSV."""
    _print_locations(
        export.export_reports(warehouse, Warehouse(book.spark, args.output))
    )


def release_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Rebuild for the end of the month of --as-of, register the marts and deliver the extracts."""
    output = Warehouse(book.spark, args.output)
    result = release.release_month(
        book, book.settings.as_of, args.schema, output, warehouse
    )
    _print_locations(result.tables)
    _print_locations(result.extracts)


def register_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Register the last build's dimensions, facts and marts as catalog tables."""
    _print_locations(release.register_marts(warehouse, args.schema))


def layers_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Append any --feeds to the catalog's raw schema, then build and test downstream layers."""
    if args.feeds:
        layers.Layers(book.spark, args.prefix).land(book.feeds)
    options = (args.prefix, args.views, args.strict, args.severities)
    report = layers.build_layers(book.spark, book.settings, *options)
    _show_check_results(warehouse[build.QUALITY_REPORT].replace(report))


def report_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Run an audit, analysis or model and save the result to a table of the same name."""
    source = build.stored_book(book, warehouse) if args.stored else book
    artifact_args = [args.warehouse] if args.name in _REPORTS_WITH_ARTIFACTS else []
    _show(
        warehouse[args.name].replace(
            _REPORTS[args.name](book.spark, source, *artifact_args)
        )
    )


def stream_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Start or resume a streaming job."""
    start_from_landing(
        args.job, args.landing, book, warehouse, args.every, args.files_per_batch
    ).awaitTermination()


def sql_command(args: Namespace, book: Book, warehouse: Warehouse) -> None:
    """Preview a SQL query on the warehouse, and optionally save the full result."""
    warehouse.create_views()
    result_df = book.spark.sql(args.statement)
    _show(warehouse[args.save_as].replace(result_df) if args.save_as else result_df)


_COMMANDS: dict[Callable[[Namespace, Book, Warehouse], None], tuple[str, ...]] = {
    run_command: ("--output", "--strict", "--warn"),
    load_command: (),
    ingest_command: ("--files",),
    history_command: (),
    snapshot_command: (),
    payments_command: ("--full-refresh",),
    repair_command: (),
    build_command: ("--strict", "--warn", "--full-refresh"),
    close_command: ("--strict", "--warn"),
    check_command: ("--warn",),
    freshness_command: ("--now",),
    export_command: ("--output",),
    release_command: ("--schema", "--output"),
    register_command: ("--schema",),
    layers_command: ("--prefix", "--views", "--strict", "--warn"),
    report_command: ("name", "--stored"),
    stream_command: ("job", "--landing", "--every", "--files-per-batch"),
    sql_command: ("statement", "--save-as"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    args.severities = dict.fromkeys(getattr(args, "warn", ()), WARN)
    try:
        override_severities(args.severities)
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or create_session()
    warehouse = Warehouse(spark, args.warehouse)
    reader = _READERS[args.format]
    if args.format == "csv":
        reader = partial(reader, multiline=args.multiline)
    feeds = reader(spark, args.feeds) if args.feeds else ingest.stored_feeds(warehouse)
    try:
        args.command(args, Book(feeds, settings), warehouse)
    except (
        AnalysisException,
        MissingTableError,
        build.DataTestError,
        StageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    common_parser.add_argument(
        "--feeds",
        help="folder or database of the raw feeds (default: the warehouse's raw tables)",
    )
    common_parser.add_argument(
        "--format", choices=list(_READERS), default="parquet", help="of --feeds"
    )
    common_parser.add_argument(
        "--multiline",
        nargs="*",
        choices=FEEDS,
        metavar="FEED",
        help="the CSV feeds whose values may hold line breaks (default: search each for them)",
    )
    for field in fields(Settings):
        common_parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=date.fromisoformat if field.type is date else field.type,
            default=field.default,
            help="default: %(default)s",
        )

    parser = ArgumentParser(prog="lossbook", description="Run the warehouse jobs.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.removesuffix("_command")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_check_results(report: DataFrame) -> None:
    _show(report.filter("violations > 0").orderBy("relation", "subject", "test"))
    _show(report.groupBy("status").count().orderBy("status"))


def _print_locations(locations: dict[str, str]) -> None:
    for name, location in locations.items():
        print(f"{name}: {location}")
