"""Command-line interface for running jobs and queries against a warehouse.

The exit status is 0 on success, and 1 if a load is rejected or loads no file for a table, if a data quality test
fails or if a query is rejected or fails.
"""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tidebook.models.star import DIMENSION_KEYS, FACT_TABLE, build_star
from tidebook.plans import backfill, build, load, refresh
from tidebook.plans.checked_load import RejectedReleaseError, validate_and_load
from tidebook.plans.inventory import build_inventory
from tidebook.plans.reports import REPORTS, store_reports
from tidebook.quality.dictionary import build_data_dictionary
from tidebook.quality.repair import store_repaired
from tidebook.quality.rules import QualityReport, run_tests
from tidebook.revisions.merge import update_marts
from tidebook.schema import MARTS, REVISIONS
from tidebook.serving.desk import MAX_ROW_LIMIT, QueryResult, ReadOnlySqlExecutor
from tidebook.serving.keywords import KeywordTranslator
from tidebook.serving.plain_language import ask
from tidebook.session import build_session
from tidebook.sources.tables import Table
from tidebook.sources.warehouse import DEFAULT_DATABASES, Warehouse
from tidebook.streaming.figures import ExportTotalsJob, LatestFiguresJob
from tidebook.streaming.files import ValueFileIngestJob
from tidebook.streaming.job import LoadedValuesJob
from tidebook.streaming.monitoring import (
    RevisionAlertsJob,
    UnitPricesJob,
    WeeklyRevisionsJob,
)

Command = Callable[[Warehouse, argparse.Namespace], bool]

STREAMS = {
    "value-files": ValueFileIngestJob,
    "latest-figures": LatestFiguresJob,
    "export-totals": ExportTotalsJob,
    "weekly-revisions": WeeklyRevisionsJob,
    "unit-prices": UnitPricesJob,
    "revision-alerts": RevisionAlertsJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    warehouse = Warehouse.open(build_session(), options.warehouse, *options.databases)
    return 0 if options.run(warehouse, options) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidebook", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--databases",
        nargs=3,
        default=DEFAULT_DATABASES,
        metavar=("RAW", "STAGING", "MARTS"),
        help="their names",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    release_parser, strict_parser, timeout_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    release_parser.add_argument(
        "release", help="the folder with the release's CSV files"
    )
    strict_parser.add_argument(
        "--strict", action="store_true", help="stop on an unreadable number"
    )
    timeout_parser.add_argument(
        "--timeout",
        type=float,
        metavar="SECONDS",
        help="give up on a statement that runs longer",
    )

    add_command("refresh", _cmd_refresh, release_parser, strict_parser).add_argument(
        "--run-id", help="give the same id to resume a stopped run"
    )
    add_command("load", _cmd_load, release_parser).add_argument(
        "--checked",
        action="store_true",
        help="stop at a file that lacks a column, and keep its table as it is",
    )
    add_command("build", _cmd_build, strict_parser)
    add_command("star", _cmd_star)
    add_command("repair", _cmd_repair)
    add_command("test", _cmd_test)
    add_command("docs", _cmd_docs)
    add_command("report", _cmd_report).add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add_command("backfill", _cmd_backfill, release_parser).add_argument(
        "--years",
        type=int,
        nargs=2,
        required=True,
        metavar=("FIRST", "LAST"),
        help="both included",
    )
    add_command("revise", _cmd_revise).add_argument(
        "revisions", help="a Parquet table of all revisions since the last load"
    )
    add_command("ask", _cmd_ask, timeout_parser).add_argument("question")

    sql_parser = add_command("sql", _cmd_sql, timeout_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--limit", type=int, help=f"the rows to show, {MAX_ROW_LIMIT} at most"
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("source", help="the folder to watch")
    stream_parser.add_argument(
        "--every",
        help="keep running and look for input this often, for example '1 minute'",
    )
    return parser


def _cmd_refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load a release, rebuild all models and test them."""
    report = refresh.refresh(warehouse, options.release, options.run_id, options.strict)
    _show_report(load.summary(warehouse.spark, report.loads))
    return _show_quality(warehouse, report.quality) and load.all_loads_succeeded(
        report.loads
    )


def _cmd_load(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Overwrite the four raw tables with data from a release."""
    try:
        reports = (validate_and_load if options.checked else load.load_release)(
            warehouse, options.release
        )
    except RejectedReleaseError as error:
        print(f"Not loaded: {error}")
        return False
    return _show_report(
        load.summary(warehouse.spark, reports)
    ) and load.all_loads_succeeded(reports)


def _cmd_build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Build the staging views and the marts from the raw tables."""
    build.build_all(warehouse, options.strict)
    return _show_report(build_inventory(warehouse, "staging", "marts"))


def _cmd_star(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Build the star schema from the raw tables without double-counting records."""
    build_star(warehouse)
    return _show_sizes(map(warehouse.mart, [FACT_TABLE, *DIMENSION_KEYS]))


def _cmd_repair(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Write copies of the raw trade tables with malformed codes and numbers repaired."""
    return _show_sizes(store_repaired(warehouse).values())


def _cmd_test(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Run the data quality tests on the stored marts."""
    return _show_quality(warehouse, run_tests(warehouse.marts()))


def _cmd_docs(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Print the data dictionary for the stored marts."""
    return _show_report(build_data_dictionary(warehouse.marts()))


def _cmd_report(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Write data quality reports, dashboard tables or analyses to the marts database."""
    return _show_sizes(store_reports(warehouse, options.names))


def _cmd_backfill(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Backfill a range of years in the value history from a release."""
    history_table = backfill.backfill(warehouse, options.release, *options.years)
    return _show_report(
        history_table.read().groupBy("trade_year").count().orderBy("trade_year")
    )


def _cmd_revise(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Merge revisions into the raw tables and rebuild the affected years of the marts."""
    rebuilt_years = update_marts(
        warehouse, warehouse.spark.read.schema(REVISIONS).parquet(options.revisions)
    )
    print("Rebuilt years:", *rebuilt_years)
    return True


def _cmd_sql(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run one read-only query on the marts and the stored reports."""
    return _show_answer(
        _create_sql_desk(warehouse, options).run(options.statement, options.limit)
    )


def _cmd_ask(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Translate a natural-language question into SQL and run it."""
    raw_tables = warehouse.raw_tables()
    sql_executor = _create_sql_desk(warehouse, options)
    response = ask(
        sql_executor,
        options.question,
        KeywordTranslator(raw_tables.country, raw_tables.commodity),
    )
    if response.message:
        print(f"Not answered: {response.message}")
        return False
    print(response.sql_text)
    preview = sql_executor.run(response.sql_text, MAX_ROW_LIMIT)
    if _show_answer(preview) and len(preview.rows) == MAX_ROW_LIMIT:
        print(f"No more are shown. The whole answer has {response.rows.count()} rows.")
    return preview.answered


def _cmd_stream(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class = STREAMS[options.job]
    extra_args = (
        [warehouse.raw("raw_trade_value").read()]
        if issubclass(job_class, LoadedValuesJob)
        else []
    )
    job = job_class(
        warehouse.spark,
        options.source,
        f"{warehouse.root}/streams/{options.job}",
        *extra_args,
    )
    job.start(options.every).awaitTermination()
    print(f"{job.folder}: {job.read().count()} rows")
    return True


def _create_sql_desk(
    warehouse: Warehouse, options: argparse.Namespace
) -> ReadOnlySqlExecutor:
    optional_tables = [
        table
        for table in map(warehouse.mart, [*REPORTS, FACT_TABLE, *DIMENSION_KEYS])
        if table.attach()
    ]
    allowed_tables = [
        *map(warehouse.mart, MARTS),
        *optional_tables,
        warehouse.raw("ref_country"),
    ]
    return ReadOnlySqlExecutor(*allowed_tables, seconds_per_statement=options.timeout)


def _show_report(report_df: DataFrame) -> bool:
    report_df.show(MAX_ROW_LIMIT, truncate=False)
    return True


def _show_sizes(tables: Iterable[Table]) -> bool:
    for table in tables:
        print(f"{table.name}: {table.read().count()} rows")
    return True


def _show_quality(warehouse: Warehouse, quality_report: QualityReport) -> bool:
    _show_report(quality_report.to_frame(warehouse.spark))
    return quality_report.passed


def _show_answer(result: QueryResult) -> bool:
    if result.rows:
        print(
            pd.DataFrame(result.rows, columns=result.schema.names).to_string(
                index=False
            )
        )
    print(
        f"{len(result.rows)} rows"
        if result.answered
        else f"Not answered: {result.message}"
    )
    return result.answered
