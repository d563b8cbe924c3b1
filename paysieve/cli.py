"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paysieve.catalog import get_analyses
from paysieve.incremental.attributes import AttributeHistory
from paysieve.incremental.corrections import CorrectedTable
from paysieve.incremental.merge import BatchOrderError, MergedTable, backfill
from paysieve.incremental.region_risk import RegionRiskHistory
from paysieve.operators.cleaning import clean
from paysieve.plans import jobs
from paysieve.plans.load import Load, LoadFailedError
from paysieve.quality.csv_checks import check_headers
from paysieve.quality.history import log_quality
from paysieve.quality.metrics import Mode, quality_by_delivery, quality_report
from paysieve.reports.sales import TOP_SALES, Latest
from paysieve.schema import FEED_SCHEMA, SALE, MissingColumnsError
from paysieve.session import build_session
from paysieve.sources.csv_files import PREVIEW_ROWS, CsvDelivery, read_uniform_csv
from paysieve.sources.daily_table import DailyTable
from paysieve.sources.database import Database
from paysieve.sources.folder import Folder
from paysieve.sources.parquet import is_plain_table, is_within_folder, read_typed, store
from paysieve.sources.text_files import naming_unreadable_files
from paysieve.streaming.intake import CsvCleaner, QualityMonitor
from paysieve.streaming.job import MAX_FILES_PER_BATCH, csv_stream, feed_stream
from paysieve.streaming.risk import AmountAlerts, HourlyRegionRisk, SenderSessions
from paysieve.streaming.sales import (
    LatestSalePerReceiver,
    LatestTopSales,
    RefundMatcher,
)

_USER_ERRORS = (
    AnalysisException,
    OSError,
    BatchOrderError,
    LoadFailedError,
    MissingColumnsError,
)
# Maps each update strategy to its table class and update function.
_UPDATES = {
    "merge": (MergedTable, MergedTable.merge),
    "correct": (CorrectedTable, CorrectedTable.apply),
    "backfill": (DailyTable, backfill),
    "region-risk": (RegionRiskHistory, RegionRiskHistory.update),
    "attributes": (AttributeHistory, AttributeHistory.update),
}
_STREAMS = {
    "csv-clean": CsvCleaner,
    "quality": QualityMonitor,
    "hourly-risk": HourlyRegionRisk,
    "top-sales": LatestTopSales,
    "latest-sales": LatestSalePerReceiver,
    "sessions": SenderSessions,
    "refunds": RefundMatcher,
    "alerts": AmountAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, analysis in get_analyses().items():
            print(f"{name:32} {analysis.__doc__}")
        return 0
    if options.command == "stream" and (options.job == "alerts") != bool(
        options.history
    ):
        parser.error("--history is required for the alerts job, and only for that")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"paysieve {options.command}"
    )
    if "input" in options and "output" in options:
        source, target = (
            Folder(spark, path).address for path in (options.input, options.output)
        )
        if is_within_folder(source, target) or is_within_folder(target, source):
            parser.error("neither the input nor the output may lie within the other")
    try:
        with naming_unreadable_files():
            report = options.run(spark, options)
    except _USER_ERRORS as error:
        print(f"paysieve: {error}", file=sys.stderr)
        return 1
    if report is not None:
        report.show(100, truncate=False)
    return 0


def _run_preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read every file of a CSV delivery in full and print the first records."""
    delivery = CsvDelivery(spark, options.input)
    if options.any_layout:
        jobs.inspect_files(delivery, options.rows)
    else:
        jobs.preview(delivery.screen(options.strict), options.rows)


def _run_check_headers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a report of each CSV file's missing columns, extra columns and ragged record count."""
    report = store(check_headers(CsvDelivery(spark, options.input)), options.output)
    return report.groupBy("accepted", "missing_columns", "extra_columns").count()


def _run_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute and write the quality metrics of a CSV delivery."""
    if options.amount:
        df = read_uniform_csv(spark, options.input)
        report = store(quality_report(df, options.amount, options.mode), options.output)
    else:
        report = jobs.measure_quality(
            _open_csv_delivery(spark, options), options.output, options.mode
        )
    if options.jdbc_url:
        log_quality(report, _build_database(options))
    return report


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a CSV delivery and write the resulting table."""
    if options.amount:
        clean_df = store(
            clean(read_uniform_csv(spark, options.input), options.amount),
            options.output,
        )
    else:
        clean_df = jobs.store_clean(_open_csv_delivery(spark, options), options.output)
    return clean_df.selectExpr("count(*) AS clean_rows")


def _run_region_risk(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the regions in a clean table by mean risk and write the report."""
    return jobs.report_region_risk(spark, options.input, options.output)


def _run_latest_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the top sales for the latest timestamp or date in a clean table."""
    return jobs.report_latest_sales(
        spark, options.input, options.output, options.latest, options.type, options.rows
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a CSV delivery and write quality metrics, a clean table and both reports."""
    delay = timedelta(seconds=options.retry_delay)
    database = _build_database(options) if options.jdbc_url else None
    load = Load(
        spark, options.input, options.output, options.strict, delay, database=database
    )
    return load.run(options.resume).summary()


def _run_log_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the quality metrics of each feed delivery to a database table."""
    reports = quality_by_delivery(read_typed(spark, options.feed, FEED_SCHEMA))
    return log_quality(reports, _build_database(options))


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a stored table from a feed's Parquet files."""
    table_class, update = _UPDATES[options.how]
    table = table_class(spark, options.table)
    if not isinstance(table, DailyTable) and is_plain_table(spark, options.table):
        raise FileExistsError(
            f"--how {options.how} needs a folder of its own, not a Parquet table"
        )
    if options.start_from:
        table.create(read_typed(spark, options.start_from))
    update(table, read_typed(spark, options.feed, FEED_SCHEMA))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in a directory."""
    history = [read_typed(spark, options.history)] if options.history else []
    job = _STREAMS[options.job](spark, options.output, *history)
    read_stream = csv_stream if isinstance(job, CsvCleaner) else feed_stream
    stream = read_stream(spark, options.input, options.files_per_batch)
    job.start(stream, options.every).awaitTermination()


def _run_analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named analysis on a data directory."""
    result = get_analyses()[options.name](spark, options.data_dir)
    return store(result, options.output) if options.output else result


def _open_csv_delivery(spark: SparkSession, options: argparse.Namespace) -> CsvDelivery:
    delivery = CsvDelivery(spark, options.input)
    jobs.store_refusals(delivery, f"{options.output.rstrip('/')}_refused_files")
    return delivery.screen(options.strict)


def _build_database(options: argparse.Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(options.jdbc_url, properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Analytics for payment data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    preview = add_command("preview", _run_preview, "input")
    preview.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    preview.add_argument(
        "--any-layout", action="store_true", help="show each file under its own header"
    )
    add_command("check-headers", _run_check_headers, "input", "output")

    quality = add_command("quality", _run_quality, "input", "output")
    quality.add_argument("--mode", choices=get_args(Mode), default="row_exact")
    cleaning = add_command("clean", _run_clean, "input", "output")
    for generic_parser in (quality, cleaning):
        generic_parser.add_argument(
            "--amount",
            metavar="COLUMN",
            help="take files of any one layout with this amount column, and infer their types",
        )
    add_command("region-risk", _run_region_risk, "input", "output")

    sales = add_command("latest-sales", _run_latest_sales, "input", "output")
    sales.add_argument("--latest", choices=get_args(Latest), default="instant")
    sales.add_argument("--type", default=SALE, help="the transaction type to report")
    sales.add_argument("--rows", type=int, default=TOP_SALES)

    load = add_command("load", _run_load, "input", "output")
    load.add_argument(
        "--resume", action="store_true", help="skip what the last load finished"
    )
    load.add_argument("--retry-delay", type=float, default=60, metavar="SECONDS")
    for ingest_parser in (preview, quality, cleaning, load):
        ingest_parser.add_argument(
            "--strict", action="store_true", help="fail if a file is refused"
        )

    log = add_command("log-quality", _run_log_quality, "feed")
    for metrics_parser in (quality, load, log):
        metrics_parser.add_argument(
            "--jdbc-url", required=metrics_parser is log, help="append the metrics here"
        )
        metrics_parser.add_argument(
            "--properties", type=Path, help="a JSON file of connection properties"
        )

    update = add_command("update", _run_update, "feed", "table")
    update.add_argument("--how", choices=_UPDATES, required=True)
    update.add_argument(
        "--start-from", metavar="CLEAN_TABLE", help="first start afresh from this"
    )

    stream = add_command("stream", _run_stream, "input", "output")
    stream.add_argument("--job", choices=_STREAMS, required=True)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="such as '5 minutes'; else run once"
    )
    stream.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
    stream.add_argument(
        "--history", metavar="CLEAN_TABLE", help="what alerts compare with"
    )

    analyze = add_command("analyze", _run_analyze)
    analyze.add_argument(
        "name", choices=get_analyses(), metavar="name", help="see the list command"
    )
    analyze.add_argument("data_dir")
    analyze.add_argument("--output", help="store the whole result here")
    subparsers.add_parser("list", help="List the analyses.")
    return parser
