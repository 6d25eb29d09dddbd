"""The command line. Every command ends with status 0, or with 1 and the reason in the log."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from salesmart.operators.checks import QualityError, enforce_report
from salesmart.operators.cleaning import conform_types
from salesmart.operators.profiling import column_types
from salesmart.operators.quality import audit_warehouse
from salesmart.operators.reports import REPORTS
from salesmart.plans import loading, reporting, serving
from salesmart.plans.dashboard import refresh_cube, refresh_dashboard
from salesmart.plans.end_to_end import run_pipeline
from salesmart.plans.exploration import profile_export, profile_export_files
from salesmart.plans.file_cleaning import clean_files
from salesmart.plans.incremental import add_extract
from salesmart.plans.repair import fact_outcomes, repair_warehouse
from salesmart.queries import named_queries
from salesmart.schema import FACT_SALES, Star
from salesmart.session import build_session
from salesmart.sources import jdbc, releases
from salesmart.sources.csv import folder_lines, read_raw_csv
from salesmart.sources.folders import Folder
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import create_star_schema, read_star, refresh_tables
from salesmart.streaming import feeds, intake, lines, sessions, totals

log = logging.getLogger(__name__)

CHANGE_JOBS = {
    "gate": intake.gate_changes,
    "corrections": intake.pair_quick_corrections,
    "lines": lines.track_lines,
    "net-revenue": lines.track_net_revenue,
    "daily-revenue": totals.track_daily_revenue,
    "top-products": totals.track_top_products,
    "product-names": totals.watch_product_names,
    "sessions": sessions.track_sessions,
}

_HANDLED_ERRORS = (
    QualityError,
    OSError,
    RuntimeError,
    ValueError,
    PySparkException,
    Py4JJavaError,
)

_PATH_ARG_HELP = {
    "exports": "a Latin-1 CSV export, or a folder of them",
    "extract": "a clean UTF-8 CSV file or folder",
    "warehouse": "the warehouse's folder",
    "root": "a warehouse, or the output folder of a job",
    "output": "the folder to write to",
    "inbox": "the folder that files arrive in",
    "data_dir": "a folder of <table>.parquet",
    "file": "a file with one SQL statement",
}


def _load_star_schema(spark: SparkSession, path: str) -> Star:
    """A published warehouse, or five plain Parquet tables."""
    if Folder(spark, f"{path}/{FACT_SALES.name}.parquet").exists():
        return read_star(spark, path)
    return releases.open_release(spark, path).star


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _warn_if_in_memory_catalog(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "Spark's catalog is in memory; configure a metastore to keep the views"
        )


def _register_output_views(spark: SparkSession, args: Namespace) -> None:
    if args.catalog:
        _warn_if_in_memory_catalog(spark)
        releases.open_release(spark, args.output).create_views(args.catalog)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile export files."""
    if args.naive_types:
        _show(column_types(read_raw_csv(spark, args.exports, infer=True)), args)
    elif args.strict:
        _show(profile_export(read_raw_csv(spark, args.exports)), args)
    else:
        _show(profile_export_files(folder_lines(spark, args.exports)), args)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean export files into OUTPUT/lines and list the refused ones."""
    cleaned = clean_files(folder_lines(spark, args.exports), args.output)
    _show(cleaned.refused.orderBy("file_id"), args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse with a clean extract, completely or not at all."""
    loading.load_warehouse(
        spark, args.extract, args.warehouse, line_breaks=args.line_breaks
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the orders of a clean extract that the warehouse does not hold yet."""
    extract = loading.read_extract(spark, args.extract, args.line_breaks)
    add_extract(materialize(extract), args.warehouse)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Run the quality suite on a warehouse; any failed check fails the command."""
    source = (
        loading.read_extract(spark, args.source, args.line_breaks)
        if args.source
        else None
    )
    checks = audit_warehouse(_load_star_schema(spark, args.warehouse), source)
    enforce_report(checks.withColumn("blocking", lit(True)), "audit")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the warehouse's faulty facts, and take in the sound ones of --staged."""
    staged = (
        conform_types(spark.read.parquet(args.staged), FACT_SALES)
        if args.staged
        else None
    )
    outcomes = fact_outcomes(repair_warehouse(spark, args.warehouse, staged))
    _show(outcomes.groupBy("outcome").count().orderBy("outcome"), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show standard reports, or publish them under --output."""
    star = _load_star_schema(spark, args.warehouse)
    names = args.names or list(REPORTS)
    if args.output:
        _show(
            reporting.report_totals(
                reporting.publish_reports(star, args.output, names)
            ),
            args,
        )
        _register_output_views(spark, args)
        return
    if args.catalog:
        raise ValueError("--catalog names published reports, so it needs --output")
    for name, rows in reporting.build_reports(star, names).items():
        print(name)
        _show(rows, args)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's figures and the cube behind its filters."""
    star = _load_star_schema(spark, args.warehouse)
    refresh_cube(star, args.output)
    _show(refresh_dashboard(star, args.output), args)
    _register_output_views(spark, args)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Bring all reports, the dashboard and its cube up to date under their fixed names."""
    _warn_if_in_memory_catalog(spark)
    serving.serve_reports(
        _load_star_schema(spark, args.warehouse), args.output, args.database
    )
    _show(serving.served_totals(spark, args.database), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Clean, load and report in one go."""
    revenue = run_pipeline(
        folder_lines(spark, args.exports), args.output, args.warehouse
    )
    _show(revenue.orderBy(desc("revenue")), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file against the five warehouse tables."""
    _load_star_schema(spark, args.warehouse).create_views()
    _show(spark.sql(Path(args.file).read_text("utf-8")), args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse to the configured JDBC database, or to a --catalog database."""
    star = _load_star_schema(spark, args.warehouse)
    if args.catalog:
        create_star_schema(spark, args.catalog)
        refresh_tables(star, args.catalog)
    else:
        jdbc.write_star(
            star, jdbc.Database.from_settings(spark.conf.getAll), args.strict
        )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small folders that appends and streams leave behind."""
    releases.compact(spark, args.root)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the current release no longer needs. Nothing is removed."""
    for folder in releases.open_release(spark, args.root).unused_folders():
        print(folder)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Land the export files that arrive in a folder, each exactly once."""
    intake.ingest_folder(
        spark, args.inbox, args.output, every=args.every
    ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a job's tables current from the Parquet files of changes that arrive in a folder."""
    changes = feeds.read_inbox(spark, args.inbox, files_per_batch=args.files_per_batch)
    CHANGE_JOBS[args.job](changes, args.output, every=args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Show the result of a named query over a data folder, or write it to a new --output."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description="A sales warehouse on Spark.")
    parser.add_argument("--rows", type=int, default=60, help="how many rows to show")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        summary = command.__doc__
        arguments = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        arguments.set_defaults(command=command)
        for path in paths:
            arguments.add_argument(path, help=_PATH_ARG_HELP[path])
        return arguments

    def flag(arguments: ArgumentParser, name: str, meaning: str) -> None:
        arguments.add_argument(name, action="store_true", help=meaning)

    profiler = add(profile, "exports")
    auditor = add(audit, "warehouse")
    flag(profiler, "--strict", "stop at a wrong header or a malformed line")
    flag(
        profiler,
        "--naive-types",
        "show the types that a reader without a schema would guess",
    )
    auditor.add_argument("--source", help="the extract to compare the rows with")
    add(clean, "exports", "output")
    for reader in (
        add(load, "extract", "warehouse"),
        add(append, "extract", "warehouse"),
        auditor,
    ):
        flag(
            reader,
            "--line-breaks",
            "values hold line breaks, so a file cannot be split",
        )
    add(run, "exports", "output", "warehouse")
    add(sql, "warehouse", "file")
    target = add(export, "warehouse").add_mutually_exclusive_group()
    target.add_argument("--catalog", metavar="DATABASE")
    flag(
        target,
        "--strict",
        "let the JDBC database enforce the foreign and unique keys too",
    )
    add(repair, "warehouse").add_argument(
        "--staged", help="Parquet files of further facts"
    )
    add(serve, "warehouse", "output").add_argument(
        "database", help="where the views are kept"
    )
    add(compact, "root")
    add(unused, "root")

    reports = add(report, "warehouse")
    queries = add(query, "data_dir")
    reports.add_argument("names", nargs="*", help=f"default: {', '.join(REPORTS)}")
    queries.add_argument(
        "name", choices=named_queries(), metavar="name", help="%(choices)s"
    )
    for showing in (reports, queries):
        showing.add_argument("--output", help=_PATH_ARG_HELP["output"])

    for publishing in (reports, add(dashboard, "warehouse", "output")):
        publishing.add_argument(
            "--catalog", metavar="DATABASE", help="keep views of the output"
        )

    files = add(ingest, "inbox", "output")
    changes = add(follow, "inbox", "output")
    changes.add_argument("job", choices=CHANGE_JOBS)
    changes.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    for streaming in (files, changes):
        streaming.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
    return parser


def _format_error(failure: Exception) -> str:
    """The message of a failure and of its causes, without the JVM's stack frames."""
    return "\n".join(
        line for line in str(failure).splitlines() if not line.startswith("\t")
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except _HANDLED_ERRORS as failure:
        log.error("%s", _format_error(failure))
        return 1
    return 0
