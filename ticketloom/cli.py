"""The command line: one subcommand per job."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.aliases import respellings
from ticketloom.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_incidents
from ticketloom.operators.csv_records import to_raw_table
from ticketloom.plans.erasure import UserDataEraser
from ticketloom.plans.feed_loads import KEEP_FIRST, KEEP_LATEST, FeedLoader
from ticketloom.plans.ingest import ingest_files, validate_incidents
from ticketloom.plans.reporting import refresh_dashboard, report_on, run_reporting
from ticketloom.plans.stored_reports import ALL_REPORTS, StoredRetention, StoredTrend
from ticketloom.plans.table_analysis import run_table_analysis
from ticketloom.queries.catalogue import QUERIES
from ticketloom.schemas import INCIDENT_FEED, RAW_INCIDENTS
from ticketloom.session import build_session
from ticketloom.sources.csv_files import (
    ARRIVAL_ORDER,
    read_multiline_csv,
    skipped_files,
)
from ticketloom.sources.exports import write_export
from ticketloom.sources.tables import read_table, overwrite_table, table_path
from ticketloom.streaming.csv_ingest import CsvIngestStream
from ticketloom.streaming.incidents import (
    CleanIncidentStream,
    OverdueStream,
    ReportStream,
)
from ticketloom.streaming.inputs import stream_folder
from ticketloom.streaming.monitors import BreachWindowStream, BurstStream

MAX_DISPLAY_ROWS = 50
FEED_POLICIES = {policy.name: policy for policy in (KEEP_FIRST, KEEP_LATEST)}

# The streaming jobs that read Parquet, each with the schema of the files that it expects.
PARQUET_STREAMS = {
    "clean": (CleanIncidentStream, INCIDENT_FEED),
    "trend": (partial(ReportStream, report=StoredTrend), RAW_INCIDENTS),
    "retention": (partial(ReportStream, report=StoredRetention), RAW_INCIDENTS),
    "breaches": (BreachWindowStream, INCIDENT_FEED),
    "bursts": (BurstStream, INCIDENT_FEED),
    "overdue": (OverdueStream, INCIDENT_FEED),
}


def _show_tables(**tables: DataFrame) -> None:
    for name, table in tables.items():
        print(name)
        table.show(MAX_DISPLAY_ROWS, truncate=False)


def _load_cleaning_rules(spark: SparkSession, args: Namespace) -> CleaningRules:
    """The standard rules plus a JSON file with the arguments of `CleaningRules.extended`."""
    if args.rules is None:
        return DEFAULT_RULES
    settings = json.loads(Path(args.rules).read_text(encoding="utf-8"))
    if "respellings" in settings:
        settings["respellings"] = spark.read.parquet(settings["respellings"])
    return DEFAULT_RULES.extended(**settings)


def _build_feed_loader(spark: SparkSession, args: Namespace) -> FeedLoader:
    policy = FEED_POLICIES[args.keep]
    return FeedLoader(
        spark, args.output, policy, ALL_REPORTS, rules=_load_cleaning_rules(spark, args)
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Clean raw incidents, export the reports as CSV and print a summary."""
    rules = _load_cleaning_rules(spark, args)
    if args.format == "csv":
        run = run_reporting(spark, args.input, args.output, rules, args.keep_extra)
    elif args.format == "multiline-csv":
        skipped_files(spark, args.input)
        run = report_on(
            read_multiline_csv(spark, args.input), args.output, ARRIVAL_ORDER, rules
        )
    else:
        run = report_on(
            spark.read.parquet(args.input), args.output, ["ingest_seq"], rules
        )
    _show_tables(**dict(sorted(run.summary.items())))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard's cards from exported reports."""
    _show_tables(cards=refresh_dashboard(spark, args.exports))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files as the raw incident table."""
    skipped_files(spark, args.input)
    intake = ingest_files(spark, args.input, table_path(args.tables, "csv_records"))
    overwrite_table(
        to_raw_table(intake.accepted), table_path(args.tables, "incidents_raw")
    )
    _show_tables(lines=intake.rows.groupBy("outcome", "reject_reason").count())


def validate(spark: SparkSession, args: Namespace) -> None:
    """Sort the raw incidents into those without known defects and a quarantine."""
    raw = read_table(spark, args.tables, "incidents_raw")
    intake = validate_incidents(raw, table_path(args.output, "checked_incidents"))
    _show_tables(rows=intake.rows.groupBy("outcome").count())


def table(spark: SparkSession, args: Namespace) -> None:
    """Profile the raw table, rebuild the clean table and run its analyses."""
    run = run_table_analysis(
        read_table(spark, args.tables, "incidents_raw"), args.output
    )
    _show_tables(verification=run.verification, analyses=run.control_totals())


def aliases(spark: SparkSession, args: Namespace) -> None:
    """Find misspelt labels and store their corrections, for a rules file to name."""
    clean = clean_incidents(read_table(spark, args.tables, "incidents_raw"))
    _show_tables(
        respellings=overwrite_table(
            respellings(clean), table_path(args.output, "respellings")
        )
    )


def feed(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored incidents and reports up to date with the feed, and publish them."""
    loader = _build_feed_loader(spark, args)
    inputs = [
        read_table(spark, args.tables, name)
        for name in ("incidents_raw", "incident_feed")
    ]
    (loader.backfill if args.backfill else loader.catch_up)(*inputs)
    if args.compact:
        loader.compact()
    if args.exports:
        loader.publish(args.exports)
    _show_tables(monthly_trend=loader.read_reports()["monthly_trend"])


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the users of the erasure requests from the feed job's folder."""
    eraser = UserDataEraser(_build_feed_loader(spark, args))
    eraser.erase(read_table(spark, args.tables, "erasure_requests"))
    if args.exports:
        eraser.loader.publish(args.exports)
    _show_tables(receipts=eraser.receipts())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    if args.job == "csv":
        job = CsvIngestStream(spark, args.output, args.landing)
        arrivals = job.arrivals(args.files_per_batch)
    else:
        kind, schema = PARQUET_STREAMS[args.job]
        lookups = [spark.read.parquet(args.targets)] if args.job == "overdue" else []
        job = kind(
            spark, args.output, *lookups, rules=_load_cleaning_rules(spark, args)
        )
        arrivals = stream_folder(spark, args.landing, schema, args.files_per_batch)
    job.start(
        arrivals, args.every, args.partitions, args.compact_every
    ).awaitTermination()
    if args.compact:
        job.compact()
    _show_tables(result=job.result())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a folder of tables, and print its first rows or store all of them."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output is None:
        _show_tables(**{args.name: result})
    elif args.format == "csv":
        write_export(result, f"{args.output}/{args.name}")
    else:
        overwrite_table(result, table_path(args.output, args.name))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets `run` to its function."""
    parser = argparse.ArgumentParser(
        prog="ticketloom", description="Support incident analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")
    folders = {
        "input": "raw incident files",
        "tables": "folder of Parquet tables, such as incidents_raw.parquet",
        "exports": "folder of exported reports",
        "landing": "folder that files arrive in",
        "output": "folder for the job's results",
    }

    def add(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in paths:
            command.add_argument(f"--{name}", required=True, help=folders[name])
        return command

    def with_rules(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--rules", help="JSON file of further aliases and date layouts"
        )
        return command

    command = with_rules(add(report, "input", "output"))
    command.add_argument(
        "--format", choices=["csv", "multiline-csv", "parquet"], default="csv"
    )
    command.add_argument(
        "--keep-extra", action="store_true", help="export further CSV columns too"
    )
    add(dashboard, "exports")
    add(ingest, "input", "tables")
    add(validate, "tables", "output")
    add(table, "tables", "output")
    add(aliases, "tables", "output")

    nightly, erasure = (
        with_rules(add(run, "tables", "output")) for run in (feed, erase)
    )
    for command in (nightly, erasure):
        command.add_argument(
            "--keep", choices=FEED_POLICIES, required=True, help="version to keep"
        )
        command.add_argument(
            "--exports", help="folder to publish the dashboard's files in"
        )
    nightly.add_argument(
        "--backfill", action="store_true", help="clean anew if the rules changed"
    )
    nightly.add_argument(
        "--compact", action="store_true", help="sum up the loads afterwards"
    )

    command = with_rules(add(stream, "landing", "output"))
    command.add_argument("job", choices=["csv", *PARQUET_STREAMS])
    command.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    command.add_argument(
        "--compact", action="store_true", help="sum up the batches afterwards"
    )
    command.add_argument(
        "--compact-every", type=int, help="and after each so many batches"
    )
    command.add_argument("--files-per-batch", type=int, default=1000)
    command.add_argument(
        "--partitions", type=int, help="state partitions, fixed at first start"
    )
    command.add_argument("--targets", help="table of SLA targets, for the overdue job")

    command = add(query, "tables")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by 'list'"
    )
    command.add_argument(
        "--output", help="folder to store the result in, under the query's name"
    )
    command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that `arguments`, or the process's own, name."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:32}{function.__doc__}")
        return
    if args.command == "stream" and args.job == "overdue" and not args.targets:
        parser.error("the overdue job needs --targets")
    if args.command == "report" and args.keep_extra and args.format != "csv":
        parser.error("--keep-extra needs --format csv")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    args.run(build_session(f"ticketloom {args.command}"), args)
