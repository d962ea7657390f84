"""The reporting job: CSV files in; clean data, four reports and a summary out.

    <output>/raw/                       accepted and quarantined records (Parquet)
    <output>/clean/                     the clean incidents (Parquet)
    <output>/exports/clean_incidents/   the clean incidents (CSV, in parts)
    <output>/exports/<report>.csv       each report as one file; see `EXPORT_NAMES`
    <output>/summary/<name>/            totals, retention drops, recent months, worst cohorts (CSV)

Every step replaces its own output, so a stopped run is finished by running it again.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_keys, try_element_at

from ticketloom.operators import summaries
from ticketloom.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_incidents
from ticketloom.operators.csv_records import EXTRA_FIELDS_COLUMN
from ticketloom.operators.dashboard import dashboard_measures
from ticketloom.operators.quality import resolution_quality
from ticketloom.operators.retention import (
    retention_drop,
    retention_long,
    retention_wide,
)
from ticketloom.operators.trends import monthly_trend
from ticketloom.plans.ingest import ingest_files
from ticketloom.schemas import CLEAN_INCIDENTS, REPORT_KEYS, REPORT_SCHEMAS
from ticketloom.session import run_concurrently
from ticketloom.sources import exports
from ticketloom.sources.csv_files import ARRIVAL_ORDER, skipped_files
from ticketloom.sources.scratch import materialize, release
from ticketloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)

CLEAN_EXPORT = "clean_incidents"
EXPORT_SCHEMAS = {CLEAN_EXPORT: CLEAN_INCIDENTS, **REPORT_SCHEMAS}
# The names under which the dashboard looks for the exports.
EXPORT_NAMES = {
    CLEAN_EXPORT: "clean_incidents",
    "retention_long": "cohort_matrix_long.csv",
    "retention_wide": "cohort_matrix_wide.csv",
    "monthly_trend": "monthly_trend.csv",
    "resolution_quality": "resolution_quality.csv",
}
DASHBOARD_REPORTS = ("retention_wide", "monthly_trend", "resolution_quality")
# Spark's CSV reader takes no more columns than 20,480.
MAX_EXTRA_COLUMNS = 20_000

_REPORT_BUILDERS = {
    "retention_long": retention_long,
    "retention_wide": lambda clean: retention_wide(retention_long(clean)),
    "monthly_trend": monthly_trend,
    "resolution_quality": resolution_quality,
}


@dataclass(frozen=True)
class ReportingRun:
    """A run's exports as read back, their numbers of rows, and the tables of its summary.

    In the clean export as read back, the `extra_columns` are called `extra_0`, `extra_1` and so on.
    """

    exports: dict[str, DataFrame]
    rows: dict[str, int]
    summary: dict[str, DataFrame]
    extra_columns: Sequence[str] = ()
    skipped_files: Sequence[str] = ()


def build_report(name: str, clean: DataFrame) -> DataFrame:
    """One of the four reports, sorted by its key."""
    return _REPORT_BUILDERS[name](clean).orderBy(*REPORT_KEYS[name])


def export_path(folder: str, name: str) -> str:
    return f"{folder}/{EXPORT_NAMES[name]}"


def _export(name: str, rows: DataFrame, folder: str) -> DataFrame:
    path = export_path(folder, name)
    schema = EXPORT_SCHEMAS[name]
    if name == CLEAN_EXPORT:
        return exports.export_and_read(rows, path, schema)
    exports.publish_report(rows.select(*schema.names), REPORT_KEYS[name], path)
    return exports.read_by_position(rows.sparkSession, path, schema)


def write_exports(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Replace the exports of these names in `folder`."""
    jobs = {name: partial(_export, name, rows, folder) for name, rows in tables.items()}
    run_concurrently(next(iter(tables.values())).sparkSession, jobs)


def export_reports(clean: DataFrame, folder: str, names: Iterable[str]) -> None:
    """Build the named reports and export them. Each reads `clean`, so it should be stored."""
    write_exports({name: _REPORT_BUILDERS[name](clean) for name in names}, folder)


def load_exports(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """The named exports of `folder` with their declared types, each with its header checked."""

    def load(name: str) -> DataFrame:
        return exports.read_export(
            spark, export_path(folder, name), EXPORT_SCHEMAS[name]
        )

    return run_concurrently(spark, {name: partial(load, name) for name in names})


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's cards, from the reports that were exported to `folder`."""
    return dashboard_measures(*load_exports(spark, folder, DASHBOARD_REPORTS).values())


def _extra_columns(raw: DataFrame) -> list[str]:
    """The further columns that the headers of CSV records named, in code point order."""
    if EXTRA_FIELDS_COLUMN not in raw.columns:
        return []
    names = (
        raw.select(explode(map_keys(EXTRA_FIELDS_COLUMN)))
        .distinct()
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_EXTRA_COLUMNS} extra columns"
        )
    return sorted(row[0] for row in names)


def report_on(
    raw: DataFrame,
    output_folder: str,
    arrival: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> ReportingRun:
    """Clean raw rows, keeping the first by `arrival`, and replace all exports and the summary.

    If the rows were ingested with their extra columns, the clean export has those too.
    """
    spark = raw.sparkSession
    folder = f"{output_folder}/exports"
    extras = _extra_columns(raw)
    extra_values = [
        rules.tidy(try_element_at(EXTRA_FIELDS_COLUMN, lit(name))).alias(
            f"extra_{number}"
        )
        for number, name in enumerate(extras)
    ]
    first_arrivals = clean_incidents(raw, arrival, rules)
    clean = first_arrivals.select(*CLEAN_INCIDENTS.names, *extra_values)
    clean = overwrite_table(clean, f"{output_folder}/clean")
    run = ReportingRun({}, {}, {}, extras)

    def report(name: str, rows: DataFrame) -> DataFrame:
        run.exports[name] = _export(name, rows, folder)
        run.rows[name] = run.exports[name].count()
        return run.exports[name]

    def summarize(name: str, table: DataFrame) -> None:
        path = f"{output_folder}/summary/{name}"
        run.summary[name] = exports.export_and_read(table, path, table.schema)

    def incidents() -> None:
        path = export_path(folder, CLEAN_EXPORT)
        exports.write_export(
            clean, path, [*CLEAN_INCIDENTS.names, *extras] if extras else ()
        )
        run.exports[CLEAN_EXPORT] = exports.read_by_position(spark, path, clean.schema)

    def totals() -> None:
        run.rows.update({"raw": raw.count(), CLEAN_EXPORT: clean.count()})
        summarize("totals", summaries.run_summary(clean))

    def retention() -> None:
        long = materialize(retention_long(clean), "retention")
        wide = retention_wide(long)
        drops = retention_drop(wide).orderBy("cohort_month")
        jobs = {
            "long": partial(report, "retention_long", long),
            "wide": partial(report, "retention_wide", wide),
            "drops": partial(summarize, "retention_drop", drops),
        }
        run_concurrently(spark, jobs)
        release(long)

    def trend() -> None:
        months = report("monthly_trend", monthly_trend(clean))
        summarize("recent_trend", summaries.recent_trend(months))

    def quality() -> None:
        cohorts = report("resolution_quality", resolution_quality(clean))
        summarize("top_breach_cohorts", summaries.top_breach_cohorts(cohorts))

    branches = retention, trend, quality, incidents, totals
    run_concurrently(spark, {branch.__name__: branch for branch in branches})
    log.info("read %d rows", run.rows["raw"])
    log.info("removed %d duplicates", run.rows["raw"] - run.rows[CLEAN_EXPORT])
    for name in EXPORT_NAMES:
        log.info("exported %d rows of %s", run.rows[name], name)
    return run


def run_reporting(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    keep_extra: bool = False,
) -> ReportingRun:
    """The whole job, from a folder of raw CSV files. Bad lines are quarantined and left out.

    With `keep_extra`, whatever further columns the files have go into the clean export.
    """
    skipped = skipped_files(spark, input_folder)
    intake = ingest_files(spark, input_folder, f"{output_folder}/raw", keep_extra)
    jobs = {
        "run": partial(report_on, intake.accepted, output_folder, ARRIVAL_ORDER, rules),
        "quarantined": intake.quarantined.count,
    }
    done = run_concurrently(spark, jobs)
    log.info("quarantined %d lines", done["quarantined"])
    return replace(done["run"], skipped_files=skipped)
