"""The table job: profile the raw table, rebuild and verify the clean table, then analyse it.

    <output>/raw_profile/          data quality profile of the raw table
    <output>/clean_table/          the stored clean table
    <output>/clean_verification/   counts and date range of the clean table
    <output>/analyses/<name>/      one table per analysis

Every step overwrites its own Parquet table, so output from previous runs has no effect.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from ticketloom.operators import table_analyses
from ticketloom.operators.profiling import raw_profile
from ticketloom.operators.summaries import clean_verification
from ticketloom.operators.table_cleaning import clean_table
from ticketloom.session import run_concurrently
from ticketloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Maps each analysis name to its function and the column summed for its control total.
ANALYSES = {
    "cohort_sizes": (table_analyses.cohort_sizes, "cohort_size"),
    "table_retention": (table_analyses.table_retention, "active_users"),
    "retention_checkpoint": (table_analyses.retention_checkpoint, "users_lost_by_m6"),
    "monthly_volume": (table_analyses.monthly_volume, "total_incidents"),
    "table_resolution_quality": (
        table_analyses.table_resolution_quality,
        "total_resolved",
    ),
    "top_users": (table_analyses.top_users, "incident_count"),
    "rolling_breach_rate": (table_analyses.rolling_breach_rate, "breached"),
}


@dataclass(frozen=True)
class TableAnalysisRun:
    """The stored results of one run."""

    profile: DataFrame
    table: DataFrame
    verification: DataFrame
    analyses: dict[str, DataFrame]

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each analysis, for reconciling runs."""
        totals = [
            self.analyses[name].agg(
                lit(name).alias("analysis"),
                count("*").alias("row_count"),
                coalesce(F.sum(control_col), lit(0)).alias("control_total"),
            )
            for name, (_, control_col) in ANALYSES.items()
        ]
        return reduce(DataFrame.unionByName, totals)


def run_table_analysis(raw: DataFrame, output_folder: str) -> TableAnalysisRun:
    """Run all stages in order. The analyses share one stored table and run concurrently."""
    profile = overwrite_table(raw_profile(raw), f"{output_folder}/raw_profile")
    table = overwrite_table(clean_table(raw), f"{output_folder}/clean_table")
    verification = overwrite_table(
        clean_verification(table), f"{output_folder}/clean_verification"
    )
    log.info("rebuilt the clean table: %s", verification.first().asDict())

    def write_analysis(name: str) -> DataFrame:
        analysis_fn, _ = ANALYSES[name]
        return overwrite_table(analysis_fn(table), f"{output_folder}/analyses/{name}")

    analyses = run_concurrently(
        raw.sparkSession, {name: partial(write_analysis, name) for name in ANALYSES}
    )
    return TableAnalysisRun(profile, table, verification, analyses)
