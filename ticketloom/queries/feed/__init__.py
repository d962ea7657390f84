"""Incremental updates to stored incidents and reports from the nightly `incident_feed`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators import feed_history
from ticketloom.operators.aliases import respellings
from ticketloom.operators.cleaning import (
    DEFAULT_RULES,
    clean_incidents,
    normalize_values,
    with_month_and_hours,
)
from ticketloom.operators.dedup import find_duplicate_key_hashes
from ticketloom.operators.summaries import unpivot_reports
from ticketloom.plans.erasure import UserDataEraser
from ticketloom.plans.reporting import CLEAN_EXPORT, export_path, load_exports
from ticketloom.plans.stored_reports import (
    ALL_REPORTS,
    StoredReport,
    StoredRetention,
    StoredTrend,
)
from ticketloom.queries.inputs import read_raw_incidents
from ticketloom.schemas import REPORT_KEYS
from ticketloom.sources.exports import read_records
from ticketloom.sources.scratch import materialize, scratch_folder
from ticketloom.sources.tables import read_table, overwrite_table

# The service desk's additions to the default cleaning rules, in `--rules` file format.
EDITED_RULES = {
    "aliases": {
        "priority": {"3 - Moderate": ["Moderate", "Medium"], "4 - Low": ["P4"]},
        "state": {"New": ["Open"], "On Hold": ["Pending"]},
    },
    "layouts": ["d-M-yyyy H:m", "M/d/yyyy H:m"],
}


def _read_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incident_feed")


def state_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each incident's state, priority and group."""
    path = f"{scratch_folder(spark, 'state-history')}/state_history"
    return overwrite_table(feed_history.state_history(_read_feed(spark, tables)), path)


def late_arrival_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each feed batch for duplicate, late-arriving and backdated messages."""
    return feed_history.late_arrival_audit(_read_feed(spark, tables))


def time_in_state(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hours spent in the New, In Progress and On Hold states per assignment group."""
    return feed_history.time_in_state(
        feed_history.state_history(_read_feed(spark, tables))
    )
