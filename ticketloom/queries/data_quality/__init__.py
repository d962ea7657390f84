"""Data quality checks for raw incidents and for issues masked by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import (
    aliases,
    date_audits,
    linking,
    reconciliation,
    sla,
    validation,
)
from ticketloom.plans.ingest import validate_incidents
from ticketloom.queries.inputs import read_clean_incidents, read_raw_incidents
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import read_table


def incident_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid raw rows and return one row per rule violation."""
    path = f"{scratch_folder(spark, 'validation')}/checked"
    result = validate_incidents(read_raw_incidents(spark, tables), path)
    return validation.explode_violations(result.quarantined)


def duplicate_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate incidents and the fields with conflicting values."""
    return validation.duplicate_conflicts(read_raw_incidents(spark, tables))


def date_format_census(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw dates by format, including missing and unparseable values."""
    return date_audits.profile_date_formats(read_raw_incidents(spark, tables))


def ambiguous_date_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve ambiguous day/month order in opening dates using the cohort and period."""
    return date_audits.ambiguous_date_repair(read_raw_incidents(spark, tables))


def cleaning_rule_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Find the rows and fields that differ between the stored table and the report data."""
    return reconciliation.cleaning_rule_diff(read_raw_incidents(spark, tables))


def cohort_assignment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find users whose source cohorts or periods do not match the onboarding roster."""
    roster = read_table(spark, tables, "user_roster")
    return reconciliation.cohort_assignment_audit(
        read_clean_incidents(spark, tables), roster
    )


def sla_flag_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check source breach flags against actual hours and the SLA target in effect at the time."""
    return sla.sla_flag_audit(
        read_clean_incidents(spark, tables), read_table(spark, tables, "sla_targets")
    )


def label_alias_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest aliases for misspelt category, group and location labels."""
    return aliases.discover_label_aliases(read_clean_incidents(spark, tables))


def linked_ticket_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group incident IDs that are linked by shared ticket numbers."""
    return linking.linked_ticket_groups(read_raw_incidents(spark, tables))


def reported_hours_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile reported hours with timestamps and identify the causes of negative durations."""
    return reconciliation.reported_hours_audit(read_clean_incidents(spark, tables))
