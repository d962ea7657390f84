"""Column lists and declared schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()

INCIDENT_COLUMNS = (
    "incident_id",
    "number",
    "user_id",
    "cohort_month",
    "months_since_onboard",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "category",
    "assignment_group",
    "location",
    "resolution_hrs",
    "sla_breached",
    "reopen_count",
)
TIME_COLUMNS = ("opened_at", "resolved_at")
FREE_TEXT_COLUMNS = ("category", "assignment_group", "location")

# Number of retention periods tracked per cohort, indexed from 0.
HORIZON = 12


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(
    source_schema: StructType, names: Iterable[str], **extra_fields: DataType
) -> StructType:
    """Build a schema from the named fields of `source_schema`, followed by `extra_fields`."""
    return schema(
        **{name: source_schema[name].dataType for name in names}, **extra_fields
    )


_RAW_TYPES = dict.fromkeys(INCIDENT_COLUMNS, TEXT)
_CLEAN_TYPES = _RAW_TYPES | {
    "months_since_onboard": LONG,
    "opened_at": TIME,
    "resolved_at": TIME,
}

RAW_INCIDENTS = schema(ingest_seq=LONG, **_RAW_TYPES)
INCIDENT_FEED = schema(feed_seq=LONG, batch_date=DATE, updated_at=TIME, **_RAW_TYPES)
CSV_RECORDS = schema(
    file_name=TEXT,
    part=TEXT,
    line_no=LONG,
    reject_reason=TEXT,
    **_RAW_TYPES,
    rejected_text=TEXT,
)
CLEAN_INCIDENTS = schema(
    **_CLEAN_TYPES, incident_month=TEXT, resolution_hrs_calc=DOUBLE
)

RETENTION_LONG = schema(
    cohort_month=TEXT,
    months_since_onboard=LONG,
    active_users=LONG,
    cohort_size=LONG,
    retention_pct=DOUBLE,
)
RETENTION_WIDE = schema(
    cohort_month=TEXT,
    **{f"M{period}": DOUBLE for period in range(HORIZON)},
    cohort_size=LONG,
)
MONTHLY_TREND = schema(
    incident_month=TEXT,
    total_incidents=LONG,
    active_users=LONG,
    sla_breached_count=LONG,
    avg_resolution_hrs=DOUBLE,
    breach_rate_pct=DOUBLE,
    mom_incident_change_pct=DOUBLE,
    rolling_3m_breach_pct=DOUBLE,
)
RESOLUTION_QUALITY = schema(
    cohort_month=TEXT,
    total_resolved=LONG,
    avg_hrs=DOUBLE,
    min_hrs=DOUBLE,
    max_hrs=DOUBLE,
    sla_breaches=LONG,
    breach_rate_pct=DOUBLE,
)
REPORT_SCHEMAS = {
    "retention_long": RETENTION_LONG,
    "retention_wide": RETENTION_WIDE,
    "monthly_trend": MONTHLY_TREND,
    "resolution_quality": RESOLUTION_QUALITY,
}
REPORT_KEYS = {
    "retention_long": ("cohort_month", "months_since_onboard"),
    "retention_wide": ("cohort_month",),
    "monthly_trend": ("incident_month",),
    "resolution_quality": ("cohort_month",),
}
# Clean incident columns required to build the reports.
REPORT_INPUTS = (
    "incident_id",
    "user_id",
    "cohort_month",
    "months_since_onboard",
    "state",
    "sla_breached",
    "incident_month",
    "resolution_hrs_calc",
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required `columns` missing from `df`."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
