"""Dashboard queries: KPI cards, charts, the heatmap, saved views and the slicer cube."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import dashboard, slicers, trends
from ticketloom.operators.quality import resolution_quality
from ticketloom.operators.retention import retention_long, retention_wide
from ticketloom.plans.reporting import (
    DASHBOARD_REPORTS,
    export_reports,
    refresh_dashboard,
)
from ticketloom.queries.inputs import read_clean_incidents, materialize_clean_incidents
from ticketloom.schemas import REPORT_INPUTS
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import read_table

DETAIL_COLUMNS = (
    "incident_id",
    "user_id",
    "cohort_month",
    "opened_at",
    "priority",
    "state",
    "category",
    "location",
    "sla_breached",
    "resolution_hrs_calc",
)


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Export the reports, reload them and compute the dashboard's nine KPI cards."""
    export_dir = scratch_folder(spark, "dashboard")
    export_reports(
        materialize_clean_incidents(spark, tables, *REPORT_INPUTS),
        export_dir,
        DASHBOARD_REPORTS,
    )
    return refresh_dashboard(spark, export_dir)


def chart_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build the data series for the dashboard's six charts."""
    clean = materialize_clean_incidents(spark, tables, *REPORT_INPUTS)
    retention_matrix = retention_wide(retention_long(clean))
    return dashboard.chart_series(
        retention_matrix, trends.monthly_trend(clean), resolution_quality(clean)
    )


def retention_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Map each retention cell to a colour on the red-yellow-green scale."""
    return dashboard.retention_heatmap(
        retention_long(read_clean_incidents(spark, tables))
    )


def yoy_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the year-over-year change in monthly and annual incident volume."""
    return trends.yoy_change(trends.monthly_trend(read_clean_incidents(spark, tables)))


def incident_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incident detail rows that match each saved view."""
    views = read_table(spark, tables, "saved_views")
    filtered_df = slicers.apply_saved_views(read_clean_incidents(spark, tables), views)
    return filtered_df.select("view_id", *DETAIL_COLUMNS)


def sliced_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dashboard's KPI cards for each saved view."""
    views = read_table(spark, tables, "saved_views")
    return slicers.sliced_measures(read_clean_incidents(spark, tables), views)


def slicer_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Build a cube of volume, exact user counts, breaches and mean hours over four slicers."""
    return slicers.slicer_cube(read_clean_incidents(spark, tables))
