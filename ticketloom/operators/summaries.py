"""Summary metrics for a reporting run, computed from the clean rows and the final reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from ticketloom.functions.months import month_label
from ticketloom.operators.joins import combine_by_key
from ticketloom.operators.retention import retention_drop_pp


def clean_verification(clean: DataFrame) -> DataFrame:
    """Return row, user and cohort counts and the `opened_at` range for either cleaning pipeline.

    Two distinct counts make Spark copy every row twice, so rows are pre-aggregated by cohort and
    user.
    """
    user_stats = clean.groupBy("cohort_month", "user_id").agg(
        count("*").alias("rows"),
        F.min("opened_at").alias("earliest"),
        F.max("opened_at").alias("latest"),
    )
    return user_stats.agg(
        coalesce(F.sum("rows"), lit(0)).alias("clean_rows"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("cohort_month").alias("cohorts"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def run_summary(clean: DataFrame) -> DataFrame:
    """Return one row with incident, user and cohort counts and the first and last opening month."""
    return clean_verification(clean).select(
        "clean_rows",
        "unique_users",
        "cohorts",
        month_label(col("earliest")).alias("first_month"),
        month_label(col("latest")).alias("last_month"),
    )


def stage_counts(
    raw: DataFrame,
    clean: DataFrame,
    long_df: DataFrame,
    trend: DataFrame,
    quality: DataFrame,
) -> DataFrame:
    """Return one row with the row count at each stage, from raw input to each export."""
    row_count = count("*")
    wide_cohort = when(col("retention_pct").isNotNull(), col("cohort_month"))
    counts = combine_by_key(
        raw.agg(row_count.alias("rows_read")),
        clean.agg(row_count.alias("clean_rows")),
        long_df.agg(
            row_count.alias("long_rows"),
            count_distinct(wide_cohort).alias("wide_rows"),
            F.max("months_since_onboard").alias("last_period"),
        ),
        trend.agg(row_count.alias("trend_rows")),
        quality.agg(row_count.alias("quality_rows")),
    )
    return counts.select(
        "rows_read",
        (col("rows_read") - col("clean_rows")).alias("duplicates_removed"),
        "clean_rows",
        "long_rows",
        "wide_rows",
        "trend_rows",
        "quality_rows",
        "last_period",
    )


def recent_trend(trend: DataFrame, months: int = 6) -> DataFrame:
    """Return volume, breach rate and mean hours for the trend's latest months, oldest first."""
    return (
        trend.select(
            "incident_month", "total_incidents", "breach_rate_pct", "avg_resolution_hrs"
        )
        .orderBy(desc("incident_month"))
        .limit(months)
        .orderBy("incident_month")
    )


def top_breach_cohorts(quality: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cohorts by breach rate, breaking ties by earliest cohort."""
    sort_order = [desc("breach_rate_pct"), col("cohort_month")]
    top_cohorts = (
        quality.dropna(subset="breach_rate_pct").orderBy(*sort_order).limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return top_cohorts.select(
        rank.alias("place"), "cohort_month", "breach_rate_pct", "avg_hrs"
    )


def best_retained_cohort(
    drops: DataFrame, order_by: Column | str = "drop_pp"
) -> DataFrame:
    """Return the `retention_drop` row with the smallest drop, breaking ties by earliest cohort.

    Pass `F.desc("m6_pct")` for the highest month 6 retention, which may be a different cohort.
    """
    return drops.orderBy(order_by, "cohort_month").limit(1)


def _finding_struct(name: str, subject: Column, metric: Column) -> Column:
    return struct(
        lit(name).alias("finding"),
        subject.cast("string").alias("subject"),
        metric.cast("double").alias("figure"),
    )


def _mean_finding(name: str, metric_col: str) -> Column:
    return _finding_struct(name, lit(None), avg(metric_col))


def _extreme_finding(
    name: str, subject: str, metric: Column, least: bool = False
) -> Column:
    candidate = struct(
        (metric if least else -metric).alias("order"), subject, metric.alias("at")
    )
    extreme = F.min(when(metric.isNotNull(), candidate))
    return _finding_struct(name, extreme[subject], extreme["at"])


def key_findings(wide_df: DataFrame, trend: DataFrame, quality: DataFrame) -> DataFrame:
    """Return seven key findings with the relevant cohort or month, taking the earliest on ties."""
    findings_by_report = [
        (
            wide_df,
            _mean_finding("avg_m6_retention", "M6"),
            _extreme_finding("worst_m6_drop", "cohort_month", retention_drop_pp()),
            _extreme_finding("best_m6_retention", "cohort_month", col("M6")),
        ),
        (
            trend,
            _extreme_finding("peak_month", "incident_month", col("total_incidents")),
            _mean_finding("avg_breach_rate", "breach_rate_pct"),
        ),
        (
            quality,
            _extreme_finding(
                "highest_breach_cohort", "cohort_month", col("breach_rate_pct")
            ),
            _extreme_finding(
                "fastest_cohort", "cohort_month", col("avg_hrs"), least=True
            ),
        ),
    ]
    finding_dfs = [
        report.agg(array(*findings).alias("found")).select(inline("found"))
        for report, *findings in findings_by_report
    ]
    return reduce(DataFrame.unionByName, finding_dfs)


def unpivot_reports(
    reports: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot reports to one table of non-null `figure` by `report`, `row_key` and `measure`."""

    def unpivot_report(name: str) -> DataFrame:
        measures = [
            col(c).cast("double") for c in reports[name].columns if c not in keys[name]
        ]
        row_key = concat_ws("|", *keys[name]).alias("row_key")
        keyed = reports[name].select(lit(name).alias("report"), row_key, *measures)
        return keyed.unpivot(["report", "row_key"], None, "measure", "figure")

    return reduce(DataFrame.unionByName, map(unpivot_report, reports)).dropna(
        subset="figure"
    )
