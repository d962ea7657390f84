"""Alternative retention definitions: derived cohorts, full-roster and unbounded retention.

Each first aggregates activity to one row per user and period, so the size of a per-user window is
bounded by the number of periods, regardless of how many incidents the user has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    first,
    lit,
    posexplode,
    struct,
    unix_date,
    weekday,
    when,
)

from ticketloom.functions.labels import UNKNOWN
from ticketloom.functions.months import index_to_label, label_to_index, month_index
from ticketloom.functions.rounding import percent
from ticketloom.operators.retention import (
    bit_counts,
    period_mask,
    retention_long,
    with_retention_pct,
)
from ticketloom.operators.user_activity import filter_valid_activity
from ticketloom.schemas import HORIZON


def first_seen_cohorts(
    activity: DataFrame, user: str, period: Column, horizon: int | None = None
) -> DataFrame:
    """Count active users per `cohort` and `age`; a user's cohort is their earliest `period`."""
    user_periods = activity.select(user, period.alias("period")).dropna().distinct()
    with_age = user_periods.withColumn(
        "cohort", F.min("period").over(Window.partitionBy(user))
    ).withColumn("age", (col("period") - col("cohort")).cast("long"))
    if horizon is not None:
        with_age = with_age.filter(col("age") < horizon)
    cells = with_age.groupBy("cohort", "age").agg(count("*").alias("active_users"))
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort").orderBy("age")
    )
    return cells.withColumn("cohort_size", cohort_size)


def first_activity_retention(
    activity: DataFrame, user: str, time_col: str, horizon: int = HORIZON
) -> DataFrame:
    """Build the long retention matrix for any activity table, cohorted by first active month."""
    cells = first_seen_cohorts(
        activity, user, month_index(col(time_col)), horizon
    ).select(
        index_to_label(col("cohort")).alias("cohort_month"),
        col("age").alias("months_since_onboard"),
        "active_users",
        "cohort_size",
    )
    return with_retention_pct(cells)


def weekly_retention(clean: DataFrame) -> DataFrame:
    """Compute weekly retention, cohorted by week of first incident. Weeks start on Monday."""
    opened_date = col("opened_at").cast("date")
    week_start = unix_date(opened_date) - weekday(opened_date)
    return first_seen_cohorts(clean, "user_id", week_start).select(
        date_from_unix_date("cohort").alias("cohort_week"),
        (col("age") / 7).cast("long").alias("week_number"),
        "active_users",
        "cohort_size",
        percent(col("active_users"), col("cohort_size")).alias("retention_pct"),
    )


def _explode_by_month_number(
    cohorts: DataFrame, array_col: str, value_col: str
) -> DataFrame:
    """Explode `array_col` into rows of `month_number` (position) and `value_col` (element)."""
    cells = cohorts.select("*", posexplode(array_col).alias("month_number", value_col))
    return cells.withColumn("month_number", col("month_number").cast("long"))


def _user_activity_aggregates(horizon: int) -> list[Column]:
    """Return the per-user aggregates of `month` and `cohort` that `_cohort_cells` requires."""
    return [
        period_mask(col("month") - col("cohort"), horizon).alias("periods"),
        F.max("month").alias("last_month"),
    ]


def _cohort_cells(users: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return `size`, active `users` and an `observed` flag per `keys` and `month_number`.

    `users` holds each user's `periods` bitmask and `last_month`. The keys include `cohort`, a month
    index, so the global window that finds the latest month sees only a few rows per calendar month.
    """
    known_user_mask = when(col("user_id").isNotNull(), col("periods"))
    cohorts = (
        users.groupBy(*keys)
        .agg(
            count("user_id").alias("size"),
            bit_counts(known_user_mask, horizon).alias("active"),
            F.max("last_month").alias("last_month"),
        )
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy()))
        .filter(col("cohort").isNotNull() & (col("size") > 0))
    )
    is_observed = col("cohort") + col("month_number") <= col("last_month")
    return _explode_by_month_number(cohorts, "active", "users").withColumn(
        "observed", is_observed
    )


def _pool_cohorts(cells: DataFrame, *keys: str) -> DataFrame:
    """Sum the observed rows of `_cohort_cells` across cohorts and compute pooled retention."""
    return (
        cells.filter("observed")
        .groupBy(*keys, "month_number")
        .agg(
            F.sum("size").alias("eligible_users"), F.sum("users").alias("active_users")
        )
        .withColumn(
            "retention_pct", percent(col("active_users"), col("eligible_users"))
        )
    )


def roster_retention(
    clean: DataFrame, roster: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compute retention for all onboarded users: 0 in inactive months, null in unobserved ones."""
    user_months = clean.select(
        "user_id", month_index(col("opened_at")).alias("month")
    ).distinct()
    onboarded = roster.select(
        "user_id", month_index(col("onboarded_on")).alias("cohort")
    )
    # Keep non-roster users under a null cohort so they count toward the last observed month.
    users = (
        user_months.unionByName(onboarded, allowMissingColumns=True)
        .withColumn("cohort", F.max("cohort").over(Window.partitionBy("user_id")))
        .groupBy("user_id", "cohort")
        .agg(*_user_activity_aggregates(horizon))
    )
    active_users = when(col("observed"), col("users"))
    return _cohort_cells(users, ["cohort"], horizon).select(
        index_to_label(col("cohort")).alias("cohort_month"),
        "month_number",
        col("size").alias("onboarded_users"),
        active_users.alias("active_users"),
        percent(active_users, col("size")).alias("retention_pct"),
    )


def unbounded_retention(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Count each cohort's users active in or after each period, and those with no gap up to it."""
    period = col("months_since_onboard")
    mask = col("periods")
    user_masks = (
        clean.dropna(subset=["cohort_month", "user_id"])
        .groupBy("cohort_month", "user_id")
        .agg(
            period_mask(period, horizon).alias("periods"),
            F.max(period).alias("last_period"),
        )
    )
    initial_streak_mask = mask.bitwiseAND(bitwise_not(mask + 1))
    last_period = col("last_period")
    cohorts = user_masks.groupBy("cohort_month").agg(
        count("*").alias("cohort_size"),
        array(*(count_if(last_period >= n) for n in range(horizon))).alias("retained"),
        bit_counts(initial_streak_mask, horizon).alias("unbroken"),
    )
    return _explode_by_month_number(cohorts, "retained", "retained_users").select(
        "cohort_month",
        "month_number",
        "cohort_size",
        "retained_users",
        col("unbroken")[col("month_number")].alias("unbroken_users"),
        percent(col("retained_users"), col("cohort_size")).alias("retained_pct"),
    )


def retention_by_first_incident(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute retention by the priority and SLA outcome of each user's first incident.

    A user is eligible for a month only if the data covers that month. `ingest_seq` breaks ties
    between incidents opened at the same time.
    """
    incident = struct(
        "opened_at",
        "ingest_seq",
        col("priority").alias("first_priority"),
        coalesce("sla_breached", lit(UNKNOWN)).alias("first_breached"),
    )
    segment_cols = ["first_priority", "first_breached"]
    users = (
        filter_valid_activity(clean)
        .groupBy("user_id", month_index(col("opened_at")).alias("month"))
        .agg(F.min(incident).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .select("user_id", "month", "first.*")
        .withColumn("cohort", month_index(col("opened_at")))
        .groupBy("user_id", *segment_cols, "cohort")
        .agg(*_user_activity_aggregates(horizon))
    )
    cells = _cohort_cells(users, [*segment_cols, "cohort"], horizon)
    return _pool_cohorts(cells.filter(col("month_number") > 0), *segment_cols)


def retention_by_attribute(
    clean: DataFrame, roster: DataFrame, attribute: str, horizon: int = HORIZON
) -> DataFrame:
    """Build a long retention matrix per value of a roster column, using `Unknown` if missing."""
    period = col("months_since_onboard")
    activity = (
        clean.dropna(subset=["cohort_month", "user_id"])
        .withColumn(
            "months_since_onboard", when(period.between(0, horizon - 1), period)
        )
        .select("user_id", "cohort_month", period)
        .distinct()
    )
    enriched = activity.join(roster.select("user_id", attribute), "user_id", "left")
    return retention_long(
        enriched.fillna({attribute: UNKNOWN}), horizon, by=[attribute]
    )


def pooled_retention_curve(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute a single retention curve, pooling the cohorts that have reached each period.

    An unweighted mean of a matrix column overweights small cohorts and omits those with no active
    users. Here users are pooled, so an inactive cohort still adds its full size to the denominator.
    """
    user_masks = clean.groupBy(
        label_to_index(col("cohort_month")).alias("cohort"), "user_id"
    ).agg(
        period_mask(col("months_since_onboard"), horizon).alias("periods"),
        month_index(F.max("opened_at")).alias("last_month"),
    )
    return _pool_cohorts(_cohort_cells(user_masks, ["cohort"], horizon))
