"""User activity metrics: growth accounting, streaks and rolling active users.

Each metric first reduces incidents to one row per user and month or day, so per-user and global
windows are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ticketloom.functions.months import index_to_label, month_index


def filter_valid_activity(clean: DataFrame) -> DataFrame:
    """Return incidents with a non-null `user_id` and `opened_at`."""
    return clean.filter(col("user_id").isNotNull() & col("opened_at").isNotNull())


def _user_months(clean: DataFrame) -> DataFrame:
    """Count incidents and preceding idle months per user and month (`idle` is null for the first)."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    return (
        filter_valid_activity(clean)
        .groupBy("user_id", month_index(col("opened_at")).alias("month"))
        .agg(count("*").alias("incidents"))
        .withColumn("idle", col("month") - lag("month").over(user_window) - 1)
    )


def user_growth_accounting(clean: DataFrame) -> DataFrame:
    """Count active (new, retained, returning) and lapsed users for each calendar month."""
    month, idle = col("month"), col("idle")
    metrics = {
        "active_users": count("*"),
        "new_users": count_if(idle.isNull()),
        "retained_users": count_if(idle == 0),
        "returning_users": count_if(idle > 0),
    }
    monthly = (
        _user_months(clean)
        .groupBy(month)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    fill_until = coalesce(lead(month).over(Window.orderBy(month)) - 1, month)
    has_activity = col("calendar_month") == month
    calendar = (
        monthly.withColumn("until", fill_until)
        .withColumn("calendar_month", explode(sequence(month, "until")))
        .withColumns(
            {name: when(has_activity, col(name)).otherwise(0) for name in metrics}
        )
    )
    previous_active = lag("active_users", default=0).over(
        Window.orderBy("calendar_month")
    )
    return calendar.select(
        index_to_label(col("calendar_month")).alias("incident_month"),
        *metrics,
        (previous_active - col("retained_users")).alias("lapsed_users"),
    )


def user_activity_streaks(clean: DataFrame) -> DataFrame:
    """Return each user's first and last month, active month count, and longest streak and gap."""
    month = col("month")
    is_streak_start = ~col("idle").eqNullSafe(0)
    user_window = Window.partitionBy("user_id").orderBy("month")
    streak_length = month - F.max(when(is_streak_start, month)).over(user_window) + 1
    return (
        _user_months(clean)
        .withColumn("streak", streak_length)
        .groupBy("user_id")
        .agg(
            F.sum("incidents").alias("incidents"),
            index_to_label(F.min(month)).alias("first_month"),
            index_to_label(F.max(month)).alias("last_month"),
            count("*").alias("active_months"),
            F.max("streak").cast("long").alias("longest_streak"),
            coalesce(F.max("idle"), lit(0)).cast("long").alias("longest_gap"),
        )
    )


def rolling_active_users(
    clean: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct users per active day and over each trailing window in `window_days`.

    Each user-day emits a start event, plus an end event at window expiry or the user's next active
    day, whichever comes first. The running sum of starts minus ends is the distinct count. This
    costs one extra row per window rather than one per day in the window.
    """
    day, span = col("day"), col("span")
    user_days = (
        filter_valid_activity(clean)
        .select("user_id", unix_date(col("opened_at").cast("date")).alias("day"))
        .distinct()
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy("user_id").orderBy(day))
        )
    )
    start_event = struct(day, lit(0).alias("span"))
    end_events = [
        struct(least(day + days, "next_day").alias("day"), lit(days).alias("span"))
        for days in window_days
    ]
    start_count = count_if(span == 0)
    deltas = {
        f"users_{days}d": start_count - count_if(span == days) for days in window_days
    }
    daily = (
        user_days.select(inline(array(start_event, *end_events)))
        .groupBy(day)
        .agg(
            start_count.alias("users_1d"),
            *(delta.alias(name) for name, delta in deltas.items()),
        )
    )
    return (
        daily.withColumns(
            {name: F.sum(name).over(Window.orderBy(day)) for name in deltas}
        )
        .filter(col("users_1d") > 0)
        .select(date_from_unix_date(day).alias("activity_date"), "users_1d", *deltas)
    )
