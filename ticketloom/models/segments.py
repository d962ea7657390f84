"""Behavioural segments: k-means over which of the first twelve months a user was active in.

Spark counts the users with each activity pattern. There are at most 4,095 patterns, so centroids
are fitted to those counts on the driver, and each user's segment is looked up by pattern.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lpad, reverse

from ticketloom.operators.retention import period_mask
from ticketloom.schemas import HORIZON
from ticketloom.sources.scratch import materialize

NUM_SEGMENTS = 4
RANDOM_STARTS = 8
MAX_STEPS = 100_000


def _squared_centroid_distances(
    points: np.ndarray, weights: np.ndarray, assignments: np.ndarray, k: int
) -> np.ndarray:
    """Return squared distances from each point to each centroid; infinite for empty clusters."""
    distances = np.full((len(points), k), np.inf)
    for cluster in np.unique(assignments):
        in_cluster = assignments == cluster
        centroid = np.average(points[in_cluster], axis=0, weights=weights[in_cluster])
        distances[:, cluster] = ((points - centroid) ** 2).sum(axis=1)
    return distances


def _refine_clusters(
    points: np.ndarray, weights: np.ndarray, assignments: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm from the initial assignments until convergence.

    An empty cluster is reseeded with the point that has the largest weighted squared distance,
    taken from a cluster with more than one point.
    """
    for _ in range(MAX_STEPS):
        distances = _squared_centroid_distances(points, weights, assignments, k)
        updated = distances.argmin(axis=1)
        for empty_cluster in set(range(k)) - set(updated):
            can_reassign = np.bincount(updated, minlength=k)[updated] > 1
            updated[
                np.where(can_reassign, weights * distances.min(axis=1), -1).argmax()
            ] = empty_cluster
        if np.array_equal(updated, assignments):
            return assignments
        assignments = updated
    raise ArithmeticError(f"the segments did not settle in {MAX_STEPS} steps")


def _cluster_patterns(masks: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Assign each pattern a 1-based segment, numbered from least to most active."""
    points = (masks[:, None] >> np.arange(HORIZON)) & 1
    active_months = points.sum(axis=1)
    # One initialisation buckets by active month count, so the result is never worse than bucketing.
    rng = np.random.default_rng(0)
    initial_assignments = [
        (active_months - 1) * k // HORIZON,
        *rng.integers(k, size=(RANDOM_STARTS, len(masks))),
    ]
    best = min(
        (
            _refine_clusters(points, weights, initial, k)
            for initial in initial_assignments
        ),
        key=lambda assignments: weights
        @ _squared_centroid_distances(points, weights, assignments, k).min(axis=1),
    )
    mean_active = np.bincount(best, weights * active_months) / np.bincount(
        best, weights
    )
    return mean_active.argsort(kind="stable").argsort()[best] + 1


def segment_users(clean: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's `activity` (a 1 or 0 per period) and `segment` (1 is the least active)."""
    period = col("months_since_onboard")
    per_user = (
        clean.filter(col("user_id").isNotNull() & period.between(0, HORIZON - 1))
        .groupBy("user_id")
        .agg(period_mask(period).alias("periods"))
    )
    users = materialize(per_user, "activity-patterns")
    patterns = sorted(users.groupBy("periods").count().collect())
    segment_by_mask = np.zeros(2**HORIZON, dtype=int)
    if patterns:
        masks, user_counts = np.array(patterns).T
        segment_by_mask[masks] = _cluster_patterns(
            masks, user_counts, min(num_segments, len(patterns))
        )
    lookup = expr(f"array({', '.join(map(str, segment_by_mask))})")
    return users.select(
        "user_id",
        reverse(lpad(F.bin("periods"), HORIZON, "0")).alias("activity"),
        lookup[col("periods")].cast("long").alias("segment"),
    )
