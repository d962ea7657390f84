"""Ridge models over categorical features, fitted on pre-aggregated, weighted rows.

Rows with identical features are first aggregated into one weighted row. The fit is the same, but
each optimizer iteration scans a table that scales with feature cardinality instead of row count.

High-cardinality features overfit on small datasets. `blend_with_baseline` therefore starts from a
group mean and weights the model by how well it validates on the latest training periods.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    desc,
    exp,
    lit,
    sqrt,
    stddev,
    try_divide,
    unwrap_udt,
)

from ticketloom.operators.joins import Lookup
from ticketloom.sources.scratch import materialize, release

# Feature hashing keeps the model size fixed regardless of feature cardinality.
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-4
# A model must beat its baseline by this many standard errors before it is used at all.
CONFIDENCE_Z_SCORE = 2.0


def get_latest_values(rows: DataFrame, column: str, count: int) -> list[str]:
    """Return the top `count` distinct non-null values of a column in descending order."""
    values = rows.select(column).dropna().distinct().orderBy(desc(column)).limit(count)
    return [row[column] for row in values.collect()]


def _hash_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    return hasher.transform(rows)


def _fit_and_predict(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    ridge: float,
) -> DataFrame:
    """Fit the model and add an `estimate` to `cases`. Empty training data yields no rows."""
    weighted_df = materialize(weighted_df, "training-cells")
    row_count, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return cases.withColumn("estimate", lit(min_label).cast("double")).dropna(
            subset="estimate"
        )
    # Divide the penalty by the row count so it shrinks rare categories but barely affects common ones.
    model = estimator.setParams(
        weightCol="weight",
        regParam=ridge / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(_hash_features(weighted_df, features))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model did not converge in {MAX_ITERATIONS} iterations"
        )
    release(weighted_df)
    # Score from the coefficients: a fitted model references its session, which may not serialize.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    score = aggregate(
        unwrap_udt("terms")["values"], lit(model.intercept), lambda acc, x: acc + x
    )
    estimate = (
        1 / (1 + exp(-score)) if isinstance(estimator, LogisticRegression) else score
    )
    scored = scaler.transform(_hash_features(cases, features))
    return scored.select(*cases.columns, estimate.alias("estimate"))


def estimate_probability(
    training: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    label: str,
    ridge: float = 4.0,
) -> DataFrame:
    """Fit a logistic regression on a 0/1 `label` and add its `estimate` to `cases`."""
    weighted_df = training.groupBy(
        *features, col(label).cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    return _fit_and_predict(
        LogisticRegression(family="binomial"), weighted_df, cases, features, ridge
    )


def estimate_value(
    training: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    label: str,
    ridge: float = 4.0,
) -> DataFrame:
    """Fit a least-squares regression on a numeric `label` and add its `estimate` to `cases`."""
    weighted_df = training.groupBy(*features).agg(
        avg(label).alias("label"), F.count("*").alias("weight")
    )
    return _fit_and_predict(
        LinearRegression(solver="l-bfgs"), weighted_df, cases, features, ridge
    )


def _with_baseline(
    training: DataFrame, cases: DataFrame, group: str, label: str
) -> DataFrame:
    """Add a `baseline` to `cases`: the training mean per `group`, or else the overall mean."""
    group_means = materialize(
        training.groupBy(group).agg(avg(label).alias("baseline")), "baselines"
    )
    overall_mean = lit(training.agg(avg(label)).first()[0]).cast("double")
    with_mean = Lookup(group_means, [group]).joined_to(cases, "left")
    filled = with_mean.withColumn("baseline", coalesce("baseline", overall_mean))
    return filled.dropna(subset="baseline")


def _estimate_blend_weight(validation_df: DataFrame, label: str) -> float:
    """Return a lower confidence bound on the least-squares blend weight, clipped to [0, 1]."""
    delta = col("estimate") - col("baseline")
    gain = (col(label) - col("baseline")) * delta
    std_error = stddev(gain) * sqrt(F.count("*"))
    weight = validation_df.agg(
        try_divide(F.sum(gain) - CONFIDENCE_Z_SCORE * std_error, F.sum(delta * delta))
    ).first()[0]
    return min(max(weight or 0.0, 0.0), 1.0)


def blend_with_baseline(
    fit_predict: Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame],
    training: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    label: str,
    group: str,
    period: str,
) -> DataFrame:
    """Add an `estimate` to `cases` that blends the `group` training mean with a model prediction.

    The blend weight is chosen by holding out the latest third of the training periods for
    validation. Empty training data yields no rows.
    """
    num_periods = training.select(period).distinct().count()
    is_recent = col(period).isin(
        get_latest_values(training, period, -(-num_periods // 3))
    )
    fit_df = training.filter(~is_recent)
    validation_df = _with_baseline(fit_df, training.filter(is_recent), group, label)
    weight = _estimate_blend_weight(
        fit_predict(fit_df, validation_df, features, label), label
    )
    cases = _with_baseline(training, cases, group, label)
    if not weight:
        return cases.withColumn("estimate", col("baseline"))
    blend = col("baseline") + weight * (col("estimate") - col("baseline"))
    return fit_predict(training, cases, features, label).withColumn("estimate", blend)
