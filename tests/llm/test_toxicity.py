"""Tests for ordinal regression parameter recovery and toxicity grading of held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from ticketloom.llm import ordinal
from ticketloom.llm.toxicity import fit_severity_model
from ticketloom.sources.tables import read_table

# Synthetic placeholders for mild, strong and severe insults.
INSULTS_BY_GRADE = {
    0: [],
    1: ["grumph"],
    2: ["grumph", "blargh"],
    3: ["grumph", "blargh", "SNARKLE!"],
}


def grades(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def collect_severity_scores(model, df) -> list:
    scored_df = df.select("doc_id", model.severity(df.sparkSession).alias("severity"))
    return [row["severity"] for row in scored_df.orderBy("doc_id").collect()]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(9)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    dense = rng.random((20_000, 4)) < 0.3
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = ordinal.SparseRows(dense.shape, *dense.nonzero(), np.ones(dense.sum()))
    fitted_weights, fitted_thresholds = ordinal.fit(features, ranks, penalty=0.5)
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(ordinal, "MAX_STEPS", 3)
    features = ordinal.SparseRows(
        (4, 1), np.array([2, 3]), np.zeros(2, int), np.ones(2)
    )
    with pytest.raises(ArithmeticError):
        ordinal.fit(features, np.array([0, 0, 1, 1]), penalty=0.1)


def test_four_grade_model_scores_held_out_and_edge_case_texts(spark):
    rng = random.Random(10)
    texts = [" ".join(words(rng, 60) + INSULTS_BY_GRADE[n % 4]) for n in range(600)]
    df = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 50_000)])
    )
    edge_case_labels = [(0, 0), (1, 0), (None, 3), (2, None), (600, 1), (10**6, 3)]
    labels_df = grades(spark, [(n, n % 4) for n in range(400)] + edge_case_labels)
    result = collect_severity_scores(
        fit_severity_model(df.union(df), labels_df, max_examples=300), df
    )
    assert [row["grade"] for row in result[400:600]] == [n % 4 for n in range(200)]
    assert all(
        abs(row["expected_severity"] - row["grade"]) < 0.2 for row in result[400:600]
    )
    assert all(row["toxic"] == (row["toxic_probability"] > 0.5) for row in result)
    assert not any(row["toxic"] for row in result[600:])


def test_binary_labels_are_split_into_grades_by_insult_count(spark):
    rng = random.Random(18)
    insult_counts = [0, 1, 6, 20] * 100
    df = make_documents_df(
        spark, [" ".join(words(rng, 60 - n) + ["grumph"] * n) for n in insult_counts]
    )
    labels_df = grades(
        spark, [(n, min(count, 1)) for n, count in enumerate(insult_counts[:300])]
    )
    result = collect_severity_scores(
        fit_severity_model(df, labels_df, top_grades=3), df
    )
    assert [row["grade"] for row in result[300:]] == [0, 1, 2, 3] * 25


@pytest.mark.parametrize(
    "labelled, grade", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2)], 2)]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, labelled, grade):
    df = make_documents_df(spark, ["some text", "other text", None])
    model = fit_severity_model(df, grades(spark, labelled))
    assert {
        (row["expected_severity"], row["toxic"])
        for row in collect_severity_scores(model, df)
    } == {(grade, grade > 0)}
    assert collect_severity_scores(model, make_documents_df(spark, [])) == []


def test_probability_at_threshold_is_not_toxic(spark):
    df = make_documents_df(spark, ["the same", "the same"])
    first, _ = collect_severity_scores(
        fit_severity_model(df, grades(spark, [(0, 0), (1, 1)])), df
    )
    assert (first["toxic_probability"], first["toxic"]) == (0.5, False)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    df = read_table(spark, tables_dir, "documents")
    labels_df = read_table(spark, tables_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_severity_model(df, labels_df.where(~is_held_out), top_grades=3)
    predictions_df = df.join(labels_df.where(is_held_out), "doc_id").select(
        (col("grade") > 0).alias("truth"), model.severity(spark)["toxic"].alias("found")
    )
    y_true, y_pred = predictions_df.toPandas().to_numpy().T
    assert y_pred[y_true].mean() >= 0.9
    assert y_pred[~y_true].mean() <= 0.005
