"""Toxicity scoring using ordinal regression on words and word stems.

Spark draws a bounded sample of labeled documents, selects terms correlated with the grade and
builds a sparse feature matrix. The fitted model is small, and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, sqrt, xxhash64

from ticketloom.llm import ordinal
from ticketloom.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    unpack_list_array,
)
from ticketloom.llm.batches import Batches, Columns, map_batches, map_column
from ticketloom.llm.tables import store
from ticketloom.operators.dedup import keep_first
from ticketloom.sources.scratch import release

SEVERITY_SCHEMA = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)
# Reference document length, in words, for normalizing feature values.
TYPICAL_WORD_COUNT = 200
# Prefix stems let inflections and compounds of an abusive word share features.
STEM_LENGTHS = (3, 4, 5, 7)


def _count_words(texts: pa.Array) -> tuple[pa.Array, ordinal.SparseRows]:
    """Return the distinct words, with a space as end-of-word marker, and their counts per text."""
    cleaned = pc.replace_substring_regex(texts.fill_null(""), r"[^\pL\pM\pN\s]+", " ")
    words = pc.ascii_split_whitespace(pc.utf8_lower(cleaned))
    encoded = words.flatten().dictionary_encode()
    coords = words.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
    coords, counts = np.unique(coords, return_counts=True)
    shape = len(texts), len(encoded.dictionary)
    vocabulary = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    return vocabulary, ordinal.SparseRows(
        shape, coords >> 32, coords & 0xFFFFFFFF, counts
    )


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length (null if a word is too short)."""
    yield words
    for length in STEM_LENGTHS:
        is_longer = pc.greater(pc.utf8_length(words), length)
        yield pc.if_else(is_longer, pc.utf8_slice_codeunits(words, 0, length), None)


def _aggregate_term_counts(
    counts: ordinal.SparseRows, word_to_term: pa.Array
) -> tuple[np.ndarray, ...]:
    """Sum word counts by row and term, returning row indices, term IDs and counts."""
    term_ids = word_to_term.fill_null(-1).to_numpy()[counts.column]
    known = np.flatnonzero(term_ids >= 0)
    coords, inverse = np.unique(
        counts.row[known] << 32 | term_ids[known], return_inverse=True
    )
    return coords >> 32, coords & 0xFFFFFFFF, np.bincount(inverse, counts.value[known])


def _extract_features(texts: pa.Array, terms: list[str]) -> ordinal.SparseRows:
    """Build a sparse matrix of sublinear term frequencies, with one row per text.

    Values are length-normalized because long texts contain more words by chance. Short stems are
    downweighted so the model prefers the most specific of several terms matching the same texts.
    """
    words, counts = _count_words(texts)
    vocab = pa.array(terms, pa.string())
    matches = (
        _aggregate_term_counts(counts, pc.index_in(arr, vocab))
        for arr in _extract_terms(words)
    )
    rows, term_ids, term_counts = map(np.concatenate, zip(*matches))
    relative_length = (counts.times(np.ones(len(words))) + TYPICAL_WORD_COUNT) / (
        2 * TYPICAL_WORD_COUNT
    )
    specificity = np.array(
        [1 if term.endswith(" ") else 1 - 1 / len(term) for term in terms]
    )
    values = (
        np.sqrt(term_counts) * specificity[term_ids] / relative_length[rows] ** 0.25
    )
    order = np.argsort(rows, kind="stable")
    return ordinal.SparseRows(
        (len(texts), len(terms)), rows[order], term_ids[order], values[order]
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per term and a threshold between adjacent ascending `grades`."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a `SEVERITY_SCHEMA` struct for each text."""
        scores = _extract_features(texts, self.terms).times(self.weights)
        exceedance_probs = ordinal.exceedance_probabilities(scores, self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        median = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        columns = {
            "expected_severity": grade_probs @ self.grades,
            "grade": median.astype(np.int32),
            "toxic_probability": grade_probs @ (self.grades > 0),
            "toxic": median > 0,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def severity(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column with `expected_severity`, median `grade` and `toxic_probability`.

        Its `toxic` field is true if the probability of a grade above 0 strictly exceeds 0.5. Long
        texts are not truncated. Null or empty texts have no features, so their predictions depend
        only on the thresholds. Rows and other columns are unchanged.
        """
        return map_column(
            spark, text, lambda texts: self.predict(texts), SEVERITY_SCHEMA
        )


def _sample_labeled_documents(
    documents: DataFrame, grades: DataFrame, size: int
) -> DataFrame:
    """Sample up to `size` labeled documents by ID hash, with their `text` and `grade`."""
    labels = grades.select("doc_id", col("grade").cast("int")).dropna()
    max_grades = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched = max_grades.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64("doc_id")).limit(size)
    examples = (
        documents.select("doc_id", "text").dropna().join(broadcast(sampled), "doc_id")
    )
    return keep_first(examples, ["doc_id"], [desc("text")])


def _compute_term_totals(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        words, counts = _count_words(batch["text"])
        for terms in map(pc.dictionary_encode, _extract_terms(words)):
            rows, term_ids, _ = _aggregate_term_counts(counts, terms.indices)
            yield {
                "term": terms.dictionary,
                "texts": np.bincount(term_ids),
                "grades": np.bincount(term_ids, batch["grade"].to_numpy()[rows]),
            }


def _select_top_terms(examples: DataFrame, grades: np.ndarray, limit: int) -> list[str]:
    """Select the `limit` terms most associated with high grades by the Cochran-Armitage test."""
    partials = map_batches(
        examples, _compute_term_totals, "term string, texts long, grades double"
    )
    totals = partials.groupBy("term").agg(
        F.sum("texts").alias("n"), F.sum("grades").alias("sum")
    )
    n = col("n")
    trend = (col("sum") - n * grades.mean()) / sqrt(n * (1 - n / (len(grades) + 1)))
    candidates = totals.filter((n > 1) & (trend > 0) & (col("term") != " "))
    return [
        row["term"]
        for row in candidates.orderBy(trend.desc(), "term").limit(limit).collect()
    ]


def _build_feature_rows(terms: list[str], batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        features = _extract_features(batch["text"], terms)
        offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
        yield {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "terms": to_list_array(features.column, offsets),
            "values": to_list_array(features.value, offsets),
        }


def _collect_training_data(
    examples: DataFrame, terms: list[str]
) -> tuple[ordinal.SparseRows, np.ndarray]:
    """Collect the sample's features and grades to the driver, sorted by `doc_id`."""
    schema = "doc_id long, grade int, terms array<int>, values array<double>"
    table = map_batches(examples, partial(_build_feature_rows, terms), schema).toArrow()
    rows = table.sort_by("doc_id").combine_chunks().to_batches()[0]
    (term_ids, offsets), (values, _) = unpack_list_array(
        rows["terms"]
    ), unpack_list_array(rows["values"])
    features = ordinal.SparseRows(
        (len(rows), len(terms)), offsets_to_row_indices(offsets), term_ids, values
    )
    return features, rows["grade"].to_numpy()


def _fit_nonnegative_model(
    terms: list[str], features: ordinal.SparseRows, grades: np.ndarray, penalty: float
) -> tuple[SeverityModel, ordinal.SparseRows]:
    """Return a model and its active features. Nonnegative weights stop padding hiding abuse."""
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = ordinal.fit(features, ranks, penalty, least_weight=0)
    active = np.flatnonzero(weights)
    model = SeverityModel(
        [terms[i] for i in active], weights[active], thresholds, levels
    )
    return model, features.columns(active)


def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    top_grades: int = 1,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit on documents `(doc_id, text)` with `grades` `(doc_id, grade)`, where 0 means non-toxic.

    Training uses at most `max_examples` documents and `max_terms` features, which bounds the data
    collected to the driver. `penalty` is the L1 regularization strength, which prunes noisy terms.

    Toxicity labels are often binary. If `top_grades` is above 1, an initial fit identifies abusive
    terms, the highest grade is split into `top_grades` quantile bins by abusive term frequency,
    and the model is refitted on the refined grades.

    Rows with nulls are dropped. Documents are deduplicated by ID, keeping the highest grade and
    greatest text. If the sample has fewer than two distinct grades, the model always predicts the
    only grade, or 0 for an empty sample. Other columns are ignored.
    """
    examples = store(
        _sample_labeled_documents(documents, grades, max_examples), "graded-sample"
    )
    labels = examples.select("grade").toArrow()["grade"].to_numpy()
    if len(np.unique(labels)) < 2:
        release(examples)
        return SeverityModel([], np.empty(0), np.empty(0), np.append(labels, 0)[:1])
    terms = _select_top_terms(examples, labels, max_terms)
    features, labels = _collect_training_data(examples, terms)
    release(examples)
    model, features = _fit_nonnegative_model(terms, features, labels, penalty)
    if top_grades == 1:
        return model
    is_top_grade = labels == labels.max()
    abuse_scores = features.times(np.ones(len(model.terms)))
    bin_edges = np.quantile(
        abuse_scores[is_top_grade], np.arange(1, top_grades) / top_grades
    )
    refined_labels = labels + is_top_grade * np.searchsorted(bin_edges, abuse_scores)
    return _fit_nonnegative_model(model.terms, features, refined_labels, penalty)[0]
