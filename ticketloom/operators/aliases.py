"""Fuzzy matching of misspelt labels to their likely canonical labels.

Labels within edit distance two differ in at most two places, so equi-joins can find candidates:

* A long label is split into `NUM_SEGMENTS` segments, and each *blocking key* omits two of them.
  Labels in a block are compared only if one side is small. An oversized block, as with numbered
  desks, is searched again using only the omitted segments, which are a quarter as long.
* A short string gets *wildcard keys* with up to two wildcards, each inserted or substituted for a
  character. A shared key guarantees a close match, so only its best target needs to be checked.

The number of candidate pairs therefore grows linearly, not quadratically, with the label count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from ticketloom.operators.dedup import keep_first
from ticketloom.operators.joins import Lookup, prefilter_by_keys
from ticketloom.schemas import FREE_TEXT_COLUMNS
from ticketloom.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
SHORT_LABEL_LENGTH = 12
NUM_SEGMENTS = 8
FEW = 8


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _length_tolerance(edits: int) -> Column:
    """Return `edits` for aliases and 0 for targets, whose length selects the matching strategy."""
    return when(col("is_target"), 0).otherwise(edits)


def _generate_wildcard_keys(entries: DataFrame) -> DataFrame:
    """Explode each short string into one row per wildcard key; position -1 means no wildcard."""
    text = col("text")
    length = F.length("text")
    first = col("first")
    second = col("second")
    first_width = col("first_eats")
    second_width = col("second_eats")

    def explode_widths(position: Column) -> Column:
        return _explode_range(0, position.between(0, length - 1).cast("int"))

    def remove_chars(value: Column, position: Column, count: Column) -> Column:
        return overlay(value, lit(""), greatest(position, lit(0)) + 1, count)

    remaining_text = remove_chars(
        remove_chars(text, second, second_width), first, first_width
    )
    return (
        entries.filter(
            length <= SHORT_LABEL_LENGTH + _length_tolerance(MAX_EDIT_DISTANCE)
        )
        .withColumn("first", _explode_range(-1, length))
        .withColumn("first_eats", explode_widths(first))
        .withColumn(
            "second", _explode_range(greatest(first + first_width, lit(0)), length)
        )
        .withColumn("second_eats", explode_widths(second))
        .withColumn(
            "context", xxhash64("context", first, second - first_width, remaining_text)
        )
    )


def _generate_blocking_keys(entries: DataFrame) -> DataFrame:
    """Explode each long string into blocking keys, replacing `text` with the omitted segments."""
    text = col("text")
    first = col("first")
    second = col("second")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    length = F.length(text) - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * length.cast("long") / NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + total_delta,
        F.length(text),
    ]
    parts = [
        substring(text, start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    blocking_key = xxhash64("context", length, first, second, *parts[::2])
    return (
        entries.filter(
            F.length(text) > SHORT_LABEL_LENGTH - _length_tolerance(MAX_EDIT_DISTANCE)
        )
        .withColumn("first", _explode_range(0, NUM_SEGMENTS - 2))
        .withColumn("second", _explode_range(first + 1, NUM_SEGMENTS - 1))
        .withColumn(
            "first_growth", _explode_range(-_length_tolerance(1), _length_tolerance(1))
        )
        .withColumn(
            "second_growth", _explode_range(-_length_tolerance(1), _length_tolerance(1))
        )
        .withColumns({"context": blocking_key, "text": concat(*parts[1::2])})
        .select(*entries.columns)
    )


def _filter_match_candidates(block_entries: DataFrame, dominance: int) -> DataFrame:
    """Materialize the entries that could have a match and flag oversized blocks as `crowded`."""
    row_count = col("rows")
    is_target = col("is_target")
    count_bounds = block_entries.groupBy("context").agg(
        F.min(when(~is_target, row_count * dominance)).alias("needed"),
        F.max(when(is_target, row_count)).alias("offered"),
    )
    eligible_blocks = materialize(
        count_bounds.filter(col("needed") <= col("offered")), "stencils"
    )
    scaled_count = when(is_target, row_count).otherwise(row_count * dominance)
    entries = Lookup(eligible_blocks, ["context"]).joined_to(block_entries)
    entries = entries.filter(scaled_count.between(col("needed"), col("offered")))
    entries = materialize(entries.select(*block_entries.columns), "stencil-entries")
    is_oversized = least(count_if(is_target), count_if(~is_target)) > FEW
    oversized_blocks = (
        entries.groupBy("context").agg(is_oversized.alias("crowded")).filter("crowded")
    )
    flagged = Lookup(
        materialize(oversized_blocks, "crowded-stencils"), ["context"]
    ).joined_to(entries, "left")
    return flagged.fillna({"crowded": False})


def _join_on_context(entries: DataFrame, targets: DataFrame) -> DataFrame:
    # Avoid a broadcast join: Spark's size estimate misses the hundreds of entries per label.
    alias_keys = entries.filter(~col("is_target")).select("context", "label_id")
    target_keys = targets.select(
        "context", col("label_id").alias("target_label_id")
    ).hint("merge")
    return (
        alias_keys.toDF("context", "alias_label_id")
        .join(target_keys, "context")
        .drop("context")
    )


def candidate_pairs(labels: DataFrame, dominance: int) -> DataFrame:
    """Return (alias, target) id pairs that include every best match; may contain duplicates."""
    length = col("length")
    is_target = col("is_target")
    targets = labels.filter(col("rows") >= dominance)
    allowed_lengths = targets.withColumn(
        "length", _explode_range(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)
    )
    alias_candidates = prefilter_by_keys(
        labels, allowed_lengths, ["column_name", "length"]
    )
    entries = (
        alias_candidates.withColumn("is_target", lit(False))
        .union(targets.withColumn("is_target", lit(True)))
        .withColumns({"context": xxhash64("column_name"), "text": col("label")})
        .select("label_id", "rows", "is_target", "context", "text")
    )
    num_partitions = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = None
    while pairs is None or not entries.isEmpty():
        entries = entries.repartition(num_partitions, "label_id")
        wildcard_entries = _generate_wildcard_keys(entries)
        best_targets = keep_first(
            wildcard_entries.filter(is_target), ["context"], [desc("rows"), "text"]
        )
        block_entries = _filter_match_candidates(
            _generate_blocking_keys(entries), dominance
        )
        small_blocks = block_entries.filter(~col("crowded"))
        new_pairs = _join_on_context(wildcard_entries, best_targets).union(
            _join_on_context(small_blocks, small_blocks.filter(is_target))
        )
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        entries = block_entries.filter("crowded").drop("crowded")
    return pairs


def count_spellings(
    clean: DataFrame, columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Count the `rows` for each non-null `spelling` in each `column_name`."""
    values = clean.unpivot([], list(columns), "column_name", "spelling")
    return (
        values.groupBy("column_name", "spelling")
        .agg(F.count("*").alias("rows"))
        .dropna()
    )


def build_label_stats(spellings: DataFrame) -> DataFrame:
    """Materialize the `rows`, `length` and `label_id` of each lower-cased `label`."""
    counts = spellings.groupBy("column_name", lower("spelling").alias("label")).agg(
        F.sum("rows").alias("rows")
    )
    derived_columns = {
        "label_id": xxhash64("column_name", "label"),
        "length": F.length("label"),
    }
    return materialize(counts.withColumns(derived_columns), "labels")


def _prefix_label_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {n: f"{prefix}_{n}" for n in ("label_id", "label", "rows")}
    )


def _find_aliases(spellings: DataFrame, dominance: int) -> DataFrame:
    labels = build_label_stats(spellings)
    distance = levenshtein("alias_label", "target_label", MAX_EDIT_DISTANCE).cast(
        "long"
    )
    is_target_dominant = col("target_rows") >= col("alias_rows") * dominance
    matches = (
        candidate_pairs(labels, dominance)
        .distinct()
        .join(_prefix_label_columns(labels, "alias"), "alias_label_id")
        .join(
            _prefix_label_columns(labels, "target"), ["target_label_id", "column_name"]
        )
        .withColumn("distance", distance)
        .filter(is_target_dominant & (col("distance") > 0))
    )
    sort_order = ["distance", desc("target_rows"), "target_label"]
    return keep_first(matches, ["column_name", "alias_label"], sort_order).select(
        "column_name",
        "alias_label",
        "target_label",
        "distance",
        "alias_rows",
        "target_rows",
    )


def discover_label_aliases(
    clean: DataFrame, columns: Sequence[str] = FREE_TEXT_COLUMNS, dominance: int = 20
) -> DataFrame:
    """Match lower-cased labels to targets within two edits and at least `dominance` times as common.

    Targets are ranked by smallest edit distance, then highest row count, then code point order.
    """
    return _find_aliases(count_spellings(clean, columns), dominance)


def respellings(clean: DataFrame, dominance: int = 20) -> DataFrame:
    """Map each `alias_label` to its target's most frequent `spelling`, for `CleaningRules`."""
    spellings = materialize(count_spellings(clean), "spellings")
    join_keys = ["column_name", "target_label"]
    lowercased = spellings.withColumn("target_label", lower("spelling"))
    most_frequent = keep_first(lowercased, join_keys, [desc("rows"), "spelling"])
    mappings = _find_aliases(spellings, dominance).join(most_frequent, join_keys)
    return mappings.select("column_name", "alias_label", "spelling")
