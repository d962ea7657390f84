"""Exact deduplication of long substrings, using run-length indexes over shards of the corpus.

The corpus is too large for a single index, so equal substrings are first co-located in a shard:

1. Each text window has an anchor (a minimizer): the minimum hash of its shorter substrings. Equal
   windows have equal anchors, so a window whose anchor occurs only once can be skipped.
2. Each repeated anchor gets a route, a partition key derived from one of its positions. Adjacent
   anchors usually share a route, so a copied passage is shuffled intact to its original's shard.
3. Whole routes are packed into shards. Each shard is indexed, and its matching statistics identify
   the duplicates.

A route too large for one shard is split by salting. A first occurrence within one part may still
have a duplicate in another, so it is reprocessed until no route is too large. The second pass uses
longer anchors, which separate windows that only shared a short substring while still covering
several windows each. Only spans that remain unresolved use full-window anchors, at one row per window.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from ticketloom.llm import arrays
from ticketloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    rebatch_by_key,
)
from ticketloom.llm.run_length_index import MAX_POSITIONS, RunLengthIndex
from ticketloom.llm.tables import (
    LookupTable,
    broadcast_if_small,
    deduplicate_by_id,
    store,
)
from ticketloom.sources.scratch import release

_BYTE_HASHES = arrays.splitmix64(np.arange(1, 257, dtype=np.uint64))
_POSITION_MASK = np.uint64(2**24 - 1)
# Hashing makes many passes over its input, so each slice should fit in the CPU cache.
_HASH_BYTES = 2**16


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over `width` elements by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    view = data.data
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([bytes(view[start:end]) for start, end in bounds], pa.binary())


@dataclass(frozen=True)
class _DedupPass:
    """One pass of the three steps over chunks `(doc_id, offset, bytes)` that share no window."""

    window: int
    anchor_length: int
    shard_bytes: int

    @property
    def block(self) -> int:
        """The number of windows per routing block, small enough to fit in a shard even unmerged."""
        return self.shard_bytes // (3 * self.window)

    def _anchors(self, batches: Batches) -> Iterator[Columns]:
        """Yield one row per run of windows with the same anchor; `places` counts its occurrences."""
        for batch in slice_batches(batches, "bytes", _HASH_BYTES):
            data, offsets = arrays.unpack_binary_array(batch["bytes"])
            hashes = _BYTE_HASHES.take(data)
            for level, step in enumerate(_doubling_steps(self.anchor_length)):
                hashes = (
                    hashes[:-step] * (_BYTE_HASHES[level] | np.uint64(1))
                    + hashes[step:]
                )
            minimizers = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            for step in _doubling_steps(self.window - self.anchor_length + 1):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])

            is_run_start = arrays.run_start_mask(minimizers)
            is_run_start[offsets[:-1]] = is_run_start[
                offsets[1:-1] - self.window + 1
            ] = True
            starts = np.flatnonzero(is_run_start)
            row = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + self.window <= offsets[row + 1]
            n_windows = np.diff(starts, append=len(minimizers))[in_bounds]
            starts, row = starts[in_bounds], row[in_bounds]
            anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

            group_starts = np.flatnonzero(arrays.run_start_mask(row, anchors))
            yield {
                "anchor": anchors[group_starts],
                "doc_id": batch["doc_id"].to_numpy()[row[group_starts]],
                "offset": batch["offset"].to_numpy()[row[group_starts]],
                "start": (starts - offsets[row])[group_starts],
                "windows": np.add.reduceat(n_windows, group_starts),
                "places": np.diff(group_starts, append=len(row)),
            }

    def _routed_stretches(self, chunks: DataFrame) -> DataFrame:
        """Return a materialized table of each chunk's window runs with repeated anchors, with routes."""
        schema = (
            "anchor long, doc_id long, offset int, start int, windows int, places int"
        )
        anchors = store(map_batches(chunks, self._anchors, schema), "anchors")
        block_hash = xxhash64(
            "doc_id", floor((col("offset") + col("start")) / self.block)
        )
        routes = store(
            anchors.groupBy("anchor")
            .agg(F.sum("places").alias("places"), F.min(block_hash).alias("route"))
            .filter(col("places") > 1)
            .drop("places"),
            "routes",
        )
        # Adaptive query execution splits the partitions skewed by hot anchors.
        routed = anchors.join(routes.hint("shuffle_hash"), "anchor")
        sorted_runs = sort_array(collect_list(struct("start", "windows", "route")))
        window_runs = routed.groupBy("doc_id", "offset").agg(
            sorted_runs.alias("stretches")
        )
        window_runs = store(window_runs, "stretches")
        release(anchors, routes)
        return window_runs

    def _passages(self, batches: Batches) -> Iterator[Columns]:
        """Merge adjacent window runs with the same route into passages of at most `block` windows."""
        for batch in batches:
            data, offsets = arrays.unpack_binary_array(batch["bytes"])
            row = batch["stretches"].value_parent_indices().to_numpy()
            start, n_windows, route = (
                field.to_numpy() for field in batch["stretches"].flatten().flatten()
            )
            n_skipped = start - arrays.lengths_to_offsets(n_windows)[:-1]
            group_starts = np.flatnonzero(arrays.run_start_mask(row, route, n_skipped))
            group_sizes = np.add.reduceat(n_windows, group_starts)
            n_blocks = -(-group_sizes // self.block)
            block_offsets = (
                arrays.concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block
            )
            lengths = (
                np.minimum(np.repeat(group_sizes, n_blocks) - block_offsets, self.block)
                + self.window
                - 1
            )
            row, start, route = (
                np.repeat(values[group_starts], n_blocks)
                for values in (row, start, route)
            )
            yield {
                "route": route,
                "doc_id": batch["doc_id"].to_numpy()[row],
                "offset": batch["offset"].to_numpy()[row] + start + block_offsets,
                "length": lengths,
                "bytes": _extract_substrings(
                    data, offsets[row] + start + block_offsets, lengths
                ),
            }

    def _shards(self, batches: Batches) -> Batches:
        """Pack passages sorted by `part` into shards, without splitting a part."""
        for batch in rebatch_by_key(batches, "part"):
            boundaries = np.flatnonzero(
                np.append(arrays.run_start_mask(batch["part"].to_numpy()), True)
            )
            byte_offsets = arrays.lengths_to_offsets(batch["length"].to_numpy())[
                boundaries
            ]
            start = 0
            while start < len(boundaries) - 1:
                end = max(
                    start + 1,
                    byte_offsets.searchsorted(byte_offsets[start] + self.shard_bytes)
                    - 1,
                )
                yield batch[boundaries[start] : boundaries[end]]
                start = end

    def _matches(self, batches: Batches) -> Iterator[Columns]:
        """Yield duplicate spans (null `bytes`) and unresolved spans of split routes (with `bytes`)."""
        for shard in self._shards(batches):
            shard = shard.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
            data, offsets = arrays.unpack_binary_array(shard["bytes"])
            lengths = np.diff(offsets)

            # An exact duplicate of an earlier passage matches in full, so index only distinct passages.
            encoded = shard["bytes"].dictionary_encode()
            is_new = arrays.run_start_mask(
                np.maximum.accumulate(encoded.indices.to_numpy())
            )
            index = RunLengthIndex(*arrays.unpack_binary_array(encoded.dictionary))
            is_window_start = np.arange(len(data)) + self.window <= np.repeat(
                offsets[1:], lengths
            )
            is_duplicate = is_window_start.copy()
            is_duplicate[np.repeat(is_new, lengths)] = index.repeats(self.window)

            is_split = np.repeat(shard["parts"].to_numpy() > 1, lengths)
            for resolved, mask in (
                (True, is_duplicate),
                (False, is_split & is_window_start & ~is_duplicate),
            ):
                starts, ends = arrays.find_true_runs(mask)
                row = np.searchsorted(offsets, starts, "right") - 1
                sizes = ends - starts + self.window - 1
                yield {
                    "doc_id": shard["doc_id"].to_numpy()[row],
                    "offset": shard["offset"].to_numpy()[row] + starts - offsets[row],
                    "length": sizes,
                    "bytes": (
                        pa.nulls(len(row))
                        if resolved
                        else _extract_substrings(data, starts, sizes)
                    ),
                }

    def run(self, chunks: DataFrame) -> DataFrame:
        """Return a materialized table of the `(doc_id, offset, length, bytes)` spans from `_matches`."""
        span_schema = "doc_id long, offset int, length int, bytes binary"
        window_runs = self._routed_stretches(chunks)
        candidates = chunks.join(window_runs.hint("shuffle_hash"), ["doc_id", "offset"])
        passages = store(
            map_batches(candidates, self._passages, f"route long, {span_schema}"),
            "passages",
        )
        release(window_runs)

        n_parts = ceil(F.sum("length") / self.shard_bytes).alias("parts")
        large_routes = store(
            passages.groupBy("route").agg(n_parts).filter("parts > 1"), "large-routes"
        )
        partitioned = (
            LookupTable(large_routes, ["route"])
            .joined_to(passages, "left")
            .fillna({"parts": 1})
            .withColumn(
                "part", xxhash64("route", pmod(F.hash("doc_id", "offset"), "parts"))
            )
            .repartition("part")
            .sortWithinPartitions("part")
        )
        spans = store(map_batches(partitioned, self._matches, span_schema), "matches")
        release(passages, large_routes)
        return spans


def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return a materialized table of each document's duplicate spans (`repeats`), which may overlap."""
    last_start = F.length("bytes") - window
    offsets = sequence(lit(0), last_start, lit(shard_bytes))
    chunks = (
        texts.filter(col("doc_id").isNotNull() & (last_start >= 0))
        .withColumn("offset", explode(offsets))
        .withColumn(
            "bytes", substring("bytes", col("offset") + 1, shard_bytes + window - 1)
        )
    )
    first_pass = _DedupPass(window, -(-window // 3), shard_bytes)
    pass_results = [first_pass.run(chunks)]
    anchor_length = window - window // 8
    while not (
        unresolved := pass_results[-1].select("doc_id", "offset", "bytes").dropna()
    ).isEmpty():
        pass_results.append(
            replace(first_pass, anchor_length=anchor_length).run(unresolved)
        )
        anchor_length = window
    spans = reduce(DataFrame.union, pass_results).filter(col("bytes").isNull())
    by_document = spans.groupBy("doc_id").agg(collect_list(struct("offset", "length")))
    duplicates = store(by_document.toDF("doc_id", "repeats"), "repeats")
    release(*pass_results)
    return duplicates


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        removed_spans, deduped_texts = [], []
        for text, duplicates in zip(
            batch["bytes"].to_pylist(), batch["repeats"].to_pylist()
        ):
            spans: list[list[int]] = []
            for start, length in sorted(
                (span["offset"], span["length"]) for span in duplicates or ()
            ):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + length)
                else:
                    spans.append([start, start + length])
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            removed_spans.append([tuple(span) for span in spans])
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(arrays.unpack_binary_array(batch["bytes"])[1]),
            "spans": removed_spans,
            "kept": deduped_texts,
        }


def remove_repeated_strings(
    documents: DataFrame, window: int = 100, shard_bytes: int = 768 * 2**10
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs earlier.

    Earlier means in a smaller `doc_id` or at a lower offset in the same text, including overlaps. The
    result has each document's UTF-8 size `n_bytes`, the maximal removed `spans` as `(start, end)` and
    the `kept` bytes, which may be cut mid-character. The result does not depend on `shard_bytes`.

    A null text is treated as empty, and texts are never truncated. Rows are deduplicated by id,
    keeping the greatest text, and rows with a null id are excluded from matching. Empty input
    produces an empty result. Other columns are ignored.
    """
    if not 6 <= 3 * window <= shard_bytes <= MAX_POSITIONS // 2:
        raise ValueError(
            f"a shard must hold three windows and at most {MAX_POSITIONS // 2} bytes"
        )
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    duplicates = _find_repeated_spans(texts, window, shard_bytes)
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_batches(
        texts.join(broadcast_if_small(duplicates), "doc_id", "left"),
        _remove_spans,
        schema,
    )
