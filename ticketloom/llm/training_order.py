"""Write token sequences to binary shards in shuffled training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot. Slots have a fixed stride, so a trainer can read shards
sequentially and resume from any slot with a single seek. The output folder contains:

    shard-000000.bin   little-endian token IDs for `sequences_per_shard` consecutive slots
    index/             Parquet with one row per slot: location, document ID range and checksum
    layout.json        the `ShardLayout`, written last as a completion marker
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    split,
    substring,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.llm.arrays import to_binary_array, splitmix64, unpack_list_array
from ticketloom.llm.batches import Batches, Columns, map_batches, map_column
from ticketloom.llm.tables import step_settings, store
from ticketloom.sources.filesystem import glob, qualify_path
from ticketloom.sources.scratch import release

FEISTEL_ROUNDS = 8
INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long,"
    " first_doc_id long, last_doc_id long, sha256 string"
)


class Encoder(Protocol):
    """A picklable tokenizer that encodes an array of texts as lists of token IDs below `size`."""

    size: int

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot. `end_id` is the end-of-document and padding token."""

    key: str
    n_tokens: int
    end_id: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * self.token_bytes


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(size)` seeded by `key`.

    A balanced Feistel network permutes a domain rounded up to a power of four. It is reapplied to
    out-of-range values (cycle walking), fewer than four times on average.
    """
    half_bits = max(1, -(-(size - 1).bit_length() // 2))
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.removeprefix("file://").removeprefix("file:"))


def _write_atomically(folder: str, name: str, content: bytes | np.ndarray) -> None:
    """Write a file atomically. Task retries are idempotent because they write identical bytes."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(pa.py_buffer(content))
    fs.move(temp_path, f"{path}/{name}")


def _tokenize_documents(
    encoder: Broadcast, token_type: str, batches: Batches
) -> Iterator[Columns]:
    """Yield each document's tokens as bytes, with its token offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in batches:
        ids, offsets = unpack_list_array(encoder.value.encode(batch["text"]))
        ids_with_eos = np.insert(ids, offsets[1:], encoder.value.size).astype(
            token_type
        )
        offsets += np.arange(len(offsets))
        yield {
            "part": np.full(len(batch), partition_id),
            "start": batch_offset + offsets[:-1],
            "length": np.diff(offsets),
            "doc_id": batch["doc_id"],
            "tokens": to_binary_array(
                ids_with_eos.view(np.uint8), offsets * ids_with_eos.itemsize
            ),
        }
        batch_offset += len(ids_with_eos)


def _integer_divide(value: Column | str, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _split_at_sequence_boundaries(
    tokenized: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and assign each segment its slot."""
    length = layout.sequence_length
    width = layout.token_bytes
    start = col("start")
    end = col("start") + col("length")
    sequence_start = col("sequence") * length
    seg_start = greatest(start, sequence_start)
    seg_end = least(end, sequence_start + length)

    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_ids.to_numpy(), layout.n_sequences, layout.key)
        )

    sequence_range = F.sequence(
        _integer_divide(start, length), _integer_divide(end - 1, length)
    )
    segment = substring(
        "tokens", (seg_start - start) * width + 1, (seg_end - seg_start) * width
    )
    segments = tokenized.withColumn("sequence", explode(sequence_range)).select(
        "sequence",
        "doc_id",
        (seg_start - sequence_start).alias("place"),
        segment.alias("tokens"),
    )
    slot = map_column(tokenized.sparkSession, "sequence", assign_slots, "long")
    return block_filter_pushdown(segments).withColumn("slot", slot)


def _write_shard(
    folder: str, layout: ShardLayout, batches: Batches
) -> Iterator[Columns]:
    """Write this partition's segments as one shard and yield an index row for each slot."""
    per_shard = layout.sequences_per_shard
    sequences = np.full(
        (per_shard, layout.sequence_length), layout.end_id, layout.token_type
    )
    metadata = []
    for batch in batches:
        segments = [
            np.frombuffer(data, layout.token_type)
            for data in batch["tokens"].to_pylist()
        ]
        for slot, offset, segment in zip(
            batch["slot"].tolist(), batch["place"].tolist(), segments
        ):
            sequences[slot % per_shard, offset : offset + len(segment)] = segment
        sizes = pa.array(map(len, segments), pa.int64())
        metadata.append(
            batch.select(["slot", "sequence", "doc_id"]).append_column("length", sizes)
        )
    aggregations = [("length", "sum"), ("doc_id", "min"), ("doc_id", "max")]
    by_slot = pa.Table.from_batches(metadata).group_by(
        ["slot", "sequence"], use_threads=False
    )
    index = (
        by_slot.aggregate(aggregations).sort_by("slot").combine_chunks().to_batches()[0]
    )
    shard, row = np.divmod(index["slot"].to_numpy(), per_shard)
    sequences = sequences[: len(index)]
    _write_atomically(folder, _shard_name(shard[0]), sequences.ravel())
    yield {
        "slot": index["slot"],
        "shard": shard,
        "byte_offset": row * layout.stride,
        "sequence": index["sequence"],
        "n_tokens": index["length_sum"],
        "first_doc_id": index["doc_id_min"],
        "last_doc_id": index["doc_id_max"],
        "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in sequences],
    }


def write_training_order(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write the documents' tokens to a new `folder` in training order and return its index.

    Documents are sorted by `doc_id` (nulls first) and then by text, so the output is independent of
    input partitioning. Every row, including duplicates, is written and terminated with the token ID
    `encoder.size`; a null or empty text produces only that token. Long texts span multiple
    sequences, and only the last sequence in the stream is padded. Empty input produces no shards.
    Other columns are ignored.

    Slots are contiguous, so they can be range-partitioned by shard without sampling.
    Shards are written in up to `waves` passes, each needing shuffle space only for its own shards.
    Executors must be able to access `folder` through a PyArrow filesystem.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if glob(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    token_type = "<u2" if encoder.size < 2**16 else "<u4"
    sorted_docs = (
        documents.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokenize = partial(
        _tokenize_documents, spark.sparkContext.broadcast(encoder), token_type
    )
    tokenized_schema = "part int, start long, length long, doc_id long, tokens binary"
    tokenized = store(
        map_batches(sorted_docs, tokenize, tokenized_schema), "token-runs"
    )

    # Convert partition-local offsets to global ones with a prefix sum of partition token counts.
    totals = dict(tokenized.groupBy("part").agg(F.sum("length")).collect())
    offsets = [
        0,
        *accumulate(totals.get(part, 0) for part in range(max(totals, default=0) + 1)),
    ]
    part_offset = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        col("part")
    ]
    layout = ShardLayout(
        key, offsets[-1], encoder.size, sequence_length, sequences_per_shard, token_type
    )
    segments = _split_at_sequence_boundaries(
        tokenized.withColumn("start", part_offset + col("start")), layout
    )

    index_path = f"{folder}/index"
    spark.createDataFrame([], INDEX_SCHEMA).limit(0).write.parquet(index_path)
    shards_per_wave = max(1, -(-layout.n_shards // waves))
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        n_shards = min(shards_per_wave, layout.n_shards - first_shard)
        shard = (_integer_divide("slot", sequences_per_shard) - first_shard).cast("int")
        wave_df = segments.filter(shard.between(0, n_shards - 1)).repartitionById(
            n_shards, shard
        )
        index_df = map_batches(
            wave_df, partial(_write_shard, folder, layout), INDEX_SCHEMA
        )
        with step_settings(spark):
            index_df.write.mode("append").parquet(index_path)
    release(tokenized)
    _write_atomically(
        folder, "layout.json", json.dumps(asdict(layout), indent=2).encode()
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def read_layout(folder: str) -> ShardLayout:
    """Read the `ShardLayout` from a fully written shard folder."""
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/layout.json") as stream:
        return ShardLayout(**json.loads(stream.read()))


def _read_slots(
    folder: str, layout: ShardLayout, slots: Iterable[int]
) -> Iterator[tuple[int, bytes]]:
    """Yield `(slot, bytes)` pairs. Truncated or missing shards produce short or empty reads."""
    fs, path = _resolve_filesystem(folder)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        try:
            file = fs.open_input_file(f"{path}/{_shard_name(shard)}")
        except FileNotFoundError:
            file = pa.BufferReader(b"")
        with file:
            size = file.size()
            for slot in shard_slots:
                offset = slot % layout.sequences_per_shard * layout.stride
                yield slot, (
                    file.read_at(layout.stride, offset) if offset < size else b""
                )


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield every `step`th sequence in training order, starting at `first_slot`, without Spark.

    To resume n trainers that have consumed c sequences in total, rank k reads from slot c + k with
    step n. An incomplete slot raises an error, since skipping it would shift the training order.
    """
    if first_slot < 0 or step < 1:
        raise ValueError("slots are read forward, from 0 at the earliest")
    layout = read_layout(folder)
    for slot, content in _read_slots(
        folder, layout, range(first_slot, layout.n_sequences, step)
    ):
        if len(content) < layout.stride:
            raise OSError(
                f"the shard of slot {slot} in {folder} is missing or cut short"
            )
        yield np.frombuffer(content, layout.token_type)


def _verify_slot_checksums(
    folder: str, layout: ShardLayout, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        contents = _read_slots(folder, layout, batch["slot"].to_pylist())
        checksums = [hashlib.sha256(content).hexdigest() for _, content in contents]
        yield dict(zip(batch.column_names, batch.columns), found=checksums)


def find_corrupt_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return index rows for slots that fail checksum verification, for example after a bad copy.

    Only the index is shuffled. Each shard is read once, sequentially, by a single task.
    """
    folder = qualify_path(spark, folder)
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    by_shard = index_df.repartition("shard").sortWithinPartitions("slot")
    verify = partial(_verify_slot_checksums, folder, read_layout(folder))
    checksums = map_batches(by_shard, verify, f"{INDEX_SCHEMA}, found string")
    return checksums.filter(col("found") != col("sha256")).drop("found")
