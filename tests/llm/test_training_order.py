"""Tests for training shards: exact token preservation, keyed shuffling and resumable reads."""

import hashlib
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm.rank_file import RankFileEncoder
from ticketloom.llm.training_order import (
    find_corrupt_slots,
    permute,
    read_layout,
    read_sequences,
    write_training_order,
)
from ticketloom.llm.vocabulary import resolve_tokenizer_path

LENGTH, PER_SHARD = 16, 50
RNG = random.Random(2)
TEXTS = [
    "no id",
    *EDGE_CASE_TEXTS,
    *(generate_text(RNG, n) for n in (3, 40, 1500, 7)),
    "again",
    "again",
]
IDS = [None, *range(len(TEXTS) - 3), 99, 99]


@pytest.fixture(scope="module")
def encoder():
    return RankFileEncoder(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    df = with_conflicting_columns(make_documents_df(spark, TEXTS, IDS))
    index_df = write_training_order(df, encoder, shard_dir, "key", LENGTH, PER_SHARD)
    return shard_dir, index_df.orderBy("slot").collect()


def shard_bytes(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_assigns_each_sequence_a_unique_slot(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        *(permute(indices, len(indices), key) for key in ("a", "b")),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_inverting_permutation_restores_token_stream(written, encoder):
    shard_dir, index = written
    encoded = encoder.encode(pa.array(TEXTS)).to_pylist()
    stream = [token for ids in encoded for token in (*ids, encoder.size)]
    sequences = np.array(list(read_sequences(shard_dir)))
    slots = permute(np.arange(len(sequences)), len(sequences), "key")
    assert sequences[slots].ravel().tolist() == stream + [encoder.size] * (
        -len(stream) % LENGTH
    )
    assert [index[slot]["sequence"] for slot in slots] == list(range(len(index)))
    assert (
        sum(row["n_tokens"] for row in index)
        == read_layout(shard_dir).n_tokens
        == len(stream)
    )


def test_index_offsets_and_checksums_match_shards(written):
    shard_dir, index = written
    shards = shard_bytes(shard_dir)
    assert {len(shard) for shard in shards[:-1]} == {2 * LENGTH * PER_SHARD}
    for row in index:
        content = shards[row["shard"]][row["byte_offset"] :][: 2 * LENGTH]
        assert hashlib.sha256(content).hexdigest() == row["sha256"]


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    all_sequences = [sequence.tolist() for sequence in read_sequences(shard_dir)]
    for slot in (
        1,
        PER_SHARD,
        PER_SHARD + 1,
        len(index) - 1,
        len(index),
        len(index) + 5,
    ):
        assert [
            sequence.tolist() for sequence in read_sequences(shard_dir, slot)
        ] == all_sequences[slot:]


def test_strided_reads_partition_remaining_slots_across_workers(written):
    all_sequences = [sequence.tolist() for sequence in read_sequences(written[0])]
    for start_slot in (7, 8, 9):
        worker_sequences = [
            sequence.tolist()
            for sequence in read_sequences(written[0], start_slot, step=3)
        ]
        assert worker_sequences == all_sequences[start_slot::3]


def test_detects_corrupt_slots_and_raises_on_truncated_shard(spark, written, tmp_path):
    assert find_corrupt_slots(spark, written[0]).isEmpty()
    # Simulate corruption: a flipped bit, a truncated shard and a missing shard.
    corrupt_dir = tmp_path / "copy"
    shutil.copytree(
        written[0], corrupt_dir, ignore=shutil.ignore_patterns("shard-000002.bin")
    )
    first_shard, second_shard = shard_bytes(corrupt_dir)[:2]
    (corrupt_dir / "shard-000000.bin").write_bytes(
        bytes([first_shard[0] ^ 1]) + first_shard[1:]
    )
    (corrupt_dir / "shard-000001.bin").write_bytes(second_shard[: -2 * LENGTH])
    corrupt_slots = sorted(
        row["slot"] for row in find_corrupt_slots(spark, str(corrupt_dir)).collect()
    )
    assert corrupt_slots == [0, *range(2 * PER_SHARD - 1, 3 * PER_SHARD)]
    with pytest.raises(OSError, match=f"slot {2 * PER_SHARD - 1} "):
        list(read_sequences(str(corrupt_dir)))


def test_shards_are_independent_of_partitioning_and_wave_count(
    spark, encoder, written, tmp_path
):
    df = make_documents_df(spark, TEXTS[::-1], IDS[::-1]).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_training_order(
            df, encoder, str(tmp_path), "key", LENGTH, PER_SHARD, waves=1
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert shard_bytes(tmp_path) == shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, encoder, tmp_path
):
    assert (
        write_training_order(
            make_documents_df(spark, []), encoder, str(tmp_path), "key"
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_order(
            make_documents_df(spark, ["text"]), encoder, str(tmp_path), "key"
        )
