"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ticketloom
from ticketloom.llm.arrays import lengths_to_offsets, run_start_mask
from ticketloom.session import get_unset_defaults

# Spark's 64 MiB default is too large for functions that allocate several numbers per byte of text.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
# Workers are reused across tasks, so return freed memory to the OS instead of pooling it.
WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(16 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(32 * 2**20),
}

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def prepare_workers(spark: SparkSession) -> None:
    """Limit worker memory use and make the library importable on workers sharing this filesystem."""
    for key, value in get_unset_defaults(spark, BATCH_SETTINGS).items():
        spark.conf.set(key, value)
    environment = spark.sparkContext.environment
    environment.update(WORKER_ENVIRONMENT | environment)
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths.append(str(Path(ticketloom.__file__).parent.parent))
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the column dicts it yields to `schema`."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_column(
    spark: SparkSession,
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF, marked nondeterministic to prevent repeated evaluation."""
    prepare_workers(spark)
    return arrow_udf(func, return_type).asNondeterministic()(column)


def slice_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches into slices holding at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(
            run_start_mask(byte_offsets // max_bytes)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input already sorted by a numeric key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_key_start = int(np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1])
        pending = [batch[last_key_start:]]
        if last_key_start:
            yield batch[:last_key_start]
    yield from pending
