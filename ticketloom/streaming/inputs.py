"""Parquet sources for the streaming jobs: a landing folder, or a stored table to backfill from."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.schemas import require_columns
from ticketloom.sources.landing import landing_reader
from ticketloom.sources.scratch import scratch_folder

_MIN_ROWS_PER_FILE = 10_000
_ROWS_PER_STATE_PARTITION = 5_000_000


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`."""
    return landing_reader(spark, files_per_batch).schema(schema).parquet(folder)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a stored table, unchanged, as a stream of approximately `batches` micro-batches.

    Batches consist of whole files. A table with enough files is read in place; otherwise it is
    first split into more files in a scratch folder.
    """
    table = spark.read.parquet(path)
    require_columns(table, schema.names)
    num_files = len(table.inputFiles())
    if num_files < batches:
        rows_per_batch = max(1, math.ceil(table.count() / batches))
        num_cores = spark.sparkContext.defaultParallelism
        files_per_batch = min(rows_per_batch // _MIN_ROWS_PER_FILE + 1, num_cores)
        path = f"{scratch_folder(spark, 'replay')}/table"
        table.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return stream_folder(spark, path, schema, math.ceil(num_files / batches))


def state_partitions_for(table: DataFrame) -> int:
    """Return the number of state store partitions for replaying `table`, at least one per core."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(table.count() / _ROWS_PER_STATE_PARTITION))
