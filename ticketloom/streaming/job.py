"""Base class and shared settings for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketloom.session import get_unset_defaults, temporary_settings
from ticketloom.sources.scratch import scratch_scope

# Late data is never dropped, so state grows without bound. Use RocksDB to keep it off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under `folder`.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Every table uses
    that ID as its load ID, so retries are idempotent: they overwrite or skip the earlier output.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, using Spark-managed state."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the stored tables so that later batches list and read fewer files."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as `5 minutes`, or else `availableNow`.

        `partitions` defaults to the session's shuffle partitions and is fixed on the first start.
        Every batch commits state for every partition, even empty ones. If `compact_every` is set,
        the tables are compacted each time that many batches complete.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply_batch(batch_df, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        settings = get_unset_defaults(self.spark, STATE_SETTINGS)
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.result()
