"""Stream files from a landing folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def landing_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, up to `files_per_batch` per batch.

    By default Spark skips files more than a week older than the newest one it has seen, which
    would drop late-arriving files that retain their original modification time.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
