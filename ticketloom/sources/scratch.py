"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.filesystem import TemporaryFolder
from ticketloom.sources.tables import overwrite_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), prefix)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under `get_checkpoint_root`, deleted on scope or application exit."""
    return _create_temp_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage. Unlike a cache, the table survives executor loss, supports column
    pruning for each reader, and gives the optimizer an actual size for choosing a join strategy.
    """
    folder = _create_temp_folder(df.sparkSession, prefix)
    table = overwrite_table(df, f"{folder.path}/table")
    _materialized_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from `materialize` that will not be read again. Ignore other DataFrames."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            folder.remove()
