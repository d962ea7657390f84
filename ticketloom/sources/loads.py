"""Parquet tables written in numbered loads so that an interrupted job can resume."""

import logging
import math
import re
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructType

from ticketloom.operators.joins import prefilter_by_keys
from ticketloom.sources.filesystem import OwnedFolder, glob
from ticketloom.sources.scratch import materialize, release

log = logging.getLogger(__name__)

NO_LOAD = -1

# Store the CRC-32 of each file name, since the full name would dominate the entries being sorted.
_INDEX_SCHEMA = StructType().add("key_hash", IntegerType()).add("file_hash", LongType())


class LoadFolder:
    """A table with one `load=<n>` subfolder per load.

    A load is committed once Spark writes its success marker. Until then it is invisible to
    readers, and a retry overwrites any partial output from an interrupted attempt.
    """

    # Small Parquet pages let predicate pushdown skip most rows of a sorted load.
    rows_per_page = 2_000

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: dict[int, OwnedFolder] = {}

    def loads(self, containing: str = "_SUCCESS") -> list[int]:
        """Return the sorted IDs of loads containing the given entry (default: committed loads)."""
        paths = glob(self.spark, self.path, f"load=*/{containing}")
        return sorted({int(re.findall(r"/load=(\d+)/", path)[-1]) for path in paths})

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or `NO_LOAD`."""
        return max(self.loads(), default=NO_LOAD)

    def folder(self, load_id: int) -> str:
        return f"{self.path}/load={load_id}"

    def write(
        self,
        df: DataFrame,
        load_id: int,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        """Write `df` as one load, cast to the table schema. File size is unlimited by default."""
        self._written.setdefault(load_id, OwnedFolder(self.spark, self.folder(load_id)))
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        (
            df.select(*typed_columns, *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("parquet.page.row.count.limit", self.rows_per_page)
            .option("maxRecordsPerFile", rows_per_file)
            .option("compression", "zstd")
            .partitionBy(*partition_by)
            .parquet(self.folder(load_id))
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Recursively read `paths` with the table schema."""
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(
        self, load_ids: Sequence[int] | None = None, partition: str = ""
    ) -> DataFrame:
        """Read the given loads or all committed ones, optionally one `column=value` partition."""
        selected_ids = set(self.loads() if load_ids is None else load_ids)
        if partition:
            selected_ids &= set(self.loads(containing=partition))
        return self.scan(
            [f"{self.folder(load_id)}/{partition}" for load_id in sorted(selected_ids)]
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed load, for tables where each load is a full snapshot."""
        return self.read(self.loads()[-1:])

    def retire_before(self, cutoff_id: int) -> None:
        """Expire loads before `cutoff_id`: delete those created in this run and log the rest."""
        for load_id in [load_id for load_id in self._written if load_id < cutoff_id]:
            self._written.pop(load_id).remove()
        if any(load_id < cutoff_id for load_id in self.loads()):
            log.info(
                "the loads before %d in %s are superseded and can be deleted",
                cutoff_id,
                self.path,
            )

    def keep_last(self) -> None:
        """Expire all but the latest load, for tables where each load is a full snapshot."""
        self.retire_before(self.last_load())


class LoadLog:
    """A table of incremental loads that can be compacted into a snapshot.

    With `keys`, each load is hash-partitioned into buckets sized by `rows_per_part`. A lookup then
    reads one bucket per key and load, regardless of table size.
    """

    rows_per_part = 50_000
    max_parts = 2**16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.keys = keys
        self.appended = LoadFolder(spark, path, schema)
        self._snapshots = LoadFolder(spark, f"{path}/snapshots", schema)

    def last_snapshot(self) -> int:
        return self._snapshots.last_load()

    def last_load(self) -> int:
        """Return the latest load ID across appended loads and snapshots, or `NO_LOAD`."""
        return max(self.appended.last_load(), self.last_snapshot())

    def _part(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))

    def _write(
        self, table: LoadFolder, df: DataFrame, load_id: int, num_rows: int
    ) -> None:
        num_buckets = min(
            2 ** (num_rows // self.rows_per_part).bit_length(), self.max_parts
        )
        if not self.keys or num_buckets == 1:
            table.write(df.hint("rebalance") if self.keys else df, load_id)
        else:
            bucketed_df = df.withColumns(
                {"parts": lit(num_buckets), "part": self._part(num_buckets)}
            )
            table.write(
                bucketed_df.hint("rebalance", "part"), load_id, ["parts", "part"]
            )

    def append(self, df: DataFrame, load_id: int, num_rows: int = 0) -> None:
        """Append `df` as a load of approximately `num_rows` rows."""
        self._write(self.appended, df, load_id, num_rows)

    def replace(self, df: DataFrame, load_id: int, num_rows: int = 0) -> None:
        """Atomically write a snapshot of about `num_rows` rows at `load_id`; expire older data."""
        self._write(self._snapshots, df, load_id, num_rows)
        self._snapshots.retire_before(load_id)
        self.appended.retire_before(load_id + 1)

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the table into a snapshot using `merge_fn`, if it has any new loads."""
        if self.last_load() > self.last_snapshot():
            self.replace(merge_fn(self.read()), self.last_load(), self.read().count())

    def _appended_folders(self, after_load_id: int, max_load_id: float) -> list[str]:
        return [
            self.appended.folder(n)
            for n in self.appended.loads()
            if after_load_id < n <= max_load_id
        ]

    def since(self, load_id: int, max_load_id: float = math.inf) -> DataFrame:
        """Read the rows appended after `load_id`, which must not predate the latest snapshot."""
        return self.appended.scan(self._appended_folders(load_id, max_load_id))

    def live_folders(self, max_load_id: float = math.inf) -> list[str]:
        """List the folders of the latest snapshot, if any, and of the loads appended after it."""
        snapshot_id = self.last_snapshot()
        appended_folders = self._appended_folders(snapshot_id, max_load_id)
        return (
            appended_folders
            if snapshot_id == NO_LOAD
            else [self._snapshots.folder(snapshot_id), *appended_folders]
        )

    def read(self, max_load_id: float = math.inf) -> DataFrame:
        """Read all rows, or stop at `max_load_id` to exclude a load being written concurrently."""
        return self.appended.scan(self.live_folders(max_load_id))

    def parts_with(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that may contain a key from `keys_df`."""
        unbucketed_folders, bucket_by_path = [], {}
        for folder in self.live_folders():
            paths = glob(keys_df.sparkSession, folder, "parts=*/part=*")
            bucket_by_path |= {
                path: tuple(map(int, re.findall(r"\d+", path)[-2:])) for path in paths
            }
            unbucketed_folders += [] if paths else [folder]
        bucket_counts = {num_buckets for num_buckets, _ in bucket_by_path.values()}
        key_buckets = (
            keys_df.select(self._part(max(bucket_counts))).distinct().collect()
            if bucket_counts
            else []
        )
        matched_buckets = {
            (num_buckets, row[0] % num_buckets)
            for num_buckets in bucket_counts
            for row in key_buckets
        }
        return self.appended.scan(
            unbucketed_folders
            + [
                path
                for path in bucket_by_path
                if bucket_by_path[path] in matched_buckets
            ]
        )

    def scrub(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `filter_fn` to superseded loads still on disk, rewriting those that lose rows."""
        snapshot_id = self.last_snapshot()
        for table, first_live_id in (
            (self.appended, snapshot_id + 1),
            (self._snapshots, snapshot_id),
        ):
            for load_id in [
                load_id for load_id in table.loads("part*") if load_id < first_live_id
            ]:
                df = table.read([load_id])
                filtered_df = materialize(filter_fn(df), "scrubbed")
                if filtered_df.count() < df.count():
                    table.write(filtered_df, load_id)
                release(filtered_df)


class IndexedLog(LoadLog):
    """A `LoadLog` that uses a file index to avoid shuffling wide rows by key.

    A large load is split into files of `rows_per_part` rows. Only its index, which maps key hashes
    to files, is bucketed. A lookup then reads one index bucket and one data file per key and load.
    The index is stored in the load's folder and deleted with it. Lookups scan the full load if an
    interrupted write left it without an index, or if the index uses an older schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, keys)
        self._sizes: dict[str, int] = {}

    def _index(self, folder: str) -> LoadLog:
        return LoadLog(
            self.appended.spark, f"{folder}/_index", _INDEX_SCHEMA, ["key_hash"]
        )

    def _key_hash(self) -> Column:
        return F.hash(*self.keys).alias("key_hash")

    def _write(
        self, table: LoadFolder, df: DataFrame, load_id: int, num_rows: int
    ) -> None:
        if num_rows < self.rows_per_part:
            super()._write(table, df, load_id, num_rows)
        else:
            table.write(df, load_id, (), self.rows_per_part)
            file_hash = crc32(col("_metadata.file_name").cast("binary")).alias(
                "file_hash"
            )
            index_entries = table.read([load_id]).select(self._key_hash(), file_hash)
            self._index(table.folder(load_id)).append(index_entries, 0, num_rows)
        self._sizes[table.folder(load_id)] = num_rows

    def replace(self, df: DataFrame, load_id: int, num_rows: int = 0) -> None:
        self._sizes.clear()
        super().replace(df, load_id, num_rows)

    def size_after(self, load_id: int, max_load_id: float = math.inf) -> int:
        """Estimate the row count of the live folders after `load_id`.

        Only loads written by an earlier run or without a row count estimate are scanned.
        """
        if load_id < self.last_snapshot():
            folders = self.live_folders(max_load_id)
        else:
            folders = self._appended_folders(load_id, max_load_id)
        row_counts = {folder: self._sizes.get(folder, 0) for folder in folders}
        uncounted_folders = [folder for folder in folders if not row_counts[folder]]
        return sum(row_counts.values()) + (
            self.appended.scan(uncounted_folders).count() if uncounted_folders else 0
        )

    def _files_with(self, folder: str, key_hashes: DataFrame, n_keys: int) -> list[str]:
        index = self._index(folder)
        files = glob(key_hashes.sparkSession, folder, "part-*")
        if not index.live_folders() or n_keys > len(files):
            return [folder]
        index_entries = prefilter_by_keys(
            index.parts_with(key_hashes), key_hashes, index.keys, n_keys
        )
        file_hashes = {
            row[0] for row in index_entries.select("file_hash").distinct().collect()
        }
        if None in file_hashes:
            return [folder]
        file_names = [path.rpartition("/")[2] for path in files]
        return [
            f"{folder}/{name}"
            for name in file_names
            if zlib.crc32(name.encode()) in file_hashes
        ]

    def parts_with(self, keys_df: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Read the files that may match `keys_df`, or a full load if keys outnumber its files.

        Pass `n_keys`, an upper bound on the number of keys, to avoid counting `keys_df`.
        """
        key_hashes = keys_df.select(self._key_hash())
        n_keys = keys_df.count() if n_keys is None else n_keys
        paths_per_load = [
            self._files_with(folder, key_hashes, n_keys)
            for folder in self.live_folders()
        ]
        return self.appended.scan([path for paths in paths_per_load for path in paths])
