"""Read raw CSV files as lines annotated with a line number and their file's header layout.

Each logical *file* in an input directory is either a single CSV or a subdirectory of Spark-style
part files, each with a header. Arrival order is `file_name`, then `part`, then `line_no`. Each
record occupies one line.

Large files are read in multiple splits. Line numbers are derived from per-split line counts, so
lines are never shuffled and no file has to fit in a single task.
"""

import logging
import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from ticketloom.functions.csv_text import parse_header
from ticketloom.operators.joins import Lookup
from ticketloom.schemas import INCIDENT_COLUMNS, require_columns
from ticketloom.session import get_unset_defaults, temporary_settings
from ticketloom.sources.exports import STRICT_READ_OPTIONS
from ticketloom.sources.filesystem import glob, glob_recursive, qualify_path
from ticketloom.sources.landing import landing_reader
from ticketloom.sources.scratch import materialize

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("file_name", "part", "line_no")
# Optional Parquet table in the input directory that maps an `entry` to a different `file_name`.
NAME_TABLE = "_names"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Names that Spark's readers skip, and the subset that is expected output from its writers.
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_IGNORABLE_FILE_PATTERN = re.compile(
    rf"_SUCCESS|{NAME_TABLE}|\..*\.crc|_.*=.*(?<!\._COPYING_)"
)


def skipped_files(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the paths under `input_dir` that Spark will skip, logging a warning for each.

    By convention, a `_` or `.` prefix or a `._COPYING_` suffix marks a file as incomplete.
    """
    hidden = glob_recursive(spark, input_dir, _HIDDEN_FILE_GLOB)
    skipped = [
        path
        for path in hidden
        if not _IGNORABLE_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    ]
    for path in skipped:
        log.warning("skipped %s: rename it to have it read", path)
    return skipped


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.select(
        line_without_cr.alias("line_text"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
    )


def read_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files in `input_dir`, with their file path and split offset."""
    return _with_split_metadata(
        spark.read.options(**_TEXT_OPTIONS).format("text").load(input_dir)
    )


def stream_text(spark: SparkSession, input_dir: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of files arriving in `input_dir`, with the same schema as `read_text`."""
    reader = landing_reader(spark, files_per_batch).options(**_TEXT_OPTIONS)
    return _with_split_metadata(reader.format("text").load(input_dir))


def with_position(text_df: DataFrame) -> DataFrame:
    """Add a `position` column that increases by one per line within each split."""
    return text_df.withColumn("position", monotonically_increasing_id())


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _with_file_names(splits: DataFrame, input_dir: str) -> DataFrame:
    """Derive `file_name` and `part` from each `path`, relative to `input_dir`."""
    spark = splits.sparkSession
    depth = len(re.split("/+", qualify_path(spark, input_dir).rstrip("/")))
    relative_path = _url_decode(
        regexp_replace("path", rf"\A(?:[^/]*/+){{1,{depth}}}", "")
    )
    entry = substring_index(relative_path, "/", 1)
    splits = splits.withColumns(
        {"entry": entry, "part": substr(relative_path, length(entry) + 2)}
    )
    if not glob(spark, input_dir, NAME_TABLE):
        return splits.withColumnRenamed("entry", "file_name")
    name_mapping = spark.read.schema("entry string, file_name string").parquet(
        f"{input_dir}/{NAME_TABLE}/*"
    )
    joined_df = splits.join(name_mapping, "entry", "left")
    return joined_df.withColumn("file_name", coalesce("file_name", "entry"))


def index_splits(lines: DataFrame, input_dir: str) -> DataFrame:
    """Materialize an index with one row per split: its file, header layout and line counts.

    `lines` must have the `position` column added by `with_position`.
    """
    file_window = Window.partitionBy("path").orderBy("offset")
    splits = (
        lines.groupBy("path", "offset")
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("first_position"),
            min_by("line_text", "position").alias("first_line"),
        )
        .withColumns(
            {
                "lines_before": F.sum("lines").over(file_window) - col("lines"),
                "header": first("first_line").over(file_window),
            }
        )
        .withColumn("layout", parse_header(col("header"), INCIDENT_COLUMNS))
        .drop("first_line", "header")
    )
    return materialize(_with_file_names(splits, input_dir), "csv-splits")


def number_lines(lines: DataFrame, split_index: DataFrame) -> DataFrame:
    """Add the `ARRIVAL_ORDER` columns and header `layout` to lines from `with_position`.

    A line that does not match the split index raises an error instead of being misnumbered.
    """
    split_line_no = col("position") - col("first_position") + 1
    line_no = when(
        split_line_no.between(1, col("lines")), col("lines_before") + split_line_no
    )
    mismatch_error = raise_error(
        "the files were changed or split anew between two scans"
    )
    return (
        Lookup(split_index, ["path", "offset"])
        .joined_to(lines, "left")
        .withColumn("line_no", line_no.otherwise(mismatch_error))
        .select(*ARRIVAL_ORDER, "line_text", "layout")
    )


def pinned_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps file splits stable across scans as the cluster scales."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_settings(
        spark,
        get_unset_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism}),
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all CSV files in `input_dir` as numbered lines, including headers.

    The files are scanned eagerly to count the lines, and again when the result is evaluated. Run
    both scans inside `pinned_splits`.
    """
    lines = with_position(read_text(spark, input_dir))
    return number_lines(lines, index_splits(lines, input_dir))


def read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rows with `ARRIVAL_ORDER` columns, allowing line breaks in quoted CSV values.

    Uses Spark's built-in reader: each file is read by one task, all files must have the same
    header, and a malformed record raises an error. `line_no` is only a sort key, not an actual
    line number.
    """
    df = spark.read.options(**STRICT_READ_OPTIONS).csv(path)
    require_columns(df, INCIDENT_COLUMNS)
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        lit("").alias("part"),
        monotonically_increasing_id().alias("line_no"),
        *INCIDENT_COLUMNS,
    ).fillna("")
