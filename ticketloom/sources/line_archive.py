"""CSV files archived in a table with one row per line: `file_name`, `line_no`, `line_text`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, format_string, greatest, lit, sha2

from ticketloom.functions.csv_text import parse_header
from ticketloom.operators.joins import Lookup
from ticketloom.schemas import INCIDENT_COLUMNS
from ticketloom.session import run_concurrently
from ticketloom.sources.csv_files import NAME_TABLE
from ticketloom.sources.filesystem import glob
from ticketloom.sources.scratch import materialize

LINES_PER_PART = 100_000


def archived_lines(archive: DataFrame) -> DataFrame:
    """Return the archived lines as `csv_files.read_lines` would read them from the source files."""
    headers = archive.filter(col("line_no") == 1).select(
        "file_name", parse_header(col("line_text"), INCIDENT_COLUMNS).alias("layout")
    )
    lines = Lookup(materialize(headers, "csv-headers"), ["file_name"]).joined_to(
        archive, "left"
    )
    return lines.select(
        "file_name", lit("").alias("part"), "line_no", "line_text", "layout"
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore the archived files to a new `folder` so that a file-based job can reprocess them.

    Each file becomes a subfolder of part files that repeat its header, so large files are written
    in parallel. File names are not always valid folder names, so each subfolder is named by a hash
    and the original name is stored in a lookup table.
    """
    if glob(archive.sparkSession, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    line_no = col("line_no")
    name_hash = sha2("file_name", 256)
    part = format_string("%015d", floor(greatest(line_no, lit(0)) / lines_per_part))
    lines = archive.withColumn("part", part)
    headers = (
        lines.select("file_name", "part")
        .distinct()
        .join(archive.filter(line_no == 1), "file_name", "left")
        .fillna({"line_no": 1, "line_text": ""})
    )
    writer = (
        lines.filter(line_no != 1)
        .unionByName(headers)
        .repartition("file_name", "part")
        .withColumn("file", name_hash)
        .sortWithinPartitions("file", "part", line_no != 1, line_no)
        .select("file", "part", "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file", "part")
    )
    subfolder = concat(lit("file="), name_hash).alias("entry")
    name_lookup = archive.select("file_name").distinct().select(subfolder, "file_name")
    jobs = {
        "texts": partial(writer.text, folder, lineSep="\r\n"),
        "names": partial(name_lookup.write.parquet, f"{folder}/{NAME_TABLE}"),
    }
    run_concurrently(archive.sparkSession, jobs)
