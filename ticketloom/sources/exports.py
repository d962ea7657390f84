"""Write CSV exports with headers for dashboard tools, and read them back with a schema.

Large tables are exported as a folder of part files. Small reports are published as a single file
so that the path a dashboard reads stays stable across reruns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from ticketloom.session import temporary_settings
from ticketloom.sources.filesystem import TemporaryFolder, glob, publish_file

# Parse quoted values, including multiline ones, and fail on a malformed record or header.
STRICT_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # The default is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, header: Sequence[str] = ()) -> None:
    """Overwrite the CSV export at `path`. Nulls are written as empty fields.

    If given, `header` overrides the column names and may contain names that differ only by case.
    """
    if not header:
        df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
        return
    with temporary_settings(df.sparkSession, {"spark.sql.caseSensitive": "true"}):
        write_export(df.toDF(*header), path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with `schema`, failing on a header or type mismatch.

    Values may contain line breaks, so each part file is read by a single task.
    """
    options = _CSV_DIALECT | STRICT_READ_OPTIONS
    header = spark.read.options(**options).csv(path).columns
    if header != schema.names:
        raise ValueError(f"{path} has the columns {header}, not {schema.names}")
    return spark.read.schema(schema).options(**options).csv(path)


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a freshly written export by column position, skipping header validation."""
    options = _CSV_DIALECT | STRICT_READ_OPTIONS | {"enforceSchema": True}
    return spark.read.schema(schema).options(**options).csv(path)


def export_and_read(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Export the columns in `schema` and read them back as a dashboard would."""
    write_export(df.select(*schema.names), path)
    return read_by_position(df.sparkSession, path, schema)


def _format_csv_field(column: StructField) -> Column:
    output_type = (
        "decimal(38, 1)" if column.dataType == DoubleType() else column.dataType
    )
    text = col(column.name).cast(output_type).cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike('[,"\r\n]'), quoted), text, lit(""))


def publish_report(report: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Overwrite `path` with a small report as one sorted CSV, rounding doubles to one decimal."""
    spark = report.sparkSession
    header = spark.range(1, numPartitions=1).select(
        lit(",".join(report.columns)).alias("line")
    )
    records = report.select(
        concat_ws(",", *map(_format_csv_field, report.schema)).alias("line"),
        struct(*order_by).alias("place"),
    )
    lines = records.unionByName(header, allowMissingColumns=True)
    sorted_lines = lines.repartition(1).sortWithinPartitions("place").select("line")
    staging_folder = TemporaryFolder(spark, path.rpartition("/")[0], "_draft")
    try:
        sorted_lines.write.option("maxRecordsPerFile", 0).text(
            f"{staging_folder.path}/report", lineSep="\n"
        )
        (staged_path,) = glob(spark, staging_folder.path, "report/part-*")
        publish_file(spark, staged_path, path)
    finally:
        staging_folder.remove()


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read published reports as one row per record: `file_name`, `record_no`, `record_text`."""
    records = regexp_extract_all("value", lit('((?:[^"\\n]++|"[^"]*+")*+)\\n'), 1)
    return (
        spark.read.text(list(paths), wholetext=True)
        .select(
            "_metadata.file_name", posexplode(records).alias("place", "record_text")
        )
        .select(
            "file_name",
            (col("place") + 1).cast("long").alias("record_no"),
            "record_text",
        )
    )
