"""Parse numbered CSV lines into raw incident records, each accepted or rejected with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    lit,
    map_from_arrays,
    nullif,
    transform,
    when,
)

from ticketloom.functions.csv_text import split_fields, unquote
from ticketloom.functions.evaluation import built_once, isolate_codegen
from ticketloom.functions.text import is_blank
from ticketloom.operators.joins import Lookup
from ticketloom.operators.running import over_slices
from ticketloom.schemas import CLEAN_INCIDENTS, CSV_RECORDS, INCIDENT_COLUMNS

REJECT_REASONS = BAD_HEADER, BAD_LINE = "bad_header", "bad_line"
EXTRA_FIELDS_COLUMN = "extra_fields"


@built_once
def _map_fields_by_header() -> dict[str, Column]:
    fields = col("fields")
    positions = col("layout.positions")
    return {
        name: isolate_codegen(unquote(get(fields, get(positions, index))))
        for index, name in enumerate(INCIDENT_COLUMNS)
    }


def _extra_fields() -> Column:
    """Build a map of the fields outside the schema, using the first of any duplicate headers."""
    names = col("layout.names")

    def get_field(name: Column) -> Column:
        return unquote(element_at("fields", array_position(names, name).cast("int")))

    extra_names = array_except(names, lit(["", *CLEAN_INCIDENTS.names]))
    return map_from_arrays(extra_names, transform(extra_names, get_field)).alias(
        EXTRA_FIELDS_COLUMN
    )


def parse_records(lines: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Parse each non-blank data line into a record, mapping fields by its file's header.

    Accepted records hold the incident columns as untrimmed text. Rejected records have nulls there,
    plus a `reject_reason` and `rejected_text`. `keep_extra` adds the `EXTRA_FIELDS_COLUMN` map.
    """
    text = col("line_text")
    layout = col("layout")
    fields = col("fields")
    reason = when(layout.isNull(), BAD_HEADER).when(
        ~array_size(fields).eqNullSafe(array_size(layout["names"])), BAD_LINE
    )
    is_accepted = col("reject_reason").isNull()
    return (
        lines.filter((col("line_no") != 1) & ~is_blank(text))
        .withColumn("fields", when(layout.isNotNull(), split_fields(text)))
        .withColumn("reject_reason", reason)
        .withColumns(
            {
                "fields": when(is_accepted, fields),
                "rejected_text": when(~is_accepted, text),
            }
        )
        .withColumns(_map_fields_by_header())
        .select(*CSV_RECORDS.names, *([_extra_fields()] if keep_extra else []))
    )


def to_raw_table(records: DataFrame) -> DataFrame:
    """Convert accepted records to a raw incident table with `ingest_seq` in arrival order.

    Line numbers are offset by the cumulative line count of earlier files to avoid sorting records.
    """
    file_keys = ["file_name", "part"]
    line_counts = records.groupBy(*file_keys).agg(F.max("line_no").alias("lines"))
    offsets = over_slices(
        line_counts, [], file_keys, {"lines_before": (F.sum, col("lines"))}
    )
    sequence = coalesce("lines_before", lit(0)) + col("line_no")
    with_offsets = Lookup(offsets, file_keys).joined_to(records)
    return with_offsets.select(sequence.alias("ingest_seq"), *INCIDENT_COLUMNS)


def build_file_ledger(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count accepted records, rejected records and distinct ids for each `file_name` in `files`."""
    reason = col("reject_reason")
    return (
        records.unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("incident_id").alias("accepted"),
            *(count_if(reason == name).alias(name) for name in REJECT_REASONS),
            count_distinct(nullif("incident_id", lit(""))).alias("incident_ids"),
        )
    )
