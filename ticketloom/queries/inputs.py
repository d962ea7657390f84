"""Shared input readers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.cleaning import clean_incidents
from ticketloom.operators.table_cleaning import clean_table
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_table


def read_raw_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw incident extract."""
    return read_table(spark, tables, "incidents_raw")


def read_clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the extract and clean it for reporting. Column pruning skips unused columns."""
    return clean_incidents(read_raw_incidents(spark, tables))


def materialize_clean_incidents(
    spark: SparkSession, tables: str, *columns: str
) -> DataFrame:
    """Materialize `columns` from `read_clean_incidents` for queries that scan them repeatedly."""
    return materialize(read_clean_incidents(spark, tables).select(*columns), "clean")


def read_table_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the extract and apply the stored table's cleaning rules."""
    return clean_table(read_raw_incidents(spark, tables))
