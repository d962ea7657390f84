"""Registry of all queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketloom.queries import (
    cohorts,
    dashboard,
    data_quality,
    estimates,
    feed,
    ingest,
    reports,
    service,
    stored_table,
    streams,
)

QUERY_MODULES = (
    ingest,
    stored_table,
    reports,
    dashboard,
    data_quality,
    cohorts,
    service,
    feed,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
