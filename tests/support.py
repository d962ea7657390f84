"""Test helpers for building small DataFrames and comparing results."""

import csv
import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.operators.cleaning import clean_incidents
from ticketloom.queries.statements import build_statement
from ticketloom.schemas import INCIDENT_COLUMNS, INCIDENT_FEED, RAW_INCIDENTS
from ticketloom.sources.loads import LoadFolder

# A valid synthetic ticket; each test overrides the fields it exercises.
DEFAULT_TICKET = {
    "number": None,
    "user_id": "u1",
    "cohort_month": "2025-01",
    "months_since_onboard": "0",
    "opened_at": "2025-01-10 09:30:00",
    "resolved_at": "2025-01-10 11:30:00",
    "priority": "P2",
    "state": "Closed",
    "category": "Network",
    "assignment_group": "Desk",
    "location": "Campus",
    "resolution_hrs": "7.5",
    "sla_breached": "No",
    "reopen_count": "0",
}

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def make_tickets(overrides: Iterable[dict]) -> list[dict]:
    """Build raw rows in ingestion order, each with a unique incident ID unless overridden."""
    return [
        {**DEFAULT_TICKET, "ingest_seq": n, "incident_id": f"i{n:04d}", **fields}
        for n, fields in enumerate(overrides, start=1)
    ]


def messages(overrides: Iterable[dict]) -> list[dict]:
    """Build feed messages in the order they are sent."""
    return [
        {"feed_seq": row["ingest_seq"], "batch_date": date(2025, 7, 1), **row}
        for row in make_tickets(overrides)
    ]


def to_csv_text(rows: Iterable[dict], columns: Sequence[str] = INCIDENT_COLUMNS) -> str:
    """Serialize rows to CSV text with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Sequence[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return make_df(spark, make_tickets(overrides), RAW_INCIDENTS)


def make_feed_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return make_df(spark, messages(overrides), INCIDENT_FEED)


def make_clean_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return clean_incidents(make_raw_df(spark, overrides))


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(
    tables_dir: Path | str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = conn.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_reference_sql(
    df: DataFrame, tables_dir: Path | str, query_name: str
) -> None:
    """The result has the columns, types and rows of the named DuckDB statement."""
    expected_dtypes, expected_rows = run_sql(tables_dir, build_statement(query_name))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan as printed by `explain`."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def get_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return the metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total number of input and shuffle read records."""
    return sum(
        stage.inputRecords() + stage.shuffleReadRecords()
        for stage in get_stage_metrics(spark, job)
    )


def count_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total shuffle write size in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, job))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_in(table: str, write: int) -> Iterator[None]:
    """Fail the job on its n-th write to a table, leaving the data without a `_SUCCESS` marker."""
    original_write = LoadFolder.write
    write_counter = count(1)

    def write_with_failure(folder: LoadFolder, df: DataFrame, load: int, *args) -> None:
        original_write(folder, df, load, *args)
        if Path(folder.path).name == table and next(write_counter) == write:
            Path(folder.path, f"load={load}", "_SUCCESS").unlink()
            raise Stopped

    with patch.object(LoadFolder, "write", write_with_failure):
        yield
