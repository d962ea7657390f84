"""Run corpus queries with and without simulated executor loss, and print result digests.

This is a standalone script because a local session retries tasks only if configured to at startup:

    python -m tests.llm.lossy_jobs TABLES EMPTY_FOLDER QUERY...
"""

import hashlib
import json
import os
import sys
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from ticketloom.llm import queries
from ticketloom.session import build_session


def with_injected_failures(local_dir: Path, marker_dir: Path):
    """Return a `mapInArrow` wrapper that fails one task per stage and deletes all shuffle files."""
    map_in_arrow = DataFrame.mapInArrow

    def map_with_failures(df: DataFrame, func, schema: str) -> DataFrame:
        def fail_once_per_stage(batches):
            yield from func(batches)
            try:
                (marker_dir / str(TaskContext.get().stageId())).touch(exist_ok=False)
            except FileExistsError:
                return
            for shuffle_file in local_dir.glob("blockmgr-*/*/shuffle_*"):
                shuffle_file.unlink(missing_ok=True)
            raise ConnectionError("executor lost")

        return map_in_arrow(df, fail_once_per_stage, schema)

    return map_with_failures


def main(sf_dir: str, work_dir: str, *query_names: str) -> None:
    local_dir = Path(work_dir, "blocks")
    # SPARK_LOCAL_DIRS overrides `spark.local.dir` and may already be set on the host.
    os.environ["SPARK_LOCAL_DIRS"] = str(local_dir)
    spark_conf = {
        "spark.master": "local[3, 4]",
        "spark.local.dir": str(local_dir),
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("lossy-jobs", spark_conf)
    spark.sparkContext.setLogLevel("WARN")

    def compute_result_digest(name: str) -> str:
        rows = sorted(map(repr, getattr(queries, name)(spark, sf_dir).collect()))
        return hashlib.sha256(repr(rows).encode()).hexdigest()

    for name in query_names:
        baseline_digest = compute_result_digest(name)
        marker_dir = Path(work_dir, name)
        marker_dir.mkdir()
        with patch.object(
            DataFrame, "mapInArrow", with_injected_failures(local_dir, marker_dir)
        ):
            recovered_digest = compute_result_digest(name)
        print(
            json.dumps(
                [
                    name,
                    baseline_digest,
                    recovered_digest,
                    len(list(marker_dir.iterdir())),
                ]
            ),
            flush=True,
        )
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
