"""A pipeline of stages with durable checkpoints, so that an interrupted run can resume.

    <checkpoint_dir>/<stage>-<digest>/<attempt>/   stage output as Parquet, complete if it has _SUCCESS

The digest covers all of the stage's inputs, so a checkpoint is reused only while the input files
and all upstream results are unchanged. Checkpoints are never overwritten or deleted.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from ticketloom.llm.tables import step_settings
from ticketloom.sources.filesystem import glob
from ticketloom.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]


def fingerprint_input_files(tables: Iterable[DataFrame]) -> str:
    """Return a fingerprint that changes when an input file with rows is added, removed or modified."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = reduce(
        DataFrame.union, (table.select(xxhash64(*metadata_cols)) for table in tables)
    )
    return str(file_hashes.toDF("file").distinct().agg(bit_xor("file")).first()[0])


def _get_or_create_checkpoint(df: DataFrame, stage: Stage, stage_dir: str) -> str:
    """Return the id of a completed attempt in `stage_dir`, running the stage only if none exists."""
    spark = df.sparkSession
    if success_markers := glob(spark, stage_dir, "*/_SUCCESS"):
        log.info("reusing %s", stage_dir)
        return min(success_markers).split("/")[-2]
    attempt_id = uuid.uuid4().hex
    with scratch_scope():
        result = stage(df)
        with step_settings(spark):
            result.write.parquet(f"{stage_dir}/{attempt_id}")
    return attempt_id


def run_stages(
    df: DataFrame, stages: Mapping[str, Stage], checkpoint_dir: str, version: str
) -> dict[str, DataFrame]:
    """Run the stages in order, reusing existing checkpoints, and return their outputs by name.

    `version` must change whenever the input or stage settings do; see `fingerprint_input_files`.
    """
    results = {}
    for name, stage in stages.items():
        stage_dir = f"{checkpoint_dir}/{name}-{hashlib.sha256(version.encode()).hexdigest()[:16]}"
        version = _get_or_create_checkpoint(df, stage, stage_dir)
        df = results[name] = df.sparkSession.read.parquet(f"{stage_dir}/{version}")
    return results
