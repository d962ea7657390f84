"""Test that a pipeline resumes from its checkpoints only when its input is unchanged."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ticketloom.llm.stages import fingerprint_input_files, run_stages


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path):
    started_stages = []

    def run_pipeline(version: str, failing_stage: str | None = None) -> list[int]:
        def make_stage(name: str):
            def transform(df):
                started_stages.append(name)
                should_fail = (col("id") > 2) & lit(name == failing_stage)
                next_id = when(should_fail, raise_error("stopped")).otherwise(
                    col("id") + 1
                )
                return df.select(next_id.alias("id"))

            return transform

        stages = {name: make_stage(name) for name in "abc"}
        result_df = run_stages(spark.range(4), stages, str(tmp_path), version)["c"]
        return sorted(row["id"] for row in result_df.collect())

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("old", failing_stage="b")
    assert run_pipeline("old") == run_pipeline("old") == [3, 4, 5, 6]
    assert "".join(started_stages) == "abbc"
    run_pipeline("new")
    assert "".join(started_stages) == "abbcabc"


def test_handles_empty_stage_output(spark, tmp_path):
    stages = {"none": lambda df: df.filter("id < 0"), "same": lambda df: df}
    result_df = run_stages(spark.range(4), stages, str(tmp_path), "")["same"]
    assert (result_df.columns, result_df.count()) == (["id"], 0)


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    def compute_fingerprint() -> str:
        return fingerprint_input_files([spark.read.parquet(str(tmp_path))])

    spark.range(3).write.mode("append").parquet(str(tmp_path))
    initial_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == initial_fingerprint
    spark.range(3).write.mode("append").parquet(str(tmp_path))
    assert compute_fingerprint() != initial_fingerprint
