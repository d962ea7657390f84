"""Test recovery from executor loss for operators with stateful or file-writing Python steps."""

import json
import subprocess
import sys

QUERIES = ["training_order", "line_dedup", "substring_dedup", "jaccard_groups"]


def test_results_unchanged_after_task_failures_and_shuffle_loss(
    data_dir, tmp_path, pytestconfig
):
    command = [
        sys.executable,
        "-m",
        "tests.llm.lossy_jobs",
        data_dir / "sf0.001",
        tmp_path,
    ]
    process = subprocess.run(
        [*command, *QUERIES],
        cwd=pytestconfig.rootpath,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert process.returncode == 0, process.stderr[-3000:]
    results = [
        json.loads(line)
        for line in process.stdout.splitlines()
        if line.startswith('["')
    ]
    assert [name for name, *_ in results] == QUERIES
    for name, baseline_digest, recovered_digest, n_failures in results:
        assert n_failures and recovered_digest == baseline_digest, name
    assert "FetchFailed" in process.stderr
