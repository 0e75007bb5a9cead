"""The command line writes the same rows as the job returns in process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from paylens.jobs import JOBS
from tests.frames import same_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run([sys.executable, "-m", "paylens", *args], cwd=REPO,
                          capture_output=True, text=True, timeout=600)


def test_list_names_every_job():
    listed = _run("list")
    assert listed.returncode == 0, listed.stderr
    assert listed.stdout.split() == list(JOBS)


@pytest.mark.parametrize("job", ["monthly_trend", "rfm_segments"])
def test_run_writes_the_job_result(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    out = f"{tempfile.mkdtemp(prefix='paylens-cli-')}/{job}"
    done = _run("run", job, "--input", folder, "--output", out, "--master", "local[2]")
    assert done.returncode == 0, done.stderr[-2000:]
    expected = JOBS[job](spark, folder)
    written = spark.read.parquet(out).select(*expected.columns)
    ok, why = same_rows([tuple(r) for r in written.collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, why
