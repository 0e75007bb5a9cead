"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables: the sample tables and the dirty copy with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from paylens.jobs import JOBS, REFERENCE_SQL
from tests.frames import duckdb_rows, same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, job):
    path = f"{data_root}/{folder}"
    df = JOBS[job](spark, path)
    rows = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(path, REFERENCE_SQL[job])
    assert df.columns == columns
    ok, why = same_rows(rows, expected)
    assert ok, why
