"""Maintained tables read back as the job computed them, laid out as meant."""

from __future__ import annotations

import glob
import os
import tempfile

from paylens.jobs import JOBS
from paylens.plans import customers
from tests.frames import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_summary_round_trip_with_few_files_per_month(spark, data_root):
    summary = JOBS["customer_monthly_summary"](spark, f"{data_root}/sf0.01")
    out = f"{tempfile.mkdtemp(prefix='paylens-write-')}/summary"
    customers.write_customer_monthly_summary(summary, out, files=8)
    back = spark.read.parquet(out).select(*summary.columns)
    ok, why = same_rows(_rows(back), _rows(summary))
    assert ok, why
    months = glob.glob(f"{out}/year=*/month=*")
    files = glob.glob(f"{out}/year=*/month=*/*.parquet")
    # Each of the 8 tasks writes into one or two month folders, not into all.
    assert len(files) <= 8 + len(months)
    assert all(os.path.basename(m).startswith("month=") for m in months)


def test_customer_table_round_trip(spark, data_root):
    profile = JOBS["customer_profile"](spark, f"{data_root}/sf0.001")
    out = f"{tempfile.mkdtemp(prefix='paylens-write-')}/profile"
    customers.write_customer_table(profile, out, buckets=4)
    back = spark.read.parquet(out).select(*profile.columns)
    ok, why = same_rows(_rows(back), _rows(profile))
    assert ok, why
    assert len(glob.glob(f"{out}/*.parquet")) <= 4
