"""Streaming jobs: final results equal the batch answer, and a rerun over
the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paylens.plans import promotions
from paylens.sources.star import FACT_COLUMNS, load_star
from paylens.streaming import jobs as streaming
from paylens.streaming.jobs import MONTH_SCHEMA, read_snapshot
from paylens.streaming.sessions import stream_payment_sessions
from tests.builders import fact, make_star
from tests.frames import duckdb_rows, same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_distinct_stream_restart_writes_nothing_twice(spark, data_root):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="paylens-stream-")
    first = _rows(streaming.stream_distinct_transactions(spark, folder, out))
    again = _rows(streaming.stream_distinct_transactions(spark, folder, out))
    expected = load_star(spark, folder).facts().distinct()
    assert len(first) == len(again) == expected.count()
    ok, why = same_rows(again, _rows(expected))
    assert ok, why


def test_weekly_stream_equals_batch(spark, data_root):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="paylens-stream-")
    streamed = streaming.stream_weekly_promotion_share(spark, folder, out)
    batch = promotions.weekly_promotion_share(load_star(spark, folder))
    ok, why = same_rows(_rows(streamed), _rows(batch))
    assert ok, why


def test_monthly_stream_counts_late_rows(spark, data_root):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="paylens-stream-")
    streamed = streaming.stream_monthly_activity(spark, folder, out)
    _, expected = duckdb_rows(folder, streaming.STREAM_MONTHLY_ACTIVITY_SQL)
    ok, why = same_rows(_rows(streamed), expected)
    assert ok, why
    assert streamed.where((F.col("year") == 2019) & (F.col("month") == 12)).count() == 1
    assert len(FACT_COLUMNS) == 9


def _fail_second_batch(monkeypatch, marker: str):
    """Make the write of the second micro-batch raise, as a crash would."""
    real = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if marker in path:
            raise RuntimeError("made-up failure for the test")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    return real


@pytest.mark.parametrize("job,marker,folder", [
    ("stream_monthly_activity", "upto=1", "odd"),
    ("stream_customer_state_upsert", "upto=1", "sf0.001"),
])
def test_stream_restart_after_a_failed_batch_equals_batch(spark, data_root, monkeypatch,
                                                          job, marker, folder):
    path = f"{data_root}/{folder}"
    out = tempfile.mkdtemp(prefix="paylens-stream-")
    run = getattr(streaming, job)
    real = _fail_second_batch(monkeypatch, marker)
    with pytest.raises(Exception, match="made-up failure"):
        run(spark, path, out, files_per_batch=1)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    recovered = _rows(run(spark, path, out, files_per_batch=1))
    sql = getattr(streaming, job.upper() + "_SQL")
    _, expected = duckdb_rows(path, sql)
    ok, why = same_rows(recovered, expected)
    assert ok, why


def test_monthly_table_is_readable_between_batches(spark, data_root, monkeypatch):
    path = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="paylens-stream-")
    _fail_second_batch(monkeypatch, "upto=1")
    with pytest.raises(Exception, match="made-up failure"):
        streaming.stream_monthly_activity(spark, path, out, files_per_batch=1)
    stored = _rows(read_snapshot(spark, f"{out}/months", MONTH_SCHEMA))
    _, expected = duckdb_rows(path, streaming.STREAM_MONTHLY_ACTIVITY_SQL.replace(
        "UNION ALL SELECT * FROM fact_transaction_2020", ""))
    ok, why = same_rows(stored, expected)
    assert ok, why


def test_rows_without_a_time_or_customer_are_merged_once(spark):
    folder, out = (tempfile.mkdtemp(prefix="paylens-stream-") for _ in range(2))
    # Made-up rows; the second table brings more of the same customer and month.
    lost = (1, None, 1, 1, 1, "0", 1, 10, None)
    star = make_star(spark, [lost, fact(2, 5, "2019-02-01 10:00:00")], [(3, *lost[1:]), fact(4, 5, "2019-02-01 10:20:00")])
    for year in (2019, 2020):
        star.fact(year).coalesce(1).write.parquet(f"{folder}/fact_transaction_{year}.parquet")
    star.status.write.parquet(f"{folder}/dim_status.parquet")
    months = streaming.stream_monthly_activity(spark, folder, f"{out}/months", files_per_batch=1)
    assert {(r.year, r.month): r.number_trans for r in months.collect()} == {(None, None): 2, (2019, 2): 2}
    customers = streaming.stream_customer_state_upsert(spark, folder, f"{out}/customers", files_per_batch=1)
    assert {r.customer_id: r.successes for r in customers.collect()} == {None: 2, 5: 2}
    sessions = stream_payment_sessions(spark, folder, f"{out}/sessions", files_per_batch=1).where("customer_id = 5").collect()
    assert [(r.attempts, r.spent) for r in sessions] == [(2, 20)]


def test_monthly_counts_grow_by_each_batch_without_a_state(spark):
    folder, out = (tempfile.mkdtemp(prefix="paylens-months-") for _ in range(2))
    # Made-up rows, one file per micro-batch: repeats count each time, a row without a status never.
    first, other = fact(1, 5, "2019-03-01 10:00:00"), fact(2, 6, "2019-03-02 10:00:00")
    unknown, no_customer = fact(3, 7, "2019-03-02 10:00:00", status_id=None), (4, None, *other[2:])
    for row in [first, other, first, unknown, no_customer, fact(5, 5, "2019-04-01 10:00:00"), no_customer]:
        star = make_star(spark, [row])
        star.fact(2019).coalesce(1).write.mode("append").parquet(f"{folder}/fact_transaction_2019.parquet")
    star.status.write.parquet(f"{folder}/dim_status.parquet")
    months = streaming.stream_monthly_activity(spark, folder, out, years=[2019], files_per_batch=1)
    assert sorted(_rows(months)) == [(2019, 3, 5, 3), (2019, 4, 1, 1)]
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_sessions_keep_only_the_rows_seen_as_state(spark):
    folder, out = tempfile.mkdtemp(prefix="paylens-sessions-"), tempfile.mkdtemp(prefix="paylens-sessions-")
    rows = [fact(i, 5, f"2019-03-01 10:{10 * i:02}:00", status_id=-1 if i < 2 else 1) for i in range(3)]
    # One file per micro-batch; the first slot gets rows from several, one of them repeated.
    for row in [*rows, rows[0]]:
        make_star(spark, [row]).fact(2019).coalesce(1).write.mode("append").parquet(f"{folder}/fact_transaction_2019.parquet")
    [session] = stream_payment_sessions(spark, folder, out, years=[2019], files_per_batch=1).collect()
    assert (session.attempts, session.successes, session.failures, session.spent, session.recovered) == (3, 1, 2, 10, True)
    assert os.listdir(f"{out}/checkpoint/state") == ["0"]
