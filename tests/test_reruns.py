"""Results that must hold on a rerun, a restart or in another time zone."""

from __future__ import annotations

import datetime

from paylens.__main__ import main
from paylens.plans.customers import write_partitioned_table
from paylens.streaming.jobs import hour_of


def test_hours_do_not_follow_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks there jump from 2 to 3 o'clock in this hour.
        times = spark.sql("SELECT TIMESTAMP_NTZ '2019-03-10 02:30:15.25' AS t")
        assert times.select(hour_of("t")).first()[0] == datetime.datetime(2019, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_rerun_removes_months_that_are_gone(spark, tmp_path):
    path = str(tmp_path / "summary")
    rows = spark.createDataFrame([(1, 2019, 1), (1, 2019, 2)], "customer_id int, year int, month int")
    write_partitioned_table(rows, path, ["year", "month"])
    write_partitioned_table(rows.where("month = 1"), path, ["year", "month"])
    assert [r.month for r in spark.read.parquet(path).collect()] == [1]


def test_a_stream_goes_on_from_its_state_folder(spark, data_root, tmp_path):
    run = ["run", "stream_hourly_failures", "--input", f"{data_root}/sf0.001", "--state", str(tmp_path / "state")]
    assert main([*run, "--output", str(tmp_path / "first")]) == 0
    assert main([*run, "--output", str(tmp_path / "second")]) == 0
    first, second = (spark.read.parquet(str(tmp_path / n)) for n in ("first", "second"))
    assert first.count() > 0 and first.exceptAll(second).count() == 0 == second.exceptAll(first).count()
