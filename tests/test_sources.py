"""Stored tables are read with their declared schema or not at all."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paylens.sources.star import FACT_COLUMNS, LOOKUP_SCHEMAS, SchemaMismatch, load_star, read_table
from paylens.streaming.jobs import transaction_stream
from tests.builders import fact, make_star


def _write(columns: dict) -> str:
    path = f"{tempfile.mkdtemp(prefix='paylens-source-')}/dim_status.parquet"
    pq.write_table(pa.table(columns), path)
    return path


def test_extra_stored_columns_are_dropped(spark):
    path = _write({"status_id": pa.array([1, -1], pa.int32()),
                   "status_description": pa.array(["Success", "Timeout"]),
                   "note": pa.array(["x", "y"])})
    df = read_table(spark, path, LOOKUP_SCHEMAS["dim_status"], "dim_status")
    assert df.columns == ["status_id", "status_description"]
    assert sorted(tuple(r) for r in df.collect()) == [(-1, "Timeout"), (1, "Success")]


def test_missing_column_stops_the_read(spark):
    path = _write({"status_id": pa.array([1], pa.int32())})
    with pytest.raises(SchemaMismatch, match="missing column status_description"):
        read_table(spark, path, LOOKUP_SCHEMAS["dim_status"], "dim_status")


def test_column_of_another_type_stops_the_read(spark):
    path = _write({"status_id": pa.array(["1"]), "status_description": pa.array(["Success"])})
    with pytest.raises(SchemaMismatch, match="column status_id is string, expected int"):
        read_table(spark, path, LOOKUP_SCHEMAS["dim_status"], "dim_status")


@pytest.mark.parametrize("fault", ["missing column charged_amount", "column charged_amount is string, expected bigint"])
def test_one_bad_file_among_good_ones_stops_batch_and_stream(spark, fault):
    folder = tempfile.mkdtemp(prefix="paylens-source-")
    good = make_star(spark, [fact(1, 1, "2019-01-05 10:00:00")], [fact(2, 1, "2020-01-05 10:00:00")])
    for year in (2019, 2020):
        for _ in range(3):
            good.fact(year).write.mode("append").parquet(f"{folder}/fact_transaction_{year}.parquet")
    assert load_star(spark, folder).facts().count() == 6
    bad = good.fact(2020).withColumn("charged_amount", good.fact(2020)["charged_amount"].cast("string"))
    columns = [c for c in FACT_COLUMNS if "missing" not in fault or c != "charged_amount"]
    bad.select(*columns).write.mode("append").parquet(f"{folder}/fact_transaction_2020.parquet")
    with pytest.raises(SchemaMismatch, match=fault):
        load_star(spark, folder).facts()
    with pytest.raises(SchemaMismatch, match=fault):
        transaction_stream(spark, folder)
