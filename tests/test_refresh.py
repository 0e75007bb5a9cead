"""A store of monthly figures that files are loaded into. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from paylens.plans import refresh
from tests.builders import fact, make_star


def months_written(store: str) -> dict[str, float]:
    root = f"{store}/figures"
    return {f"{y}/{m}": os.stat(f"{root}/{y}/{m}").st_mtime_ns for y in os.listdir(root) if "=" in y
            for m in os.listdir(f"{root}/{y}") if "=" in m}


def test_a_load_rewrites_only_its_months_and_counts_once(spark):
    folder, store = (tempfile.mkdtemp(prefix="paylens-refresh-") for _ in range(2))
    star = make_star(spark, [fact(1, 1, "2019-11-05 10:00:00"), fact(2, 1, "2019-12-05 10:00:00")],
                     [fact(3, 2, "2019-12-30 10:00:00", charged_amount=None), fact(2, 1, "2019-12-05 10:00:00"),
                      fact(4, 2, "2020-01-30 10:00:00", scenario_id=None)])
    files = []
    for year in (2019, 2020):
        star.fact(year).coalesce(1).write.parquet(f"{folder}/{year}")
        files.append(spark.read.parquet(f"{folder}/{year}").inputFiles())

    assert refresh.load_files(spark, store, files[0], star.scenario) == [(2019, 11), (2019, 12)]
    written = months_written(store)
    assert refresh.load_files(spark, store, files[0], star.scenario) == []
    assert months_written(store) == written
    assert refresh.load_files(spark, store, files[0] + files[1], star.scenario) == [(2019, 12), (2020, 1)]
    again = months_written(store)
    assert again["year=2019/month=11"] == written["year=2019/month=11"]
    found = {(r.year, r.month, r.category): (r.number_trans, r.number_cus, r.total_amount)
             for r in refresh.stored_figures(spark, store).collect()}
    assert found == {(2019, 11, "Telco"): (1, 1, 10), (2019, 12, "Telco"): (2, 2, 10), (2020, 1, None): (1, 1, 10)}


def test_a_load_that_broke_off_is_repeated(spark, monkeypatch):
    folder, store = (tempfile.mkdtemp(prefix="paylens-refresh-") for _ in range(2))
    star = make_star(spark, [fact(n, n, "2019-11-05 10:00:00") for n in range(5)])
    star.fact(2019).coalesce(1).write.parquet(f"{folder}/2019")
    files = spark.read.parquet(f"{folder}/2019").inputFiles()
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "with_labels", lambda *_: 1 / 0)
        try:
            refresh.load_files(spark, store, files, star.scenario)
        except ZeroDivisionError:
            pass
    assert refresh.load_files(spark, store, files, star.scenario) == [(2019, 11)]
    assert [r.number_trans for r in refresh.stored_figures(spark, store).collect()] == [5]
