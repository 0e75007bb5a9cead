"""Customers with a large share of a month's spend. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paylens.streaming import dominant
from tests.builders import fact, make_star


def write_years(spark, folder, *years):
    star = make_star(spark, *years)
    for year, rows in zip((2019, 2020), years):
        star.fact(year).coalesce(1).write.parquet(f"{folder}/fact_transaction_{year}.parquet")


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_estimates_stay_within_their_bounds(spark, tmp_path, share):
    draw = random.Random(5)
    def month(year, number, count):
        # Many customers who pay once, and a few who pay a lot, some of them just around the share.
        large = [fact(n, n % 40, f"{year}-{number:02}-03 10:00:00", charged_amount=draw.randrange(1, 60) * (n % 40)) for n in range(count)]
        return large + [fact(n, 1000 + draw.randrange(10**6), f"{year}-{number:02}-09 10:00:00", charged_amount=draw.randrange(1, 90)) for n in range(3 * count)]
    ignored = [fact(1, 7, "2019-12-01 10:00:00", status_id=-1, charged_amount=10**9), fact(1, 7, "2019-12-01 10:00:00", charged_amount=None),
               fact(1, 7, "2019-12-01 10:00:00", charged_amount=-10**9), fact(1, 7, "2019-11-01 10:00:00", charged_amount=0)]
    years = [[*month(2019, 11, 300), *month(2019, 12, 900), *ignored], [*month(2019, 12, 500), *month(2020, 1, 900)]]
    exact, total = Counter(), Counter()
    for row in (row for rows in years for row in rows):
        if row[6] == 1 and (row[7] or 0) > 0:
            exact[row[8].year, row[8].month, row[1]] += row[7]
            total[row[8].year, row[8].month] += row[7]
    write_years(spark, tmp_path, *years)
    # The second start has nothing new to add.
    for _ in range(2):
        found = {tuple(r)[:3]: (r.estimated_amount, r.month_amount) for r in dominant.stream_dominant_customers(
            spark, str(tmp_path), str(tmp_path / "out"), least_share=share, files_per_batch=1).collect()}
        assert {k for k, n in exact.items() if n >= share * total[k[:2]]} <= set(found)
        for customer, (estimate, whole) in found.items():
            assert whole == total[customer[:2]] and exact[customer] >= 0.9 * share * float(whole)
            assert 0 <= exact[customer] - estimate <= float(whole) * share / dominant.CANDIDATES
    summary = dominant.read_snapshot(spark, f"{tmp_path}/out/summary", dominant.SUMMARY)
    assert summary.where("NOT whole_month").groupBy("year", "month").count().where(f"count > {round(dominant.CANDIDATES / share)}").count() == 0


def test_a_repeated_batch_counts_once(spark, tmp_path, monkeypatch):
    write_years(spark, tmp_path, [fact(1, 1, "2019-12-31 10:00:00")], [fact(2, 1, "2019-12-31 11:00:00"), fact(2, 1, "2019-12-31 11:00:00")])
    add, seen = dominant.add_payments, []

    def fail_once(*arguments):
        seen.append(arguments)
        if len(seen) == 2:
            raise RuntimeError("made-up failure")
        return add(*arguments)

    monkeypatch.setattr(dominant, "add_payments", fail_once)
    def run():
        return dominant.stream_dominant_customers(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1).collect()
    with pytest.raises(Exception, match="made-up failure"):
        run()
    assert [tuple(r) for r in run()] == [(2019, 12, 1, 30, 30)]


def test_no_payments_give_no_customers(spark, tmp_path):
    write_years(spark, tmp_path, [fact(1, 1, "2019-12-31 10:00:00", status_id=-1)], [])
    assert dominant.stream_dominant_customers(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
