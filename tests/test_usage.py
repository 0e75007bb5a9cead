"""Sessions, double charges, attribution and sketches on hand-computed cases. All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.operators.time_slots import latest_before
from paylens.plans import attribution, sessions, usage
from tests.builders import fact, make_star, rows, ts


def test_a_session_ends_after_more_than_thirty_minutes(spark):
    star = make_star(spark, [
        fact(1, 1, "2019-12-31 23:20:00", status_id=-1), fact(1, 1, "2019-12-31 23:20:00", status_id=-1),
        fact(2, 1, "2019-12-31 23:50:00", status_id=None), fact(3, 2, "2019-05-01 10:00:00", charged_amount=None),
        fact(4, 2, "2019-05-01 10:30:00.000001", status_id=-2)],
        [fact(5, 1, "2020-01-01 00:20:00", charged_amount=7), fact(6, 1, "2020-01-01 00:50:00.000001")])
    found = {(r.customer_id, r.session_start): tuple(r)[2:] for r in sessions.payment_sessions(star).collect()}
    assert found == {
        (1, ts("2019-12-31 23:20:00")): (ts("2020-01-01 00:20:00"), 3, 1, 1, 7, True),
        (1, ts("2020-01-01 00:50:00.000001")): (ts("2020-01-01 00:50:00.000001"), 1, 1, 0, 10, False),
        (2, ts("2019-05-01 10:00:00")): (ts("2019-05-01 10:00:00"), 1, 1, 0, None, False),
        (2, ts("2019-05-01 10:30:00.000001")): (ts("2019-05-01 10:30:00.000001"), 1, 0, 1, None, False)}


def test_each_charge_is_compared_with_the_one_right_before(spark):
    star = make_star(spark, [
        fact(1, 1, "2019-12-31 23:55:00"), fact(1, 1, "2019-12-31 23:56:00"), fact(4, 1, "2019-12-31 23:55:00", charged_amount=11),
        fact(5, 1, "2019-12-31 23:57:00", status_id=-1)],
        [fact(2, 1, "2020-01-01 00:05:00"), fact(3, 1, "2020-01-01 00:05:00"), fact(6, 1, "2020-01-01 00:15:00.000001")])
    found = [(r.transaction_id, r.earlier_transaction_id) for r in sessions.possible_double_charges(star).collect()]
    assert sorted(found) == [(2, 1), (3, 2)]


def test_payments_are_credited_to_the_latest_earlier_code(spark):
    star = make_star(spark, [], [
        fact(1, 1, "2020-01-01 10:00:00", promotion_id="b "), fact(2, 1, "2020-01-01 10:00:00", promotion_id="A"),
        fact(3, 1, "2020-01-01 10:00:00"), fact(4, 1, "2020-03-01 10:00:00", charged_amount=None), fact(5, 1, "2020-03-01 10:00:01"),
        fact(6, 1, "2020-03-02 10:00:00", promotion_id="B"), fact(7, 1, "2020-03-02 10:30:00"),
        fact(8, 1, "2020-03-03 10:30:00", scenario_id=3), fact(9, 2, "2020-03-03 10:30:00", promotion_id="c", scenario_id=3)])
    assert sorted(rows(attribution.promotion_attribution(star)), key=str) == sorted([
        ("Telco Card", "A", 1, 2, 1, 10), ("Telco Card", "B", 2, 1, 1, 10), ("Telco Card", None, 0, 1, 1, 10),
        ("Electricity", None, 0, 1, 1, 10), ("Electricity", "c", 1, 0, 0, None)], key=str)


def test_attribution_of_rows_without_customer_time_or_code(spark):
    used, paid = fact(1, 1, "2020-01-01 10:00:00", promotion_id="a"), fact(2, 1, "2020-01-05 10:00:00", promotion_id=None)
    no_customer = [(row[0] + 10, None, *row[2:]) for row in (used, paid)]
    no_time = [(row[0] + 20, *row[1:-1], None) for row in (used, paid)]
    star = make_star(spark, [], [used, paid, paid, *no_customer, *no_time, fact(3, 2, "2020-01-05 10:00:00", promotion_id="")])
    assert sorted(rows(attribution.promotion_attribution(star))) == [("Telco Card", "", 1, 0, 0, None), ("Telco Card", "a", 3, 1, 1, 10)]
    assert rows(attribution.promotion_attribution(make_star(spark, [], []))) == []


@pytest.mark.parametrize("seconds", [1, 60, 86_400])
def test_latest_value_before_equals_a_scan(spark, seconds):
    start = ts("2020-02-28 23:00:00")
    table = [(n % 3, start + timedelta(seconds=n * n % 9000), None if n * 7 % 5 else n) for n in range(90)]
    table = list({(k, t): (k, t, v) for k, t, v in table}.values())
    df = spark.createDataFrame(table, "key long, at timestamp_ntz, value long")
    for row in latest_before(df, ["key"], "at", "value", "earlier", seconds).collect():
        before = [(t, v) for k, t, v in table if k == row.key and t < row["at"] and v is not None]
        assert row.earlier == (max(before)[1] if before else None)


def test_rows_of_one_time_see_only_earlier_values(spark):
    start = ts("2020-02-28 23:50:00")
    table = [(1, start, None), (1, start, 7), (1, start, None), *[(1, start + timedelta(minutes=20), v) for v in (None, None, 8)]]
    found = latest_before(spark.createDataFrame(table, "key long, at timestamp_ntz, value long"), ["key"], "at", "value", "earlier").collect()
    assert sorted((r["at"], r.value or 0, r.earlier) for r in found) == [
        (start, 0, None), (start, 0, None), (start, 7, None), *[(start + timedelta(minutes=20), v, 7) for v in (0, 0, 8)]]


def test_sequences_of_a_long_history_are_found_in_few_of_its_rows(spark):
    start = ts("2019-03-01 08:00:00")
    busy = [fact(n, 1, str(start + timedelta(minutes=n)), scenario_id=3 if n == 700 else 1) for n in range(2000)]
    star = make_star(spark, [*busy, fact(5000, 2, "2019-03-01 08:00:00"), fact(5001, 2, "2019-03-01 08:00:00", scenario_id=3)], [])
    use = usage.service_use(star, "sub_category").withColumnRenamed("sub_category", "service")
    kept = sorted((r.customer_id, r.service, r.transaction_time) for r in usage.with_short_histories(use, 0.5).distinct().collect())
    card, power = "Telco Card", "Electricity"
    assert kept == [(1, power, start + timedelta(minutes=700)), *((1, card, start + timedelta(minutes=n)) for n in (0, 1, 699, 701, 1999)),
                    (2, power, start), (2, card, start)]
    # Customer 2 used both services at the same time, so neither came first.
    assert sorted(rows(usage.payment_sequences(star)), key=str) == sorted([
        (card, card, None, 1, 0.5), (card, power, None, 1, 0.5), (power, card, None, 1, 0.5), (card, card, card, 1, 1.0),
        (card, card, power, 1, 1.0), (card, power, card, 1, 1.0), (power, card, card, 1, 1.0)], key=str)


def test_sketches_answer_within_their_bounds(spark, data_root):
    star_use = usage.service_use(jobs.load_star(spark, f"{data_root}/sf0.01"), "category")
    members = defaultdict(set)
    for r in star_use.select(F.year("transaction_time").alias("y"), F.month("transaction_time").alias("m"), "category",
                             "customer_id").distinct().collect():
        members[r.y, r.m, r.category].add(r.customer_id)
    found = {(tuple(r)[:3], tuple(r)[3:6]): tuple(r)[6:] for r in jobs.cross_category_retention(spark, f"{data_root}/sf0.01").collect()}
    assert set(found) == {(a, b) for a in members for b in members if a[:2] < b[:2]}
    for (a, b), counts in found.items():
        slack = max(5, 0.05 * max(len(members[a]), len(members[b])))
        exact = len(members[a]), len(members[b]), len(members[a] & members[b])
        assert all(n >= 0 and abs(n - e) <= slack for n, e in zip(counts, exact))
