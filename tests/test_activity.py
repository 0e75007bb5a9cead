"""The labelled table, the activity cube, affinities and customers who return.

All input rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from paylens.__main__ import parameter
from paylens.plans import activity, extracts, quality, retention, trends
from paylens.sources.star import load_star
from tests.builders import fact, make_star, rows


def test_labels_are_added_without_losing_rows_and_a_rerun_replaces_all(spark):
    known = fact(1, 1, "2019-12-31 10:00:00", scenario_id=3, promotion_id="0 ", platform_id=3)
    star = make_star(spark, rows_2019=[known, known],
                     rows_2020=[fact(2, 1, "2020-01-01 10:00:00", scenario_id=99, status_id=None, promotion_id="P")])
    table = activity.labelled_transactions(star)
    assert sorted(rows(table.drop("transaction_time"))) == [
        (1, 1, 3, 1, 3, "0 ", 1, 10, "Payment", "Electricity", "Billing", "Wallet", "IOS", "Success", True, False, 2019, 12),
        (2, 1, 99, 1, 1, "P", None, 10, None, None, None, "Wallet", "android", None, False, True, 2020, 1)]
    path = tempfile.mkdtemp(prefix="paylens-labelled-") + "/table"
    activity.write_labelled_transactions(table, path)
    activity.write_labelled_transactions(table.where("year = 2020"), path)
    assert rows(spark.read.parquet(path).select("transaction_id", "year", "month")) == [(2, 2020, 1)]


def test_cube_counts_customers_once_in_each_subtotal(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-05 10:00:00", scenario_id=1), fact(2, 1, "2019-01-06 10:00:00", scenario_id=3, charged_amount=None),
        fact(3, 2, "2019-01-07 10:00:00", scenario_id=99), fact(4, 3, "2019-01-07 10:00:00", status_id=-1)])
    cube = activity.activity_cube(star).where("NOT by_platform AND NOT by_method")
    assert set(rows(cube.select("by_category", "category", "number_trans", "number_cus", "total_amount"))) == {
        (False, None, 3, 2, Decimal("20.00")), (True, "Telco", 1, 1, Decimal("10.00")),
        (True, "Billing", 1, 1, None), (True, None, 1, 1, Decimal("10.00"))}


def test_affinity_of_two_services(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-05 10:00:00", scenario_id=3), fact(2, 1, "2019-01-05 10:00:00", scenario_id=4),
        fact(3, 2, "2019-01-05 10:00:00", scenario_id=3), fact(4, 3, "2019-01-05 10:00:00", scenario_id=5),
        fact(5, 4, "2019-01-05 10:00:00", scenario_id=8)])
    assert sorted(rows(activity.subcategory_affinity(star))) == [
        ("Electricity", "Internet", 2, 1, 1, 0.5, 1.5), ("Internet", "Electricity", 1, 2, 1, 1.0, 1.5)]


def test_customers_who_started_with_a_promotion(spark):
    def paid(number, customer, time, promotion):
        return fact(number, customer, time, scenario_id=3, promotion_id=promotion)

    star = make_star(spark, rows_2019=[paid(1, 9, "2019-05-01 10:00:00", "P")], rows_2020=[
        paid(2, 9, "2020-02-01 10:00:00", "0"), paid(3, 1, "2020-02-01 10:00:00", "P"), paid(4, 1, "2020-02-01 10:00:00", "0"),
        paid(5, 2, "2020-02-02 10:00:00", "P"), paid(6, 2, "2020-03-02 10:00:00", None), paid(7, 3, "2020-02-02 10:00:00", "0")])
    assert sorted(rows(retention.promotion_acquired_customers(star))) == [(2, False, 1, 0, "0.00%"), (2, True, 2, 1, "50.00%")]


def test_churn_scores_ignore_what_follows_and_rank_customers(spark, data_root):
    star = load_star(spark, f"{data_root}/sf0.01")
    scored = rows(retention.customer_churn_scores(star))
    cut = {year: star.fact(year).where("transaction_time < '2020-10-01'") for year in (2019, 2020)}
    lookups = {name: star.lookup(name) for name in ("dim_scenario", "dim_status", "dim_platform", "dim_payment_channel")}
    earlier = {r[0]: r for r in rows(retention.customer_churn_scores(type(star).from_frames(cut, lookups)))}
    assert len(scored) == len(earlier) and all(earlier[c][1] == pytest.approx(p) for c, p, _ in scored)
    assert all(r[2] for r in earlier.values())
    gone, stayed = ([p for _, p, churned in scored if churned is side] for side in (True, False))
    wins = sum((g > s) + (g == s) / 2 for g in gone for s in stayed)
    assert min(len(gone), len(stayed)) >= 100 and wins / len(gone) / len(stayed) >= 0.6


def test_churn_is_undecided_without_earlier_quarters(spark):
    star = make_star(spark, rows_2020=[fact(1, 1, "2020-09-30 10:00:00"), fact(2, 1, "2020-12-31 23:59:00"),
                                       fact(3, 2, "2020-07-01 00:00:00"), fact(4, 2, "2021-01-01 00:00:00")])
    assert sorted(rows(retention.customer_churn_scores(star))) == [(1, 0.5, False), (2, 0.5, True)]


def test_sub_categories_show_a_spelling_of_their_own_category(spark):
    star = make_star(spark, rows_2019=[fact(1, 1, "2019-01-05 10:00:00", scenario_id=1)],
                     scenarios=[(1, "Payment", "internet", "Billing"), (2, "Payment", "Internet", "Shopping")])
    assert rows(trends.subcategory_trend(star)) == [(2019, 1, "internet", 1)]


def test_a_null_or_repeated_lookup_key_stops_the_run(spark):
    star = make_star(spark, statuses=[(1, "Success"), (1, "Done"), (None, "Lost")])
    with pytest.raises(quality.LookupKeyError, match="dim_status: 1 null keys, 1 repeated keys"):
        quality.assert_lookup_keys(quality.dimension_key_check(star))


def test_android_rows_are_deduplicated_by_hashing(spark, capsys):
    star = make_star(spark, rows_2019=[fact(1, 1, "2019-01-05 10:00:00")] * 2)
    result = extracts.android_january_transactions(star)
    assert rows(result) == [(1, 1, 1, "Wallet", "android")]
    result.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_parameters_are_literals_or_text():
    assert [parameter(p) for p in ("k=5", "years=(2019,)", "category=Money Transfer")] == [
        ("k", 5), ("years", (2019,)), ("category", "Money Transfer")]
