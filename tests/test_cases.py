"""Hand-computed cases for the rules that a literal translation gets wrong.

All input rows are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paylens.functions.columns import percent_text, sunday_week
from paylens.plans import cohorts, extracts, gaps, kpis, promotions, rfm, trends
from paylens.sources.star import OFFER_SCHEMA
from tests.builders import fact, make_star, rows


def test_status_labels_match_without_case_or_trailing_spaces(spark):
    star = make_star(
        spark,
        rows_2019=[fact(1, 1, "2019-01-05 10:00:00", status_id=1),
                   fact(2, 2, "2019-01-06 10:00:00", status_id=2),
                   fact(3, 3, "2019-01-07 10:00:00", status_id=3)],
        statuses=[(1, "Success"), (2, "SUCCESS"), (3, "success "), (4, "Timeout")])
    assert rows(kpis.monthly_activity(star)) == [(1, 3, 3)]


def _expected_percent(n: int, d: int) -> str | None:
    if d == 0:
        return None
    value = (Decimal(abs(n)) * 100 / Decimal(abs(d))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    sign = "-" if (n < 0) != (d < 0) and value != 0 else ""
    return f"{sign}{value:,.2f}%"


def test_percent_text(spark):
    pairs = [(1, 32), (2, 3), (200, 1), (None, 3), (5, 0), (0, 7), (-1, 8), (1, -3),
             (-1, 100000), (123456789, 7), (10**17, 3), (1, 3), (1, 6), (5, 8)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(percent_text("n", "d")).collect()]
    expected = [None if n is None else _expected_percent(n, d) for n, d in pairs]
    assert got == expected
    assert got[:4] == ["3.13%", "66.67%", "20,000.00%", None]


def test_percent_text_random_pairs(spark):
    import random
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**9), rng.randint(-10**4, 10**7)) for _ in range(2000)]
    pairs += [(k, 2 * 10**j) for k in range(0, 50) for j in range(1, 4)]  # exact halves
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(percent_text("n", "d")).collect()]
    assert got == [_expected_percent(n, d) for n, d in pairs]


def test_sunday_weeks(spark):
    dates = ["2020-01-04", "2020-01-05", "2020-12-31", "2000-12-31"]
    df = spark.createDataFrame([(datetime.datetime.fromisoformat(d),) for d in dates],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(sunday_week("t")).collect()] == [1, 2, 53, 54]


def test_sunday_weeks_against_a_day_counter(spark):
    day, week, expected = datetime.date(1995, 1, 1), 1, []
    while day < datetime.date(2031, 1, 1):
        if day.month == 1 and day.day == 1:
            week = 1
        elif day.isoweekday() == 7:  # Sunday starts a new week
            week += 1
        expected.append((datetime.datetime.combine(day, datetime.time()), week))
        day += datetime.timedelta(days=1)
    df = spark.createDataFrame(expected, "t timestamp_ntz, w int")
    assert df.where(sunday_week("t") != F.col("w")).count() == 0


def test_average_gap_is_truncated_and_null_for_one_row(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 08:00:00"), fact(2, 1, "2019-01-02 08:00:00"),
        fact(3, 1, "2019-01-04 08:00:00"), fact(4, 2, "2019-01-04 08:00:00")])
    assert rows(gaps.average_transaction_gap(star)) == [(1, 1), (2, None)]


def test_gap_counts_midnights(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 23:59:00"), fact(2, 1, "2019-01-02 00:01:00")])
    assert rows(gaps.average_transaction_gap(star)) == [(1, 1)]


def test_gap_row_limit_and_status(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 08:00:00"), fact(2, 1, "2019-01-02 08:00:00", status_id=-1),
        fact(3, 1, "2019-01-10 08:00:00")])
    assert rows(gaps.average_transaction_gap(star, row_limit=2)) == [(1, 1)]
    assert rows(gaps.average_transaction_gap(star)) == [(1, 4)]
    assert rows(gaps.average_transaction_gap_successful(star)) == [(1, 9)]


def test_repeated_rows_count_once_in_trends_but_twice_in_monetary(spark):
    row = fact(1, 1, "2019-03-01 10:00:00", scenario_id=3, charged_amount=10)
    star = make_star(spark, rows_2019=[row, row])
    assert rows(trends.monthly_trend(star)) == [(2019, 3, 1)]
    assert rows(rfm.rfm_metrics(star)) == [(1, 671, 1, 20)]


def test_zero_amount_year_gives_null_share(spark):
    star = make_star(spark, rows_2019=[fact(1, 1, "2019-02-01 10:00:00", charged_amount=0)])
    out = rows(kpis.category_monthly_amount_share(star))
    assert out == [(2, 1, Decimal("0.00"), Decimal("0.00"), None)]


def test_segment_rules(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (1, 2, 1), (4, 4, 4)],
                               "r_tier int, f_tier int, m_tier int")
    labels = [r[0] for r in df.select(rfm.segment_label(
        F.col("r_tier"), F.col("f_tier"), F.col("m_tier"))).collect()]
    assert labels == ["Best customers", "Almost lost", "Big Spender", "Lost Bad Customers"]
    every = spark.createDataFrame([(r, f, m) for r in range(1, 5) for f in range(1, 5)
                                   for m in range(1, 5)], "r int, f int, m int")
    unlabelled = every.where(rfm.segment_label(F.col("r"), F.col("f"), F.col("m")).isNull())
    assert unlabelled.count() == 0


def test_share_of_year_mixes_rows_and_distinct_customers(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 10:00:00"), fact(2, 1, "2019-01-02 10:00:00"),
        fact(3, 1, "2019-01-03 10:00:00"), fact(4, 1, "2019-01-04 10:00:00", status_id=-1)])
    assert rows(kpis.monthly_share_of_year(star)) == [(1, 3, 3, "75.00%", "300.00%")]


def test_type_share_total_includes_unknown_scenarios(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 10:00:00"), fact(2, 1, "2019-02-01 10:00:00"),
        fact(3, 1, "2019-03-01 10:00:00"), fact(4, 1, "2019-03-02 10:00:00", scenario_id=99)])
    assert rows(kpis.transaction_type_share(star)) == [("Payment", 3, 4, "75.00%")]
    assert rows(kpis.transaction_type_share_known_total(star)) == [("Payment", 3, 3, "100.00%")]


def test_year_over_year_lag_counts_rows(spark):
    months = [(2019, m) for m in range(1, 13) if m != 3] + [(2020, m) for m in range(1, 13)]
    star = make_star(spark, rows_2019=[fact(i, 1, f"{y}-{m:02d}-10 10:00:00")
                                       for i, (y, m) in enumerate(months) if y == 2019],
                     rows_2020=[fact(100 + i, 1, f"{y}-{m:02d}-10 10:00:00")
                                for i, (y, m) in enumerate(months) if y == 2020])
    lagged = {(r[0], r[1]): r[3] for r in rows(kpis.yoy_active_customers(star))}
    assert lagged[(2020, 1)] is None and lagged[(2020, 2)] == 1
    aligned = {(r[0], r[1]): r[3] for r in rows(kpis.yoy_active_customers_growth(star))}
    assert aligned[(2020, 3)] is None and aligned[(2020, 2)] == 1
    assert rows(kpis.yoy_active_customers_growth(star))[-1][4] == "0.00%"


def test_empty_pivot_cell_blanks_total_and_shares(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-01 10:00:00", scenario_id=3),
        fact(2, 1, "2019-01-02 10:00:00", scenario_id=3),
        fact(3, 1, "2019-01-03 10:00:00", scenario_id=4),
        fact(4, 1, "2019-02-03 10:00:00", scenario_id=6)])
    assert rows(trends.subcategory_mix(star)) == [
        (2019, 1, 2, 1, None, None, None, None, None),
        (2019, 2, None, None, None, None, None, None, None)]
    assert rows(trends.subcategory_mix_fill_zero(star)) == [
        (2019, 1, 2, 1, 0, 3, "66.67%", "33.33%", "0.00%"),
        (2019, 2, 0, 0, 0, 0, None, None, None)]


def test_promotion_conversion_follows_id_order(spark):
    star = make_star(spark, rows_2020=[
        fact(1, 1, "2020-01-01 10:00:00", scenario_id=3, promotion_id="P1"),
        fact(2, 1, "2020-01-02 10:00:00", scenario_id=3, promotion_id="0"),
        fact(3, 2, "2020-01-01 10:00:00", scenario_id=3, promotion_id="0"),
        fact(4, 2, "2020-01-02 10:00:00", scenario_id=3, promotion_id="P1"),
        fact(5, 3, "2020-01-01 10:00:00", scenario_id=3, promotion_id="P1"),
        fact(6, 3, "2020-01-02 10:00:00", scenario_id=3, promotion_id=None),
        fact(7, 4, "2020-01-01 10:00:00", scenario_id=3, promotion_id="0 ")])
    assert rows(promotions.promotion_conversion(star)) == [(2, 3)]
    assert rows(promotions.promotion_conversion_ratio(star)) == [(2, 3, "66.67%")]


def test_promotion_conversion_of_empty_input_is_one_row(spark):
    star = make_star(spark)
    assert rows(promotions.promotion_conversion(star)) == [(0, 0)]
    assert rows(promotions.promotion_followup_customers(star)) == [(0, 0, None)]


def test_cohort_heatmap(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-05 10:00:00"), fact(2, 1, "2019-03-05 10:00:00"),
        fact(3, 2, "2019-01-06 10:00:00"), fact(4, 3, "2019-02-07 10:00:00")])
    heat = rows(cohorts.cohort_retention_heatmap(star))
    assert heat[0][:5] == (1, 2, "100.00%", None, "50.00%")
    assert heat[1][:3] == (2, 1, "100.00%")
    assert all(v is None for v in heat[1][3:])
    assert rows(cohorts.cohort_retained_customers(star)) == [(0, 2), (2, 1)]


def test_rfm_tiers_share_the_lower_rank(spark):
    def frequencies(counts):
        out, tid = [], 0
        for customer, n in enumerate(counts, start=1):
            for _ in range(n):
                tid += 1
                out.append(fact(tid, customer, "2020-06-01 10:00:00", scenario_id=3))
        return make_star(spark, rows_2020=out)

    f_tiers = {r[0]: r[2] for r in rows(rfm.rfm_scores(frequencies([1, 2, 3, 4, 5])))}
    assert [f_tiers[c] for c in range(1, 6)] == [4, 4, 3, 2, 1]
    f_tiers = {r[0]: r[2] for r in rows(rfm.rfm_scores(frequencies([1, 1, 1, 1, 2])))}
    assert [f_tiers[c] for c in range(1, 6)] == [4, 4, 4, 4, 1]
    assert [r[4] for r in rows(rfm.rfm_scores(frequencies([3])))] == ["444"]


def test_segment_migration_counts_absent_years_as_no_activity(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-05-01 10:00:00", scenario_id=3),
        fact(2, 2, "2019-05-01 10:00:00", scenario_id=4),
        fact(3, 4, "2019-05-01 10:00:00", scenario_id=1),
        fact(4, 5, "2019-05-01 10:00:00", scenario_id=3, status_id=-1)], rows_2020=[
        fact(5, 1, "2020-05-01 10:00:00", scenario_id=5),
        fact(6, 3, "2020-05-01 10:00:00", scenario_id=3)])
    lost = "Lost Bad Customers"
    assert sorted(rows(rfm.customer_segment_migration(star))) == [
        (lost, lost, 1, "50.00%"),
        (lost, rfm.NO_ACTIVITY, 1, "50.00%"),
        (rfm.NO_ACTIVITY, lost, 1, "100.00%")]


def test_churn_and_new_customers_before_the_base_year_and_across_empty_months(spark):
    # Customer 1: Dec 2018 (a late row in the 2019 table), Jan and Mar 2019.
    # Customer 2: Jan 2019 only. Nobody succeeds in Feb 2019.
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2018-12-31 23:00:00"), fact(2, 1, "2019-01-05 10:00:00"),
        fact(3, 1, "2019-03-05 10:00:00"), fact(4, 2, "2019-01-06 10:00:00"),
        fact(5, 2, "2019-03-06 10:00:00", status_id=-1)])
    assert sorted(rows(cohorts.monthly_customer_churn(star))) == [
        (2018, 12, 1, 0, 0, None),
        (2019, 1, 2, 1, 0, "0.00%"),
        (2019, 2, 0, 0, 2, "100.00%"),
        (2019, 3, 1, 0, 0, None)]
    assert sorted(rows(cohorts.new_and_returning_customers(star))) == [
        (2018, 12, 1, 1, 0), (2019, 1, 2, 1, 1), (2019, 3, 1, 0, 1)]


def test_first_category_breaks_ties_by_id_then_least_category(spark):
    star = make_star(spark, rows_2019=[
        # Customer 1: same time, the lower id is Billing.
        fact(7, 1, "2019-02-01 10:00:00", scenario_id=1), fact(3, 1, "2019-02-01 10:00:00", scenario_id=3),
        # Customer 2: one id twice, once with an unknown scenario: NULL comes first.
        fact(5, 2, "2019-02-03 10:00:00", scenario_id=1), fact(5, 2, "2019-02-03 10:00:00", scenario_id=99),
        # Customer 3: a failed earlier row does not count.
        fact(8, 3, "2019-01-01 10:00:00", scenario_id=7, status_id=-1),
        fact(9, 3, "2019-03-01 10:00:00", scenario_id=2)])
    assert sorted(rows(cohorts.new_customers_by_first_category(star)),
                  key=lambda r: (r[0], r[1], r[2] or "")) == [
        (2019, 2, None, 1, "50.00%"), (2019, 2, "Billing", 1, "50.00%"),
        (2019, 3, "Telco", 1, "100.00%")]


def test_recovery_needs_a_later_success_same_day_customer_and_scenario(spark):
    star = make_star(spark, rows_2019=[
        # Recovered: success later that day, same customer and scenario.
        fact(1, 1, "2019-04-01 10:00:00", status_id=-1), fact(2, 1, "2019-04-01 10:05:00"),
        # Not recovered: the success comes first, another scenario, or the next day.
        fact(3, 2, "2019-04-02 10:00:00"), fact(4, 2, "2019-04-02 11:00:00", status_id=-2),
        fact(5, 3, "2019-04-03 10:00:00", status_id=-1), fact(6, 3, "2019-04-03 12:00:00", scenario_id=3),
        fact(7, 4, "2019-04-30 23:00:00", status_id=-1), fact(8, 4, "2019-05-01 01:00:00")],
        rows_2020=[fact(1, 1, "2019-04-01 10:00:00", status_id=-1)])  # a repeat across tables
    assert rows(kpis.failed_payment_recovery(star)) == [(2019, 4, 4, 1, "25.00%")]


def test_cohort_revenue_counts_repeats_once_and_skips_missing_customers(spark):
    repeat = fact(3, 1, "2019-03-02 10:00:00", charged_amount=15)
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-05 10:00:00", charged_amount=10),
        fact(2, 1, "2019-03-01 10:00:00", charged_amount=15), repeat,
        fact(4, 2, "2019-01-09 10:00:00", charged_amount=5),
        fact(5, 2, "2019-02-09 10:00:00", charged_amount=7, status_id=-1),
        fact(6, None, "2019-02-01 10:00:00", charged_amount=99)], rows_2020=[repeat])
    assert sorted(rows(cohorts.cohort_revenue_curve(star))) == [
        (2019, 1, 0, 2, Decimal("15.00"), Decimal("15.00"), 2),
        (2019, 1, 2, 1, Decimal("30.00"), Decimal("45.00"), 2)]


def test_top_failure_months_keep_ties(spark):
    counts = {1: 9, 2: 8, 3: 7, 4: 7, 5: 1}
    facts, tid = [], 0
    for month, n in counts.items():
        for _ in range(n):
            tid += 1
            facts.append(fact(tid, 1, f"2019-{month:02d}-03 10:00:00", status_id=-1))
    out = sorted(rows(kpis.top_failure_months(make_star(spark, rows_2019=facts))))
    assert [(r[1], r[3]) for r in out] == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_followup_needs_the_base_platform(spark):
    star = make_star(spark,
                     rows_2019=[fact(1, 1, "2019-01-03 10:00:00", platform_id=1)],
                     rows_2020=[fact(2, 1, "2020-01-03 10:00:00", platform_id=2)])
    assert rows(extracts.ios_cohort_followup_transactions(star)) == []


def test_null_status_is_neither_success_nor_failure(spark):
    star = make_star(spark, rows_2019=[fact(1, 1, "2019-01-03 10:00:00", status_id=None)])
    assert rows(kpis.top_failure_months(star)) == []
    assert rows(kpis.customer_spend(star)) == []


def test_customers_get_every_offer_of_their_segment(spark):
    offers = spark.createDataFrame(
        [(1, "BEST customers ", "Cashback"), (2, "Best customers", "Support"), (3, None, "Draw"), (4, "Staff", "Free")],
        OFFER_SCHEMA)
    star = make_star(
        spark,
        rows_2020=[fact(1, 1, "2020-01-01 10:00:00", scenario_id=3, charged_amount=1),
                   *(fact(i, 2, "2020-12-01 10:00:00", scenario_id=3, charged_amount=9) for i in (2, 3))],
        offers=offers)
    assert sorted(rows(rfm.rfm_offer_assignment(star))) == [
        (1, "444", "Lost Bad Customers", None, None),
        (2, "111", "Best customers", 1, "Cashback"), (2, "111", "Best customers", 2, "Support")]


def test_shares_count_each_customer_once_a_year(spark):
    star = make_star(spark, rows_2019=[
        fact(1, 1, "2019-01-05 10:00:00"), fact(2, 1, "2019-02-05 10:00:00"), fact(3, 2, "2019-02-06 10:00:00"),
        fact(4, 2, "2019-02-07 10:00:00"), fact(5, 3, "2019-03-01 10:00:00", status_id=-1)])
    assert sorted(rows(kpis.monthly_share_of_year(star))) == [
        (1, 1, 1, "20.00%", "33.33%"), (2, 3, 3, "60.00%", "100.00%")]
    assert sorted(rows(kpis.monthly_share_distinct_customers(star))) == [
        (1, 1, 1, "25.00%", "50.00%"), (2, 3, 2, "75.00%", "100.00%")]
