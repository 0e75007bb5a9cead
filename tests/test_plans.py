"""Physical plans: no Python in the hot path, filters and column pruning
reach the Parquet scan, and no window over customers runs in one task."""

from __future__ import annotations

import pytest

from paylens.jobs import JOBS

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith("stream_"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(JOBS[job](spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_success_filter_and_pruning_reach_the_scan(spark, data_root):
    plan = _plan(JOBS["top_customers_overall"](spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status_id), EqualTo(status_id,1)]" in plan
    assert "promotion_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rfm_ranks_avoid_a_single_partition_window_over_customers(spark, data_root):
    df = JOBS["rfm_percent_ranks"](spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "percent_rank(" not in plan


@pytest.mark.parametrize("job", ["monthly_share_of_year", "monthly_share_distinct_customers", "transaction_type_share"])
def test_shares_of_a_total_read_the_facts_once(spark, data_root, job):
    plan = _plan(JOBS[job](spark, f"{data_root}/sf0.001")).split("== Initial Plan ==")[0]
    assert plan.count("fact_transaction_2019.parquet") == 1


def test_cube_moves_the_rows_of_a_customer_once(spark, data_root):
    plan = _plan(JOBS["activity_cube"](spark, f"{data_root}/sf0.001")).splitlines()
    assert sum("Exchange hashpartitioning" in line and "customer_id" in line for line in plan) == 1


def test_full_price_payments_do_not_look_for_a_code(spark, data_root):
    plan = _plan(JOBS["promotion_attribution"](spark, f"{data_root}/sf0.001")).splitlines()
    joins = [line for line in plan if "Join" in line and "code_key" in line]
    assert joins and all("Inner" in line for line in joins)


def test_attribution_reads_each_kind_of_payment_once(spark, data_root):
    df = JOBS["promotion_attribution"](spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0].splitlines()
    assert sum("FileScan" in line and "fact_transaction_2019.parquet" in line for line in plan) == 2


def test_profile_moves_single_transactions_once(spark, data_root):
    plan = _plan(JOBS["customer_profile"](spark, f"{data_root}/sf0.001")).splitlines()
    assert not any("Expand" in line for line in plan)
    moves = [line for line in plan if "Exchange hashpartitioning" in line and "customer_id" in line]
    assert sum("share" in line for line in moves) == 1 and len(moves) == 2
