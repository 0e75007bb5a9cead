"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paylens.plans import gaps, rfm, trends
from paylens.sources.star import load_star
from tests.frames import duckdb_rows

EDGES = (0.25, 0.5, 0.75)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_rfm_segments_close_to_exact(spark, data_root, folder):
    star = load_star(spark, f"{data_root}/{folder}")
    approx = {r["customer_id"]: r for r in rfm.approx_rfm_segments(star).collect()}
    exact = rfm.with_segments(rfm.with_scores(rfm.percent_ranks(rfm.rfm_metrics(star))))
    exact = {r["customer_id"]: r for r in exact.collect()}
    assert approx.keys() == exact.keys()
    names = ("r_percent_rank", "f_percent_rank", "m_percent_rank")
    for customer, e in exact.items():
        a = approx[customer]
        for n in names:
            assert abs(a[n] - e[n]) <= 0.01, (customer, n, a[n], e[n])
        if all(abs(e[n] - edge) > 0.01 for n in names for edge in EDGES):
            assert (a["score"], a["label"]) == (e["score"], e["label"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_active_customers_within_five_percent(spark, data_root, folder):
    star = load_star(spark, f"{data_root}/{folder}")
    approx = trends.approx_monthly_active_customers(star)
    exact = trends.category_monthly_trend(star).select(
        F.col("year").alias("y"), F.col("month").alias("m"), F.col("category").alias("c"),
        F.col("number_customers").alias("exact"))
    on = ((approx["year"] == exact["y"]) & (approx["month"] == exact["m"])
          & approx["category"].eqNullSafe(exact["c"]))
    joined = approx.join(exact, on, "full").collect()
    for r in joined:
        assert r["approx_customers"] is not None and r["exact"] is not None
        allowed = 5 if r["exact"] < 100 else 0.05 * r["exact"]
        assert abs(r["approx_customers"] - r["exact"]) <= allowed


GAPS_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
c AS (SELECT scenario_id, min(category) OVER (PARTITION BY lower(rtrim(category))) AS category
      FROM dim_scenario),
t AS (SELECT c.category, f.customer_id, f.transaction_time FROM f JOIN c USING (scenario_id)
      WHERE f.status_id = 1)
SELECT category, date_diff('day', CAST(lag(transaction_time) OVER (PARTITION BY category, customer_id
       ORDER BY transaction_time) AS DATE), CAST(transaction_time AS DATE)) AS gap FROM t
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gap_quantiles_against_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _, rows = duckdb_rows(path, GAPS_SQL)
    by_category: dict = {}
    for category, gap in rows:
        if gap is not None:
            by_category.setdefault(category, []).append(gap)
    got = {r["category"]: r for r in gaps.approx_gap_quantiles(load_star(spark, path)).collect()}
    assert got.keys() == by_category.keys()
    for category, values in by_category.items():
        values.sort()
        r = got[category]
        assert r["gaps"] == len(values)
        for p, name in ((0.5, "median_gap"), (0.9, "p90_gap")):
            target = math.ceil(p * len(values))
            lo = values.index(r[name]) + 1
            hi = len(values) - values[::-1].index(r[name])
            tolerance = 0.01 * len(values)
            assert lo - tolerance <= target <= hi + tolerance
