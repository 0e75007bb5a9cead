"""RFM tiers from daily limits."""

from __future__ import annotations

import datetime

from paylens.plans import rfm, rfm_limits
from paylens.sources.star import load_star
from tests.builders import fact, make_star


def test_limits_of_the_last_day_score_customers_as_ranks_do(spark, data_root):
    star = load_star(spark, f"{data_root}/sf0.01")
    last = datetime.date(2020, 12, 31)
    # Nineteen digits keep amounts whole.
    limits = {(r.metric, r.tier): r.limit_value for r in
              rfm_limits.rfm_tier_limits(star, digits=19).where("day = DATE '2020-12-31'").collect()}

    def tier(metric: str, value: int) -> int:
        sign = -1 if metric == "recency" else 1
        return next((t for t in (1, 2, 3) if (metric, t) in limits and sign * value >= sign * limits[metric, t]), 4)

    scores = {r.customer_id: r.score for r in rfm.rfm_scores(star, as_of=last).collect()}
    found = {r.customer_id: "".join(str(tier(m, r[m] or 0)) for m in ("recency", "frequency", "monetary"))
             for r in rfm.rfm_metrics(star, as_of=last).collect()}
    assert found == scores and len(set(scores.values())) > 20


def test_summaries_of_days_add_up(spark):
    """Made-up payments: the second day moves one customer up and brings another."""
    star = make_star(spark, [fact(1, 7, "2019-01-01 10:00:00", 3, charged_amount=12345), fact(2, 7, "2019-01-02 10:00:00", 3, charged_amount=5),
                             fact(2, 7, "2019-01-03 10:00:00", 3, charged_amount=None), fact(3, 8, "2019-01-02 11:00:00", 3, charged_amount=99)])
    moves = rfm_limits.daily_moves(rfm.successes_of_category(star, "Billing", [2019])).where("metric <> 'recency'").collect()
    first = 17897  # 2019-01-01
    assert {(r.metric, r.level, r.day - first): r.moved for r in moves} == {
        ("frequency", 1, 0): 1, ("frequency", 2, 1): 1, ("monetary", 12300, 0): 1, ("monetary", 99, 1): 1}
    limits = rfm_limits.rfm_tier_limits(star, years=[2019]).where("day = DATE '2019-12-31'").collect()
    assert {(r.metric, r.tier): r.limit_value for r in limits} == {("recency", 1): 362, ("frequency", 1): 2, ("monetary", 1): 12300}
    assert rfm_limits.rfm_tier_limits(make_star(spark)).collect() == []
