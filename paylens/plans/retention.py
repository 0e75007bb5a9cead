"""Whether customers come back: after a first promotion, and in the next quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import (
    as_date,
    is_promotional,
    is_success,
    month_index,
    month_of,
    percent_text,
    year_of,
)
from paylens.functions.sql_text import key, pct, promotional
from paylens.operators.lookup import keys_with_label
from paylens.sources.star import Star


def promotion_acquired_customers(star: Star, sub_category: str = "Electricity", year: int = 2020,
                                 years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """New customers of a sub-category by whether they started with a promotion,
    and how many later paid without one.

    A customer starts with their earliest success in any of the tables. Three
    extreme times per customer decide everything, so no history is sorted.
    """
    time, promoted = F.col("transaction_time"), is_promotional()
    customers = (star.facts(years, ["customer_id", "scenario_id", "status_id", "promotion_id", "transaction_time"])
                 .where(is_success())
                 .join(keys_with_label(star.scenario, "scenario_id", "sub_category", sub_category),
                       "scenario_id", "left_semi")
                 .groupBy("customer_id")
                 .agg(F.min(time).alias("start"), F.min(F.when(promoted, time)).alias("promoted"),
                      F.max(F.when(~promoted, time)).alias("unpromoted"))
                 .where(year_of("start") == year))
    by_promotion = F.coalesce(F.col("promoted") == F.col("start"), F.lit(False))
    return (customers.groupBy(month_of("start").alias("month"), by_promotion.alias("acquired_by_promotion"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count(F.when(F.col("unpromoted") > F.col("start"), 1)).alias("returned_customers"))
            .withColumn("return_pct", percent_text("returned_customers", "new_customers")))


PROMOTION_ACQUIRED_CUSTOMERS_SQL = f"""
WITH r AS (SELECT f.customer_id, f.transaction_time AS t, {promotional('f.promotion_id')} AS promo
           FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
           WHERE f.status_id = 1 AND f.scenario_id IN
                 (SELECT scenario_id FROM dim_scenario WHERE {key('sub_category')} = 'electricity')),
s AS (SELECT customer_id, min(t) AS start FROM r GROUP BY 1 HAVING year(min(t)) = 2020),
c AS (SELECT s.customer_id, s.start, bool_or(r.promo AND r.t = s.start) AS acquired,
             bool_or(NOT r.promo AND r.t > s.start) AS returned FROM s JOIN r USING (customer_id) GROUP BY 1, 2)
SELECT CAST(month(start) AS INTEGER) AS month, acquired AS acquired_by_promotion, count(*) AS new_customers,
       count(*) FILTER (WHERE returned) AS returned_customers,
       {pct('count(*) FILTER (WHERE returned)', 'count(*)')} AS return_pct
FROM c GROUP BY 1, 2
"""

HABITS = ["weeks_silent", "active_months", "size", "seen_before"]
PRIOR_WEIGHT = 20


def customer_churn_scores(star: Star, cutoff: str = "2020-10-01", years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """The risk that a recently active customer has no success in the next quarter.

    Quarters are counted back from ``cutoff``, the first day of a month. A
    customer's habits in a quarter are the weeks since their last success, the
    months with one, the number of successes by powers of two and whether the
    quarter before had any. The risk is the share of earlier customers with the
    same habits who then stayed away, drawn towards the overall share where
    they were few; without earlier quarters it is 0.5. Nothing from the cutoff
    on enters it.
    """
    start = as_date(cutoff)
    quarter = F.floor((month_index() - month_index(start)) / 3).cast("int")
    per_quarter = (star.facts(years, ["customer_id", "status_id", "transaction_time"]).where(is_success())
                   .groupBy("customer_id", quarter.alias("quarter"))
                   .agg(F.max("transaction_time").alias("last"), F.count(F.lit(1)).alias("n"),
                        F.bit_or(F.expr("shiftleft(1, month(transaction_time))")).alias("months")))
    in_order = Window.partitionBy("customer_id").orderBy("quarter")
    end = F.add_months(start, 3 * (F.col("quarter") + 1))
    habits = per_quarter.select(
        "customer_id", "quarter", F.floor(F.datediff(end, F.to_date("last")) / 7).alias("weeks_silent"),
        F.bit_count("months").alias("active_months"), F.floor(F.log2("n")).alias("size"),
        F.coalesce(F.lag("quarter").over(in_order) == F.col("quarter") - 1, F.lit(False)).alias("seen_before"),
        F.coalesce(F.lead("quarter").over(in_order) != F.col("quarter") + 1, F.lit(True)).alias("churned"))
    # The outcome of the last quarter before the cutoff lies behind it. There
    # are at most a few thousand different habits.
    known = (habits.where("quarter < -1").groupBy(*HABITS)
             .agg(F.count(F.lit(1)).alias("all"), F.count_if("churned").alias("gone")))
    overall = known.agg(F.coalesce(F.sum("gone") / F.sum("all"), F.lit(0.5)).alias("share"))
    risk = ((F.coalesce("gone", F.lit(0)) + PRIOR_WEIGHT * F.col("share"))
            / (F.coalesce("all", F.lit(0)) + PRIOR_WEIGHT))
    return (habits.where("quarter = -1").join(known, HABITS, "left").crossJoin(F.broadcast(overall))
            .select("customer_id", risk.alias("churn_probability"), "churned"))
