"""Promotion effectiveness.

A transaction is promotional when its promotion code is present and is not
'0' (trailing spaces ignored). The customer-level measures are written as
per-customer aggregates rather than ordered windows, so a customer with a
very large history is combined map-side instead of being sorted in one task:

* "a plain payment directly after a promotional one, in id order" holds
  exactly when the customer's lowest promotional id is below their highest
  plain id (any 0/1 sequence with a 1 somewhere before a 0 has an adjacent
  1 -> 0 step);
* "a plain payment later in time than the first promotional one" is the
  same comparison on times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import (
    exact_sum,
    is_promotional,
    is_success,
    label_key,
    percent_text,
    sunday_week,
)
from paylens.functions.sql_text import key, pct, promotional, sunday_week as sql_week
from paylens.operators.lookup import canonical_labels, keys_with_label
from paylens.sources.star import Star


def _successful_sub_category(star: Star, sub_category: str, year: int) -> DataFrame:
    return star.fact(year).where(is_success()).join(
        keys_with_label(star.scenario, "scenario_id", "sub_category", sub_category),
        "scenario_id", "left_semi")


def _weekly_share(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    return (rows.groupBy(*groups, sunday_week().alias("week_number"))
            .agg(F.count(F.when(is_promotional(), F.col("transaction_id")))
                 .alias("number_promotion_trans"),
                 F.count("transaction_id").alias("number_success_trans"))
            .withColumn("promotion_ratio",
                        percent_text("number_promotion_trans", "number_success_trans")))


def weekly_promotion_share(star: Star, sub_category: str = "Electricity",
                           year: int = 2020) -> DataFrame:
    """Per Sunday-start week, successful transactions of a sub-category with
    a promotion, all of them, and the promotional share."""
    rows = _successful_sub_category(star, sub_category, year)
    return _weekly_share(rows, []).orderBy("week_number")


WEEKLY_PROMOTION_SHARE_SQL = f"""
WITH e AS (SELECT f.* FROM fact_transaction_2020 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE {key('s.sub_category')} = 'electricity' AND f.status_id = 1)
SELECT {sql_week('transaction_time')} AS week_number,
       count(CASE WHEN {promotional()} THEN transaction_id END) AS number_promotion_trans,
       count(transaction_id) AS number_success_trans,
       {pct(f"count(CASE WHEN {promotional()} THEN transaction_id END)", 'count(transaction_id)')} AS promotion_ratio
FROM e GROUP BY 1 ORDER BY 1
"""


def subcategory_weekly_promotion_share(star: Star, year: int = 2020) -> DataFrame:
    """The weekly promotional share for every sub-category of known scenarios."""
    labels = canonical_labels(star.scenario, "scenario_id", ["sub_category"])
    rows = star.fact(year).where(is_success()).join(labels, "scenario_id")
    return _weekly_share(rows, ["sub_category"])


SUBCATEGORY_WEEKLY_PROMOTION_SHARE_SQL = f"""
WITH e AS (SELECT f.*, {key('s.sub_category')} AS sk FROM fact_transaction_2020 f
           JOIN dim_scenario s ON s.scenario_id = f.scenario_id WHERE f.status_id = 1),
n AS (SELECT {key('sub_category')} AS sk, min(sub_category) AS sub_category FROM dim_scenario GROUP BY 1),
g AS (SELECT sk, {sql_week('transaction_time')} AS week_number,
             count(CASE WHEN {promotional()} THEN transaction_id END) AS number_promotion_trans,
             count(transaction_id) AS number_success_trans FROM e GROUP BY 1, 2)
SELECT n.sub_category, g.week_number, g.number_promotion_trans, g.number_success_trans,
       {pct('g.number_promotion_trans', 'g.number_success_trans')} AS promotion_ratio
FROM g LEFT JOIN n ON n.sk IS NOT DISTINCT FROM g.sk
"""


def _customer_promotion_order(star: Star, sub_category: str, year: int, order: str) -> DataFrame:
    """Per customer: the least ``order`` value among promotional rows and the
    greatest among plain rows."""
    rows = _successful_sub_category(star, sub_category, year)
    promo = is_promotional()
    return (rows.groupBy("customer_id")
            .agg(F.min(F.when(promo, F.col(order))).alias("_first_promo"),
                 F.max(F.when(~promo, F.col(order))).alias("_last_plain")))


def promotion_conversion(star: Star, sub_category: str = "Electricity", year: int = 2020,
                         with_ratio: bool = False) -> DataFrame:
    """Customers with a plain payment directly after a promotional one in id
    order, and all customers with a promotional payment. Always one row."""
    per_customer = _customer_promotion_order(star, sub_category, year, "transaction_id")
    out = per_customer.agg(
        F.count(F.when(F.col("_first_promo") < F.col("_last_plain"), F.lit(1)))
        .alias("customer_make_non_promotion"),
        F.count("_first_promo").alias("total_promotion_customer"))
    if with_ratio:
        out = out.withColumn("conversion_pct", percent_text(
            "customer_make_non_promotion", "total_promotion_customer"))
    return out


def promotion_conversion_ratio(star: Star, sub_category: str = "Electricity",
                               year: int = 2020) -> DataFrame:
    """Promotion conversion with the converted share as percentage text."""
    return promotion_conversion(star, sub_category, year, with_ratio=True)


_CONVERSION_SQL = f"""
WITH paid AS (SELECT f.customer_id, {promotional('f.promotion_id')} AS promoted,
                     row_number() OVER (PARTITION BY f.customer_id
                                        ORDER BY f.transaction_id, NOT {promotional('f.promotion_id')} DESC) AS place
              FROM fact_transaction_2020 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
              WHERE {key('s.sub_category')} = 'electricity' AND f.status_id = 1),
r AS (SELECT (SELECT count(DISTINCT a.customer_id) FROM paid a JOIN paid b
              ON b.customer_id = a.customer_id AND b.place = a.place + 1 AND a.promoted AND NOT b.promoted)
             AS customer_make_non_promotion,
             (SELECT count(DISTINCT customer_id) FROM paid WHERE promoted) AS total_promotion_customer)
"""
PROMOTION_CONVERSION_SQL = _CONVERSION_SQL + "SELECT * FROM r"
PROMOTION_CONVERSION_RATIO_SQL = _CONVERSION_SQL + (
    f"SELECT *, {pct('customer_make_non_promotion', 'total_promotion_customer')} AS conversion_pct FROM r")


def promotion_followup_customers(star: Star, sub_category: str = "Electricity",
                                 year: int = 2020) -> DataFrame:
    """Customers with a promotional payment, how many of them later (in time)
    made a plain one, and that share. Always one row."""
    per_customer = _customer_promotion_order(star, sub_category, year, "transaction_time")
    return (per_customer.agg(
                F.count(F.when(F.col("_first_promo") < F.col("_last_plain"), F.lit(1)))
                .alias("converted_customers"),
                F.count("_first_promo").alias("total_promotion_customer"))
            .withColumn("conversion_pct",
                        percent_text("converted_customers", "total_promotion_customer")))


PROMOTION_FOLLOWUP_CUSTOMERS_SQL = f"""
WITH e AS (SELECT f.* FROM fact_transaction_2020 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE {key('s.sub_category')} = 'electricity' AND f.status_id = 1),
fp AS (SELECT customer_id, min(transaction_time) AS t FROM e WHERE {promotional()} GROUP BY 1),
r AS (SELECT count(DISTINCT fp.customer_id) FILTER (WHERE EXISTS (
             SELECT 1 FROM e WHERE e.customer_id = fp.customer_id AND NOT {promotional('e.promotion_id')}
             AND e.transaction_time > fp.t)) AS converted_customers,
             count(DISTINCT fp.customer_id) AS total_promotion_customer FROM fp)
SELECT *, {pct('converted_customers', 'total_promotion_customer')} AS conversion_pct FROM r
"""


def promotion_code_summary(star: Star, year: int = 2020) -> DataFrame:
    """Per promotion code: successful transactions, customers, amount and
    first and last use. Codes equal without case and trailing spaces are one
    code, shown by its least spelling without trailing spaces."""
    rows = star.fact(year).where(is_success() & is_promotional())
    # Rows are summed per stored code and customer first, in a hash aggregate.
    per_customer = rows.groupBy("promotion_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum().alias("amount"),
        F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"))
    return (per_customer.groupBy(label_key("promotion_id").alias("_code"))
            .agg(F.rtrim(F.min("promotion_id")).alias("promotion_id"),
                 F.sum("n").alias("number_trans"),
                 F.count_distinct("customer_id").alias("number_customers"),
                 F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
                 F.min("first").alias("first_time"),
                 F.max("last").alias("last_time"))
            .drop("_code"))


PROMOTION_CODE_SUMMARY_SQL = f"""
SELECT rtrim(min(promotion_id)) AS promotion_id, count(*) AS number_trans,
       count(DISTINCT customer_id) AS number_customers,
       CAST(sum(charged_amount) AS DECIMAL(38,2)) AS total_amount,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM fact_transaction_2020 WHERE status_id = 1 AND {promotional()}
GROUP BY {key('promotion_id')}
"""
