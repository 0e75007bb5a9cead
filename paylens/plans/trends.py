"""Time series and pivots of successful transactions.

The trend jobs count each transaction once per distinct (transaction_id,
transaction_time, scenario_id, status_id), across both yearly tables. The
status and scenario filters use only those columns, so they run before the
de-duplication and only matching rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import (
    exact_sum,
    is_success,
    label_is,
    label_key,
    month_of,
    normalise_label,
    percent_text,
    year_of,
)
from paylens.functions.sql_text import key, pct
from paylens.operators.lookup import canonical_labels, keys_with_label
from paylens.sources.star import FACT_COLUMNS, Star

DEDUP_KEY = ["transaction_id", "transaction_time", "scenario_id", "status_id"]
BILLING_SUB_CATEGORIES = ("Electricity", "Internet", "Water")


def _successful_category_rows(star: Star, category: str, years: Sequence[int]) -> DataFrame:
    rows = star.facts(years, DEDUP_KEY).where(is_success())
    return (rows.join(keys_with_label(star.scenario, "scenario_id", "category", category),
                      "scenario_id", "left_semi")
            .distinct())


def monthly_trend(star: Star, category: str = "Billing",
                  years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Successful transactions of a category per calendar month."""
    rows = _successful_category_rows(star, category, years)
    return (rows.groupBy(year_of().alias("year"), month_of().alias("month"))
            .agg(F.count("transaction_id").alias("number_trans"))
            .orderBy("year", "month"))


_BILLING_ROWS_SQL = f"""f AS (
  SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2019
  UNION SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2020),
b AS (SELECT f.*, s.sub_category, {key('s.sub_category')} AS sk FROM f
      JOIN (SELECT scenario_id, min(sub_category) OVER (PARTITION BY {key('sub_category')}) AS sub_category
            FROM dim_scenario WHERE {key('category')} = 'billing') s ON s.scenario_id = f.scenario_id
      WHERE f.status_id = 1)"""

MONTHLY_TREND_SQL = f"""
WITH {_BILLING_ROWS_SQL}
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       count(transaction_id) AS number_trans FROM b GROUP BY 1, 2 ORDER BY 1, 2
"""


def _sub_category_counts(star: Star, category: str, years: Sequence[int]) -> DataFrame:
    rows = _successful_category_rows(star, category, years)
    # Spellings used in other categories only are not shown.
    labels = canonical_labels(star.scenario.where(label_is("category", category)), "scenario_id", ["sub_category"])
    return (rows.join(labels, "scenario_id")
            .groupBy(year_of().alias("year"), month_of().alias("month"), "sub_category")
            .agg(F.count("transaction_id").alias("number_trans")))


def subcategory_trend(star: Star, category: str = "Billing",
                      years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Successful transactions of a category per month and sub-category."""
    return _sub_category_counts(star, category, years).orderBy("year", "month")


SUBCATEGORY_TREND_SQL = f"""
WITH {_BILLING_ROWS_SQL}
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       min(sub_category) AS sub_category, count(transaction_id) AS number_trans
FROM b GROUP BY 1, 2, sk ORDER BY 1, 2
"""


def subcategory_pivot(star: Star, category: str = "Billing",
                      values: Sequence[str] = BILLING_SUB_CATEGORIES,
                      years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Monthly successful counts with one column per listed sub-category.

    A month keeps its row even when all its rows belong to unlisted
    sub-categories; a listed sub-category absent from a month is NULL.
    """
    counts = _sub_category_counts(star, category, years)
    keys = [normalise_label(v) for v in values]
    wide = (counts.withColumn("_key", label_key("sub_category"))
            .groupBy("year", "month")
            .pivot("_key", keys)
            .agg(F.sum("number_trans")))
    return (wide.select("year", "month",
                        *[F.col(f"`{k}`").cast("bigint").alias(v) for k, v in zip(keys, values)])
            .orderBy("year", "month"))


SUBCATEGORY_PIVOT_SQL = f"""
WITH {_BILLING_ROWS_SQL}
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       CAST(sum(CASE WHEN sk = 'electricity' THEN 1 END) AS BIGINT) AS Electricity,
       CAST(sum(CASE WHEN sk = 'internet' THEN 1 END) AS BIGINT) AS Internet,
       CAST(sum(CASE WHEN sk = 'water' THEN 1 END) AS BIGINT) AS Water
FROM b GROUP BY 1, 2 ORDER BY 1, 2
"""

SHARE_COLUMNS = ("elec_pct", "internet_pct", "water_pct")


def subcategory_mix(star: Star, category: str = "Billing",
                    values: Sequence[str] = BILLING_SUB_CATEGORIES,
                    years: Sequence[int] = (2019, 2020), fill_zero: bool = False) -> DataFrame:
    """The sub-category pivot plus the total of the listed columns and each
    one's share of it.

    By default one empty cell makes the month's total and all its shares
    NULL; ``fill_zero`` counts an empty cell as 0 instead.
    """
    wide = subcategory_pivot(star, category, values, years)
    if fill_zero:
        wide = wide.fillna(0, subset=list(values))
    total = sum((F.col(v) for v in values[1:]), F.col(values[0]))
    out = wide.withColumn("total_trans_month", total.cast("bigint"))
    share_names = SHARE_COLUMNS if len(values) == 3 else tuple(f"{v}_pct" for v in values)
    for v, name in zip(values, share_names):
        out = out.withColumn(name, percent_text(v, "total_trans_month"))
    return out.orderBy("year", "month")


def subcategory_mix_fill_zero(star: Star, category: str = "Billing",
                              values: Sequence[str] = BILLING_SUB_CATEGORIES,
                              years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """The sub-category mix with empty cells counted as 0."""
    return subcategory_mix(star, category, values, years, fill_zero=True)


_MIX_SQL = """
WITH {rows},
p AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       CAST({agg}(CASE WHEN sk = 'electricity' THEN 1 ELSE {other} END) AS BIGINT) AS Electricity,
       CAST({agg}(CASE WHEN sk = 'internet' THEN 1 ELSE {other} END) AS BIGINT) AS Internet,
       CAST({agg}(CASE WHEN sk = 'water' THEN 1 ELSE {other} END) AS BIGINT) AS Water
      FROM b GROUP BY 1, 2),
t AS (SELECT *, Electricity + Internet + Water AS total_trans_month FROM p)
SELECT *, {e} AS elec_pct, {i} AS internet_pct, {w} AS water_pct FROM t ORDER BY 1, 2
"""
SUBCATEGORY_MIX_SQL = _MIX_SQL.format(
    rows=_BILLING_ROWS_SQL, agg="sum", other="NULL",
    e=pct("Electricity", "total_trans_month"), i=pct("Internet", "total_trans_month"),
    w=pct("Water", "total_trans_month"))
SUBCATEGORY_MIX_FILL_ZERO_SQL = _MIX_SQL.format(
    rows=_BILLING_ROWS_SQL, agg="sum", other="0",
    e=pct("Electricity", "total_trans_month"), i=pct("Internet", "total_trans_month"),
    w=pct("Water", "total_trans_month"))


def category_monthly_trend(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Successful transactions, amount and customers per category and month;
    rows repeated in all nine columns count once."""
    categories = canonical_labels(star.scenario, "scenario_id", ["category"])
    rows = (star.facts(years).where(is_success()).dropDuplicates(FACT_COLUMNS)
            .join(categories, "scenario_id"))
    return (rows.groupBy(year_of().alias("year"), month_of().alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("number_trans"),
                 exact_sum().alias("total_amount"),
                 F.count_distinct("customer_id").alias("number_customers")))


_CATEGORY_SQL = f"""c AS (SELECT scenario_id, {key('category')} AS ck FROM dim_scenario),
cn AS (SELECT {key('category')} AS ck, min(category) AS category FROM dim_scenario GROUP BY 1)"""

CATEGORY_MONTHLY_TREND_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
{_CATEGORY_SQL},
g AS (SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
             c.ck, count(*) AS number_trans, CAST(sum(f.charged_amount) AS DECIMAL(38,2)) AS total_amount,
             count(DISTINCT f.customer_id) AS number_customers
      FROM f JOIN c ON c.scenario_id = f.scenario_id WHERE f.status_id = 1 GROUP BY 1, 2, 3)
SELECT g.year, g.month, cn.category, g.number_trans, g.total_amount, g.number_customers
FROM g LEFT JOIN cn ON cn.ck IS NOT DISTINCT FROM g.ck
"""


def approx_monthly_active_customers(star: Star, years: Sequence[int] = (2019, 2020),
                                    relative_sd: float = 0.01) -> DataFrame:
    """Successful rows and an estimate of distinct customers per category
    and month, for dashboards that refresh often.

    The estimate is a HyperLogLog++ sketch with about 1% standard error; it
    is merged map-side and never shuffles customer ids.
    """
    categories = canonical_labels(star.scenario, "scenario_id", ["category"])
    rows = (star.facts(years, ["customer_id", "scenario_id", "status_id", "transaction_time"])
            .where(is_success()).join(categories, "scenario_id"))
    return (rows.groupBy(year_of().alias("year"), month_of().alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("number_trans"),
                 F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers")))
