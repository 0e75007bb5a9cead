"""Customer and monthly KPIs, shares of a total and rankings.

Totals that sit beside every row (a year's count, a month's total) are
one-row or few-row aggregates joined back by broadcast, whose size is fixed
by the number of periods rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import (
    exact_sum,
    is_failure,
    is_success,
    label_is,
    month_of,
    percent_text,
    year_of,
)
from paylens.functions.sql_text import SUCCESS_STATUS_IDS, key, pct
from paylens.operators.lookup import (
    canonical_labels,
    keys_with_label,
    successful_by_description,
    with_labels,
)
from paylens.operators.ranking import rank_within
from paylens.sources.star import FACT_COLUMNS, Star

DEDUP_KEY = ["transaction_id", "transaction_time", "scenario_id", "status_id"]


def customer_spend(star: Star, year: int = 2019) -> DataFrame:
    """Successful transactions and exact amount spent per customer in one
    year's table, busiest customers first."""
    rows = successful_by_description(star.fact(year), star.status)
    return (rows.groupBy("customer_id")
                .agg(F.count("transaction_id").alias("number_trans"),
                     exact_sum().alias("spent_money"))
                .orderBy(F.col("number_trans").desc()))


CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, count(transaction_id) AS number_trans,
       CAST(sum(charged_amount) AS DECIMAL(38,2)) AS spent_money
FROM fact_transaction_2019 WHERE status_id IN {SUCCESS_STATUS_IDS}
GROUP BY customer_id ORDER BY number_trans DESC
"""


def monthly_activity(star: Star, year: int = 2019) -> DataFrame:
    """Successful transactions and distinct successful customers per month."""
    rows = successful_by_description(star.fact(year), star.status)
    return (rows.groupBy(month_of().alias("month"))
                .agg(F.count("transaction_id").alias("number_trans"),
                     F.count_distinct("customer_id").alias("number_cus"))
                .orderBy("month"))


MONTHLY_ACTIVITY_SQL = f"""
SELECT CAST(month(transaction_time) AS INTEGER) AS month,
       count(transaction_id) AS number_trans, count(DISTINCT customer_id) AS number_cus
FROM fact_transaction_2019 WHERE status_id IN {SUCCESS_STATUS_IDS}
GROUP BY 1 ORDER BY 1
"""


def monthly_share_of_year(star: Star, year: int = 2019) -> DataFrame:
    """Each month's successful transactions and customer rows over the
    year's transactions and distinct customers of any status.

    ``number_cus`` counts rows while its denominator counts distinct
    customers, so that share can pass 100%; see
    :func:`monthly_share_distinct_customers` for the like-for-like version.
    """
    success = (keys_with_label(star.status, "status_id", "status_description", "Success")
               .distinct().withColumn("_success", F.lit(True)))
    rows = star.fact(year).join(success, "status_id", "left")
    return _shares_of_year(rows.groupBy("customer_id", month_of().alias("month")).agg(
        F.count(F.when(F.col("_success"), F.col("transaction_id"))).alias("number_trans"),
        F.count(F.when(F.col("_success"), F.col("customer_id"))).alias("number_cus"),
        F.count("transaction_id").alias("_trans")))


def _shares_of_year(active: DataFrame) -> DataFrame:
    """Monthly counts and their shares of the year's ``_trans`` and distinct
    customers, from one row per customer and active month.

    The year's totals come from the same rows, so the facts are read once.
    """
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("month")) == 1
    monthly = (active.withColumn("_first", first & F.col("customer_id").isNotNull())
               .groupBy("month")
               .agg(F.sum("number_trans").alias("number_trans"), F.sum("number_cus").alias("number_cus"),
                    F.sum("_trans").alias("_trans"), F.count_if("_first").alias("_customers")))
    # Twelve rows at most.
    year = Window.partitionBy()
    return (monthly.withColumns({c: F.sum(c).over(year) for c in ("_trans", "_customers")})
            .where("number_trans > 0")
            .select("month", "number_trans", "number_cus",
                    percent_text("number_trans", "_trans").alias("percentage_trans"),
                    percent_text("number_cus", "_customers").alias("percentage_customer")))


MONTHLY_SHARE_OF_YEAR_SQL = f"""
WITH m AS (
  SELECT CAST(month(transaction_time) AS INTEGER) AS month,
         count(transaction_id) AS number_trans, count(customer_id) AS number_cus
  FROM fact_transaction_2019 WHERE status_id IN {SUCCESS_STATUS_IDS} GROUP BY 1),
t AS (SELECT count(transaction_id) AS tt, count(DISTINCT customer_id) AS tc FROM fact_transaction_2019)
SELECT month, number_trans, number_cus,
       {pct('number_trans', 'tt')} AS percentage_trans,
       {pct('number_cus', 'tc')} AS percentage_customer
FROM m, t
"""


def monthly_share_distinct_customers(star: Star, year: int = 2019) -> DataFrame:
    """Each month's successful transactions and distinct successful
    customers over the year's successful totals."""
    rows = successful_by_description(star.fact(year), star.status)
    return _shares_of_year(
        rows.groupBy("customer_id", month_of().alias("month"))
        .agg(F.count("transaction_id").alias("number_trans"))
        .withColumns({"number_cus": F.col("customer_id").isNotNull().cast("int"), "_trans": F.col("number_trans")}))


MONTHLY_SHARE_DISTINCT_CUSTOMERS_SQL = f"""
WITH s AS (SELECT * FROM fact_transaction_2019 WHERE status_id IN {SUCCESS_STATUS_IDS}),
m AS (SELECT CAST(month(transaction_time) AS INTEGER) AS month, count(transaction_id) AS number_trans,
             count(DISTINCT customer_id) AS number_cus FROM s GROUP BY 1),
t AS (SELECT count(transaction_id) AS tt, count(DISTINCT customer_id) AS tc FROM s)
SELECT month, number_trans, number_cus, {pct('number_trans', 'tt')} AS percentage_trans,
       {pct('number_cus', 'tc')} AS percentage_customer FROM m, t
"""


def transaction_type_share(star: Star, year: int = 2019, months: tuple[int, ...] = (1, 2, 3),
                           known_total: bool = False) -> DataFrame:
    """Successful transactions per transaction type in the given months and
    each type's share of the total.

    By default the total also counts transactions whose scenario is unknown
    or NULL, so shares may sum below 100%; ``known_total`` counts only
    transactions with a known scenario.
    """
    period = star.fact(year).where(month_of().isin(list(months)) & is_success())
    types = canonical_labels(star.scenario, "scenario_id", ["transaction_type"]).withColumn("_known", F.lit(True))
    counts = (period.join(types, "scenario_id", "left").groupBy("_known", "transaction_type")
              .agg(F.count("transaction_id").alias("number_trans")))
    if known_total:
        counts = counts.where("_known")
    # One row per type: a window over all of them is cheap and spares a second scan.
    return (counts.withColumn("total_trans", F.sum("number_trans").over(Window.partitionBy()))
            .where("_known").drop("_known")
            .withColumn("percentage", percent_text("number_trans", "total_trans"))
            .orderBy(F.col("number_trans").desc()))


def transaction_type_share_known_total(star: Star, year: int = 2019,
                                       months: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Type shares over transactions with a known scenario; they sum to 100%."""
    return transaction_type_share(star, year, months, known_total=True)


_TYPE_SHARE_SQL = """
WITH q AS (SELECT * FROM fact_transaction_2019
           WHERE month(transaction_time) IN (1, 2, 3) AND status_id = 1),
k AS (SELECT q.transaction_id, s.transaction_type, {key_type} AS tkey
      FROM q JOIN dim_scenario s ON s.scenario_id = q.scenario_id),
c AS (SELECT min(transaction_type) AS transaction_type, count(transaction_id) AS number_trans
      FROM k GROUP BY tkey),
t AS (SELECT count(transaction_id) AS total_trans FROM {total_from})
SELECT transaction_type, number_trans, total_trans, {pct} AS percentage
FROM c, t ORDER BY number_trans DESC
"""
TRANSACTION_TYPE_SHARE_SQL = _TYPE_SHARE_SQL.format(
    key_type=key("s.transaction_type"), total_from="q", pct=pct("number_trans", "total_trans"))
TRANSACTION_TYPE_SHARE_KNOWN_TOTAL_SQL = _TYPE_SHARE_SQL.format(
    key_type=key("s.transaction_type"), total_from="k", pct=pct("number_trans", "total_trans"))


def category_monthly_amount_share(star: Star, category: str = "Telco",
                                  year: int = 2019) -> DataFrame:
    """Monthly successful transactions and amount of one category, and each
    month's share of the category's yearly amount."""
    rows = star.fact(year).where(is_success()).join(
        keys_with_label(star.scenario, "scenario_id", "category", category),
        "scenario_id", "left_semi")
    monthly = (rows.groupBy(month_of().alias("month"))
               .agg(F.count("transaction_id").alias("number_trans_month"),
                    exact_sum().alias("total_amount_month")))
    # At most twelve rows: a window over all of them is cheap.
    year_total = F.sum("total_amount_month").over(Window.partitionBy()).cast("decimal(38,2)")
    return (monthly.withColumn("amount_year", year_total)
            .withColumn("pct_amount", percent_text("total_amount_month", "amount_year")))


CATEGORY_MONTHLY_AMOUNT_SHARE_SQL = f"""
WITH r AS (SELECT f.* FROM fact_transaction_2019 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE f.status_id = 1 AND {key('s.category')} = 'telco'),
m AS (SELECT CAST(month(transaction_time) AS INTEGER) AS month, count(transaction_id) AS number_trans_month,
             CAST(sum(charged_amount) AS DECIMAL(38,2)) AS total_amount_month FROM r GROUP BY 1),
y AS (SELECT CAST(sum(charged_amount) AS DECIMAL(38,2)) AS amount_year FROM r)
SELECT month, number_trans_month, total_amount_month, amount_year,
       {pct('total_amount_month', 'amount_year')} AS pct_amount FROM m, y
"""


def top_failure_months(star: Star, k: int = 3, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """The k months with the most failed transactions in each calendar year,
    ties kept, over rows de-duplicated on id, time, scenario and status."""
    failed = (star.facts(years, DEDUP_KEY).where(is_failure()).distinct())
    monthly = (failed.groupBy(year_of().alias("year"), month_of().alias("month"))
               .agg(F.count("transaction_id").alias("number_failed_trans")))
    return rank_within(monthly, ["year"], "number_failed_trans", k, "rank_column")


TOP_FAILURE_MONTHS_SQL = """
WITH f AS (SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2019
           UNION SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2020),
m AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
             count(transaction_id) AS number_failed_trans
      FROM f WHERE status_id <> 1 GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY number_failed_trans DESC) AS INTEGER) AS rank_column FROM m)
SELECT * FROM r WHERE rank_column <= 3
"""


def top_spenders_by_month(star: Star, category: str = "Telco", year: int = 2019,
                          k: int = 3) -> DataFrame:
    """The k customers with the largest successful spend in a category in
    each month, ties kept."""
    rows = star.fact(year).where(is_success()).join(
        keys_with_label(star.scenario, "scenario_id", "category", category),
        "scenario_id", "left_semi")
    spend = (rows.groupBy(month_of().alias("month"), "customer_id")
             .agg(exact_sum().alias("total_amount_month")))
    return (rank_within(spend, ["month"], "total_amount_month", k, "rank_month")
            .orderBy("month", "rank_month"))


TOP_SPENDERS_BY_MONTH_SQL = f"""
WITH m AS (SELECT CAST(month(f.transaction_time) AS INTEGER) AS month, f.customer_id,
                  CAST(sum(f.charged_amount) AS DECIMAL(38,2)) AS total_amount_month
           FROM fact_transaction_2019 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE f.status_id = 1 AND {key('s.category')} = 'telco' GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_amount_month DESC NULLS LAST) AS INTEGER) AS rank_month FROM m)
SELECT * FROM r WHERE rank_month <= 3 ORDER BY month, rank_month
"""


def top_spenders_by_month_all_categories(star: Star, k: int = 3,
                                         years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Top-k customers by successful spend per category and month of every
    year, ties kept; repeats count."""
    categories = canonical_labels(star.scenario, "scenario_id", ["category"])
    rows = star.facts(years).where(is_success()).join(categories, "scenario_id")
    spend = (rows.groupBy("category", year_of().alias("year"), month_of().alias("month"),
                          "customer_id")
             .agg(exact_sum().alias("total_amount_month")))
    return rank_within(spend, ["category", "year", "month"], "total_amount_month", k,
                       "rank_month")


TOP_SPENDERS_BY_MONTH_ALL_CATEGORIES_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020),
c AS (SELECT {key('s.category')} AS ck, min(s.category) OVER (PARTITION BY {key('s.category')}) AS category,
             s.scenario_id FROM dim_scenario s),
m AS (SELECT c.ck, any_value(c.category) AS category, CAST(year(f.transaction_time) AS INTEGER) AS year,
             CAST(month(f.transaction_time) AS INTEGER) AS month, f.customer_id,
             CAST(sum(f.charged_amount) AS DECIMAL(38,2)) AS total_amount_month
      FROM f JOIN c ON c.scenario_id = f.scenario_id WHERE f.status_id = 1 GROUP BY c.ck, 3, 4, 5),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY ck, year, month ORDER BY total_amount_month DESC NULLS LAST) AS INTEGER) AS rank_month FROM m)
SELECT category, year, month, customer_id, total_amount_month, rank_month FROM r WHERE rank_month <= 3
"""


def _active_customers_by_month(star: Star, category: str, years: tuple[int, ...]) -> DataFrame:
    # Exact repeated rows cannot change a distinct count, so the rows are not
    # de-duplicated first; that saves a shuffle of every fact row.
    rows = star.facts(years, ["customer_id", "scenario_id", "status_id", "transaction_time"]) \
        .where(is_success()).join(
            keys_with_label(star.scenario, "scenario_id", "category", category),
            "scenario_id", "left_semi")
    return (rows.groupBy(year_of().alias("year"), month_of().alias("month"))
            .agg(F.count_distinct("customer_id").alias("number_customers")))


def yoy_active_customers(star: Star, category: str = "Telco",
                         years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Distinct successful customers of a category per month, the value
    twelve rows earlier and their ratio.

    The comparison is positional: a month with no row shifts every later
    comparison. :func:`yoy_active_customers_growth` aligns by calendar.
    """
    monthly = _active_customers_by_month(star, category, years)
    # One row per month: a window over all of them is cheap.
    previous = F.lag("number_customers", 12).over(Window.orderBy("year", "month"))
    return (monthly.withColumn("number_customer_last_year", previous)
            .withColumn("pct_different", percent_text("number_customers",
                                                      "number_customer_last_year"))
            .orderBy("year", "month"))


YOY_ACTIVE_CUSTOMERS_SQL = f"""
WITH m AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
         count(DISTINCT f.customer_id) AS number_customers
  FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
  JOIN dim_scenario s ON s.scenario_id = f.scenario_id
  WHERE {key('s.category')} = 'telco' AND f.status_id = 1 GROUP BY 1, 2),
l AS (SELECT *, lag(number_customers, 12) OVER (ORDER BY year, month) AS number_customer_last_year FROM m)
SELECT year, month, number_customers, number_customer_last_year,
       {pct('number_customers', 'number_customer_last_year')} AS pct_different
FROM l ORDER BY year, month
"""


def yoy_active_customers_growth(star: Star, category: str = "Telco",
                                years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Distinct successful customers per month against the same calendar
    month a year earlier, as a change: no change reads 0.00%."""
    monthly = _active_customers_by_month(star, category, years)
    earlier = monthly.select((F.col("year") + 1).alias("year"), "month",
                             F.col("number_customers").alias("number_customer_last_year"))
    return (monthly.join(earlier, ["year", "month"], "left")
            .withColumn("pct_change", percent_text(
                F.col("number_customers") - F.col("number_customer_last_year"),
                "number_customer_last_year"))
            .select("year", "month", "number_customers", "number_customer_last_year",
                    "pct_change")
            .orderBy("year", "month"))


YOY_ACTIVE_CUSTOMERS_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
         count(DISTINCT f.customer_id) AS number_customers
  FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  JOIN dim_scenario s ON s.scenario_id = f.scenario_id
  WHERE {key('s.category')} = 'telco' AND f.status_id = 1 GROUP BY 1, 2)
SELECT a.year, a.month, a.number_customers, b.number_customers AS number_customer_last_year,
       {pct('a.number_customers - b.number_customers', 'b.number_customers')} AS pct_change
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month ORDER BY 1, 2
"""


def payment_method_share(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Successful transactions and amount per payment method and table year,
    with each method's share of the year's successful transactions."""
    rows = star.facts(years, with_source_year=True).where(is_success())
    labelled = with_labels(rows, star.channel, "payment_channel_id", ["payment_method"])
    counts = (labelled.groupBy(F.col("source_year").alias("year"), "payment_method")
              .agg(F.count("transaction_id").alias("number_trans"),
                   exact_sum().alias("total_amount")))
    year_total = F.sum("number_trans").over(Window.partitionBy("year"))
    return counts.withColumn("trans_share", percent_text("number_trans", year_total))


PAYMENT_METHOD_SHARE_SQL = f"""
WITH f AS (SELECT *, 2019 AS year FROM fact_transaction_2019 UNION ALL
           SELECT *, 2020 AS year FROM fact_transaction_2020),
c AS (SELECT payment_channel_id, min(payment_method) OVER (PARTITION BY {key('payment_method')}) AS payment_method
      FROM dim_payment_channel),
g AS (SELECT CAST(f.year AS INTEGER) AS year, c.payment_method, count(f.transaction_id) AS number_trans,
             CAST(sum(f.charged_amount) AS DECIMAL(38,2)) AS total_amount
      FROM f LEFT JOIN c ON c.payment_channel_id = f.payment_channel_id
      WHERE f.status_id = 1 GROUP BY 1, 2)
SELECT *, {pct('number_trans', 'sum(number_trans) OVER (PARTITION BY year)')} AS trans_share FROM g
"""


def platform_monthly_share(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Each platform's successful transactions and customers per month, with
    its share of the month's successful transactions; rows repeated in all
    nine columns count once."""
    rows = star.facts(years).where(is_success()).dropDuplicates(FACT_COLUMNS)
    labelled = with_labels(rows, star.platform, "platform_id", ["payment_platform"])
    counts = (labelled.groupBy(year_of().alias("year"), month_of().alias("month"),
                               "payment_platform")
              .agg(F.count(F.lit(1)).alias("number_trans"),
                   F.count_distinct("customer_id").alias("number_customers")))
    month_total = F.sum("number_trans").over(Window.partitionBy("year", "month"))
    return counts.withColumn("trans_share", percent_text("number_trans", month_total))


_PLATFORM_CANONICAL = f"""p AS (SELECT platform_id,
      min(payment_platform) OVER (PARTITION BY {key('payment_platform')}) AS payment_platform
      FROM dim_platform)"""

PLATFORM_MONTHLY_SHARE_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
{_PLATFORM_CANONICAL},
g AS (SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
             p.payment_platform, count(*) AS number_trans, count(DISTINCT f.customer_id) AS number_customers
      FROM f LEFT JOIN p ON p.platform_id = f.platform_id WHERE f.status_id = 1 GROUP BY 1, 2, 3)
SELECT *, {pct('number_trans', 'sum(number_trans) OVER (PARTITION BY year, month)')} AS trans_share FROM g
"""


def monthly_failure_rate_by_platform(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Attempts with a known outcome, failures and failure rate per platform
    and month; rows repeated in all nine columns count once."""
    rows = star.facts(years).dropDuplicates(FACT_COLUMNS)
    labelled = with_labels(rows, star.platform, "platform_id", ["payment_platform"])
    counts = (labelled.groupBy(year_of().alias("year"), month_of().alias("month"),
                               "payment_platform")
              .agg(F.count("status_id").alias("attempts"),
                   F.count(F.when(is_failure(), F.lit(1))).alias("failed")))
    return counts.withColumn("failure_pct", percent_text("failed", "attempts"))


MONTHLY_FAILURE_RATE_BY_PLATFORM_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
{_PLATFORM_CANONICAL},
g AS (SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
             p.payment_platform, count(f.status_id) AS attempts,
             count(CASE WHEN f.status_id <> 1 THEN 1 END) AS failed
      FROM f LEFT JOIN p ON p.platform_id = f.platform_id GROUP BY 1, 2, 3)
SELECT *, {pct('failed', 'attempts')} AS failure_pct FROM g
"""


RECOVERY_KEY = ["customer_id", "scenario_id", "_day"]


def failed_payment_recovery(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Per month, failed attempts and those recovered: followed later on the
    same calendar day by a success of the same customer in the same
    scenario, with the recovery rate. Rows equal on customer, scenario, id,
    time and status count once.

    The latest success per (customer, scenario, day) is an aggregate that
    Spark combines map-side; each distinct failure is then joined to that
    one row of its key, so no customer's history is sorted and a busy key
    meets a single row (adaptive execution splits it if it is skewed).
    """
    cols = ["customer_id", "scenario_id", "transaction_id", "transaction_time", "status_id"]
    rows = star.facts(years, cols).withColumn("_day", F.to_date("transaction_time"))
    last_success = (rows.where(is_success()).groupBy(*RECOVERY_KEY)
                    .agg(F.max("transaction_time").alias("_last_success")))
    failures = rows.where(is_failure()).distinct()
    recovered = F.col("_last_success") > F.col("transaction_time")
    counts = (failures.join(last_success, RECOVERY_KEY, "left")
              .groupBy(year_of().alias("year"), month_of().alias("month"))
              .agg(F.count(F.lit(1)).alias("failed_attempts"),
                   F.count(F.when(recovered, F.lit(1))).alias("recovered_attempts")))
    return counts.withColumn("recovery_pct",
                             percent_text("recovered_attempts", "failed_attempts"))


FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH f AS (SELECT customer_id, scenario_id, transaction_id, transaction_time, status_id FROM fact_transaction_2019
           UNION
           SELECT customer_id, scenario_id, transaction_id, transaction_time, status_id FROM fact_transaction_2020),
s AS (SELECT customer_id, scenario_id, CAST(transaction_time AS DATE) AS d, max(transaction_time) AS last_success
      FROM f WHERE status_id = 1 GROUP BY 1, 2, 3),
g AS (SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
             count(*) AS failed_attempts,
             count(*) FILTER (WHERE s.last_success > f.transaction_time) AS recovered_attempts
      FROM f LEFT JOIN s ON s.customer_id = f.customer_id AND s.scenario_id = f.scenario_id
                        AND s.d = CAST(f.transaction_time AS DATE)
      WHERE f.status_id <> 1 GROUP BY 1, 2)
SELECT *, {pct('recovered_attempts', 'failed_attempts')} AS recovery_pct FROM g
"""


def status_breakdown_by_month(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Transactions per month and outcome, with each outcome's share of the
    month; rows de-duplicated on id, time, scenario and status."""
    rows = star.facts(years, DEDUP_KEY).distinct()
    counts = (rows.groupBy(year_of().alias("year"), month_of().alias("month"), "status_id")
              .agg(F.count(F.lit(1)).alias("number_trans")))
    month_total = F.sum("number_trans").over(Window.partitionBy("year", "month"))
    return (counts.join(star.status, "status_id", "left")
            .withColumn("share_of_month", percent_text("number_trans", month_total))
            .select("year", "month", "status_id", "status_description", "number_trans",
                    "share_of_month"))


STATUS_BREAKDOWN_BY_MONTH_SQL = f"""
WITH f AS (SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2019
           UNION SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2020),
g AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
             status_id, count(*) AS number_trans FROM f GROUP BY 1, 2, 3)
SELECT g.year, g.month, g.status_id, s.status_description, g.number_trans,
       {pct('g.number_trans', 'sum(g.number_trans) OVER (PARTITION BY g.year, g.month)')} AS share_of_month
FROM g LEFT JOIN dim_status s ON s.status_id = g.status_id
"""


def daily_transaction_counts(star: Star, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Attempts, successes, successful amount and successful customers per
    calendar date; rows repeated in all nine columns count once."""
    rows = star.facts(years).dropDuplicates(FACT_COLUMNS)
    ok = is_success()
    return (rows.groupBy(F.to_date("transaction_time").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(ok, F.lit(1))).alias("successes"),
                 exact_sum(F.when(ok, F.col("charged_amount"))).alias("success_amount"),
                 F.count_distinct(F.when(ok, F.col("customer_id"))).alias("success_customers")))


DAILY_TRANSACTION_COUNTS_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT CAST(transaction_time AS DATE) AS transaction_date, count(*) AS attempts,
       count(CASE WHEN status_id = 1 THEN 1 END) AS successes,
       CAST(sum(CASE WHEN status_id = 1 THEN charged_amount END) AS DECIMAL(38,2)) AS success_amount,
       count(DISTINCT CASE WHEN status_id = 1 THEN customer_id END) AS success_customers
FROM f GROUP BY 1
"""


def top_customers_overall(star: Star, k: int = 100,
                          years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """The k customers with the largest successful spend, ties kept;
    customers whose amounts are all NULL are left out."""
    spend = (star.facts(years, ["customer_id", "status_id", "charged_amount", "transaction_id"])
             .where(is_success())
             .groupBy("customer_id")
             .agg(exact_sum().alias("total_amount"),
                  F.count("transaction_id").alias("number_trans"))
             .where(F.col("total_amount").isNotNull()))
    # Only the customers at or above the k-th amount are ranked together.
    least = spend.orderBy(F.desc("total_amount")).limit(k).agg(F.min("total_amount").alias("_least"))
    top = spend.join(F.broadcast(least), F.col("total_amount") >= F.col("_least"))
    return (rank_within(top, [], "total_amount", k, "spend_rank")
            .select("customer_id", "total_amount", "number_trans", "spend_rank")
            .orderBy("spend_rank", "customer_id"))


TOP_CUSTOMERS_OVERALL_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020),
g AS (SELECT customer_id, CAST(sum(charged_amount) AS DECIMAL(38,2)) AS total_amount,
             count(transaction_id) AS number_trans FROM f WHERE status_id = 1 GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS spend_rank
      FROM g WHERE total_amount IS NOT NULL)
SELECT * FROM r WHERE spend_rank <= 100 ORDER BY spend_rank
"""


def top_failure_reasons_by_category(star: Star, k: int = 3,
                                    years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """The k most frequent failure reasons per category and calendar year,
    ties kept; rows de-duplicated on id, time, scenario and status."""
    failed = star.facts(years, DEDUP_KEY).where(is_failure()).distinct()
    labelled = with_labels(failed, star.scenario, "scenario_id", ["category"])
    counts = (labelled.groupBy(year_of().alias("year"), "category", "status_id")
              .agg(F.count(F.lit(1)).alias("number_failed")))
    top = rank_within(counts, ["year", "category"], "number_failed", k, "reason_rank")
    return (top.join(star.status, "status_id", "left")
            .select("year", "category", "status_id", "status_description", "number_failed",
                    "reason_rank"))


TOP_FAILURE_REASONS_BY_CATEGORY_SQL = f"""
WITH f AS (SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2019
           UNION SELECT transaction_id, transaction_time, scenario_id, status_id FROM fact_transaction_2020),
c AS (SELECT scenario_id, min(category) OVER (PARTITION BY {key('category')}) AS category FROM dim_scenario),
g AS (SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, c.category, f.status_id, count(*) AS number_failed
      FROM f LEFT JOIN c ON c.scenario_id = f.scenario_id WHERE f.status_id <> 1 GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, category ORDER BY number_failed DESC) AS INTEGER) AS reason_rank FROM g)
SELECT r.year, r.category, r.status_id, s.status_description, r.number_failed, r.reason_rank
FROM r LEFT JOIN dim_status s ON s.status_id = r.status_id WHERE reason_rank <= 3
"""
