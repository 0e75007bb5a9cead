"""Cohort retention of successful customers.

Within one yearly table a period is the calendar month; across years it is
a month index (months since January of the first year), so offsets can
cross the year boundary. A customer's cohort is their first active period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import (
    AMOUNT_TYPE,
    exact_sum,
    index_month,
    index_year,
    is_success,
    month_index,
    month_of,
    percent_text,
    year_of,
)
from paylens.functions.sql_text import key, pct
from paylens.operators.cohorts import active_periods, retention_cells
from paylens.operators.lookup import canonical_labels, keys_with_label
from paylens.sources.star import FACT_COLUMNS, Star

ACTIVITY_COLUMNS = ["customer_id", "scenario_id", "status_id", "transaction_time"]


def _sub_category_activity(star: Star, sub_category: str, years: Sequence[int]) -> DataFrame:
    rows = star.facts(years, ACTIVITY_COLUMNS).where(is_success())
    return rows.join(keys_with_label(star.scenario, "scenario_id", "sub_category", sub_category),
                     "scenario_id", "left_semi")


def cohort_retention_matrix(star: Star, sub_category: str = "Telco Card",
                            year: int = 2019) -> DataFrame:
    """Retention of every monthly cohort of one year at each later month of
    that year, in long form."""
    cells = retention_cells(_sub_category_activity(star, sub_category, [year]), month_of())
    return cells.select(
        F.col("cohort").alias("acquisition_month"),
        F.col("offset").alias("subsequent_month"),
        "number_retained_customers", "original_customers", "pct")


_TELCO_CARD_2019_SQL = f"""a AS (
  SELECT DISTINCT f.customer_id, CAST(month(f.transaction_time) AS INTEGER) AS m
  FROM fact_transaction_2019 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
  WHERE {key('s.sub_category')} = 'telco card' AND f.status_id = 1),
fm AS (SELECT customer_id, min(m) AS first_month FROM a GROUP BY 1),
cells AS (SELECT fm.first_month AS acquisition_month, a.m - fm.first_month AS subsequent_month,
                 count(DISTINCT a.customer_id) AS number_retained_customers
          FROM a JOIN fm USING (customer_id) GROUP BY 1, 2),
ret AS (SELECT c.*, o.number_retained_customers AS original_customers,
               {pct('c.number_retained_customers', 'o.number_retained_customers')} AS pct
        FROM cells c JOIN cells o ON o.acquisition_month = c.acquisition_month AND o.subsequent_month = 0)"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {_TELCO_CARD_2019_SQL}
SELECT CAST(acquisition_month AS INTEGER) AS acquisition_month, CAST(subsequent_month AS INTEGER) AS subsequent_month,
       number_retained_customers, original_customers, pct FROM ret
"""


def cohort_retained_customers(star: Star, sub_category: str = "Telco Card", year: int = 2019,
                              cohort_month: int = 1) -> DataFrame:
    """Active customers of one monthly cohort at each later month."""
    cells = cohort_retention_matrix(star, sub_category, year)
    return (cells.where(F.col("acquisition_month") == cohort_month)
            .select("subsequent_month", "number_retained_customers")
            .orderBy("subsequent_month"))


COHORT_RETAINED_CUSTOMERS_SQL = f"""
WITH {_TELCO_CARD_2019_SQL}
SELECT CAST(subsequent_month AS INTEGER) AS subsequent_month, number_retained_customers
FROM ret WHERE acquisition_month = 1 ORDER BY 1
"""


def cohort_retention_curve(star: Star, sub_category: str = "Telco Card", year: int = 2019,
                           cohort_month: int = 1) -> DataFrame:
    """One cohort's retained customers by offset, with the cohort size and
    the retained share."""
    cells = cohort_retention_matrix(star, sub_category, year)
    return (cells.where(F.col("acquisition_month") == cohort_month)
            .select("subsequent_month", "number_retained_customers", "original_customers",
                    F.col("pct").alias("pct_retained"))
            .orderBy("subsequent_month"))


COHORT_RETENTION_CURVE_SQL = f"""
WITH {_TELCO_CARD_2019_SQL}
SELECT CAST(subsequent_month AS INTEGER) AS subsequent_month, number_retained_customers,
       original_customers, pct AS pct_retained
FROM ret WHERE acquisition_month = 1 ORDER BY 1
"""


def cohort_retention_heatmap(star: Star, sub_category: str = "Telco Card",
                             year: int = 2019) -> DataFrame:
    """The retention matrix made wide: one row per cohort, one percentage
    column per month offset 0 to 11. Empty and future cells are NULL."""
    cells = cohort_retention_matrix(star, sub_category, year)
    offsets = list(range(12))
    return (cells.groupBy("acquisition_month", "original_customers")
            .pivot("subsequent_month", offsets)
            .agg(F.max("pct"))
            .orderBy("acquisition_month"))


COHORT_RETENTION_HEATMAP_SQL = f"""
WITH {_TELCO_CARD_2019_SQL}
SELECT CAST(acquisition_month AS INTEGER) AS acquisition_month, original_customers,
""" + ",\n".join(
    f"  max(CASE WHEN subsequent_month = {i} THEN pct END) AS \"{i}\"" for i in range(12)
) + "\nFROM ret GROUP BY 1, 2 ORDER BY 1\n"


def cohort_retention_two_years(star: Star, sub_category: str = "Telco Card",
                               years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Monthly cohorts over several years, with offsets that cross the year
    boundary."""
    base = min(years)
    cells = retention_cells(_sub_category_activity(star, sub_category, years),
                            month_index(base_year=base))
    return cells.select(
        index_year("cohort", base).alias("cohort_year"),
        index_month("cohort").alias("cohort_month"),
        F.col("offset").alias("subsequent_month"),
        "number_retained_customers", "original_customers", "pct")


_TELCO_CARD_TWO_YEARS_SQL = f"""a AS (
  SELECT DISTINCT f.customer_id,
         CAST(12 * (year(f.transaction_time) - 2019) + month(f.transaction_time) - 1 AS INTEGER) AS m
  FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  JOIN dim_scenario s ON s.scenario_id = f.scenario_id
  WHERE {key('s.sub_category')} = 'telco card' AND f.status_id = 1),
fm AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
cells AS (SELECT fm.c, a.m - fm.c AS subsequent_month, count(DISTINCT a.customer_id) AS number_retained_customers
          FROM a JOIN fm USING (customer_id) GROUP BY 1, 2),
ret AS (SELECT CAST(2019 + floor(x.c / 12) AS INTEGER) AS cohort_year, CAST((x.c % 12 + 12) % 12 + 1 AS INTEGER) AS cohort_month,
               CAST(x.subsequent_month AS INTEGER) AS subsequent_month, x.number_retained_customers,
               o.number_retained_customers AS original_customers,
               {pct('x.number_retained_customers', 'o.number_retained_customers')} AS pct
        FROM cells x JOIN cells o ON o.c = x.c AND o.subsequent_month = 0)"""

COHORT_RETENTION_TWO_YEARS_SQL = f"WITH {_TELCO_CARD_TWO_YEARS_SQL}\nSELECT * FROM ret"


def cohort_retention_heatmap_two_years(star: Star, sub_category: str = "Telco Card",
                                       years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """The multi-year matrix made wide: columns m0 to m<n> for every offset
    the years allow."""
    cells = cohort_retention_two_years(star, sub_category, years)
    offsets = list(range(12 * len(years)))
    wide = (cells.groupBy("cohort_year", "cohort_month", "original_customers")
            .pivot("subsequent_month", offsets)
            .agg(F.max("pct")))
    return (wide.select("cohort_year", "cohort_month", "original_customers",
                        *[F.col(f"`{i}`").alias(f"m{i}") for i in offsets])
            .orderBy("cohort_year", "cohort_month"))


COHORT_RETENTION_HEATMAP_TWO_YEARS_SQL = f"""
WITH {_TELCO_CARD_TWO_YEARS_SQL}
SELECT cohort_year, cohort_month, original_customers,
""" + ",\n".join(
    f"  max(CASE WHEN subsequent_month = {i} THEN pct END) AS m{i}" for i in range(24)
) + "\nFROM ret GROUP BY 1, 2, 3 ORDER BY 1, 2\n"


def cohort_retention_by_subcategory(star: Star, year: int = 2019) -> DataFrame:
    """The monthly retention matrix of one year, separately for every
    sub-category of known scenarios (NULL sub-category left out)."""
    labels = canonical_labels(star.scenario, "scenario_id", ["sub_category"])
    rows = (star.facts([year], ACTIVITY_COLUMNS).where(is_success())
            .join(labels, "scenario_id").where(F.col("sub_category").isNotNull()))
    cells = retention_cells(rows, month_of(), ["sub_category"])
    return cells.select(
        "sub_category",
        F.col("cohort").alias("acquisition_month"),
        F.col("offset").alias("subsequent_month"),
        "number_retained_customers", "original_customers", "pct")


COHORT_RETENTION_BY_SUBCATEGORY_SQL = f"""
WITH n AS (SELECT {key('sub_category')} AS sk, min(sub_category) AS sub_category FROM dim_scenario GROUP BY 1),
a AS (SELECT DISTINCT {key('s.sub_category')} AS sk, f.customer_id, CAST(month(f.transaction_time) AS INTEGER) AS m
      FROM fact_transaction_2019 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
      WHERE f.status_id = 1 AND s.sub_category IS NOT NULL),
fm AS (SELECT sk, customer_id, min(m) AS c FROM a GROUP BY 1, 2),
cells AS (SELECT a.sk, fm.c, a.m - fm.c AS subsequent_month, count(DISTINCT a.customer_id) AS r
          FROM a JOIN fm USING (sk, customer_id) GROUP BY 1, 2, 3)
SELECT n.sub_category, CAST(x.c AS INTEGER) AS acquisition_month, CAST(x.subsequent_month AS INTEGER) AS subsequent_month,
       x.r AS number_retained_customers, o.r AS original_customers, {pct('x.r', 'o.r')} AS pct
FROM cells x JOIN cells o ON o.sk = x.sk AND o.c = x.c AND o.subsequent_month = 0
JOIN n ON n.sk = x.sk
"""


def new_and_returning_customers(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per month: customers with a success, those whose first success ever
    falls in that month, and the others."""
    base = min(years)
    rows = star.facts(years, ["customer_id", "status_id", "transaction_time"]).where(is_success())
    cells = retention_cells(rows, month_index(base_year=base))
    active_month = F.col("cohort") + F.col("offset")
    monthly = (cells.groupBy(active_month.alias("_index"))
               .agg(F.sum("number_retained_customers").alias("active_customers"),
                    F.sum(F.when(F.col("offset") == 0, F.col("number_retained_customers"))
                          .otherwise(0)).alias("new_customers")))
    return monthly.select(
        index_year("_index", base).alias("year"),
        index_month("_index").alias("month"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("new_customers").cast("bigint").alias("new_customers"),
        (F.col("active_customers") - F.col("new_customers")).cast("bigint")
        .alias("returning_customers"))


NEW_AND_RETURNING_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(year(transaction_time) AS INTEGER) AS year,
                  CAST(month(transaction_time) AS INTEGER) AS month
           FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
           WHERE status_id = 1),
fm AS (SELECT customer_id, min(year * 12 + month) AS first FROM a GROUP BY 1)
SELECT year, month, count(*) AS active_customers,
       count(*) FILTER (WHERE year * 12 + month = first) AS new_customers,
       count(*) FILTER (WHERE year * 12 + month <> first) AS returning_customers
FROM a JOIN fm USING (customer_id) GROUP BY 1, 2
"""


def monthly_customer_churn(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per month from the first to the last month with a success: customers
    with a success, those who also had one the month before (retained),
    those who had one the month before but not this month (churned), and
    churn as a share of last month's customers (NULL for the first month).

    Each customer's set of active months is gathered in one shuffle by
    customer (at most one entry per month), and every month of the set
    yields its own active and retained marks plus a churn mark for the next
    month when that one is absent. The per-month sums are then map-side
    aggregates, with no self-join and no sort of a customer's history.
    """
    base = min(years)
    rows = star.facts(years, ["customer_id", "status_id", "transaction_time"]).where(is_success())
    periods = active_periods(rows, month_index(base_year=base))
    marks = F.concat(
        F.transform("periods", lambda p: F.struct(
            p.alias("_index"), F.lit(1).alias("active"),
            F.array_contains("periods", p - 1).cast("int").alias("retained"),
            F.lit(0).alias("churned"))),
        F.transform(F.filter("periods", lambda p: ~F.array_contains("periods", p + 1)),
                    lambda p: F.struct((p + 1).alias("_index"), F.lit(0).alias("active"),
                                       F.lit(0).alias("retained"), F.lit(1).alias("churned"))))
    monthly = (periods.select(F.explode(marks).alias("_m"))
               .groupBy("_m._index")
               .agg(*[F.sum(f"_m.{c}").cast("bigint").alias(c)
                      for c in ("active", "retained", "churned")]))
    # One row per month of the span, empty months included; the span is the
    # first and last month with any success, so it has a few dozen rows.
    span = (monthly.where(F.col("active") > 0)
            .agg(F.sequence(F.min("_index"), F.max("_index")).alias("_months"))
            .select(F.explode("_months").alias("_index")))
    counts = span.join(monthly, "_index", "left").na.fill(0, ["active", "retained", "churned"])
    return counts.select(
        index_year("_index", base).alias("year"),
        index_month("_index").alias("month"),
        F.col("active").alias("active_customers"),
        F.col("retained").alias("retained_customers"),
        F.col("churned").alias("churned_customers"),
        percent_text("churned", F.col("retained") + F.col("churned")).alias("churn_rate"))


MONTHLY_CUSTOMER_CHURN_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id,
                  CAST(12 * (year(transaction_time) - 2019) + month(transaction_time) - 1 AS INTEGER) AS i
           FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
           WHERE status_id = 1),
r AS (SELECT CAST(range AS INTEGER) AS i FROM range((SELECT min(i) FROM a), (SELECT max(i) FROM a) + 1)),
j AS (SELECT coalesce(cur.i, prev.i) AS i, cur.customer_id IS NOT NULL AS now, prev.customer_id IS NOT NULL AS before
      FROM a cur FULL OUTER JOIN (SELECT customer_id, i + 1 AS i FROM a) prev
        ON cur.customer_id = prev.customer_id AND cur.i = prev.i),
m AS (SELECT i, count(*) FILTER (WHERE now) AS active, count(*) FILTER (WHERE now AND before) AS retained,
             count(*) FILTER (WHERE before AND NOT now) AS churned
      FROM j GROUP BY 1),
c AS (SELECT r.i, coalesce(m.active, 0) AS active, coalesce(m.retained, 0) AS retained,
             coalesce(m.churned, 0) AS churned
      FROM r LEFT JOIN m ON m.i = r.i)
SELECT CAST(2019 + floor(i / 12) AS INTEGER) AS year, CAST((i % 12 + 12) % 12 + 1 AS INTEGER) AS month,
       active AS active_customers, retained AS retained_customers, churned AS churned_customers,
       {pct('churned', 'retained + churned')} AS churn_rate
FROM c
"""


def new_customers_by_first_category(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per month, customers whose first success ever falls in it, split by
    the category of that first successful transaction, with each category's
    share of the month's new customers.

    The first transaction is the earliest by time, then by id; among rows
    still tied (repeated ids, a lookup key listed twice) the least category
    wins, a NULL category (unknown scenario) first. One aggregate per
    customer (a minimum, combined map-side) finds it, so no customer's
    history is sorted.
    """
    categories = canonical_labels(star.scenario, "scenario_id", ["category"])
    rows = (star.facts(years, ["customer_id", "transaction_id", "scenario_id", "status_id",
                               "transaction_time"])
            .where(is_success())
            .join(categories, "scenario_id", "left"))
    first = (rows.groupBy("customer_id")
             .agg(F.min(F.struct("transaction_time", "transaction_id", "category")).alias("_f")))
    counts = (first.groupBy(year_of("_f.transaction_time").alias("year"),
                            month_of("_f.transaction_time").alias("month"),
                            F.col("_f.category").alias("category"))
              .agg(F.count(F.lit(1)).alias("new_customers")))
    # At most a few hundred (month, category) rows.
    month_total = F.sum("new_customers").over(Window.partitionBy("year", "month"))
    return counts.select("year", "month", "category", "new_customers",
                         percent_text("new_customers", month_total).alias("pct_of_new_customers"))


NEW_CUSTOMERS_BY_FIRST_CATEGORY_SQL = f"""
WITH c AS (SELECT scenario_id, min(category) OVER (PARTITION BY {key('category')}) AS category FROM dim_scenario),
t AS (SELECT f.customer_id, f.transaction_id, f.transaction_time, c.category
      FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
      LEFT JOIN c ON c.scenario_id = f.scenario_id
      WHERE f.status_id = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                 ORDER BY transaction_time, transaction_id, category NULLS FIRST) AS n FROM t),
m AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
             category, count(*) AS new_customers
      FROM r WHERE n = 1 GROUP BY 1, 2, 3)
SELECT year, month, category, new_customers,
       {pct('new_customers', 'sum(new_customers) OVER (PARTITION BY year, month)')} AS pct_of_new_customers
FROM m
"""


def cohort_revenue_curve(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Successful spend of each monthly cohort (customers by the month of
    their first success) at every later month, with the running total and
    the cohort's size. Rows repeated in all nine columns count once; rows
    without a customer id belong to no cohort.

    Spend is summed per (customer, month) first, map-side; the cohort is
    then the least month of each customer, a window over at most one row per
    month of that customer, so a very busy customer is never one long sort.
    """
    base = min(years)
    rows = (star.facts(years).where(is_success() & F.col("customer_id").isNotNull())
            .dropDuplicates(FACT_COLUMNS))
    monthly = (rows.groupBy("customer_id", month_index(base_year=base).alias("_m"))
               .agg(exact_sum().alias("_spent")))
    with_cohort = monthly.withColumn("_cohort", F.min("_m").over(Window.partitionBy("customer_id")))
    cells = (with_cohort.groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since_first"))
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("_spent").cast(AMOUNT_TYPE).alias("revenue")))
    # A few hundred (cohort, offset) cells: windows per cohort are cheap.
    cohort = Window.partitionBy("_cohort")
    running = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        index_year("_cohort", base).alias("cohort_year"),
        index_month("_cohort").alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        "active_customers", "revenue",
        F.sum("revenue").over(running).cast(AMOUNT_TYPE).alias("cumulative_revenue"),
        F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers")))
        .over(cohort).alias("cohort_customers"))


COHORT_REVENUE_CURVE_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
cm AS (SELECT customer_id, CAST(12 * (year(transaction_time) - 2019) + month(transaction_time) - 1 AS INTEGER) AS m,
              sum(charged_amount) AS spent
       FROM f WHERE status_id = 1 AND customer_id IS NOT NULL GROUP BY 1, 2),
fc AS (SELECT customer_id, min(m) AS c FROM cm GROUP BY 1),
cells AS (SELECT fc.c, cm.m - fc.c AS o, count(*) AS active_customers,
                 CAST(sum(cm.spent) AS DECIMAL(38,2)) AS revenue
          FROM cm JOIN fc USING (customer_id) GROUP BY 1, 2)
SELECT CAST(2019 + floor(c / 12) AS INTEGER) AS cohort_year, CAST((c % 12 + 12) % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(o AS INTEGER) AS months_since_first, active_customers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY c ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue,
       max(CASE WHEN o = 0 THEN active_customers END) OVER (PARTITION BY c) AS cohort_customers
FROM cells
"""
