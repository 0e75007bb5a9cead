"""Days between a customer's consecutive transactions.

For rows ordered by time, the gaps in calendar days add up to the days
between the first and the last row (the sum telescopes). The average gap is
therefore (last date - first date) div (rows - 1), an aggregate that Spark
combines map-side, so a customer with millions of rows never has to be
sorted in one task.

Gap quantiles need the individual gaps. They are read from each customer's
distinct transaction dates (at most one row per customer and day, so the
window per customer is bounded by the days in the data) and the rows that
share a date, which add gaps of 0. Quantiles are then read exactly from a
per-category histogram of gap values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import is_success, midnights_between
from paylens.functions.sql_text import key
from paylens.operators.lookup import canonical_labels, keys_with_label
from paylens.sources.star import FACT_COLUMNS, Star

GAP_KEY = ["customer_id", "transaction_id", "transaction_time", "scenario_id"]


def _gap_rows(star: Star, category: str, years: Sequence[int], successful_only: bool) -> DataFrame:
    cols = GAP_KEY + (["status_id"] if successful_only else [])
    rows = star.facts(years, cols)
    if successful_only:
        rows = rows.where(is_success())
    return (rows.join(keys_with_label(star.scenario, "scenario_id", "category", category),
                      "scenario_id", "left_semi")
            .distinct())


def _average_gap(rows: DataFrame) -> DataFrame:
    per_customer = (rows.groupBy("customer_id")
                    .agg(F.min("transaction_time").alias("_first"),
                         F.max("transaction_time").alias("_last"),
                         F.count(F.lit(1)).alias("_rows")))
    average = F.when(F.col("_rows") > 1,
                     F.floor(midnights_between("_first", "_last") / (F.col("_rows") - 1)))
    return (per_customer.select("customer_id", average.cast("int").alias("avg_gap_day"))
            .orderBy("customer_id"))


def average_transaction_gap(star: Star, category: str = "Telco",
                            years: Sequence[int] = (2019, 2020),
                            row_limit: int | None = None,
                            successful_only: bool = False) -> DataFrame:
    """Average whole-day gap between consecutive transactions of a category
    per customer, truncated; NULL for a customer with one transaction.

    Rows are de-duplicated on customer, id, time and scenario (plus status
    when ``successful_only``). ``row_limit`` keeps only the first rows in
    (customer_id, transaction_time, transaction_id) order, as a capped
    preview does; the kept rows of each customer start at their first row,
    so their gaps are the customer's own first gaps.
    """
    rows = _gap_rows(star, category, years, successful_only)
    if row_limit is not None:
        rows = rows.orderBy("customer_id", "transaction_time", "transaction_id").limit(row_limit)
    return _average_gap(rows)


def average_transaction_gap_successful(star: Star, category: str = "Telco",
                                       years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Average gap between a customer's consecutive successful transactions."""
    return average_transaction_gap(star, category, years, successful_only=True)


def average_transaction_gap_first_rows(star: Star, category: str = "Telco",
                                       years: Sequence[int] = (2019, 2020),
                                       row_limit: int = 1000) -> DataFrame:
    """The capped gap average over the first ``row_limit`` rows."""
    return average_transaction_gap(star, category, years, row_limit=row_limit)


_GAP_SQL = """
WITH f AS (SELECT {cols} FROM fact_transaction_2019 UNION SELECT {cols} FROM fact_transaction_2020),
t AS (SELECT f.* FROM f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
      WHERE {category_key} = 'telco' {status}),
g AS (SELECT customer_id, transaction_id, transaction_time,
             date_diff('day', CAST(lag(transaction_time) OVER (PARTITION BY customer_id
                   ORDER BY transaction_time, transaction_id) AS DATE), CAST(transaction_time AS DATE)) AS gap
      FROM t),
k AS (SELECT * FROM g {limit})
SELECT customer_id, CAST(trunc(sum(gap) / count(gap)) AS INTEGER) AS avg_gap_day FROM k GROUP BY 1 ORDER BY 1
"""
AVERAGE_TRANSACTION_GAP_SQL = _GAP_SQL.format(
    cols="customer_id, transaction_id, transaction_time, scenario_id",
    category_key=key("s.category"), status="", limit="")
AVERAGE_TRANSACTION_GAP_SUCCESSFUL_SQL = _GAP_SQL.format(
    cols="customer_id, transaction_id, transaction_time, scenario_id, status_id",
    category_key=key("s.category"), status="AND f.status_id = 1", limit="")
AVERAGE_TRANSACTION_GAP_FIRST_ROWS_SQL = _GAP_SQL.format(
    cols="customer_id, transaction_id, transaction_time, scenario_id",
    category_key=key("s.category"), status="",
    limit="ORDER BY customer_id, transaction_time, transaction_id LIMIT 1000")


def gap_histogram(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., gap, gaps): how many consecutive-row gaps of each length
    in days, per customer within ``groups``, summed over customers."""
    per_day = (rows.groupBy(*groups, "customer_id",
                            F.to_date("transaction_time").alias("_date"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    previous = Window.partitionBy(*groups, "customer_id").orderBy("_date")
    with_prev = per_day.withColumn("_prev", F.lag("_date").over(previous))
    # Rows sharing a date are 0 days apart; each date after the first is
    # one gap from the previous date.
    same_day = with_prev.select(*groups, F.lit(0).alias("gap"),
                                (F.col("_rows") - 1).alias("n"))
    next_day = (with_prev.where(F.col("_prev").isNotNull())
                .select(*groups, F.datediff("_date", "_prev").alias("gap"), F.lit(1).alias("n")))
    return (same_day.unionByName(next_day)
            .groupBy(*groups, "gap").agg(F.sum("n").alias("gaps"))
            .where(F.col("gaps") > 0))


def histogram_quantiles(hist: DataFrame, groups: Sequence[str], value: str, weight: str,
                         quantiles: dict[str, float]) -> DataFrame:
    """Per group, the total weight and, for each named probability, the
    least value whose cumulative weight reaches that share of the total."""
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_cum", F.sum(weight).over(running))
           .withColumn("_total", F.sum(weight).over(Window.partitionBy(*groups))))
    reached = {name: F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * p), F.col(value)))
               .cast("int").alias(name) for name, p in quantiles.items()}
    return cum.groupBy(*groups).agg(F.max("_total").cast("bigint").alias(weight),
                                    *reached.values())


def approx_gap_quantiles(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Number of gaps and the median and 90th percentile gap in days between
    consecutive successful transactions of a customer, per category.

    Rows repeated in all nine columns count once. The quantiles are exact
    lower quantiles (the first gap value whose cumulative count reaches the
    probability), read from a histogram whose size is bounded by the days
    the data spans, which is cheaper than a sketch and has no error.
    """
    categories = canonical_labels(star.scenario, "scenario_id", ["category"])
    rows = (star.facts(years).where(is_success()).dropDuplicates(FACT_COLUMNS)
            .join(categories, "scenario_id")
            .select("category", "customer_id", "transaction_time"))
    hist = gap_histogram(rows, ["category"])
    return histogram_quantiles(hist, ["category"], "gap", "gaps",
                               {"median_gap": 0.5, "p90_gap": 0.9})
