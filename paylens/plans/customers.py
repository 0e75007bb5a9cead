"""Per-customer tables: profiles, year-over-year spend and the monthly
customer summary that cohort, trend and RFM work can start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import (
    AMOUNT_TYPE,
    exact_sum,
    is_success,
    label_key,
    month_of,
    percent_text,
    year_of,
)
from paylens.functions.sql_text import key, pct
from paylens.operators.lookup import with_labels
from paylens.sources.star import FACT_COLUMNS, Star

CUSTOMER_SHARES = 8


def customer_profile(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """One row per customer: first and last attempt, attempts, successes,
    distinct transaction ids, successful spend, months with a success and
    distinct successful categories. Rows repeated in all nine columns count
    once.

    Facts are dealt once, each customer's over ``CUSTOMER_SHARES`` tasks by
    transaction id. Repeated rows and ids then lie together, and only one row
    per customer and share moves again."""
    share = F.pmod(F.xxhash64("transaction_id"), F.lit(CUSTOMER_SHARES))
    rows = (star.facts(years).withColumn("share", share).repartition("customer_id", "share")
            .dropDuplicates([*FACT_COLUMNS, "share"]))
    labelled = with_labels(rows, star.scenario, "scenario_id", ["category"])
    ok = is_success()
    shares = (labelled.groupBy("customer_id", "share")
              .agg(F.min("transaction_time").alias("first_time"),
                   F.max("transaction_time").alias("last_time"),
                   F.count(F.lit(1)).alias("attempts"),
                   F.count(F.when(ok, F.lit(1))).alias("successes"),
                   F.count_distinct("transaction_id").alias("distinct_transactions"),
                   exact_sum(F.when(ok, F.col("charged_amount"))).alias("spent"),
                   F.collect_set(F.when(ok, year_of() * 100 + month_of())).alias("active_months"),
                   F.collect_set(F.when(ok, label_key("category"))).alias("categories")))
    return (shares.groupBy("customer_id")
            .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                 *(F.sum(c).alias(c) for c in ("attempts", "successes", "distinct_transactions")),
                 F.sum("spent").cast(AMOUNT_TYPE).alias("spent"),
                 *(F.size(F.array_distinct(F.flatten(F.collect_set(c)))).cast("long").alias(c) for c in ("active_months", "categories"))))


CUSTOMER_PROFILE_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT f.customer_id, min(f.transaction_time) AS first_time, max(f.transaction_time) AS last_time,
       count(*) AS attempts, count(*) FILTER (WHERE f.status_id = 1) AS successes,
       count(DISTINCT f.transaction_id) AS distinct_transactions,
       CAST(sum(f.charged_amount) FILTER (WHERE f.status_id = 1) AS DECIMAL(38,2)) AS spent,
       count(DISTINCT year(f.transaction_time) * 100 + month(f.transaction_time))
             FILTER (WHERE f.status_id = 1) AS active_months,
       count(DISTINCT {key('s.category')}) FILTER (WHERE f.status_id = 1) AS categories
FROM f LEFT JOIN dim_scenario s ON s.scenario_id = f.scenario_id GROUP BY 1
"""


def customer_yoy_spend(star: Star, years: tuple[int, int] = (2019, 2020)) -> DataFrame:
    """Per customer, successful transactions and spend in two calendar years
    (late rows count in their own year) and the change in spend. Rows
    repeated in all nine columns count once."""
    first, second = years
    rows = (star.facts(years).where(is_success()).dropDuplicates(FACT_COLUMNS)
            .withColumn("_year", year_of())
            .where(F.col("_year").isin(first, second)))
    in_first = F.col("_year") == first
    in_second = F.col("_year") == second
    per_customer = (rows.groupBy("customer_id")
                    .agg(F.count(F.when(in_first, F.lit(1))).alias(f"trans_{first}"),
                         F.count(F.when(in_second, F.lit(1))).alias(f"trans_{second}"),
                         F.coalesce(exact_sum(F.when(in_first, F.col("charged_amount"))),
                                    F.lit(0).cast("decimal(38,2)")).alias(f"spent_{first}"),
                         F.coalesce(exact_sum(F.when(in_second, F.col("charged_amount"))),
                                    F.lit(0).cast("decimal(38,2)")).alias(f"spent_{second}")))
    change = F.col(f"spent_{second}") - F.col(f"spent_{first}")
    return per_customer.withColumn("change_pct", percent_text(change, f"spent_{first}"))


CUSTOMER_YOY_SPEND_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
g AS (SELECT customer_id,
             count(*) FILTER (WHERE year(transaction_time) = 2019) AS trans_2019,
             count(*) FILTER (WHERE year(transaction_time) = 2020) AS trans_2020,
             CAST(coalesce(sum(charged_amount) FILTER (WHERE year(transaction_time) = 2019), 0) AS DECIMAL(38,2)) AS spent_2019,
             CAST(coalesce(sum(charged_amount) FILTER (WHERE year(transaction_time) = 2020), 0) AS DECIMAL(38,2)) AS spent_2020
      FROM f WHERE status_id = 1 AND year(transaction_time) IN (2019, 2020) GROUP BY 1)
SELECT *, {pct('spent_2020 - spent_2019', 'spent_2019')} AS change_pct FROM g
"""


def customer_monthly_summary(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per customer, calendar month and category: attempts, successes,
    successful spend and distinct successful transaction ids. Rows repeated
    in all nine columns count once; an unknown scenario gives a NULL
    category."""
    rows = star.facts(years).dropDuplicates(FACT_COLUMNS)
    labelled = with_labels(rows, star.scenario, "scenario_id", ["category"])
    ok = is_success()
    return (labelled.groupBy("customer_id", year_of().alias("year"), month_of().alias("month"),
                             "category")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(ok, F.lit(1))).alias("successes"),
                 exact_sum(F.when(ok, F.col("charged_amount"))).alias("spent"),
                 F.count_distinct(F.when(ok, F.col("transaction_id"))).alias("distinct_transactions")))


CUSTOMER_MONTHLY_SUMMARY_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
n AS (SELECT {key('category')} AS ck, min(category) AS category FROM dim_scenario GROUP BY 1),
g AS (SELECT f.customer_id, CAST(year(f.transaction_time) AS INTEGER) AS year,
             CAST(month(f.transaction_time) AS INTEGER) AS month, {key('s.category')} AS ck,
             count(*) AS attempts, count(*) FILTER (WHERE f.status_id = 1) AS successes,
             CAST(sum(f.charged_amount) FILTER (WHERE f.status_id = 1) AS DECIMAL(38,2)) AS spent,
             count(DISTINCT f.transaction_id) FILTER (WHERE f.status_id = 1) AS distinct_transactions
      FROM f LEFT JOIN dim_scenario s ON s.scenario_id = f.scenario_id GROUP BY 1, 2, 3, 4)
SELECT g.customer_id, g.year, g.month, n.category, g.attempts, g.successes, g.spent, g.distinct_transactions
FROM g LEFT JOIN n ON n.ck = g.ck
"""


def write_partitioned_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a result table, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        # Static, so that partitions which the new result lacks go too.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def write_customer_monthly_summary(summary: DataFrame, path: str, files: int | None = None) -> None:
    """Write the summary partitioned by year and month.

    Rows are range-partitioned on (year, month, customer_id) first, so each
    task holds one contiguous slice and writes into one or two month folders:
    about ``files`` files in all (default: the shuffle parallelism) instead
    of one per task and month, each sorted by customer. A busy month still
    spreads over many tasks, because customer_id is part of the range.
    """
    n = files or int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    clustered = (summary.repartitionByRange(n, "year", "month", "customer_id")
                 .sortWithinPartitions("year", "month", "customer_id"))
    write_partitioned_table(clustered, path, ["year", "month"])


def write_customer_table(table: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write a per-customer table. Rows are clustered by customer_id so that
    readers looking up or joining on customers touch few files."""
    n = buckets or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (table.repartition(n, "customer_id").sortWithinPartitions("customer_id")
     .write.mode("overwrite").parquet(path))
