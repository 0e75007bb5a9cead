"""Monthly figures that are stored and refreshed as files of transactions arrive.

A store is a folder with three tables: the rows of every load by month, the
figures by month, and a ledger of the files loaded. A load appends its rows,
recomputes only the months they fall in and enters its files in the ledger
last. A load that failed half-way is therefore repeated, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paylens.functions.columns import AMOUNT_TYPE, exact_sum, is_success, month_of, year_of
from paylens.functions.sql_text import key
from paylens.operators.lookup import with_labels
from paylens.session import run_folder
from paylens.sources.star import FACT_COLUMNS, FACT_SCHEMA, Star

MONTH = ["year", "month"]
FIGURES = f"category string, number_trans long, number_cus long, total_amount {AMOUNT_TYPE}, year int, month int"
LEDGER = "file string, load int"


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store, empty if nothing has been written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_figures(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/figures", FIGURES)


def load_files(spark: SparkSession, store: str, files: Sequence[str], scenario: DataFrame) -> list[tuple[int, int]]:
    """Load those of ``files`` that the ledger doesn't list, and return the months recomputed.

    Files are known by their path and never change. Rows that are equal in all
    columns count once, also when they come with different loads.
    """
    ledger = read_stored(spark, f"{store}/ledger", LEDGER)
    given = spark.createDataFrame([(f,) for f in files], "file string")
    new = [r["file"] for r in given.distinct().join(ledger, "file", "left_anti").collect()]
    if not new:
        return []
    load = (ledger.agg(F.max("load")).first()[0] or 0) + 1
    arrived = f"{store}/rows/load={load}"
    (spark.read.schema(FACT_SCHEMA).parquet(*new).withColumns({"year": year_of(), "month": month_of()})
     .write.mode("overwrite").partitionBy(*MONTH).parquet(arrived))
    # One row per calendar month, from the names of the folders.
    touched = [tuple(r) for r in spark.read.parquet(arrived).select(*MONTH).distinct().collect()]
    rows = (spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FACT_SCHEMA)}, load int, year int, month int")
            .parquet(f"{store}/rows").where((F.col("year") * 12 + F.col("month")).isin([y * 12 + m for y, m in touched])))
    (with_labels(rows.select(*FACT_COLUMNS, *MONTH).distinct().where(is_success()), scenario, "scenario_id", ["category"])
     .groupBy(*MONTH, "category")
     .agg(F.count(F.lit(1)).alias("number_trans"), F.count_distinct("customer_id").alias("number_cus"),
          exact_sum().alias("total_amount"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(f"{store}/figures"))
    (spark.createDataFrame([(f,) for f in new], "file string")
     .write.mode("overwrite").parquet(f"{store}/ledger/load={load}"))
    return sorted(touched)


def refresh_monthly_figures(star: Star, store: str | None = None) -> DataFrame:
    """Successes, customers and amount per month and category, beside what was published before.

    Each yearly table is one load into ``store``, or into a folder of this
    run. ``previous_`` columns hold the figures before the last table was
    loaded, NULL for rows that did not exist then.
    """
    spark, store = star.spark, store or run_folder(star.spark, "monthly_figures")
    for year in star.years:
        # A snapshot, because the load overwrites months of the stored table.
        before = f"{store}/before/{year}"
        stored_figures(spark, store).write.mode("overwrite").parquet(before)
        load_files(spark, store, star.fact(year).inputFiles(), star.scenario)
    previous = spark.read.schema(FIGURES).parquet(before).select(
        *(F.col(c).alias(f"p_{c}") for c in [*MONTH, "category"]), F.col("number_trans").alias("previous_trans"),
        F.col("number_cus").alias("previous_cus"), F.col("total_amount").alias("previous_amount"))
    now = stored_figures(spark, store).select(*MONTH, "category", "number_trans", "number_cus", "total_amount")
    same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in [*MONTH, "category"]]
    return now.join(previous, same, "left").drop(*(f"p_{c}" for c in [*MONTH, "category"]))


REFRESH_MONTHLY_FIGURES_SQL = f"""
WITH s AS (SELECT scenario_id, min(category) OVER (PARTITION BY {key('category')}) AS category FROM dim_scenario),
a AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month, category,
             count(*) AS number_trans, count(DISTINCT customer_id) AS number_cus, CAST(sum(charged_amount) AS DECIMAL(38,2)) AS total_amount
      FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
      LEFT JOIN s ON s.scenario_id = f.scenario_id WHERE status_id = 1 GROUP BY 1, 2, 3),
b AS (SELECT year(transaction_time) AS year, month(transaction_time) AS month, category, count(*) AS previous_trans,
             count(DISTINCT customer_id) AS previous_cus, CAST(sum(charged_amount) AS DECIMAL(38,2)) AS previous_amount
      FROM (SELECT DISTINCT * FROM fact_transaction_2019) f
      LEFT JOIN s ON s.scenario_id = f.scenario_id WHERE status_id = 1 GROUP BY 1, 2, 3)
SELECT a.*, b.previous_trans, b.previous_cus, b.previous_amount
FROM a LEFT JOIN b ON a.year = b.year AND a.month = b.month AND a.category IS NOT DISTINCT FROM b.category
"""
