"""Customers who make up an outsized part of a month's spend, found in the stream.

Only a fixed number of candidates is kept per month. Each micro-batch adds its
totals per customer to them. If there are then more than ``kept`` candidates,
the amount of the first one beyond that number is taken off all, and those with
nothing left go. Every such cut takes its amount from more than ``kept``
customers, so all cuts of a month together stay below 1 / ``kept`` of its spend:
no kept amount is further than that from the truth, in whatever order and
however late rows arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from paylens.functions.columns import AMOUNT_TYPE, exact_sum, is_success, month_of, year_of
from paylens.session import run_folder
from paylens.sources.star import DEFAULT_YEARS
from paylens.streaming.jobs import FILES_PER_BATCH, read_snapshot, transaction_stream

LEAST_SHARE = 0.01
# Candidates per month for each customer that could reach the share: amounts are
# then within a twentieth of it.
CANDIDATES = 20
SLICES = 64
MONTH = ["year", "month"]
# The row with ``whole_month`` holds the exact spend of all customers.
SUMMARY = (StructType().add("year", "integer").add("month", "integer").add("whole_month", "boolean")
           .add("customer_id", "long").add("amount", AMOUNT_TYPE))


def add_payments(summary: DataFrame, payments: DataFrame, kept: int) -> DataFrame:
    """``summary`` with ``payments`` (year, month, customer_id, charged_amount) added, cut to ``kept`` candidates a month."""
    new = (payments.groupingSets([[*MONTH, "customer_id"], MONTH], *MONTH, "customer_id")
           .agg((F.grouping("customer_id") == 1).alias("whole_month"), exact_sum().alias("amount")))
    part = [*MONTH, "whole_month"]
    first = kept + 1

    def largest(*by: str) -> WindowSpec:
        return Window.partitionBy(*part, *by).orderBy(F.col("amount").desc(), "customer_id")

    # The largest of each slice include the largest of all, so no task sorts a whole month's customers.
    candidates = (summary.unionByName(new).groupBy(*part, "customer_id").agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
                  .withColumn("slice", F.pmod(F.hash("customer_id"), F.lit(SLICES)))
                  .withColumn("place", F.row_number().over(largest("slice"))).where(F.col("place") <= first)
                  .withColumn("place", F.row_number().over(largest())).where(F.col("place") <= first))
    cut = F.max(F.when(F.col("place") > kept, F.col("amount"))).over(Window.partitionBy(*part))
    left = (F.col("amount") - F.coalesce(cut, F.lit(0))).cast(AMOUNT_TYPE)
    return candidates.withColumn("amount", left).where("amount > 0").select(*SUMMARY.fieldNames())


def dominant_customers(summary: DataFrame, least_share: float, kept: int) -> DataFrame:
    """Candidates who may have ``least_share`` of their month's spend, given what cuts can have taken off."""
    months = summary.where("whole_month").select(*MONTH, F.col("amount").alias("month_amount"))
    return (summary.where("NOT whole_month").join(months, MONTH)
            .where(F.col("amount") >= F.col("month_amount").cast("double") * (least_share - 1 / kept))
            .select(*MONTH, "customer_id", F.col("amount").alias("estimated_amount"), "month_amount"))


def stream_dominant_customers(spark: SparkSession, folder: str, out: str, years: Sequence[int] = DEFAULT_YEARS,
                              least_share: float = LEAST_SHARE, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Customers with at least ``least_share`` of a month's successful spend, with their estimated amount.

    Nobody with less than nine tenths of that share is listed. Repeated rows
    count each time. The summary at ``out/summary`` gets a version from each
    micro-batch, built from the one before, so a repeated batch counts once.
    """
    kept = round(CANDIDATES / least_share)
    table = f"{out}/summary"
    payments = (transaction_stream(spark, folder, years, files_per_batch=files_per_batch)
                .where(is_success() & (F.col("charged_amount") > 0))
                .select(year_of().alias("year"), month_of().alias("month"), "customer_id", "charged_amount"))

    def update(batch: DataFrame, epoch_id: int) -> None:
        earlier = read_snapshot(spark, table, SUMMARY, before=epoch_id)
        add_payments(earlier, batch, kept).write.mode("overwrite").parquet(f"{table}/version={epoch_id}")

    query = (payments.writeStream.option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(update).trigger(availableNow=True).start())
    query.awaitTermination()
    return dominant_customers(read_snapshot(spark, table, SUMMARY), least_share, kept)


def run_stream_dominant_customers(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_dominant_customers(spark, folder, state or run_folder(spark, "stream_dominant_customers"))
