"""Streaming jobs over the transaction tables.

The yearly fact tables are read as one stream of files in order, so the
2020 table brings its late December 2019 rows after 2019 is done; no
watermark drops them. Every job keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off.

Results are written in one of three exactly-once ways:

* aggregates in update mode, such as the per-customer table, go to a change
  log (see ``change_log``): each micro-batch stores the rows it changed;
* the de-duplicated rows go to Spark's file sink, whose commit log makes
  appends exactly-once;
* the monthly table, which stays small, is merged batch by batch into versioned
  snapshots ``<out>/version=<id>``: a batch reads the latest committed version,
  replaces the rows it changed, and writes its own version, so replaying a batch
  rewrites the same snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from paylens.functions.columns import (
    AMOUNT_TYPE,
    is_failure,
    is_promotional,
    is_success,
    label_is,
    month_of,
    percent_text,
    sunday_week,
    year_of,
)
from paylens.functions.sql_text import SUCCESS_STATUS_IDS, key, pct, promotional
from paylens.functions.sql_text import sunday_week as sql_week
from paylens.operators.lookup import canonical_labels
from paylens.session import JOB_CONFIG, run_folder
from paylens.sources.star import (
    DEFAULT_YEARS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LOOKUP_SCHEMAS,
    check_files,
    fact_table_name,
    read_table,
)
from paylens.streaming.change_log import ChangeLog, committed, run_to_log

STATE_STORE = "spark.sql.streaming.stateStore."
FILES_PER_BATCH = 1000


# Sources -------------------------------------------------------------------

def transaction_stream(spark: SparkSession, folder: str,
                       years: Sequence[int] = DEFAULT_YEARS,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The yearly fact tables of ``folder`` as one stream, oldest files first.

    The session's state store is set to the disk-backed one, as the state of
    some jobs grows with the data.
    """
    for name, value in JOB_CONFIG.items():
        if name.startswith(STATE_STORE):
            spark.conf.set(name, value)
    folder = folder.rstrip("/")
    for year in years:
        path = f"{folder}/{fact_table_name(year)}.parquet"
        check_files(spark.read.parquet(path), FACT_SCHEMA, fact_table_name(year))
    # A glob, so that a table stored as one file streams like a folder.
    names = ",".join(fact_table_name(y) for y in years)
    pattern = f"{folder}/{{{names}}}.parquet"
    return (spark.readStream.schema(FACT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern))


def lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", LOOKUP_SCHEMAS[name], name)


# Sinks ---------------------------------------------------------------------

def merge_batch(spark: SparkSession, table: str, changed: DataFrame, schema: StructType,
                keys: Sequence[str], epoch_id: int) -> None:
    """Upsert the rows of ``changed`` into the snapshot table as version
    ``epoch_id``, built from the latest earlier version."""
    earlier = [v for v in committed(spark, table, "version") if v < epoch_id]
    updated = changed.select(*schema.fieldNames())
    if earlier:
        previous = spark.read.schema(schema).parquet(f"{table}/version={earlier[-1]}")
        same = [previous[k].eqNullSafe(updated[k]) for k in keys]
        updated = previous.join(updated, same, "left_anti").unionByName(updated)
    updated.write.mode("overwrite").parquet(f"{table}/version={epoch_id}")


def read_snapshot(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The current version of a snapshot table, or the latest one earlier than
    ``before``; it can be read between batches."""
    versions = [v for v in committed(spark, table, "version") if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={versions[-1]}")


# Jobs ----------------------------------------------------------------------

MONTH_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("number_trans", LongType()),
    StructField("number_cus", LongType()),
])


def stream_monthly_activity(spark: SparkSession, folder: str, out: str,
                            years: Sequence[int] = DEFAULT_YEARS,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Successful transactions and distinct successful customers per
    calendar month, maintained from the stream.

    A log keeps one count per (year, month, customer), so distinct customers
    stay exact whichever order rows arrive in. Every micro-batch stores what it
    adds to these counts, then brings the monthly table at ``out/months`` up to
    date, for which it reads only the months that it changed.
    """
    status = lookup(spark, folder, "dim_status")
    success = status.where(label_is("status_description", "Success")).select("status_id")
    paid = transaction_stream(spark, folder, years, files_per_batch=files_per_batch).join(success, "status_id", "left_semi")

    def by_customer(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(year_of().alias("year"), month_of().alias("month"), "customer_id")
                .agg(F.count(F.lit(1)).alias("n")))

    months = f"{out}/months"
    log = ChangeLog(spark, f"{out}/customer_months", by_customer(paid).schema, ["year", "month", "customer_id"],
                    by=["year", "month"], merge=[F.sum("n").alias("n")])

    def update(batch: DataFrame, epoch_id: int) -> None:
        added = by_customer(batch).persist()
        log.add(added, epoch_id)
        # One small row per calendar month. Rows without a time form a month of their own.
        month = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(0))
        touched = [r["month"] for r in added.select(month.alias("month")).distinct().collect()]
        added.unpersist()
        monthly = (log.current(epoch_id).where(month.isin(touched)).groupBy("year", "month")
                   .agg(F.sum("n").alias("number_trans"), F.count(F.lit(1)).alias("number_cus")))
        merge_batch(spark, months, monthly, MONTH_SCHEMA, ["year", "month"], epoch_id)

    query = (paid.writeStream
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(update)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_snapshot(spark, months, MONTH_SCHEMA)


STREAM_MONTHLY_ACTIVITY_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       count(*) AS number_trans, count(DISTINCT customer_id) AS number_cus
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
WHERE status_id IN {SUCCESS_STATUS_IDS} GROUP BY 1, 2
"""


def stream_distinct_transactions(spark: SparkSession, folder: str, out: str,
                                 years: Sequence[int] = DEFAULT_YEARS,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append each distinct fact row once to a clean table at ``out/clean``.

    The de-duplication state holds every distinct row seen, with no
    watermark, so copies arriving far apart are still dropped.
    """
    clean = f"{out}/clean"
    query = (transaction_stream(spark, folder, years, files_per_batch=files_per_batch)
             .dropDuplicates(FACT_COLUMNS)
             .writeStream.format("parquet")
             .option("path", clean)
             .option("checkpointLocation", f"{out}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    try:
        return spark.read.schema(FACT_SCHEMA).parquet(clean)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FACT_SCHEMA)


STREAM_DISTINCT_TRANSACTIONS_SQL = """
SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020
"""


def stream_weekly_promotion_share(spark: SparkSession, folder: str, out: str,
                                  sub_category: str = "Electricity",
                                  year: int = 2020,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Weekly promotional share of successful payments of a sub-category,
    maintained from one year's stream."""
    scenarios = (lookup(spark, folder, "dim_scenario")
                 .where(label_is("sub_category", sub_category)).select("scenario_id"))
    changes = (transaction_stream(spark, folder, [year], files_per_batch=files_per_batch)
               .where(is_success())
               .join(scenarios, "scenario_id", "left_semi")
               .groupBy(sunday_week().alias("week_number"))
               .agg(F.count(F.when(is_promotional(), F.lit(1))).alias("number_promotion_trans"),
                    F.count(F.lit(1)).alias("number_success_trans")))
    weeks = run_to_log(changes, ["week_number"], f"{out}/weeks", f"{out}/checkpoint")
    return (weeks.withColumn("promotion_ratio",
                             percent_text("number_promotion_trans", "number_success_trans"))
            .orderBy("week_number"))


STREAM_WEEKLY_PROMOTION_SHARE_SQL = f"""
WITH e AS (SELECT f.* FROM fact_transaction_2020 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE {key('s.sub_category')} = 'electricity' AND f.status_id = 1)
SELECT {sql_week('transaction_time')} AS week_number,
       count(*) FILTER (WHERE {promotional()}) AS number_promotion_trans, count(*) AS number_success_trans,
       {pct(f"count(*) FILTER (WHERE {promotional()})", 'count(*)')} AS promotion_ratio
FROM e GROUP BY 1 ORDER BY 1
"""


def stream_customer_state_upsert(spark: SparkSession, folder: str, out: str,
                                 years: Sequence[int] = DEFAULT_YEARS,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep a per-customer table of successful activity current: each
    micro-batch stores the customers it changed. Exact repeated rows count once."""
    changes = (transaction_stream(spark, folder, years, files_per_batch=files_per_batch)
               .where(is_success())
               .dropDuplicates(FACT_COLUMNS)
               .groupBy("customer_id")
               .agg(F.min("transaction_time").alias("first_success_time"),
                    F.max("transaction_time").alias("last_success_time"),
                    F.count(F.lit(1)).alias("successes"),
                    F.sum(F.col("charged_amount").cast("decimal(20,0)")).cast(AMOUNT_TYPE)
                    .alias("spent")))
    return run_to_log(changes, ["customer_id"], f"{out}/customers", f"{out}/checkpoint")


STREAM_CUSTOMER_STATE_UPSERT_SQL = """
SELECT customer_id, min(transaction_time) AS first_success_time, max(transaction_time) AS last_success_time,
       count(*) AS successes, CAST(sum(charged_amount) AS DECIMAL(38,2)) AS spent
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
WHERE status_id = 1 GROUP BY 1
"""


def hour_of(time: str) -> Column:
    """The full hour of a wall-clock time, whatever the session's time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")


def stream_hourly_failures(spark: SparkSession, folder: str, out: str,
                           years: Sequence[int] = DEFAULT_YEARS,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Attempts with a known outcome and failures per hour and platform;
    exact repeated rows count once."""
    platforms = canonical_labels(lookup(spark, folder, "dim_platform"), "platform_id",
                                 ["payment_platform"])
    changes = (transaction_stream(spark, folder, years, files_per_batch=files_per_batch)
               .dropDuplicates(FACT_COLUMNS)
               .join(platforms, "platform_id", "left")
               .groupBy(hour_of("transaction_time").alias("hour_start"), "payment_platform")
               .agg(F.count("status_id").alias("attempts"),
                    F.count(F.when(is_failure(), F.lit(1))).alias("failed")))
    return run_to_log(changes, ["hour_start", "payment_platform"], f"{out}/hours", f"{out}/checkpoint")


STREAM_HOURLY_FAILURES_SQL = f"""
WITH p AS (SELECT platform_id, min(payment_platform) OVER (PARTITION BY {key('payment_platform')}) AS payment_platform
           FROM dim_platform)
SELECT date_trunc('hour', f.transaction_time) AS hour_start, p.payment_platform,
       count(f.status_id) AS attempts, count(*) FILTER (WHERE f.status_id <> 1) AS failed
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
LEFT JOIN p ON p.platform_id = f.platform_id GROUP BY 1, 2
"""


# Entry points: with the ``state`` folder of an earlier run, a job goes on where
# that run stopped; without one it starts anew.

def run_stream_monthly_activity(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_monthly_activity(spark, folder, state or run_folder(spark, "stream_monthly_activity"))


def run_stream_distinct_transactions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_distinct_transactions(spark, folder, state or run_folder(spark, "stream_distinct_transactions"))


def run_stream_weekly_promotion_share(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_weekly_promotion_share(spark, folder, state or run_folder(spark, "stream_weekly_promotion_share"))


def run_stream_customer_state_upsert(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_customer_state_upsert(spark, folder, state or run_folder(spark, "stream_customer_state_upsert"))


def run_stream_hourly_failures(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_hourly_failures(spark, folder, state or run_folder(spark, "stream_hourly_failures"))
