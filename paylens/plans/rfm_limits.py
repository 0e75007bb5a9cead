"""What it takes to be in each RFM tier, day by day.

Ranking all customers anew every day would sort them every day. Here a day is
summed up by how many customers moved to and from each level of a metric. Such
summaries add up: all days until a date give the number of customers at each
level on that date, and so every rank. Their size depends on the number of
levels only. Recency and frequency are exact. Amounts are levelled to their
first digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.sql_text import key
from paylens.plans.rfm import successes_of_category, tier
from paylens.sources.star import Star

DIGITS = 3


def first_digits(amount: Column, digits: int = DIGITS) -> Column:
    """A whole number with all but its first digits set to 0."""
    rest = F.greatest(F.length(F.abs(amount).cast("string")) - digits, F.lit(0))
    return amount - amount % F.pow(F.lit(10), rest).cast("long")


def daily_moves(rows: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Rows (metric, level, day, moved): by how much a day changed the number of customers at a level.

    ``rows`` are successes with ``customer_id``, ``transaction_id``, ``amount``
    and ``transaction_time``. The level of ``recency`` is the day of the last
    success, as a number. An unknown amount counts as 0. Rows without a
    customer or time are left out.
    """
    rows = rows.withColumn("day", F.unix_date(F.to_date("transaction_time"))).where("customer_id IS NOT NULL AND day IS NOT NULL")
    # An id counts on the first day that has it.
    ids = (rows.groupBy("customer_id", "transaction_id").agg(F.min("day").alias("day"))
           .groupBy("customer_id", "day").agg(F.count("transaction_id").alias("ids")))
    days = (rows.groupBy("customer_id", "day").agg(F.sum("amount").cast("long").alias("amount"))
            .join(ids, ["customer_id", "day"], "left"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    levels = {"recency": F.col("day").cast("long"), "frequency": F.coalesce(F.sum("ids").over(in_order), F.lit(0)),
              "monetary": first_digits(F.coalesce(F.sum("amount").over(in_order), F.lit(0)), digits)}
    stood = days.select("customer_id", "day", *(level.alias(m) for m, level in levels.items()))
    moves = [F.struct(F.lit(m).alias("metric"), level.alias("level"), F.lit(moved).alias("moved"))
             for m in levels for level, moved in ((F.col(m), 1), (F.lag(m).over(in_order), -1))]
    return (stood.select("day", F.array(*moves).alias("moves")).select("day", F.inline("moves"))
            .where("level IS NOT NULL").groupBy("metric", "level", "day").agg(F.sum("moved").alias("moved"))
            .where("moved <> 0"))


def limits_by_day(moves: DataFrame, last_day: Column) -> DataFrame:
    """Rows (day, metric, tier, least): the least level in each tier that has one, for every day up to ``last_day``."""
    in_order = Window.partitionBy("metric", "level").orderBy("day")
    until = F.lead("day", 1).over(in_order) - 1
    standing = (moves.select("metric", "level", "day", F.sum("moved").over(in_order).alias("customers"),
                             F.coalesce(until, F.unix_date(last_day)).alias("until"))
                .where("customers > 0 AND day <= until")
                .select("metric", "level", "customers", F.explode(F.sequence("day", "until")).alias("day")))
    # As many rows as there are levels, however many customers there are.
    day = Window.partitionBy("day", "metric")
    below = F.sum("customers").over(day.orderBy("level")) - F.col("customers")
    rank = below / F.greatest(F.sum("customers").over(day) - 1, F.lit(1))
    return (standing.select("day", "metric", "level", tier(rank).alias("tier"))
            .groupBy("day", "metric", "tier").agg(F.min("level").alias("least")))


def rfm_tier_limits(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020), digits: int = DIGITS) -> DataFrame:
    """For every day, where the tiers of recency, frequency and monetary value begin.

    A customer whose value reaches ``limit_value`` of a tier is in it or in a
    better one; for recency it is the most days since the last success. Tier 4
    takes everybody and is not listed, and neither is a tier without customers.
    With these limits a customer can be scored on any day without the others.
    """
    moves = daily_moves(successes_of_category(star, category, years), digits)
    limits = limits_by_day(moves, F.make_date(F.lit(years[-1]), F.lit(12), F.lit(31)))
    return limits.where("tier < 4").select(
        F.date_from_unix_date("day").alias("day"), "metric", "tier",
        F.when(F.col("metric") == "recency", F.col("day") - F.col("least")).otherwise(F.col("least")).alias("limit_value"))


RFM_TIER_LIMITS_SQL = f"""
WITH f AS (SELECT f.* FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
           JOIN dim_scenario s ON s.scenario_id = f.scenario_id
           WHERE f.status_id = 1 AND {key('s.category')} = 'billing' AND customer_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(transaction_time) FROM f)::DATE, DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
m AS (SELECT day, customer_id, -date_diff('day', max(transaction_time)::DATE, day) AS recency,
             count(DISTINCT transaction_id) AS frequency, CAST(coalesce(sum(charged_amount), 0) AS BIGINT) AS total
      FROM d JOIN f ON f.transaction_time::DATE <= day GROUP BY 1, 2),
v AS (UNPIVOT (SELECT day, recency, frequency,
                      total - total % CAST(10 ** greatest(length(abs(total)::VARCHAR) - {DIGITS}, 0) AS BIGINT) AS monetary FROM m)
      ON recency, frequency, monetary INTO NAME metric VALUE level),
p AS (SELECT *, percent_rank() OVER (PARTITION BY day, metric ORDER BY level) AS rank FROM v)
SELECT day, metric, CAST(CASE WHEN rank <= 0.5 THEN 3 WHEN rank <= 0.75 THEN 2 ELSE 1 END AS INTEGER) AS tier,
       CASE metric WHEN 'recency' THEN -min(level) ELSE min(level) END AS limit_value
FROM p WHERE rank > 0.25 GROUP BY 1, 2, 3
"""
