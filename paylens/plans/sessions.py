"""Payment attempts that belong together: sessions and double charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import AMOUNT_TYPE, is_failure, is_success
from paylens.operators.time_slots import slot_of
from paylens.sources.star import Star

SESSION_GAP_MINUTES = 30
DOUBLE_CHARGE_MINUTES = 10


def activity_slots(transactions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Attempts per customer and slot of ``gap_minutes``.

    Attempts of one slot are closer than the gap, so a slot is never split
    between sessions. Slots are plain sums and bounds: however busy a customer
    is, they aggregate before the shuffle, and a day has few of them.
    """
    time, success = F.col("transaction_time"), is_success()
    return (transactions.groupBy("customer_id", slot_of(time, gap_minutes * 60).alias("slot"))
            .agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"), F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(success, F.lit(1))).alias("successes"),
                 F.count(F.when(is_failure(), F.lit(1))).alias("failures"),
                 F.sum(F.when(success, F.col("charged_amount").cast("decimal(20,0)"))).cast(AMOUNT_TYPE).alias("spent"),
                 F.min(F.when(is_failure(), time)).alias("first_failure"),
                 F.max(F.when(success, time)).alias("last_success")))


def merged_slots() -> list[Column]:
    """Aggregates that put rows of :func:`activity_slots` for the same slot, but of different attempts, together."""
    return [*(F.min(c).alias(c) for c in ("first_time", "first_failure")), *(F.max(c).alias(c) for c in ("last_time", "last_success")),
            *(F.sum(c).alias(c) for c in ("attempts", "successes", "failures")), F.sum("spent").cast(AMOUNT_TYPE).alias("spent")]


def sessions_of(slots: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from the rows of :func:`activity_slots`."""
    marked = slots.selectExpr("*", f"""coalesce(first_time - lag(last_time) OVER (PARTITION BY customer_id ORDER BY slot)
                                       > INTERVAL '{gap_minutes}' MINUTE, true) AS opens""")
    numbered = marked.selectExpr("*", "count_if(opens) OVER (PARTITION BY customer_id ORDER BY slot) AS session")
    return (numbered.groupBy("customer_id", "session")
            .agg(F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
                 *(F.sum(c).alias(c) for c in ("attempts", "successes", "failures")),
                 F.sum("spent").cast(AMOUNT_TYPE).alias("spent"),
                 F.coalesce(F.max("last_success") > F.min("first_failure"), F.lit(False)).alias("recovered"))
            .drop("session"))


def payment_sessions(star: Star, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each customer's attempts grouped into sessions: how many tries a visit takes and how it ends.

    An attempt more than ``gap_minutes`` after the customer's previous one
    opens a new session. ``recovered`` tells whether a success followed a
    failure. Repeated rows count once.
    """
    columns = ["customer_id", "status_id", "charged_amount", "transaction_time"]
    return sessions_of(activity_slots(star.facts().distinct().select(*columns), gap_minutes), gap_minutes)


PAYMENT_SESSIONS_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
g AS (SELECT *, coalesce(transaction_time - lag(transaction_time) OVER (PARTITION BY customer_id ORDER BY transaction_time)
                         > INTERVAL {SESSION_GAP_MINUTES} MINUTE, true) AS opens FROM f),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY transaction_time
                                                  ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT customer_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end, count(*) AS attempts,
       count(*) FILTER (WHERE status_id = 1) AS successes, count(*) FILTER (WHERE status_id <> 1) AS failures,
       CAST(sum(charged_amount) FILTER (WHERE status_id = 1) AS DECIMAL(38,2)) AS spent,
       coalesce(max(transaction_time) FILTER (WHERE status_id = 1) > min(transaction_time) FILTER (WHERE status_id <> 1), false)
           AS recovered
FROM s GROUP BY customer_id, n
"""


def possible_double_charges(star: Star, within_minutes: int = DOUBLE_CHARGE_MINUTES) -> DataFrame:
    """Charges that follow an equal charge of the same customer within minutes.

    Equal means the same scenario and amount. Each charge is compared with the
    one right before it. That one can only lie in the same slot of
    ``within_minutes`` or the slot before, so charges are sorted slot by slot,
    and a customer with very many equal charges is spread over many tasks.
    """
    charge = ["transaction_id", "customer_id", "scenario_id", "charged_amount"]
    charges = (star.facts(columns=[*charge, "status_id", "transaction_time"])
               .where(is_success() & F.col("scenario_id").isNotNull() & (F.col("charged_amount") > 0))
               .groupBy(*charge).agg(F.min("transaction_time").alias("charge_time")))
    slot = slot_of(F.col("charge_time"), within_minutes * 60)

    def before(column: str) -> Column:
        return F.expr(f"""lag({column}) OVER (PARTITION BY customer_id, scenario_id, charged_amount, slot
                          ORDER BY charge_time, transaction_id)""")

    # A copy of each charge stands in the next slot, as a predecessor only.
    placed = charges.withColumn("place", F.explode(F.array(F.struct(slot.alias("slot"), F.lit(True).alias("own")),
                                                           F.struct((slot + 1).alias("slot"), F.lit(False).alias("own"))))
                                ).select(*charge, "charge_time", "place.*")
    return (placed.withColumns({"earlier_transaction_id": before("transaction_id"), "earlier_time": before("charge_time")})
            .where(f"own AND charge_time - earlier_time <= INTERVAL '{within_minutes}' MINUTE")
            .select(*charge, "charge_time", "earlier_transaction_id", "earlier_time"))


POSSIBLE_DOUBLE_CHARGES_SQL = f"""
WITH c AS (SELECT transaction_id, customer_id, scenario_id, charged_amount, min(transaction_time) AS charge_time
           FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
           WHERE status_id = 1 AND scenario_id IS NOT NULL AND charged_amount > 0 GROUP BY ALL),
p AS (SELECT *, lag(transaction_id) OVER w AS earlier_transaction_id, lag(charge_time) OVER w AS earlier_time FROM c
      WINDOW w AS (PARTITION BY customer_id, scenario_id, charged_amount ORDER BY charge_time, transaction_id))
SELECT * FROM p WHERE charge_time - earlier_time <= INTERVAL {DOUBLE_CHARGE_MINUTES} MINUTE
"""
