"""What promotions change, judged by customers who are alike but got none."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import is_promotional, is_success, month_of, year_of
from paylens.operators.lookup import keys_with_label
from paylens.operators.neighbours import with_neighbours
from paylens.session import shared_folder
from paylens.sources.star import Star

log = logging.getLogger(__name__)

RETURN_DAYS = 90
HABITS = ["month", "size", "months_silent", "used_promotions"]
PRIOR_WEIGHT = 20


def starting_customers(star: Star, sub_category: str, year: int, return_days: int) -> DataFrame:
    """Customers by their first payment for a sub-category in ``year``: what they
    did before it, whether it was promoted, and whether they came back unpromoted.

    Repeated rows count once.
    """
    services = keys_with_label(star.scenario, "scenario_id", "sub_category", sub_category).withColumn("wanted", F.lit(True))
    paid = (star.facts().where(is_success()).distinct().join(services, "scenario_id", "left")
            .select("customer_id", "transaction_time", F.coalesce("wanted", F.lit(False)).alias("wanted"), is_promotional().alias("promoted")))
    time = F.col("transaction_time")
    starts = (paid.where(F.col("wanted") & (year_of() == year)).groupBy("customer_id").agg(F.min(time).alias("start")))
    earlier = time < F.col("start")
    back = F.col("wanted") & ~F.col("promoted") & (time > F.col("start")) & (time <= F.col("start") + F.make_dt_interval(F.lit(return_days)))
    return (paid.join(starts, "customer_id").groupBy("customer_id", "start")
            .agg(F.count_if(earlier).alias("earlier_successes"), F.max(F.when(earlier, time)).alias("last_success"),
                 F.coalesce(F.bool_or(F.when(earlier, F.col("promoted"))), F.lit(False)).alias("used_promotions"),
                 F.bool_or(F.col("wanted") & F.col("promoted") & (time == F.col("start"))).alias("promoted"),
                 F.bool_or(back).alias("returned"))
            .select("*", month_of("start").alias("month"), F.floor(F.log2(F.col("earlier_successes") + 1)).alias("size"),
                    F.coalesce(F.floor(F.datediff("start", "last_success") / 30), F.lit(-1)).alias("months_silent")))


def promotion_effect(star: Star, sub_category: str = "Electricity", year: int = 2020, return_days: int = RETURN_DAYS) -> DataFrame:
    """Each customer who started with a promotion beside a similar one who started without.

    The match started in the same month and comes as close as any in earlier
    successes. Among equals the nearest propensity decides: the share that
    started with a promotion among customers with the same habits, drawn towards
    the overall share where they are few. Whether anybody returned plays no part
    in it. One customer may match several; without any in the month the match is
    NULL. The average effect is logged with its standard error.
    """
    shared_folder(star.spark)
    customers = starting_customers(star, sub_category, year, return_days).checkpoint(eager=True)
    habits = customers.groupBy(*HABITS).agg(F.count(F.lit(1)).alias("alike"), F.count_if("promoted").alias("alike_promoted"))
    overall = customers.agg(F.avg(F.col("promoted").cast("int")).alias("share"))
    propensity = (F.col("alike_promoted") + PRIOR_WEIGHT * F.col("share")) / (F.col("alike") + PRIOR_WEIGHT)
    scored = (customers.join(habits, HABITS).crossJoin(F.broadcast(overall))
              .select("customer_id", "month", "earlier_successes", "promoted", "returned", propensity.alias("propensity"),
                      F.xxhash64("customer_id").alias("shuffled")))
    candidate = F.struct("customer_id", "earlier_successes", "returned", "propensity")
    near = with_neighbours(scored, ["month"], ["earlier_successes", "propensity", "shuffled", "customer_id"], ~F.col("promoted"), candidate)

    def distance(side: str) -> Column:
        return F.struct(*(F.abs(F.col(c) - F.col(f"{side}.{c}")) for c in ("earlier_successes", "propensity")))

    before, after = F.col("before"), F.col("after")
    closer = F.when(after.isNull() | (before.isNotNull() & (distance("before") <= distance("after"))), before).otherwise(after)
    pairs = (near.where("promoted").withColumn("match", closer)
             .select("customer_id", F.col("match.customer_id").alias("match_id"), "earlier_successes",
                     F.col("match.earlier_successes").alias("match_earlier_successes"), "returned",
                     F.col("match.returned").alias("match_returned")).checkpoint(eager=True))
    effect = average_effect(pairs).first()
    if effect.pairs:
        log.info("%s promotions change the share of returning customers by %.4f (standard error %.4f, %d pairs)",
                 sub_category, effect.effect, effect.standard_error, effect.pairs)
    return pairs


def average_effect(pairs: DataFrame) -> DataFrame:
    """The mean difference in returning between matched customers, and its standard error.

    Pairs that share a match are not independent, so their deviations are summed
    before they are squared.
    """
    gain = F.col("returned").cast("int") - F.col("match_returned").cast("int")
    by_match = pairs.where("match_id IS NOT NULL").groupBy("match_id").agg(F.count(F.lit(1)).alias("n"), F.sum(gain).alias("gain"))
    total, n = F.sum("gain"), F.sum("n")
    effect = total / n
    # The sum of (gain - effect * n) squared over all matches, written out.
    squares = F.sum(F.col("gain") * F.col("gain")) - 2 * effect * F.sum(F.col("gain") * F.col("n")) + effect * effect * F.sum(F.col("n") * F.col("n"))
    return by_match.agg(F.coalesce(n, F.lit(0)).alias("pairs"), effect.alias("effect"),
                        (F.sqrt(F.greatest(squares, F.lit(0.0))) / n).alias("standard_error"))


def promotion_effect_estimate(star: Star, sub_category: str = "Electricity", year: int = 2020, return_days: int = RETURN_DAYS) -> DataFrame:
    """:func:`average_effect` of the pairs of :func:`promotion_effect`, in one row."""
    return average_effect(promotion_effect(star, sub_category, year, return_days))
