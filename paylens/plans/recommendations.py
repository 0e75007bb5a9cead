"""Services to offer a customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.plans.usage import service_use
from paylens.sources.star import Star

PRIOR_WEIGHT = 20


def next_service_recommendations(star: Star, cutoff: str = "2020-10-01", offers: int = 3) -> DataFrame:
    """The ``offers`` services that suit each customer best among those not used before ``cutoff``.

    A service scores by how many users of each service the customer knows also
    use it, averaged over these services and drawn towards its share of all
    customers where users are few. ``used_later`` tells whether the customer
    took the service up from the cutoff on; nothing from then on enters the
    choice. Customers with the same services get the same offers, so each set of
    services is scored once.
    """
    before = F.col("transaction_time") < F.lit(cutoff).cast("timestamp_ntz")
    use = (service_use(star, "sub_category").withColumnRenamed("sub_category", "service").groupBy("customer_id", "service")
           .agg(F.bool_or(before).alias("before"), F.bool_or(~before).alias("later")))
    # A customer has at most as many services as the lookup lists.
    customers = (use.groupBy("customer_id")
                 .agg(F.array_sort(F.collect_list(F.when(F.col("before"), F.col("service")))).alias("known"),
                      F.collect_list(F.when(F.col("later"), F.col("service"))).alias("later"))
                 .where(F.size("known") > 0))
    sets = customers.groupBy("known").agg(F.count(F.lit(1)).alias("customers"))
    both = (sets.select("known", "customers", F.explode("known").alias("service")).select("service", "customers", F.explode("known").alias("other"))
            .groupBy("service", "other").agg(F.sum("customers").alias("both")))
    users = both.where("service = other").select("service", F.col("both").alias("users"))
    everyone = sets.agg(F.sum("customers").alias("everyone"))
    # Every two services, also those that nobody uses together. Both sides are as small as the lookup.
    others = users.crossJoin(everyone).select(F.col("service").alias("other"), (F.col("users") / F.col("everyone")).alias("share"))
    likely = (users.crossJoin(others).join(both, ["service", "other"], "left")
              .select("service", "other", ((F.coalesce("both", F.lit(0)) + PRIOR_WEIGHT * F.col("share"))
                                           / (F.col("users") + PRIOR_WEIGHT)).alias("chance")))
    # Rounded, so that the order of summing can't change the order of offers.
    scored = (sets.select("known", F.explode("known").alias("service")).join(F.broadcast(likely), "service")
              .where(~F.array_contains("known", F.col("other")))
              .groupBy("known", "other").agg(F.round(F.avg("chance"), 9).alias("chance")))
    best = Window.partitionBy("known").orderBy(F.col("chance").desc(), "other")
    chosen = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= offers)
    return customers.join(chosen, "known").select(
        "customer_id", "position", F.col("other").alias("sub_category"), F.array_contains("later", F.col("other")).alias("used_later"))
