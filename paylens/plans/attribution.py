"""Which promotions full-price payments go back to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import AMOUNT_TYPE, is_promotional, is_success, label_key
from paylens.functions.sql_text import key, promotional
from paylens.operators.lookup import with_labels
from paylens.operators.time_slots import latest_before
from paylens.sources.star import Star


def promotion_attribution(star: Star) -> DataFrame:
    """Promotion codes by the full-price payments that followed their use.

    Each successful payment without a promotion is credited to the code that
    the customer last used for the same sub-category, or to NULL. Of codes used
    at the same moment the least counts. Repeated rows count once.
    """
    paid = star.facts().distinct().where(is_success())
    labelled = (with_labels(paid, star.scenario, "scenario_id", ["sub_category"], how="inner")
                .where("sub_category IS NOT NULL")
                .select("customer_id", "sub_category", "transaction_time", "charged_amount",
                        F.when(is_promotional(), F.rtrim("promotion_id")).alias("spelling")))
    # The same condition for all that is made of the promotional rows, so that Spark reads and moves them once.
    promotional = labelled.withColumn("code_key", label_key("spelling")).where("spelling IS NOT NULL AND code_key IS NOT NULL")
    codes = promotional.groupBy("code_key").agg(F.min("spelling").alias("code"))
    # Only promotional rows look for their code; the many others would all meet under the key NULL.
    coded = promotional.join(codes, "code_key")
    uses = coded.groupBy("sub_category", F.col("code").alias("promotion_id")).agg(F.count(F.lit(1)).alias("uses"))
    used = coded.groupBy("customer_id", "sub_category", "transaction_time").agg(F.min("code").alias("code"))
    full_price = (labelled.where("spelling IS NULL AND customer_id IS NOT NULL AND transaction_time IS NOT NULL")
                  .select("customer_id", "sub_category", "transaction_time", "charged_amount"))
    credited = (latest_before(full_price.unionByName(used, allowMissingColumns=True),
                              ["customer_id", "sub_category"], "transaction_time", "code", "promotion_id")
                .where("code IS NULL")
                .select("sub_category", "promotion_id", "customer_id", F.lit(0).cast("long").alias("uses"),
                        F.lit(1).cast("long").alias("n"), F.col("charged_amount").cast("decimal(20,0)").alias("amount")))
    # One row per customer first, so that distinct customers are a plain count.
    by_customer = (credited.unionByName(uses, allowMissingColumns=True).groupBy("sub_category", "promotion_id", "customer_id")
                   .agg(F.sum("uses").alias("uses"), F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return by_customer.groupBy("sub_category", "promotion_id").agg(
        F.sum("uses").alias("promotion_trans"), F.coalesce(F.sum("n"), F.lit(0)).alias("following_trans"),
        F.count("customer_id").alias("following_customers"), F.sum("amount").cast(AMOUNT_TYPE).alias("following_amount"))


PROMOTION_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT scenario_id, min(sub_category) OVER (PARTITION BY {key('sub_category')}) AS sub_category
           FROM dim_scenario WHERE sub_category IS NOT NULL),
f AS (SELECT f.*, s.sub_category, CASE WHEN {promotional()} THEN rtrim(promotion_id) END AS spelling
      FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
      JOIN s ON s.scenario_id = f.scenario_id WHERE status_id = 1),
c AS (SELECT *, CASE WHEN spelling IS NOT NULL THEN min(spelling) OVER (PARTITION BY lower(spelling)) END AS code FROM f),
u AS (SELECT customer_id, sub_category, transaction_time, min(code) AS code FROM c WHERE code IS NOT NULL GROUP BY ALL),
a AS (SELECT p.*, u.code AS credited FROM (SELECT * FROM c WHERE code IS NULL) p ASOF LEFT JOIN u
      ON p.customer_id = u.customer_id AND p.sub_category = u.sub_category AND p.transaction_time > u.transaction_time),
m AS (SELECT sub_category, code AS promotion_id, count(*) AS uses, 0 AS n, NULL AS customer_id, NULL AS amount
      FROM c WHERE code IS NOT NULL GROUP BY ALL
      UNION ALL SELECT sub_category, credited, 0, 1, customer_id, charged_amount FROM a)
SELECT sub_category, promotion_id, CAST(sum(uses) AS BIGINT) AS promotion_trans, CAST(sum(n) AS BIGINT) AS following_trans,
       count(DISTINCT customer_id) AS following_customers, CAST(sum(amount) AS DECIMAL(38,2)) AS following_amount
FROM m GROUP BY 1, 2
"""
