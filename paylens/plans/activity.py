"""The clean labelled transaction table, and who uses what on how many channels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import AMOUNT_TYPE, is_promotional, is_success, month_of, year_of
from paylens.functions.sql_text import key, promotional
from paylens.operators.lookup import canonical_labels, with_labels
from paylens.plans.customers import write_partitioned_table
from paylens.sources.star import FACT_COLUMNS, Star

LABELS = {"transaction_type": "scenario", "sub_category": "scenario", "category": "scenario",
          "payment_method": "payment_channel", "payment_platform": "platform", "status_description": "status"}


def labelled_transactions(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Every distinct fact row with the labels of all four lookups.

    A NULL or unknown id gives NULL labels and keeps the row. Year and month
    are those of the transaction's time, not of the table it came from.
    """
    rows = star.facts(years).dropDuplicates(FACT_COLUMNS)
    for name in dict.fromkeys(LABELS.values()):
        labels = [label for label, lookup in LABELS.items() if lookup == name]
        rows = with_labels(rows, star.lookup(f"dim_{name}"), f"{name}_id", labels)
    return rows.select(
        *FACT_COLUMNS, *LABELS, F.coalesce(is_success(), F.lit(False)).alias("is_success"),
        is_promotional().alias("is_promotion"), year_of().alias("year"), month_of().alias("month"))


_LOOKUPS_SQL = ",\n".join(
    f"{name} AS (SELECT {name}_id, "
    + ", ".join(f"min({c}) OVER (PARTITION BY {key(c)}) AS {c}" for c, owner in LABELS.items() if owner == name)
    + f" FROM dim_{name})" for name in dict.fromkeys(LABELS.values()))

LABELLED_TRANSACTIONS_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
{_LOOKUPS_SQL}
SELECT {', '.join(f'f.{c}' for c in FACT_COLUMNS)}, {', '.join(LABELS)},
       coalesce(f.status_id = 1, false) AS is_success, {promotional('f.promotion_id')} AS is_promotion,
       CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month
FROM f LEFT JOIN scenario USING (scenario_id) LEFT JOIN payment_channel USING (payment_channel_id)
LEFT JOIN platform USING (platform_id) LEFT JOIN status USING (status_id)
"""


def write_labelled_transactions(table: DataFrame, path: str) -> None:
    """Write the table by year and month, replacing all of an earlier one.

    Ranges include the transaction id, so a busy month or customer spreads
    over many tasks.
    """
    n = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    write_partitioned_table(table.repartitionByRange(n, "year", "month", "transaction_id"), path, ["year", "month"])


CUBE_LABELS = {"by_category": "category", "by_platform": "payment_platform", "by_method": "payment_method"}
CUBE_PARTS = 4  # times the usual number of tasks, as each holds its rows once per subset


def activity_cube(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Monthly successes, customers and amount for every subset of three labels.

    The ``by_`` columns tell which labels a row is broken down by; within
    these, NULL is a group of its own. Facts are dealt once by customer and
    month. Repeated rows, and the rows of one customer for each subset, then lie
    together, so that customers are counted exactly and only totals move again.
    """
    month = ["year", "month"]
    parts = CUBE_PARTS * int(star.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (star.facts(years).where(is_success()).withColumns({"year": year_of(), "month": month_of()})
            .repartition(parts, "customer_id", *month).dropDuplicates([*FACT_COLUMNS, *month]))
    rows = with_labels(rows, star.scenario, "scenario_id", ["category"])
    rows = with_labels(rows, star.platform, "platform_id", ["payment_platform"])
    rows = with_labels(rows, star.channel, "payment_channel_id", ["payment_method"])
    labels = list(CUBE_LABELS.values())
    used = (rows.groupBy(*month, *labels, "customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("charged_amount").cast("decimal(20,0)")).alias("amount")))
    subsets = F.array(*(F.struct(*(F.lit(chosen).alias(flag) for flag, chosen in zip(CUBE_LABELS, subset)))
                        for subset in product([False, True], repeat=len(labels))))
    per_customer = (used.withColumn("subset", F.explode(subsets))
                    .select(*month, "customer_id", "subset.*", "n", "amount",
                            *(F.when(F.col(f"subset.{flag}"), F.col(label)).alias(label) for flag, label in CUBE_LABELS.items()))
                    .groupBy(*month, "customer_id", *CUBE_LABELS, *labels).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return (per_customer.groupBy(*month, *CUBE_LABELS, *labels)
            .agg(F.sum("n").alias("number_trans"), F.count(F.lit(1)).alias("number_cus"),
                 F.sum("amount").cast(AMOUNT_TYPE).alias("total_amount")))


ACTIVITY_CUBE_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
{_LOOKUPS_SQL},
r AS (SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
             category, payment_platform, payment_method, customer_id, charged_amount
      FROM f LEFT JOIN scenario USING (scenario_id) LEFT JOIN payment_channel USING (payment_channel_id)
      LEFT JOIN platform USING (platform_id) WHERE status_id = 1)
SELECT year, month, grouping(category) = 0 AS by_category, grouping(payment_platform) = 0 AS by_platform,
       grouping(payment_method) = 0 AS by_method, category, payment_platform, payment_method,
       count(*) AS number_trans, count(DISTINCT customer_id) AS number_cus,
       CAST(sum(charged_amount) AS DECIMAL(38,2)) AS total_amount
FROM r GROUP BY year, month, CUBE (category, payment_platform, payment_method)
"""


def subcategory_affinity(star: Star, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """How often customers of one sub-category also use another.

    Customers with the same set of sub-categories are counted together before
    pairs are formed, so pairs come from the few different sets and not from
    each customer.
    """
    names = (canonical_labels(star.scenario, "scenario_id", ["sub_category"])
             .where(F.col("sub_category").isNotNull()))
    used = (star.facts(years, ["customer_id", "scenario_id", "status_id"]).where(is_success())
            .join(names, "scenario_id").select("customer_id", "sub_category").distinct())
    sets = (used.groupBy("customer_id").agg(F.sort_array(F.collect_list("sub_category")).alias("used"))
            .groupBy("used").agg(F.count(F.lit(1)).alias("n")))
    # NULL stands for any sub-category: its pair with itself counts all customers.
    either = F.concat("used", F.array(F.lit(None).cast("string")))
    pairs = (sets.select("n", "used", F.explode(either).alias("a")).select("n", "a", F.explode(either).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("both")))
    # At most one row per pair of sub-categories: windows over all of them are cheap.
    own = F.when(F.col("a").eqNullSafe(F.col("b")), F.col("both"))
    counted = pairs.withColumns({
        "of_a": F.max(own).over(Window.partitionBy("a")), "of_b": F.max(own).over(Window.partitionBy("b")),
        "of_all": F.max(F.when(F.col("a").isNull(), own)).over(Window.partitionBy())})
    confidence = F.col("both") / F.col("of_a")
    return counted.where("a != b").select(
        F.col("a").alias("from_sub_category"), F.col("b").alias("to_sub_category"),
        F.col("of_a").alias("customers_from"), F.col("of_b").alias("customers_to"),
        F.col("both").alias("customers_both"), confidence.alias("confidence"),
        (confidence / (F.col("of_b") / F.col("of_all"))).alias("lift"))


SUBCATEGORY_AFFINITY_SQL = f"""
WITH f AS (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020),
{_LOOKUPS_SQL},
u AS (SELECT DISTINCT customer_id, sub_category AS s FROM f JOIN scenario USING (scenario_id)
      WHERE status_id = 1 AND sub_category IS NOT NULL),
c AS (SELECT s, count(*) AS n FROM u GROUP BY 1),
p AS (SELECT a.s AS a, b.s AS b, count(*) AS n FROM u a JOIN u b ON a.customer_id = b.customer_id AND a.s <> b.s GROUP BY 1, 2)
SELECT p.a AS from_sub_category, p.b AS to_sub_category, ca.n AS customers_from, cb.n AS customers_to,
       p.n AS customers_both, p.n / ca.n AS confidence,
       p.n / ca.n / (cb.n / (SELECT count(DISTINCT customer_id) FROM u)) AS lift
FROM p JOIN c ca ON ca.s = p.a JOIN c cb ON cb.s = p.b
"""
