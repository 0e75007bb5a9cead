"""How customers move between services, and when use breaks from its pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import is_success, month_of, year_of
from paylens.functions.sql_text import key
from paylens.operators.lookup import with_labels
from paylens.session import run_folder
from paylens.sources.star import Star

LEAST_SHARE = 0.05
LONG_SHARE = 0.001
SKETCH_BITS = 13  # 8,192 entries: counts up to that are exact, larger ones within about 1 %


def service_use(star: Star, label: str, repeats: bool = True) -> DataFrame:
    """Successful transactions (customer_id, ``label``, transaction_time) with a known label."""
    facts = (star.facts(columns=["customer_id", "scenario_id", "status_id", "transaction_time"]) if repeats
             else star.facts().distinct())
    return (with_labels(facts.where(is_success()), star.scenario, "scenario_id", [label], how="inner")
            .where(F.col(label).isNotNull()).select("customer_id", label, "transaction_time"))


def with_short_histories(use: DataFrame, long_share: float = LONG_SHARE) -> DataFrame:
    """``use`` without the rows of long histories that can't decide which service follows which.

    A history is long if it has more than ``long_share`` of all rows, so there
    are few of them. Between two times at which such a customer takes up a new
    service, only the earliest and latest use of each service count. Its rows
    are reduced to these where they lie; the others stay as they are.
    """
    sizes = use.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_rows"))
    long = F.broadcast(sizes.where(F.col("number_rows") > sizes.agg(F.sum("number_rows") * long_share).scalar())
                       .select("customer_id"))
    starts = (use.join(long, "customer_id").groupBy("customer_id", "service").agg(F.min("transaction_time").alias("start"))
              .groupBy("customer_id").agg(F.collect_list("start").alias("starts")))
    decisive = (use.join(F.broadcast(starts), "customer_id")
                .groupBy("customer_id", "service", F.expr("size(filter(starts, t -> t < transaction_time))").alias("started"))
                .agg(F.array(F.min("transaction_time"), F.max("transaction_time")).alias("times"))
                .select("customer_id", "service", F.explode("times").alias("transaction_time")))
    return use.join(long, "customer_id", "left_anti").unionByName(decisive)


def payment_sequences(star: Star, least_share: float = LEAST_SHARE) -> DataFrame:
    """Services that customers take up one after another, in twos and threes.

    A customer follows a sequence who used its services in that order at
    rising times, whatever lies between. Only sequences that at least
    ``least_share`` of all customers follow are listed. Each customer becomes
    one row with the times of its services. The sequences it follows are
    listed and counted in place, so that only counts are moved. What matters of
    a sequence of two is the earliest time at which it is complete.
    """
    use = service_use(star, "sub_category").withColumnRenamed("sub_category", "service")
    least = use.agg(F.count_distinct("customer_id") * least_share).scalar()
    histories = (with_short_histories(use).repartition("customer_id")
                 .groupBy("customer_id", "service").agg(F.collect_set("transaction_time").alias("times"))
                 .groupBy("customer_id").agg(F.collect_list(F.struct(
                     "service", "times", F.array_max("times").alias("last_time"))).alias("services")))
    # A NULL ends a sequence early, so that the starts of sequences are counted with them.
    seconds = (histories.selectExpr("services", "explode(services) AS first")
               .selectExpr("services", "first.service AS first_service", "array_min(first.times) AS start")
               .selectExpr("services", "first_service", """concat(
                   array(named_struct('service', CAST(NULL AS string), 'reached', CAST(NULL AS timestamp_ntz))),
                   transform(filter(services, s -> s.last_time > start),
                             s -> named_struct('service', s.service, 'reached', array_min(filter(s.times, t -> t > start))))) AS seconds"""))
    followed = (seconds.selectExpr("first_service", """explode(transform(seconds, s -> named_struct('service', s.service, 'thirds',
                    concat(array(CAST(NULL AS string)), transform(filter(services, u -> u.last_time > s.reached), u -> u.service))))) AS second""")
                .selectExpr("first_service", "second.service AS second_service", "explode(second.thirds) AS third_service"))
    names = ["first_service", "second_service", "third_service"]
    counts = followed.groupBy(*names).agg(F.count(F.lit(1)).alias("customers"))
    users = F.max(F.expr("if(second_service IS NULL, customers, NULL)")).over(Window.partitionBy("first_service"))
    pairs = F.max(F.expr("if(third_service IS NULL, customers, NULL)")).over(Window.partitionBy("first_service", "second_service"))
    return (counts.select("*", users.alias("users"), pairs.alias("pairs"))
            .where(F.col("second_service").isNotNull() & (F.col("customers") >= least))
            .select(*names, "customers", F.expr("customers / if(third_service IS NULL, users, pairs)").alias("confidence")))


PAYMENT_SEQUENCES_SQL = f"""
WITH s AS (SELECT scenario_id, min(sub_category) OVER (PARTITION BY {key('sub_category')}) AS service
           FROM dim_scenario WHERE sub_category IS NOT NULL),
u AS (SELECT DISTINCT customer_id, service, transaction_time AS t
      FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
      JOIN s ON s.scenario_id = f.scenario_id WHERE status_id = 1),
b AS (SELECT customer_id, service, min(t) AS t FROM u GROUP BY ALL),
p AS (SELECT customer_id, b.service AS a, u.service AS b, min(u.t) AS t FROM b JOIN u USING (customer_id) WHERE u.t > b.t GROUP BY ALL),
q AS (SELECT DISTINCT customer_id, p.a, p.b, u.service AS c FROM p JOIN u USING (customer_id) WHERE u.t > p.t),
n1 AS (SELECT service AS a, count(*) AS n FROM b GROUP BY 1),
n2 AS (SELECT a, b, count(*) AS n FROM p GROUP BY 1, 2),
n3 AS (SELECT a, b, c, count(*) AS n FROM q GROUP BY 1, 2, 3),
r AS (SELECT a AS first_service, b AS second_service, NULL AS third_service, n2.n AS customers, n2.n / n1.n AS confidence
      FROM n2 JOIN n1 USING (a)
      UNION ALL SELECT a, b, c, n3.n, n3.n / n2.n FROM n3 JOIN n2 USING (a, b))
SELECT * FROM r WHERE customers >= {LEAST_SHARE} * (SELECT count(DISTINCT customer_id) FROM u)
"""


def store_monthly_sketches(star: Star, path: str) -> None:
    """Write one sketch of the successful customers of each category and month."""
    use = service_use(star, "category")
    (use.groupBy(year_of().alias("year"), month_of().alias("month"), "category")
     .agg(F.theta_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
     .write.mode("overwrite").parquet(path))


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Customers of every category and month who are active in any category in a later month.

    ``sketches`` is what :func:`store_monthly_sketches` wrote: one small row
    per category and month, however many customers there are. Counts are
    estimates.
    """
    sides = [sketches.select(*(F.col(c).alias(f"{side}_{c}") for c in ("year", "month", "category")),
                             F.col("customers").alias(f"{side}_sketch"),
                             F.theta_sketch_estimate("customers").alias(f"{side}_customers")) for side in ("from", "to")]
    later = F.struct("to_year", "to_month") > F.struct(F.col("from_year").alias("to_year"), F.col("from_month").alias("to_month"))
    return sides[0].join(sides[1], later).select(
        "from_year", "from_month", "from_category", "to_year", "to_month", "to_category", "from_customers", "to_customers",
        F.theta_sketch_estimate(F.theta_intersection("from_sketch", "to_sketch")).alias("shared_customers"))


def cross_category_retention(star: Star, store: str | None = None) -> DataFrame:
    """:func:`shared_customers` from summaries stored in ``store``, or in a folder of this run."""
    store = store or run_folder(star.spark, "customer_sketches")
    store_monthly_sketches(star, store)
    return shared_customers(star.spark.read.parquet(store))


def unusual_category_days(star: Star, first_day: str = "2019-01-01", last_day: str = "2020-12-31", weeks: int = 8,
                          times: int = 5) -> DataFrame:
    """Days on which a category's successful payments break from its weekly pattern.

    A day is compared with the same weekday of the ``weeks`` before. It is
    unusual if it differs from their median by more than ``times`` the median
    of their own differences (at least 1). The first weeks have nothing to be
    compared with. Repeated rows count once.
    """
    use = service_use(star, "category", repeats=False)
    counted = use.groupBy("category", F.to_date("transaction_time").alias("day")).agg(F.count(F.lit(1)).alias("number_trans"))
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    calendar = (use.select("category").distinct().select("category", days.alias("day"))
                .join(counted, ["category", "day"], "left").fillna(0, ["number_trans"]))
    before = ", ".join(f"lag(number_trans, {7 * week}) OVER (PARTITION BY category ORDER BY day)" for week in range(1, weeks + 1))

    def median(values: str) -> str:
        return f"(get(array_sort({values}), {(weeks - 1) // 2}) + get(array_sort({values}), {weeks // 2})) / 2"

    return (calendar.selectExpr("*", f"array({before}) AS earlier")
            .selectExpr("category", "day", "number_trans", "earlier",
                        f"if(get(earlier, {weeks - 1}) IS NOT NULL, {median('earlier')}, NULL) AS expected")
            .selectExpr("category", "day", "number_trans", "expected",
                        f"if(expected IS NOT NULL, {median('transform(earlier, n -> abs(n - expected))')}, NULL) AS spread")
            .selectExpr("*", f"abs(number_trans - expected) > {times} * greatest(spread, 1) AS unusual"))


UNUSUAL_CATEGORY_DAYS_SQL = f"""
WITH s AS (SELECT scenario_id, min(category) OVER (PARTITION BY {key('category')}) AS category
           FROM dim_scenario WHERE category IS NOT NULL),
u AS (SELECT s.category, CAST(transaction_time AS DATE) AS day
      FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
      JOIN s ON s.scenario_id = f.scenario_id WHERE status_id = 1),
d AS (SELECT category, CAST(day AS DATE) AS day FROM (SELECT DISTINCT category FROM u),
      (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS day)),
n AS (SELECT d.*, count(u.day) AS number_trans FROM d LEFT JOIN u ON u.category = d.category AND u.day = d.day GROUP BY ALL),
e AS (SELECT n.category, n.day, n.number_trans, median(p.number_trans) AS expected, list(p.number_trans) AS earlier
      FROM n LEFT JOIN n p ON p.category = n.category AND n.day - p.day BETWEEN 7 AND 56 AND (n.day - p.day) % 7 = 0
             AND n.day >= DATE '2019-01-01' + 56 GROUP BY ALL),
r AS (SELECT category, day, number_trans, expected, (SELECT median(abs(x - expected)) FROM unnest(earlier) AS t(x)) AS spread FROM e)
SELECT *, abs(number_trans - expected) > 5 * greatest(spread, 1) AS unusual FROM r
"""
