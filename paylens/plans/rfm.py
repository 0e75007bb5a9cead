"""RFM (recency, frequency, monetary) segmentation of paying customers.

Input is successful transactions of one category over several yearly
tables, appended without removing repeats: a repeated row raises the
monetary value but not the frequency, which counts distinct ids.

Each metric is turned into a percent rank oriented so that high is good
(recent, frequent, big spender), the rank into a tier where 1 is best, and
the three tiers into a score such as '143' and a segment label.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import as_date, index_month, index_year, is_success, label_key, month_index, percent_text
from paylens.functions.sql_text import key, pct
from paylens.operators.lookup import keys_with_label
from paylens.operators.ranking import (
    with_approx_percent_rank,
    bucket_count,
    exact_percent_rank,
    percent_rank_in_groups,
    quantile_bounds,
)
from paylens.session import shared_folder
from paylens.sources.star import Star

AS_OF = "2020-12-31"

# Segment rules, first match wins: (label, R tiers, F tiers, M tiers).
# Tiers run from 1 (best) to 4; the nine rules together label every score.
SEGMENT_RULES = [
    ("Best customers", (1,), (1,), (1,)),
    ("Lost Bad Customers", (3, 4), (3, 4), (1, 2, 3, 4)),
    ("Lost Customers", (3, 4), (2,), (1, 2, 3, 4)),
    ("Almost lost", (2,), (1,), (1, 2, 3, 4)),
    ("Loyal customers", (1,), (1,), (2, 3, 4)),
    ("Big Spender", (1, 2), (1, 2, 3), (1,)),
    ("New customers", (1, 2), (4,), (1, 2, 3, 4)),
    ("Hibernating", (3, 4), (1,), (1, 2, 3, 4)),
    ("Potential Loyalist", (1, 2), (2, 3), (2, 3, 4)),
]


def successes_of_category(star: Star, category: str, years: Sequence[int]) -> DataFrame:
    """Successful transactions of one category, with the year of their table and
    the amount as a decimal that sums exactly."""
    return (star.facts(years, ["customer_id", "transaction_id", "scenario_id", "status_id",
                               "charged_amount", "transaction_time"], with_source_year=True)
            .where(is_success())
            .join(keys_with_label(star.scenario, "scenario_id", "category", category),
                  "scenario_id", "left_semi")
            .withColumn("amount", F.col("charged_amount").cast("decimal(20,0)")))


def rfm_metrics(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
                as_of: str | datetime.date = AS_OF) -> DataFrame:
    """Per customer: days from the last transaction's date to ``as_of``
    (which does not filter rows), distinct transaction ids, and the summed
    amount of all rows."""
    return (successes_of_category(star, category, years).groupBy("customer_id")
            .agg(F.datediff(as_date(as_of), F.to_date(F.max("transaction_time")))
                 .cast("int").alias("recency"),
                 F.count_distinct("transaction_id").alias("frequency"),
                 F.sum("amount").cast("bigint").alias("monetary")))


def _metrics_cte(years: Sequence[int] = (2019, 2020), as_of: str = AS_OF) -> str:
    union = "\n  UNION ALL\n  ".join(
        f"""SELECT f.* FROM fact_transaction_{year} f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
  WHERE f.status_id = 1 AND {key('s.category')} = 'billing'""" for year in years)
    return f"""f AS (
  {union}),
m AS (SELECT customer_id,
             CAST(date_diff('day', CAST(max(transaction_time) AS DATE), DATE '{as_of}') AS INTEGER) AS recency,
             count(DISTINCT transaction_id) AS frequency, CAST(sum(charged_amount) AS BIGINT) AS monetary
      FROM f GROUP BY 1)"""


_RFM_METRICS_CTE = _metrics_cte()

RFM_METRICS_SQL = f"WITH {_RFM_METRICS_CTE}\nSELECT * FROM m"

METRICS = (("recency", "r_percent_rank", True),
           ("frequency", "f_percent_rank", False),
           ("monetary", "m_percent_rank", False))


def percent_ranks(metrics: DataFrame) -> DataFrame:
    """Exact percent ranks of the three metrics, without a single-partition
    window: recency descending, frequency and monetary ascending, ties
    sharing the lowest rank and a NULL metric lowest."""
    spark = metrics.sparkSession
    # The metrics are read seven times (quantiles, three histograms, three
    # joins back). Materialising them once in the shared checkpoint folder
    # reads the facts once and cuts the lineage, so a lost executor does not
    # send the rank stages back to the fact scan. One row per customer is
    # small next to the facts.
    shared_folder(spark)
    metrics = metrics.checkpoint(eager=True)
    bounds = quantile_bounds(metrics, [m for m, _, _ in METRICS], bucket_count(spark))
    out = metrics
    for metric, name, descending in METRICS:
        ranks = exact_percent_rank(metrics.select(metric), metric, bounds[metric],
                                   descending=descending, out=name)
        out = out.join(ranks, out[metric].eqNullSafe(ranks[metric]), "left").drop(ranks[metric])
    return out


def rfm_percent_ranks(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
                      as_of: str | datetime.date = AS_OF) -> DataFrame:
    """Percent rank of each customer's recency, frequency and monetary value
    among all RFM customers, high meaning good."""
    ranked = percent_ranks(rfm_metrics(star, category, years, as_of))
    return ranked.select("customer_id", "r_percent_rank", "f_percent_rank", "m_percent_rank")


def _percent_ranks_sql(metrics_cte: str) -> str:
    return f"""
WITH {metrics_cte}
SELECT customer_id,
       percent_rank() OVER (ORDER BY recency DESC NULLS LAST) AS r_percent_rank,
       percent_rank() OVER (ORDER BY frequency ASC NULLS FIRST) AS f_percent_rank,
       percent_rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS m_percent_rank
FROM m
"""


RFM_PERCENT_RANKS_SQL = _percent_ranks_sql(_RFM_METRICS_CTE)


def tier(rank: Column) -> Column:
    """Tier 4 up to a rank of 0.25, 3 up to 0.5, 2 up to 0.75, else 1."""
    return (F.when(rank <= 0.25, 4).when(rank <= 0.5, 3).when(rank <= 0.75, 2)
            .otherwise(1).cast("int"))


def with_scores(ranked: DataFrame) -> DataFrame:
    """Add r/f/m tiers and the three-digit score."""
    return (ranked.withColumn("r_tier", tier(F.col("r_percent_rank")))
            .withColumn("f_tier", tier(F.col("f_percent_rank")))
            .withColumn("m_tier", tier(F.col("m_percent_rank")))
            .withColumn("score", F.concat_ws("", *[F.col(c).cast("string")
                                                for c in ("r_tier", "f_tier", "m_tier")])))


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """The label of the first segment rule that the tiers meet."""
    label = None
    for name, rs, fs, ms in SEGMENT_RULES:
        cond = r.isin(*rs) & f.isin(*fs) & m.isin(*ms)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def with_segments(scored: DataFrame) -> DataFrame:
    return scored.withColumn("label", segment_label(F.col("r_tier"), F.col("f_tier"),
                                                    F.col("m_tier")))


def rfm_scores(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
               as_of: str | datetime.date = AS_OF) -> DataFrame:
    """RFM tiers (1 best) and the score per customer."""
    scored = with_scores(percent_ranks(rfm_metrics(star, category, years, as_of)))
    return scored.select("customer_id", "r_tier", "f_tier", "m_tier", "score")


def _tier_sql(c: str) -> str:
    return f"CASE WHEN {c} <= 0.25 THEN 4 WHEN {c} <= 0.5 THEN 3 WHEN {c} <= 0.75 THEN 2 ELSE 1 END"


def _scores_cte(metrics_cte: str) -> str:
    return f"""p AS ({_percent_ranks_sql(metrics_cte)}),
t AS (SELECT customer_id, {_tier_sql('r_percent_rank')} AS r_tier, {_tier_sql('f_percent_rank')} AS f_tier,
             {_tier_sql('m_percent_rank')} AS m_tier FROM p),
sc AS (SELECT customer_id, CAST(r_tier AS INTEGER) AS r_tier, CAST(f_tier AS INTEGER) AS f_tier,
              CAST(m_tier AS INTEGER) AS m_tier, concat(r_tier, f_tier, m_tier) AS score FROM t)"""

_RFM_SCORES_CTE = _scores_cte(_RFM_METRICS_CTE)

RFM_SCORES_SQL = f"WITH {_RFM_SCORES_CTE}\nSELECT * FROM sc"

_LABEL_SQL = "CASE " + " ".join(
    f"WHEN r_tier IN ({', '.join(map(str, rs))}) AND f_tier IN ({', '.join(map(str, fs))}) "
    f"AND m_tier IN ({', '.join(map(str, ms))}) THEN '{name}'"
    for name, rs, fs, ms in SEGMENT_RULES) + " END"


def rfm_segments(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
                 as_of: str | datetime.date = AS_OF) -> DataFrame:
    """Segment label per customer: the table that offers are sent from."""
    scored = with_segments(with_scores(percent_ranks(rfm_metrics(star, category, years, as_of))))
    return scored.select("customer_id", "score", "label")


RFM_SEGMENTS_SQL = f"WITH {_RFM_SCORES_CTE}\nSELECT customer_id, score, {_LABEL_SQL} AS label FROM sc"


def rfm_segment_counts(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
                       as_of: str | datetime.date = AS_OF) -> DataFrame:
    """Customers per segment, smallest segment first; empty segments have no
    row."""
    segments = rfm_segments(star, category, years, as_of)
    return (segments.groupBy("label").agg(F.count("customer_id").alias("number_of_customers"))
            .orderBy("number_of_customers"))


RFM_SEGMENT_COUNTS_SQL = f"""WITH {_RFM_SCORES_CTE},
l AS (SELECT customer_id, {_LABEL_SQL} AS label FROM sc)
SELECT label, count(customer_id) AS number_of_customers FROM l GROUP BY 1 ORDER BY 2
"""


def rfm_offer_assignment(star: Star, category: str = "Billing",
                         years: Sequence[int] = (2019, 2020),
                         as_of: str | datetime.date = AS_OF) -> DataFrame:
    """Each RFM customer with their segment and the offers meant for it.

    A segment with several offers gives its customers one row for each, and
    one without an offer a single row with NULL. Segment names compare without
    case and trailing spaces; offers for no known segment are not used.
    """
    segments = rfm_segments(star, category, years, as_of)
    offers = star.segment_offers.withColumn("_segment", label_key("segment"))
    return (segments.join(offers, label_key("label") == F.col("_segment"), "left")
            .select("customer_id", "score", "label", "offer_id", "offer"))


RFM_OFFER_ASSIGNMENT_SQL = f"""WITH {_RFM_SCORES_CTE},
l AS (SELECT customer_id, score, {_LABEL_SQL} AS label FROM sc)
SELECT customer_id, score, label, offer_id, offer
FROM l LEFT JOIN dim_segment_offer o ON {key('o.segment')} = {key('l.label')}
"""


def segments_in_periods(metrics: DataFrame, periods: Sequence[str]) -> DataFrame:
    """``metrics`` with the segment ``label`` of each customer among the customers of the same period.

    Three edges per metric and period decide all tiers, so the ranks are not
    joined back to the customers.
    """
    shared_folder(metrics.sparkSession)
    # Keys grow with the rank. An unknown amount is the lowest.
    keys = {"r": -F.col("recency").cast("long"), "f": F.col("frequency"), "m": F.coalesce("monetary", F.lit(-2**63))}
    metrics = metrics.withColumns(keys).checkpoint(eager=True)
    values = metrics.select(*periods, F.explode(F.create_map(*[x for k in keys for x in (F.lit(k), F.col(k))])).alias("metric", "value"))
    ranked = percent_rank_in_groups(values, [*periods, "metric"], "value")
    # One row per period.
    edges = ranked.groupBy(*periods).agg(*[
        F.max(F.when((F.col("metric") == k) & (tier(F.col("percent_rank")) >= t), F.col("value"))).alias(f"{k}{t}")
        for k in keys for t in (2, 3, 4)])
    tiers = [F.when(F.col(k) <= F.col(f"{k}4"), 4).when(F.col(k) <= F.col(f"{k}3"), 3).when(F.col(k) <= F.col(f"{k}2"), 2).otherwise(1)
             for k in keys]
    return (metrics.join(F.broadcast(edges), list(periods))
            .select(*periods, "customer_id", segment_label(*tiers).alias("label")))


def rfm_segment_history(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Customers per RFM segment as they stood at the end of each month of ``years``.

    A month sees all transactions up to its last day and ranks all customers
    with one, active in that month or not. Each customer keeps one row per
    active month; running totals over these few rows give every month's
    metrics, so the facts are not read again for each month.
    """
    months = 12 * (years[-1] - years[0] + 1)
    rows = (successes_of_category(star, category, years)
            .withColumn("month_no", F.greatest(month_index(base_year=years[0]), F.lit(0))).where(F.col("month_no") < months))
    # An id counts in the first month that has it.
    ids = (rows.groupBy("customer_id", "transaction_id").agg(F.min("month_no").alias("month_no"))
           .groupBy("customer_id", "month_no").agg(F.count("transaction_id").alias("new_ids")))
    active = (rows.groupBy("customer_id", "month_no").agg(F.sum("amount").alias("amount"), F.max("transaction_time").alias("last"))
              .join(ids, ["customer_id", "month_no"], "left"))
    so_far = Window.partitionBy("customer_id").orderBy("month_no")
    until = F.lead("month_no", 1, months).over(so_far) - 1
    standing = active.select(
        "customer_id", "month_no", until.alias("until"), F.max("last").over(so_far).alias("last"),
        F.coalesce(F.sum("new_ids").over(so_far), F.lit(0)).alias("frequency"), F.sum("amount").over(so_far).cast("bigint").alias("monetary"))
    monthly = (standing.withColumn("month_no", F.explode(F.sequence("month_no", "until")))
               .withColumns({"year": index_year("month_no", years[0]), "month": index_month("month_no")})
               .withColumn("recency", F.datediff(F.last_day(F.make_date("year", "month", F.lit(1))), F.to_date("last"))))
    return (segments_in_periods(monthly.select("year", "month", "customer_id", "recency", "frequency", "monetary"), ["year", "month"])
            .groupBy("year", "month", "label").agg(F.count(F.lit(1)).alias("number_of_customers")))


RFM_SEGMENT_HISTORY_SQL = f"""
WITH f AS (SELECT f.* FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
           JOIN dim_scenario s ON s.scenario_id = f.scenario_id WHERE f.status_id = 1 AND {key('s.category')} = 'billing'),
d AS (SELECT last_day(CAST(unnest(generate_series(DATE '2019-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE)) AS as_of),
m AS (SELECT as_of, customer_id, date_diff('day', CAST(max(transaction_time) AS DATE), as_of) AS recency,
             count(DISTINCT transaction_id) AS frequency, sum(charged_amount) AS monetary
      FROM d JOIN f ON CAST(f.transaction_time AS DATE) <= as_of GROUP BY 1, 2),
p AS (SELECT as_of, percent_rank() OVER (PARTITION BY as_of ORDER BY recency DESC) AS r,
             percent_rank() OVER (PARTITION BY as_of ORDER BY frequency) AS f,
             percent_rank() OVER (PARTITION BY as_of ORDER BY monetary NULLS FIRST) AS m FROM m),
t AS (SELECT as_of, {_tier_sql('r')} AS r_tier, {_tier_sql('f')} AS f_tier, {_tier_sql('m')} AS m_tier FROM p)
SELECT CAST(year(as_of) AS INTEGER) AS year, CAST(month(as_of) AS INTEGER) AS month, {_LABEL_SQL} AS label,
       count(*) AS number_of_customers
FROM t GROUP BY 1, 2, 3
"""


NO_ACTIVITY = "No activity"


def customer_segment_migration(star: Star, category: str = "Billing",
                               from_year: int = 2019, to_year: int = 2020) -> DataFrame:
    """How customers move between RFM segments from one year to the next.

    Each year is segmented on its own table alone, with recency counted to
    that year's 31 December. A customer with no successful transaction of
    the category in a year is in ``No activity`` that year, so new and lost
    customers show up as moves from and to it. Per pair of segments: the
    customers that made the move and their share of the from-segment.

    Both years are measured in one pass and ranked side by side. The count runs
    map-side over at most a hundred segment pairs.
    """
    metrics = (successes_of_category(star, category, (from_year, to_year)).groupBy("customer_id", "source_year")
               .agg(F.datediff(F.make_date("source_year", F.lit(12), F.lit(31)), F.to_date(F.max("transaction_time"))).alias("recency"),
                    F.count_distinct("transaction_id").alias("frequency"), F.sum("amount").cast("bigint").alias("monetary")))

    def label(year: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("source_year") == year, F.col("label"))), F.lit(NO_ACTIVITY))

    moves = (segments_in_periods(metrics, ["source_year"]).groupBy("customer_id")
             .agg(label(from_year).alias("from_label"), label(to_year).alias("to_label"))
             .groupBy("from_label", "to_label")
             .agg(F.count(F.lit(1)).alias("number_of_customers")))
    # A few hundred rows at most: summing per from-segment is cheap.
    return (moves.withColumn("_from_total", F.sum("number_of_customers").over(
                Window.partitionBy("from_label")))
            .select("from_label", "to_label", "number_of_customers",
                    percent_text("number_of_customers", "_from_total").alias("pct_of_from_segment")))


def _segments_sql(year: int) -> str:
    return (f"WITH {_scores_cte(_metrics_cte((year,), f'{year}-12-31'))}\n"
            f"SELECT customer_id, {_LABEL_SQL} AS label FROM sc")


CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_segments_sql(2019)}),
b AS ({_segments_sql(2020)}),
mv AS (SELECT coalesce(a.label, '{NO_ACTIVITY}') AS from_label, coalesce(b.label, '{NO_ACTIVITY}') AS to_label,
              count(*) AS number_of_customers
       FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id GROUP BY 1, 2)
SELECT from_label, to_label, number_of_customers,
       {pct('number_of_customers', 'sum(number_of_customers) OVER (PARTITION BY from_label)')} AS pct_of_from_segment
FROM mv
"""


def write_segment_table(segments: DataFrame, path: str) -> None:
    """Write the per-customer segment table, replacing the previous one.
    Rows are clustered by customer_id for lookups by customer."""
    n = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (segments.repartition(n, "customer_id").sortWithinPartitions("customer_id")
     .write.mode("overwrite").parquet(path))


APPROX_POINTS = 400


def approx_rfm_segments(star: Star, category: str = "Billing", years: Sequence[int] = (2019, 2020),
                        as_of: str | datetime.date = AS_OF,
                        relative_error: float = 0.001) -> DataFrame:
    """RFM segments from percent ranks read off approximate quantiles.

    One pass computes quantile sketches of the three metrics; each rank is
    then a lookup in a fixed list, with no sort or join over customers. The
    rank error is about 1/400 plus ``relative_error``; only customers within
    that distance of a tier edge can get a different tier than the exact
    job gives.
    """
    shared_folder(star.spark)
    metrics = rfm_metrics(star, category, years, as_of).checkpoint(eager=True)
    probabilities = [i / APPROX_POINTS for i in range(APPROX_POINTS + 1)]
    names = [m for m, _, _ in METRICS]
    quantiles = dict(zip(names, metrics.approxQuantile(names, probabilities, relative_error)))
    counts = metrics.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.count(m).alias(f"_known_{m}") for m in names])
    ranked = metrics.crossJoin(F.broadcast(counts))
    for metric, name, descending in METRICS:
        known = F.col(f"_known_{metric}")
        ranked = with_approx_percent_rank(
            ranked, metric, quantiles[metric], APPROX_POINTS, F.col("_n") - known, known,
            F.col("_n"), name, descending)
    scored = with_segments(with_scores(ranked))
    return scored.select("customer_id", "r_percent_rank", "f_percent_rank", "m_percent_rank",
                         "score", "label")
