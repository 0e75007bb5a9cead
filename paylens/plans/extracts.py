"""Table inspection and transaction extracts.

These are the first look an analyst takes at the star: whole tables, the
label domains of the scenario lookup, and lists of transactions for one
month, platform or customer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import label_is, label_key, month_of
from paylens.functions.sql_text import key
from paylens.sources.star import FACT_COLUMNS, Star, fact_table_name

SCENARIO_LABELS = ["transaction_type", "sub_category", "category"]
EXTRACT_COLUMNS = ["customer_id", "transaction_id", "scenario_id",
                   "payment_method", "payment_platform"]


def load_transactions(star: Star) -> DataFrame:
    """Both yearly fact tables appended, tagged with ``source_year``, the year
    of the table each row came from. Nothing is filtered or corrected."""
    return star.facts(with_source_year=True)


def table_extract(star: Star, table: str = "fact_transaction_2019",
                  year: int | None = None) -> DataFrame:
    """Every row of one star table as stored. ``table='fact_transaction'``
    with ``year`` picks that year's fact table."""
    if year is not None and table == "fact_transaction":
        table = fact_table_name(year)
    return star.table(table)


TABLE_EXTRACT_SQL = "SELECT * FROM fact_transaction_2019"


def scenario_label_values(star: Star) -> DataFrame:
    """Distinct values of each scenario label, spellings that differ only in
    case or trailing spaces merged into their least spelling; NULL kept."""
    long = star.scenario.unpivot("scenario_id", SCENARIO_LABELS, "column_name", "value")
    return (long.groupBy("column_name", label_key("value").alias("_k"))
                .agg(F.min("value").alias("value"))
                .select("column_name", "value"))


SCENARIO_LABEL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS value FROM dim_scenario GROUP BY {key(c)}"
    for c in SCENARIO_LABELS)


def non_payment_january_transactions(star: Star, year: int = 2019, month: int = 1,
                                     excluded: str = "Payment") -> DataFrame:
    """Transactions of one month whose type is known and is not ``excluded``,
    with their scenario labels; any status, repeats kept."""
    scenarios = star.scenario.where(
        F.col("transaction_type").isNotNull() & ~label_is("transaction_type", excluded))
    return (star.fact(year)
            .where(month_of() == month)
            .join(scenarios, "scenario_id")
            .select("customer_id", "transaction_id", "scenario_id", *SCENARIO_LABELS))


NON_PAYMENT_JANUARY_TRANSACTIONS_SQL = f"""
SELECT f.customer_id, f.transaction_id, f.scenario_id,
       s.transaction_type, s.sub_category, s.category
FROM fact_transaction_2019 f JOIN dim_scenario s ON s.scenario_id = f.scenario_id
WHERE month(f.transaction_time) = 1 AND {key('s.transaction_type')} <> 'payment'
"""


def _platform_month(star: Star, facts: DataFrame, platform: str, month: int) -> DataFrame:
    platforms = star.platform.where(label_is("payment_platform", platform))
    return facts.where(month_of() == month).join(platforms, "platform_id")


def android_january_transactions(star: Star, platform: str = "android", month: int = 1,
                                 years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """One month's transactions on one platform over several years, after
    removing rows repeated in all nine columns; with method and platform
    labels. An unknown channel gives a NULL method."""
    platforms = star.platform.where(label_is("payment_platform", platform))
    # Month and platform depend only on fact columns, so filtering before
    # the de-duplication returns the same rows and shuffles far fewer. Labels
    # come last, which keeps the de-duplication a hash aggregate.
    rows = (star.facts(years).where(month_of() == month)
            .join(platforms, "platform_id", "left_semi").dropDuplicates(FACT_COLUMNS))
    return (rows.join(platforms, "platform_id").join(star.channel, "payment_channel_id", "left")
                .select(*EXTRACT_COLUMNS))


ANDROID_JANUARY_TRANSACTIONS_SQL = f"""
SELECT f.customer_id, f.transaction_id, f.scenario_id, c.payment_method, p.payment_platform
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) f
LEFT JOIN dim_platform p ON f.platform_id = p.platform_id
LEFT JOIN dim_payment_channel c ON c.payment_channel_id = f.payment_channel_id
WHERE {key('p.payment_platform')} = 'android' AND month(f.transaction_time) = 1
"""


def ios_cohort_followup_transactions(star: Star, platform: str = "ios",
                                     base: tuple[int, int] = (2019, 1),
                                     followup: tuple[int, int] = (2020, 1)) -> DataFrame:
    """Base-month transactions on a platform, plus the follow-up month's
    transactions on that platform by the same customers; any status, exact
    repeats of the five output columns removed."""
    def extract(year: int, month: int) -> DataFrame:
        rows = _platform_month(star, star.fact(year), platform, month)
        return rows.join(star.channel, "payment_channel_id", "left")

    base_rows = extract(*base)
    base_customers = base_rows.select("customer_id").distinct()
    followup_rows = extract(*followup).join(base_customers, "customer_id", "left_semi")
    return (base_rows.select(*EXTRACT_COLUMNS)
            .unionByName(followup_rows.select(*EXTRACT_COLUMNS))
            .distinct())


IOS_COHORT_FOLLOWUP_TRANSACTIONS_SQL = f"""
WITH base AS (
  SELECT f.customer_id, f.transaction_id, f.scenario_id, c.payment_method, p.payment_platform
  FROM fact_transaction_2019 f
  LEFT JOIN dim_platform p ON f.platform_id = p.platform_id
  LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
  WHERE month(f.transaction_time) = 1 AND {key('p.payment_platform')} = 'ios'
)
SELECT * FROM base
UNION
SELECT f.customer_id, f.transaction_id, f.scenario_id, c.payment_method, p.payment_platform
FROM fact_transaction_2020 f
LEFT JOIN dim_platform p ON f.platform_id = p.platform_id
LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
WHERE month(f.transaction_time) = 1 AND {key('p.payment_platform')} = 'ios'
  AND f.customer_id IN (SELECT customer_id FROM base)
"""

LOAD_TRANSACTIONS_SQL = """
SELECT *, 2019 AS source_year FROM fact_transaction_2019
UNION ALL
SELECT *, 2020 AS source_year FROM fact_transaction_2020
"""
