"""Small stars built in memory for hand-computed cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from paylens.sources.star import FACT_SCHEMA, LOOKUP_SCHEMAS, Star

DEFAULT_SCENARIOS = [
    (1, "Payment", "Telco Card", "Telco"),
    (2, "Top-up", "Telco Card", "telco "),
    (3, "Payment", "Electricity", "Billing"),
    (4, "Payment", "Internet", "Billing "),
    (5, "Payment", "Water", "billing"),
    (6, "Payment", "Television", "Billing"),
    (7, "Transfer", "Bank Transfer", "Money Transfer"),
    (8, None, None, None),
]
DEFAULT_STATUSES = [(1, "Success"), (-1, "Timeout"), (-2, "Declined")]
DEFAULT_PLATFORMS = [(1, "android"), (2, "ios"), (3, "IOS"), (4, "web")]
DEFAULT_CHANNELS = [(1, "Wallet"), (2, "Card")]


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def fact(transaction_id: int, customer_id: int, time: str, scenario_id: int | None = 1,
         status_id: int | None = 1, charged_amount: int | None = 10,
         promotion_id: str | None = "0", platform_id: int | None = 1,
         payment_channel_id: int | None = 1) -> tuple:
    return (transaction_id, customer_id, scenario_id, payment_channel_id, platform_id,
            promotion_id, status_id, charged_amount, ts(time))


def make_star(spark: SparkSession, rows_2019=(), rows_2020=(), scenarios=DEFAULT_SCENARIOS,
              statuses=DEFAULT_STATUSES, platforms=DEFAULT_PLATFORMS,
              channels=DEFAULT_CHANNELS, offers=None) -> Star:
    facts = {2019: spark.createDataFrame(list(rows_2019), FACT_SCHEMA),
             2020: spark.createDataFrame(list(rows_2020), FACT_SCHEMA)}
    lookups = {
        "dim_scenario": spark.createDataFrame(scenarios, LOOKUP_SCHEMAS["dim_scenario"]),
        "dim_status": spark.createDataFrame(statuses, LOOKUP_SCHEMAS["dim_status"]),
        "dim_platform": spark.createDataFrame(platforms, LOOKUP_SCHEMAS["dim_platform"]),
        "dim_payment_channel": spark.createDataFrame(channels,
                                                     LOOKUP_SCHEMAS["dim_payment_channel"]),
    }
    if offers is not None:
        lookups["dim_segment_offer"] = offers
    return Star.from_frames(facts, lookups)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
