"""Cohort retention cells.

A customer's cohort is the first period in which they were active; a cell
(cohort, offset) counts the customers of that cohort active ``offset``
periods later, whether or not they were active in between.

Rows are first reduced to one per customer and active period by a hash
aggregate, so a very busy customer adds no more rows than others before the
periods of each customer are gathered. The cells are then
counted from the exploded sets, and cohort sizes are read from offset 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import percent_text


def active_periods(activity: DataFrame, period: Column, groups: Sequence[str] = ()) -> DataFrame:
    """One row per (groups..., customer_id) with ``periods``, the set of
    periods in which the customer was active, and ``first_period``."""
    return (activity.select(*groups, "customer_id", period.cast("int").alias("_period")).distinct()
            .groupBy(*groups, "customer_id")
            .agg(F.collect_list("_period").alias("periods"))
            .withColumn("first_period", F.array_min("periods")))


def retention_cells(activity: DataFrame, period: Column, groups: Sequence[str] = ()) -> DataFrame:
    """Retention in long form.

    Returns (groups..., cohort, offset, number_retained_customers,
    original_customers, pct): one row per cell with at least one active
    customer. ``pct`` is the retained count over the cohort size as text.
    """
    per_customer = active_periods(activity, period, groups)
    cells = (per_customer
             .select(*groups, F.col("first_period").alias("cohort"),
                     F.explode("periods").alias("period"))
             .withColumn("offset", (F.col("period") - F.col("cohort")).cast("int"))
             .groupBy(*groups, "cohort", "offset")
             .agg(F.count(F.lit(1)).alias("number_retained_customers")))
    # Every cohort member is active at offset 0, so that cell is the size.
    cohort = Window.partitionBy(*groups, "cohort")
    return (cells
            .withColumn("original_customers", F.max(
                F.when(F.col("offset") == 0, F.col("number_retained_customers"))).over(cohort))
            .withColumn("pct", percent_text("number_retained_customers", "original_customers")))
