"""Ranks that stay distributed.

``percent_rank()`` over a window without a partition moves every row into
one task. The exact percent rank here is built from a histogram of distinct
values instead:

1. Count rows per distinct value (ties collapse to one row).
2. Put values into ordered buckets whose bounds are fixed literals taken from
   approximate quantiles. The bounds only balance the work; any monotone
   bucketing gives the same answer.
3. Prefix-sum the bucket totals (one row per bucket) and broadcast them.
4. Rows strictly before a value = its bucket's offset + the running count
   before it inside the bucket, a window over one bucket at a time.

A NULL value is the lowest value: first in ascending order and last in
descending order, as in SQL's ``PERCENT_RANK``.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1024


def with_bucket(df: DataFrame, value: str, bounds: Sequence[float], out: str) -> DataFrame:
    """Add ``out``: the number of ``bounds`` at or below ``value``, a bucket
    id that never decreases as the value grows (NULL stays NULL).

    Spark ML's Bucketizer does the binary search over the bounds inside the
    JVM, however many bounds there are.
    """
    splits = sorted(set(float(b) for b in bounds)) or [0.0]
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=value,
                            outputCol=out, handleInvalid="keep")
    return bucketizer.transform(df).withColumn(out, F.col(out).cast("int"))


def bucket_count(spark) -> int:
    """Buckets for one ranking: twice the shuffle parallelism, within limits."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(MAX_BUCKETS, 2 * partitions))


def quantile_bounds(df: DataFrame, columns: Sequence[str], buckets: int,
                    relative_error: float = 0.001) -> dict[str, list[float]]:
    """Bucket bounds for several columns in one pass over ``df``."""
    probabilities = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(list(columns), probabilities, relative_error)
    return {c: sorted(set(q)) for c, q in zip(columns, found)}


def exact_percent_rank(values: DataFrame, value: str, bounds: Sequence[float],
                       descending: bool = False, out: str = "percent_rank") -> DataFrame:
    """Exact percent rank of every distinct ``value`` in ``values``.

    Returns one row per distinct value (NULL included) with ``out`` =
    (rows strictly before it) / (rows - 1), 0 when there is one row.
    ``bounds`` are ascending bucket bounds over ``value``.
    """
    hist = values.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    order_key = -F.col(value) if descending else F.col(value)
    bucket_bounds = sorted(-b for b in bounds) if descending else list(bounds)

    known = with_bucket(hist.where(F.col(value).isNotNull())
                        .withColumn("_key", order_key)
                        .withColumn("_key_double", F.col("_key").cast("double")),
                        "_key_double", bucket_bounds, "_bucket").drop("_key_double")
    # One row per bucket: rows in all earlier buckets.
    offsets = (known.groupBy("_bucket").agg(F.sum("_rows").alias("_in_bucket"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_in_bucket").over(Window.orderBy("_bucket").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_in_bucket"))
    totals = hist.agg(
        F.sum("_rows").alias("_n"),
        F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col("_rows"))), F.lit(0))
        .alias("_nulls"))
    within = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked_known = (known
        .join(F.broadcast(offsets), "_bucket")
        .crossJoin(F.broadcast(totals))
        .withColumn("_before", F.col("_offset")
                    + F.coalesce(F.sum("_rows").over(within), F.lit(0))
                    + (F.lit(0) if descending else F.col("_nulls"))))
    ranked_null = (hist.where(F.col(value).isNull())
        .crossJoin(F.broadcast(totals))
        .withColumn("_before", (F.col("_n") - F.col("_nulls")) if descending else F.lit(0)))
    ranked = ranked_known.select(value, "_before", "_n").unionByName(
        ranked_null.select(value, "_before", "_n"))
    return ranked.select(
        value,
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(F.col("_before").cast("double") / (F.col("_n") - 1).cast("double"))
        .alias(out))


def percent_rank_in_groups(values: DataFrame, groups: Sequence[str], value: str,
                           out: str = "percent_rank") -> DataFrame:
    """Exact percent rank of every distinct ``value`` among the rows of its group.

    ``value`` holds whole numbers, never NULL. Equal values are counted first.
    Buckets on a log scale then spread each group over many tasks, so a few
    large groups rank as well as many small ones, without bounds to look up.
    """
    scale = F.signum(value) * F.floor(8 * F.log2(F.abs(F.col(value).cast("double")) + 1))
    counted = (values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_bucket", scale))
    group = Window.partitionBy(*groups)
    # At most about a thousand buckets per group.
    buckets = (counted.groupBy(*groups, "_bucket").agg(F.sum("_rows").alias("_in_bucket"))
               .withColumn("_n", F.sum("_in_bucket").over(group))
               .withColumn("_upto", F.sum("_in_bucket").over(group.orderBy("_bucket"))))
    upto = F.sum("_rows").over(Window.partitionBy(*groups, "_bucket").orderBy(value))
    before = F.col("_upto") - F.col("_in_bucket") + upto - F.col("_rows")
    return counted.join(buckets, [*groups, "_bucket"]).select(
        *groups, value, F.when(F.col("_n") > 1, before / (F.col("_n") - 1)).otherwise(0.0).alias(out))


def with_approx_percent_rank(df: DataFrame, value: str, quantiles: Sequence[float],
                             points: int, nulls: Column, known: Column, total: Column,
                             out: str, descending: bool = False) -> DataFrame:
    """Add ``out``, the percent rank of ``value`` read off approximate
    quantiles, with no sort, join or shuffle over the rows.

    ``quantiles`` are the values at probabilities 0, 1/points, ..., 1 of the
    non-NULL values, ``known`` their count, ``nulls`` the NULL count and
    ``total`` all rows. The rows strictly before a value are estimated from
    how many quantiles lie strictly below it; the error is about 1/points
    plus the quantiles' relative error.
    """
    sign = -1.0 if descending else 1.0
    qs = sorted(sign * q for q in quantiles)
    distinct = sorted(set(qs))
    # For the j-th distinct quantile: how many quantiles lie strictly below
    # it and how many lie at or below it.
    below = [sum(1 for q in qs if q < d) for d in distinct]
    upto = [sum(1 for q in qs if q <= d) for d in distinct]
    key = "_approx_key"
    bucketed = with_bucket(df.withColumn(key, F.col(value).cast("double") * sign),
                           key, distinct, "_approx_bucket")
    j = F.col("_approx_bucket")  # distinct quantiles at or below the key
    at_quantile = F.element_at(F.array(*[F.lit(d) for d in distinct]), j) == F.col(key)
    hits = (F.when(j == 0, F.lit(0))
            .when(at_quantile, F.element_at(F.array(*[F.lit(b) for b in below]), j))
            .otherwise(F.element_at(F.array(*[F.lit(u) for u in upto]), j)))
    estimate = F.greatest(hits - 1, F.lit(0)) * known / F.lit(points)
    before = F.least(estimate, known - 1) + (F.lit(0) if descending else nulls)
    null_before = known if descending else F.lit(0)
    rank_before = F.when(F.col(value).isNull(), null_before).otherwise(before)
    rank = (F.when(total <= 1, F.lit(0.0))
            .otherwise(F.least(F.greatest(rank_before.cast("double") / (total - 1),
                                          F.lit(0.0)), F.lit(1.0))))
    return bucketed.withColumn(out, rank).drop(key, "_approx_bucket")


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: str, k: int,
                rank_name: str) -> DataFrame:
    """Rows whose rank by ``order_by`` descending (NULLs last) within
    ``partition_by`` is at most ``k``; ties share a rank, so more than ``k``
    rows can remain. Spark turns the filter into a per-group limit that runs
    before the shuffle, so only candidate rows are moved."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_by).desc_nulls_last())
    return (df.withColumn(rank_name, F.rank().over(w).cast("int"))
              .where(F.col(rank_name) <= k))
