"""The bucketed exact percent rank equals Spark's single-partition
percent_rank, with ties, NULLs and values that fall on bucket bounds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.operators.ranking import exact_percent_rank, quantile_bounds, rank_within


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_bucketed_rank_equals_percent_rank(spark, descending, buckets):
    rng = random.Random(buckets)
    values = [(i, rng.choice([None, *range(20)]) if i % 3 else rng.randint(0, 10**6))
              for i in range(600)]
    df = spark.createDataFrame(values, "id int, v bigint")
    bounds = quantile_bounds(df, ["v"], buckets)["v"] if buckets > 1 else []
    ranks = exact_percent_rank(df.select("v"), "v", bounds, descending=descending, out="pr")
    got = df.join(ranks, df["v"].eqNullSafe(ranks["v"]), "left").select("id", "pr")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    expected = df.select("id", F.percent_rank().over(Window.orderBy(order)).alias("pr"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_single_row_ranks_zero(spark):
    df = spark.createDataFrame([(5,)], "v bigint")
    assert exact_percent_rank(df, "v", []).collect()[0][1] == 0.0


def test_rank_within_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("a", 8), ("a", 8), ("a", 7), ("b", None), ("b", 1)],
                               "g string, v int")
    out = sorted((tuple(r) for r in rank_within(df, ["g"], "v", 2, "r").collect()),
                 key=lambda r: (r[0], r[2], r[1] is None))
    assert out == [("a", 9, 1), ("a", 8, 2), ("a", 8, 2), ("b", 1, 1), ("b", None, 2)]
