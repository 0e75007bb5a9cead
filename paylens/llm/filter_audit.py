"""How a set of document filters works together, for every order of applying them.

A document is removed by the first filter of an order that it fails. All orders
that begin with the same filters follow each other in lexicographic order, so
the orders in which one filter removes a document are a few intervals of ranks.
Documents are counted by the set of filters they fail; each count is added
where an interval begins and taken off where it ends, and running sums over
the ranks give the totals of every order without trying any of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import pinned, read_table

UPPER = ascii_uppercase.encode()
MARKS = b"#$%&*|"
MEASURES = ["removed", "good_lost", "toxic_lost"]


def order_rank(first: Sequence[int], filters: int) -> int:
    """The least rank among all orders of the filters that begin with ``first``."""
    rank, left = 0, list(range(filters))
    for i, one in enumerate(first):
        rank += left.index(one) * factorial(filters - 1 - i)
        left.remove(one)
    return rank


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """Rows (mask, step, first, end): who is removed when.

    A document that fails the filters in ``mask`` is removed at ``step`` (from
    1) in the orders ranked ``first`` up to but not including ``end``.
    """
    rows = []
    for mask in range(1, 1 << filters):
        passed = [f for f in range(filters) if not mask >> f & 1]
        for before in range(len(passed) + 1):
            for head in permutations(passed, before):
                for f in range(filters):
                    if mask >> f & 1:
                        first = order_rank([*head, f], filters)
                        rows.append((mask, before + 1, first, first + factorial(filters - before - 1)))
    return rows


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` has the columns ``part``, ``mask`` (bit i is set for documents
    that fail the i-th letter of ``filters``), ``n``, ``good`` and ``toxic``,
    with one row per part and mask at most. Up to seven filters are allowed.
    """
    size = len(filters)
    if not 1 <= size <= 7:
        raise ValueError("one to seven filters can be audited")
    spark = counts.sparkSession
    orders = ["".join(p) for p in permutations(filters)]
    # The same few rows for every corpus.
    intervals = F.broadcast(spark.createDataFrame(removal_intervals(size), "mask int, step int, first int, end int"))
    end = F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))
    changes = (counts.join(intervals, "mask").select("part", "step", "n", "good", "toxic", F.explode(F.array(*end)).alias("end"))
               .select("part", "step", "end.rank", *((F.col(c) * F.col("end.sign")).alias(m)
                                                     for c, m in zip(["n", "good", "toxic"], MEASURES)))
               .where(F.col("rank") < len(orders)))
    # A row of zeros for every step, so that no order lacks one.
    steps = (counts.select("part").distinct()
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size))))
             .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))))
             .select("part", "step", "rank", *(F.lit(0).cast("long").alias(m) for m in MEASURES)))
    edges = changes.unionByName(steps).groupBy("part", "step", "rank").agg(*(F.sum(m).alias(m) for m in MEASURES))
    totals = edges.selectExpr("part", "step", "rank", *(
        f"sum({m}) OVER (PARTITION BY part, step ORDER BY rank) AS {m}" for m in MEASURES))

    def failing(i: int) -> tuple[Column, Column]:
        fails = F.col("mask").bitwiseAND(F.lit(1 << i)) > 0
        return (F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)),
                F.coalesce(F.sum(F.when(F.col("mask") == 1 << i, F.col("n"))), F.lit(0)))

    parts = counts.groupBy("part").agg(F.sum("n").alias("documents"), F.array(*(failing(i)[0] for i in range(size))).alias("fails"),
                                       F.array(*(failing(i)[1] for i in range(size))).alias("alone"))
    named = (totals.join(parts, "part")
             .withColumn("filter_order", F.get(F.array(*map(F.lit, orders)), F.col("rank")))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("at", F.instr(F.lit(filters), F.col("letter")) - 1))
    return named.selectExpr(
        "part", "filter_order", "step",
        "documents - sum(removed) OVER (PARTITION BY part, rank ORDER BY step) AS kept",
        "removed", "get(fails, at) - removed AS redundant", "get(alone, at) AS unique_fails", "good_lost", "toxic_lost",
        "sum(removed) OVER (PARTITION BY part, letter) AS shapley")


def failed_by_text(text: Column, least_words: int = 100, least_variety: int = 80, most_capitals: int = 10) -> Column:
    """Which of four filters a text fails, as the lowest bits of a number.

    From bit 0: fewer than ``least_words`` words; less than ``least_variety``
    percent of them different; more than ``most_capitals`` percent of the
    characters from A to Z; any of the marks ``# $ % & * |``. Words end at ASCII
    white space. Null counts as an empty text, which only fails the first.
    """
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def judge(value: str | None) -> int:
            raw = (value or "").encode()
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, UPPER))
            return ((len(words) < least_words)
                    | (100 * len(set(words)) < least_variety * len(words)) << 1
                    | (100 * capitals > most_capitals * len(value or "")) << 2
                    | (len(raw.translate(None, MARKS)) < len(raw)) << 3)

        for texts in batches:
            yield pd.Series([judge(t) for t in texts], dtype="int32")

    return F.pandas_udf(judged, "int")(text)


def count_failures(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents per part and set of failed filters, as ``audit_orders`` takes them.

    To the four filters of ``failed_by_text`` comes a fifth (bit 4): the same
    text stands under a smaller id. A document without an id never fails it. ``good`` and ``toxic`` count documents
    with ``quality`` or ``toxic`` 1 in ``labels``; an id labelled twice counts if any of its labels is 1.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # Two hashes and the length stand for the text, which then needs no shuffle.
    same = [F.xxhash64(value).alias("hash"), F.xxhash64(value, F.lit(1)).alias("hash2"), F.octet_length(value).alias("size")]
    judged = pinned(docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                failed_by_text(F.col(text)).alias("mask"), *same))
    text_key = ["hash", "hash2", "size"]
    # The id is part of the join, so a text with very many copies is no single key.
    firsts = judged.groupBy(*text_key).agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    known = (labels.where(f"`{id}` IS NOT NULL").groupBy(F.col(id).alias("id"))
             .agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
                    for c, name in (("quality", "good"), ("toxic", "toxic")))))
    copy = F.col("id").isNotNull() & F.col("is_first").isNull()
    return (judged.join(firsts, ["id", *text_key], "left").join(known, "id", "left")
            .groupBy("part", F.col("mask").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("mask"))
            .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters of the documents table in all 120 orders, by language."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return audit_orders(pinned(count_failures(documents, labels)), "ABCDE")
