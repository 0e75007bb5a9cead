"""A text quality classifier: naive Bayes features in a linear hinge-loss model.

A text is the set of its short n-grams. Characters are reduced to their kind
first (small letter, capital, digit, white space, each punctuation mark), with
runs of one kind taken as one, so the n-grams describe how a text is written in
any language rather than what it is about. Repeats of a word right after itself
count as n-grams of words. Each n-gram weighs as much as the log ratio of its
shares in good and in bad texts, and dual coordinate descent fits a linear
model to the weighted sets.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import pinned, read_table

KINDS = 64
REPEATS = 4
FEATURES = KINDS + KINDS ** 2 + KINDS ** 3 + REPEATS


def _kinds() -> np.ndarray:
    """The kind of each byte: 0 to 4 as below, then one for each punctuation mark."""
    kinds = np.zeros(256, dtype=np.int32)  # small letters and all beyond ASCII
    for kind, members in enumerate([string.ascii_uppercase, string.digits, " ", map(chr, range(32))], start=1):
        kinds[list(map(ord, members))] = kind
    kinds[127] = 4
    kinds[list(map(ord, string.punctuation))] = np.arange(5, 5 + len(string.punctuation))
    return kinds


KIND = _kinds()


def ngrams(text: str | None, seen: np.ndarray) -> np.ndarray:
    """The numbers of the text's n-grams. ``seen`` is a cleared flag for each number."""
    raw = (text or "").encode()
    kinds = KIND[np.frombuffer(raw, np.uint8)]
    kinds = kinds[np.diff(kinds, prepend=-1) != 0]
    pairs = kinds[:-1] * KINDS + kinds[1:]
    seen[kinds] = seen[KINDS + pairs] = True
    seen[KINDS + KINDS ** 2 + pairs[:-1] * KINDS + kinds[2:]] = True
    words = raw.lower().split()
    again = np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))
    for length in range(REPEATS):
        if not again.any():
            break
        seen[FEATURES - REPEATS + length] = True
        again = again[:-1] & again[1:]
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


def ngram_sets(text: Column | str) -> Column:
    """``ngrams`` of a text column, as an array of numbers."""
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(FEATURES, dtype=bool)
        for texts in batches:
            yield pd.Series([ngrams(t, seen) for t in texts], dtype=object)

    return F.pandas_udf(sets, "array<int>")(text)


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; ``ratios`` give each text's length."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / _length(self.ratios[features]) + self.bias)

    def score(self, features: Column) -> Column:
        """From 0 (poor) to 1 (good) for a column of n-gram sets; 0.5 is undecided."""
        @F.pandas_udf("double")
        def scores(sets: pd.Series) -> pd.Series:
            return 1 / (1 + np.exp(-4 * sets.map(self.margin).astype(float)))

        return scores(features)

    def score_text(self, text: Column | str) -> Column:
        """The same for a column of texts, in one pass through Python."""
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            seen = np.zeros(FEATURES, dtype=bool)
            for texts in batches:
                margins = np.array([self.margin(ngrams(t, seen)) for t in texts], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-4 * margins)))

        return F.pandas_udf(scores, "double")(text)


def _length(ratios: np.ndarray) -> float:
    return float(np.sqrt(1 + ratios @ ratios))


def descend(sets: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
            rounds: int = 10, penalty: float = 1.0) -> QualityModel:
    """Fit the hinge loss by dual coordinate descent, one text at a time."""
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(sets))
    values = [ratios[s] / _length(ratios[s]) for s in sets]
    sign, order = np.where(good, 1.0, -1.0), np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(sets)):
            features, x = sets[i], values[i]
            slope = sign[i] * (weights[features] @ x + bias) - 1
            updated = min(max(dual[i] - slope / (x @ x + 1), 0.0), penalty)
            step = (updated - dual[i]) * sign[i]
            if step:
                weights[features] += step * x
                bias += step
                dual[i] = updated
    return QualityModel(ratios, weights * ratios, bias)


def fit_quality(labelled: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Fit a model to rows (id, features, good), good being 1 or 0.

    The log-count ratios come from all rows. The descent runs over at most
    ``sample_rows`` of them, those whose ids have the least hashes. With labels
    of one class only, or none, every text counts as good or undecided.
    """
    labelled = labelled.where("good IN (0, 1)")
    # At most one row for each possible n-gram.
    counts = (labelled.select(F.explode("features").alias("feature"), "good")
              .groupBy("feature").agg(F.sum("good").alias("good"), F.count("*").alias("all")).toPandas())
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    good[counts["feature"]] += counts["good"]
    bad[counts["feature"]] += counts["all"] - counts["good"]
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    sample = labelled.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("features", "good").collect()
    return descend([np.array(r["features"], dtype=np.int64) for r in sample],
                   np.array([r["good"] for r in sample], dtype=bool), ratios)


def keep_good(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
              label: str = "quality") -> DataFrame:
    """``docs`` without those that a model fitted to all labels scores below 0.5."""
    known = labels.select(F.col(id).alias("id"), F.col(label).alias("good"))
    sets = docs.select(F.col(id).alias("id"), ngram_sets(text).alias("features"))
    model = fit_quality(pinned(sets.join(known, "id")))
    return docs.where(model.score_text(text) >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, from two thirds of the labels.

    Documents with crc32(doc_id) mod 3 = 1 are held out: their labels are never
    read, so the scores can be tested on them.
    """
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    sets = pinned(docs.select(F.col("doc_id").alias("id"), ngram_sets("text").alias("features")))
    labels = (read_table(spark, folder, "labels")
              .select(F.col("doc_id").alias("id"), F.col("quality").alias("good")).where(~held_out))
    model = fit_quality(sets.join(labels, "id"))
    return (sets.select(F.col("id").alias("doc_id"), held_out.alias("held_out"),
                        model.score(F.col("features")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
