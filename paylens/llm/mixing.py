"""Sampling documents so that sources, languages and topics reach target shares.

Token counts per combination of labels are raked: scaled to the target shares
of one label column after the other until all of them hold. What a combination
gains or loses by it sets how many copies of its documents are taken: less than
one on average where there is too much, more than one where there is too little.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import pinned, read_table

# Up to so many combinations of labels are raked in memory, more of them in tables.
MOST_IN_MEMORY = 100_000


@dataclass
class Mixture:
    """Shares to aim at: each column's own shares raised to a power below 1.

    Powers near 0 even the labels out, 1 leaves them as they are. Null is a
    label like others. ``keep`` is the size of the sample, copies included, as
    a share of all tokens. Without ``repeat`` no document is taken twice, and
    the sample is made smaller until all shares can be met. If targets contradict each other, as when a source
    has a language to itself, those of the last column hold.
    """

    powers: dict[str, float]
    keep: float = 0.8
    repeat: bool = True


def topic_by_form(text: Column) -> Column:
    """What a text is by its form: table, reference, notice or prose.

    For corpora without a topic column. Null and empty texts are prose.
    """
    def has(*marks: str) -> Column:
        return reduce(or_, (F.contains(text, F.lit(m)) for m in marks))

    return (F.when(has(" | "), "table").when(has("@", "://"), "reference")
            .when(has("opyright", "icense", "ights reserved"), "notice").otherwise("prose"))


def within_reach(shares: np.ndarray, most: np.ndarray, size: float) -> np.ndarray:
    """``size`` dealt in proportion to ``shares``, but to none more than ``most``."""
    full = np.zeros(len(shares), dtype=bool)
    while True:
        scale = (size - most[full].sum()) / max(shares[~full].sum(), 1e-300)
        over = ~full & (shares * scale > most)
        if not over.any():
            return np.where(full, most, shares * scale)
        full |= over


def rake(tokens: np.ndarray, labels: list[np.ndarray], shares: list[np.ndarray], size: float | None = None,
         repeat: bool = True, rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``tokens`` until each set of labels has its shares of ``size`` (all tokens, if not given).

    ``labels`` numbers the label of every cell in each column. Without
    ``repeat`` no cell gets more than its tokens.
    """
    total = tokens.sum()
    size = total if size is None else size
    weights = tokens * (size / max(total, 1e-300))
    targets = [share * size if repeat else within_reach(share, np.bincount(label, tokens, len(share)), size)
               for label, share in zip(labels, shares)]
    for _ in range(rounds):
        before = weights.copy()
        for label, target in zip(labels, targets):
            now = np.bincount(label, weights, len(target)).astype(float)
            weights = weights * np.divide(target, now, out=np.ones_like(now), where=now > 0)[label]
            weights = weights if repeat else np.minimum(weights, tokens)
        if np.abs(weights - before).max(initial=0) <= tolerance * total:
            break
    return weights


def rake_in_memory(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """``cells`` (labels, n) with ``weight``, the tokens to take, for cells that fit in one process."""
    table = cells.toPandas()
    count = table["n"].to_numpy(float)
    numbers, shares = [], []
    for name, power in mixture.powers.items():
        number, _ = pd.factorize(table[name])
        share = np.bincount(number, count) ** power if len(number) else np.zeros(0)
        numbers.append(number)
        shares.append(share / max(share.sum(), 1e-300))
    table["weight"] = rake(count, numbers, shares, mixture.keep * count.sum(), mixture.repeat)
    return cells.sparkSession.createDataFrame(
        list(table[[*cells.columns, "weight"]].itertuples(index=False, name=None)),
        ", ".join(f"`{n}` string" for n in mixture.powers) + ", n long, weight double")


def _targets(cells: DataFrame, name: str, power: float, size: float, repeat: bool) -> DataFrame:
    """Rows (label, target): ``within_reach`` for any number of labels."""
    labels = pinned(cells.groupBy(name).agg(F.sum("n").cast("double").alias("most"))
                    .withColumn("share", F.pow("most", F.lit(power))))
    scale, target = 0.0, F.col("share")
    while True:
        full = F.col("share") * scale > F.col("most") if not repeat else F.lit(False)
        taken, open_shares = labels.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("share")))).first()
        next_scale = (size - (taken or 0)) / max(open_shares or 0, 1e-300)
        if repeat or next_scale <= scale * (1 + 1e-12) or not open_shares:
            target = F.col("share") * (next_scale if open_shares else scale)
            return labels.select(name, (target if repeat else F.least("most", target)).alias("target"))
        scale = next_scale


def rake_in_tables(cells: DataFrame, mixture: Mixture, rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """``rake_in_memory`` for any number of cells, by sums and joins per column."""
    total = cells.agg(F.sum("n")).first()[0] or 0
    targets = {name: _targets(cells, name, power, mixture.keep * total, mixture.repeat)
               for name, power in mixture.powers.items()}
    weights = cells.withColumn("weight", F.col("n") * mixture.keep)
    for _ in range(rounds):
        weights = weights.withColumn("before", F.col("weight"))
        for name, target in targets.items():
            factor = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(1.0)
            factors = (weights.groupBy(name).agg(F.sum("weight").alias("now")).join(target, name)
                       .select(name, factor.alias("factor")))
            weight = F.col("weight") * F.col("factor")
            weights = pinned(weights.join(factors, name).select(
                *cells.columns, (weight if mixture.repeat else F.least(weight, F.col("n"))).alias("weight"), "before"))
        change = weights.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0
        weights = weights.drop("before")
        if change <= tolerance * total:
            break
    return weights


def mix(docs: DataFrame, mixture: Mixture, tokens: Column, id: str = "doc_id", seed: int = 42,
        most_in_memory: int = MOST_IN_MEMORY) -> DataFrame:
    """``docs`` with ``n_tokens``, ``probability``, ``sampled`` and ``copies``.

    Target shares hold for tokens times ``copies``, which is 0 for documents
    that are not sampled and above 1 where a label has too few tokens. It
    depends on the mixture, a document's id and the seed only, so runs repeat.
    Existing columns of these names are replaced.
    """
    # Null becomes "", which no other label does.
    labels = {f"_{n}": F.coalesce(F.concat(F.lit("="), F.col(n).cast("string")), F.lit("")) for n in mixture.powers}
    named = replace(mixture, powers=dict(zip(labels, mixture.powers.values())))
    # One small row per combination of labels, kept so that texts are measured once.
    cells = pinned(docs.select(*(c.alias(n) for n, c in labels.items()), tokens.cast("long").alias("n"))
                   .groupBy(*labels).agg(F.sum("n").alias("n")))
    small = cells.count() <= most_in_memory
    weights = (rake_in_memory if small else rake_in_tables)(cells, named)
    # Above 1 for cells that have less than their share.
    rate = F.when(F.col("n") > 0, F.col("weight") / F.col("n")).otherwise(mixture.keep)
    rates = weights.select(*labels, rate.alias("_rate"))
    kept = [c for c in docs.columns if c not in ("n_tokens", "probability", "sampled", "copies")]
    even = F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("_rate")
    return (docs.select(*kept, tokens.cast("long").alias("n_tokens")).withColumns(labels)
            .join(F.broadcast(rates) if small else rates, list(labels))
            .withColumn("_copies", (whole + (even < F.col("_rate") - whole).cast("int")).cast("int"))
            .select(*kept, "n_tokens", F.least(F.lit(1.0), "_rate").alias("probability"),
                    (F.col("_copies") > 0).alias("sampled"), F.col("_copies").alias("copies")))


def mix_by_topic(docs: DataFrame, repeat: bool = True) -> DataFrame:
    """``mix`` for documents with ``source``, ``lang`` and ``text``, taking four bytes as a token."""
    tokens = F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0))
    return mix(docs.withColumn("topic", topic_by_form(F.col("text"))),
               Mixture({"source": 0.7, "lang": 0.8, "topic": 0.9}, repeat=repeat), tokens)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability in the mixture and how many copies are sampled."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mix_by_topic(docs).drop("text")
