"""Packing documents into training sequences of a fixed number of tokens.

How many documents have each length is a short histogram, whatever the size of
the corpus. Patterns of a few lengths that fill a sequence exactly are fitted
to it by non-negative least squares: a pattern's coefficient says how often it
is used. What rounding leaves over is packed longest first. The plan names a
place for the first, second, ... document of each length, so documents only
have to be numbered within their length to find theirs.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import pinned, read_table

# How the vocabulary splits texts before merging, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"
ROW_BITS = 33  # of monotonically_increasing_id, below those of the partition

Plan = list[tuple[tuple[int, ...], int]]


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level encoding whose merge ranks a ``.tiktoken`` file lists."""
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def cut(text: Column, ranks: bytes, capacity: int, end: int) -> Column:
    """The pieces of a text: its token ids and ``end``, in parts of ``capacity``.

    The first piece takes what is left over, so all others are full. Null and
    empty texts are one piece of the end token.
    """
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoding(ranks)

        def of(value: str | None) -> list[tuple]:
            ids = np.append(tokens.encode_to_numpy(value or "", allowed_special="all"), end).astype("<u4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            return [(i, start, stop - start, zlib.crc32(ids[start:stop].tobytes()))
                    for i, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)]))]

        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype=object)

    return F.pandas_udf(pieces, PIECES)(text)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of up to three of the lengths that add up to ``capacity``.

    One row (a, b, c) each, a >= b >= c; 0 stands for no document.
    """
    present = np.zeros(capacity + 1, dtype=bool)
    present[[0, *lengths]] = True
    largest = np.flatnonzero(present)
    a, b = (x.ravel() for x in np.meshgrid(largest, largest, indexing="ij"))
    c = capacity - a - b
    kept = (a >= b) & (b >= c) & (c >= 0)
    kept[kept] = present[c[kept]]
    return np.stack([a, b, c], axis=1)[kept]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 1000, block: int = 2000) -> np.ndarray:
    """How often to use each pattern so that together they come close to ``histogram``.

    Non-negative least squares by coordinate descent. Each round moves those
    of the ``block`` farthest patterns that share no length to their best
    count, never below zero, until no count moves by a twentieth.
    """
    counts, left = np.zeros(len(patterns)), histogram.astype(float)
    left[0] = 0
    documents = (patterns > 0).sum(axis=1)
    # A length that stands twice in a pattern counts twice in its norm.
    norms = documents + 2.0 * ((patterns[:, 0] == patterns[:, 1]) | (patterns[:, 1] == patterns[:, 2]) & (patterns[:, 2] > 0))
    norms[(patterns[:, 0] == patterns[:, 2])] = 9.0
    for _ in range(rounds if len(patterns) else 0):
        moves = np.maximum(left[patterns].sum(axis=1) / norms, -counts)
        far = np.argsort(-np.abs(moves), kind="stable")[:block]
        far = far[np.abs(moves[far]) >= 0.05]
        if not len(far):
            break
        first = np.full(len(left), len(far))
        np.minimum.at(first, patterns[far].ravel(), np.repeat(np.arange(len(far)), 3))
        first[0] = -1
        alone = far[(np.where(patterns[far] > 0, first[patterns[far]], np.arange(len(far))[:, None])
                     == np.arange(len(far))[:, None]).all(axis=1)]
        counts[alone] += moves[alone]
        np.subtract.at(left, patterns[alone].ravel(), np.repeat(moves[alone], 3))
        left[0] = 0
    return counts


def fill_longest_first(left: np.ndarray) -> Plan:
    """Pack what a histogram holds: the longest document first, then what fits best.

    Two documents that fill the rest exactly come before the longest that
    fits. A pattern is repeated while there are documents for it, so the work
    depends on the number of lengths only.
    """
    left, capacity, plan = left.copy(), len(left) - 1, []
    left[0] = 0
    while left.any():
        pattern: Counter = Counter()
        room = capacity
        while True:
            free = np.flatnonzero(left[:room + 1])[::-1]
            free = free[[left[n] > pattern[n] for n in free]] if pattern else free
            if not len(free):
                break
            rest = room - free
            exact = (rest == 0) | ((left[rest] > 0) & (rest != free) & [pattern[r] < left[r] for r in rest])
            length = int(free[np.argmax(exact)]) if pattern and exact.any() else int(free[0])
            pattern[length] += 1
            room -= length
        repeats = min(int(left[n]) // k for n, k in pattern.items())
        for length, times in pattern.items():
            left[length] -= repeats * times
        plan.append((tuple(sorted(pattern.elements(), reverse=True)), repeats))
    return plan


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Patterns of lengths and how often each is used, for all documents.

    ``histogram`` counts documents by length, from 0 to a sequence's capacity.
    """
    left, capacity = histogram.astype(np.int64), len(histogram) - 1
    left[0] = 0
    plan: Plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(np.flatnonzero(left), capacity)
    counts = fit_counts(patterns, left)
    for i in np.argsort(-counts, kind="stable"):
        pattern = Counter(int(n) for n in patterns[i] if n)
        repeats = min(round(counts[i]), *(int(left[n]) // k for n, k in pattern.items()))
        if counts[i] < 0.5:
            break
        if repeats:
            for length, times in pattern.items():
                left[length] -= repeats * times
            plan.append((tuple(pattern.elements()), repeats))
    return plan + fill_longest_first(left)


def places(plan: Plan, length: Column, rank: Column) -> Column:
    """Struct (sequence_id, offset) of the document number ``rank`` of a length."""
    used, runs, sequences = Counter(), [], 0
    for pattern, repeats in plan:
        offset = 0
        for size in pattern:
            runs.append((size, used[size], sequences, offset))
            used[size] += repeats
            offset += size
        sequences += repeats
    # One row for each part of each pattern, in the order of length and rank.
    sizes, firsts, bases, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    starts = np.searchsorted(sizes, np.arange(sizes.max(initial=0) + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, number = lengths.to_numpy(), ranks.to_numpy()
        run = np.zeros(len(size), dtype=np.int64)
        for one in np.unique(size):
            same = size == one
            begin, end = starts[one], starts[one + 1]
            run[same] = begin + np.searchsorted(firsts[begin:end], number[same], side="right") - 1
        return pd.DataFrame({"sequence_id": bases[run] + number - firsts[run], "offset": offsets[run]})

    return place(length, rank)


def pack(docs: DataFrame, ranks: bytes, capacity: int = 1024, end: int = 2, id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    The columns are the id, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents of more than ``capacity`` tokens, ``end`` included, are
    cut. Rows with equal or null ids are packed like others.
    """
    pieces = pinned(docs.select(F.col(id), F.explode(cut(F.col(text), ranks, capacity, end)).alias("p")).select(id, "p.*"))
    # The partitions of a checkpoint are fixed, so their rows can be numbered in parallel, however common a length is.
    numbered = (pieces.withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_row", ROW_BITS)))
    counts = pinned(numbered.groupBy("length", "_part").count())
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    below = counts.selectExpr("length", "_part", "sum(count) OVER (PARTITION BY length ORDER BY _part) - count AS below")
    ranked = (numbered.selectExpr("*", "row_number() OVER (PARTITION BY length, _part ORDER BY _row) - 1 AS rank")
              .join(below, ["length", "_part"]))
    place = places(plan_sequences(histogram), F.col("length"), F.col("below") + F.col("rank"))
    return (ranked.withColumn("place", place)
            .select(id, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default the 50,000-token one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def document_sequences(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return pack(read_table(spark, folder, "documents"), read_ranks(ranks_path))
