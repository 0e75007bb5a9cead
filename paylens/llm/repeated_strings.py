"""Removing long strings that occur more than once in a corpus.

The positions of a corpus are ranked by what follows them, at lengths that
double until a position is unique or the minimum length is passed. Ranking
every byte would be wasteful, so positions are first put in short groups that
share an anchor: the least 8-byte string of the next bytes, which equal strings
choose alike. Anchors are ranked in place of their groups. Only a group at the
edge of a repeated passage is opened and judged position by position.

Ranks are 64-bit fingerprints of the strings themselves, so that they can be
taken anywhere in a text; a repeat counts only if two or three of them agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import Scratch, pinned, read_table

GRAM = 8
BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
GROUPS = "doc long, first int, positions int, offset int, head long, tail long, span long"


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base, of its inverse, and a random number for each byte."""
    up, down = np.full(length, BASE, np.uint64), np.full(length, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return (np.multiply.accumulate(up), np.multiply.accumulate(down),
            np.random.default_rng(0).integers(1, 1 << 64, 256, dtype=np.uint64))


class Fingerprints:
    """Fingerprints of any substring of some bytes: equal for equal strings."""

    def __init__(self, data: np.ndarray):
        up, self.down, numbers = _powers(2 * BLOCK)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(numbers[data] * up[:len(data)])))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) * self.down[start]).view(np.int64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:len(values) - width + 1], so_far[width - 1:len(values)])


def blocks(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text's bytes in blocks that overlap by ``length`` - 1, with their offsets."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for first in range(0, len(data) - length + 1, BLOCK):
        yield first, data[first:first + BLOCK + length - 1]


def anchored_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring positions that share an anchor.

    For each group: its first position, its number of positions, the distance
    to its anchor, two fingerprints of what follows the anchor and one of all
    bytes that strings of ``length`` from the group's positions cover.
    """
    width = length // 3
    positions = len(data) - length + 1
    grams = np.ndarray(len(data) - GRAM + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
    mixed = (grams * np.uint64(BASE)) >> np.uint64(32) << np.uint64(32)
    mixed |= np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_least(mixed[:positions + width - 1], width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    after = np.append(first[1:], positions)
    half, at, prints = (length - width + 1) // 2, anchor[first], Fingerprints(data)
    return (first, after - first, at - first, prints(at, at + half), prints(at + half, at + 2 * half),
            prints(first, after - 1 + length))


def repeated_positions(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that occur at another place too.

    ``texts`` has the columns ``doc`` (a long) and ``text``. Each row (doc,
    first, positions) stands for a run of such starts.
    """
    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in GROUPS.split(", ")]
        for batch in batches:
            parts = []
            for doc, text in zip(batch["doc"], batch["text"]):
                for offset, data in blocks(text, length):
                    first, *rest = anchored_groups(data, length)
                    parts.append((np.full(len(first), doc), first + offset, *rest))
            if parts:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    def open_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, groups in zip(batch["doc"], batch["text"], batch["groups"]):
                data, parts = np.frombuffer(text.encode(), np.uint8), []
                for g in groups:
                    own = data[g["first"]:g["first"] + g["positions"] - 1 + length]
                    start = np.arange(g["positions"])
                    parts.append((np.full(len(start), g["kin"]), Fingerprints(own)(start, start + length),
                                  start + g["first"], np.full(len(start), g["known"])))
                kin, prints, first, known = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"doc": doc, "first": first, "kin": kin, "print": prints, "known": known})

    with Scratch(texts.sparkSession, "repeats") as scratch:
        live = scratch.save(texts.mapInPandas(group, GROUPS), "anchors")
        # An anchor's rank is that of the next bytes, then of twice as many.
        for step, pair in enumerate((["head"], ["head", "tail"])):
            # Saved, so that the join reads plain rows and a very common rank can be split over tasks.
            shared = scratch.save(live.groupBy(pair).count().where("count > 1").select(pair), f"shared{step}")
            live = scratch.save(live.join(shared, pair, "left_semi").select(live.columns), f"rank{step}")
            scratch.drop(f"rank{step - 1}" if step else "anchors")
        # Past the length: groups that are repeated as a whole need no closer look.
        whole = ["head", "tail", "span", "offset", "positions"]
        spans = scratch.save(live.groupBy(whole).agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("at")), "spans")
        runs = (live.join(spans.where("copies > 1").select(whole), whole, "left_semi")
                .select("doc", "first", "positions"))
        # The others can only repeat what another span with the same anchor holds.
        mixed = (spans.groupBy("head", "tail").agg(F.count("*").alias("n"), F.min("copies").alias("least"))
                 .where("n > 1 AND least = 1").select("head", "tail"))
        opened = (spans.join(mixed, ["head", "tail"], "left_semi")
                  .select("at.doc", F.struct("at.first", "positions", F.hash("head", "tail").alias("kin"),
                                             (F.col("copies") > 1).alias("known")).alias("group"))
                  .groupBy("doc").agg(F.collect_list("group").alias("groups")))
        single = (texts.dropDuplicates(["doc"]).join(opened, "doc").select("doc", "text", "groups")
                  .mapInPandas(open_groups, "doc long, first int, kin int, print long, known boolean")
                  .selectExpr("doc", "first", "known", "count(*) OVER (PARTITION BY print, kin) AS copies")
                  .where("copies > 1 AND NOT known").select("doc", "first", F.lit(1).alias("positions")))
        # Saved first, so that the shuffled texts are gone before the next step moves texts again.
        single = scratch.save(single, "single")
        return pinned(runs.union(single).groupBy("doc").agg(
            F.collect_list("first").alias("firsts"), F.collect_list("positions").alias("runs")))


def remove_repeats(docs: DataFrame, length: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the struct ``deduplicated``: ``kept``, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    at any other place of the corpus, in the same text or another; all copies
    are judged on the input and removed alike. ``kept`` holds the remaining
    bytes, which can cut a character in two, and ``n_spans`` counts the removed
    runs. A null text is empty. Rows with equal id and text are copies of each
    other.
    """
    if length < 3 * GRAM:
        raise ValueError(f"length must be at least {3 * GRAM}")
    repeats = repeated_positions(docs.select(F.xxhash64(id, text).alias("doc"), F.col(text).alias("text")), length)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, firsts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, first, run in zip(texts, firsts, runs):
            raw = (value or "").encode()
            if first is None:
                rows.append((raw, 0, 0))
                continue
            edges = np.bincount(first, minlength=len(raw) + 1)
            edges -= np.bincount(first + run - 1 + length, minlength=len(raw) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()),
                         int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    # Rows travel as structs, so that none of their columns can clash.
    joined = docs.select(F.struct("*").alias("row"), F.xxhash64(id, text).alias("doc")).join(repeats, "doc", "left")
    return joined.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != "deduplicated"),
                         cut(f"row.`{text}`", "firsts", "runs").alias("deduplicated"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=400).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "deduplicated.n_removed", "deduplicated.n_spans",
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"))
