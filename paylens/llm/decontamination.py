"""Finding and removing benchmark passages in training documents.

Each batch of documents is a shard with an FM-index of its own, in which all
windows of the benchmark are searched at once. A window consists of word pairs
of the benchmark, so only the stretches of a document made of such pairs are
indexed; nothing else can hold an occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.fm_index import FMIndex
from paylens.llm.storage import pinned, read_table

# Words are runs of digits, letters and all bytes beyond ASCII. The table turns
# A to Z into a to z and every byte between words into a space.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes((b | 32 if 65 <= b <= 90 else b) if WORD.match(bytes([b])) else 32 for b in range(256))
FOUND = "n_words long, n_hit long, spans array<long>, items array<string>"
SHARD_ROWS = 500
SEPARATOR = 1


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(TO_WORDS).split() if text else []


def in_long_runs(joined: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The elements in runs of at least ``least``, and each one's run.

    ``joined`` says for each element but the last if the next continues its run.
    """
    run = np.concatenate(([0], np.cumsum(~joined)))
    kept = np.flatnonzero(np.bincount(run)[run] >= least)
    return kept, run[kept]


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high``, end to end."""
    count = high - low
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


class Windows:
    """The search patterns of some benchmark items.

    A window is ``length`` consecutive words of an item; a shorter item is one
    window, and an item without words has none. All windows are places in one
    array of word numbers, so they take about ten bytes for each byte of text.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = np.array(sorted({name for name, _ in items if name is not None}), dtype=object)
        number = {name: i for i, name in enumerate(self.names)}
        gap = np.zeros(length, dtype=np.int32)
        parts, sizes, owner = [gap], [], []
        for name, text in items:
            if words := words_of(text):
                numbers = (self.vocabulary.setdefault(w, len(self.vocabulary) + SEPARATOR + 1) for w in words)
                parts += [np.fromiter(numbers, np.int32, len(words)), gap]
                sizes.append(len(words))
                owner.append(number.get(name, -1))
        self.text = np.concatenate(parts)
        pair = self.text[:-1].astype(np.int64) << 32 | self.text[1:]
        pair[(self.text[:-1] == 0) | (self.text[1:] == 0)] = -1
        self.pairs, self.pair_at = np.unique(np.append(-1, pair), return_inverse=True)
        self.pair_at = self.pair_at[1:].astype(np.int32)

        size = np.array(sizes, dtype=np.int64)
        count = np.maximum(1, size - length + 1)
        first = length + np.cumsum(size + length) - size - length
        starts = ranges(first, first + count)
        # Equal windows have equal ranks, and ranks follow the order of their words.
        _, at, window = np.unique(self.window_ranks(length)[starts], return_index=True, return_inverse=True)
        self.starts, self.lengths = starts[at], np.repeat(np.minimum(size, length), count)[at]
        item = np.repeat(np.array(owner, dtype=np.int64), count)
        owned = np.unique((window * max(1, len(self.names)) + item)[item >= 0])
        window, item = np.divmod(owned, max(1, len(self.names)))
        self.items = item.astype(np.int32)
        self.first_item = np.searchsorted(window, np.arange(len(at) + 1))

    def window_ranks(self, length: int) -> np.ndarray:
        """For each place, the rank of the ``length`` words from there on, by doubling."""
        rank, width = self.text.astype(np.int64), 1
        while width < length:
            step = min(width, length - width)
            second = np.zeros_like(rank)
            second[:-step] = rank[step:]
            rank = np.unique(rank << 32 | second, return_inverse=True)[1]
            width += step
        return rank

    def possible_in(self, symbols: np.ndarray) -> np.ndarray:
        """The windows all of whose word pairs stand somewhere in ``symbols``."""
        pair = np.unique(symbols[:-1] << 32 | symbols[1:])
        at = np.searchsorted(self.pairs, pair, side="right") - 1
        missing = np.ones(len(self.pairs), dtype=bool)
        missing[at[self.pairs[at] == pair]] = False
        before = np.concatenate(([0], np.cumsum(missing[self.pair_at], dtype=np.int32)))
        return np.flatnonzero(before[self.starts] == before[self.starts + self.lengths - 1])

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start position and window of every occurrence in ``numbers``."""
        none = np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(numbers)
        if not len(self.starts) or not len(at):
            return none, none
        least = self.lengths.min()
        at = at[in_long_runs(np.diff(at) == 1, least)[0]]
        if not len(at):
            return none, none
        pair = numbers[at[:-1]] << 32 | numbers[at[1:]]
        known = self.pairs[np.searchsorted(self.pairs, pair, side="right") - 1] == pair
        kept, run = in_long_runs((np.diff(at) == 1) & known, least)
        if not len(kept):
            return none, none
        # One separator between stretches keeps windows from crossing them.
        place = np.arange(len(kept)) + np.concatenate(([0], np.cumsum(np.diff(run) > 0)))
        symbols = np.full(place[-1] + 1, SEPARATOR)
        symbols[place] = numbers[at[kept]]
        position = np.zeros_like(symbols)
        position[place] = at[kept]
        index = FMIndex(symbols, len(self.vocabulary) + SEPARATOR + 1)
        window = self.possible_in(symbols)
        low, high = index.search(self.text, self.starts[window], self.lengths[window])
        return position[index.locate(ranges(low, high))], np.repeat(window, high - low)

    def items_by_text(self, text: np.ndarray, window: np.ndarray, texts: int) -> list[list[str]]:
        """The sorted names of the items that own the windows found in each of ``texts`` texts."""
        found = np.unique(text * len(self.starts) + window)
        text, window = np.divmod(found, max(1, len(self.starts)))
        low, high = self.first_item[window], self.first_item[window + 1]
        # Names are numbered in their order.
        owned = np.unique(np.repeat(text, high - low) * max(1, len(self.names)) + self.items[ranges(low, high)])
        text, item = np.divmod(owned, max(1, len(self.names)))
        edges = np.searchsorted(text, np.arange(texts + 1))
        return [self.names[item[a:b]].tolist() for a, b in zip(edges, edges[1:])]


def search_shard(texts: pd.Series, windows: Windows, earlier: pd.DataFrame | None = None) -> pd.DataFrame:
    """What is found in each text of a shard, joined with what was found earlier."""
    words = [np.fromiter(map(windows.vocabulary.get, w, repeat(0)), np.int64, len(w))
             for w in map(words_of, texts)]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    # Documents are laid end to end with one unknown word after each.
    first = np.cumsum(sizes + 1) - sizes - 1
    gap = np.zeros(1, dtype=np.int64)
    starts, window = windows.occurrences(np.concatenate([part for w in words for part in (w, gap)]))
    ends = starts + windows.lengths[window]
    items = windows.items_by_text(np.searchsorted(first, starts, side="right") - 1, window, len(words))
    if earlier is not None:
        for doc, (spans, names) in enumerate(zip(earlier["spans"], earlier["items"])):
            if len(spans):
                items[doc] = sorted({*items[doc], *names})
                starts = np.append(starts, first[doc] + spans[::2])
                ends = np.append(ends, first[doc] + spans[1::2])
    length = int(sizes.sum()) + len(sizes) + 1
    hit = np.cumsum(np.bincount(starts, minlength=length) - np.bincount(ends, minlength=length)) > 0
    before = np.concatenate(([0], np.cumsum(hit)))
    edges = np.flatnonzero(np.diff(hit, prepend=False))
    doc_edges = np.searchsorted(edges, np.append(first, length))
    return pd.DataFrame({
        "n_words": sizes,
        "n_hit": before[first + sizes] - before[first],
        "spans": [edges[a:b] - f for a, b, f in zip(doc_edges, doc_edges[1:], first)],
        "items": items})


def search_batch(texts: pd.Series, windows: Windows, earlier: pd.DataFrame | None, cut: bool) -> pd.DataFrame:
    """Search a batch shard by shard; with ``cut``, add the texts without what was found."""
    found = pd.concat([search_shard(texts[i:i + SHARD_ROWS], windows,
                                    None if earlier is None else earlier[i:i + SHARD_ROWS])
                       for i in range(0, max(1, len(texts)), SHARD_ROWS)], ignore_index=True)
    if cut:
        found["rest"] = [cut_words(t, s) if len(s) else t for t, s in zip(texts, found["spans"])]
    return found


def first_search(windows: Windows, cut: bool) -> Callable[..., Column]:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield search_batch(texts, windows, None, cut)

    return F.pandas_udf(search, FOUND + ", rest string" * cut)


def next_search(windows: Windows, cut: bool) -> Callable[..., Column]:
    """The same for a further part of a benchmark, given what earlier parts found."""
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            yield search_batch(texts, windows, earlier, cut)

    return F.pandas_udf(search, FOUND + ", rest string" * cut)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int, text: str = "text",
                  item: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20,
                  cut: bool = False) -> DataFrame:
    """``docs`` with the struct ``found``: words, hit words, spans and items.

    A word is hit when it lies in an occurrence of a window, ``window``
    consecutive words of an item (all words of a shorter one). ``spans`` holds
    the first word of each run of hit words and the word after it, in turn.
    Null and empty texts have no words. Items without an id hit words but are
    not among ``items``. A benchmark of more than
    ``block_bytes`` is searched block by block, so that tasks never hold more
    of it at once. With ``cut``, ``found.rest`` is the text without the passages
    hit. An existing column ``found`` is replaced.
    """
    known = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("words")).where("words IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        windows = Windows([tuple(row) for row in part.collect()], window)
        if block == 0:
            docs = docs.withColumn("found", first_search(windows, cut)(text))
        else:
            docs = pinned(docs)
            docs = docs.withColumn("found", next_search(windows, cut)(text, "found"))
    return docs


def cut_words(text: str, spans: list[int]) -> str:
    """``text`` without the bytes from the first to the last word of each span."""
    raw = text.encode()
    words = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for first, after in zip(spans[::2], spans[1::2]):
        kept.append(raw[at:words[first][0]])
        at = words[after - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int, text: str = "text") -> DataFrame:
    """``docs`` with every hit passage cut out of its text.

    Documents without a hit stay as they are; one of which no word is left is
    dropped.
    """
    found = find_passages(docs, benchmark, window, text, cut=True)
    left = found.where("found.n_hit = 0 OR found.n_hit < found.n_words")
    return left.withColumn(text, F.col("found.rest")).select(docs.columns)


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and benchmark items found per document, in ten-word windows."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
