"""Near-duplicate groups by SimHash with pigeonring filtering.

Two fingerprints that differ in at most d bits are compared over a ring of
d + 1 segments. Some segment starts a chain in which the first l segments
together differ in at most l - 1 bits, for every l. So the first segment is
equal and one half of the second is too: these bits are the join key. The
longer links of the chain then discard most candidates before the full
distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paylens.llm.components import smallest_reachable
from paylens.llm.storage import pinned, read_table

LANES = np.uint64(0x0101010101010101)
BITS = 64


def ones_per_bit(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        # Eight counters of one byte lie in each word, so at most 255 are added.
        starts = np.arange(0, len(part), 255)
        for bit in range(8):
            sums = np.add.reduceat((part >> np.uint64(bit)) & LANES, starts)
            counts[:, bit] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(BITS)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text: a bit is set if most shingles' hashes set it.

    Shingles are runs of ``shingle`` words, repeats included, hashed with
    XXH64 (seed 42). Words end at ASCII white space and compare without the
    case of A to Z. A shorter text is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    bits = 2 * ones_per_bit(hashes) > count
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column, as a signed long with the same bits."""
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle) for t in batch), np.uint64, len(batch))
            yield pd.Series(prints.view(np.int64))

    return F.pandas_udf(hashed, "long")(text)


def _mask(widths: list[int], first: int, length: int) -> int:
    """The bits of ``length`` consecutive segments of the ring, as a signed long."""
    bits = 0
    for i in range(first, first + length):
        i %= len(widths)
        bits |= ((1 << widths[i]) - 1) << sum(widths[:i])
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _halves(widths: list[int], segment: int) -> list[int]:
    """Masks of the lower and the upper half of one segment."""
    segment %= len(widths)
    low = widths[segment] // 2
    parts = [*widths[:segment], low, widths[segment] - low, *widths[segment + 1:]]
    return [_mask(parts, segment, 1), _mask(parts, segment + 1, 1)]


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_distance`` bits.

    ``prints`` has one row (id, print) for each different fingerprint. A pair
    may come more than once. Variants of one text give few pairs however many
    they are: at most 1 + 64 + 64 * 63 / 2 = 2,081 different fingerprints can
    all lie within 4 bits of each other.
    """
    if not 1 <= max_distance < BITS // 4:
        raise ValueError("max_distance must be from 1 to 15")
    ring = max_distance + 1
    widths = [BITS // ring + (i < BITS % ring) for i in range(ring)]
    keys = [F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"),
                     F.col("print").bitwiseAND(F.lit(_mask(widths, start, 1) | mask)).alias("bits"))
            for start in range(ring) for half, mask in enumerate(_halves(widths, start + 1))]
    keyed = prints.select("id", "print", F.explode(F.array(*keys)).alias("key")).select("id", "print", "key.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    differing = F.col("l.print").bitwiseXOR(F.col("r.print"))
    chain = F.lit(False)
    for start in range(ring):
        links = F.col("l.start") == start
        for length in range(2, ring):
            links &= F.bit_count(differing.bitwiseAND(F.lit(_mask(widths, start, length)))) < length
        chain |= links
    same_key = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("start", "half", "bits")]
    return (left.join(right, [*same_key, F.col("l.id") < F.col("r.id"), chain,
                              F.bit_count(differing) <= max_distance])
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle: int, max_distance: int,
                          id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links
    lead to. Copies meet in one fingerprint first, so pairs are only formed
    between different fingerprints. Texts without words all have fingerprint
    0 and are linked like others. A row without an id takes part with its
    text but never names a group.
    """
    prints = pinned(docs.select(F.col(id), fingerprint(F.col(text), shingle).alias("print")))
    different = pinned(prints.groupBy("print").agg(F.min(id).alias("id")).where("id IS NOT NULL"))
    groups = smallest_reachable(close_pairs(different, max_distance))
    named = (different.join(groups, different["id"] == groups["node"], "left")
             .select("print", F.coalesce("smallest", "id").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select(id, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int, max_distance: int,
                         id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only one row of each group: that of the smallest id.

    Rows without an id come last, and of rows with equal id and text any one
    stays.
    """
    # Two hashes tell rows apart by id and text; a null takes part by its flag.
    parts = [F.col(id), F.col(id).isNull(), F.col(text), F.col(text).isNull()]
    keys = [F.xxhash64(F.lit(seed), *parts).alias(f"key{seed}") for seed in (0, 1)]
    row = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), *keys)
    firsts = pinned(docs.select(fingerprint(F.col(text), shingle).alias("print"), row.alias("row"))
                    .groupBy("print").agg(F.min("row").alias("row")))
    groups = smallest_reachable(close_pairs(firsts.select(F.col("print").alias("id"), "print"), max_distance))
    stay = (firsts.join(groups, firsts["print"] == groups["node"], "left")
            .groupBy(F.coalesce("smallest", "print").alias("group")).agg(F.min("row").alias("row"))
            .select("row.key0", "row.key1"))
    return (docs.select(F.struct(*docs.columns).alias("doc"), *keys).join(stay, ["key0", "key1"], "left_semi")
            .dropDuplicates(["key0", "key1"]).select("doc.*"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, up to 4 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
