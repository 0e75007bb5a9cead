"""Packed sequences against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import packing

ODD = [None, "", " ", "\n\n a", "a<|endoftext|>b", "日本語 テキスト ٣", "don't I'LL 's", "x" * 9000, "same", "same", "é ́ \U0001F600"]


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark):
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choices(["the", "house", "of", "Größe", "1984"], k=draw.randrange(90))) for _ in range(400)]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string").withColumn("place", F.lit(1))
    packed = packing.pack(docs, packing.read_ranks(), capacity=64).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = defaultdict(list)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        expected[i if i % 50 else None] += [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in packed) / 64 + 1
    assert packing.pack(docs.limit(0), packing.read_ranks()).collect() == []


def test_plans_use_each_document_once_and_few_sequences():
    draw = np.random.default_rng(0)
    for lengths in (draw.integers(1, 129, 3000), draw.integers(1, 20, 3000), draw.integers(70, 128, 500), np.full(10, 43), np.zeros(0, int)):
        histogram = np.bincount(lengths, minlength=129)
        used, count = np.zeros(129, dtype=int), 0
        for pattern, repeats in packing.plan_sequences(histogram):
            assert sum(pattern) <= 128 and repeats > 0
            np.add.at(used, list(pattern), repeats)
            count += repeats
        assert (used == histogram).all()
        # No two documents of more than half a sequence share one.
        least = max(-(-lengths.sum() // 128), (lengths > 64).sum(), 4 if len(lengths) == 10 else 0)
        assert count <= 1.02 * least + 1
