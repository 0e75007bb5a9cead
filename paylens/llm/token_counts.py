"""Token counts of whole texts for a SentencePiece BPE vocabulary.

BPE merges never join a character to a following word mark when no piece of
the vocabulary does, so a text can be cut before each run of word marks and
its pre-tokens counted one by one. Most pre-tokens of real text are pieces of
the vocabulary themselves. Which pieces the merges really build from their own
characters is proven once, before any text is read; such pre-tokens then
count as one token without merging, and only the rest is merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paylens.llm.storage import read_table

WORD_MARK = "▁"
PRE_TOKEN = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*")


def whole_tokens(model: bytes) -> dict[str, int]:
    """The pieces that encode alone as exactly one token, each mapped to 1.

    Raises ValueError for a vocabulary whose texts can't be cut before word
    marks: one that joins them to what stands before, normalizes texts or
    has symbols that are matched before merging.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(WORD_MARK in p.lstrip(WORD_MARK) for p in pieces):
        raise ValueError("a piece of this vocabulary spans two words")
    probe = "  ﬁ  x "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError("this vocabulary normalizes texts")
    starts = [p for p in pieces if p.startswith(WORD_MARK) and p != WORD_MARK]
    # The encoder itself puts one word mark before a text.
    encoded = processor.encode([p[1:] for p in starts], num_threads=1)
    return {WORD_MARK: 1} | {p: 1 for p, ids in zip(starts, encoded) if len(ids) == 1}


def count_tokens(docs: DataFrame, model: bytes, text: str = "text",
                 remembered: int = 500_000) -> DataFrame:
    """``docs`` with the column ``n_tokens``: the tokens of the whole text.

    No begin, end or other special tokens are added, and their names inside a
    text are ordinary text. A null or empty text has 0 tokens. ``remembered``
    bounds the merged pre-tokens whose counts a task keeps for reuse; it
    affects speed only. An existing column ``n_tokens`` is replaced.
    """
    whole = whole_tokens(model)

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = dict(whole)

        def tokens(value: str | None) -> int:
            nonlocal known
            if not value:
                return 0
            parts = PRE_TOKEN.findall(WORD_MARK + value.replace(" ", WORD_MARK))
            try:
                return sum(map(known.__getitem__, parts))
            except KeyError:
                pass
            if len(known) > remembered:
                known = dict(whole)
            rest = [p for p in set(parts) if p not in known]
            merged = processor.encode([p[1:] for p in rest], num_threads=1)
            known.update(zip(rest, map(len, merged)))
            return sum(map(known.__getitem__, parts))

        for batch in batches:
            yield batch.map(tokens, na_action=None).astype("int64")

    count = F.pandas_udf(counted, LongType())
    return docs.withColumn("n_tokens", count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context window.

    ``model_path`` is the vocabulary file; without it, the 32,000-piece one
    in the folder that TOKENIZER_DIR names is used.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, read_vocabulary(model_path))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a vocabulary file, read where the job is started."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
