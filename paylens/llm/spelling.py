"""Grouping spelling variants of words.

Two words are near if one letter was inserted, deleted or replaced. To find
near words, letters are reduced to a few symbols first: near words then have
reduced forms that are equal or near too, and a reduced word has few near ones.
Every word lists them, meets the words that reduce to them, and is compared
with these letter by letter. Of its near words the commonest is taken for the
right spelling if it is common enough, and so on until a word has no better one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import pinned

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
SYMBOLS = "abcdef"
WORDS_IN_MEMORY = 200_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Rows (word, n): how often each word occurs in all texts.

    A word is a longest run of the letters A to Z, a to z and U+00C0 to U+00FF,
    with A to Z in small letters. Words of fewer than ``least_length`` letters
    or ``least_count`` occurrences are left out. Null texts have no words.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"word": object, "n": "int64"})

        for batch in batches:
            for value in batch["text"]:
                if value:
                    seen.update(RUN.findall(value.encode().lower().decode()))
                if len(seen) > WORDS_IN_MEMORY:
                    yield rows()
                    seen.clear()
        yield rows()

    return (docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
            .where(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def reduced(word: Column, symbols: str = SYMBOLS) -> Column:
    """The word with each letter replaced by one of ``symbols``.

    Letters are dealt to the symbols in turn by code point.
    """
    dealt = "".join(symbols[ord(letter) % len(symbols)] for letter in LETTERS)
    return F.translate(word, LETTERS, dealt)


def one_edit_away(word: str, symbols: str = SYMBOLS) -> Column:
    """All strings that differ from column ``word`` by at most one edit with ``symbols``."""
    listed = ", ".join(f"'{s}'" for s in ["", *symbols])
    # At each place a symbol is put in front of the rest, which is kept whole or loses its first letter.
    return F.expr(f"""array_distinct(flatten(transform(sequence(0, length({word})), i -> flatten(transform(array({listed}), s -> array(
        concat(substring({word}, 1, i), s, substring({word}, i + 1)),
        concat(substring({word}, 1, i), s, substring({word}, i + 2))))))))""")


def near_words(words: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """Rows (word, near, near_n) for every two of ``words`` (word, n) that are near, in both directions."""
    named = words.select("word", "n", reduced(F.col("word"), symbols).alias("short"))
    keyed = named.select("word", F.explode(one_edit_away("short", symbols)).alias("short"))
    others = named.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "short")
    # Short hashes make the many rows of the left side small. A wrong match is found out like any other candidate.
    keyed, others = (t.withColumn("short", F.hash("short")) for t in (keyed, others))
    # The right side is the vocabulary, in as many parts as the left one, which needs no sorting then.
    return (keyed.join(others.hint("shuffle_hash"), "short").where("levenshtein(word, near, 1) = 1")
            .select("word", "near", "near_n"))


def spelling_variants(words: DataFrame, times: int = 2, symbols: str = SYMBOLS) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each of ``words`` (word, n).

    ``form`` is the commonest near word (of equally common ones the first in
    code-point order) if it is at least ``times`` as common, else null.
    ``root`` is where following forms ends. ``words`` holds each word once.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or words could be each other's form")
    words = pinned(words)
    best = F.min_by(F.struct("near", "near_n"), F.struct((-F.col("near_n")).alias("rare"), "near"))
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    better = F.col("best.near_n") >= times * F.col("n")
    variants = pinned(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
        F.when(better, F.col("best.near_n")).alias("form_n")))
    roots = pinned(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the number of forms that have been followed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = pinned(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return (variants.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
