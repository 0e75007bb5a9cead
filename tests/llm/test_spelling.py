"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from paylens.llm import spelling


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abeéß", k=draw.randrange(3, 9))) for _ in range(500)] + ["straße", "strasse", "aaaaa", "aaaaaa"]
    texts = [None, "", "¡123!"] + [" ".join(draw.choices(words, k=60)) + "-Ab×ba," for _ in range(200)]
    counts = Counter(w for t in texts for w in spelling.RUN.findall(t or ""))
    counts = Counter({w.replace("A", "a"): n for w, n in counts.items()})
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    rows = {r.word: r for r in spelling.spelling_variants(spelling.count_words(docs)).collect()}
    assert {w: r.n for w, r in rows.items()} == known and len(known) > 300

    form = {}
    for word, n in known.items():
        around = [w for w in known if near(w, word)]
        assert rows[word].n_near == len(around)
        best = min(around, key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= 2 * n else None
        assert rows[word].form == form[word] and rows[word].form_n == known.get(form[word])
    for word in known:
        last = word
        while form[last]:
            last = form[last]
        assert rows[word].root == last


def test_long_chains_and_odd_tables(spark):
    chain = ["a" * n + "b" * (20 - n) for n in range(20)]
    words = spark.createDataFrame([(w, 3 << i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.spelling_variants(words.withColumn("near", F.lit(1))).collect()} == {chain[-1]}
    docs = spark.createDataFrame([("x" * 100_000 + " ",), ("x" * 100_000,), ("x" * 100_000,)], "text string")
    assert spelling.count_words(docs).first().n == 3
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).collect() == []
