"""Filters in all orders against applying each order. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from paylens.llm import filter_audit

WORDS = [f"w{i}" for i in range(150)]
TEXTS = [None, "", " \n", "a", "A B", "a | b", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:100]), " ".join(WORDS[:99]),
         "A" * 30 + " " + " ".join(WORDS), "a\x0bb " * 99, " ".join(WORDS * 2), "é & " * 50, "x y " * 60 + " ".join(WORDS), "a"]


def fails(text: str) -> dict[str, bool]:
    words = [w for w in text.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text)}


def test_every_order_equals_applying_the_filters_in_turn(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(TEXTS), draw.choice(["en", "de", None, ""]), "clash") for i in range(300)]
    marks = {i: (draw.randrange(2), draw.randrange(2)) for i in range(0, 300, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in
             filter_audit.audit_orders(filter_audit.count_failures(docs, labels), "ABCDE").collect()}
    assert len(found) == 3 * 600

    failed, seen = {}, set()
    for id, text, lang, _ in rows:
        failed[id] = {f for f, bad in fails(text or "").items() if bad} | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
    for part in ("en", "de", ""):
        ids = [id for id, _, lang, _ in rows if (lang or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shapley[f] += len(gone)
                row = found[part, order, step]
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == sum(f in failed[i] for i in ids) - len(gone)
                assert row.unique_fails == sum(failed[i] == {f} for i in ids)
                assert row.good_lost == sum(marks.get(i, (0, 0))[0] for i in gone)
                assert row.toxic_lost == sum(marks.get(i, (0, 0))[1] for i in gone)
        assert all(found[part, o, s].shapley == shapley[o[s - 1]] for o in ("ABCDE", "EDCBA") for s in range(1, 6))


def test_odd_rows_are_counted_once_and_an_empty_table_gives_none(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (2, "same", None), (3, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("hash", F.lit("extra"))
    labels = spark.createDataFrame([(1, 1, None), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {(r.part, r["mask"]): (r.n, r.good, r.toxic) for r in filter_audit.count_failures(docs, labels).collect()}
    assert counts == {("en", 1): (4, 2, 0), ("", 17): (1, 0, 0)}
    assert filter_audit.audit_orders(filter_audit.count_failures(docs.limit(0), labels), "ABCDE").collect() == []
