"""Corpus operators against plain brute-force versions on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import pickle
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from paylens.llm import decontamination, quality, repeated_strings, sharding, simhash, spot_signatures, token_counts

ODD = [None, "", " ", "  a", "a  ", "▁ x", "\n\n a", " " * 40, "<s> </s> <0x0A>", "日本語 テキスト", "x" * 5000, "a\x00b",
       "The cat of the house sat on the mat", "The cat of the house sat on the mat"]


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


def passages(count, seed=3):
    draw = random.Random(seed)
    parts = ["".join(draw.choice("abé ") for _ in range(60)) for _ in range(6)]
    return ["".join(draw.choice([p[draw.randrange(30):], p, "x" * draw.randrange(50), str(draw.random())])
                    for p in draw.choices(parts, k=12)) for _ in range(count)]


def test_token_counts_equal_the_library(spark):
    model = token_counts.read_vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in token_counts.count_tokens(table(spark, ODD), model, remembered=16_000).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_repeated_strings_equal_a_count_of_all_strings(spark):
    texts, length = [*passages(120), None, "", "ab" * 200, "a" * 300], 30
    starts = Counter(raw[i:i + length] for raw in ((t or "").encode() for t in texts)
                     for i in range(len(raw) - length + 1))
    for row in repeated_strings.remove_repeats(table(spark, texts), length).collect():
        raw = (row.text or "").encode()
        gone = {j for i in range(len(raw) - length + 1) if starts[raw[i:i + length]] > 1 for j in range(i, i + length)}
        assert row.deduplicated.kept == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert row.deduplicated.n_removed == len(gone)
        assert row.deduplicated.n_spans == sum(i - 1 not in gone for i in gone)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = spark.range(3000).withColumn("size", F.col("id") % 97 + 1).withColumnRenamed("id", "doc_id")
    slots, sizes = defaultdict(list), Counter()
    for row in sharding.shard_by_size(docs, 7, F.col("size")).collect():
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 97


def test_sharding_an_empty_table_and_repeated_ids(spark):
    docs = table(spark, ODD)
    assert sharding.shard_by_size(docs.limit(0), 4, F.lit(1)).count() == 0
    same = sharding.shard_by_size(docs.withColumn("doc_id", F.lit(None).cast("long")), 4, F.lit(1)).collect()
    assert len(same) == len(ODD) and len({r.shard for r in same}) == 1


def test_near_duplicate_groups_equal_all_pairs(spark):
    draw, texts = random.Random(1), list(ODD)
    base = [str(draw.random()) for _ in range(200)]
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(200)] = str(draw.random())
        texts.append(" ".join(words))
    prints = [simhash.simhash(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, texts), 4, 4).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(None, "a text without an id"), (7, "twice the same"), (7, "twice the same"), (None, "twice the same"),
            (None, "no id, twice"), (None, "no id, twice"), (9, "a copy"), (8, "a copy"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, 4, 4).collect()
    assert len(kept) == 5
    assert {(r.doc_id, r.text or "") for r in kept} == {
        (None, "a text without an id"), (7, "twice the same"), (None, "no id, twice"), (8, "a copy"), (None, "")}


@pytest.mark.parametrize("block_bytes", [32 << 20, 10])
@pytest.mark.parametrize("length", [1, 3, 10])
def test_benchmark_hits_equal_a_scan_of_all_windows(spark, block_bytes, length):
    items = ["a b c", "the", None, "", " ".join(f"x{i}" for i in range(1, 13)), "b c d e f g a b c a b c a b c", "a b c", "é a b c"]
    names = ["10", "9", "8", "7", "6", None, "5", "10"]
    docs = ["A, b! c. q The", "", None, " ".join(f"x{i}" for i in range(2, 11)) + " é",
            "a b a b c a b c b c d e f g a b c a b c a b", "é é", " ".join(f"x{i}" for i in range(2, 14)), *ODD]

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = {(name, tuple(w[i:i + length])) for name, w in zip(names, map(words, items)) if w for i in range(max(1, len(w) - length + 1))}
    benchmark = spark.createDataFrame(list(zip(names, items)), "item_id string, text string")
    for row in decontamination.find_passages(table(spark, docs), benchmark, length, block_bytes=block_bytes).collect():
        own = words(row.text)
        found = {(name, j) for name, w in windows for i in range(len(own)) if tuple(own[i:i + len(w)]) == w for j in range(i, i + len(w))}
        assert (row.found.n_words, row.found.n_hit) == (len(own), len({j for _, j in found})), row.text
        assert row["found"]["items"] == sorted({name for name, _ in found if name}), row.text


def test_windows_take_little_memory():
    draw = random.Random(1)
    items = [(str(i), " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(200))) for i in range(2000)]
    windows = decontamination.Windows(items, 10)
    assert len(pickle.dumps(windows)) < 16 * sum(len(text) for _, text in items)


def test_benchmark_passages_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = table(spark, ["Say: One, two three! Done", "one two three", "one two", None])
    kept = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark, 10).collect()}
    assert kept == {0: "Say: ! Done", 2: "one two", 3: None}


def test_quality_is_learnt_and_defined_without_labels(spark):
    draw = random.Random(0)
    clean = [" ".join(draw.choices(["sun", "moon", "and", "stars."], k=30)) for _ in range(60)]
    texts = clean + [t.upper().replace(" ", "!! ") for t in clean]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(table(spark, texts), labels).collect()}
    assert kept == set(range(60))
    assert quality.keep_good(table(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_spot_signatures_link_equal_and_near_texts(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    text = " the ".join(words)
    texts = [text, text.replace(words[7], "other"), " the ".join(reversed(words)), *ODD]
    rows = {r.doc_id: r for r in spot_signatures.similar_documents(table(spark, texts)).collect()}
    assert [rows[i].class_id for i in range(3)] == [0, 0, 2]
    assert rows[len(texts) - 1].fingerprint == rows[len(texts) - 2].fingerprint
    assert len(rows) == len(texts)


def test_similar_documents_equal_all_pairs(spark):
    draw, footer = random.Random(8), " all of the rights reserved in the country by the owner of this"
    texts = []
    for _ in range(40):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([20, 60, 62]))]
        for _ in range(3):
            changed = list(words)
            for _ in range(draw.randrange(6)):
                changed[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
            texts.append(" the ".join(changed) + footer)
    sets = [set(r.s) for r in table(spark, texts).select("doc_id", spot_signatures.signatures(F.col("text")).alias("s"))
            .orderBy("doc_id").collect()]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, t in enumerate(sets) if len(s & t) >= 0.8 * len(s | t)) for s in sets]
    found = {r.doc_id: r.class_id for r in spot_signatures.similar_documents(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group and 40 <= len(set(group)) < 110


def test_signatures_come_from_all_parts_of_a_text(spark):
    names = [" ".join(f"{c}{i}" for i in range(40)) for c in "xyz"]
    texts = [f"{names[0]} of the", f"{names[1]} of the", f"the {names[0]} of {names[1]}", f"the {names[0]} of {names[2]}",
             "to the", "to be in", "the cat of the house sat on", "", None, " ?! "]
    sets = [set(r.s) for r in table(spark, texts).select(spot_signatures.signatures(F.col("text")).alias("s")).collect()]
    assert len(sets[0]) == 40 and not sets[0] & sets[1]
    assert len(sets[2]) == 66 and 30 <= len(sets[2] & sets[3]) <= 33
    assert [len(s) for s in sets[4:]] == [2, 3, 2, 0, 0, 0]
