"""Every corpus operator on empty tables, nulls in every column, repeated rows
and extra columns whose names it uses itself. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import (
    decontamination, mixing, quality, repeated_strings, secrets, sharding, simhash, spot_signatures, token_counts,
    url_rules)

EXTRA = ["id", "key", "size", "shard", "slot", "n_tokens", "print", "found", "rest", "features", "good", "topic",
         "doc", "set", "value", "item", "words", "part", "count", "tokens", "matched", "rarest", "probability", "_key",
         "_part", "_doc"]
ROWS = [(1, "One text, and the rest of it.", "en", "web"), (1, "One text, and the rest of it.", "en", "web"),
        (2, None, None, None), (3, "", "", ""), (None, "no id here", "de", "web"), (None, None, None, None),
        (4, "long " * 30_000, "en", "web")]
LABELS = [(1, 1), (2, 0), (3, None), (None, 1)]
BENCHMARK = [("a", "rest of it"), (None, "text"), ("b", None), ("c", "")]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return table.withColumns({c: F.lit("extra") for c in EXTRA})


@pytest.fixture(scope="module")
def operators(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int")
    benchmark = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    return {
        "tokens": lambda d: token_counts.count_tokens(d, token_counts.read_vocabulary()),
        "repeats": lambda d: repeated_strings.remove_repeats(d, 24),
        "shards": lambda d: sharding.shard_by_size(d, 3, F.coalesce(F.octet_length("text"), F.lit(0))),
        "near duplicates": lambda d: simhash.near_duplicate_groups(d, 4, 4),
        "signatures": spot_signatures.similar_documents,
        "benchmark": lambda d: decontamination.find_passages(d, benchmark, 10),
        "mixture": mixing.mix_by_topic,
        "quality": lambda d: d.withColumn("score", quality.fit_quality(
            d.join(labels, "doc_id").select(F.col("doc_id").alias("id"), quality.ngram_sets("text").alias("features"),
                                            F.col("quality").alias("good"))).score_text("text")),
    }


@pytest.mark.parametrize("name", ["tokens", "repeats", "shards", "near duplicates", "signatures", "benchmark", "mixture",
                                  "quality"])
def test_every_row_gets_a_result(docs, operators, name):
    result = operators[name](docs)
    assert len(result.collect()) == len(ROWS)
    assert len(set(result.columns)) == len(result.columns)
    assert operators[name](docs.limit(0)).collect() == []


def test_urls_and_secrets_of_odd_rows(spark, docs):
    pages = docs.withColumn("url", F.concat(F.lit("http://a.com/"), "text"))
    labelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    judged = url_rules.judge_urls(pages, labelled, ["com/"], [])
    assert {r.verdict for r in judged.collect()} == {"allow"} and judged.count() == len(ROWS)
    assert {r.tokens for r in judged.collect()} == {"extra"}
    assert secrets.find_candidates(docs).collect() == []


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_on_odd_and_empty_tables(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert result.count() <= len(rows)


def test_pipeline_keeps_clean_documents_and_only_those(spark, tmp_path):
    draw = random.Random(6)
    def text(n):
        return f"Document {n} says: " + " ".join(draw.choices([f"word{i}" for i in range(3000)], k=80)) + "."
    clean = [text(n) for n in range(300)]
    passage = " ".join(f"item{i}" for i in range(30))
    texts = clean + clean[:20] + [f"{clean[0]} {n} {passage}." for n in range(1)] + ["BUY!!! $$$ " * 20 + str(n) for n in range(60)]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 321)) for i in range(0, len(texts), 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(left[0]) == set(range(321))
    assert set(left[1]) == set(range(300)) | {320}
    assert set(left[2]) == set(left[1]) and passage not in left[2][320]
    # The mixture takes four fifths of one source.
    assert 0.7 < len(left[3]) / len(left[2]) < 0.9 and left[4] == left[3]
