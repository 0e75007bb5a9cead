"""Operators on labels, URLs and findings. All input is made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import mixing, secrets, url_rules


def test_raking_reaches_all_shares():
    tokens = np.array([400.0, 100, 50, 450])
    labels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = mixing.rake(tokens, labels, [np.array([0.3, 0.7]), np.array([0.6, 0.4])])
    assert np.allclose(np.bincount(labels[0], weights), [300, 700])
    assert np.allclose(np.bincount(labels[1], weights), [600, 400])


@pytest.mark.parametrize("most_in_memory", [0, 1000])
@pytest.mark.parametrize("repeat", [True, False])
def test_sampled_tokens_reach_the_shares_of_small_sources(spark, repeat, most_in_memory):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
            F.concat(F.lit("s"), F.floor(F.sqrt(F.col("id") % 400)).cast("string"))).alias("source"))
    mixed = mixing.mix(docs, mixing.Mixture({"source": 0.5}, repeat=repeat), F.lit(10), most_in_memory=most_in_memory)
    assert repeat or mixed.where("copies > 1").count() == 0
    rows = mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("copies")).alias("taken")).collect()
    total = sum(r.taken for r in rows)
    assert abs(total / 240_000 - 1) < 0.02
    # Without copies, sources smaller than their share are taken whole.
    whole = [r for r in rows if not repeat and r.taken == r.n]
    others = [r for r in rows if r not in whole]
    assert len(others) > 5 if repeat else others and whole
    scale = sum(r.taken for r in others) / sum(r.n ** 0.5 for r in others)
    assert all(r.n <= scale * r.n ** 0.5 * 1.1 for r in whole)
    for row in others:
        # Few documents of the smallest sources are drawn, so chance takes part.
        assert abs(row.taken / (scale * row.n ** 0.5) - 1) < 0.1, row


@pytest.mark.parametrize("most_in_memory", [0, 1000])
def test_a_stray_document_hardly_changes_the_sample(spark, most_in_memory):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'web' AS source", "if(id % 5 = 0, 'de', 'en') AS lang")
    stray = spark.sql("SELECT -1L AS doc_id, 'other' AS source, 'en' AS lang")
    mixture = mixing.Mixture({"source": 0.5, "lang": 0.8}, repeat=False)
    with_and_without = [{r.doc_id for r in mixing.mix(table, mixture, F.lit(10), most_in_memory=most_in_memory).where("sampled").collect()}
                        for table in (docs, docs.union(stray))]
    assert len(with_and_without[0]) > 7_800
    assert len(with_and_without[0] ^ with_and_without[1]) < 80


@pytest.mark.parametrize("most_in_memory", [0, 1000])
def test_each_of_many_sources_has_its_own_share(spark, most_in_memory):
    part = F.col("id") % 450
    docs = spark.range(90_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7 > 1).cast("string").alias("lang"),
        F.when(part < 300, F.floor(part / 3)).otherwise(part).cast("string").alias("source"))
    mixed = mixing.mix(docs, mixing.Mixture({"lang": 0.5, "source": 0.5}), F.lit(1), most_in_memory=most_in_memory)
    for name, count in (("source", 250), ("lang", 2)):
        rows = mixed.groupBy(name).agg(F.count("*").alias("n"), F.sum("copies").alias("taken")).collect()
        assert len(rows) == count
        for row in rows:
            target = 0.8 * 90_000 * row.n ** 0.5 / sum(r.n ** 0.5 for r in rows)
            assert abs(row.taken / target - 1) < 0.15, row


def test_mixing_evens_sources_out_and_keeps_nulls(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("source"),
        F.lit("en").alias("lang"), F.lit("some text").alias("text"))
    rates = {r.source: r.p for r in mixing.mix_by_topic(docs).groupBy("source").agg(F.avg(F.col("sampled").cast("int")).alias("p")).collect()}
    assert set(rates) == {"rare", "common", None} and rates["rare"] > rates["common"]
    assert mixing.mix_by_topic(docs.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.com/en/1"), (2, "https://m.example.com/en/1?x"), (3, "http://a.net/en/#t"),
        (4, "http://win-casino.net/en/3"), (5, None), (6, "no host"), (7, "http://example.com"), (8, "http://notexample.com/en/")],
        "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://s{i}.casino.org/{i}", True) for i in range(20)] + [(f"http://s{i}.news.org/{i}", False) for i in range(20)],
        "url string, bad boolean")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(
        pages, labelled, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]).collect()}
    assert rows == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/1", "example.com/en/", "block"),
        3: ("a.net", "/en/", None, "allow"), 4: ("win-casino.net", "/en/3", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"), 8: ("notexample.com", "/en/", "com/", "allow")}


def test_words_of_a_template_are_mined_as_one_item(spark):
    template = "/".join(f"part{c}" for c in "abcdefghijklmnopqrstuvwxy")
    urls = [(f"http://shop{i}.net/{template}/{i}", True) for i in range(30)] + [(f"http://news.net/{i}/parta", False) for i in range(2)]
    urls += [(f"http://club{i}.org/win/{'big' if i % 2 else 'small'}", i % 2 == 1) for i in range(40)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean")
    pages = spark.createDataFrame([("http://x.com/partb",), ("http://x.com/parta",), ("http://x.com/partc/party/new",), ("http://x.org/big/win",),
                                   ("http://x.org/win",), ("http://x.com/small",)], "url string")
    judged = {r.url: r.verdict for r in url_rules.judge_urls(pages, labelled, [], []).collect()}
    assert [judged[r.url] for r in pages.collect()] == ["block", "block", "block", "block", "allow", "allow"]
    host, path = url_rules.host_and_path(F.col("url"))
    rules = url_rules.mine_rules(labelled.select(url_rules.url_tokens(host, path).alias("tokens"), "bad"))
    assert rules.select("rule").distinct().count() < 100


def test_forest_tells_secrets_from_lookalikes(spark):
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit('token = "'), F.sha1(F.col("id").cast("string")), F.lit('"')))
        .otherwise(F.concat(F.lit("see page-number-"), F.col("id") + 1000)).alias("text"))
    found = secrets.find_candidates(docs).withColumn("secret", (F.col("doc_id") % 2 == 0).cast("int"))
    model = secrets.fit_forest(found.where("doc_id < 100"))
    held_out = secrets.classify(found.where("doc_id >= 100"), model).collect()
    assert len(held_out) == 100 and all(r.is_secret == bool(r.secret) for r in held_out)
    assert secrets.find_candidates(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_any_value_given_to_a_telling_name_is_a_candidate(spark):
    # Made-up credentials.
    texts = {'password = "CorrectHorseBattery"': "CorrectHorseBattery", 'a x; db_password: "Tr0ub4dor&3x"': "Tr0ub4dor&3x",
             "pwd=hunter2": "hunter2", 'secret: "aB3$kk9!pQ7@zz1#"': "aB3$kk9!pQ7@zz1#", "{'API_KEY': 'x'}": "x",
             'Passphrase => "four words \\" quoted"': 'four words \\" quoted', "token=a;b&c": "a;b&c", "Pwd=abc;Database=d": "abc",
             "/?secret=1&token=in&user=me": "in",
             "key: " + "k" * 3000: "k" * 3000}
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.value): r for r in secrets.find_candidates(docs).collect()}
    for i, value in enumerate(texts.values()):
        assert found[i, value].assigned == 1 and found[i, value].named == 1, value


def test_values_made_of_common_words_are_covered(spark):
    # Made-up passwords among words that many or few texts have.
    texts = ["The purple house, the house."] * 3 + ["a purple sky", "sky9sky xhousex", None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, "password=PurpleHouse12"])], "doc_id long, text string, source string")
    assert secrets.common_words(docs, most=3) == ["purple", "house", "the"]
    for dictionary, covered in ((secrets.common_words(docs), 11), (["house", "use12"], 5), ([], 0)):
        assert [round(13 * r.coverage) for r in secrets.find_candidates(docs, dictionary=dictionary).collect()] == [covered]


def test_work_on_a_long_line_grows_with_its_length(spark):
    # Made-up assignments, all in one line.
    texts = ["token=" * 50_000, "&".join(f"key{i}=value{i}" for i in range(40_000)), "".join(f'"pwd": "v{i}", ' for i in range(40_000))]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secrets.find_candidates(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("length").alias("length")).collect()
    counts = {r.doc_id: (r.n, r.length) for r in found}
    assert counts[0][1] < 100 and 40_000 <= counts[1][0] < 130_000 and counts[2][0] == 40_000
    assert all(length < 3 * len(texts[i]) for i, (_, length) in counts.items())


def test_copies_of_a_finding_do_not_fill_the_training_rows(spark):
    # Made-up tokens, each in 100 documents.
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"),
                                    F.concat(F.lit("token = "), F.sha1((F.col("id") % 20).cast("string"))).alias("text"))
    rows = secrets.training_rows(secrets.find_candidates(docs).withColumn("secret", F.lit(1)), 50).collect()
    assert len(rows) == len({r.value for r in rows}) == 20
