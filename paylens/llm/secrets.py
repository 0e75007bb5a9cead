"""Finding credentials in texts, with false positives removed by a random forest.

Any long run of key-like characters with a digit is a candidate, and so is any
value given to a name like password or token. What it looks like, and what
stands around it, decides whether it is a secret; a forest learns that from
labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AROUND = 40
# What stands before and after a place, as groups. Texts are searched with as many blanks in front.
BEFORE = rf"(?<=([\s\S]{{{AROUND}}}))"
AFTER = rf"([\s\S]{{0,{AROUND}}})"
# A digit is required, which spares nearly all words of running text.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[A-Za-z0-9+/_-]{12})" + BEFORE
             + r"([A-Za-z0-9+/_-]+)(?=" + AFTER + ")")
# A name and a sign of assignment, then a value: quoted, or up to white space or the next assignment. The value is only
# looked at, so that assignments within quotes are found as well.
NAMED = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential|auth)[\w.-]{0,40}+[\"'`\]]{0,3}"
ASSIGNED = (rf"(?i){NAMED}[ \t]*[:=]{{1,3}}>?[ \t]*+" + BEFORE + r"(?=(\".+?(?<!\\)\"|'.+?(?<!\\)'|`.+?`|"
            rf"\S+?(?=[,;&][\"']?[\w.-]{{1,60}}+[\"']?[:=]|{NAMED}[:=]{{1,3}}[^\s:=]|\s|$))" + AFTER + ")")
QUOTED = r"""^(["'`])(.+)\1$"""
# A word of running text: it stands alone, but for a mark at its end.
WORD = r"(?<!\S)[a-z]{3,15}(?=[.,;:!?]?(?:\s|$))"
# Common words and word parts of three or more letters.
DICTIONARY = ("able and are com data example for from http mail name not page ing ion key last ment "
              "new page pass post ter test that the this tion user web with word www").split()
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "coverage", "assigned", "named",
            "placeholder", "test_path", "host_or_address"]


def matches(text: Column, pattern: str) -> list[Column]:
    """What stands before, in and after each match, as three lists."""
    padded = F.concat(F.lit(" " * AROUND), text)
    return [F.regexp_extract_all(padded, F.lit(pattern), F.lit(group)) for group in (1, 2, 3)]


def place(value: Column, before: Column, after: Column) -> Column:
    return F.struct(value.alias("value"), F.right(before, F.lit(AROUND)).alias("before"), F.substring(after, 1, AROUND).alias("after"))


def assigned_values(text: Column) -> Column:
    """Places (value, before, after) of values given to telling names.

    A value without quotes may end at a separator or go on behind it, so both
    forms are taken.
    """
    def split(found: Column) -> Column:
        before, raw, after = found["0"], found["1"], found["2"]
        quote, inner = F.substring(raw, 1, 1), F.regexp_extract(raw, QUOTED, 2)
        bare = F.array(raw, F.regexp_extract(raw, r"^[^,;&]+", 0), F.regexp_replace(raw, r"[,;.)\]}>\"'`]+$", ""))
        return F.when(inner != "", F.array(place(inner, F.concat(before, quote), F.concat(quote, after)))).otherwise(
            F.transform(bare, lambda v: place(v, before, F.substring(F.concat(raw, after), F.length(v) + 1, F.lit(AROUND)))))

    return F.flatten(F.transform(F.arrays_zip(*(m.alias(str(i)) for i, m in enumerate(matches(text, ASSIGNED)))), split))


def common_words(docs: DataFrame, text: str = "text", most: int = 1000) -> list[str]:
    """The ``most`` words that most texts have, in small letters. Equally common ones come by alphabet."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def find_candidates(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str = "source",
                    dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """One row (id, value, features) for each different candidate of a document.

    Features are taken where a value is first given to a telling name, or else
    at its first occurrence. Null and empty texts have no candidates; a null
    path tells nothing. ``coverage`` is the share of a value that words of the
    ``dictionary`` make up; ``common_words`` gives those of a corpus, at the
    price of one more pass over its texts.
    """
    # Longer words first, so that a word within another is not taken for it.
    any_word = "|".join(re.escape(w.lower()) for w in sorted(dictionary, key=len, reverse=True))
    free = F.transform(F.arrays_zip(*(m.alias(str(i)) for i, m in enumerate(matches(F.col(text), CANDIDATE)))),
                       lambda found: place(found["1"], found["0"], found["2"]))
    # Sorted by value, then by place in the list, so that the first of each value is kept.
    places = F.array_sort(F.transform(F.concat(assigned_values(F.col(text)), free), lambda f, i: F.struct(
        f["value"].alias("value"), i.alias("place"), f["before"].alias("before"), f["after"].alias("after"))))
    firsts = F.transform(F.array(places), lambda all: F.filter(all, lambda f, i: (f["value"] != "") & (
        (i == 0) | (F.get(all, i - 1)["value"] != f["value"]))))[0]
    # The text itself stays behind: a long one may have very many candidates.
    around = (docs.select(F.col(id), F.col(path).alias("_path"), F.explode(firsts).alias("_found"))
              .select(id, "_path", "_found.value", F.lower("_found.before").alias("before"), "_found.after"))
    size, value = F.length("value"), F.col("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    known = F.regexp_replace(F.lower(value), any_word, "")
    return around.select(
        id, "value", size.alias("length"),
        ((F.length(kinds) - 1) / size).alias("transitions"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
        (F.regexp_count(value, F.lit("[A-Z]")) / size).alias("capitals"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        (1 - F.length(known) / size).alias("coverage"),
        F.col("before").rlike("[=:]>?\\s*[\"'`]?$").cast("int").alias("assigned"),
        F.col("before").rlike("pass|pwd|secret|token|key|auth|credential").cast("int").alias("named"),
        F.concat("before", F.lower("value")).rlike("example|dummy|sample|changeme|placeholder|xxxx").cast("int")
        .alias("placeholder"),
        F.coalesce(F.lower("_path").rlike("test|example|doc|mock|fixture"), F.lit(False)).cast("int").alias("test_path"),
        (F.col("after").rlike("^[@.]\\w") | F.col("before").rlike("[@.:]/*$")).cast("int").alias("host_or_address"))


def training_rows(labelled: DataFrame, most_rows: int) -> DataFrame:
    """Up to ``most_rows`` different labelled findings, those with the least hashes.

    Copies of a finding count once, however common it is.
    """
    different = labelled.where("secret IS NOT NULL").select("value", *FEATURES, "secret").distinct()
    return different.orderBy(F.xxhash64("value", *FEATURES), "value", "secret").limit(most_rows)


def fit_forest(labelled: DataFrame, most_rows: int = 50_000) -> PipelineModel:
    """Train on candidates with a column ``secret`` (1 or 0), at most ``most_rows`` of them."""
    sample = training_rows(labelled, most_rows)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="vector", numTrees=20, maxDepth=6, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="vector"), forest]).fit(sample)


def classify(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    """``candidates`` with ``probability`` of being a secret, and ``is_secret``."""
    scored = model.transform(candidates).withColumn("probability", vector_to_array("probability")[1])
    return (scored.withColumn("is_secret", F.col("probability") >= 0.5)
            .select(*candidates.columns, "probability", "is_secret"))
