"""From raw documents to training shards.

Poor texts go, one document of each near-duplicate group stays, benchmark
passages are cut out, sources are mixed, and what is left is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.decontamination import remove_passages
from paylens.llm.mixing import mix_by_topic
from paylens.llm.quality import keep_good
from paylens.llm.sharding import shard_by_size
from paylens.llm.simhash import drop_near_duplicates
from paylens.llm.storage import Scratch, read_table
from paylens.session import run_folder


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, read_table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = remove_passages(docs, read_table(spark, folder, "benchmark"), window=10)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_by_topic(docs, repeat=False).where("sampled").select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_by_size(docs, 40, F.coalesce(F.octet_length("text"), F.lit(0)) + 16)


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's result is written to the session's checkpoint folder and read
    by the next stage, which a lost executor then can't set back. Only the last
    result stays.
    """
    docs, result = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    with Scratch(spark, "corpus-stages") as stages:
        for number, (_, stage) in enumerate(STAGES[:-1]):
            docs = stages.save(stage(spark, docs, folder), str(number))
            if number:
                stages.drop(str(number - 1))
        STAGES[-1][1](spark, docs, folder).write.parquet(result)
    return spark.read.parquet(result)
