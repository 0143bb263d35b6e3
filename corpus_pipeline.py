"""From raw documents to training shards, stage by stage.

Each stage reads what the one before it kept, from a Parquet table in the shared work folder, so
a stage that loses executors starts again from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.dart_minhash import drop_near_duplicates
from slotwise.llm.decontaminate import drop_leaks
from slotwise.llm.jobs import read
from slotwise.llm.mixing import mix_sources
from slotwise.llm.sharding import shard_rows
from slotwise.llm.toxicity import labelled_sample, score_toxicity, train_from
from slotwise.sources.sinks import work_path

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network gives less than even odds of being toxic."""
    model = train_from(labelled_sample(docs, read(spark, sf_dir, "labels"), "toxic"))
    return score_toxicity(docs, model, "__toxicity").filter("__toxicity < 0.5").drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: a repeated document is a repeated row."""
    mixed = mix_sources(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("__row")))
    return mixed.filter("copies > 0").select("__row", F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(1)))).select("__row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents of sf_dir."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
