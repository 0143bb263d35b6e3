"""The operators of this package as jobs over the tables of a folder: job(spark, source) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import dart_minhash, decontaminate, hard_negatives, languages, mixing, perplexity, perspectives, quality, sharding, suffix_tree, toxicity, whitening


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """The benchmark items that each document contains, with their overlaps."""
    return decontaminate.find_leaks(read(spark, source, "documents"), read(spark, source, "benchmark"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return dart_minhash.near_duplicate_classes(read(spark, source, "documents"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard and slot in a shuffle over 40 shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    digest = read(spark, source, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_rows(digest, 40, keys=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    mixed = mixing.mix_sources(read(spark, source, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def suffix_tree_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log10 probability by the suffix tree, beside that of word frequencies alone."""
    return suffix_tree.score_documents(read(spark, source, "documents"))


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Every conversation as each of its speakers would learn it."""
    return perspectives.rotate_perspectives(read(spark, source, "conversations"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, by a network that a fifth of the labels is kept from."""
    documents = read(spark, source, "documents")
    model = toxicity.train_from(toxicity.labelled_sample(documents, _training_labels(spark, source), "toxic"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """The quality of every document, by embeddings that a fifth of the labels is kept from."""
    documents = read(spark, source, "documents")
    model = quality.train_from(toxicity.labelled_sample(documents, _training_labels(spark, source), "quality"))
    scored = quality.score_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read(spark, source, "labels").filter(~toxicity.held_out(F.col("doc_id"), 5))


def perplexity_rules(spark: SparkSession, source: str) -> DataFrame:
    """Which documents pass the base rules and lie within their language's band of perplexities."""
    judged = perplexity.judge_documents(read(spark, source, "documents"))
    return judged.select("doc_id", *perplexity.COUNTS, "base_failed", "kept", "lang", "perplexity", "lowest", "highest")


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Coordinates of every embedding along the four strongest components, with how well these whiten."""
    vector = F.col("embedding")
    rows = read(spark, source, "embeddings").where(whitening.usable(vector)).select("vec_id", whitening.whole_entries(vector).alias("x"))
    model = whitening.fit_components(rows, "x")
    centred = F.zip_with("x", F.array(*[F.lit(int(s)) for s in model.sums]), lambda x, s: F.coalesce(x, F.lit(0)) * model.count - s)
    rows = rows.withColumn("deviation", F.aggregate(centred, F.lit(0).cast("long"), lambda total, c: total + c * c))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whitening.whiten(rows, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "white")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("white").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def mined_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, whose labels are partly shifted so that close rows differ in label."""
    vector, shifted = F.col("embedding"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, source, "embeddings").where(whitening.usable(vector)).select(
        F.col("vec_id").alias("id"), shifted.alias("label"), whitening.whole_entries(vector).alias("x")
    )
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, by profiles that a third of the documents is kept from."""
    documents, held_out = read(spark, source, "documents"), toxicity.held_out(F.col("doc_id"), 3, 1)
    names, profiles = languages.learn_profiles(documents.where(~held_out))
    return languages.identify_languages(documents.select("doc_id", "text"), names, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
