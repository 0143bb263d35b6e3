"""Secret scanning with a random forest that removes false positives.

Every run of 16 or more characters that keys are made of is a candidate. A forest trained on labelled
findings tells keys from long words, names and paths by length, changes of character class, how
much of the candidate a dictionary covers, the document's path and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_=\-]{16,}"
SPACE = r"[\x20\x09-\x0D]+"
DICTIONARY_WORDS = 150
FEATURES = ["length", "transitions", "digits", "varied", "covered", "test_path", "key_word", "sample_word"]


def find_candidates(documents: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """(doc_id, word_index, candidate, context) and the FEATURES for every candidate in every whole text.

    word_index counts the words of the text from 0; context holds up to three words before the candidate, the
    rest of its own word and the next word. path names the column that says where the document comes from; null is no path. Null
    and empty texts have no candidates; repeated rows have theirs each time.
    """
    words = documents.select("doc_id", F.col(path).alias("path"), F.split(F.trim(F.regexp_replace("text", SPACE, " ")), " ").alias("words"))

    def around(word: Column, i: Column) -> Column:
        near = F.concat_ws(" ", F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), F.slice("words", i + 1, F.lit(2)))
        return F.when(F.length(word) >= 16, F.struct(i.alias("word_index"), word.alias("word"), near.alias("near")))

    long = F.filter(F.transform("words", around), lambda found: found.isNotNull())
    found = words.select("doc_id", "path", F.explode(long).alias("found")).select("doc_id", "path", "found.*")
    found = found.select("doc_id", "path", "word_index", "near", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
    return found.withColumn("context", F.lower(F.replace("near", "candidate", F.lit(" ")))).drop("near").withColumns(_features(dictionary))


def _features(dictionary: list[str]) -> dict[str, Column]:
    candidate, size = F.col("candidate"), F.length("candidate")
    pieces = "|".join(sorted((w for w in dictionary if w.isalpha()), key=lambda w: (-len(w), w))) or r"\z."

    def count(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern))

    return {
        "length": size.cast("double"),
        "transitions": count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") / size,
        "digits": count("[0-9]") / size,
        "varied": F.size(F.array_distinct(F.split(candidate, ""))) / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(candidate), pieces, "")) / size,
        "test_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|fixture|doc"), F.lit(False)).cast("double"),
        "key_word": F.col("context").rlike("key|token|secret|passw|auth|credential").cast("double"),
        "sample_word": F.col("context").rlike("example|sample|dummy|placeholder|xxxx").cast("double"),
    }


def common_words(documents: DataFrame, number: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three or more letters in all texts, in lower case."""
    words = documents.select(F.explode(F.split("text", SPACE)).alias("word")).groupBy("word").count()
    words = words.filter(F.col("word").rlike(r"^\p{L}{3,}$")).groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("n"))
    return [row.word for row in words.orderBy(F.desc("n"), "word").limit(number).collect()]


def train_forest(labelled: DataFrame, trees: int = 20, seed: int = 0) -> PipelineModel | None:
    """A forest from findings with the FEATURES and label (1: a secret, 0: a false positive); None without findings.

    Findings without a label are left out; repeated ones count each time.
    """
    labelled = labelled.dropna(subset=["label"])
    if labelled.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, labelCol="label", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled.withColumn("label", F.col("label").cast("double")))


def confirmed(candidates: DataFrame, forest: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, word_index, candidate, context, probability) of the candidates that the forest takes for secrets.

    Without a forest nothing is confirmed. A repeated candidate is judged alike each time.
    """
    if forest is None:
        return candidates.select("doc_id", "word_index", "candidate", "context", F.lit(0.0).alias("probability")).limit(0)
    judged = forest.transform(candidates).withColumn("probability", vector_to_array("probability")[1])
    return judged.filter(F.col("probability") >= threshold).select("doc_id", "word_index", "candidate", "context", "probability")
