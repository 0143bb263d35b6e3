"""The corpus pipeline as a whole, and each of its stages on odd and empty tables."""

import os

import pytest

import corpus_pipeline
from slotwise.llm import decontaminate, secret_forest


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pipeline_deals_clean_documents_into_gapless_shards(spark, folder):
    found = corpus_pipeline.run(spark, folder).toPandas()
    documents = spark.read.parquet(folder + "/documents.parquet").toPandas()
    assert list(found.columns) == [*documents.columns, "shard", "slot"]
    assert 0.5 * len(documents) < found.doc_id.nunique() and set(found.doc_id) <= set(documents.doc_id)
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    # No text is left twice but as a repetition that the mix asked for.
    assert found.drop_duplicates("doc_id").text.dropna().is_unique


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_of_odd_and_empty_tables(spark, folder, odd_documents, no_documents, name, stage):
    for documents in (odd_documents, no_documents):
        kept = stage(spark, documents, folder)
        assert [c for c in kept.columns if c not in ("shard", "slot")] == documents.columns
        assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in documents.collect()}


def test_item_just_above_the_piece_length_matches_no_common_word(words):
    """The 65th word of an item makes no piece of its own, which any text with that word would match."""
    index = decontaminate.build_index([1], [words(64) + " the"])
    assert len(index.item) == 2 and min((index.posting % 2 == entry).sum() for entry in (0, 1)) > 20


def test_secrets_of_an_empty_table(spark, no_documents):
    found = secret_forest.find_candidates(no_documents, secret_forest.common_words(no_documents))
    assert secret_forest.confirmed(found, secret_forest.train_forest(found.withColumn("label", found.length))).count() == 0
