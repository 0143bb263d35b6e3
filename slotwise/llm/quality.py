"""Quality scores by supervised subword embeddings.

A document is the average of the learned vectors of its words, of its pairs of neighbouring words
and of the short runs of letters in its words, all found by hash; a softmax over the average tells
the classes apart. Numpy trains the vectors by stochastic gradient descent on a bounded sample of
labelled documents. As average and output are linear, a trained vector scores as one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.toxicity import distinct_words
from slotwise.llm.words import Words, grams, mix, run_lengths, slices, spell, split_words

BUCKETS = 1 << 17
VECTOR = 8
LETTERS = (3, 4)
STEPS, BATCH, RATE = 1000, 16, 25.0


def score_quality(documents: DataFrame, model: np.ndarray, column: str = "quality") -> DataFrame:
    """documents with the chance (0 to 1) of label 1 for each whole text; null and empty texts count as average."""
    documents = documents.drop(column)
    schema = documents.withColumn(column, F.lit(0.0)).schema
    return documents.mapInArrow(partial(_scored, model=model), schema)


def train_from(sample: DataFrame, seed: int = 0) -> np.ndarray:
    """Train on a sample (text, label) that fits into memory: the score of each bucket, then the bias."""
    rows = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return train(rows.column("text"), rows.column("label").to_numpy(), seed)


def _scored(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        scores = pa.array(score_texts(model, batch.column("text")))
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])


def score_texts(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    words = split_words(texts, lower=False)
    distinct, hashes, ids = distinct_words(words)
    buckets, counts = word_features(distinct, hashes)
    totals = np.add.reduceat(model[buckets], np.cumsum(counts) - counts) if len(counts) else np.zeros(0)
    pairs, pair_text = pair_features(words, hashes[ids])
    text = words.text_index()
    total = np.bincount(text, totals[ids], len(texts)) + np.bincount(pair_text, model[pairs], len(texts))
    number = np.bincount(text, counts[ids], len(texts)) + np.bincount(pair_text, minlength=len(texts))
    return (1 + np.tanh((total / np.maximum(number, 1) + model[-1]) / 2)) / 2


def word_features(distinct: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its runs of letters, word after word, and how many each has."""
    byte, word, place = spell(distinct)
    keys, owners = [mix(hashes)], [np.arange(len(hashes))]
    for size in LETTERS:
        key, ends = grams(byte, place, size)
        keys.append(mix(key))
        owners.append(word[ends])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(keys)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(hashes))


def pair_features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all pairs of neighbouring words, and their texts; all pairs of a word with itself share a bucket."""
    text = words.text_index()
    together = text[1:] == text[:-1]
    first, second = hashes[:-1][together], hashes[1:][together]
    key = np.where(first == second, np.uint64(1), mix(first + np.uint64(3) * second))
    return (mix(key) % np.uint64(BUCKETS)).astype(np.int64), text[1:][together]


def train(texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """The score of every bucket and the bias. Both classes weigh as they occur; without rows every score is one half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / VECTOR, 1 / VECTOR, (BUCKETS, VECTOR)).astype(np.float32)
    output, bias = np.zeros((VECTOR, 2), np.float32), np.zeros(2, np.float32)
    words = split_words(texts, lower=False)
    distinct, hashes, ids = distinct_words(words)
    buckets, counts = word_features(distinct, hashes)
    first = np.cumsum(counts) - counts
    pairs, pair_text = pair_features(words, hashes[ids])
    pair_bounds = np.searchsorted(pair_text, np.arange(len(texts) + 1))

    def features(text: int) -> tuple[np.ndarray, np.ndarray]:
        """A text's buckets, each once, and their shares of its average."""
        own, times = np.unique(ids[words.bounds[text] : words.bounds[text + 1]], return_counts=True)
        row, step = run_lengths(counts[own])
        seen = np.concatenate([buckets[first[own][row] + step], pairs[pair_bounds[text] : pair_bounds[text + 1]]])
        weight = np.concatenate([times[row], np.ones(pair_bounds[text + 1] - pair_bounds[text])])
        bucket, place = np.unique(seen, return_inverse=True)
        return bucket, (np.bincount(place, weight) / max(weight.sum(), 1)).astype(np.float32)

    known = [features(text) for text in range(len(texts))]
    step = 0
    while step < STEPS and len(texts):
        order = random.permutation(len(texts))
        for begin in range(0, len(texts), BATCH):
            rate = RATE * max(0, 1 - step / STEPS)
            step += 1
            chosen = order[begin : begin + BATCH]
            average = np.stack([known[i][1] @ vectors[known[i][0]] for i in chosen])
            score = average @ output + bias
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            slope = (chance - np.eye(2, dtype=np.float32)[labels[chosen]]) / len(chosen)
            by_average = slope @ output.T
            output -= rate * average.T @ slope
            bias -= rate * slope.sum(axis=0)
            for i, change in zip(chosen, by_average):
                seen, share = known[i]
                vectors[seen] -= rate * len(chosen) * share[:, None] * change
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])
