"""Probabilities of words by how they are spelled, from counted runs of bytes.

A word is its bytes between two spaces; each byte and the closing space is predicted from the bytes before it.
So a word's probability is that of its full runs: for each byte the run of the model's size that ends there, or that
from the word's start. Tasks hold the common full runs of a model as sorted arrays; the scores of all others
stay in a table, to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import Words, grams, run_lengths, spell, split_words

#: If a language has more full runs than one divided by this, tasks hold those that make up at least this share of its text.
#: So they hold a million for each language at most, whatever the size of the corpus.
RAREST = 1e-6


@dataclass
class Spelling:
    size: int  # of the longest runs
    runs: np.ndarray
    score: np.ndarray
    lowest: float  # no run that isn't held scores less

    def log10(self, distinct: Words, ids: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log10 probability of each text's held runs, how many others it has, and these, text by text.

        ids are the places of all words of the texts, in their order, among the distinct ones; text is the text of each.
        """
        run, word = full_runs(distinct, self.size)
        score = look_up(self.runs, self.score, run, 1)
        other = score > 0
        run, count = run[other], np.bincount(word[other], minlength=len(distinct.start))
        total = np.bincount(text, np.bincount(word, np.where(other, 0, score), len(distinct.start))[ids], texts)
        owner, place = run_lengths(count[ids])
        return total, np.bincount(text, count[ids], texts).astype(np.int64), run[(np.cumsum(count) - count)[ids[owner]] + place]


def full_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the words and their ends, the key of the run of size bytes up to it, or from the word's start, and its word."""
    byte, word, place = spell(words)
    length = np.minimum(place + 1, size).astype(np.uint64)
    key = byte | length << np.uint64(8) * length
    for k in range(1, size):
        key[k:] |= np.where(place[k:] >= k, byte[:-k] << np.uint64(8 * k), np.uint64(0))
    return key[place > 0], word[place > 0]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), float(default))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def count_runs(vocabulary: DataFrame, size: int) -> DataFrame:
    """(lang, size, run, n) for all runs of up to size bytes of a vocabulary (lang, word, n)."""
    counted = vocabulary.select("lang", "word", "n").mapInArrow(partial(_count_runs, longest=size), "lang string, size int, run long, n long")
    return counted.groupBy("lang", "size", "run").agg(F.sum("n").alias("n"))


def _count_runs(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            same = pc.is_null(batch.column("lang")) if not lang.is_valid else pc.equal(batch.column("lang"), lang)
            part = batch.filter(pc.fill_null(same, False))
            byte, word, place = spell(split_words(part.column("word"), lower=False))
            times = part.column("n").to_numpy()[word]
            for size in range(1, longest + 1):
                key, ends = grams(byte, place, size)
                key, ends = key[place[ends] > 0], ends[place[ends] > 0]
                run, which = np.unique(key, return_inverse=True)
                n = np.bincount(which, times[ends], len(run)).astype(np.int64)
                names = pa.array([lang.as_py()] * len(run), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(np.full(len(run), size, np.int32)), pa.array(run.astype(np.int64)), pa.array(n)], ["lang", "size", "run", "n"])


def common_runs(runs: DataFrame) -> DataFrame:
    """Full runs (lang, run, n, score) with held: whether tasks hold them, as their language has few or they are common."""
    least = F.when(F.count("*") * RAREST > 1, F.sum("n") * RAREST).otherwise(0)
    return runs.join(F.broadcast(runs.groupBy("lang").agg(least.alias("least"))), "lang").withColumn("held", F.expr("n >= least")).drop("least")
