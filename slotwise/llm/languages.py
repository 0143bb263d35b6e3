"""Language identification by hyperdimensional profiles.

Every letter has a random vector of many +1 and -1 entries. Three neighbouring letters are bound into one
vector: the first one's is permuted twice, the second one's once, and all three are multiplied, so that
the same letters in another order give an unrelated vector. The sum of these over a text is its bundle,
and that over all texts of a language is the language's profile. A text has the language whose profile
lies at the smallest angle to its own bundle.

Vectors come from a hash of the letter, so every task finds the same ones without any table, for all
alphabets. As +1 and -1 are kept as bits, binding is an exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import mix, slices

#: Entries of a vector, in words of 64 bits.
LANES = 16
SIZE = 64 * LANES
UNKNOWN = "und"
#: Texts, runs of letters and different runs taken up at once.
TEXTS, LETTERS, RUNS = 512, 1_000_000, 4096


@cache
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of three letters in lower case, and the text of each.

    Between words, and at both ends of a text with letters, stands one space, whatever separates them.
    """
    lower = [" " + (text or "").lower() + " " for text in texts]
    code = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    text = np.repeat(np.arange(len(lower)), [len(part) for part in lower])
    code[~is_letter()[code]] = 0x20
    repeated = np.zeros(len(code), bool)
    repeated[1:] = (code[1:] == 0x20) & (code[:-1] == 0x20) & (text[1:] == text[:-1])
    code, text = code[~repeated], text[~repeated]
    whole = text[2:] == text[:-2]
    shift = np.uint64(21)
    return ((code[:-2] << shift | code[1:-1]) << shift | code[2:])[whole], text[2:][whole]


def bound(keys: np.ndarray) -> np.ndarray:
    """The vectors of runs of letters, each as a row of SIZE entries of +1 and -1."""
    total = np.zeros((len(keys), LANES), np.uint64)
    for place in range(3):
        letter = keys >> np.uint64(21 * place) & np.uint64(0x1FFFFF)
        bits = mix(letter[:, None] * np.uint64(LANES) + np.arange(1, LANES + 1, dtype=np.uint64))
        for _ in range(place):  # a permutation of all entries: turn the words, and the bits in each
            bits = np.roll(bits << np.uint64(1) | bits >> np.uint64(63), 1, axis=1)
        total ^= bits
    return np.unpackbits(total.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def bundles(keys: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The sum of the vectors of all runs of each group."""
    total = np.zeros((groups, SIZE))
    for begin in range(0, len(keys), LETTERS):
        distinct, run = np.unique(keys[begin : begin + LETTERS], return_inverse=True)
        part = group[begin : begin + LETTERS]
        order = np.argsort(run, kind="stable")
        run, part = run[order], part[order]
        for first in range(0, len(distinct), RUNS):
            here = slice(*np.searchsorted(run, [first, first + RUNS]))
            vectors = bound(distinct[first : first + RUNS])
            counts = np.bincount(part[here] * len(vectors) + run[here] - first, minlength=groups * len(vectors))
            total += counts.reshape(groups, -1).astype(np.float32) @ vectors
    return total


def learn_profiles(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in column lang, in order, and their profiles, from all rows with a text and a language.

    Every task adds up its own rows first, so what comes together is one vector a language and task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            names, group = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            keys, text = letter_runs(batch.column("text").to_pylist())
            for name, bundle in zip(names, bundles(keys, group[text], len(names))):
                totals[name] = totals.get(name, 0) + bundle
        places = pa.array(np.arange(SIZE, dtype=np.int32))
        for name, bundle in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * SIZE), places, pa.array(bundle)], ["lang", "place", "value"])

    known = documents.select("text", "lang").dropna()
    sums = known.mapInArrow(run, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values(["lang", "place"])
    names = sorted(set(found["lang"]))
    return names, found["value"].to_numpy().reshape(len(names), SIZE)


def identify_languages(documents: DataFrame, names: list[str], profiles: np.ndarray) -> DataFrame:
    """documents with lang_pred, the language of the whole text, and score, the cosine to its profile (0 to 1).

    A null text, one without letters, and any text where no language was learned has the language `und`
    and score 0. Columns of rows with these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    labels = np.array([*names, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for begin in range(0, part.num_rows, TEXTS):
                batch = part.slice(begin, TEXTS)
                best, score = closest(batch.column("text").to_pylist(), profiles)
                columns = [*batch.columns, pa.array(labels[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(run, schema)


def closest(texts: list[str | None], profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the profile with the greatest cosine, -1 where there is none, and that cosine."""
    keys, text = letter_runs(texts)
    bundle = bundles(keys, text, len(texts))
    lengths = np.linalg.norm(bundle, axis=1)[:, None] * np.linalg.norm(profiles, axis=1)
    cosine = np.divide(bundle @ profiles.T, lengths, out=np.full(lengths.shape, -1.0), where=lengths > 0)
    known = (np.bincount(text, minlength=len(texts)) > 0) & (len(profiles) > 0)
    if not len(profiles):
        return np.full(len(texts), -1), np.zeros(len(texts))
    return np.where(known, cosine.argmax(axis=1), -1), np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)
