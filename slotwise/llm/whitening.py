"""Whitening of embeddings by their strongest principal components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X: products X v and
X' u, spread over all rows, take turns to build two sets of orthogonal directions in which X is a small
bidiagonal matrix, whose singular values and vectors are those of X. A left direction u has an entry for
every row, but is always X p for a short vector p, so only short vectors are kept. Each step is one pass
over the rows, and both sets are made orthogonal to all earlier directions again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.sources.sinks import work_path

#: Vectors of up to this many entries are bidiagonalised completely, which finds equal deviations as well.
MOST_STEPS = 256
#: A direction shorter than this share of the longest one is rounding.
ROUNDING = 1e-12


class Components(NamedTuple):
    """Rows fitted, exact sums of their entries, unit directions (a column each), variances along them and in total."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_entries(vector: Column, scale: int = 256) -> Column:
    """The entries times scale, rounded down, so that sums over any number of rows are exact."""
    return F.transform(vector, lambda entry: F.floor(scale * entry.cast("double")).cast("long"))


def usable(vector: Column) -> Column:
    """Whether there is a vector and all its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))


def fit_components(vectors: DataFrame, column: str, components: int = 4, seed: int = 0) -> Components:
    """The strongest principal components of the distinct vectors of a column of whole numbers.

    Every distinct vector counts once, so copies have no weight. A shorter vector counts as ending in
    zeros. Directions without any variance are left out, so fewer components than asked for may come
    back, and none for an empty table or equal vectors.
    """
    path = work_path(vectors.sparkSession, "whitening")
    vectors.select(F.col(column).alias("x")).distinct().write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path)
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not count or not width:
        return Components(count, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    sums = added(rows, width, lambda x: x.sum(axis=0), width)
    centre = sums / count

    def products(direction: np.ndarray) -> tuple[np.ndarray, float, float]:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - centre
            along = x @ direction
            return np.concatenate([x.T @ along, [along @ along, np.einsum("ij,ij->", x, x)]])

        found = added(rows, width, part, width + 2)
        return found[:-2], found[-2], found[-1]

    directions, deviations, total = bidiagonal_components(products, width, components, seed)
    variances = deviations**2 / count

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - centre) @ directions / np.sqrt(variances)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    kept = len(variances)
    error = 0.0
    if kept:
        found = added(rows, width, moments, kept + kept**2) / count
        covariance = found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept])
        error = float(np.abs(covariance - np.eye(kept)).max())
    return Components(count, sums.astype(np.int64), directions, variances, total / count, error)


def bidiagonal_components(
    products: Callable[[np.ndarray], tuple[np.ndarray, float, float]], width: int, components: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Right singular vectors and values of X, largest first, and the sum of its squares.

    products(v) gives X'(Xv), the square of |Xv| and the sum of squares of X.
    """
    random = np.random.default_rng(seed)
    steps = min(width, MOST_STEPS)
    right = np.zeros((width, steps + 1))  # v
    short = np.zeros((width, steps))  # p, where u = X p
    back = np.zeros((width, steps))  # X'u
    small = np.zeros((steps, steps + 1))

    def orthogonal(vector: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:, :k] @ (right[:, :k].T @ vector)
        return vector

    start = random.standard_normal(width)
    right[:, 0] = start / np.linalg.norm(start)
    for k in range(steps):
        trial = right[:, k] - (small[k - 1, k] * short[:, k - 1] if k else 0)
        product, square, total = products(trial)
        again = short[:, :k].T @ product  # what is left of earlier left directions
        length = np.sqrt(max(square - again @ again, 0.0))
        least = ROUNDING * np.sqrt(total)
        if length > least:
            short[:, k] = (trial - short[:, :k] @ again) / length
            back[:, k] = (product - back[:, :k] @ again) / length
            small[k, k] = length
        rest = orthogonal(back[:, k] - small[k, k] * right[:, k], k + 1)
        if np.linalg.norm(rest) > least:
            small[k, k + 1] = np.linalg.norm(rest)
        elif k + 1 < width:  # nothing leads on from here: start anew where no direction has been
            rest = orthogonal(random.standard_normal(width), k + 1)
        right[:, k + 1] = rest / max(np.linalg.norm(rest), np.finfo(float).tiny)
    _, deviations, turned = np.linalg.svd(small[:, :steps])
    kept = [i for i in range(min(components, steps)) if deviations[i] > least]
    return right[:, :steps] @ turned[kept].T, deviations[kept], total


def added(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of part(matrix), size numbers. Every task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += part(matrix(batch.column(0), width).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = rows.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    result = np.zeros(size)
    for place, value in sums.collect():
        result[place] = value
    return result


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists without nulls as rows of width numbers; shorter lists end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    filled = np.zeros((len(column), width), values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def whiten(vectors: DataFrame, column: str, model: Components, output: str = "whitened") -> DataFrame:
    """vectors with their coordinates along the components, each of variance 1 over the fitted rows.

    Null vectors get null; a column of rows named like the output is replaced.
    """
    vectors = vectors.drop(output)
    schema = vectors.withColumn(output, F.lit(None).cast("array<double>")).schema
    turn = model.directions / np.sqrt(model.variances)
    centre = model.sums / max(model.count, 1)
    place = vectors.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(place).is_valid()
            white = (matrix(batch.column(place).drop_null(), len(centre)) - centre) @ turn
            lengths = np.where(known.to_numpy(zero_copy_only=False), turn.shape[1], 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()), mask=pc.invert(known))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, output])

    return vectors.mapInArrow(run, schema)
