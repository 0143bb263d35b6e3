"""Hard negatives for contrastive training: rows of another label that score just below a true match.

All rows lie in a tree of split points (after GNAT, the Geometric Near-neighbour Access Tree): a row belongs to the
split point it is closest to, and every split point knows the range of its distances to the rows of each
sibling. A search wants the rows in a window of inner products, which is a ring around the query once
every vector is lengthened to the same norm by one more coordinate. A subtree goes unread if its range
from any split point can't meet the ring; the leaves that remain are compared exactly.

The split points come from a bounded sample, but all rows are in the tree, so results are exact. Queries
run in slices of bounded size against all rows, each a pass over the leaves that its queries need.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotwise.llm.whitening import matrix
from slotwise.sources.sinks import work_path

FANOUT, DEPTH = 16, 2
LEAVES = FANOUT**DEPTH
#: Rows whose vectors choose the split points and the first bounds of each search.
SAMPLE = 8192
#: Queries a pass, which travel to every task, and the most scores a task holds at once.
QUERIES = 16_384
CELLS = 2_000_000
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Tree(NamedTuple):
    """Per level: split points of every node (nodes, FANOUT, width + 1), NaN where there are fewer; and for each
    node, split point and sibling the nearest and farthest row."""

    norm: float
    points: list[np.ndarray]
    nearest: list[np.ndarray]
    farthest: list[np.ndarray]


class Search(NamedTuple):
    """Queries and, for each, one or more windows of scores (low to high), from which the best few rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels close below.

    rows: id, label and x, a vector of whole numbers; further columns are ignored. A score is the inner
    product with the anchor; ties go to the smaller id. A negative scores at most as much as the positive
    and at least share percent of it. Rows with a null in any of the three take no part, nor do rows
    with the anchor's own id. Shorter vectors count as ending in zeros. An anchor without a positive, or a
    positive without a negative, has no result.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("id").cast("long"), "label", F.col("x").cast("array<long>")).dropna()
    source, leaves, result = (work_path(spark, "hard_negatives", part) for part in ("rows", "leaves", "result"))
    rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).write.parquet(source)
    rows = spark.read.parquet(source)
    spark.createDataFrame([], RESULT).write.parquet(result)
    square = F.aggregate("x", F.lit(0).cast("long"), lambda total, e: total + e * e)
    count, width, norm, anchors = rows.agg(F.count("*"), F.max(F.size("x")), F.max(square), F.count_if("anchor")).first()
    if not anchors:
        return spark.read.parquet(result)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).drop("anchor").toArrow().combine_chunks()
    ids, labels, vectors = columns(sample, width)
    tree = plant(rows, lengthened(vectors, norm), norm, width, leaves)
    table = spark.read.parquet(leaves)

    slices = -(-anchors // QUERIES)
    for part in range(slices):
        chosen = rows.where("anchor").where(F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices)) == part)
        asked = columns(chosen.drop("anchor").orderBy("id").toArrow().combine_chunks(), width)
        open_ended = np.full((len(asked[0]), 1), -np.inf), np.full((len(asked[0]), 1), np.inf)
        search = raised(Search(*asked, *open_ended, same_label=True), ids, labels, vectors, positives)
        best = ranked(search_leaves(table, tree, search, width, positives), positives).toPandas()
        # Each anchor's positives open a window each; an anchor with fewer has windows that nothing fits.
        score = np.full((len(asked[0]), positives), -1.0)
        partner = np.full((len(asked[0]), positives), -1)
        score[best["query"], best["rank"] - 1], partner[best["query"], best["rank"] - 1] = best["score"], best["id"]
        search = raised(Search(*asked, np.ceil(share * score / 100), score, same_label=False), ids, labels, vectors, negatives)
        found = ranked(search_leaves(table, tree, search, width, negatives), negatives)
        pairs = spark.createDataFrame(
            pa.table({
                "query": np.repeat(np.arange(len(score)), positives), "window": np.tile(np.arange(positives), len(score)),
                "anchor_id": np.repeat(asked[0], positives), "positive_id": partner.ravel(), "positive_score": score.ravel().astype(np.int64),
            })
        )
        named = found.join(F.broadcast(pairs), ["query", "window"])  # at most QUERIES anchors or so
        named.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(result)
    return spark.read.parquet(result)


def columns(table: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, labels and vectors as numpy arrays."""
    lists = table.column("x")
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks != 1 else lists
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(lists, width).astype(float)


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows of each window over all tasks, from 1."""
    order = W.partitionBy("query", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


# ---- the tree ---------------------------------------------------------------


def lengthened(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more coordinate, which brings the square of their length to norm."""
    rest = np.sqrt(np.maximum(norm - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def distances(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Distances of all points to all split points; infinite for a split point that isn't there."""
    square = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", splits, splits) - 2 * points @ splits.T
    return np.where(np.isnan(square), np.inf, np.sqrt(np.maximum(square, 0)))


def spread(points: np.ndarray) -> np.ndarray:
    """Up to FANOUT of the points, each as far as can be from those before it."""
    chosen = np.full((FANOUT, points.shape[1]), np.nan)
    away = np.full(len(points), np.inf)
    for k in range(FANOUT):
        if not len(points) or away.max() == 0:
            break
        chosen[k] = points[away.argmax()]
        away = np.minimum(away, distances(points, chosen[k : k + 1])[:, 0])
        away[away < 1e-6] = 0
    return chosen


def descend(levels: list[np.ndarray], points: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each level and node: which points pass through it, and their distances to its split points."""
    code = np.zeros(len(points), np.int64)
    for level, splits in enumerate(levels):
        following = code * FANOUT
        for node in np.unique(code):
            here = np.flatnonzero(code == node)
            away = distances(points[here], splits[node])
            following[here] += away.argmin(axis=1)
            yield level, node, here, away
        code = following


def leaf_of(levels: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """The number of the node that each point reaches below the last level."""
    code = np.zeros(len(points), np.int64)
    for _, _, here, away in descend(levels, points):
        code[here] = code[here] * FANOUT + away.argmin(axis=1)
    return code


def plant(rows: DataFrame, sample: np.ndarray, norm: float, width: int, path: str) -> Tree:
    """Choose split points, write all rows in the order of their leaves, and measure every range."""
    levels: list[np.ndarray] = []
    code = np.zeros(len(sample), np.int64)
    for level in range(DEPTH):
        levels.append(np.stack([spread(sample[code == node]) for node in range(FANOUT**level)]))
        code = leaf_of(levels, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(levels, lengthened(columns(batch, width)[2], norm))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], [*batch.schema.names, "leaf"])

    rows = rows.drop("anchor")
    placed = rows.mapInArrow(place, rows.withColumn("leaf", F.lit(0)).schema)
    placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id").write.parquet(path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, farthest = empty_ranges()
        for batch in batches:
            for level, node, here, away in descend(levels, lengthened(columns(batch, width)[2], norm)):
                child = away.argmin(axis=1)
                for sibling in np.unique(child):
                    among = away[child == sibling]
                    low, high = nearest[level][node, :, sibling], farthest[level][node, :, sibling]
                    np.minimum(low, among.min(axis=0), out=low)
                    np.maximum(high, among.max(axis=0), out=high)
        low, high = (np.concatenate([part.ravel() for part in side]) for side in (nearest, farthest))
        known = np.flatnonzero(np.isfinite(low))
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(low[known]), pa.array(high[known])], ["place", "low", "high"])

    parts = rows.sparkSession.read.parquet(path).mapInArrow(measure, "place long, low double, high double")
    found = parts.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    sides = []
    for column, fill in (("low", np.inf), ("high", -np.inf)):
        flat = np.full(sum(FANOUT ** (level + 2) for level in range(DEPTH)), fill)
        flat[found["place"]] = found[column]
        cuts = np.cumsum([FANOUT ** (level + 2) for level in range(DEPTH)])[:-1]
        sides.append([part.reshape(-1, FANOUT, FANOUT) for part in np.split(flat, cuts)])
    return Tree(norm, levels, *sides)


def empty_ranges() -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per level (node, split point, sibling), before any row is seen."""
    shapes = [(FANOUT**level, FANOUT, FANOUT) for level in range(DEPTH)]
    return [np.full(s, np.inf) for s in shapes], [np.full(s, -np.inf) for s in shapes]


# ---- searches ---------------------------------------------------------------


def needed_leaves(tree: Tree, search: Search) -> np.ndarray:
    """For every query and leaf, whether the leaf may hold a row in one of the query's windows."""
    own = np.einsum("ij,ij->i", search.vectors, search.vectors)
    queries = np.column_stack([search.vectors, np.zeros(len(own))])
    with np.errstate(invalid="ignore"):
        # The higher the score, the closer the row: a window is a ring around the query.
        inner, outer = (np.sqrt(np.maximum(own[:, None] + tree.norm - 2 * side, 0)) for side in (search.high, search.low))
    slack = 1e-6 * np.sqrt(tree.norm + own)[:, None]
    inner, outer = inner - slack, outer + slack
    wanted = search.low <= search.high
    alive = np.ones((len(own), 1), bool)
    for splits, nearest, farthest in zip(tree.points, tree.nearest, tree.farthest):
        below = np.zeros((len(own), len(splits) * FANOUT), bool)
        for node in np.flatnonzero(alive.any(axis=0)):
            away = distances(queries, splits[node])
            for child in np.flatnonzero(np.isfinite(nearest[node]).any(axis=0)):
                known = np.isfinite(nearest[node][:, child])
                low, high = nearest[node][known, child], farthest[node][known, child]
                closest = np.maximum(away[:, known] - high, low - away[:, known]).max(axis=1)
                utmost = (away[:, known] + high).min(axis=1)
                meets = wanted & (closest[:, None] <= outer) & (utmost[:, None] >= inner)
                below[:, node * FANOUT + child] = alive[:, node] & meets.any(axis=1)
        alive = below
    return alive


def raised(search: Search, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, most: int) -> Search:
    """The search with each window's low end raised to the score that enough rows of the sample reach."""
    found = Found(search, most)
    found.compare(np.arange(len(search.ids)), ids, labels, vectors)
    return search._replace(low=found.low)


class Found:
    """The best rows so far for each window, and the scores that further rows must reach."""

    def __init__(self, search: Search, most: int):
        self.search, self.most, self.low = search, most, search.low.copy()
        self.window, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def compare(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, CELLS // max(len(ids), 1))
        for begin in range(0, len(queries), step):
            some = queries[begin : begin + step]
            score = self.search.vectors[some] @ vectors.T  # whole numbers below 2^53, so exact
            fits = (self.search.labels[some][:, None] == labels) == self.search.same_label
            fits &= self.search.ids[some][:, None] != ids
            windows = self.low.shape[1]
            for k in range(windows):
                hit, row = np.nonzero(fits & (score >= self.low[some, k][:, None]) & (score <= self.search.high[some, k][:, None]))
                self._add(some[hit] * windows + k, score[hit, row], ids[row])

    def _add(self, window: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        if not len(window):
            return
        window, score, id = (np.concatenate(pair) for pair in ((self.window, window), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, window))
        window, score, id = window[order], score[order], id[order]
        first = np.searchsorted(window, window)
        rank = np.arange(len(window)) - first
        last = rank == self.most - 1
        self.low.ravel()[window[last]] = score[last]
        kept = rank < self.most
        self.window, self.score, self.id = window[kept], score[kept], id[kept]


def search_leaves(table: DataFrame, tree: Tree, search: Search, width: int, most: int) -> DataFrame:
    """Each task's best rows for every window: query, window, id and score."""
    shared = table.sparkSession.sparkContext.broadcast((search, needed_leaves(tree, search)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, alive = shared.value
        found = Found(search, most)
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            ids, labels, vectors = columns(batch, width)
            cuts = [0, *(np.flatnonzero(np.diff(leaf)) + 1), len(leaf)]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    found.compare(np.flatnonzero(alive[:, leaf[begin]]), ids[begin:end], labels[begin:end], vectors[begin:end])
        windows = search.low.shape[1]
        parts = [found.window // windows, found.window % windows, found.id, found.score.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in parts], ["query", "window", "id", "score"])

    needed = [int(leaf) for leaf in np.flatnonzero(shared.value[1].any(axis=0))]
    return table.where(F.col("leaf").isin(needed)).mapInArrow(run, "query long, window long, id long, score long")
