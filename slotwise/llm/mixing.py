"""Mix sources to target weights, measured in words, by choosing whole documents.

Documents are counted by source and exact length. Each source first takes every document as often
as its target allows in full. What remains of the target is a subset-sum problem over the counts of
lengths, which a bounded knapsack solves; then that many documents of each length are chosen in
the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotwise.llm.words import WORD_PATTERN

#: Documents of one source and length are ranked in so many hash ranges, so no task ranks a whole length.
RANGES = 1024
#: The knapsack fits the last words of a budget, up to this many; before that any mix of lengths will do.
KNAPSACK = 4096


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """documents with size, source_size, target (words) and copies: how often the mix takes the document.

    size counts words; a null text has none. Sources in code point order, null last, have the given weights in
    turn and share all words of the table. No source gets more than most times its own size; what it
    leaves is shared among the others by weight. The words taken from a source come as near to its target
    as its documents allow: where short documents are at hand, exactly. Documents without words are taken
    as often as every other document of the source is. Rows that are equal in doc_id and text may swap their counts.
    """
    sized = documents.drop("size", "source_size", "target", "copies").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
        "__order": F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")),
    }).withColumn("__range", F.shiftrightunsigned("__order", 54).cast("int"))  # RANGES equal ranges
    by_source = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)

    lengths = sized.groupBy("source", "size", "__range").agg(F.count("*").alias("n"))
    counts = lengths.groupBy("source", "size").agg(F.sum("n").alias("n"))
    wanted = counts.join(by_source, counts["source"].eqNullSafe(by_source["source"])).select(counts["source"], "size", "n", "source_size", "target")
    chosen = wanted.groupBy("source").applyInPandas(_choose, "source string, size long, source_size long, target double, full int, extra long")

    ahead = W.partitionBy("source", "size").orderBy("__range").rowsBetween(W.unboundedPreceding, -1)
    lengths = lengths.select("source", "size", "__range", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    chosen = lengths.alias("l").join(chosen.alias("c"), F.col("l.source").eqNullSafe(F.col("c.source")) & (F.col("l.size") == F.col("c.size"))).select(
        F.col("l.source").alias("__source"), F.col("l.size").alias("__size"), F.col("__range").alias("__part"), "source_size", "target", "full", (F.col("extra") - F.col("ahead")).alias("__left"))
    rank = F.row_number().over(W.partitionBy("source", "size", "__range").orderBy("__order", "doc_id"))
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")) & (F.col("__range") == F.col("__part"))
    mixed = sized.withColumn("__rank", rank).join(chosen, same)
    copies = F.col("full") + (F.col("__rank") <= F.col("__left")).cast("int")
    return mixed.select(*[c for c in sized.columns if c not in ("__order", "__range")], "source_size", "target", copies.alias("copies"))


def targets(sources: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """sources (source, source_size) with weight and target, a row for each source.

    The targets are most * size for the sources with the least size for their weight, and in
    proportion to the weight for the others; sorted by that ratio, one running sum finds the cut.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    ratio = F.col("source_size") / F.col("weight")
    before = W.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(W.unboundedPreceding, -1)
    rest = W.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    shared = weighted.withColumn("share", (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest))
    # A source is full if its share at its own place in the order is more than it may take.
    shared = shared.withColumn("open", F.col("share") * F.col("weight") <= most * F.col("source_size"))
    level = F.first(F.when(F.col("open"), F.col("share")), ignorenulls=True).over(everything)
    return shared.select("source", "source_size", "weight", F.when(F.col("open"), level * F.col("weight")).otherwise(most * F.col("source_size")).cast("double").alias("target"))


def _choose(counts: pd.DataFrame) -> pd.DataFrame:
    """For one source: full takes of all its documents, and how many of each length it takes once more."""
    counts = counts.sort_values("size", ignore_index=True)
    size, target = int(counts["source_size"][0]), float(counts["target"][0])
    full = int(target // size) if size else 0
    budget = round(target - full * size)
    extra = fit_budget(counts["size"].to_numpy(), counts["n"].to_numpy(), budget)
    return counts.assign(full=full, extra=extra)[["source", "size", "source_size", "target", "full", "extra"]]


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes nearest to the budget from below.

    Takes the same share of every size first, then the largest items that still fit while much of the budget is
    left, then solves the last KNAPSACK words with a bounded knapsack over the items that are left.
    """
    total = int((sizes * counts).sum())
    if not total:
        return np.zeros_like(counts)
    # Leaves room so that the knapsack can choose among all short lengths.
    taken = np.array([int(n) * max(0, budget - KNAPSACK) // total for n in counts], dtype=np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= KNAPSACK or not sizes[i]:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])

    # Bit s of reached[k] says whether the first k bundles hold items that add up to s.
    bundles = list(_bundles(sizes, counts - taken, left))
    reached = [1]
    for size, _, n in bundles:
        reached.append((reached[-1] | reached[-1] << size * n) & ((1 << left + 1) - 1))
    at = reached[-1].bit_length() - 1
    for (size, i, n), before in zip(reversed(bundles), reversed(reached[:-1])):
        if not before >> at & 1:
            taken[i] += n
            at -= size * n
    return taken


def _bundles(sizes: np.ndarray, counts: np.ndarray, budget: int) -> Iterator[tuple[int, int, int]]:
    """Bundles of 1, 2, 4, ... equal items, of which any number of the items up to their count can be made."""
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        count, n = min(count, budget // size) if size else 0, 1
        while count > 0:
            yield size, i, min(n, count)
            count -= n
            n *= 2
