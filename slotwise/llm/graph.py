"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of links (a, b); label is the smallest node that it is joined to.

    Alternates two star contractions until nothing changes: first every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Links stay about as many as
    they were, and the number of passes grows with the logarithm of the longest chain. Links
    from a node to itself or with a null end are ignored.
    """
    edges = _ordered(links.select("a", "b")).checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _ordered(large)
        lowest = large.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        small = large.join(lowest, F.col("b") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = _ordered(small).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("label")).union(edges.select("a", "a").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, with its smaller node as a."""
    return edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links."""
    own = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(own), F.sum(F.shiftright(own, 24))).first())
