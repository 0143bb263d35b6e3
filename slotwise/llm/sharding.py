"""Reproducible shuffle of a table into shards of equal row counts.

Every row has a global number, from 0 without gaps. A Feistel network permutes the numbers 0 to
total - 1, so the shard and slot of any row can be computed from its number, the total and the
seed alone, without a sort of the whole table by random values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows are numbered bucket by bucket, each bucket in a task; also the size of the table of first numbers.
BUCKETS = 16_384
ROUNDS = 3


def shard_rows(rows: DataFrame, shards: int, seed: int = 0, keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """rows with shard (0 to shards - 1) and slot (0, 1, ... in each shard), int and long.

    Row counts of shards differ by one at most. The placement depends on the seed and the contents of the key
    columns, not on the order or files in which the rows come; rows that are equal in all keys
    swap places freely. Null keys are values like any other. An empty table stays empty.
    Columns of rows named shard or slot are replaced.
    """
    total = rows.count()
    numbered = number_rows(rows.drop("shard", "slot"), keys)
    place = permuted(F.col("__number"), total, seed)
    placed = numbered.withColumn("__place", place)
    return placed.withColumns({"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards)}).drop("__number", "__place")


def number_rows(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """rows with __number: 0, 1, ... in the order of the keys' hash buckets, then hashes."""
    hashed = rows.withColumn("__hash", F.xxhash64(*keys)).withColumn("__bucket", F.pmod("__hash", F.lit(BUCKETS)).cast("int"))
    sizes = hashed.groupBy("__bucket").count()
    # At most BUCKETS rows, whatever the size of the table, so they may go to one task and to all tasks.
    ahead = W.orderBy("__bucket").rowsBetween(W.unboundedPreceding, -1)
    begins = sizes.select("__bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("__begin"))
    within = F.row_number().over(W.partitionBy("__bucket").orderBy("__hash", *keys))
    numbered = hashed.withColumn("__within", within).join(F.broadcast(begins), "__bucket")
    return numbered.withColumn("__number", F.col("__begin") + F.col("__within") - 1).drop("__hash", "__bucket", "__begin", "__within")


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where a permutation of 0 to total - 1 sends number; every seed gives another permutation.

    The number is written as two digits of about equal range. Each round adds a hash of one
    digit to the other, which can be undone. As the digits can also write a few numbers from
    total on, such results walk on along their cycle until they are below total.
    """
    if total < 2:
        return number
    left = int((total - 1) ** 0.5) + 1
    right = -(-total // left)

    def once(value: Column) -> Column:
        high, low = F.floor(value / right), value % right
        for k in range(ROUNDS):
            high = F.pmod(high + F.xxhash64(low, F.lit(seed), F.lit(2 * k)) % left, F.lit(left))
            low = F.pmod(low + F.xxhash64(high, F.lit(seed), F.lit(2 * k + 1)) % right, F.lit(right))
        return high * right + low

    # A walk meets each of the numbers from total on at most once. Beyond 64 of them in a row
    # the chance is below right ** -64, as each step leaves the range with a chance below 1 / right.
    steps = min(left * right - total, 64)
    first = once(number)
    if not steps:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first, lambda at, _: F.when(at < total, at).otherwise(once(at)))
    return F.when(first < total, first).otherwise(walk)
