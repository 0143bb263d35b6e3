"""Join helpers that keep the plan safe at scale.

* Fixed dimensions (types, departments, procedure codes, ZIP centroids) have a
  row count that does not follow the booking volume.  They are broadcast after
  a row count confirms they are under ``MAX_BROADCAST_ROWS``; a larger one is
  left to Spark's own join choice (a sort-merge join).
* Tables that grow with the data (providers, patients) are left to Spark's
  size-based choice: the planner broadcasts them only below
  ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join.
* Left joins whose key is NULL on a large share of rows (open slots carry no
  patient) spread those rows over many salt values, so they do not all land in
  the one shuffle partition that the NULL key hashes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALTS = 1024
# About 2e6 narrow dimension rows stay well below the default 8 GB broadcast limit.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_fixed(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension table when a count shows it is small; otherwise leave the choice to Spark."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def over_all_cores(df: DataFrame) -> DataFrame:
    """Deal few rows with long work ahead over all cores, which their size alone wouldn't ask for."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def left_join_nullable_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_source: Column,
    salts: int = NULL_KEY_SALTS,
) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` where many left rows have a NULL key.

    NULL keys never match, so such rows get a salted stand-in join value built
    from ``salt_source`` and an explicit ``key IS NOT NULL`` condition; the
    stand-in only spreads them over partitions and can never produce a match.
    """
    shadow = "_join_" + key
    lhs = left.withColumn(
        shadow,
        F.coalesce(F.col(key), -F.pmod(F.xxhash64(salt_source), F.lit(salts)) - 1),
    )
    rhs = right.withColumnRenamed(key, shadow + "_r")
    cond = (lhs[shadow] == rhs[shadow + "_r"]) & lhs[key].isNotNull()
    return lhs.join(rhs, cond, "left").drop(shadow, shadow + "_r")
