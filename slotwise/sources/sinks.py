"""Writers for result tables and the shared work folder.

Result tables are Parquet.  Tables partitioned by year are written with dynamic
partition overwrite, so rerunning a date range replaces that range's partitions
and leaves the others alone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own, which is then
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="slotwise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; partitioned writes replace only the partitions present."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_by_year(df: DataFrame, path: str, date_col: str = "appointmentdate") -> None:
    """Write a table partitioned by the year of ``date_col``."""
    write_table(df.withColumn("year", F.year(date_col)), path, ["year"])


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_by_year`, dropping the partition column."""
    return spark.read.parquet(path).drop("year")


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_date_range(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    start,
    end,
    date_col: str = "appointmentdate",
) -> DataFrame:
    """Write ``rows`` for [start, end] into a table partitioned by year, replacing that range.

    Rows already stored for the range are replaced, never duplicated; rows of
    the same years outside the range are kept.  Only the touched years are
    rewritten: they are first staged under the work folder (the target cannot
    be read and overwritten by one job), then swapped in by dynamic partition
    overwrite.
    """
    new = rows.withColumn("year", F.year(date_col))
    old = _try_read(spark, path)
    if old is None:
        write_table(new, path, ["year"])
        return read_by_year(spark, path)
    years = list(range(start.year, end.year + 1))
    outside = ~F.col(date_col).between(F.lit(start), F.lit(end))
    kept = old.where(F.col("year").isin(years) & outside).select(*new.columns)
    staging = work_path(spark, "staging")
    write_table(new.unionByName(kept), staging, ["year"])
    staged = spark.read.parquet(staging)
    present = {row.year for row in old.select("year").distinct().collect()} & set(years)
    write_table(staged, path, ["year"])
    # Dynamic overwrite leaves years without rows alone, so those become empty tables.
    for year in present - {row.year for row in staged.select("year").distinct().collect()}:
        write_table(staged.drop("year").limit(0), f"{path}/year={year}")
    return read_by_year(spark, path)
