"""Loaders for the scheduling, billing and ZIP-centroid tables.

A *source* is a folder holding one Parquet dataset per table (``<folder>/<table>.parquet``).
Each loader compares the stored schema with the declared one before it builds
the scan, then reads with the declared schema so Spark never infers types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slotwise.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail when a declared column is missing or typed differently; extra columns are allowed."""
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(f"{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table with its declared schema after checking the stored one."""
    declared = schemas.SCHEMAS[name]
    path = table_path(source, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Scheduling:
    """The appointment history and its four dimensions."""

    appointment: DataFrame
    appointmenttype: DataFrame
    department: DataFrame
    provider: DataFrame
    patient: DataFrame


@dataclass(frozen=True)
class Billing:
    """Claim lines and the procedure-code dimension."""

    claimtransaction: DataFrame
    procedurecode: DataFrame


def load_scheduling(spark: SparkSession, source: str) -> Scheduling:
    return Scheduling(
        appointment=read_table(spark, source, "appointment"),
        appointmenttype=read_table(spark, source, "appointmenttype"),
        department=read_table(spark, source, "department"),
        provider=read_table(spark, source, "provider"),
        patient=read_table(spark, source, "patient"),
    )


def load_billing(spark: SparkSession, source: str) -> Billing:
    return Billing(
        claimtransaction=read_table(spark, source, "claimtransaction"),
        procedurecode=read_table(spark, source, "procedurecode"),
    )


def load_zip_centroids(spark: SparkSession, source: str) -> DataFrame:
    """ZIP centroids supplied by the user: ``zipcode``, ``lng``, ``lat``."""
    return read_table(spark, source, "zip_centroid")
