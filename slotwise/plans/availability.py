"""Availability and utilisation jobs: slot states, first open time, daily fill and capacity reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import availability as A
from slotwise.operators import extract as X
from slotwise.operators import slots as S
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling

SLOT_COLUMNS = [
    "slot_id",
    "appointmentdate",
    "appointmentstarttime",
    "time_24",
    "schedulingname",
    "specialty",
    "department_clean",
    "filled_before",
    "filled_after",
    "filled_dayof",
    "am",
    "pm",
    "first_open",
]


def _availability_rows(tables: Scheduling, cfg: Config) -> DataFrame:
    return X.booking_rows(tables, cfg, X.AVAILABILITY)


def availability_slots(tables: Scheduling, cfg: Config) -> DataFrame:
    rows = _availability_rows(tables, cfg).where(F.col("appointmentstarttime").isNotNull())
    return A.availability_slots(rows, cfg)


def slot_availability(
    spark: SparkSession, source: str, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """Per-slot availability report, written as a table.

    Booking rows without a start time cannot be placed in a slot; they are
    written to a side table (``<output>/unplaced``) instead of being merged
    into one slot per provider-day.
    """
    tables = load_scheduling(spark, source)
    output = output or sinks.work_path(spark, "slot_availability")
    rows = _availability_rows(tables, cfg)
    sinks.write_table(rows.where(F.col("appointmentstarttime").isNull()).select(*X.HISTORY_COLUMNS), output + "/unplaced")
    slots = A.availability_slots(rows.where(F.col("appointmentstarttime").isNotNull()), cfg)
    sinks.write_table(slots.select(*SLOT_COLUMNS), output + "/slots")
    return spark.read.parquet(output + "/slots")


def slot_day_states(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Per slot: start-of-day and latest rows and the availability fill flags."""
    rows = _availability_rows(load_scheduling(spark, source), cfg).where(
        F.col("appointmentstarttime").isNotNull()
    )
    return S.slot_states(A.by_provider_day(rows), cfg, "availability").select(
        "appointmentdate",
        "schedulingname",
        "appointmentstarttime",
        "before_appointmentid",
        "latest_appointmentid",
        "filled_before",
        "filled_after",
        "filled_dayof",
    )


def first_open_slot(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Earliest start still open at the start of the day per calendar, date, specialty, department."""
    return A.first_open_slot(availability_slots(load_scheduling(spark, source), cfg))


def third_next_available(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Days from the as-of date to the third next open slot, per calendar and specialty."""
    rules = replace(X.AVAILABILITY, start=cfg.as_of)
    rows = X.booking_rows(load_scheduling(spark, source), cfg, rules).where(F.col("appointmentstarttime").isNotNull())
    found = A.next_available(S.slot_states(A.by_provider_day(rows), cfg), nth=3)
    return found.withColumnsRenamed({"nth_date": "third_date", "nth_time": "third_time"}).withColumn(
        "days_to_third", F.datediff("third_date", F.lit(cfg.as_of))
    )


def half_day_capacity(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Provider-day capacity by half day, with fill counts, shares and first open time."""
    return A.half_day_capacity(availability_slots(load_scheduling(spark, source), cfg))


def fill_counts(tables: Scheduling, cfg: Config) -> DataFrame:
    return A.fill_before_after(A.status_slots(X.booking_rows(tables, cfg, X.FILL_REPORT), cfg))


def fill_before_after_counts(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Per calendar and day: slots filled going into the day and used by its end."""
    return fill_counts(load_scheduling(spark, source), cfg)


def utilisation(tables: Scheduling, cfg: Config) -> DataFrame:
    return A.daily_utilisation(A.status_slots(X.booking_rows(tables, cfg, X.UTILISATION), cfg))


def daily_utilisation(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Per provider-day: totals, pre-booked, same-day, attended and their shares."""
    return utilisation(load_scheduling(spark, source), cfg)


def before_after_report(
    spark: SparkSession,
    source: str,
    calendar: str | None = None,
    cfg: Config = C.DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Long form of the daily fill counts, optionally for calendars whose name contains ``calendar``."""
    counts = fill_counts(load_scheduling(spark, source), cfg)
    if calendar is not None:
        counts = counts.where(F.col("schedulingname").contains(calendar))
    long = A.to_long(
        counts,
        ["schedulingname", "appointmentdate"],
        {"filled_before": "FILLED_BEFORE", "filled_after": "FILLED_AFTER"},
        "bigint",
    )
    output = output or sinks.work_path(spark, "before_after_report")
    sinks.write_table(long, output)
    return spark.read.parquet(output)


def utilisation_report(
    spark: SparkSession,
    source: str,
    department: str | None = None,
    specialty: str | None = None,
    cfg: Config = C.DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Long form of each provider-day's booked-ahead and attended shares."""
    daily = utilisation(load_scheduling(spark, source), cfg)
    if department is not None:
        daily = daily.where(F.col("department_clean") == department)
    if specialty is not None:
        daily = daily.where(F.col("specialty") == specialty)
    long = A.to_long(
        daily,
        ["appointmentdate", "schedulingname", "specialty", "department_clean"],
        {"percent_scheduledahead": "PERCENT_SCHEDULEDAHEAD", "percent_attended": "PERCENT_ATTENDED"},
        "double",
    )
    output = output or sinks.work_path(spark, "utilisation_report")
    sinks.write_table(long, output)
    return spark.read.parquet(output)
