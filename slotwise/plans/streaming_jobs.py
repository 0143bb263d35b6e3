"""Streaming jobs: resolved slots and provider-day capacity kept current as booking files arrive.

Booking rows are read as a stream of Parquet files; the dimension tables are
static.  Each micro-batch recomputes the visit months it touched with the same
code as the batch jobs, so once every file is processed the output equals the
batch result over the whole table, whatever the file order or batch sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import availability as A
from slotwise.plans.availability import availability_slots
from slotwise.plans.slots import FULL_END, FULL_START, RESOLVED_COLUMNS, resolved_slots
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling, table_path
from slotwise.streaming import dates as D

CAPACITY_COLUMNS = [
    "appointmentdate",
    "schedulingname",
    "specialty",
    "department_clean",
    "total_slots",
    "pre_booked",
    "scheduled_sameday",
    "attended",
    "total_am",
    "total_pm",
    "unfilled_am",
    "unfilled_pm",
    "first_open",
    "percent_scheduledahead",
    "percent_attended",
]


def _run(
    spark: SparkSession,
    tables: Scheduling,
    files: str,
    folder: str,
    compute,
    columns: list[str],
    files_per_batch: int | None,
) -> DataFrame:
    sinks.work_root(spark)
    schema = compute(tables).select(*columns).schema
    sink = D.PeriodRecompute(tables, f"{folder}/history", f"{folder}/output", compute, columns)
    D.run_until_caught_up(D.booking_files(spark, files, files_per_batch), sink, f"{folder}/checkpoint")
    return D.read_output(spark, f"{folder}/output", schema, columns)


def slot_resolution_stream(
    spark: SparkSession,
    source: str,
    cfg: Config = C.DEFAULT,
    files: str | None = None,
    folder: str | None = None,
    start: dt.date = FULL_START,
    end: dt.date = FULL_END,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Resolved slot rows, updated per visit month as booking files arrive.

    ``files`` is the folder (or file) the booking rows stream from, by default
    the ``appointment`` table of ``source``; ``folder`` holds the history,
    output and checkpoint, so a second call with the same folder resumes.
    """
    tables = load_scheduling(spark, source)
    folder = folder or sinks.work_path(spark, "slot_resolution_stream")
    return _run(
        spark,
        tables,
        files or table_path(source, "appointment"),
        folder,
        lambda t: resolved_slots(t, cfg, start, end),
        RESOLVED_COLUMNS,
        files_per_batch,
    )


def provider_day_fill_stream(
    spark: SparkSession,
    source: str,
    cfg: Config = C.DEFAULT,
    files: str | None = None,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per provider-day capacity, fill and first open time, updated per visit month as files arrive."""
    tables = load_scheduling(spark, source)
    folder = folder or sinks.work_path(spark, "provider_day_fill_stream")
    return _run(
        spark,
        tables,
        files or table_path(source, "appointment"),
        folder,
        lambda t: A.half_day_capacity(availability_slots(t, cfg)),
        CAPACITY_COLUMNS,
        files_per_batch,
    )
