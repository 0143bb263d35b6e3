"""Jobs over slot histories: extract, department names, ranking, outcomes, resolution.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame with the documented columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators import extract as X
from slotwise.operators import slots as S
from slotwise.sources.tables import load_scheduling, read_table

FULL_START = dt.date(2019, 1, 1)
FULL_END = dt.date(2022, 12, 31)
TRAIN_END = dt.date(2022, 6, 30)


# DuckDB statement of the booking-row outcome, over a view named ``appointment``;
# the tests compare slot_outcome with it.
SLOT_OUTCOME_SQL = """
WITH rows AS (
    SELECT DISTINCT appointmentid, appointmentdate, appointmentcancelleddatetime,
           appointmentcancelreason, appointmentstatus
    FROM appointment
), timed AS (
    SELECT *, CAST(appointmentdate - CAST(appointmentcancelleddatetime AS DATE) AS INTEGER) AS t
    FROM rows
)
SELECT appointmentid,
       t AS time_to_cancel,
       CASE
           WHEN t = 0 AND appointmentcancelreason IS NOT NULL THEN 'Same Day Cancellation'
           WHEN t > 0 THEN 'Cancelled Before Scheduled Appointment'
           WHEN t < 0 OR upper(appointmentcancelreason) IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')
               THEN 'No Call, No Show'
           WHEN appointmentstatus = '4 - Charge Entered' THEN 'Attended'
           ELSE 'Open Slot'
       END AS outcome
FROM timed
"""


# DuckDB statement of the default site-name rules, over a view named ``department``;
# the tests compare department_name_clean with it.
DEPARTMENT_NAME_CLEAN_SQL = """
SELECT departmentid,
       departmentname,
       CASE
           WHEN starts_with(departmentname, 'Halvern Med ') THEN replace(departmentname, 'Halvern Med - ', '')
           WHEN contains(departmentname, 'COVID') THEN 'Halvern Med COVID Clinic - Central'
           WHEN departmentname = 'Halvern Med-Millbrook' THEN 'Millbrook'
           WHEN contains(departmentname, 'SATELLITE') THEN 'Halvern Med Satellite-Downtown'
       END AS department_clean,
       CASE
           WHEN starts_with(upper(departmentname), 'HALVERN MED') OR starts_with(upper(departmentname), 'HMP')
               THEN 1 ELSE 0
       END AS own_prefix
FROM department
"""

def history_extract(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_START,
    end: dt.date = FULL_END,
    cfg: Config = C.DEFAULT,
) -> DataFrame:
    """Scoring extract: own departments, real calendars, active patients, weekday business hours."""
    return X.history_extract(load_scheduling(spark, source), cfg, start, end)


def department_name_clean(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Raw department names with their clean site names and own-prefix flag."""
    dept = read_table(spark, source, "department")
    return X.department_names(dept, cfg).select(
        "departmentid", "departmentname", "department_clean", "own_prefix"
    )


def slot_history_index(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Each booking row's rank in its slot, newest first, and its resolution importance."""
    rows = X.booking_rows(load_scheduling(spark, source), cfg, X.ExtractRules(start=FULL_START, end=FULL_END))
    return S.index_slot_history(rows).select(
        "appointmentid",
        "appointmentdate",
        "schedulingname",
        "appointmentstarttime",
        "appointmentstatus",
        F.col("slot_idx").cast("int").alias("slot_idx"),
        "next_status",
        F.col("importance").cast("int").alias("importance"),
    )


def slot_outcome(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Outcome class of every booking row from cancel timing, reason and status."""
    appt = read_table(spark, source, "appointment").dropDuplicates(["appointmentid"])
    date, cancelled = F.col("appointmentdate"), F.col("appointmentcancelleddatetime")
    return appt.select(
        "appointmentid",
        R.time_to_cancel(date, cancelled).alias("time_to_cancel"),
        R.outcome(date, cancelled, F.col("appointmentcancelreason"), F.col("appointmentstatus"), cfg).alias(
            "outcome"
        ),
    )


RESOLVED_COLUMNS = [
    "appointmentdate",
    "schedulingname",
    "appointmentstarttime",
    "appointmentid",
    "start_minute",
    "specialty",
    "department_clean",
    "patientid",
    "appointmentstatus",
    "appointmentcreateddatetime",
    "history_rows",
    "outcome",
]


def resolved_slots(tables, cfg: Config, start: dt.date, end: dt.date) -> DataFrame:
    """Resolved slots of the scoring extract with the documented columns."""
    rows = X.booking_rows(tables, cfg, X.ExtractRules(start=start, end=end))
    return S.resolve_slots(rows, cfg).select(*RESOLVED_COLUMNS)


def resolve_slots(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_START,
    end: dt.date = FULL_END,
    cfg: Config = C.DEFAULT,
) -> DataFrame:
    """One row per slot: the row that stands for the slot's real outcome."""
    return resolved_slots(load_scheduling(spark, source), cfg, start, end)


def cancelled_slot_refill(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_START,
    end: dt.date = TRAIN_END,
    cfg: Config = C.DEFAULT,
) -> DataFrame:
    """How many cancelled bookings were booked again and attended after all, by days of notice."""
    rows = X.booking_rows(load_scheduling(spark, source), cfg, X.ExtractRules(start=start, end=end))
    counts = S.rebooked_cancellations(rows, cfg).groupBy("notice_days").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_if("rebooked").alias("rebooked"),
        F.count_if("recovered").alias("recovered"),
    )
    return counts.select(
        "*",
        (F.col("rebooked") / F.col("cancellations")).alias("rebooked_share"),
        (F.col("recovered") / F.col("cancellations")).alias("recovered_share"),
    )
