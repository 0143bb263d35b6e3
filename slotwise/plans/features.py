"""Feature jobs: the model-ready no-show table and its building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import features as FT
from slotwise.plans.slots import FULL_START, TRAIN_END
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling, read_table


def features(
    tables: Scheduling,
    cfg: Config,
    start: dt.date = FULL_START,
    end: dt.date = TRAIN_END,
    specialty: str | None = "",
    history: str = "extract",
) -> DataFrame:
    """Model-ready feature rows for [start, end] (lazy, not written); ``history`` as in ``noshow_features``."""
    return FT.feature_table(FT.noshow_features(tables, cfg, start, end, specialty, history))


def noshow_feature_extract(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_START,
    end: dt.date = TRAIN_END,
    cfg: Config = C.DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Build the feature table for [start, end] and store it partitioned by year.

    Rerunning a range replaces that range's stored rows.  Returns the stored
    rows of the range.
    """
    rows = features(load_scheduling(spark, source), cfg, start, end)
    output = output or sinks.work_path(spark, "noshow_features")
    stored = sinks.replace_date_range(spark, rows, output, start, end)
    return stored.where(F.col("appointmentdate").between(F.lit(start), F.lit(end))).select(
        *FT.FEATURE_TABLE_COLUMNS
    )


def patient_noshow_counts(
    spark: SparkSession, source: str, start: dt.date = FULL_START, end: dt.date = TRAIN_END, cfg: Config = C.DEFAULT
) -> DataFrame:
    """No-show slots per patient over the whole extract (includes the slot itself)."""
    resolved = FT.resolved_extract(load_scheduling(spark, source), cfg, start, end)
    return FT.patient_noshow_counts(resolved)


def prior_noshow_history(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Leak-free history: the patient's no-shows on strictly earlier days, per resolved slot."""
    resolved = FT.resolved_extract(load_scheduling(spark, source), cfg, FULL_START, TRAIN_END)
    return FT.prior_noshow_counts(resolved)


def patient_demographics_recode(spark: SparkSession, source: str) -> DataFrame:
    """Patient attributes collapsed into the model's levels."""
    return FT.recode_demographics(read_table(spark, source, "patient"))


def age_features(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Age at visit, its band and the two hinge terms, per resolved slot."""
    resolved = FT.resolved_extract(load_scheduling(spark, source), cfg, FULL_START, TRAIN_END)
    return FT.add_age(resolved).select("appointmentid", "age", "age_category", "age_before75", "age_after75")


def lead_time_features(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Days from booking creation to visit and the lead-time band, per resolved slot."""
    resolved = FT.resolved_extract(load_scheduling(spark, source), cfg, FULL_START, TRAIN_END)
    return FT.add_lead(resolved).select("appointmentid", "date_diff", "date_diff_category")


EXPLORATION_COLUMNS = [
    "appointmentid",
    "appointmentdate",
    "schedulingname",
    "physician_name",
    "specialty",
    "department_clean",
    "patientid",
    "appointmentstatus",
    "outcome",
    "year",
    "dayofyear",
    "dayofmonth",
    "month",
    "dayofweek",
    "time_24",
    "hour",
    "age",
    "age_band",
    "sex",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "date_diff",
    "noshow_count",
    "history_level",
]


def slot_exploration_extract(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_START,
    end: dt.date = TRAIN_END,
    cfg: Config = C.DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Every resolved slot of [start, end] with provider, calendar, patient and history columns; written as a table."""
    tables = load_scheduling(spark, source)
    slots = FT.exploration_slots(FT.resolved_extract(tables, cfg, start, end), tables.provider)
    output = output or sinks.work_path(spark, "slot_exploration")
    sinks.write_table(slots.select(*EXPLORATION_COLUMNS), output)
    return spark.read.parquet(output)
