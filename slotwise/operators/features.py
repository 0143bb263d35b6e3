"""Model features of resolved slots: patient history, demographics, age, lead time, calendar.

The no-show history is an aggregate by patient (map-side combined), joined
back by patient.  The leak-free variant pre-aggregates per (patient, day)
before its running sum, so a patient with a huge number of visits costs at
most one row per visit day in the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators import extract as X
from slotwise.operators import slots as S
from slotwise.operators.joins import left_join_nullable_key
from slotwise.sources.tables import Scheduling

FEATURE_COLUMNS = [
    "month",
    "specialty",
    "sex",
    "dayofweek",
    "date_diff_category",
    "age_category",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "previous_noshow",
    "time_category",
]


def is_noshow() -> "F.Column":
    return F.col("outcome") == C.NO_CALL_NO_SHOW


def patient_noshow_counts(resolved: DataFrame) -> DataFrame:
    """No-show slots per patient over the whole extract; patients without one are absent."""
    return (
        resolved.where(F.col("patientid").isNotNull() & is_noshow())
        .groupBy("patientid")
        .agg(F.count(F.lit(1)).alias("noshow_count"))
    )


def noshows_before_days(resolved: DataFrame) -> DataFrame:
    """Per patient and visit day, the patient's no-shows on strictly earlier days."""
    daily = resolved.where(F.col("patientid").isNotNull()).groupBy("patientid", "appointmentdate").agg(
        F.sum(is_noshow().cast("long")).alias("_day_noshows")
    )
    w = Window.partitionBy("patientid").orderBy("appointmentdate").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily.select(
        "patientid",
        "appointmentdate",
        F.coalesce(F.sum("_day_noshows").over(w), F.lit(0)).cast("long").alias("prior_noshows"),
    )


def prior_noshow_counts(resolved: DataFrame) -> DataFrame:
    """Per resolved slot with a patient, the patient's no-shows on strictly earlier days."""
    return resolved.select("appointmentid", "patientid", "appointmentdate").join(
        noshows_before_days(resolved), ["patientid", "appointmentdate"]
    ).select("appointmentid", "patientid", "appointmentdate", "prior_noshows")


def recode_demographics(patients: DataFrame) -> DataFrame:
    """Patient language, race, ethnicity, marital status and SMS opt-in as model levels."""
    return patients.select(
        "patientid",
        R.language_level(F.col("language")).alias("language"),
        R.race_level(F.col("cdcracecode"), F.col("race")).alias("race"),
        R.ethnicity_level(F.col("ethnicity")).alias("ethnicity"),
        R.marital_level(F.col("maritalstatus")).alias("maritalstatus"),
        R.sms_level(F.col("smsoptindate")).alias("smsoptin"),
        R.zip5(F.col("zip")).alias("zip5"),
    )


def add_age(df: DataFrame) -> DataFrame:
    age = R.age_years(F.col("appointmentdate"), F.col("dob"))
    below, above = R.age_hinges(F.col("age"))
    return (
        df.withColumn("age", age)
        .withColumn("age_category", R.age_band(F.col("age")))
        .withColumn("age_before75", below)
        .withColumn("age_after75", above)
    )


def add_lead(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "date_diff", R.lead_days(F.col("appointmentdate"), F.col("appointmentcreateddatetime"))
    ).withColumn("date_diff_category", R.lead_band(F.col("date_diff")))


def resolved_extract(
    tables: Scheduling, cfg: Config, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Resolved slots of the scoring extract over [start, end], all columns kept."""
    return S.resolve_slots(X.booking_rows(tables, cfg, X.ExtractRules(start=start, end=end)), cfg)


def noshow_features(
    tables: Scheduling,
    cfg: Config,
    start: dt.date | None,
    end: dt.date | None,
    specialty: str | None = "",
    history: str = "extract",
) -> DataFrame:
    """Wide model table: one row per resolved attended-or-cancelled slot.

    ``specialty`` keeps one specialty (``""`` means the configured model
    specialty, ``None`` keeps all).  ``history="extract"`` counts the patient's
    no-shows over the whole extract, as the original model did (it includes the
    row itself); ``history="prior"`` counts only earlier days.
    """
    resolved = resolved_extract(tables, cfg, start, end)
    if history == "extract":
        counts = patient_noshow_counts(resolved)
    elif history == "prior":
        counts = noshows_before_days(resolved).withColumnRenamed("prior_noshows", "noshow_count")
    else:
        raise ValueError(f"unknown history mode {history!r}")
    cohort = resolved.where(F.col("appointmentstatus").isin(C.CHARGE_ENTERED, C.CANCELLED))
    spec = cfg.model_specialty if specialty == "" else specialty
    if spec is not None:
        cohort = cohort.where(F.col("specialty") == spec)
    joined = _join_counts(cohort, counts) if history == "extract" else cohort.join(counts, ["patientid", "appointmentdate"], "left")
    return describe_slots(joined)


def describe_slots(slots: DataFrame) -> DataFrame:
    """Add the model's features and label to resolved slots that carry ``noshow_count``.

    Patient attributes are replaced by their model levels; an absent ``noshow_count`` counts as 0.
    """
    hour = (F.col("start_minute") / 60).cast("int")
    wide = add_lead(add_age(slots)).select(
        "*",
        R.noshow_label(F.col("appointmentstatus"), F.col("outcome")).alias("slot_noshow"),
        F.dayname("appointmentdate").alias("dayofweek"),
        F.monthname("appointmentdate").alias("month"),
        hour.alias("hour"),
        R.time_category(hour).alias("time_category"),
        R.history_band(F.coalesce(F.col("noshow_count"), F.lit(0))).alias("previous_noshow"),
        R.language_level(F.col("language")).alias("language_level"),
        R.race_level(F.col("cdcracecode"), F.col("race")).alias("race_level"),
        R.ethnicity_level(F.col("ethnicity")).alias("ethnicity_level"),
        R.marital_level(F.col("maritalstatus")).alias("marital_level"),
        R.sms_level(F.col("smsoptindate")).alias("smsoptin"),
    )
    return (
        wide.drop("language", "race", "ethnicity", "maritalstatus")
        .withColumnsRenamed(
            {
                "language_level": "language",
                "race_level": "race",
                "ethnicity_level": "ethnicity",
                "marital_level": "maritalstatus",
            }
        )
    )


def exploration_slots(resolved: DataFrame, providers: DataFrame) -> DataFrame:
    """Resolved slots of every status with provider name, calendar parts, five-year ages and history level."""
    names = providers.select(
        F.col("providerid").alias("schedulingproviderid"),
        R.person_name(F.col("providerlastname"), F.col("providerfirstname")).alias("physician_name"),
    )
    described = describe_slots(_join_counts(resolved, patient_noshow_counts(resolved)))
    day, count = F.col("appointmentdate"), F.coalesce(F.col("noshow_count"), F.lit(0)).cast("long")
    return described.join(names, "schedulingproviderid", "left").withColumns(
        {
            "year": F.year(day),
            "dayofyear": F.dayofyear(day),
            "dayofmonth": F.dayofmonth(day),
            "time_24": R.time_24(F.col("start_minute")),
            "age_band": R.five_year_band(F.col("age")),
            "noshow_count": count,
            "history_level": R.history_level(count),
        }
    )


def upcoming_features(tables: Scheduling, cfg: Config, start: dt.date, end: dt.date, history_start: dt.date) -> DataFrame:
    """Model features of the slots booked for [start, end], all before their visit took place.

    A slot counts as booked while its resolved row is filled.  The patient history runs from
    ``history_start`` to the day before ``start``, so it holds nothing of the forecast period.
    """
    booked = resolved_extract(tables, cfg, start, end).where(
        (F.col("appointmentstatus") == C.FILLED) & (F.col("specialty") == cfg.model_specialty)
    )
    past = resolved_extract(tables, cfg, history_start, start - dt.timedelta(days=1))
    return describe_slots(_join_counts(booked, patient_noshow_counts(past)))


def _join_counts(cohort: DataFrame, counts: DataFrame) -> DataFrame:
    return left_join_nullable_key(cohort, counts, "patientid", F.col("appointmentid"))


FEATURE_TABLE_COLUMNS = ["appointmentid", "appointmentdate", "slot_noshow"] + [
    "dayofweek",
    "month",
    "time_category",
    "specialty",
    "age_category",
    "sex",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "previous_noshow",
    "date_diff_category",
]


def feature_table(wide: DataFrame) -> DataFrame:
    """The model-ready projection of :func:`noshow_features`."""
    return wide.select(*FEATURE_TABLE_COLUMNS)
