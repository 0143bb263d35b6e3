"""The base extract: booking rows joined to their dimensions and filtered.

Several jobs start from the same star join with slightly different rules
(date window, frozen rows, weekdays, hours, departments).  :class:`ExtractRules`
names the variants; :func:`booking_rows` builds one lazy plan for any of them.
Date bounds are plain literals so they reach the Parquet scan as pushed
filters, and dimension-only rules are applied to the dimension before the join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators.joins import broadcast_fixed, left_join_nullable_key
from slotwise.sources.tables import Scheduling

PATIENT_COLUMNS = [
    "patientid",
    "dob",
    "smsoptindate",
    "sex",
    "zip",
    "language",
    "ethnicity",
    "cdcracecode",
    "race",
    "maritalstatus",
    "patientstatus",
    "testpatientyn",
]


@dataclass(frozen=True)
class ExtractRules:
    """Which rows a job keeps.

    ``years`` counts calendar years before the as-of year (``year >= Y - years``);
    ``start``/``end`` bound the visit date inclusively; ``through_as_of`` keeps
    visits on or before as_of; ``last_year_offset`` caps the year at ``Y - offset``.
    """

    years: int = 3
    start: dt.date | None = None
    end: dt.date | None = None
    through_as_of: bool = False
    last_year_offset: int | None = None
    frozen: bool = True
    weekdays: bool = True
    business_hours: bool = True
    departments: bool = True
    dimensions: str = "inner"


SCORING = ExtractRules()
AVAILABILITY = ExtractRules(weekdays=False, business_hours=False, departments=False)
FILL_REPORT = ExtractRules(
    through_as_of=True, frozen=False, weekdays=False, business_hours=False, departments=False
)
UTILISATION = ExtractRules(
    last_year_offset=1, frozen=False, weekdays=False, business_hours=False, departments=False
)
LEDGER = ExtractRules(
    years=2,
    through_as_of=True,
    frozen=False,
    weekdays=False,
    business_hours=False,
    departments=False,
    dimensions="left",
)


def department_names(department: DataFrame, cfg: Config) -> DataFrame:
    """Each department with its clean site name and the own-prefix flag of its raw name."""
    name = F.col("departmentname")
    return department.select(
        "departmentid",
        "departmentname",
        R.clean_department(name, cfg.department_rules).alias("department_clean"),
        R.own_prefix(name, cfg.own_prefixes).alias("own_prefix"),
        "longitude",
        "latitude",
    )


def real_providers(provider: DataFrame) -> DataFrame:
    """Person calendars whose name does not contain TEST in any case."""
    return provider.where(
        (F.col("entitytype") == "Person") & ~F.upper(F.col("schedulingname")).contains("TEST")
    )


def _date_bounds(rules: ExtractRules, cfg: Config):
    d = F.col("appointmentdate")
    cond = d >= F.lit(cfg.history_start(rules.years))
    if rules.last_year_offset is not None:
        cond &= d < F.lit(dt.date(cfg.as_of_year - rules.last_year_offset + 1, 1, 1))
    if rules.start is not None:
        cond &= d >= F.lit(rules.start)
    if rules.end is not None:
        cond &= d <= F.lit(rules.end)
    if rules.through_as_of:
        cond &= d <= F.lit(cfg.as_of)
    return cond


def booking_rows(tables: Scheduling, cfg: Config, rules: ExtractRules = SCORING) -> DataFrame:
    """Booking rows of the group's own departments, real calendars and active patients.

    The result keeps repeated deliveries of a row; callers that need one row per
    ``appointmentid`` either deduplicate or rank slot histories, which absorbs
    exact copies in the same shuffle.
    """
    how = rules.dimensions
    appt = tables.appointment.where(_date_bounds(rules, cfg))
    if rules.frozen:
        appt = appt.where(F.coalesce(F.col("frozenyn"), F.lit("N")) == "N")
    if rules.weekdays:
        appt = appt.where(F.weekday("appointmentdate") < 5)
    appt = appt.withColumn("start_minute", R.start_minute(F.col("appointmentstarttime")))
    if rules.business_hours:
        appt = appt.where(F.col("start_minute").between(cfg.day_open_minute, cfg.day_close_minute - 1))

    types = tables.appointmenttype.select("appointmenttypeid", "duration")
    depts = department_names(tables.department, cfg).where(F.col("own_prefix") == 1)
    if rules.departments:
        depts = depts.where(
            F.col("department_clean").isNotNull()
            & ~F.col("department_clean").isin(*cfg.excluded_departments)
        )
    providers = real_providers(tables.provider).select(
        F.col("providerid").alias("schedulingproviderid"), "schedulingname", "specialty", "entitytype"
    )

    rows = (
        appt.join(broadcast_fixed(types), "appointmenttypeid", how)
        .join(broadcast_fixed(depts.drop("own_prefix")), "departmentid", how)
        .join(providers, "schedulingproviderid", how)
    )
    patients = tables.patient.select(*PATIENT_COLUMNS)
    rows = left_join_nullable_key(rows, patients, "patientid", F.col("appointmentid"))
    return rows.where(
        (F.col("patientstatus").isNull() | ~F.col("patientstatus").isin("d", "i"))
        & (F.col("testpatientyn").isNull() | (F.col("testpatientyn") == "N"))
    )


def ledger_rows(tables: Scheduling, cfg: Config, rules: ExtractRules = LEDGER) -> DataFrame:
    """Booking rows of the visit ledger: every dimension left-joined.

    The raw-name prefix and calendar rules still apply after the joins, so rows
    with no matching department or provider drop out; rows with an unknown
    appointment type stay with a NULL duration.  Unmatched department names are
    kept raw.
    """
    appt = tables.appointment.where(_date_bounds(rules, cfg)).withColumn(
        "start_minute", R.start_minute(F.col("appointmentstarttime"))
    )
    types = tables.appointmenttype.select("appointmenttypeid", "duration")
    depts = department_names(tables.department, cfg).where(F.col("own_prefix") == 1)
    providers = real_providers(tables.provider).select(
        F.col("providerid").alias("schedulingproviderid"), "schedulingname", "specialty"
    )
    rows = (
        appt.join(broadcast_fixed(types), "appointmenttypeid", "left")
        .join(broadcast_fixed(depts.select("departmentid", "departmentname", "department_clean")), "departmentid")
        .join(providers, "schedulingproviderid")
    )
    patients = tables.patient.select("patientid", "patientstatus", "testpatientyn")
    rows = left_join_nullable_key(rows, patients, "patientid", F.col("appointmentid"))
    return rows.where(
        (F.col("patientstatus").isNull() | ~F.col("patientstatus").isin("d", "i"))
        & (F.col("testpatientyn").isNull() | (F.col("testpatientyn") == "N"))
    ).withColumn("department_name", F.coalesce("department_clean", "departmentname"))


HISTORY_COLUMNS = [
    "appointmentid",
    "appointmentdate",
    "appointmentstarttime",
    "start_minute",
    "schedulingname",
    "schedulingproviderid",
    "specialty",
    "departmentid",
    "department_clean",
    "patientid",
    "appointmentstatus",
    "appointmentcreateddatetime",
    "appointmentscheduleddatetime",
    "appointmentcancelleddatetime",
    "appointmentcancelreason",
]


def history_extract(
    tables: Scheduling, cfg: Config, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Scoring extract for a date range: one row per distinct ``appointmentid``."""
    rows = booking_rows(tables, cfg, ExtractRules(start=start, end=end))
    return rows.select(*HISTORY_COLUMNS).dropDuplicates(["appointmentid"])
