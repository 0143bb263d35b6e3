"""Visit ledger: completed visits plus one resolved row per other slot, with billing codes.

Completed rows (status starting ``4``) and the other rows of a slot are ranked
in one window whose partition key includes the completed flag, so the
completed rows are never ranked against the others and the whole ledger costs
one shuffle of the history.  A row without a start time is its own slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators import slots as S
from slotwise.operators.joins import broadcast_fixed, left_join_nullable_key

VISIT_CODE_PREFIX = "OFFICE/OUT"

LEDGER_COLUMNS = [
    "appointmentid",
    "claimid",
    "appointmentdate",
    "appointmentstarttime",
    "appointmentstatus",
    "schedulingname",
    "specialty",
    "department_name",
    "patientid",
    "duration",
    "outcome",
    "ampm",
    "procedurecode",
    "procedurecodedescription",
    "procedurecodegroup",
]


def visit_procedure_codes(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct office-visit codes of each claim, with description and group."""
    visit_codes = codes.where(F.upper(F.col("procedurecodedescription")).startswith(VISIT_CODE_PREFIX))
    return (
        transactions.where(F.col("claimid").isNotNull())
        .select("claimid", "procedurecode")
        .join(broadcast_fixed(visit_codes), "procedurecode")
        .dropDuplicates(["claimid", "procedurecode"])
        .select("claimid", "procedurecode", "procedurecodedescription", "procedurecodegroup")
    )


def billing_gaps(appointments: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed visits that were never charged, and charged claims that no appointment carries.

    Visits and claims meet in one full outer join on the claim, which serves both directions; visits
    without a claim need no join.  Repeated deliveries of an appointment give equal rows, of which one
    is kept after the join, where only the gaps are left.
    """
    visit = F.coalesce(F.col("appointmentstatus") == C.CHARGE_ENTERED, F.lit(False))
    booked = appointments.select("appointmentid", "claimid", "appointmentdate", visit.alias("_visit"))
    charged = (
        transactions.where((F.col("transactiontype") == "CHARGE") & F.col("claimid").isNotNull())
        .groupBy("claimid")
        .agg(F.sum("amount").alias("charged"), F.min("postdate").alias("_posted"))
    )
    joined = booked.where(F.col("claimid").isNotNull()).join(charged, "claimid", "full")
    issue = F.when(F.col("appointmentid").isNull(), F.lit("no visit")).when(
        F.col("_visit") & F.col("_posted").isNull(), F.lit("not charged")
    )
    unclaimed = booked.where(F.col("claimid").isNull() & F.col("_visit"))
    gaps = joined.withColumn("issue", issue).unionByName(
        unclaimed.withColumn("issue", F.lit("no claim")), allowMissingColumns=True
    )
    day = F.coalesce("appointmentdate", "_posted")
    return (
        gaps.where(F.col("issue").isNotNull())
        .select("issue", "appointmentid", "claimid", "appointmentdate", F.datediff(F.lit(as_of), day).alias("days_open"), "charged")
        .dropDuplicates(["appointmentid", "claimid"])
    )


def visit_ledger(
    rows: DataFrame,
    codes_by_claim: DataFrame,
    cfg: Config = C.DEFAULT,
    start: dt.date | None = None,
    end: dt.date | None = None,
    calendar: str | None = None,
    status_prefix: str | None = None,
) -> DataFrame:
    """Ledger rows from the ledger extract; optional date range, calendar and status-prefix filters."""
    if start is not None:
        rows = rows.where(F.col("appointmentdate") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("appointmentdate") <= F.lit(end))
    if calendar is not None:
        rows = rows.where(F.col("schedulingname") == calendar)
    if status_prefix is not None:
        rows = rows.where(F.col("appointmentstatus").startswith(status_prefix))
    completed = F.coalesce(F.col("appointmentstatus").startswith("4"), F.lit(False))
    rows = rows.withColumn("_completed", completed)
    start_text = F.col("appointmentstarttime")
    key = [
        "appointmentdate",
        "schedulingname",
        start_text,
        F.when(start_text.isNull(), F.col("appointmentid")),
        "_completed",
    ]
    ranked = S.index_slot_history(rows, key)
    kept = ranked.where(F.col("_completed") | S.is_resolved_row())
    labelled = kept.withColumn(
        "outcome",
        R.outcome(
            F.col("appointmentdate"),
            F.col("appointmentcancelleddatetime"),
            F.col("appointmentcancelreason"),
            F.col("appointmentstatus"),
            cfg,
            default_label=C.UNFILLED_SLOT,
        ),
    ).withColumn(
        "ampm", F.when(F.col("start_minute") < cfg.half_day_minute, F.lit("AM")).otherwise(F.lit("PM"))
    )
    with_codes = left_join_nullable_key(labelled, codes_by_claim, "claimid", F.col("appointmentid"))
    return with_codes.select(*LEDGER_COLUMNS)
