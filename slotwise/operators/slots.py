"""Slot histories: ranking, resolution and start-of-day / end-of-day states.

A slot is (visit date, calendar scheduling name, start-time text).  Its booking
rows are ordered newest first by creation time, NULL times last, ties broken by
the greater ``appointmentid``.

Ranking and resolution use one window partitioned by the slot key, so the
whole job is one shuffle and one sort; exact repeated deliveries of a row sit
next to each other in that order and are dropped inside the same window, which
saves the separate shuffle a ``dropDuplicates`` would cost.  A slot holds a
handful of rows, and a busy calendar's rows spread over many slots, so the
window partitions stay small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.functions import rules as R

SLOT_KEY = ["appointmentdate", "schedulingname", "appointmentstarttime"]


def _newest_first(key: list[str | Column]) -> Window:
    return Window.partitionBy(*key).orderBy(
        F.col("appointmentcreateddatetime").desc_nulls_last(), F.col("appointmentid").desc()
    )


def drop_copies(rows: DataFrame, key: list[str | Column] = SLOT_KEY) -> DataFrame:
    """Booking rows without repeated deliveries, which lie next to each other in the slot's order."""
    return (
        rows.withColumn("_newer_id", F.lag("appointmentid").over(_newest_first(key)))
        .where(F.col("_newer_id").isNull() | (F.col("_newer_id") != F.col("appointmentid")))
        .drop("_newer_id")
    )


def index_slot_history(rows: DataFrame, key: list[str | Column] | None = None) -> DataFrame:
    """Number each slot's distinct rows from newest (``slot_idx`` 1) and mark resolution inputs.

    Adds ``slot_idx``, ``next_status`` (status of the next newer row, or the row's
    own when newest), ``older_status`` (status of the next older row),
    ``history_rows`` and ``importance`` (0 for a cancellation directly followed
    by the newest, open row; else ``slot_idx``).
    """
    key = key or SLOT_KEY
    w = _newest_first(key)
    status = F.col("appointmentstatus")
    idx = F.col("slot_idx")
    return (
        drop_copies(rows, key).withColumn("slot_idx", F.row_number().over(w))
        .withColumn("next_status", F.when(idx == 1, status).otherwise(F.lag(status).over(w)))
        .withColumn("older_status", F.lead(status).over(w))
        .withColumn("history_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)).cast("int"))
        .withColumn(
            "importance",
            F.when(
                (status == C.CANCELLED) & (idx <= 2) & (F.col("next_status") == C.OPEN), F.lit(0)
            ).otherwise(idx),
        )
    )


def is_resolved_row() -> Column:
    """The slot's least-importance row: the newest, unless it is open over a cancellation."""
    idx, status = F.col("slot_idx"), F.col("appointmentstatus")
    open_over_cancel = (status == C.OPEN) & (F.col("older_status") == C.CANCELLED)
    return ((idx == 1) & ~F.coalesce(open_over_cancel, F.lit(False))) | (F.col("importance") == 0)


def resolve_slots(rows: DataFrame, cfg: Config = C.DEFAULT, key: list[str | Column] | None = None) -> DataFrame:
    """One row per slot, the row that stands for the slot's real outcome, with its outcome label."""
    ranked = index_slot_history(rows, key)
    return ranked.where(is_resolved_row()).withColumn(
        "outcome",
        R.outcome(
            F.col("appointmentdate"),
            F.col("appointmentcancelleddatetime"),
            F.col("appointmentcancelreason"),
            F.col("appointmentstatus"),
            cfg,
        ),
    )


def rebooked_cancellations(rows: DataFrame, cfg: Config = C.DEFAULT) -> DataFrame:
    """Each cancellation made with notice, and whether its slot was booked again or attended after it.

    Adds ``notice_days``, ``rebooked`` (another booking of the slot was created at or after the
    cancellation) and ``recovered`` (such a booking was attended).  Cancellations recorded after the
    visit day and no-shows are left out.  Open rows can neither be cancelled nor fill a slot, so they
    go first; of the others only the latest creation matters, which one ordered pass over the slot
    finds: a later row may serve any number of cancellations, and no rows are paired.
    """
    w = _newest_first(SLOT_KEY)
    created, cancelled = F.col("appointmentcreateddatetime"), F.col("appointmentcancelleddatetime")
    status, reason = F.col("appointmentstatus"), F.col("appointmentcancelreason")
    newest, second = F.first(created).over(w), F.lead(created).over(w)
    attended = F.max(F.when(status == C.CHARGE_ENTERED, created)).over(Window.partitionBy(*SLOT_KEY))
    known = drop_copies(rows.where(status != C.OPEN)).select(
        "*",
        F.when(F.row_number().over(w) == 1, second).otherwise(newest).alias("_newest_other"),
        attended.alias("_newest_attended"),
        R.time_to_cancel(F.col("appointmentdate"), cancelled).alias("notice_days"),
    )
    missed = F.coalesce(F.upper(reason).isin(*cfg.noshow_reasons), F.lit(False))
    return known.where((status == C.CANCELLED) & (F.col("notice_days") >= 0) & ~missed).select(
        "appointmentid",
        *SLOT_KEY,
        "notice_days",
        F.coalesce(F.col("_newest_other") >= cancelled, F.lit(False)).alias("rebooked"),
        F.coalesce(F.col("_newest_attended") >= cancelled, F.lit(False)).alias("recovered"),
    )


# ---- start-of-day and end-of-day states -------------------------------------

STATE_FIELDS = [
    "appointmentid",
    "appointmentstatus",
    "appointmentscheduleddatetime",
    "appointmentcancelleddatetime",
    "specialty",
    "department_clean",
    "start_minute",
]


def slot_states(rows: DataFrame, cfg: Config, rule: str = "availability") -> DataFrame:
    """Per slot: the newest row created before the visit day, the newest row, and same-day booking.

    One aggregate per slot: ``max_by`` over a (created, id) ordering picks the
    newest row (NULL creation times order oldest), and the same ordering masked
    to rows created before the visit day picks the start-of-day row.  Repeated
    copies of a row change none of these maxima, so no deduplication is needed.

    ``rule`` chooses the fill definitions: ``availability`` (scheduled before
    the day; charge entered, or within the billing grace also checked in or
    out; scheduled on the day) or ``status`` (charge entered or cancelled on
    or after the day; charge entered; charge entered and created on the day).
    """
    created = F.col("appointmentcreateddatetime")
    order = F.struct(created, F.col("appointmentid"))
    prior = F.to_date(created) < F.col("appointmentdate")
    row = F.struct(*[F.col(c) for c in STATE_FIELDS])
    if rule == "availability":
        day_of = F.to_date(F.col("appointmentscheduleddatetime")) == F.col("appointmentdate")
    elif rule == "status":
        day_of = (F.to_date(created) == F.col("appointmentdate")) & (
            F.col("appointmentstatus") == C.CHARGE_ENTERED
        )
    else:
        raise ValueError(f"unknown fill rule {rule!r}")
    agg = rows.groupBy(*SLOT_KEY).agg(
        F.max_by(row, F.when(prior, order)).alias("before"),
        F.max_by(row, order).alias("latest"),
        F.max(F.when(day_of, F.lit(1))).alias("filled_dayof"),
    )
    return agg.select(
        *SLOT_KEY,
        F.col("before.appointmentid").alias("before_appointmentid"),
        F.col("latest.appointmentid").alias("latest_appointmentid"),
        F.col("latest.appointmentstatus").alias("latest_status"),
        _filled_before(rule).alias("filled_before"),
        _filled_after(rule, cfg).alias("filled_after"),
        F.col("filled_dayof").cast("int").alias("filled_dayof"),
        F.col("latest.specialty").alias("specialty"),
        F.col("latest.department_clean").alias("department_clean"),
        F.col("latest.start_minute").alias("start_minute"),
    )


def _filled_before(rule: str) -> Column:
    before = F.col("before")
    if rule == "availability":
        flag = before.appointmentscheduleddatetime.isNotNull()
    else:
        flag = (before.appointmentstatus == C.CHARGE_ENTERED) | (
            (before.appointmentstatus == C.CANCELLED)
            & (F.to_date(before.appointmentcancelleddatetime) >= F.col("appointmentdate"))
        )
        flag = F.coalesce(flag, F.lit(False))
    return F.when(before.isNotNull(), flag.cast("int"))


def _filled_after(rule: str, cfg: Config) -> Column:
    status = F.col("latest.appointmentstatus")
    if rule == "availability":
        cutoff = F.date_sub(F.lit(cfg.as_of), cfg.billing_grace_days)
        recent = F.col("appointmentdate") > cutoff
        flag = F.when(recent, status.isin(*cfg.grace_statuses)).otherwise(status == C.CHARGE_ENTERED)
    else:
        flag = status == C.CHARGE_ENTERED
    return F.coalesce(flag, F.lit(False)).cast("int")
