"""Slot availability and provider-day utilisation.

The slot states come from one aggregate per slot (see
:func:`slotwise.operators.slots.slot_states`).  The booking rows are
hash-partitioned by (visit date, calendar) first: that one shuffle satisfies
both the per-slot aggregate and every per-provider-day step after it (first
open time, daily sums), so the whole report costs a single exchange of the
history rows.  A provider-day holds a bounded number of slots, and a busy
pooled calendar spreads over its many days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators import slots as S

PROVIDER_DAY = ["appointmentdate", "schedulingname"]
GROUP = ["appointmentdate", "schedulingname", "specialty", "department_clean"]


def by_provider_day(rows: DataFrame) -> DataFrame:
    """Co-locate each provider-day's rows once for the slot and day steps that follow."""
    return rows.repartition(*PROVIDER_DAY)


def availability_slots(rows: DataFrame, cfg: Config) -> DataFrame:
    """Per-slot availability with half day and the group's first open time.

    ``rows`` must have a start text; rows without one belong in a side table.
    """
    states = S.slot_states(by_provider_day(rows), cfg, "availability")
    minute = F.col("start_minute")
    t24 = R.time_24(minute)
    unfilled = F.coalesce(F.col("filled_before"), F.lit(0)) == 0
    group = Window.partitionBy(*GROUP)
    keys_known = F.col("specialty").isNotNull() & F.col("department_clean").isNotNull()
    first_open = F.when(keys_known, F.min(F.when(unfilled & t24.isNotNull(), t24)).over(group))
    return states.select(
        R.slot_id(F.col("appointmentdate"), F.col("schedulingname"), F.col("appointmentstarttime")).alias(
            "slot_id"
        ),
        "appointmentdate",
        "appointmentstarttime",
        t24.alias("time_24"),
        "schedulingname",
        "specialty",
        "department_clean",
        "filled_before",
        "filled_after",
        "filled_dayof",
        F.coalesce((minute < cfg.half_day_minute).cast("int"), F.lit(0)).alias("am"),
        F.coalesce((minute >= cfg.half_day_minute).cast("int"), F.lit(0)).alias("pm"),
        first_open.alias("first_open"),
        "start_minute",
    )


def first_open_slot(slots: DataFrame) -> DataFrame:
    """Earliest start still open at the start of the day, per calendar, date, specialty, department."""
    open_now = (F.coalesce(F.col("filled_before"), F.lit(0)) == 0) & F.col("time_24").isNotNull()
    return (
        slots.where(open_now)
        .groupBy("schedulingname", "appointmentdate", "specialty", "department_clean")
        .agg(F.min("time_24").alias("first_open"), F.count(F.lit(1)).alias("open_slots"))
    )


def next_available(states: DataFrame, nth: int = 3) -> DataFrame:
    """First and ``nth`` next open slot of each calendar and specialty, with slot counts.

    ``states`` are rows of :func:`slotwise.operators.slots.slot_states` from the day of asking on.  A
    slot is open while its newest row is.  Each day gives its ``nth`` earliest open times at most, so a
    group keeps ``nth`` entries a day and is never sorted as a whole.  Groups with fewer open slots keep
    their row, with NULL for the missing ones; equal times count separately.
    """
    time = R.time_24(F.col("start_minute"))
    open_time = F.when(F.col("latest_status") == C.OPEN, time)
    daily = states.groupBy("schedulingname", "specialty", "appointmentdate").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(open_time).alias("open"),
        F.slice(F.sort_array(F.collect_list(open_time)), 1, nth).alias("times"),
    )
    day_times = F.transform("times", lambda t: F.struct(F.col("appointmentdate").alias("date"), t.alias("time")))
    earliest = F.sort_array(F.flatten(F.collect_list(day_times)))
    groups = daily.groupBy("schedulingname", "specialty").agg(
        F.sum("slots").alias("total_slots"), F.sum("open").alias("open_slots"), F.slice(earliest, 1, nth).alias("found")
    )
    first, last = F.get("found", F.lit(0)), F.get("found", F.lit(nth - 1))
    return groups.select(
        "schedulingname",
        "specialty",
        "total_slots",
        "open_slots",
        first["date"].alias("next_date"),
        first["time"].alias("next_time"),
        last["date"].alias("nth_date"),
        last["time"].alias("nth_time"),
    )


def _share(num: str) -> "F.Column":
    return F.try_divide(F.col(num).cast("double"), F.col("total_slots").cast("double"))


def daily_counts(slots: DataFrame) -> DataFrame:
    """Totals, pre-booked, same-day and attended slots per provider-day group."""
    return slots.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total_slots"),
        F.sum("filled_before").alias("pre_booked"),
        F.sum("filled_dayof").alias("scheduled_sameday"),
        F.sum("filled_after").alias("attended"),
    )


def daily_utilisation(slots: DataFrame) -> DataFrame:
    """Provider-day counts plus booked-ahead and attended shares (fractions)."""
    return daily_counts(slots).select(
        *GROUP,
        "total_slots",
        "pre_booked",
        "scheduled_sameday",
        "attended",
        _share("pre_booked").alias("percent_scheduledahead"),
        _share("attended").alias("percent_attended"),
    )


def half_day_capacity(slots: DataFrame) -> DataFrame:
    """Provider-day capacity split into morning and afternoon, with the first open time."""
    unfilled = F.coalesce(F.col("filled_before"), F.lit(0)) == 0
    agg = slots.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total_slots"),
        F.sum("filled_before").alias("pre_booked"),
        F.sum("filled_dayof").alias("scheduled_sameday"),
        F.sum("filled_after").alias("attended"),
        F.sum("am").cast("long").alias("total_am"),
        F.sum("pm").cast("long").alias("total_pm"),
        F.count(F.when((F.col("am") == 1) & unfilled, 1)).alias("unfilled_am"),
        F.count(F.when((F.col("pm") == 1) & unfilled, 1)).alias("unfilled_pm"),
        F.min("first_open").alias("first_open"),
    )
    return agg.select(
        *GROUP,
        "total_slots",
        "pre_booked",
        "scheduled_sameday",
        "attended",
        "total_am",
        "total_pm",
        "unfilled_am",
        "unfilled_pm",
        "first_open",
        _share("pre_booked").alias("percent_scheduledahead"),
        _share("attended").alias("percent_attended"),
    )


def status_slots(rows: DataFrame, cfg: Config) -> DataFrame:
    """Per-slot states with the 'status' fill rules (start-of-day booked, attended, booked on the day)."""
    return S.slot_states(by_provider_day(rows), cfg, "status")


def fill_before_after(slots: DataFrame) -> DataFrame:
    """Per calendar and day: slots filled going into the day and slots used by its end."""
    return slots.groupBy("schedulingname", "appointmentdate").agg(
        F.sum("filled_before").alias("filled_before"), F.sum("filled_after").alias("filled_after")
    )


def to_long(df: DataFrame, ids: list[str], values: dict[str, str], value_type: str) -> DataFrame:
    """Melt value columns into (variable, value) rows; NULL values stay rows."""
    cols = [F.col(c).cast(value_type).alias(v) for c, v in values.items()]
    return df.select(*ids, *cols).unpivot(ids, list(values.values()), "variable", "value")
