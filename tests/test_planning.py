"""Access, refill, billing gaps, leak-free history and forecasts against expected or independently computed rows."""

import datetime as dt
import os
from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.functions import rules
from slotwise.operators import availability, features, ledger, metrics, slots
from slotwise.plans import rates
from slotwise.plans import features as feature_jobs
from slotwise.plans import slots as slot_jobs
from slotwise.sources.tables import load_scheduling

T = dt.datetime
HISTORY = """appointmentid long, appointmentstarttime string, appointmentstatus string, appointmentcreateddatetime timestamp_ntz,
    appointmentcancelleddatetime timestamp_ntz, appointmentcancelreason string, appointmentdate date, schedulingname string"""


def test_third_next_open_slot(spark):
    day = dt.date(2022, 7, 1)
    rows = [
        ("A", "Family", day, 600, C.OPEN),
        ("A", "Family", day, 540, C.FILLED),
        ("A", "Family", day + dt.timedelta(3), 480, C.OPEN),
        ("A", "Family", day + dt.timedelta(3), 480, C.OPEN),
        ("A", "Family", day + dt.timedelta(2), None, C.OPEN),
        ("A", None, day, 600, C.OPEN),
        ("B", "Family", day, 600, C.CANCELLED),
    ]
    states = spark.createDataFrame(rows, "schedulingname string, specialty string, appointmentdate date, start_minute int, latest_status string")
    found = {(r.schedulingname, r.specialty): tuple(r)[2:] for r in availability.next_available(states).collect()}
    later = day + dt.timedelta(3)
    assert found == {
        ("A", "Family"): (5, 3, day, "10:00:00", later, "08:00:00"),
        ("A", None): (1, 1, day, "10:00:00", None, None),
        ("B", "Family"): (1, 0, None, None, None, None),
    }
    # Booking an open slot never brings the third one nearer.
    booked = availability.next_available(states.withColumn("latest_status", F.when(F.col("start_minute") == 600, C.FILLED).otherwise(F.col("latest_status"))))
    assert booked.where("schedulingname = 'A' AND specialty = 'Family'").first().nth_date is None


def test_one_later_booking_serves_several_cancellations(spark):
    day = dt.date(2021, 3, 10)
    rows = [
        (1, "09:00 AM", C.CANCELLED, T(2021, 3, 1), T(2021, 3, 2), None),
        (2, "09:00 AM", C.CANCELLED, T(2021, 3, 3), T(2021, 3, 5), "PATIENT CALLED"),
        (3, "09:00 AM", C.CHARGE_ENTERED, T(2021, 3, 5), None, None),
        (3, "09:00 AM", C.CHARGE_ENTERED, T(2021, 3, 5), None, None),
        # Only an open row follows this one.
        (4, "10:00 AM", C.CANCELLED, T(2021, 3, 1), T(2021, 3, 2), None),
        (5, "10:00 AM", C.OPEN, T(2021, 3, 2), None, None),
        # Its own creation is no rebooking, and a row without creation time can't be one.
        (6, "11:00 AM", C.CANCELLED, T(2021, 3, 2), T(2021, 3, 2), None),
        (7, "11:00 AM", C.FILLED, None, None, None),
        # No notice: a no-show, and one recorded after the visit.
        (8, "01:00 PM", C.CANCELLED, T(2021, 3, 1), T(2021, 3, 10), "No Show No Call"),
        (9, "02:00 PM", C.CANCELLED, T(2021, 3, 1), T(2021, 3, 11), None),
    ]
    found = slots.rebooked_cancellations(spark.createDataFrame([(*r, day, "A") for r in rows], HISTORY)).collect()
    assert {r.appointmentid: (r.notice_days, r.rebooked, r.recovered) for r in found} == {
        1: (8, True, True), 2: (5, True, True), 4: (8, False, False), 6: (8, False, False)
    }


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refill_agrees_with_pairing_all_rows(spark, folder, request):
    source = request.getfixturevalue(folder)
    rows = slot_jobs.history_extract(spark, source, end=slot_jobs.TRAIN_END).toPandas()
    keys = ["appointmentdate", "schedulingname", "appointmentstarttime"]
    gone = rows[(rows.appointmentstatus == C.CANCELLED) & rows.appointmentcancelleddatetime.notna()].copy()
    gone["notice_days"] = (pd.to_datetime(gone.appointmentdate) - gone.appointmentcancelleddatetime.dt.normalize()).dt.days
    gone = gone[(gone.notice_days >= 0) & ~gone.appointmentcancelreason.str.upper().isin(C.DEFAULT.noshow_reasons)]
    pairs = gone.merge(rows[rows.appointmentstatus != C.OPEN], on=keys, suffixes=("", "_by"))
    pairs = pairs[(pairs.appointmentid != pairs.appointmentid_by) & (pairs.appointmentcreateddatetime_by >= pairs.appointmentcancelleddatetime)]
    gone["rebooked"] = gone.appointmentid.isin(pairs.appointmentid)
    gone["recovered"] = gone.appointmentid.isin(pairs[pairs.appointmentstatus_by == C.CHARGE_ENTERED].appointmentid)
    want = gone.groupby("notice_days").agg(n=("rebooked", "size"), rebooked=("rebooked", "sum"), recovered=("recovered", "sum"))
    got = slot_jobs.cancelled_slot_refill(spark, source).collect()
    assert {r.notice_days: (r.cancellations, r.rebooked, r.recovered) for r in got} == {k: tuple(v) for k, v in zip(want.index, want.values.tolist())}


def test_copies_change_no_billing_gap(spark):
    visits = [(1, None, C.CHARGE_ENTERED), (2, 20, C.CHARGE_ENTERED), (3, 30, C.CHARGE_ENTERED), (4, 40, C.CANCELLED), (5, None, C.OPEN)]
    lines = [(30, "CHARGE", 9.0, 1), (40, "CHARGE", 5.0, 2), (50, "CHARGE", 5.0, 9), (50, "CHARGE", 6.0, 8), (20, "VOID", 1.0, 1), (None, "CHARGE", 1.0, 1)]
    booked = spark.createDataFrame([(*v, dt.date(2022, 6, 1)) for v in visits], "appointmentid long, claimid long, appointmentstatus string, appointmentdate date")
    billed = spark.createDataFrame([(*line[:3], dt.date(2022, 6, line[3])) for line in lines], "claimid long, transactiontype string, amount double, postdate date")
    for rows in (booked, booked.union(booked)):
        found = ledger.billing_gaps(rows, billed, dt.date(2022, 7, 1)).collect()
        assert sorted((r.issue, r.appointmentid, r.claimid, r.days_open, r.charged) for r in found) == [
            ("no claim", 1, None, 30, None), ("no visit", None, 50, 23, 11.0), ("not charged", 2, 20, 30, None)
        ]


def test_later_visits_change_no_earlier_history(spark, small):
    tables = load_scheduling(spark, small)

    def known(end):
        rows = feature_jobs.features(tables, C.DEFAULT, end=end, history="prior")
        return rows.where(F.col("appointmentdate") <= dt.date(2021, 12, 31)).select("appointmentid", "previous_noshow")

    short, long = known(dt.date(2021, 12, 31)), known(slot_jobs.TRAIN_END)
    assert short.count() > 0 and short.exceptAll(long).count() == long.exceptAll(short).count() == 0


def test_both_history_bands_cover_all_rows(spark, small):
    found = {r.band: r for r in rates.prior_noshow_history_rate(spark, small).collect()}
    served = {r.previous_noshow: (r.n, r.noshows) for r in rates.noshow_rate_history_band(spark, small).collect()}
    assert {b: (r.served_n, r.served_noshows) for b, r in found.items() if r.served_n} == served
    assert sum(r.n for r in found.values()) == sum(r.served_n for r in found.values())
    assert sum(r.noshows for r in found.values()) == sum(r.served_noshows for r in found.values())
    assert all(r.noshow_rate == (r.noshows / r.n if r.n else None) for r in found.values())


def test_exploration_levels(spark):
    rows = spark.createDataFrame([(0, 0), (5, 4), (6, 5), (105, 10), (106, 11), (None, None), (-3, 1)], "age int, missed long")
    found = rows.select(rules.five_year_band(F.col("age")), rules.history_level(F.col("missed"))).collect()
    assert [tuple(r) for r in found] == [
        (None, "None"), ("(0,5]", "Some"), ("(5,10]", "Alot"), ("(100,105]", "Alot"), (None, "Aton"), (None, None), (None, "Some")
    ]


def test_exploration_keeps_every_slot(spark, small):
    found = feature_jobs.slot_exploration_extract(spark, small).toPandas()
    slots_found = slot_jobs.resolve_slots(spark, small, end=slot_jobs.TRAIN_END).toPandas()
    assert sorted(found.appointmentid) == sorted(slots_found.appointmentid)
    names = pq.read_table(os.path.join(small, "provider.parquet")).to_pandas()
    assert set(found.physician_name.dropna()) <= set(names.providerlastname + ", " + names.providerfirstname)
    day = pd.to_datetime(found.appointmentdate)
    assert (found.dayofyear == day.dt.dayofyear).all() and (found.dayofmonth == day.dt.day).all() and (found.month == day.dt.strftime("%b")).all()
    assert (found.hour == found.time_24.str[:2].astype(int)).all()


def test_errors_by_group(spark):
    rows = [("F", "a", 1, 1), ("F", "a", 1, 0), ("F", "b", 0, 1), ("M", "b", 0, 0)]
    scored = spark.createDataFrame(rows, "sex string, race string, slot_noshow int, prediction int")
    found = {(r.feature, r.value): tuple(r)[2:] for r in metrics.errors_by_group(scored, ["sex", "race"]).collect()}
    assert found[("sex", "F")] == (3, 2, 1, 1, 1, 0, 0.5, 1.0, 0.5)
    assert found[("sex", "M")] == (1, 0, 0, 0, 0, 1, None, 0.0, None)
    assert found[("race", "a")] == (2, 2, 1, 0, 1, 0, 0.5, None, 1.0) and len(found) == 4


def test_as_of_moves_the_forecast(spark, small):
    # Nothing is booked ahead of the last day of the extract.
    late = replace(C.DEFAULT, as_of=dt.date(2023, 1, 1))
    booked = features.upcoming_features(load_scheduling(spark, small), late, late.as_of, dt.date(2023, 6, 30), slot_jobs.FULL_START)
    assert booked.count() == 0


def test_earlier_noshows_are_joined_by_patient_and_day(spark, small):
    # Joined by appointment, all resolved slots would be shuffled twice more.
    rows = feature_jobs.features(load_scheduling(spark, small), C.DEFAULT, history="prior")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert any("appointmentdate#" in line for line in joins)
    assert not any("(appointmentid#" in line for line in joins)
