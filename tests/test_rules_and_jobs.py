import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.functions import rules as R
from slotwise.plans import availability, geo, ledger, rates, slots

D = dt.date(2021, 3, 10)
T = dt.datetime


def test_outcome_rules_in_order(spark):
    # Made-up booking rows, one per rule, plus NULL reason and NULL cancel date.
    rows = [
        (D, T(2021, 3, 10, 8), "Patient called", "x - Cancelled", C.SAME_DAY_CANCELLATION),
        (D, T(2021, 3, 10, 8), None, "x - Cancelled", C.OPEN_SLOT),
        (D, T(2021, 3, 8, 8), "PATIENT NO SHOW", "x - Cancelled", C.CANCELLED_BEFORE),
        (D, T(2021, 3, 12, 8), None, "x - Cancelled", C.NO_CALL_NO_SHOW),
        (D, None, "patient no show", "f - Filled", C.NO_CALL_NO_SHOW),
        (D, None, None, "4 - Charge Entered", C.ATTENDED),
        (D, None, None, "o - Open Slot", C.OPEN_SLOT),
        (D, None, "No Show No Call", "4 - Charge Entered", C.NO_CALL_NO_SHOW),
    ]
    df = spark.createDataFrame(rows, "d date, c timestamp_ntz, reason string, status string, want string")
    got = df.select(
        R.outcome(F.col("d"), F.col("c"), F.col("reason"), F.col("status")).alias("got"), "want"
    ).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_distance_band_is_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (5.0,), (100.0,), (100.5,), (None,)], "m double")
    got = [r.b for r in df.select(R.distance_band(F.col("m")).alias("b")).collect()]
    assert got[1] == got[0] or got[0] is None
    assert got[2] == got[3]
    assert got[5] is None and got[6] is None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_resolved_slots_are_unique_per_slot(spark, request, folder):
    source = request.getfixturevalue(folder)
    df = slots.resolve_slots(spark, source)
    key = ["appointmentdate", "schedulingname", "appointmentstarttime"]
    assert df.count() == df.select(*key).distinct().count()
    allowed = {C.SAME_DAY_CANCELLATION, C.CANCELLED_BEFORE, C.NO_CALL_NO_SHOW, C.ATTENDED, C.OPEN_SLOT}
    assert {r.outcome for r in df.select("outcome").distinct().collect()} <= allowed


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unfilled_rates_add_up(spark, request, folder):
    source = request.getfixturevalue(folder)
    daily = rates.unfilled_rate_daily(spark, source).agg(F.sum("total_slots"), F.sum("open_slots")).first()
    hourly = rates.unfilled_rate_hourly(spark, source).agg(F.sum("total_slots"), F.sum("open_slots")).first()
    assert tuple(daily) == tuple(hourly)


def test_capacity_matches_slot_states(spark, odd):
    cap = availability.half_day_capacity(spark, odd)
    per_slot = availability.slot_availability(spark, odd)
    assert cap.agg(F.sum("total_slots")).first()[0] == per_slot.count()
    bad = cap.where(F.col("total_am") + F.col("total_pm") != F.col("total_slots")).count()
    assert bad == 0


def test_visit_codes_distinct_per_claim(spark, odd):
    df = ledger.visit_procedure_codes(spark, odd)
    assert df.count() == df.distinct().count()


def test_travel_distance_covers_every_pair(spark, small):
    df = geo.travel_distance(spark, small)
    zips = spark.read.parquet(f"{small}/zip_centroid.parquet").count()
    depts = (
        spark.read.parquet(f"{small}/department.parquet")
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .count()
    )
    assert df.count() == zips * depts
