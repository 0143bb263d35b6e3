"""Expected rows of metrics, calibration, patient history, fill rules and the visit ledger on small made-up tables."""

import datetime as dt

import pytest

from slotwise import config as C
from slotwise.operators import features, ledger, metrics, slots

DAY = dt.date(2021, 3, 10)
T = dt.datetime


def test_metrics_and_areas(spark):
    rows = [(0.9, 1), (0.6, 0), (0.4, 1), (0.3, 0), (0.1, 0)]
    counts = metrics.score_counts(spark.createDataFrame(rows, "probability double, slot_noshow int"))
    at = metrics.classification_metrics(metrics.confusion_at(counts, [0.3])).first()
    assert (at.tn, at.fp, at.fn, at.tp) == (1, 2, 0, 2)
    assert (at.accuracy, at.recall, at.precision, at.f1, at.hard_auc) == pytest.approx((0.6, 1, 0.5, 2 / 3, 2 / 3))
    assert tuple(metrics.curve_areas(counts).first()) == pytest.approx((5 / 6, 0.5 + 7 / 24, 0.4))
    best = metrics.f1_sweep(counts).where("is_best = 1").collect()
    assert [(r.threshold, r.f1) for r in best] == [(0.35, pytest.approx(0.8))]


def test_patient_history(spark):
    missed, came = C.NO_CALL_NO_SHOW, C.ATTENDED
    rows = [(1, 1, 1, missed), (2, 1, 1, missed), (3, 1, 2, came), (4, 1, 3, missed), (5, 2, 3, came), (6, None, 1, missed)]
    resolved = spark.createDataFrame([(i, p, dt.date(2021, 3, d), o) for i, p, d, o in rows], "appointmentid long, patientid long, appointmentdate date, outcome string")
    assert [tuple(r) for r in features.patient_noshow_counts(resolved).collect()] == [(1, 3)]
    prior = features.prior_noshow_counts(resolved).collect()
    assert {r.appointmentid: r.prior_noshows for r in prior} == {1: 0, 2: 0, 3: 2, 4: 2, 5: 0}


def test_fill_rules(spark):
    early, same = T(2021, 3, 1, 9), T(2021, 3, 10, 8)
    rows = [
        (1, "09:00 AM", early, early, T(2021, 3, 5), C.CANCELLED),
        (2, "09:00 AM", same, same, None, C.CHARGE_ENTERED),
        (3, "10:00 AM", early, None, None, C.OPEN),
        (4, "11:00 AM", early, early, same, C.CANCELLED),
    ]
    schema = """appointmentid long, appointmentstarttime string, appointmentcreateddatetime timestamp_ntz, appointmentscheduleddatetime timestamp_ntz,
        appointmentcancelleddatetime timestamp_ntz, appointmentstatus string, appointmentdate date, schedulingname string, specialty string, department_clean string, start_minute int"""
    history = spark.createDataFrame([(*row, DAY, "Dr A", "Family", "North", 540) for row in rows], schema)

    def states(rule):
        found = slots.slot_states(history, C.DEFAULT, rule).collect()
        return {r.appointmentstarttime[:2]: (r.filled_before, r.filled_after, r.filled_dayof) for r in found}

    assert states("availability") == {"09": (1, 1, 1), "10": (0, 0, None), "11": (1, 0, None)}
    assert states("status") == {"09": (0, 1, 1), "10": (0, 0, None), "11": (1, 0, None)}


def test_ledger_keeps_visits_and_one_row_of_every_other_slot(spark):
    # A visit, and beside it a cancelled booking whose slot was opened again.
    rows = [
        (1, 7, "4 - Charge Entered", T(2021, 3, 1), None, None),
        (2, None, C.CANCELLED, T(2021, 3, 2), T(2021, 3, 8), "PATIENT CALLED"),
        (3, None, C.OPEN, T(2021, 3, 8), None, None),
    ]
    schema = """appointmentid long, claimid long, appointmentstatus string, appointmentcreateddatetime timestamp_ntz, appointmentcancelleddatetime timestamp_ntz,
        appointmentcancelreason string, appointmentdate date, appointmentstarttime string, start_minute int, schedulingname string, specialty string,
        department_name string, patientid long, duration int"""
    history = spark.createDataFrame([(*row, DAY, "02:00 PM", 840, "Dr A", "Family", "North", 5, 15) for row in rows], schema)
    codes = spark.createDataFrame([(7, "99213", "OFFICE/OUTPATIENT VISIT", "E&M")], "claimid long, procedurecode string, procedurecodedescription string, procedurecodegroup string")
    found = ledger.visit_ledger(history, codes).collect()
    assert {(r.appointmentid, r.outcome, r.ampm, r.procedurecode) for r in found} == {(1, C.ATTENDED, "PM", "99213"), (2, C.CANCELLED_BEFORE, "PM", None)}
    assert len(found) == 2
