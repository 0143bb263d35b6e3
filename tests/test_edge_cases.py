"""Reruns, changed inputs and one-sided data."""

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotwise.functions.geodesic import WGS84_A, WGS84_F, geodesic_metres
from slotwise.operators import metrics, rates
from slotwise.sources import sinks


def test_binning_goes_on_while_splits_are_significant(spark):
    # 20 levels whose rates alternate, so every level boundary is a real cut.
    rows = [(level, int(i < (900 if level % 2 else 100))) for level in range(20) for i in range(1000)]
    cuts = rates.supervised_cuts(spark.createDataFrame(rows, "x int, y int"), "x", "y", min_share=0.04)
    assert cuts == list(range(19))


def test_rerun_empties_a_year_without_rows(spark, scratch):
    def rows(*days):
        return spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id int, appointmentdate date")

    path, start, end = scratch + "/t", dt.date(2020, 1, 1), dt.date(2021, 6, 30)
    sinks.replace_date_range(spark, rows(dt.date(2020, 5, 1), dt.date(2021, 5, 1), dt.date(2021, 9, 1)), path, start, dt.date(2021, 12, 31))
    stored = sinks.replace_date_range(spark, rows(dt.date(2021, 2, 2)), path, start, end)
    assert sorted(r.appointmentdate for r in stored.collect()) == [dt.date(2021, 2, 2), dt.date(2021, 9, 1)]


@pytest.mark.parametrize("label, pr_auc", [(1, 1.0), (0, 0.0)])
def test_one_class(spark, label, pr_auc):
    scored = spark.createDataFrame([(0.2, label), (0.7, label)], "probability double, slot_noshow int")
    areas = metrics.curve_areas(metrics.score_counts(scored)).first()
    assert areas.roc_auc is None and areas.pr_auc == pr_auc and areas.no_skill == label
    bins = rates.information_value(scored.withColumn("bin", F.lit("a")), "bin").first()
    assert bins.woe is None and bins.bin_iv is None and bins.total_iv == 0


def test_no_rows_have_no_curve(spark):
    counts = metrics.score_counts(spark.createDataFrame([], "probability double, slot_noshow int"))
    assert metrics.roc_points(counts).count() == metrics.pr_points(counts).count() == 0
    assert metrics.curve_areas(counts).first().roc_auc is None


# Published geodesics in metres: two survey marks in Australia, a degree of the equator, and pairs of
# nearly and exactly opposite points.
GEODESICS = [
    ((-37.95103341666667, 144.42486788888888, -37.65282113888889, 143.92649552777777), 54972.271),
    ((0.0, 0.0, 0.0, 1.0), 111319.491),
    ((0.0, 0.0, 0.5, 179.5), 19936288.579),
    ((0.0, 0.0, 0.5, 179.7), 19944127.421),
    ((30.0, 10.0, -30.0, -170.0), 20003931.459),
    ((90.0, 5.0, -90.0, 77.0), 20003931.459),
    ((12.0, 34.0, 12.0, 34.0), 0.0),
]


def test_every_pair_of_points_has_a_distance(spark):
    pairs = [(i, *points) for i, (points, _) in enumerate(GEODESICS)] + [(-1, None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pairs, "i int, a double, b double, c double, d double")
    there, back = geodesic_metres(*map(F.col, "abcd")), geodesic_metres(*map(F.col, "cdab"))
    found = {r[0]: r[1:] for r in df.select("i", there, back).collect()}
    assert found.pop(-1) == (None, None)
    for i, (_, metres) in enumerate(GEODESICS):
        assert found[i] == pytest.approx((metres, metres), abs=0.001)


def test_distance_agrees_with_the_length_of_a_numeric_path(spark):
    """The metre length of 2,000 short steps towards the target, each measured on a local plane, is never shorter."""
    df = spark.createDataFrame([(40.7, -74.0, 34.1, -118.2), (-33.9, 151.2, 51.5, -0.1)], "a double, b double, c double, d double")
    for row in df.select("*", geodesic_metres(*map(F.col, "abcd")).alias("m")).collect():
        ends = np.radians([[row.a, row.b], [row.c, row.d]])
        p, q = [np.array([np.cos(u) * np.cos(v), np.cos(u) * np.sin(v), np.sin(u)]) for u, v in ends]
        path = p + np.linspace(0, 1, 2001)[:, None] * (q - p)
        path /= np.linalg.norm(path, axis=1)[:, None]
        lat, lon = np.arcsin(path[:, 2]), np.unwrap(np.arctan2(path[:, 1], path[:, 0]))
        e2 = WGS84_F * (2 - WGS84_F)
        w = 1 - e2 * np.sin((lat[1:] + lat[:-1]) / 2) ** 2
        north = np.diff(lat) * WGS84_A * (1 - e2) / w**1.5
        east = np.diff(lon) * WGS84_A / np.sqrt(w) * np.cos((lat[1:] + lat[:-1]) / 2)
        length = np.hypot(north, east).sum()
        assert row.m <= length + 1 and row.m == pytest.approx(length, rel=1e-4)
