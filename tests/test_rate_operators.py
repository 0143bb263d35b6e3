import math

import numpy as np
import pandas as pd
import pytest

from slotwise.operators import rates as RT


def brute_loess(x, y, span=0.75):
    n = len(x)
    q = math.floor(span * n)
    out = []
    for i in range(n):
        d = np.abs(x - x[i])
        dmax = np.sort(d)[q - 1]
        keep = d <= dmax
        w = np.where(dmax > 0, (1 - (d / dmax) ** 3) ** 3, 0.0) * keep
        if (w > 0).sum() < 3:
            out.append(y[i])
            continue
        u = x - x[i]
        design = np.stack([np.ones(n), u, u * u], axis=1)
        wd = design * w[:, None]
        beta = np.linalg.solve(design.T @ wd, wd.T @ y)
        out.append(beta[0])
    return np.array(out)


def test_smoothing_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Irregular gaps, as a day series with missing days has.
    x = np.cumsum(rng.integers(1, 4, size=60)).astype(float)
    y = rng.random(60)
    df = spark.createDataFrame(pd.DataFrame({"x": x.astype(int), "y": y}))
    got = RT.local_quadratic_smooth(df, "x", "y").orderBy("x").toPandas()
    np.testing.assert_allclose(got["smoothed"].to_numpy(), brute_loess(x, y), rtol=1e-7, atol=1e-9)


def test_smoothing_laws(spark):
    x = np.arange(0, 40, 2)
    const = spark.createDataFrame(pd.DataFrame({"x": x, "y": np.full(len(x), 0.25)}))
    got = RT.local_quadratic_smooth(const, "x", "y").toPandas()
    np.testing.assert_allclose(got["smoothed"], 0.25)
    line = spark.createDataFrame(pd.DataFrame({"x": x, "y": 0.5 + 0.01 * x}))
    got = RT.local_quadratic_smooth(line, "x", "y").orderBy("x").toPandas()
    np.testing.assert_allclose(got["smoothed"], 0.5 + 0.01 * x, rtol=1e-9)


def test_smoothing_tiny_series_keeps_values(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [1, 5], "y": [0.1, 0.9]}))
    got = RT.local_quadratic_smooth(df, "x", "y").orderBy("x").toPandas()
    np.testing.assert_allclose(got["smoothed"], [0.1, 0.9])


def test_information_value_matches_pandas(spark):
    rows = [("a", 1)] * 3 + [("a", 0)] * 7 + [("b", 1)] * 1 + [("b", 0)] * 9 + [("c", 0)] * 5 + [(None, 1)] * 2
    df = spark.createDataFrame(rows, "band string, slot_noshow int")
    got = RT.information_value(df, "band").toPandas().set_index("band")
    p, n = 6, 21
    total = 0.0
    for band, pos, neg in [("a", 3, 7), ("b", 1, 9)]:
        woe = math.log((pos / p) / (neg / n))
        assert got.loc[band, "woe"] == pytest.approx(woe)
        assert got.loc[band, "bin_iv"] == pytest.approx((pos / p - neg / n) * woe)
        total += (pos / p - neg / n) * woe
    assert pd.isna(got.loc["c", "woe"]) and pd.isna(got.loc["c", "bin_iv"])
    assert got["total_iv"].tolist() == pytest.approx([total] * len(got))
    assert got.loc["a", "pos_rate"] == pytest.approx(0.3)


def test_supervised_cuts_find_planted_step(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 100, size=4000)
    y = (rng.random(4000) < np.where(x <= 30, 0.05, 0.4)).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    cuts = RT.supervised_cuts(df, "x", "y", min_share=0.05)
    assert 30 in cuts
    summary = RT.bin_summary(df, "x", "y", cuts).toPandas()
    assert summary["n"].sum() == 4000
    assert (summary["n"] >= 0.05 * 4000).all()


def test_supervised_cuts_no_signal(spark):
    rng = np.random.default_rng(11)
    df = spark.createDataFrame(pd.DataFrame({"x": rng.integers(0, 50, 500), "y": np.zeros(500, dtype=int)}))
    assert RT.supervised_cuts(df, "x", "y") == []
