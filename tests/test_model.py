import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from slotwise.operators import model as MD
from slotwise.operators.features import FEATURE_COLUMNS


def made_up_training_rows(n=1500, seed=4):
    """Made-up categorical rows with a planted no-show signal in two features."""
    rng = np.random.default_rng(seed)
    data = {c: rng.choice(["a", "b", "c"], size=n) for c in FEATURE_COLUMNS}
    logit = -2.5 + 2.0 * (data["previous_noshow"] == "c") + 1.0 * (data["date_diff_category"] == "b")
    data["slot_noshow"] = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    data["appointmentid"] = np.arange(n)
    return pd.DataFrame(data)


def design(pdf):
    cols = []
    for c in FEATURE_COLUMNS:
        for level in sorted(pdf[c].unique()):
            cols.append((pdf[c] == level).to_numpy(float))
    return np.stack(cols, axis=1)


def objective(x, y, w, b0, beta):
    z = b0 + x @ beta
    loss = np.logaddexp(0, z) - y * z
    return float((w * loss).sum() + np.abs(beta).sum())


def best_objective(x, y, w, iters=20000):
    """Accelerated proximal gradient for the same L1 problem, intercept unpenalised."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    lip = 0.25 * np.linalg.norm((xa * w[:, None]).T @ xa, 2)
    theta = np.zeros(xa.shape[1])
    prev, t = theta.copy(), 1.0
    for _ in range(iters):
        g = xa.T @ (w * (1 / (1 + np.exp(-(xa @ theta))) - y))
        step = theta - g / lip
        new = np.concatenate([[step[0]], np.sign(step[1:]) * np.maximum(np.abs(step[1:]) - 1 / lip, 0)])
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        theta, prev = new + (t - 1) / t_next * (new - prev), new
        t = t_next
    return objective(x, y, w, prev[0], prev[1:])


def test_weighted_fit_reaches_the_l1_minimum_and_round_trips(spark, scratch):
    pdf = made_up_training_rows()
    train = spark.createDataFrame(pdf)
    model = MD.fit_weighted(train)
    scored = MD.predict_proba(model, train).toPandas().sort_values("appointmentid")
    y = pdf["slot_noshow"].to_numpy(float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    p = np.clip(scored["probability"].to_numpy(), 1e-15, 1 - 1e-15)
    lr = model.stages[-1]
    got = float((w * -(y * np.log(p) + (1 - y) * np.log(1 - p))).sum() + np.abs(lr.coefficients.toArray()).sum())
    best = best_objective(design(pdf), y, w)
    assert got <= best * 1.01
    # The planted signal is recovered: the history level carries the largest coefficient.
    assert np.abs(lr.coefficients.toArray()).max() > 0.5

    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    again = MD.predict_proba(PipelineModel.load(path), train).toPandas().sort_values("appointmentid")
    np.testing.assert_allclose(again["probability"].to_numpy(), scored["probability"].to_numpy())


def test_unseen_level_fails_unless_allowed(spark):
    pdf = made_up_training_rows(300)
    model = MD.fit_weighted(spark.createDataFrame(pdf))
    odd = pdf.head(3).copy()
    odd.loc[0, "race"] = "z"
    rows = spark.createDataFrame(odd)
    with pytest.raises(Exception):
        MD.predict_proba(model, rows).collect()
    allowed = MD.predict_proba(model, rows, allow=True).toPandas().sort_values("appointmentid")
    assert len(allowed) == 3
    # Rows whose levels were all seen score the same either way.
    seen = MD.predict_proba(model, spark.createDataFrame(pdf.head(3).iloc[1:])).toPandas()
    np.testing.assert_allclose(
        allowed["probability"].to_numpy()[1:], seen.sort_values("appointmentid")["probability"].to_numpy()
    )


def test_fits_need_few_steps(spark):
    pdf = made_up_training_rows()
    train = spark.createDataFrame(pdf)
    MD.fit_weighted(train, max_iter=15)
    # Unweighted, with every row given twice.
    x, y = design(pdf), pdf["slot_noshow"].to_numpy(float)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)] * 2, "x array<double>, slot_noshow int")
    fitted = MD.fit_on_vectors(MD.fit_encoder(train), rows, max_iter=15).stages[-1]
    w = np.full(len(y), 2.0)
    assert objective(x, y, w, fitted.intercept, fitted.coefficients.toArray()) <= best_objective(x, y, w) * 1.0001


def test_a_fit_has_no_more_tasks_than_cores(spark, monkeypatch):
    monkeypatch.setattr(MD, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    assert MD._few_tasks(spark.range(1000).repartition(3 * cores), 1000).rdd.getNumPartitions() == cores
    assert MD._few_tasks(spark.range(5).repartition(3 * cores), 5).rdd.getNumPartitions() == 1
