"""Whitening and hard negatives against numpy versions over all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import hard_negatives as H
from slotwise.llm import whitening as Z


def table(spark, vectors, schema="id long, x array<long>, whitened string"):
    return spark.createDataFrame([(i, [int(e) for e in v], "clash") for i, v in enumerate(vectors)], schema)


def test_components_agree_with_eigenvectors(spark):
    random = np.random.default_rng(3)
    x = np.floor(random.standard_normal((300, 9)) @ random.standard_normal((9, 9)) * 100)
    rows = table(spark, [*x, *x[:50]])
    model = Z.fit_components(rows, "x")
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 300 and (model.sums == x.sum(axis=0)).all()
    assert model.variances == pytest.approx(values[::-1][:4]) and model.total == pytest.approx(values.sum())
    assert np.abs(np.diag(model.directions.T @ vectors[:, ::-1][:, :4])) == pytest.approx(np.ones(4))
    assert model.identity_error < 1e-12
    white = np.array([r.whitened for r in Z.whiten(rows, "x", model).orderBy("id").collect()])[:300]
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9) and white.mean(axis=0) == pytest.approx(np.zeros(4), abs=1e-9)


def test_equal_variances_are_all_found(spark):
    # The corners of a cross: every direction has the same variance, so the first one leads nowhere else.
    model = Z.fit_components(table(spark, [*np.eye(5) * 10, *np.eye(5) * -10]), "x")
    assert model.variances == pytest.approx([20.0] * 4)
    assert model.directions.T @ model.directions == pytest.approx(np.eye(4))


@pytest.mark.parametrize("vectors, found", [([], 0), ([[1, 2]], 0), ([[1, 2]] * 3, 0), ([[1, 2], [3, 2]], 1), ([[1, 2, 0], [3, 1], []], 2)])
def test_few_vectors_have_few_components(spark, vectors, found):
    rows = table(spark, vectors)
    model = Z.fit_components(rows, "x")
    assert len(model.variances) == found
    assert {len(r.whitened) for r in Z.whiten(rows, "x", model).collect()} <= {found}


def test_null_vectors_stay_null(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, None), (3, [3, 4])], "id int, x array<long>")
    white = Z.whiten(rows, "x", Z.fit_components(rows.dropna(), "x")).collect()
    assert {r.id: r.whitened is None for r in white} == {1: False, 2: True, 3: False}


def test_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([([1.0, -0.001],), (None,), ([1.0, None],), ([nan],), ([inf],), ([-inf],), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(Z.usable(F.col("v"))).collect()] == [True, False, False, False, False, False, True]
    assert rows.select(Z.whole_entries(F.col("v"))).first()[0] == [256, -1]


def all_pairs(ids, labels, x, anchors, share=80):
    """Every result of the miner, from all scores of each anchor."""
    found = set()
    for a in anchors:
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            below = [i for i in order if labels[i] != labels[a] and share * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(ids[a], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(below[:5])}
    return {tuple(int(v) for v in row) for row in found}


@pytest.mark.parametrize("spread, passes", [(0.05, 1), (1.0, 3)])
def test_hard_negatives_agree_with_all_pairs(spark, monkeypatch, spread, passes):
    """Groups close together, with copies and ties, and vectors everywhere; also with a small sample and several slices."""
    monkeypatch.setattr(H, "SAMPLE", 300)
    monkeypatch.setattr(H, "QUERIES", -(-40 // passes))
    random = np.random.default_rng(1)
    centres = random.standard_normal((12, 6))
    x = np.floor((centres[random.integers(0, 12, 800)] + spread * random.standard_normal((800, 6))) * 50).astype(int)
    x[100:300] = x[100]
    labels, ids = random.integers(0, 4, 800), np.arange(800) * 5
    rows = spark.createDataFrame([(int(i), int(l), v.tolist(), "more") for i, l, v in zip(ids, labels, x)], "id long, label int, x array<int>, rank string")
    odd = spark.createDataFrame([(None, 1, [1], ""), (1, None, [1], ""), (2, 1, None, "")], rows.schema)
    got = H.mine_hard_negatives(rows.union(odd), F.col("id") % 100 == 0).collect()
    want = all_pairs(ids, labels, x, np.flatnonzero(ids % 100 == 0))
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_far_leaves_go_unread(spark, scratch_path):
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 8))
    x = np.round((centres / np.linalg.norm(centres, axis=1)[:, None])[np.repeat(np.arange(40), 25)] * 1000 + random.standard_normal((1000, 8)))
    norm = np.einsum("ij,ij->i", x, x).max()
    rows = spark.createDataFrame([(i, 0, v.astype(int).tolist(), False) for i, v in enumerate(x)], "id long, label int, x array<long>, anchor boolean")
    tree = H.plant(rows, H.lengthened(x, norm), norm, 8, scratch_path + "/leaves")
    score = x @ x[0]
    search = H.Search(np.array([0]), np.array([0]), x[:1], np.array([[0.99 * score[0]]]), np.array([[np.inf]]), True)
    needed = H.needed_leaves(tree, search)[0]
    leaf = {r.id: r.leaf for r in spark.read.parquet(scratch_path + "/leaves").collect()}
    assert needed[[leaf[i] for i in np.flatnonzero(score >= 0.99 * score[0])]].all()
    assert sum(needed[leaf[i]] for i in range(1000)) < 300


@pytest.mark.parametrize("rows", [[], [(100, 1, [1, 2])], [(100, 1, [1, 2]), (100, 1, [1, 2]), (3, 2, [0, 0])], [(0, 1, [0, 0]), (1, 1, [0, 0]), (2, 2, [0, 0])]])
def test_few_rows(spark, rows):
    found = H.mine_hard_negatives(spark.createDataFrame(rows, "id long, label int, x array<long>"), F.col("id") % 100 == 0).collect()
    # Only the last table has a positive for its anchor; all scores are 0 there.
    assert [tuple(r) for r in found] == ([(0, 1, 1, 2, 0, 0)] if len(rows) == 3 and rows[0][0] == 0 else [])
