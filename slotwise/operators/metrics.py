"""Evaluation of a no-show score: confusion counts, metrics, curves, areas and threshold sweeps.

Every metric starts from one aggregate by (score, label), so later steps work
on distinct scores rather than rows.  Curves need running totals over scores
in descending order; :func:`running_totals` computes them without a
single-partition window: scores are cut into ranges at approximate
quantiles, each range is summed within its own partition, and per-range
offsets (one row per range) are added back.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "slot_noshow"
SWEEP_GRID = [i / 20 for i in range(20)]
RANGES = 64


def score_counts(scored: DataFrame, score: str = "probability") -> DataFrame:
    """One row per distinct score: ``pos`` and ``neg`` row counts."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(LABEL) == 0, 1)).alias("neg"),
    )


def running_totals(counts: DataFrame, cols: list[str] = ["pos", "neg"]) -> DataFrame:
    """Add ``cum_<col>``: totals over all scores greater than or equal to each row's score."""
    splits = sorted(set(counts.approxQuantile("score", [i / RANGES for i in range(1, RANGES)], 0.001)))
    # Without any score there is no quantile, but the ranges need one inner bound.
    splits = [float("-inf"), *([s for s in splits if s == s] or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="keep").transform(counts)
    within = Window.partitionBy("_range").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per_range = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    # One row per score range: the offset of a range is the total of all higher ranges.
    higher = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(higher), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    out = ranged.join(F.broadcast(offsets), "_range")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_range", *[f"_o_{c}" for c in cols])


def _div0(num: Column, den: Column) -> Column:
    """Ratio with a zero denominator giving 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_at(counts: DataFrame, thresholds: list[float]) -> DataFrame:
    """tn, fp, fn, tp per threshold (prediction 1 when score >= threshold), from distinct-score counts."""
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    hit = F.col("score") >= F.col("threshold")
    return counts.select("*", grid).groupBy("threshold").agg(
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, recall, precision, F1 and the 0/1-prediction AUC (balanced accuracy)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    recall = _div0(tp, tp + fn)
    precision = _div0(tp, tp + fp)
    return confusion.select(
        "*",
        _div0(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        recall.alias("recall"),
        precision.alias("precision"),
        _div0(2 * precision * recall, precision + recall).alias("f1"),
        ((recall + _div0(tn, tn + fp)) / 2).alias("hard_auc"),
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """(score, fpr, tpr) for every distinct score, predicting 1 at or above it."""
    cum = running_totals(counts)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return cum.join(F.broadcast(totals)).select(
        "score",
        _div0(F.col("cum_neg"), F.col("_N")).alias("fpr"),
        _div0(F.col("cum_pos"), F.col("_P")).alias("tpr"),
    )


def pr_points(counts: DataFrame) -> DataFrame:
    """(score, recall, precision) for every distinct score, predicting 1 at or above it."""
    cum = running_totals(counts)
    totals = counts.agg(F.sum("pos").alias("_P"))
    return cum.join(F.broadcast(totals)).select(
        "score",
        _div0(F.col("cum_pos"), F.col("_P")).alias("recall"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
    )


def curve_areas(counts: DataFrame) -> DataFrame:
    """Trapezoid areas under the ROC curve (from (0, 0)) and the PR curve (from (recall 0, precision 1)).

    Each point's predecessor in descending-score order has the running totals
    minus the point's own counts, so both areas are plain aggregates.
    """
    cum = running_totals(counts)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    c = cum.join(F.broadcast(totals))
    P, N = F.col("_P").cast("double"), F.col("_N").cast("double")
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    roc_step = F.try_divide((fp - fp0) * (tp + tp0), 2 * N * P)
    rec, rec0 = _div0(tp, P), _div0(tp0, P)
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    pr_step = (rec - rec0) * (prec + prec0) / 2
    return c.agg(
        F.when((F.first("_P") > 0) & (F.first("_N") > 0), F.sum(roc_step)).alias("roc_auc"),
        F.sum(pr_step).alias("pr_auc"),
        F.try_divide(F.first("_P"), F.first("_P") + F.first("_N")).alias("no_skill"),
    )


def mark_best(df: DataFrame, metric: str) -> DataFrame:
    """``is_best`` 1 on the row with the greatest metric, the lowest threshold among ties."""
    # A sweep has one row per grid threshold, twenty rows.
    w = Window.orderBy(F.col(metric).desc(), F.col("threshold").asc())
    return df.withColumn("is_best", (F.row_number().over(w) == 1).cast("int"))


def f1_sweep(counts: DataFrame) -> DataFrame:
    conf = confusion_at(counts, SWEEP_GRID)
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(
        2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))
    )
    return mark_best(conf.select("threshold", "tp", "fp", "fn", f1.alias("f1")), "f1")


def hard_auc_sweep(counts: DataFrame) -> DataFrame:
    conf = confusion_at(counts, SWEEP_GRID)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    hard = (_div0(tp, tp + fn) + _div0(tn, tn + fp)) / 2
    return mark_best(conf.select("threshold", "tn", "fp", "fn", "tp", hard.alias("hard_auc")), "hard_auc")


def cell_rate_score(train: DataFrame, rows: DataFrame, cells: list[str]) -> DataFrame:
    """Stand-in score: the training no-show share of the row's cell, 0 for a cell without training rows."""
    # Cells are combinations of banded features, a bounded table.
    rates = train.groupBy(*cells).agg(F.avg(LABEL).alias("_p"))
    return rows.join(F.broadcast(rates), cells, "left").withColumn(
        "probability", F.coalesce(F.col("_p"), F.lit(0.0))
    ).drop("_p")


def errors_by_group(scored: DataFrame, features: list[str], label: str = "slot_noshow") -> DataFrame:
    """Confusion counts, recall, false-positive rate and precision for every value of the features.

    Each row counts once per feature, in one aggregate over (feature, value).  A rate without rows to
    base it on is NULL, not 0.
    """
    long = scored.select(label, "prediction", *features).unpivot(
        [label, "prediction"], features, "feature", "value"
    )
    y, p = F.col(label) == 1, F.col("prediction") == 1
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y).alias("noshows"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )
