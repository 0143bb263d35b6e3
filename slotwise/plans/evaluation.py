"""Evaluation and calibration jobs on the hold-out split.

The scored rows come from a scoring function; the default is the cell-rate
stand-in score (training no-show share of the row's lead band and history
band), which needs no fitted model.  A fitted model's scored rows go through
the same functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import calibration as CB
from slotwise.operators import metrics as M
from slotwise.operators import model as MD
from slotwise.operators import sampling as SP
from slotwise.plans.features import features
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling

STAND_IN_CELLS = ["date_diff_category", "previous_noshow"]
CUTOFF = dt.date(2022, 5, 15)
THRESHOLDS = [0.2, 0.3]
SERVED_THRESHOLD = 0.3
BASELINE_SEED = 7


def split_rows(tables: Scheduling, cfg: Config, history: str = "extract") -> DataFrame:
    return MD.time_split(features(tables, cfg, history=history), cfg.as_of)


def stand_in_scores(tables: Scheduling, cfg: Config) -> tuple[DataFrame, DataFrame]:
    """(test rows, train rows), each with the stand-in ``probability``."""
    rows = split_rows(tables, cfg)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return M.cell_rate_score(train, test, STAND_IN_CELLS), M.cell_rate_score(train, train, STAND_IN_CELLS)


def _test_counts(spark: SparkSession, source: str, cfg: Config) -> DataFrame:
    test, _ = stand_in_scores(load_scheduling(spark, source), cfg)
    return M.score_counts(test)


def confusion_metrics(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Confusion counts and metrics of the stand-in score on the hold-out split at 0.2 and 0.3."""
    conf = M.confusion_at(_test_counts(spark, source, cfg), THRESHOLDS)
    return M.classification_metrics(conf)


def roc_curve(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """ROC points of the stand-in score, one per distinct score."""
    return M.roc_points(_test_counts(spark, source, cfg))


def pr_curve(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Precision-recall points of the stand-in score, one per distinct score."""
    return M.pr_points(_test_counts(spark, source, cfg))


def curve_areas(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """ROC and PR areas of the stand-in score, and the no-skill precision."""
    return M.curve_areas(_test_counts(spark, source, cfg))


def f1_threshold_sweep(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """F1 of the stand-in score on the hold-out split over the 0.05 grid, best marked."""
    return M.f1_sweep(_test_counts(spark, source, cfg))


def balanced_accuracy_threshold_sweep(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """0/1-prediction AUC of the stand-in score on the training split over the 0.05 grid, best marked."""
    _, train = stand_in_scores(load_scheduling(spark, source), cfg)
    return M.hard_auc_sweep(M.score_counts(train))


def evaluation_report(test: DataFrame, train: DataFrame, threshold: float = 0.2) -> DataFrame:
    """One row: metrics at the threshold, curve areas and the two best sweep thresholds."""
    test_counts = M.score_counts(test).checkpoint()
    metrics = M.classification_metrics(M.confusion_at(test_counts, [threshold])).drop("threshold")
    areas = M.curve_areas(test_counts)
    best_f1 = M.f1_sweep(test_counts).where("is_best = 1").select(F.col("threshold").alias("best_f1_threshold"))
    best_auc = M.hard_auc_sweep(M.score_counts(train)).where("is_best = 1").select(
        F.col("threshold").alias("best_hard_auc_threshold")
    )
    # Every input here is a single row.
    return metrics.crossJoin(areas).crossJoin(best_f1).crossJoin(best_auc)


def model_evaluation_report(
    spark: SparkSession, source: str, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """One-row evaluation of the stand-in score on the hold-out split; written as a table."""
    sinks.work_root(spark)
    test, train = stand_in_scores(load_scheduling(spark, source), cfg)
    report = evaluation_report(test, train)
    output = output or sinks.work_path(spark, "model_evaluation_report")
    sinks.write_table(report, output)
    return spark.read.parquet(output)


def random_baseline_metrics(
    spark: SparkSession, source: str, seed: int = BASELINE_SEED, cfg: Config = C.DEFAULT
) -> DataFrame:
    """Quality of seeded random predictions at the training no-show share."""
    sinks.work_root(spark)
    rows = split_rows(load_scheduling(spark, source), cfg)
    q = rows.where(F.col("split") == "train").agg(F.avg(MD.LABEL)).first()[0] or 0.0
    test = rows.where(F.col("split") == "test").withColumn(
        "probability", (SP.uniform(seed, "appointmentid") < F.lit(q)).cast("double")
    )
    counts = M.score_counts(test).checkpoint()
    f1 = M.classification_metrics(M.confusion_at(counts, [1.0])).select("f1")
    areas = M.curve_areas(counts).select("pr_auc", F.col("no_skill").alias("test_prevalence"))
    share = counts.agg(
        (F.sum(F.when(F.col("score") == 1.0, F.col("pos") + F.col("neg")).otherwise(0)) / F.sum(F.col("pos") + F.col("neg"))).alias(
            "predicted_share"
        )
    )
    # Single-row inputs.
    return (
        share.crossJoin(f1)
        .crossJoin(areas)
        .select(
            F.lit(float(q)).alias("train_prevalence"), "test_prevalence", "predicted_share", "f1", "pr_auc"
        )
    )


# ---- daily calibration ------------------------------------------------------


def scored_test(tables: Scheduling, cfg: Config, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    test, _ = stand_in_scores(tables, cfg)
    return MD.apply_threshold(test, threshold)


def daily_accuracy(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of correct predictions per matured hold-out day."""
    rows = CB.matured(scored_test(load_scheduling(spark, source), cfg), cfg.as_of)
    return CB.daily_accuracy(rows)


def daily_series(tables: Scheduling, cfg: Config) -> DataFrame:
    return CB.daily_counts(CB.matured(scored_test(tables, cfg), cfg.as_of))


def daily_noshow_counts(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Actual and predicted no-shows per matured day with at least one actual."""
    return daily_series(load_scheduling(spark, source), cfg)


def weekly_prediction_ratio(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Predicted over actual no-shows per ISO week."""
    return CB.weekly_ratio(daily_series(load_scheduling(spark, source), cfg))


def calibration_factor(
    spark: SparkSession, source: str, cutoff: dt.date = CUTOFF, cfg: Config = C.DEFAULT
) -> DataFrame:
    """Mean daily predicted/actual ratio over the four months before the cutoff."""
    return CB.calibration_factor(daily_series(load_scheduling(spark, source), cfg), cutoff)


def _stored_daily(spark: SparkSession, source: str, cfg: Config, output: str | None) -> DataFrame:
    output = output or sinks.work_path(spark, "daily_noshow_counts")
    sinks.write_table(daily_series(load_scheduling(spark, source), cfg), output)
    return spark.read.parquet(output)


def calibrated_forecast(
    spark: SparkSession, source: str, cutoff: dt.date = CUTOFF, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """Daily forecasts from the cutoff on, scaled by the calibration factor, with coverage."""
    daily = _stored_daily(spark, source, cfg, output)
    factor = CB.calibration_factor(daily, cutoff).first()["factor"]
    return CB.calibrated_forecast(daily, factor, cutoff)


def calibration_backtest(
    spark: SparkSession, source: str, cutoff: dt.date = CUTOFF, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """Learn the factor before the cutoff, scale later forecasts and report the errors (one row)."""
    daily = _stored_daily(spark, source, cfg, output)
    fit = CB.calibration_factor(daily, cutoff).first()
    errors = CB.forecast_errors(CB.calibrated_forecast(daily, fit["factor"], cutoff))
    return errors.select(
        F.lit(fit["factor"]).cast("double").alias("factor"),
        F.lit(fit["days"]).cast("long").alias("days_fit"),
        "days_test",
        "mae",
        "coverage_error",
    )
