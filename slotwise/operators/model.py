"""No-show model: split, one-hot encoding, class weights, L1 logistic fits and scoring.

The encoder is Spark ML's ``StringIndexer`` (levels sorted ascending, every
level kept) and ``OneHotEncoder`` feeding a ``VectorAssembler``; it is saved
with the fitted ``LogisticRegressionModel`` as one ``PipelineModel``, so
scoring never refits it.

The L1 objective is ``sum_i w_i * logloss_i + ||beta||_1`` with an unpenalised
intercept.  Identical (features, label) rows are first collapsed into one
row whose weight is their summed weight; the objective is unchanged and each
optimiser pass reads far fewer rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.features import FEATURE_COLUMNS

LABEL = "slot_noshow"
ROWS_PER_TASK = 20_000
#: Rows that the model is sure of keep this much curvature, so that a step stays finite.
LEAST_CURVATURE = 1e-4
SPLIT_COLUMNS = ["appointmentid", "appointmentdate", "split", LABEL] + FEATURE_COLUMNS


class UnseenLevel(ValueError):
    """A feature level met at scoring time was never seen in training."""


def complete_cases(df: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return df.na.drop(subset=cols)


def time_split(features: DataFrame, as_of: dt.date) -> DataFrame:
    """Complete rows labelled 'train' for [as_of - 18 months, as_of - 6 months), 'test' from as_of - 6 months."""
    d = F.col("appointmentdate")
    lo, mid = F.add_months(F.lit(as_of), -18), F.add_months(F.lit(as_of), -6)
    split = F.when((d >= lo) & (d < mid), F.lit("train")).when(d >= mid, F.lit("test"))
    return complete_cases(features).withColumn("split", split).where(F.col("split").isNotNull()).select(
        *SPLIT_COLUMNS
    )


def class_counts(split: DataFrame) -> DataFrame:
    """Rows per (split, label) and each one's share of its split."""
    counts = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    totals = split.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", LABEL, "rows", (F.col("rows") / F.col("_n")).alias("share")
    )


def balanced_weights(train: DataFrame) -> DataFrame:
    """Row weight ``n / (2 * n_class)`` so both classes carry equal total weight."""
    n = F.sum("_c").over(Window.partitionBy())
    per_class = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_c"))
    # Two classes at most: the weight table is two rows.
    weights = per_class.select(LABEL, (n / (2 * F.col("_c"))).alias("weight"))
    return train.join(F.broadcast(weights), LABEL)


def fit_encoder(train: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> PipelineModel:
    """Indexers (levels sorted ascending), one-hot (all levels kept) and assembler, fitted on training rows."""
    indexed = [f"{c}__idx" for c in cols]
    onehot = [f"{c}__vec" for c in cols]
    indexer = StringIndexer(inputCols=cols, outputCols=indexed, stringOrderType="alphabetAsc").fit(train)
    encoder = OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=False).fit(indexer.transform(train))
    assembler = VectorAssembler(inputCols=onehot, outputCol="features")
    return PipelineModel(stages=[indexer, encoder, assembler])


def vocabulary(spark: SparkSession, encoder: PipelineModel, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Each (column, level) of the encoder with its position in the design vector."""
    indexer = encoder.stages[0]
    rows, pos = [], 0
    for c, labels in zip(cols, indexer.labelsArray):
        for level in labels:
            rows.append((c, level, pos, f"{c}_{level}"))
            pos += 1
    return spark.createDataFrame(rows, "column_name string, level string, position int, feature string")


def allow_unseen(model: PipelineModel, allow: bool) -> PipelineModel:
    """Set how the encoder treats levels missing from training: fail, or encode them as all zeros."""
    indexer, encoder = model.stages[0], model.stages[1]
    if allow:
        indexer.setHandleInvalid("keep")
        encoder.setHandleInvalid("keep").setDropLast(True)
    else:
        indexer.setHandleInvalid("error")
        encoder.setHandleInvalid("error").setDropLast(False)
    return model


def collapse(rows: DataFrame, weight: str | None) -> DataFrame:
    """One row per distinct (features, label) with the summed weight."""
    w = F.col(weight) if weight else F.lit(1.0)
    return rows.groupBy(*FEATURE_COLUMNS, LABEL).agg(F.sum(w).cast("double").alias("weight"))


class NotConverged(RuntimeError):
    """A fit that reached its iteration limit before its tolerance."""


def _few_tasks(rows: DataFrame, count: int) -> DataFrame:
    """Rows for a fit, whose every step is a job over them: few rows need few tasks, and many no more than there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(min(count // ROWS_PER_TASK + 1, cores))


def _fit_logistic(design: DataFrame, tol: float, max_iter: int) -> LogisticRegressionModel:
    """The L1 logistic regression of rows (features, label, weight), by reweighted least squares.

    Each step fits Spark's L1 linear regression to the current quadratic approximation, in one pass over
    the rows, and goes only so far that the objective falls.  A dozen or two steps do, however many rows
    there are; gradients alone need thousands, as the levels of a feature are collinear.
    """
    design = design.withColumn("_x", vector_to_array("features")).cache()
    y, w = F.col(LABEL), F.col("weight")

    def margin(coefs: np.ndarray) -> Column:
        products = F.zip_with("_x", F.lit(coefs[:-1].tolist()), lambda x, c: x * c)
        return F.aggregate(products, F.lit(float(coefs[-1])), lambda total, x: total + x)

    def objective(coefs: np.ndarray) -> float:
        wrong = (1 - 2 * y) * F.col("_margin")
        loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
        return design.withColumn("_margin", margin(coefs)).agg(F.sum(w * loss)).first()[0] + np.abs(coefs[:-1]).sum()

    coefs = np.zeros(len(design.first()["_x"]) + 1)
    reached = objective(coefs)
    for _ in range(max_iter):
        chance = 1 / (1 + F.exp(-F.col("_margin")))
        curved = design.withColumn("_margin", margin(coefs)).select("features", "_margin", (y - chance).alias("_left"), F.greatest(chance * (1 - chance), F.lit(LEAST_CURVATURE)).alias("_curve"), "weight")
        curved = curved.select("features", (F.col("_margin") + F.col("_left") / F.col("_curve")).alias("target"), (w * F.col("_curve")).alias("weight"))
        total = curved.agg(F.sum("weight")).first()[0]
        step = LinearRegression(
            labelCol="target", weightCol="weight", solver="normal", elasticNetParam=1.0, regParam=1.0 / total,
            standardization=False, tol=1e-12, maxIter=10_000,
        ).fit(curved)
        change, before = np.r_[step.coefficients.toArray(), step.intercept] - coefs, reached
        reached = objective(coefs + change)
        while reached > before and np.abs(change).max() > 1e-9:
            change /= 2
            reached = objective(coefs + change)
        if reached <= before:
            coefs = coefs + change
        if before - reached <= tol * before:
            break
    else:
        raise NotConverged(f"no convergence within {max_iter} steps at tolerance {tol}")
    model = _model_of(coefs, design)
    design.unpersist()
    return model


def _model_of(coefs: np.ndarray, design: DataFrame) -> LogisticRegressionModel:
    """Spark's model with these coefficients and the intercept at their end: the only one within its bounds."""
    slopes, intercept = Matrices.dense(1, len(coefs) - 1, coefs[:-1].tolist()), Vectors.dense(coefs[-1:])
    return LogisticRegression(
        labelCol=LABEL, weightCol="weight", family="binomial", standardization=False, maxIter=1,
        lowerBoundsOnCoefficients=slopes, upperBoundsOnCoefficients=slopes,
        lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept,
    ).fit(design)


def fit_weighted(train: DataFrame, tol: float = 1e-6, max_iter: int = 100) -> PipelineModel:
    """Class-weighted L1 logistic regression on the training split, saved with its encoder.

    The fit ends when a step lowers the objective by a share of less than ``tol``;
    reaching ``max_iter`` steps first raises ``NotConverged``.
    """
    encoder = fit_encoder(train)
    collapsed = collapse(balanced_weights(train), "weight").cache()
    patterns = collapsed.count()
    design = encoder.transform(_few_tasks(collapsed, patterns).withColumn(LABEL, F.col(LABEL).cast("double")))
    lr = _fit_logistic(design, tol, max_iter)
    collapsed.unpersist()
    return PipelineModel(stages=[*encoder.stages, lr])


def fit_on_vectors(
    encoder: PipelineModel, rows: DataFrame, tol: float = 1e-6, max_iter: int = 100
) -> PipelineModel:
    """L1 fit on design rows given as ``x`` arrays (e.g. after resampling), with the encoder attached.

    Every row counts the same; equal rows are collapsed into one that weighs as much as they do.
    """
    collapsed = rows.groupBy("x", LABEL).agg(F.count(F.lit(1)).cast("double").alias("weight")).cache()
    patterns = collapsed.count()
    design = _few_tasks(collapsed, patterns).select(
        array_to_vector(F.col("x")).alias("features"), F.col(LABEL).cast("double").alias(LABEL), "weight"
    )
    lr = _fit_logistic(design, tol, max_iter)
    collapsed.unpersist()
    return PipelineModel(stages=[*encoder.stages, lr])


def predict_proba(model: PipelineModel, rows: DataFrame, allow: bool = False) -> DataFrame:
    """Add ``probability`` of class 1 from a saved pipeline."""
    allow_unseen(model, allow)
    if allow:
        # An unseen level gets the indexer's extra index, which the encoder (dropLast with
        # "keep") encodes as all zeros.  The indexer's metadata counts that extra level, so it
        # is cleared for the encoder to use the sizes it was fitted with.
        indexer = model.stages[0]
        outputs = set(indexer.getOutputCols())
        indexed = indexer.transform(rows)
        plain = indexed.select(
            *[F.col(c).alias(c, metadata={}) if c in outputs else F.col(c) for c in indexed.columns]
        )
        scored = PipelineModel(stages=model.stages[1:]).transform(plain)
    else:
        scored = model.transform(rows)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "prediction", *[c for c in scored.columns if c.endswith(("__idx", "__vec"))]
    )


def predict_where_complete(model: PipelineModel, rows: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``predict_proba`` for rows with every feature; the others stay, with a NULL probability.

    The encoder takes no NULL, so missing features pass through it as a level that training never saw.
    """
    given = rows.withColumn("_given", F.struct(*cols))
    scored = predict_proba(model, given.na.fill("", cols), allow=True)
    known = reduce(Column.__and__, [F.col(f"_given.{c}").isNotNull() for c in cols])
    return scored.withColumns(
        {"probability": F.when(known, F.col("probability")), **{c: F.col(f"_given.{c}") for c in cols}}
    ).drop("_given")


def apply_threshold(df: DataFrame, threshold: float) -> DataFrame:
    """1 when the probability reaches the threshold (``>=``), else 0."""
    return df.withColumn("prediction", (F.col("probability") >= threshold).cast("int"))


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per encoded level (``column_level``) plus ``intercept``, with its coefficient."""
    vocab = vocabulary(spark, model).select("position", "feature")
    lr = model.stages[-1]
    coefs = [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray())]
    coef_df = spark.createDataFrame(coefs, "position int, coef double")
    rows = vocab.join(coef_df, "position").select("feature", "coef")
    return rows.unionByName(spark.createDataFrame([("intercept", float(lr.intercept))], "feature string, coef double"))


def one_hot_positions(rows: DataFrame, vocab: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace each feature column by its level's position in the design vector (broadcast vocabulary)."""
    # The vocabulary holds one row per training level, a bounded lookup.
    v = F.broadcast(vocab.select("column_name", "level", "position"))
    out = rows
    for c in cols:
        out = out.join(
            v.where(F.col("column_name") == c).select(F.col("level").alias(c), F.col("position").alias(f"{c}__pos")),
            c,
            "left",
        )
    return out


def dense_one_hot(positions: list[str], size: int) -> "F.Column":
    """A 0/1 array of length ``size`` with ones at the given position columns."""
    pos = F.array(*[F.col(p) for p in positions])
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.array_contains(pos, i).cast("double"))
