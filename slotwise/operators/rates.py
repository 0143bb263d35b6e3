"""Rate profiles: unfilled-slot shares and no-show rates by dimension.

Several dimensions are profiled in one pass: each row is unpivoted into
(dimension, value) pairs, with a per-dimension inclusion rule, and a single
``groupBy(dimension, value)`` computes every rate with map-side partial
aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.config import Config
from slotwise.functions import rules as R
from slotwise.operators.joins import over_all_cores


def unfilled_rate(resolved: DataFrame, by: list[Column | str], cfg: Config) -> DataFrame:
    """``total_slots``, ``open_slots`` and their ratio per group of resolved slots."""
    flag = R.unfilled_flag(F.col("appointmentstatus"), cfg)
    return resolved.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_slots"), F.sum(flag).cast("long").alias("open_slots")
    ).withColumn("open_percentage", F.col("open_slots") / F.col("total_slots"))


def noshow_rate(df: DataFrame, by: list[Column | str]) -> DataFrame:
    """Rows, no-shows and their ratio per group; NULL is a group of its own."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("slot_noshow").cast("long").alias("noshows")
    ).withColumn("noshow_rate", F.col("noshows") / F.col("n"))


def profile(df: DataFrame, dims: dict[str, tuple[Column, Column]], measure: str) -> DataFrame:
    """Unpivot ``dims`` (name -> (value as text, inclusion test)) and aggregate once.

    ``measure`` is ``"noshow"`` (n, noshows, noshow_rate) or ``"unfilled"``
    (total_slots, open_slots, open_percentage).
    """
    entries = [
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"), keep.alias("keep"))
        for name, (value, keep) in dims.items()
    ]
    exploded = df.select("*", F.explode(F.array(*entries)).alias("_d")).where(F.col("_d.keep"))
    exploded = exploded.withColumn("dimension", F.col("_d.dimension")).withColumn("value", F.col("_d.value"))
    if measure == "noshow":
        return noshow_rate(exploded, ["dimension", "value"])
    return exploded.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("total_slots"), F.sum("_open").cast("long").alias("open_slots")
    ).withColumn("open_percentage", F.col("open_slots") / F.col("total_slots"))


def rank_within(df: DataFrame, part: list[str], rate: str, value: str) -> DataFrame:
    """Rank 1 for the lowest rate within each partition, ties by value ascending, NULL last.

    The partitions are the profiled dimensions, a handful of rows each after aggregation.
    """
    w = Window.partitionBy(*part).orderBy(F.col(rate).asc(), F.col(value).asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# ---- weight of evidence -------------------------------------------------------


def information_value(df: DataFrame, bin_col: str, label: str = "slot_noshow") -> DataFrame:
    """Per bin: rows, positives, negatives, positive rate, weight of evidence and information value.

    ``woe = ln((pos / P) / (neg / N))``, NULL when a bin lacks either class;
    ``total_iv`` sums the non-NULL bin values and repeats on every row.  The
    class totals come from the per-bin counts, a handful of rows.
    """
    bins = df.groupBy(bin_col).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col(label)).cast("long").alias("pos"),
    ).withColumn("neg", F.col("count") - F.col("pos"))
    everything = Window.partitionBy()
    p_share = F.try_divide("pos", F.sum("pos").over(everything))
    n_share = F.try_divide("neg", F.sum("neg").over(everything))
    woe = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.log(p_share / n_share))
    with_woe = bins.select(
        bin_col, "count", "pos", "neg",
        (F.col("pos") / F.col("count")).alias("pos_rate"),
        woe.alias("woe"),
        ((p_share - n_share) * woe).alias("bin_iv"),
    )
    return with_woe.withColumn("total_iv", F.coalesce(F.sum("bin_iv").over(everything), F.lit(0.0)))


# ---- supervised binning -------------------------------------------------------


def _chi_square_p(stat: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(stat, 0.0) / 2.0))


def supervised_cuts(
    df: DataFrame, x: str, label: str, min_share: float = 0.05, alpha: float = 0.05
) -> list[int]:
    """Cut points of ``x`` from recursive, significance-tested binary splits.

    The rows are first reduced to a histogram of ``x`` (one row per distinct
    value, with row and positive counts), so every later step works on that
    small table.  At each level, each current bin is split at the value that
    maximises the 2x2 chi-square statistic of ``x <= cut`` against the label,
    among cuts that leave at least ``min_share`` of all rows on both sides.  A
    split is kept when its p-value, Bonferroni-adjusted by the number of
    candidate cuts in the bin, is below ``alpha``; splitting ends when no bin has one.  Bins are right-closed:
    a cut ``c`` puts ``x <= c`` on the left.
    """
    hist = (
        df.where(F.col(x).isNotNull())
        .groupBy(F.col(x).alias("x"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("pos"))
        .cache()
    )
    totals = hist.agg(F.sum("n"), F.sum("pos")).first()
    total = totals[0] or 0
    if total == 0:
        return []
    min_rows = min_share * total
    cuts: list[int] = []
    while True:
        edges = sorted(cuts)
        binned = hist.withColumn("bin", _bin_index(F.col("x"), edges))
        w = Window.partitionBy("bin").orderBy("x")
        whole = Window.partitionBy("bin")
        stats = (
            binned.withColumn("ln", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("lp", F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("tn", F.sum("n").over(whole))
            .withColumn("tp", F.sum("pos").over(whole))
            .withColumn("rn", F.col("tn") - F.col("ln"))
            .withColumn("rp", F.col("tp") - F.col("lp"))
            .where((F.col("ln") >= min_rows) & (F.col("rn") >= min_rows))
        )
        # Pearson statistic of the 2x2 table (left/right by positive/negative).
        a, b = F.col("lp").cast("double"), (F.col("ln") - F.col("lp")).cast("double")
        c, d = F.col("rp").cast("double"), (F.col("rn") - F.col("rp")).cast("double")
        n = F.col("tn").cast("double")
        denom = (a + b) * (c + d) * (a + c) * (b + d)
        chi = F.when(denom > 0, n * (a * d - b * c) * (a * d - b * c) / denom).otherwise(F.lit(0.0))
        best = stats.withColumn("chi", chi).groupBy("bin").agg(
            F.max_by(F.struct("chi", "x"), F.struct("chi", F.negative("x"))).alias("best"),
            F.count(F.lit(1)).alias("candidates"),
        )
        new = [
            int(r["best"]["x"])
            for r in best.collect()
            if _chi_square_p(r["best"]["chi"]) * r["candidates"] < alpha
        ]
        if not new:
            break
        cuts.extend(new)
    hist.unpersist()
    return sorted(cuts)


def _bin_index(x: Column, cuts: list[int]) -> Column:
    """Index of the right-closed bin of ``x`` among sorted ``cuts``."""
    out = F.lit(len(cuts))
    for i, c in reversed(list(enumerate(cuts))):
        out = F.when(x <= F.lit(c), F.lit(i)).otherwise(out)
    return out


def bin_summary(df: DataFrame, x: str, label: str, cuts: list[int]) -> DataFrame:
    """Rows, positives and rate per right-closed bin of ``x`` given the cut points."""
    edges = sorted(cuts)
    lows = [None, *edges]
    highs = [*edges, None]
    bounds = F.array(*[
        F.struct(F.lit(i).alias("bin"), F.lit(lo).cast("long").alias("lower_exclusive"),
                 F.lit(hi).cast("long").alias("upper_inclusive"))
        for i, (lo, hi) in enumerate(zip(lows, highs))
    ])
    counted = df.where(F.col(x).isNotNull()).groupBy(_bin_index(F.col(x), edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("noshows")
    )
    spans = df.sparkSession.range(1).select(F.explode(bounds).alias("b")).select("b.*")
    return spans.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        "lower_exclusive",
        "upper_inclusive",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("noshows", F.lit(0)).alias("noshows"),
        (F.col("noshows") / F.col("n")).alias("noshow_rate"),
    )


# ---- local quadratic smoothing ------------------------------------------------


def local_quadratic_smooth(df: DataFrame, x: str, y: str, span: float = 0.75) -> DataFrame:
    """Add ``smoothed``: a tricube-weighted local quadratic fit of ``y`` on ``x`` at each row.

    Each row's neighbourhood is its ``q = floor(span * n)`` nearest rows by
    ``|x_j - x_i|`` (ties at the q-th distance included); the weights are
    ``(1 - (d / D)^3)^3`` with ``D`` the largest distance kept.  Rows with fewer
    than three positively weighted neighbours keep their ``y``.

    Meant for a series such as one row per day, whose length follows the calendar: the whole series
    travels as one broadcast array, and each row is fitted against it by itself, without a join or sort
    over pairs of rows.
    """
    rows = over_all_cores(df).checkpoint()
    points = rows.agg(F.collect_list(F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))).alias("_all"))
    here = F.col(x).cast("double")
    near = rows.crossJoin(F.broadcast(points)).withColumn(
        "_near", F.transform("_all", lambda p: F.struct((p.x - here).alias("u"), F.abs(p.x - here).alias("d"), p.y.alias("y")))
    )
    q = F.greatest(F.floor(F.lit(span) * F.size("_near")), F.lit(1)).cast("int")
    reach = near.drop("_all").withColumn("_reach", F.get(F.sort_array(F.col("_near.d")), q - 1))

    def weighted(p: Column) -> Column:
        ratio = F.when(F.col("_reach") > 0, p.d / F.col("_reach")).otherwise(F.lit(1.0))
        return F.struct(F.pow(1 - F.pow(ratio, 3), 3).alias("w"), p.u.alias("u"), p.y.alias("y"))

    inside = F.filter("_near", lambda p: p.d < F.col("_reach"))
    terms = {
        **{f"s{k}": lambda p, k=k: p.w * F.pow(p.u, k) for k in range(5)},
        **{f"t{k}": lambda p, k=k: p.w * F.pow(p.u, k) * p.y for k in range(3)},
    }
    moments = F.aggregate(
        F.col("_inside"),
        F.struct(*[F.lit(0.0).alias(name) for name in terms]),
        lambda total, p: F.struct(*[(total[name] + term(p)).alias(name) for name, term in terms.items()]),
    )
    fitted = reach.withColumn("_inside", F.transform(inside, weighted)).withColumn("_m", moments)
    s0, s1, s2, s3, s4, t0, t1, t2 = (F.col(f"_m.{name}") for name in terms)
    # Centred at x_i, the fitted value is the intercept; Cramer's rule on the 3x3 normal equations.
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fit = F.when((F.size("_inside") >= 3) & (det != 0), det0 / det)
    return fitted.select(*df.columns, F.coalesce(fit, F.col(y).cast("double")).alias("smoothed"))
