"""Rate reports: unfilled-slot shares and no-show rate profiles of the training cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import features as FT
from slotwise.operators import geo as G
from slotwise.functions.rules import distance_band, history_band, unfilled_flag
from slotwise.operators import rates as RT
from slotwise.plans.geo import slot_distances
from slotwise.plans.slots import FULL_START, TRAIN_END
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling, load_zip_centroids

MIN_DEPARTMENT_SLOTS = 100
UNFILLED = ["total_slots", "open_slots", "open_percentage"]
RATE = ["n", "noshows", "noshow_rate"]


# ---- unfilled-slot shares ---------------------------------------------------


def _resolved(spark: SparkSession, source: str, cfg: Config) -> DataFrame:
    return FT.resolved_extract(load_scheduling(spark, source), cfg, FULL_START, TRAIN_END)


def unfilled_rate_daily(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of resolved slots left unused, per visit date."""
    return RT.unfilled_rate(_resolved(spark, source, cfg), ["appointmentdate"], cfg)


def unfilled_rate_monthly(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of resolved slots left unused, per calendar month of each year."""
    d = F.col("appointmentdate")
    return RT.unfilled_rate(
        _resolved(spark, source, cfg), [F.year(d).alias("year"), F.month(d).alias("month")], cfg
    )


def unfilled_rate_hourly(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of resolved slots left unused, per start hour."""
    hour = (F.col("start_minute") / 60).cast("int").alias("hour")
    return RT.unfilled_rate(_resolved(spark, source, cfg), [hour], cfg)


def unfilled_rate_specialty(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of resolved slots left unused, per specialty text as given."""
    return RT.unfilled_rate(_resolved(spark, source, cfg), ["specialty"], cfg)


def unfilled_rate_department(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Share of resolved slots left unused, per clean department with more than 100 slots."""
    rates = RT.unfilled_rate(_resolved(spark, source, cfg), ["department_clean"], cfg)
    return rates.where(F.col("total_slots") > MIN_DEPARTMENT_SLOTS)


def unfilled_rate_report(
    spark: SparkSession, source: str, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """All unfilled-slot shares in one long table, from one aggregate over the resolved slots."""
    resolved = _resolved(spark, source, cfg).withColumn(
        "_open", unfilled_flag(F.col("appointmentstatus"), cfg)
    )
    d = F.col("appointmentdate")
    yes = F.lit(True)
    dims = {
        "date": (F.date_format(d, "yyyy-MM-dd"), yes),
        "month": (F.date_format(d, "yyyy-MM"), yes),
        "hour": ((F.col("start_minute") / 60).cast("int"), yes),
        "specialty": (F.col("specialty"), yes),
        "department": (F.col("department_clean"), yes),
    }
    long = RT.profile(resolved, dims, "unfilled").withColumnRenamed("value", "group_value")
    long = long.where((F.col("dimension") != "department") | (F.col("total_slots") > MIN_DEPARTMENT_SLOTS))
    output = output or sinks.work_path(spark, "unfilled_rate_report")
    sinks.write_table(long.select("dimension", "group_value", *UNFILLED), output)
    return spark.read.parquet(output)


# ---- no-show rates ----------------------------------------------------------


def cohort(tables: Scheduling, cfg: Config, specialty: str | None = "") -> DataFrame:
    """Training-range feature rows with the raw measures the profiles need."""
    return FT.noshow_features(tables, cfg, FULL_START, TRAIN_END, specialty)


def _cohort(spark: SparkSession, source: str, cfg: Config, specialty: str | None = "") -> DataFrame:
    return cohort(load_scheduling(spark, source), cfg, specialty)


def _ranked(df: DataFrame, key: str) -> DataFrame:
    return RT.rank_within(df.withColumn("_all", F.lit(1)), ["_all"], "noshow_rate", key).drop("_all")


def noshow_rate_weekday(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by weekday, ranked from lowest rate."""
    return _ranked(RT.noshow_rate(_cohort(spark, source, cfg), ["dayofweek"]), "dayofweek")


def noshow_rate_month(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by calendar month, with the month number for calendar order."""
    df = _cohort(spark, source, cfg)
    return RT.noshow_rate(df, ["month", F.month("appointmentdate").alias("month_number")]).select(
        "month", F.col("month_number").cast("int").alias("month_number"), *RATE
    )


def noshow_rate_hour(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by start hour."""
    return RT.noshow_rate(_cohort(spark, source, cfg), ["hour"])


PATIENT_ATTRIBUTES = ["sex", "language", "ethnicity", "race", "maritalstatus", "smsoptin"]


def _patient_dims() -> dict[str, tuple[Column, Column]]:
    in_2021 = F.year("appointmentdate") == 2021
    dims = {"age_category": (F.col("age_category"), in_2021)}
    dims.update({a: (F.col(a), F.lit(True)) for a in PATIENT_ATTRIBUTES})
    return dims


def noshow_rate_patient_attributes(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by each patient attribute (age band over 2021 only), one aggregate."""
    long = RT.profile(_cohort(spark, source, cfg), _patient_dims(), "noshow")
    return long.select(F.col("dimension").alias("feature"), "value", *RATE)


def noshow_rate_specialty(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by specialty over attended or cancelled slots of every specialty, ranked."""
    return _ranked(RT.noshow_rate(_cohort(spark, source, cfg, None), ["specialty"]), "specialty")


def noshow_rate_history_band(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by the patient's no-show history band."""
    return RT.noshow_rate(_cohort(spark, source, cfg), ["previous_noshow"])


def prior_noshow_history_rate(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by the patient's earlier no-shows, beside the rate by the served model's history band.

    The served band counts the row's own no-show, so its rates look far more telling than a forecast
    can be.  Each row gives one entry for either band, and one aggregate counts both.
    """
    tables = load_scheduling(spark, source)
    earlier = FT.prior_noshow_counts(FT.resolved_extract(tables, cfg, FULL_START, TRAIN_END))
    rows = cohort(tables, cfg).select("appointmentid", "previous_noshow", "slot_noshow").join(
        earlier.select("appointmentid", "prior_noshows"), "appointmentid", "left"
    )
    prior = history_band(F.coalesce(F.col("prior_noshows"), F.lit(0)))
    bands = F.array(
        F.struct(prior.alias("band"), F.lit(False).alias("served")),
        F.struct(F.col("previous_noshow").alias("band"), F.lit(True).alias("served")),
    )
    long = rows.select("slot_noshow", F.inline(bands))
    own, served = ~F.col("served"), F.col("served")

    def missed(side: Column) -> Column:
        return F.sum(F.when(side, F.col("slot_noshow")).otherwise(0)).cast("long")

    counts = long.groupBy("band").agg(
        F.count_if(own).alias("n"),
        missed(own).alias("noshows"),
        F.count_if(served).alias("served_n"),
        missed(served).alias("served_noshows"),
    )
    return counts.select(
        "band",
        "n",
        "noshows",
        F.try_divide("noshows", "n").alias("noshow_rate"),
        "served_n",
        "served_noshows",
        F.try_divide("served_noshows", "served_n").alias("served_rate"),
    )


def _lead_ok() -> Column:
    return F.col("date_diff").between(0, 364)


def noshow_rate_lead_days(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate for each lead time from 0 to 364 days."""
    return RT.noshow_rate(_cohort(spark, source, cfg).where(_lead_ok()), ["date_diff"])


def noshow_rate_lead_band(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate by lead-time band."""
    return RT.noshow_rate(_cohort(spark, source, cfg), ["date_diff_category"])


def _with_distance(tables: Scheduling, centroids: DataFrame, rows: DataFrame, cfg: Config) -> DataFrame:
    """Add imputed travel miles; the imputation mean runs over every resolved slot of the range."""
    mean = slot_distances(tables, centroids, cfg).agg(F.avg("dist_miles")).first()[0]
    located = G.add_distance(rows, centroids)
    return located.withColumn("distance_miles", F.coalesce(F.col("dist_miles"), F.lit(mean).cast("double")))


def _distance_keep() -> Column:
    return (F.year("appointmentdate") == 2021) & (F.col("distance_miles") <= 100)


def noshow_rate_distance_band(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """No-show rate of the 2021 cohort by right-closed travel-distance band up to 100 miles."""
    tables = load_scheduling(spark, source)
    rows = _with_distance(tables, load_zip_centroids(spark, source), cohort(tables, cfg), cfg)
    rows = rows.where(_distance_keep()).withColumn("distance_band", distance_band(F.col("distance_miles")))
    return RT.noshow_rate(rows, ["distance_band"])


def feature_profile_report(
    spark: SparkSession, source: str, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """Every no-show profile in one long, ranked table, from one aggregate over the cohort.

    The cohort is built once over all specialties; each dimension carries its
    own inclusion rule (model specialty only, 2021 only, lead days in range,
    distance up to 100 miles).
    """
    tables = load_scheduling(spark, source)
    rows = _with_distance(tables, load_zip_centroids(spark, source), cohort(tables, cfg, None), cfg)
    model = F.col("specialty") == cfg.model_specialty
    yes = F.lit(True)
    dims = {
        "dayofweek": (F.col("dayofweek"), model),
        "month": (F.col("month"), model),
        "hour": (F.col("hour"), model),
        "specialty": (F.col("specialty"), yes),
    }
    dims.update({k: (v, keep & model) for k, (v, keep) in _patient_dims().items()})
    dims.update(
        {
            "previous_noshow": (F.col("previous_noshow"), model),
            "date_diff": (F.col("date_diff"), model & F.coalesce(_lead_ok(), F.lit(False))),
            "date_diff_category": (F.col("date_diff_category"), model),
            "distance_band": (
                distance_band(F.col("distance_miles")),
                model & F.coalesce(_distance_keep(), F.lit(False)),
            ),
        }
    )
    long = RT.profile(rows, dims, "noshow")
    ranked = RT.rank_within(long, ["dimension"], "noshow_rate", "value")
    result = ranked.select(F.col("dimension").alias("feature"), "value", *RATE, "rank")
    output = output or sinks.work_path(spark, "feature_profile_report")
    sinks.write_table(result, output)
    return spark.read.parquet(output)


# ---- binning and smoothing --------------------------------------------------

LEAD_MIN_SHARE = 0.05
TREND_ORIGIN = "2019-01-01"
TREND_SPAN = 0.75


def _train_rows(spark: SparkSession, source: str, cfg: Config) -> DataFrame:
    from slotwise.plans.evaluation import split_rows

    return split_rows(load_scheduling(spark, source), cfg).where(F.col("split") == "train")


def information_value_table(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Weight of evidence and information value of the lead-time bands on the training split."""
    return RT.information_value(_train_rows(spark, source, cfg), "date_diff_category")


def optimal_lead_bins(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Supervised lead-day bins of the training cohort, each holding at least 5% of rows.

    Cut points come from recursive chi-square-tested splits of the lead-day
    histogram; the result lists every bin with its bounds, rows and no-show rate.
    """
    rows = _cohort(spark, source, cfg).where(F.col("date_diff").isNotNull())
    cuts = RT.supervised_cuts(rows, "date_diff", "slot_noshow", LEAD_MIN_SHARE)
    return RT.bin_summary(rows, "date_diff", "slot_noshow", cuts)


def smoothed_rate_trend(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Daily unfilled share with a local quadratic trend (span 0.75) drawn through it.

    The series has one row per visit day, so its size follows the calendar,
    not the number of bookings.
    """
    sinks.work_root(spark)
    daily = unfilled_rate_daily(spark, source, cfg).select("appointmentdate", "open_percentage")
    series = daily.withColumn("_x", F.datediff("appointmentdate", F.lit(TREND_ORIGIN)))
    smoothed = RT.local_quadratic_smooth(series, "_x", "open_percentage", TREND_SPAN)
    return smoothed.select("appointmentdate", "open_percentage", "smoothed")
