"""Geography jobs: patient geocoding, ZIP-to-department distances and slot distance features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import features as FT
from slotwise.operators import geo as G
from slotwise.plans.slots import FULL_START, TRAIN_END
from slotwise.sources import sinks
from slotwise.sources.tables import Scheduling, load_scheduling, load_zip_centroids, read_table

DISTANCE_COLUMNS = [
    "appointmentid",
    "appointmentdate",
    "patient_zip",
    "patient_longitude",
    "patient_latitude",
    "department_longitude",
    "department_latitude",
    "dist_miles",
]



# DuckDB statement of each patient's ZIP key and centroid, over views named ``patient``
# and ``zip_centroid``; the tests compare patient_geocode with it.
PATIENT_GEOCODE_SQL = """
WITH keyed AS (
    SELECT patientid,
           CASE WHEN strpos(zip, '-') > 0 THEN substr(zip, 1, strpos(zip, '-') - 1) ELSE zip END AS zip_key
    FROM patient
)
SELECT k.patientid, k.zip_key, z.lng AS longitude, z.lat AS latitude
FROM keyed k
LEFT JOIN zip_centroid z ON z.zipcode = k.zip_key
"""

def patient_geocode(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's ZIP key and centroid coordinates."""
    return G.patient_geocode(read_table(spark, source, "patient"), load_zip_centroids(spark, source))


def travel_distance(spark: SparkSession, source: str) -> DataFrame:
    """Ellipsoidal miles between every ZIP centroid and every located department."""
    return G.travel_distance(load_zip_centroids(spark, source), read_table(spark, source, "department"))


def slot_distances(tables: Scheduling, centroids: DataFrame, cfg: Config) -> DataFrame:
    """Travel miles of every resolved slot of the training range, not yet imputed."""
    resolved = FT.resolved_extract(tables, cfg, FULL_START, TRAIN_END)
    return G.add_distance(resolved, centroids).select(*DISTANCE_COLUMNS)


def distance_features(
    spark: SparkSession, source: str, cfg: Config = C.DEFAULT, output: str | None = None
) -> DataFrame:
    """Per resolved slot: travel miles, with missing ones imputed by the mean, stored by year.

    The distances are written once; the mean is one scalar read from that
    stored table, and the imputed column is added on the way back out.
    """
    tables = load_scheduling(spark, source)
    dist = slot_distances(tables, load_zip_centroids(spark, source), cfg)
    output = output or sinks.work_path(spark, "distance_features")
    staged = output + "/measured"
    sinks.write_by_year(dist, staged)
    measured = sinks.read_by_year(spark, staged)
    mean = measured.agg(F.avg("dist_miles")).first()[0]
    imputed = measured.withColumn(
        "distance_miles", F.coalesce(F.col("dist_miles"), F.lit(mean).cast("double"))
    )
    sinks.write_by_year(imputed, output + "/features")
    return sinks.read_by_year(spark, output + "/features").select(*DISTANCE_COLUMNS, "distance_miles")
