"""Patient geocoding and travel distance to the visit's department.

The ellipsoidal distance is evaluated once per distinct (ZIP, department)
pair, whose number is bounded by the two lookup tables rather than by the
number of visits, and joined back to the visits by that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import geodesic as G
from slotwise.functions import rules as R
from slotwise.operators.joins import broadcast_fixed, over_all_cores


def patient_geocode(patients: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each patient's ZIP key and its centroid's longitude and latitude (NULL when unmatched)."""
    cent = centroids.select(
        F.col("zipcode").alias("zip_key"), F.col("lng").alias("longitude"), F.col("lat").alias("latitude")
    )
    return (
        patients.select("patientid", R.zip_key(F.col("zip")).alias("zip_key"))
        .join(broadcast_fixed(cent), "zip_key", "left")
        .select("patientid", "zip_key", "longitude", "latitude")
    )


def travel_distance(centroids: DataFrame, departments: DataFrame) -> DataFrame:
    """Miles between every ZIP centroid and every department with coordinates."""
    dept = departments.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "departmentid", F.col("longitude").alias("d_lng"), F.col("latitude").alias("d_lat")
    )
    # Both sides are fixed lookup tables, so the pair table has a fixed size.
    pairs = over_all_cores(centroids).join(broadcast_fixed(dept), how="cross")
    return pairs.select(
        "zipcode",
        "departmentid",
        G.geodesic_miles(F.col("lat"), F.col("lng"), F.col("d_lat"), F.col("d_lng")).alias("miles"),
    )


def add_distance(slots: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add patient ZIP, both coordinate pairs and ``dist_miles`` to rows carrying ``zip`` and department coordinates.

    The distance is computed on the distinct coordinate pairs present and
    joined back on them.
    """
    cent = centroids.select(
        F.col("zipcode").alias("patient_zip"),
        F.col("lng").alias("patient_longitude"),
        F.col("lat").alias("patient_latitude"),
    )
    located = (
        slots.withColumn("patient_zip", R.zip_key(F.col("zip")))
        .withColumnRenamed("longitude", "department_longitude")
        .withColumnRenamed("latitude", "department_latitude")
        .join(broadcast_fixed(cent), "patient_zip", "left")
    )
    coords = ["patient_latitude", "patient_longitude", "department_latitude", "department_longitude"]
    pairs = over_all_cores(
        located.select(*coords)
        .where(F.greatest(*[F.col(c).isNull().cast("int") for c in coords]) == 0)
        .distinct()
    )
    pairs = pairs.withColumn(
        "dist_miles",
        G.geodesic_miles(
            F.col("patient_latitude"), F.col("patient_longitude"),
            F.col("department_latitude"), F.col("department_longitude"),
        ),
    )
    return located.join(pairs, coords, "left")
