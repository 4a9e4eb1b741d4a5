"""Cluster devices into driving styles by mean speed, speed variability and fraction of stopped readings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from roadlake.analytics.tracks import speed_readings
from roadlake.functions.measures import STOPPED_BELOW_KPH
from roadlake.models.training import vector
from roadlake.session import run_concurrently
from roadlake.sources.scratch import materialize

STYLE_FEATURES = ("mean_speed", "stddev_speed", "stopped_share")


def cluster_driving_styles(
    vehicle: DataFrame, num_styles: int = 4, min_readings: int = 20, restarts: int = 4
) -> DataFrame:
    """Return the three features and zero-based `style` of each device with at least `min_readings` readings.

    Styles are k-means clusters of the standardised features. K-means can converge to a poor local
    optimum, so `restarts` models are fitted concurrently and the one with the lowest cost is used.
    """
    speed = col("speed")
    aggregates = (
        avg(speed),
        stddev_pop(speed),
        avg((speed < STOPPED_BELOW_KPH).cast("int")),
    )
    per_device = speed_readings(vehicle).groupBy("device_id")
    device_stats = per_device.agg(count("*"), *aggregates).toDF(
        "device_id", "readings", *STYLE_FEATURES
    )
    devices = materialize(
        device_stats.filter(col("readings") >= min_readings).drop("readings")
    )
    if devices.isEmpty():
        return devices.withColumn("style", lit(0))

    # Round first so scaling does not amplify floating-point noise between otherwise identical devices.
    unscaled = devices.withColumn(
        "raw", vector([F.round(name, 9) for name in STYLE_FEATURES])
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )

    def fit(seed: int) -> KMeansModel:
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        return KMeans(
            k=num_styles, seed=seed, tol=0.01, solver="row", predictionCol="style"
        ).fit(scaled)

    best_model = min(
        run_concurrently(vehicle.sparkSession, fit, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*devices.columns, "style")
