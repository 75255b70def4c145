"""K-means clustering of locations by growing conditions."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.concurrency import run_concurrently
from loamwatch.functions.linear_algebra import dot
from loamwatch.schemas import PH, SALINITY, SOIL_HUMIDITY, SOIL_TEMP
from loamwatch.workspace import materialize

PROFILE_FEATURES = {
    "avg_soil_temp": SOIL_TEMP,
    "avg_soil_humidity": SOIL_HUMIDITY,
    "avg_soil_ph": PH,
    "avg_salinity": SALINITY,
}

# Averages of a constant differ by rounding error, so treat a relative stddev below this as zero.
_ROUNDING_TOLERANCE = 1e-12


def location_profiles(readings: DataFrame) -> DataFrame:
    """Average the four cleaned soil measures per location, dropping null locations or averages."""
    averages = [
        F.avg(measure).alias(name) for name, measure in PROFILE_FEATURES.items()
    ]
    return readings.groupBy("location").agg(*averages).dropna()


def cluster_locations(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add each profile's ``cluster_id`` and its ``squared_distance`` to the cluster centroid.

    Distances use standardised features. K-means can converge to a poor local optimum, so it is run
    ``num_runs`` times with different seeds and the lowest-cost model is kept.
    """
    points = _standardise(materialize(profiles, "profiles"))
    clustered_df = _assign_clusters(points, num_clusters, num_runs)
    dimensions = range(len(PROFILE_FEATURES))
    centroid = F.array(*[F.avg(F.col("point")[i]) for i in dimensions]).alias("center")
    deviations = [F.col("point")[i] - F.col("center")[i] for i in dimensions]
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid)
    # Safe to broadcast: one row per cluster, regardless of the number of locations.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        *profiles.columns,
        "cluster_id",
        dot(deviations, deviations).alias("squared_distance")
    )


def _standardise(profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES]
    ).first()
    z_scores = []
    for name, (mean, stddev) in zip(PROFILE_FEATURES, stats):
        has_variance = stddev is not None and stddev > _ROUNDING_TOLERANCE * abs(mean)
        z_scores.append((F.col(name) - mean) / stddev if has_variance else F.lit(0.0))
    return profiles.withColumn("point", F.array(*z_scores))


def _assign_clusters(points: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("cluster_id", F.lit(0))
    features_df = points.withColumn("features", array_to_vector(F.col("point")))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=1e-4, predictionCol="cluster_id"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(
        points.sparkSession, *[partial(fit_kmeans, seed) for seed in range(num_runs)]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
