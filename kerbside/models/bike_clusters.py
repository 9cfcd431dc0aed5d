"""Clustering of docking stations by their daily fill profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.analytics.bikes import fill_ratio, is_open, read_hourly_counts
from kerbside.steps import run_concurrently

DEFAULT_NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def build_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Build each station's ``profile`` of mean fill ratio by hour of day, imputing missing hours with ``mean_fill``."""
    hourly_totals = (
        hourly.filter(is_open())
        .groupBy("station_id", F.hour("hour_start").alias("hour"))
        .agg(F.sum(fill_ratio()).alias("total"), F.count("*").alias("facts"))
    )
    stations = hourly_totals.groupBy("station_id").agg(
        (F.sum("total") / F.sum("facts")).alias("mean_fill"),
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.col("total") / F.col("facts")))
        ).alias("by_hour"),
    )
    profile = F.array(
        *(
            F.coalesce(F.try_element_at("by_hour", F.lit(hour)), "mean_fill")
            for hour in range(24)
        )
    )
    return stations.select("station_id", "mean_fill", profile.alias("profile"))


def cluster_stations(
    hourly: DataFrame, n_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster stations by daily profile with k-means. Clusters are numbered by ascending fill ratio at midnight."""
    profiles_differ = (F.min("profile") < F.max("profile")).alias("vary")
    profiles, metrics = scratch.materialize_with_metrics(
        build_daily_profiles(hourly).sortWithinPartitions("station_id"), profiles_differ
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if not metrics["vary"]:
        return profiles.select("station_id", "mean_fill", F.lit(0).alias("cluster_no"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    models = run_concurrently(
        hourly.sparkSession,
        range(_NUM_RESTARTS),
        lambda seed: KMeans(k=n_clusters, seed=seed).fit(points),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ranks = F.array(
        *(F.lit(sorted(centroids).index(centroid)) for centroid in centroids)
    )
    return best_model.transform(points).select(
        "station_id",
        "mean_fill",
        cluster_ranks[F.col("prediction")].alias("cluster_no"),
    )


def bike_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily profile, such as those that empty or fill in the morning."""
    return cluster_stations(read_hourly_counts(spark, data_dir))
