"""K-means clustering of zones by hourly traffic profile, such as a lunchtime or evening peak."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_distinct,
    lit,
    sqrt,
    transform,
    zip_with,
)

from doortally.functions.clock import DEFAULT_TZ
from doortally.functions.numbers import sum_by_category
from doortally.operators.crossings import count_hourly_entries
from doortally.schemas import ZONE_KEYS
from doortally.sources.store import Table
from doortally.workspace import checkpoint, run_concurrently

MEAN_PROFILES_DDL = "cluster int, zones bigint, mean_profile array<double>"

HOURS = range(24)

_ZONES_PER_TASK = 100_000


def build_zone_profiles(
    crossings: DataFrame, tz: str = DEFAULT_TZ, min_entries: int = 20
) -> DataFrame:
    """Return each zone's total ``entries``, ``peak_hour`` and ``profile`` (share of entries in each local hour)."""
    by_hour = sum_by_category(col("hour"), HOURS, col("entries"))
    zones = (
        count_hourly_entries(crossings, tz)
        .groupBy(ZONE_KEYS)
        .agg(F.sum("entries").alias("entries"), by_hour.alias("by_hour"))
    )
    return zones.filter(col("entries") >= min_entries).select(
        *ZONE_KEYS,
        "entries",
        (array_position("by_hour", array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("by_hour", lambda count: count / col("entries")).alias("profile"),
    )


def cluster_zones(
    profiles: DataFrame, model_dir: str, num_clusters: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Assign each zone a ``cluster`` and its Euclidean ``distance`` from the centroid, and save the centroids.

    K-means can converge to a local optimum, so it is run with several fixed seeds and the lowest-cost model is used.
    """
    spark = profiles.sparkSession
    assigned = _assign_clusters(checkpoint(profiles), num_clusters, num_restarts)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids = Table(spark, f"{model_dir}/zone_clusters", MEAN_PROFILES_DDL)
    centroids.replace(
        assigned.groupBy("cluster").agg(
            F.count("*").alias("zones"), mean_profile.alias("mean_profile")
        )
    )

    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one row per cluster, regardless of fleet size.
    return assigned.join(broadcast(centroids.read()), "cluster").select(
        *ZONE_KEYS, "entries", "peak_hour", "cluster", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    num_zones, num_distinct_profiles = profiles.agg(
        F.count("*"), count_distinct("profile")
    ).first()
    if num_distinct_profiles < 2:
        return profiles.withColumn("cluster", lit(0))
    # Initialization samples rows by position, so reproducibility requires deterministic partitioning and row order.
    partitioned = profiles.repartition(
        1 + num_zones // _ZONES_PER_TASK, *ZONE_KEYS
    ).sortWithinPartitions(ZONE_KEYS)
    features_df = checkpoint(
        partitioned.withColumn("features", array_to_vector("profile"))
    )

    # MLlib fails if initialization finds fewer than k centres, so it needs at least k distinct profiles and init steps.
    kmeans = KMeans(
        k=min(num_clusters, num_distinct_profiles),
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-9,
        predictionCol="cluster",
    )
    fit_jobs = [
        partial(kmeans.fit, features_df, {kmeans.seed: seed})
        for seed in range(num_restarts)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_jobs)
    return (
        min(models, key=lambda model: round(model.summary.trainingCost, 9))
        .transform(features_df)
        .drop("features")
    )
