"""Cluster restaurants by the hourly distribution of their orders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ticketrail.errors import require_positive
from ticketrail.models import convergence
from ticketrail.sources.scratch import checkpoint

HOURS_PER_DAY = 24

_CONVERGENCE_TOLERANCE = 1e-5


def build_load_profiles(lines: DataFrame) -> DataFrame:
    """Return each restaurant's line count, peak hour (earliest on ties) and ``profile`` of 24 hourly shares."""
    hourly = lines.groupBy("restaurant_id", F.hour("event_time").alias("hour")).agg(
        count("*").alias("lines")
    )
    restaurants = hourly.groupBy("restaurant_id").agg(
        F.sum("lines").alias("order_count"),
        map_from_entries(collect_list(struct("hour", "lines"))).alias("lines_at"),
    )
    shares = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("lines_at", hour), lit(0))
        / col("order_count"),
    )
    peak_hour = (
        (array_position("profile", array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour")
    )
    return restaurants.withColumn("profile", shares).select(
        "restaurant_id", "order_count", peak_hour, "profile"
    )


def cluster_restaurants(
    lines: DataFrame, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster restaurants with k-means, capping ``clusters`` at the number of distinct profiles.

    Clusters are numbered in order of their smallest restaurant id. Iteration continues until the centroids converge.
    """
    require_positive(clusters=clusters)
    profiles = checkpoint(
        build_load_profiles(lines).sortWithinPartitions("restaurant_id")
    )
    k = profiles.select("profile").distinct().limit(clusters).count()
    assignments = profiles.withColumn("cluster", lit(0))
    if k > 1:
        features = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=k, seed=seed, tol=_CONVERGENCE_TOLERANCE, predictionCol="cluster"
        )
        model = kmeans.setMaxIter(convergence.MAX_ITERATIONS).fit(features)
        convergence.warn_if_not_converged(
            "the clustering of restaurants", model.summary.numIter
        )
        assignments = model.transform(features).drop("features")
        for i in range(sum(size > 0 for size in model.summary.clusterSizes), k):
            assignments = reseed_empty_cluster(assignments, k + i)
    return _with_centroids(assignments).select(
        "restaurant_id", "order_count", "peak_hour", "cluster_id", "centre_distance"
    )


def _distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _with_centroids(assignments: DataFrame) -> DataFrame:
    centroids = assignments.groupBy("cluster").agg(
        F.min("restaurant_id").alias("first_member"),
        array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)]).alias(
            "centre"
        ),
    )
    # There is one row per cluster, so the unpartitioned window and the broadcast both stay small.
    numbered_centroids = centroids.withColumn(
        "cluster_id", row_number().over(Window.orderBy("first_member"))
    )
    joined = assignments.join(broadcast(numbered_centroids), "cluster")
    return joined.withColumn(
        "centre_distance", _distance(col("profile"), col("centre"))
    )


def reseed_empty_cluster(assignments: DataFrame, cluster: int) -> DataFrame:
    """Reseed a cluster that k-means left empty, using the profile farthest from its assigned centroid."""
    with_distances = _with_centroids(assignments)
    farthest_profile = lit(
        with_distances.orderBy(desc("centre_distance"), "restaurant_id").first().profile
    )
    should_reassign = _distance(col("profile"), farthest_profile) < col(
        "centre_distance"
    )
    reassigned = with_distances.withColumn(
        "cluster", when(should_reassign, cluster).otherwise(col("cluster"))
    )
    return checkpoint(reassigned.select(assignments.columns))
