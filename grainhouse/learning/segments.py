"""Segment users by their daily activity patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    when,
    zip_with,
)

from grainhouse.functions.bits import bit_array
from grainhouse.sources.scratch import materialize, materialize_measured

_MAX_FIT_ATTEMPTS = 5


def segment_users(
    bitmaps: DataFrame, num_days: int, num_segments: int = 5
) -> DataFrame:
    """Cluster users with nonzero ``activity_bits`` using k-means on the most recent ``num_days`` days.

    Returns each user's ``days_active``, ``segment`` and Euclidean ``distance`` to the segment centroid.
    The model is fitted on the distinct activity patterns, weighted by user count.
    """
    active_users = materialize(bitmaps.select("user_id", "activity_bits")).filter(
        col("activity_bits") != 0
    )
    pattern_counts, metrics = materialize_measured(
        active_users.groupBy("activity_bits").count(), distinct=count("*")
    )
    output_cols = ["user_id", bit_count("activity_bits").alias("days_active")]
    if metrics["distinct"] < 2:
        return active_users.select(
            *output_cols, lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    pattern = bit_array(col("activity_bits"), num_days).cast("array<double>")
    features = array_to_vector(pattern).alias("features")
    model, centroids = _fit_kmeans(
        pattern_counts.select(features, "count"), min(num_segments, metrics["distinct"])
    )
    centroid = coalesce(
        *(
            when(col("segment") == segment, lit(coords))
            for segment, coords in centroids.items()
        )
    )
    squared_diffs = zip_with(
        pattern, centroid, lambda bit, coord: (bit - coord) * (bit - coord)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(active_users.select("*", features)).select(
        *output_cols, "segment", distance.alias("distance")
    )


def _fit_kmeans(
    pattern_counts: DataFrame, num_segments: int
) -> tuple[KMeansModel, dict[int, list[float]]]:
    """Fit k-means and return the model and its centroids, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
            maxIter=100,
            tol=0.005,
        )
        model = kmeans.fit(pattern_counts)
        clusters = model.transform(pattern_counts).groupBy("segment")
        centroids = clusters.agg(
            Summarizer.mean(col("features"), col("count"))
        ).collect()
        if len(centroids) == num_segments:
            break
    return model, {
        segment: centroid.toArray().tolist() for segment, centroid in centroids
    }
