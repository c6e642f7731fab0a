"""Borrower segmentation by clustering instead of fixed activity thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from carrel.defaults import REPORT_DATE
from carrel.functions.dates import days_before, month_start
from carrel.models.evaluation import Evaluation, publish
from carrel.session import shuffle_partitions
from carrel.sources.library import Library, Source, open_library
from carrel.storage.scratch import materialize

_FEATURE_COLUMNS = ("loans", "active_months", "days_inactive")


def member_segments(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Segment borrowers by volume, regularity and recency, numbered from the lowest volume (0).

    Segments are k-means clusters of the three log-transformed, standardized features. The metric
    is the within-cluster share of the total variance.
    """
    members = materialize(_build_member_features(open_library(spark, source), today))
    features = _standardize_features(members)
    centroids = _fit_centroids(members, features, segments)
    distances = array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    min_dist = array_min(distances)
    segmented = members.withColumn(
        "segment", array_position(distances, min_dist).cast("int") - 1
    )

    def evaluate(predictions: DataFrame) -> Evaluation:
        dist_to_mean = _squared_distance(features, [0.0] * len(features))
        within_cluster_share = try_divide(F.sum(min_dist), F.sum(dist_to_mean))
        row_count, share = predictions.agg(F.count("*"), within_cluster_share).first()
        return Evaluation("share of variance within segments", row_count, share, 1.0)

    return publish("member_segments", segmented, evaluate, output)


def _build_member_features(library: Library, today: date) -> DataFrame:
    return (
        library.loans.filter(col("start_date") <= today)
        .groupBy("member_id", month_start())
        .agg(F.count("*").alias("loans"), F.max("start_date").alias("last_loan"))
        .groupBy("member_id")
        .agg(
            F.sum("loans").alias("loans"),
            F.count("*").alias("active_months"),
            days_before(today, F.max("last_loan")).alias("days_inactive"),
        )
        .join(library.members.select("member_id"), "member_id")
    )


def _standardize_features(members: DataFrame) -> list[Column]:
    """Return ``log1p`` of each feature scaled to mean 0 and variance 1, or 0 if it is constant."""
    logs = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = members.agg(*(struct(avg(log), stddev_pop(log)) for log in logs)).first()
    return [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, moments)
    ]


def _fit_centroids(
    members: DataFrame, features: Sequence[Column], count: int
) -> list[list[float]]:
    """Fit k-means and return up to ``count`` centroids in sorted order.

    Members with identical features are merged into one weighted point to keep iterations cheap.
    """
    weighted_points = members.groupBy(*_FEATURE_COLUMNS).count()
    sample = weighted_points.select(*features).take(count + 1)
    if len(sample) <= count:
        return sorted(map(list, sample)) or [[0.0] * len(features)]
    # Initial centroids are sampled per partition. Partition and sort by value so that they don't
    # depend on the input order.
    train_df = (
        weighted_points.repartition(
            shuffle_partitions(members.sparkSession), *_FEATURE_COLUMNS
        )
        .sortWithinPartitions(*_FEATURE_COLUMNS)
        .withColumn("features", array_to_vector(array(*features)))
    )
    # The default k-means|| initialization favours outliers, and may give a single shared account
    # its own segment.
    estimator = KMeans(
        k=count, weightCol="count", initMode="random", seed=0, tol=0.01, maxIter=100
    )
    return sorted(
        centroid.tolist() for centroid in estimator.fit(train_df).clusterCenters()
    )


def _squared_distance(features: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2 for feature, coordinate in zip(features, centroid)
    )
