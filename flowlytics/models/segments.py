"""Segment contacts by engagement using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.analytics.contacts import MESSAGE_COUNTS, RUN_COUNTS, contact_engagement
from flowlytics.storage import materialize

_FEATURE_COLUMNS = (*RUN_COUNTS, *MESSAGE_COUNTS)

Point = Sequence[float]


def assign_engagement_segments(
    engagement: DataFrame, segments: int, seed: int = 1
) -> DataFrame:
    """Return each contact's ``segment`` and its ``distance`` from the segment mean.

    Counts are log1p-transformed so that the high-volume test line doesn't get a segment of its
    own. Contacts with identical counts are clustered as one weighted point.
    """
    log_counts = (F.log1p(name).alias(name) for name in _FEATURE_COLUMNS)
    contacts = materialize(engagement.select("contact_uuid", *log_counts))
    points = materialize(
        contacts.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    centroids = [[0.0] * len(_FEATURE_COLUMNS)]
    if not points.isEmpty():
        # Only the row solver handles fewer distinct points than segments.
        kmeans = KMeans(
            k=segments,
            weightCol="weight",
            solver="row",
            maxIter=60,
            tol=5e-3,
            seed=seed,
        )
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    centroids, means = _reseed_empty_clusters(points, centroids, segments)

    assigned = contacts.withColumn("segment", _nearest_centroid(centroids))
    distance = F.sqrt(F.get(_squared_distances(means or centroids), F.col("segment")))
    return assigned.select("contact_uuid", "segment", distance.alias("distance"))


def segment_contacts(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Divide the contacts into engagement segments for targeted follow-up."""
    return assign_engagement_segments(contact_engagement(spark, data_dir), segments)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], segments: int
) -> tuple[list[Point], list[Point]]:
    """Return the centroids and means of up to ``segments`` non-empty clusters.

    K-means can leave a cluster empty. Where there are enough distinct points, it is reseeded with
    the point farthest from the remaining centroids.
    """
    while True:
        weighted_means = (
            F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
            for name in _FEATURE_COLUMNS
        )
        means = dict(
            points.groupBy(_nearest_centroid(centroids))
            .agg(F.array(*weighted_means))
            .collect()
        )
        centroids = [centroids[cluster] for cluster in sorted(means)] or centroids
        if len(means) < segments:
            min_sq_dist = F.array_min(_squared_distances(centroids))
            farthest = (
                points.where(min_sq_dist > 1e-18)
                .orderBy(min_sq_dist.desc())
                .select(*_FEATURE_COLUMNS)
                .first()
            )
            if farthest:
                centroids.append(list(farthest))
                continue
        return centroids, [means[cluster] for cluster in sorted(means)]


def _squared_distances(centroids: Sequence[Point]) -> Column:
    features = [F.col(name) for name in _FEATURE_COLUMNS]
    offsets = (
        [col - coord for col, coord in zip(features, centroid, strict=True)]
        for centroid in centroids
    )
    return F.array(*(sum(delta * delta for delta in offset) for offset in offsets))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
