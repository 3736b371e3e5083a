"""Segment creators by page volume, distinct domains and active hours."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import HOUR, period_index
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("pages", "domains", "active_hours")

# Stop trying new seeds once the within-cluster variance is at most this fraction of the total.
GOOD_FIT_THRESHOLD = 0.3
MAX_INITIALIZATIONS = 8


def compute_activity_features(pages: DataFrame) -> DataFrame:
    """Count each user's pages, distinct domains and distinct active hours."""
    return pages.groupBy("user_id").agg(
        F.count("*").alias("pages"),
        F.count_distinct("domain").alias("domains"),
        F.count_distinct(period_index("created_at", HOUR)).alias("active_hours"),
    )


def segment_creators(pages: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered by ascending page volume.

    Features are transformed with ``ln(1 + x)`` and standardised. Most users share a feature vector with
    many others, so the model is fitted on the distinct vectors, weighted by user count.
    """
    users = materialize(compute_activity_features(pages))
    moments = [
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in FEATURE_COLUMNS
    ]
    user_count, *feature_stats = users.agg(F.count("*"), *moments).first()
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(F.array(*scaled_features))
    points = materialize(
        users.groupBy(*FEATURE_COLUMNS).count().sortWithinPartitions(*FEATURE_COLUMNS)
    )
    model = _fit_best_kmeans(
        points.withColumn("features", feature_vector),
        segments,
        total_variance=user_count * len(scaled_features),
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(users.withColumn("features", feature_vector))
    return predictions.select(
        "user_id", *FEATURE_COLUMNS, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_best_kmeans(
    points: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(
            KMeans(
                k=segments, weightCol="count", seed=seed, maxIter=100, tol=0.005
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def creator_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster creators into segments by page volume, distinct domains and active hours.

    Segment 0 has the fewest pages per user and the last has the most, ranging from occasional users to bots.
    """
    return segment_creators(read_table(spark, data_dir, "pages_by_time"), segments)
