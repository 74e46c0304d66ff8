"""Workforce segmentation using k-means clustering rather than fixed thresholds."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_in_range
from sparkroster.sources.storage import materialize, release
from sparkroster.sources.tables import read_clean_employees

FEATURES = ("age", "salary", "projects_completed", "satisfaction_score")
MAX_PASSES = 50

logger = logging.getLogger(__name__)


def cluster_records(records: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Filter to records whose features are all in range and assign each a `cluster_id`.

    Features are standardized. Training points are deduplicated and weighted by their count, so
    heavy duplication neither slows the iterations nor dominates centroid initialization.
    """
    for feature in FEATURES:
        records = records.filter(is_in_range(feature))
    feature_stats = records.agg(
        *(
            F.array(F.avg(feature), F.stddev_pop(feature)).alias(feature)
            for feature in FEATURES
        )
    ).first()
    if feature_stats[0][0] is None:
        return records.withColumn("cluster_id", F.lit(0))

    scaled_features = [
        (F.col(feature).cast("double") - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in feature_stats.asDict().items()
    ]
    features = array_to_vector(F.array(*scaled_features))
    points = materialize(
        records.groupBy(*FEATURES).agg(F.count("*").alias("weight")), "points"
    )
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        weightCol="weight",
        predictionCol="cluster_id",
        initSteps=clusters - 1,
        maxIter=MAX_PASSES,
        tol=0.03,
    )
    model = kmeans.fit(points.withColumn("features", features))
    if model.summary.numIter >= MAX_PASSES:
        logger.warning("the clusters may not have settled after %d passes", MAX_PASSES)
    release(points)
    return model.transform(records.withColumn("features", features)).drop("features")


def employee_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster employees by age, salary, completed projects and satisfaction."""
    return cluster_records(
        read_clean_employees(spark, data_dir).select("id", *FEATURES), clusters
    )
