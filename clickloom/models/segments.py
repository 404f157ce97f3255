"""Behavioral segmentation of visitors using k-means clustering."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import COUNT_COLUMNS, action_counts, sums
from clickloom.session import materialize, persisted

_FEATURES = (*COUNT_COLUMNS, "products")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": F.log1p(name) for name in _FEATURES}
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="point")
    return assembler.transform(df.withColumns(log_features))


def visitor_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each visitor's counts and `segment`, assigned by k-means on log-transformed counts.

    Many visitors have the same counts, so the model is fitted on distinct feature vectors weighted
    by frequency. Segments are numbered from least to most active.
    """
    visitors = materialize(
        events.filter(F.col("visitor").isNotNull())
        .groupBy("visitor", "product")
        .agg(*action_counts())
        .groupBy("visitor")
        .agg(*sums(*COUNT_COLUMNS), F.count("product").alias("products"))
    )
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        weightCol="count",
        seed=seed,
        maxIter=100,
        tol=1e-2,
    )
    with persisted(
        _with_feature_vector(visitors.groupBy(*_FEATURES).count())
    ) as points:
        if points.count() < 2:
            return visitors.withColumn("segment", F.lit(0))
        model = kmeans.fit(points)
    cluster_activity = [center.sum() for center in model.clusterCenters()]
    cluster_ranks = np.argsort(np.argsort(cluster_activity)).tolist()
    segment = F.get(F.lit(cluster_ranks), F.col("prediction"))
    predictions = model.transform(_with_feature_vector(visitors))
    return predictions.select(*visitors.columns, segment.alias("segment"))
