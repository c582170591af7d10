"""Cluster buyers into segments by recency, order count and revenue (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, log1p

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")


def segment_buyers(
    buyers: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment`` column to materialised buyer metrics using k-means.

    All three features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    log_features = {f"log_{feature}": log1p(feature) for feature in _FEATURE_COLUMNS}
    features = buyers.withColumns(log_features)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(
                k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
            ),
        ]
    )
    return pipeline.fit(features).transform(features).select(*buyers.columns, "segment")
