"""Shared feature engineering and model fitting helpers."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import materialize

# Target encoding smoothing: at this many examples, the group mean and the global mean have equal weight.
PRIOR_WEIGHT = 5


def get_customer_states(customers: DataFrame) -> DataFrame:
    """Return one state per customer id, so duplicate ids cannot cause join fan-out."""
    return customers.groupBy("customer_id").agg(F.min("state").alias("state"))


def add_target_encoding(
    df: DataFrame, key: str, target: Column, global_mean: float, output_col: str
) -> DataFrame:
    """Encode a column of any cardinality as the per-value mean of ``target``, smoothed towards ``global_mean``.

    ``target`` must be null outside the training data. Means are leave-one-out, so training rows are encoded
    like unseen ones. Unlike one-hot encoding, this needs no vocabulary. The aggregates are materialized
    so that Spark knows their size and can broadcast them when small enough, avoiding a shuffle of ``df``.
    """
    group_stats = materialize(
        df.groupBy(key).agg(F.sum(target).alias("_sum"), count(target).alias("_count")),
        "sums",
    )
    leave_one_out_sum = zero_if_null(col("_sum") - zero_if_null(target))
    leave_one_out_count = zero_if_null(col("_count") - target.isNotNull().cast("int"))
    smoothed_mean = (leave_one_out_sum + PRIOR_WEIGHT * global_mean) / (
        leave_one_out_count + PRIOR_WEIGHT
    )
    return skew_safe_join(df, group_stats, key, "left").select(
        *df.columns, smoothed_mean.alias(output_col)
    )


def fit_linear(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression, so scoring needs no feature vectors."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
