"""Predict categories for uncategorized products from their numeric features.

The model is Gaussian naive Bayes on log-transformed features, with each feature's variance pooled across
categories so that small categories remain usable. Fitting takes a single aggregation, and missing
features are left out of the likelihood; Spark ML's implementation would require imputing them.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    pandas_udf,
    right,
    var_pop,
)

from tillhouse.functions import typed_literal
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import find_duplicate_values
from tillhouse.schemas import UNKNOWN_CATEGORY

FEATURE_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "photos_qty",
    "weight_g",
    "length_cm",
    "height_cm",
    "width_cm",
)

# Products whose id ends in one of these are held out from training to evaluate model accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

_MIN_VARIANCE = 1e-6


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each product that has the unknown category or is ``held_out``.

    Products with a null or duplicate id are excluded. The prediction is null only if there is no training data.
    """
    products_with_id = products.where(col("product_id").isNotNull())
    unique_products = skew_safe_join(
        products_with_id,
        find_duplicate_values(products, "product_id"),
        "product_id",
        "left_anti",
    )
    has_label = col("category_name") != UNKNOWN_CATEGORY
    examples = unique_products.select(
        "product_id",
        (has_label & right("product_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)).alias(
            "held_out"
        ),
        "category_name",
        *(log1p(name).alias(name) for name in FEATURE_COLUMNS),
    )
    is_training = has_label & ~col("held_out")
    prediction = _fit(examples.where(is_training)).alias("predicted_category")
    return examples.where(~is_training).select(
        "product_id", "held_out", "category_name", prediction
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model from per-category statistics and return an expression for the most likely category."""
    agg_exprs = (
        array(*(zero_if_null(agg_fn(name)) for name in FEATURE_COLUMNS))
        for agg_fn in (count, avg, var_pop)
    )
    category_stats = sorted(
        train_df.groupBy("category_name").agg(count("*"), *agg_exprs).collect()
    )
    if not category_stats:
        return lit(None).cast("string")

    labels, *stats = zip(*category_stats)
    class_sizes, counts, means, variances = map(np.array, stats)
    global_means = (counts * means).sum(axis=0) / counts.sum(axis=0).clip(min=1)
    means = np.where(counts > 0, means, global_means)
    degrees_of_freedom = (counts - 1).clip(min=0).sum(axis=0).clip(min=1)
    pooled_variance = ((counts * variances).sum(axis=0) / degrees_of_freedom).clip(
        min=_MIN_VARIANCE
    )
    # With a pooled variance, the log likelihood is linear in each non-null feature.
    log_priors = np.log(class_sizes)
    slopes = (means / pooled_variance).T
    offsets = (means**2 / (2 * pooled_variance)).T

    @pandas_udf("int")
    def predict_label_index(*features: pd.Series) -> pd.Series:
        feature_matrix = np.column_stack(features)
        scores = (
            log_priors
            + np.nan_to_num(feature_matrix) @ slopes
            - ~np.isnan(feature_matrix) @ offsets
        )
        return pd.Series(scores.argmax(axis=1))

    return get(
        typed_literal(labels, "array<string>"), predict_label_index(*FEATURE_COLUMNS)
    )
