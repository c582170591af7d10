"""Predict the freight cost of each order item.

Carriers charge a base fee plus a rate on the greater of actual and volumetric weight, and both grow with
distance. The linear regression uses those features and their interactions with the destination's mean freight.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnull, lit, when

from tillhouse.functions.dates import to_date
from tillhouse.functions.money import zero_if_null
from tillhouse.learning.features import (
    get_customer_states,
    fit_linear,
    add_target_encoding,
)
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import materialize

# Standard volumetric weight divisor for parcels, in cubic centimetres per kilogram.
CM3_PER_VOLUMETRIC_KG = 6_000

_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "freight_value")


def predict_freight(staging: Staging, cutoff: date) -> DataFrame:
    """Train on items with a shipping limit before ``cutoff`` and return ``predicted_freight`` for those on or after it."""
    examples = materialize(_build_examples(staging, cutoff), "examples")
    train_target = when(col("is_past"), col("freight_value"))
    (global_mean,) = examples.agg(avg(train_target)).first()
    if global_mean is None:
        return examples.select(*_ITEM_COLUMNS, lit(0.0).alias("predicted_freight"))

    size_features = {
        "weight": zero_if_null("kg"),
        "volume": zero_if_null("volumetric_kg"),
        "chargeable": zero_if_null(greatest("kg", "volumetric_kg")),
        "lacks_weight": isnull("kg").cast("double"),
        "lacks_volume": isnull("volumetric_kg").cast("double"),
    }
    size_features |= {
        f"{name}_by_distance": feature * col("usual_freight")
        for name, feature in size_features.items()
    }
    features = add_target_encoding(
        examples, "state", train_target, global_mean, "usual_freight"
    ).withColumns(size_features)
    estimator = LinearRegression(
        labelCol="freight_value", solver="normal", regParam=1e-3
    )
    prediction = fit_linear(
        estimator, features.where("is_past"), ["usual_freight", "price", *size_features]
    )
    return features.where("NOT is_past").select(
        *_ITEM_COLUMNS, greatest(prediction, lit(0.0)).alias("predicted_freight")
    )


def _build_examples(staging: Staging, cutoff: date) -> DataFrame:
    """Build one row per item with a shipping limit. Lookups are deduplicated and left-joined to preserve the row count."""
    destinations = skew_safe_join(
        staging.orders, get_customer_states(staging.customers), "customer_id"
    )
    destinations = destinations.groupBy("order_id").agg(F.min("state").alias("state"))
    volume = col("length_cm") * col("height_cm") * col("width_cm")
    product_weights = staging.products.groupBy("product_id").agg(
        avg(col("weight_g") / 1_000).alias("kg"),
        avg(volume / CM3_PER_VOLUMETRIC_KG).alias("volumetric_kg"),
    )
    items = staging.order_items.where(col("ship_limit_at").isNotNull())
    items = skew_safe_join(
        skew_safe_join(items, product_weights, "product_id", "left"),
        destinations,
        "order_id",
        "left",
    )
    is_training = to_date("ship_limit_at") < cutoff
    return items.select(
        *_ITEM_COLUMNS,
        "price",
        "kg",
        "volumetric_kg",
        "state",
        is_training.alias("is_past"),
    )
