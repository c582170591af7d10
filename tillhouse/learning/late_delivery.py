"""Predict the probability that a new order arrives after its estimated delivery date.

A logistic regression uses the promised lead time, the average handling time of the order's sellers and the
average transit time to the customer's state. The averages are target encodings computed from earlier orders.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, when

from tillhouse.analytics.fulfilment import is_late
from tillhouse.functions.dates import to_date, days_between
from tillhouse.functions.money import zero_if_null
from tillhouse.learning.features import (
    get_customer_states,
    fit_linear,
    add_target_encoding,
)
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import find_duplicate_values
from tillhouse.sources.storage import materialize

_FEATURE_COLUMNS = [
    "promised_days",
    "usual_transit",
    "slowest_handling",
    "mean_handling",
]


def predict_late_deliveries(staging: Staging, cutoff: date) -> DataFrame:
    """Train on delivered orders purchased before ``cutoff`` and score the remaining delivered orders.

    Returns ``order_id``, the actual outcome (``is_late``) and ``late_probability``. Orders with a duplicate
    id are excluded because their outcome is ambiguous.
    """
    examples = materialize(_build_examples(staging, cutoff), "examples")
    train_stats = (
        examples.where("is_past")
        .agg(
            count("*").alias("orders"),
            count_if("is_late").alias("late"),
            zero_if_null(avg("handling_days")).alias("handling"),
            zero_if_null(avg("transit_days")).alias("transit"),
        )
        .first()
    )
    if train_stats.late in (0, train_stats.orders):
        # The classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = lit((train_stats.late + 1) / (train_stats.orders + 2))
        return examples.where("NOT is_past").select(
            "order_id", "is_late", base_rate.alias("late_probability")
        )

    features = materialize(
        _build_features(
            examples, staging.order_items, train_stats.handling, train_stats.transit
        ),
        "features",
    )
    train_df = features.where("is_past").withColumn(
        "label", col("is_late").cast("double")
    )
    log_odds = fit_linear(
        LogisticRegression(regParam=1e-3, tol=1e-4), train_df, _FEATURE_COLUMNS
    )
    probability = 1 / (1 + exp(-log_odds))
    return features.where("NOT is_past").select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def _build_examples(staging: Staging, cutoff: date) -> DataFrame:
    """Return orders with a known outcome. Handling and transit times are populated for training rows only."""
    orders = staging.orders
    complete_orders = orders.dropna(
        subset=[
            "order_id",
            "purchased_at",
            "delivered_to_customer_at",
            "estimated_delivery_at",
        ]
    )
    unique_orders = skew_safe_join(
        complete_orders,
        find_duplicate_values(orders, "order_id"),
        "order_id",
        "left_anti",
    )
    is_past = to_date("purchased_at") < cutoff
    return skew_safe_join(
        unique_orders, get_customer_states(staging.customers), "customer_id", "left"
    ).select(
        "order_id",
        "state",
        is_past.alias("is_past"),
        is_late().alias("is_late"),
        days_between("purchased_at", "estimated_delivery_at").alias("promised_days"),
        when(is_past, days_between("purchased_at", "delivered_to_carrier_at")).alias(
            "handling_days"
        ),
        when(
            is_past, days_between("delivered_to_carrier_at", "delivered_to_customer_at")
        ).alias("transit_days"),
    )


def _build_features(
    examples: DataFrame, items: DataFrame, handling_prior: float, transit_prior: float
) -> DataFrame:
    order_sellers = skew_safe_join(
        items.select("order_id", "seller_id").distinct(), examples, "order_id"
    )
    order_sellers = materialize(
        order_sellers.select("order_id", "seller_id", "handling_days"), "sellers"
    )
    order_sellers = add_target_encoding(
        order_sellers,
        "seller_id",
        col("handling_days"),
        handling_prior,
        "usual_handling",
    )
    handling_stats = order_sellers.groupBy("order_id").agg(
        F.max("usual_handling").alias("slowest_handling"),
        avg("usual_handling").alias("mean_handling"),
    )
    with_transit = add_target_encoding(
        examples, "state", col("transit_days"), transit_prior, "usual_transit"
    )
    features = with_transit.join(handling_stats, "order_id", "left").fillna(
        handling_prior, handling_stats.columns[1:]
    )
    return features.select("order_id", "is_past", "is_late", *_FEATURE_COLUMNS)
