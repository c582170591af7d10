"""Machine learning jobs on the raw tables in an input directory. Each model is evaluated on held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.buyers import compute_rfm_metrics
from tillhouse.learning.categories import predict_categories
from tillhouse.learning.forecast import backtest_revenue
from tillhouse.learning.freight import predict_freight
from tillhouse.learning.late_delivery import predict_late_deliveries
from tillhouse.learning.recommendations import get_purchases_before, recommend
from tillhouse.learning.segments import segment_buyers
from tillhouse.models.sales import SALES_TABLES, StagedSales
from tillhouse.models.staging import Staging

TRAINING_CUTOFF = date(2024, 5, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for each order purchased on or after ``cutoff``."""
    return predict_late_deliveries(
        Staging.from_folder(spark, data_dir, "orders", "customers", "order_items"),
        cutoff,
    )


def freight_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual freight charge for each item due on or after ``cutoff``."""
    return predict_freight(Staging.from_folder(spark, data_dir, *SALES_TABLES), cutoff)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for products with an unknown category, and for a holdout set used in evaluation."""
    return predict_categories(Staging.from_folder(spark, data_dir, "products").products)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, order count, revenue and assignment to one of five segments."""
    return segment_buyers(compute_rfm_metrics(StagedSales.from_folder(spark, data_dir)))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return ten ranked recommendations per buyer, excluding products they purchased before ``cutoff``."""
    return recommend(
        get_purchases_before(
            Staging.from_folder(spark, data_dir, *SALES_TABLES), cutoff
        )
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per state for the last four weeks, training on earlier sales."""
    return backtest_revenue(StagedSales.from_folder(spark, data_dir))
