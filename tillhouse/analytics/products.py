"""Product revenue concentration and market basket analysis."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    size,
    sort_array,
)

from tillhouse.functions.money import from_cents, safe_divide
from tillhouse.models.sales import Sales
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.pairs import find_recurring_pairs
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import sum_by
from tillhouse.schemas import UNKNOWN_CATEGORY
from tillhouse.session import create_small_df
from tillhouse.sources.storage import materialize

MIN_SUPPORT = 0.005
MIN_BASKETS = 5


def compute_revenue_share(sales: Sales) -> DataFrame:
    """Rank sold products by descending revenue and compute their cumulative share of the total."""
    lines = (
        sales.lines("product_id")
        .where(col("product_id").isNotNull())
        .withColumnRenamed("revenue_cents", "cents")
    )
    product_totals = materialize(
        sum_by(lines, ["product_id"], ["units", "cents"]), "products"
    )
    ranked = with_running_totals(
        product_totals,
        [desc("cents"), "product_id"],
        {"position": lit(1), "running_cents": col("cents")},
    )
    return ranked.select(
        "product_id",
        "position",
        "units",
        from_cents("cents").alias("revenue"),
        safe_divide("running_cents", product_totals.agg(F.sum("cents")).scalar()).alias(
            "running_share"
        ),
    )


def find_co_purchased_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that share at least two orders. ``lift`` is the ratio of observed to chance co-occurrence."""
    basket_items = (
        items.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )
    basket_items = materialize(basket_items, "members")
    n_baskets = basket_items.agg(count_distinct("basket")).scalar()
    lift = col("shared") / col("baskets_a") * n_baskets / col("baskets_b")
    return (
        find_recurring_pairs(basket_items)
        .withColumn("lift", lift)
        .toDF("product_a", "product_b", "orders", "orders_a", "orders_b", "lift")
    )


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of known categories that meet both ``min_support`` and ``min_baskets``.

    Categories are deduplicated per order, so basket size is bounded by the category count regardless of order size.
    """
    categories = products.where(col("category_name") != UNKNOWN_CATEGORY).select(
        "product_id", "category_name"
    )
    categorized_items = skew_safe_join(
        items.where(col("order_id").isNotNull()), categories.distinct(), "product_id"
    )
    baskets = categorized_items.groupBy("order_id").agg(
        collect_set("category_name").alias("items")
    )
    baskets = materialize(baskets.select("items"), "baskets")

    n_baskets = baskets.count()
    if n_baskets < max(min_baskets, 1):
        itemsets = create_small_df(
            items.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # FPGrowth takes support as a fraction. Subtract half a basket to keep itemsets exactly at the threshold.
        support_threshold = (
            max(min_support * n_baskets, min_baskets, 1) / n_baskets - 0.5 / n_baskets
        )
        n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        itemsets = (
            FPGrowth(minSupport=support_threshold, numPartitions=n_partitions)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("n_categories"),
        col("freq").alias("orders"),
        safe_divide("freq", lit(n_baskets)).alias("support"),
    ).where((col("orders") >= min_baskets) & (col("support") >= min_support))
