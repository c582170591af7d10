"""Recommend products that a buyer has not purchased yet.

Most buyers have one or two purchases, too few for matrix factorisation, but they tend to buy from the same
categories again. A product's score is its share of the buyers in its category times the buyer's category
affinity: the number of products they purchased in it, smoothed with a global popularity prior.

To avoid a cross join of buyers and products, products are ranked once per scope (the ``shelf`` column: one per
category, plus a global scope). A buyer's best candidates must rank highly in a scope they have purchased from.
Rankings are split into small pages: most buyers need only one, and buyers with many purchases join to more.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.dates import to_date
from tillhouse.models.sales import BUYER_KEY
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import repeat_rows
from tillhouse.schemas import UNKNOWN_CATEGORY
from tillhouse.sources.storage import materialize

NUM_RECOMMENDATIONS = 10

# Weight of the global popularity prior, equivalent to this many of a buyer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 3

_PAGE_SIZE = 16


def get_purchases_before(staging: Staging, cutoff: date) -> DataFrame:
    """Return distinct buyer-product pairs purchased before ``cutoff``, with one ``category`` per product."""
    orders = staging.orders.where(to_date("purchased_at") < cutoff)
    buyers = staging.customers.select("customer_id", BUYER_KEY).dropna().distinct()
    buyer_orders = skew_safe_join(orders, buyers, "customer_id")
    purchases = (
        skew_safe_join(staging.order_items, buyer_orders, "order_id")
        .select(BUYER_KEY, "product_id")
        .dropna()
    )
    categories = staging.products.groupBy("product_id").agg(
        F.min("category_name").alias("category")
    )
    return (
        skew_safe_join(purchases, categories, "product_id", "left")
        .fillna(UNKNOWN_CATEGORY)
        .distinct()
    )


def recommend(purchases: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each buyer's top ``n`` products among those purchased only by others, or all of them if fewer exist."""
    purchases = materialize(purchases, "purchases")
    buyer_scopes = (
        purchases.select(BUYER_KEY, _explode_ranking_scopes())
        .groupBy(BUYER_KEY, "shelf")
        .agg(count("*").alias("owned"))
    )
    # The top (owned + n) products in a scope always include n that the buyer has not purchased.
    buyer_scopes = materialize(
        buyer_scopes.withColumn("depth", _rank_to_page(col("owned") + n)), "visits"
    )
    is_within_max_depth = col("page") <= buyer_scopes.agg(F.max("depth")).scalar()
    rankings = materialize(
        _rank_products_by_popularity(purchases).where(is_within_max_depth), "shelves"
    )
    pages = _build_candidate_pages(buyer_scopes, rankings, purchases).select(
        BUYER_KEY, _top_candidates_on_page(n).alias("offers")
    )

    # Each product appears on two pages, so the top n are within the 2n pages with the best first candidates.
    page_window = Window.partitionBy(BUYER_KEY).orderBy(
        get("offers", 0).asc_nulls_last()
    )
    top_pages = pages.withColumn("page_rank", row_number().over(page_window)).where(
        col("page_rank") <= 2 * n
    )
    ranked_product_ids = array_distinct(
        sort_array(flatten(collect_list("offers")))["product_id"]
    )
    top_products = top_pages.groupBy(BUYER_KEY).agg(
        F.slice(ranked_product_ids, 1, n).alias("products")
    )
    recommendations = top_products.select(
        BUYER_KEY, posexplode("products").alias("position", "product_id")
    )
    return recommendations.withColumn("position", col("position") + 1)


def _build_candidate_pages(
    buyer_scopes: DataFrame, rankings: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one row per buyer and candidate page, with its products (``listed``) and purchased ranks (``taken``)."""
    page_keys = ["shelf", "page"]
    entry = struct("place", "product_id", "shelf_share", "shop_share")
    page_products = rankings.groupBy(*page_keys).agg(
        sort_array(collect_list(entry)).alias("listed")
    )
    ranked_purchases = skew_safe_join(purchases, rankings, "product_id")
    purchased_ranks = ranked_purchases.groupBy(BUYER_KEY, *page_keys).agg(
        collect_list("place").alias("taken")
    )
    return skew_safe_join(
        repeat_rows(buyer_scopes, "depth", "page").join(
            purchased_ranks, [BUYER_KEY, *page_keys], "left"
        ),
        page_products,
        page_keys,
    )


def _top_candidates_on_page(n: int) -> Column:
    """Return the first ``n`` unpurchased products on a page, as structs that sort by descending score."""

    def is_unpurchased(product: Column) -> Column:
        return col("taken").isNull() | ~array_contains("taken", product["place"])

    def score_candidate(product: Column) -> Column:
        affinity_score = when(
            col("shelf.category").isNotNull(), col("owned") * product["shelf_share"]
        ).otherwise(0)
        score = affinity_score + GLOBAL_POPULARITY_WEIGHT * product["shop_share"]
        return struct((-score).alias("rank"), product["product_id"].alias("product_id"))

    return transform(F.slice(F.filter("listed", is_unpurchased), 1, n), score_candidate)


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's rank by buyer count (``place``) and purchase share, within its category and globally."""
    buyer_counts = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    scoped_counts = buyer_counts.select(
        "product_id", "buyers", _explode_ranking_scopes()
    )
    ranked = with_running_totals(
        scoped_counts,
        [desc("buyers"), "product_id"],
        {"place": lit(1)},
        within=["shelf"],
    )
    scope_totals = (
        purchases.select(_explode_ranking_scopes())
        .groupBy("shelf")
        .agg(
            count("*").alias("on_shelf"),
            F.max(count("*")).over(Window.partitionBy()).alias("in_shop"),
        )
    )
    return skew_safe_join(ranked, scope_totals, "shelf").select(
        "shelf",
        _rank_to_page(col("place")).alias("page"),
        "place",
        "product_id",
        (col("buyers") / col("on_shelf")).alias("shelf_share"),
        (col("buyers") / col("in_shop")).alias("shop_share"),
    )


def _rank_to_page(rank: Column) -> Column:
    return ceil(rank / _PAGE_SIZE)


def _explode_ranking_scopes() -> Column:
    """Explode each row into two ``shelf`` values: its category scope and the global scope (null category)."""
    global_scope = struct(lit(None).cast("string").alias("category"))
    return explode(array(struct("category"), global_scope)).alias("shelf")
