"""Buyer analytics. One buyer can have many customer IDs because the shop issues a new one for every order."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    months_between,
    unix_date,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import cents, from_cents
from tillhouse.models.sales import BUYER_KEY, Sales
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.operators.rows import sum_by, union_all
from tillhouse.sources.storage import materialize

SCORE_LEVELS = 5
_SCORE_BUCKET_WIDTH = 100_000


def compute_cohort_retention(sales: Sales) -> DataFrame:
    """Compute buyer count, revenue and retention by first-purchase month and months since that purchase."""
    lines = sales.lines(BUYER_KEY).where(col(BUYER_KEY).isNotNull())
    # Pre-aggregate by buyer and month to keep window partitions small, even for the most active buyer.
    activity = sum_by(
        lines, [BUYER_KEY, month_start("full_date").alias("month")], ["revenue_cents"]
    )
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY))
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("buyers"), from_cents(F.sum("revenue_cents")).alias("revenue")
    )
    return cohorts.withColumn(
        "retention",
        col("buyers") / F.max("buyers").over(Window.partitionBy("cohort_month")),
    )


def compute_rfm_metrics(sales: Sales) -> DataFrame:
    """Compute each buyer's ``orders``, ``revenue`` and ``recency_days`` as of the latest sale in the dataset."""
    totals = (
        sales.lines("order_id", BUYER_KEY)
        .groupBy(BUYER_KEY)
        .agg(
            F.max("full_date").alias("last_date"),
            count_distinct("order_id").alias("orders"),
            from_cents(F.sum("revenue_cents")).alias("revenue"),
        )
    )
    observation = Observation()
    totals = materialize(
        totals.observe(observation, F.max(unix_date("last_date")).alias("last_day")),
        "buyers",
    )
    recency = lit(observation.get["last_day"]).cast("int") - unix_date("last_date")
    return totals.where(col(BUYER_KEY).isNotNull()).select(
        BUYER_KEY, recency.alias("recency_days"), "orders", "revenue"
    )


def compute_rfm_scores(sales: Sales) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of buyers who rank strictly lower."""
    score_exprs = {
        "recency_score": -col("recency_days"),
        "orders_score": col("orders"),
        "revenue_score": cents("revenue"),
    }
    return with_quantile_scores(
        compute_rfm_metrics(sales), score_exprs, SCORE_LEVELS, _SCORE_BUCKET_WIDTH
    )


def resolve_identities(*sources: DataFrame) -> DataFrame:
    """Group buyer IDs linked by a shared customer ID, directly or transitively through merged accounts.

    Return one row per buyer ID with its group's minimum ID and size. Only buyers that share a customer ID
    are included in the iterative connected components computation.
    """
    id_pairs = union_all(df.select("customer_id", BUYER_KEY) for df in sources).where(
        col(BUYER_KEY).isNotNull()
    )
    id_bounds = id_pairs.groupBy("customer_id").agg(
        F.min(BUYER_KEY).alias("least"), F.max(BUYER_KEY).alias("greatest")
    )
    shared_ids = id_bounds.where(col("least") != col("greatest"))
    roots = find_component_roots(
        skew_safe_join(id_pairs, shared_ids, "customer_id"), BUYER_KEY, "least"
    )

    group_sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    members = union_all(
        [
            skew_safe_join(roots, group_sizes, "root"),
            group_sizes.withColumn("node", col("root")),
        ]
    )
    return (
        union_all([id_pairs, members.withColumnRenamed("node", BUYER_KEY)])
        .groupBy(BUYER_KEY)
        .agg(
            coalesce(F.min("root"), col(BUYER_KEY)).alias("group_id"),
            coalesce(F.max("size"), lit(1)).alias("group_size"),
        )
    )
