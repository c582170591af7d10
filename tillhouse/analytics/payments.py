"""Payment mix analysis and allocation of payments to order items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import cents, from_cents, safe_divide
from tillhouse.operators.joins import with_group_totals


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute payment and order counts, amount, monthly share and mean installments by purchase month and type."""
    dated_orders = orders.select(
        "order_id", month_start("purchased_at").alias("month")
    ).dropna()
    # Pre-aggregate both sides by order so a hot key contributes one row per month or payment type to the join.
    order_months = dated_orders.groupBy("order_id", "month").agg(
        count("*").alias("copies")
    )
    aggs = {
        "payments": count("*"),
        "cents": F.sum(cents("payment_value")),
        "installments": F.sum(col("payment_installments").cast("double")),
        "with_installments": count("payment_installments"),
    }
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    totals = (
        order_payments.join(order_months, "order_id")
        .groupBy("month", "payment_type")
        .agg(
            count_distinct("order_id").alias("orders"),
            *(F.sum(col(name) * col("copies")).alias(name) for name in aggs),
        )
    )
    return totals.select(
        "month",
        "payment_type",
        "payments",
        "orders",
        from_cents("cents").alias("amount"),
        safe_divide("cents", F.sum("cents").over(Window.partitionBy("month"))).alias(
            "share"
        ),
        safe_divide("installments", "with_installments").alias("mean_installments"),
    )


def allocate_payments(facts: DataFrame) -> DataFrame:
    """Add ``allocated_payment``: the order's payment prorated by each fact row's price plus freight.

    Unlike ``payment_value``, it is additive across all dimensions. Orders with a zero total are split evenly.
    ``facts`` is scanned twice, so it should be materialized first.
    """
    billed_cents = cents("price") + cents("freight_value")
    totals = with_group_totals(
        facts,
        "order_id",
        F.sum(billed_cents).alias("_billed"),
        count("*").alias("_facts"),
    )
    share = coalesce(safe_divide(billed_cents, "_billed"), 1 / col("_facts"))
    return totals.select(
        *facts.columns, (col("payment_value") * share).alias("allocated_payment")
    )
