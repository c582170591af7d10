"""Shipping and delivery performance metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    to_date,
    micros_between,
    month_start,
)
from tillhouse.functions.money import cents, from_cents, safe_divide
from tillhouse.operators.calendars import fill_missing_days
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.quantiles import exact_medians
from tillhouse.operators.rows import union_all
from tillhouse.sources.storage import materialize

# Orders in these statuses will never be delivered.
CANCELED_STATUSES = ("canceled", "unavailable")


def is_late() -> Column:
    """Return whether a staged order was delivered after its estimated date, ignoring the time of day."""
    return to_date("delivered_to_customer_at") > to_date("estimated_delivery_at")


def compute_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total and late deliveries and mean and exact median delivery days by purchase month and state."""
    delivered = orders.where(col("order_status") == "delivered").dropna(
        subset=["purchased_at", "delivered_to_customer_at", "estimated_delivery_at"]
    )
    customer_states = customers.groupBy("customer_id", "state").agg(
        count("*").alias("copies")
    )
    weight = coalesce("copies", lit(1))
    durations = skew_safe_join(
        delivered, customer_states, "customer_id", "left"
    ).groupBy(
        month_start("purchased_at").alias("month"),
        "state",
        micros_between("purchased_at", "delivered_to_customer_at").alias("value"),
    )
    durations = durations.agg(
        F.sum(weight).alias("n"), F.sum(weight * is_late().cast("int")).alias("late")
    )
    durations = materialize(durations, "durations")

    medians = exact_medians(durations, ["month", "state"], MICROS_PER_HOUR)
    total_micros = F.sum(
        col("value").cast("decimal(19,0)") * col("n").cast("decimal(18,0)")
    )
    return (
        union_all([durations, medians])
        .groupBy("month", "state")
        .agg(
            F.sum("n").alias("deliveries"),
            F.sum("late").alias("late"),
            (total_micros.cast("double") / F.sum("n") / MICROS_PER_DAY).alias(
                "mean_days"
            ),
            (F.max("median") / MICROS_PER_DAY).alias("median_days"),
        )
    )


def build_seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each seller's units, orders, products, revenue, freight, canceled orders and late shipment rate."""
    lines = skew_safe_join(items, orders, "order_id")
    shipped_late = col("delivered_to_carrier_at") > col("ship_limit_at")
    # Pre-aggregate by order and by product to spread high-volume sellers across tasks and avoid skew.
    partial_aggs = lines.groupingSets(
        [["seller_id", "order_id"], ["seller_id", "product_id"]],
        "seller_id",
        "order_id",
        "product_id",
    ).agg(
        count("*").alias("units"),
        F.sum(cents("price")).alias("revenue"),
        F.sum(cents("freight_value")).alias("freight"),
        bool_or(col("order_status") == "canceled").alias("canceled"),
        count_if(shipped_late).alias("late"),
        count(shipped_late).alias("timed"),
    )

    def get_order_measure(measure: str) -> Column:
        return when(col("order_id").isNotNull(), col(measure))

    return partial_aggs.groupBy("seller_id").agg(
        F.sum(get_order_measure("units")).alias("units"),
        count("order_id").alias("orders"),
        count("product_id").alias("products"),
        from_cents(F.sum(get_order_measure("revenue"))).alias("revenue"),
        from_cents(F.sum(get_order_measure("freight"))).alias("freight"),
        count_if(get_order_measure("canceled")).alias("canceled_orders"),
        safe_divide(
            F.sum(get_order_measure("late")), F.sum(get_order_measure("timed"))
        ).alias("late_share"),
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count undelivered orders, and the overdue subset, at the end of each day.

    To avoid exploding to one row per order per open day, each order emits a +1 delta when it opens or
    becomes overdue and a -1 delta on delivery. A running sum over the calendar gives the daily counts.
    """
    purchase_date = to_date("purchased_at")
    delivery_date = to_date("delivered_to_customer_at")
    day_after_estimate = date_add(to_date("estimated_delivery_at"), 1)
    overdue_from = when(
        day_after_estimate.isNotNull(), greatest(purchase_date, day_after_estimate)
    )

    def is_open_on(day: Column) -> Column:
        return (
            day.isNotNull() & (delivery_date.isNull() | (delivery_date > day))
        ).cast("int")

    def make_delta(
        day: Column, purchases: int, opened: Column, overdue: Column
    ) -> Column:
        return struct(
            day.alias("full_date"),
            lit(purchases).alias("purchases"),
            opened.alias("open"),
            overdue.alias("overdue"),
        )

    deltas = array(
        make_delta(purchase_date, 1, is_open_on(purchase_date), lit(0)),
        make_delta(overdue_from, 0, lit(0), is_open_on(overdue_from)),
        make_delta(
            delivery_date, 0, -is_open_on(purchase_date), -is_open_on(overdue_from)
        ),
    )
    is_canceled = coalesce(col("order_status").isin(*CANCELED_STATUSES), lit(False))
    events = (
        orders.where(purchase_date.isNotNull() & ~is_canceled)
        .select(inline(deltas))
        .dropna()
    )
    daily = events.groupBy("full_date").agg(
        *(F.sum(name).alias(name) for name in ("purchases", "open", "overdue"))
    )

    purchase_day = when(col("purchases") > 0, col("full_date"))
    global_window = Window.partitionBy()
    in_range = col("full_date").between(
        F.min(purchase_day).over(global_window), F.max(purchase_day).over(global_window)
    )
    daily = daily.withColumn("in_range", in_range).where("in_range").drop("in_range")
    running_window = Window.orderBy("full_date")
    return fill_missing_days(daily, "full_date").select(
        "full_date",
        F.sum("open").over(running_window).alias("open_orders"),
        F.sum("overdue").over(running_window).alias("overdue_orders"),
    )
