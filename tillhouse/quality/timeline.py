"""Detect orders whose stage timestamps are out of sequence or inconsistent with their status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tillhouse.functions.dates import MICROS_PER_SECOND, micros_between

# Each rule maps to a pair of stage timestamps; the second must not precede the first.
STAGE_ORDER_RULES = {
    "approved_before_purchase": ("purchased_at", "approved_at"),
    "shipped_before_approval": ("approved_at", "delivered_to_carrier_at"),
    "delivered_before_shipping": (
        "delivered_to_carrier_at",
        "delivered_to_customer_at",
    ),
}


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per staged order and violated ``rule``, with ``gap_seconds`` between out-of-sequence timestamps."""
    is_missing_delivery_time = (col("order_status") == "delivered") & col(
        "delivered_to_customer_at"
    ).isNull()
    violation_exprs = [
        _violation_struct(
            is_missing_delivery_time, "delivered_without_time", lit(None).cast("double")
        )
    ]
    for rule, (stage, next_stage) in STAGE_ORDER_RULES.items():
        gap_seconds = micros_between(next_stage, stage) / MICROS_PER_SECOND
        violation_exprs.append(
            _violation_struct(col(next_stage) < col(stage), rule, gap_seconds)
        )
    exploded_df = orders.select(
        "order_id", explode(array(*violation_exprs)).alias("finding")
    )
    return exploded_df.where(col("finding").isNotNull()).select("order_id", "finding.*")


def _violation_struct(is_violated: Column, rule: str, gap_seconds: Column) -> Column:
    return when(
        is_violated, struct(lit(rule).alias("rule"), gap_seconds.alias("gap_seconds"))
    )
