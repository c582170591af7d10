"""The slowly changing customer dimension: current snapshot (Type 1) and address history (Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct

from tillhouse.incremental.current import MergeOnReadTable
from tillhouse.incremental.merge import VERSION_COLUMNS
from tillhouse.models.marts import build_customer_dimension
from tillhouse.models.staging import STAGING_VIEWS, Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.periods import build_scd2_periods, with_version_as_of
from tillhouse.operators.rows import union_all
from tillhouse.sources.storage import materialize

ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")


def upsert_customers(dimension: MergeOnReadTable, updates: DataFrame) -> None:
    """Upsert customers, using the same cleaning and key generation as a full rebuild."""
    dimension.merge(build_customer_dimension(_stage_updates(updates)))


def build_address_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history, with a validity period for each address of a customer id.

    Staged customers provide the initial version, which has no start time; duplicates resolve to the minimum
    address, nulls last. Updates apply in change-time order regardless of late or duplicate delivery, and
    an update that leaves the normalized address unchanged does not create a version.
    """
    address = struct(*ADDRESS_COLUMNS)
    has_id = col("customer_id").isNotNull()
    nulls_last = struct(
        *(part for name in ADDRESS_COLUMNS for part in (isnull(name), name))
    )
    initial = (
        customers.where(has_id)
        .groupBy("customer_id")
        .agg(F.min(nulls_last).alias("address"))
    )
    changes = (
        _stage_updates(updates)
        .where(has_id)
        .groupBy("customer_id", "changed_at")
        .agg(max_by(address, "update_id").alias("address"))
    )
    events = union_all(
        df.select("*", *(f"address.{name}" for name in ADDRESS_COLUMNS)).drop("address")
        for df in (initial, changes)
    )
    history = build_scd2_periods(events, "customer_id", "changed_at", ADDRESS_COLUMNS)
    return history.withColumn("is_current", col("valid_to").isNull())


def join_address_at_purchase(staging: Staging, updates: DataFrame) -> DataFrame:
    """Join staged items to their orders and to the customer's address as of the purchase time.

    Version and address are null if the purchase time is missing or no version matches. ``current_state`` comes
    from the customer's latest version. The as-of lookup runs once per order and never causes fan-out.
    """
    history = materialize(
        build_address_history(staging.customers, updates), "addresses"
    )
    orders = staging.orders.select("order_id", "customer_id", "purchased_at")
    orders = with_version_as_of(orders, history, "customer_id", "purchased_at")
    join_keys = ["customer_id", "version"]
    orders = skew_safe_join(
        orders, history.select(*join_keys, *ADDRESS_COLUMNS), join_keys, "left"
    )
    current_states = history.where("is_current").select(
        "customer_id", col("state").alias("current_state")
    )
    sales = skew_safe_join(
        staging.order_items,
        skew_safe_join(orders, current_states, "customer_id", "left"),
        "order_id",
    )
    return sales.select(
        "order_id",
        "order_item_id",
        "customer_id",
        "purchased_at",
        "price",
        "version",
        *ADDRESS_COLUMNS,
        "current_state",
    )


def _stage_updates(updates: DataFrame) -> DataFrame:
    return STAGING_VIEWS["customers"].apply(updates, *VERSION_COLUMNS)
