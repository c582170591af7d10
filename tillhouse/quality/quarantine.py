"""Quarantine invalid rows instead of failing the whole load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    size,
    transform,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import union_all
from tillhouse.quality.raw_suites import RAW_SUITES, Suite
from tillhouse.quality.rules import with_broken_rules
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import join_path, materialize, short_lived_scratch
from tillhouse.sources.tables import overwrite_table

ACCEPTED = "accepted"
BROKEN_RULE = "broken_rule"
NO_ACCEPTED_ORDER = "no_accepted_order"


def classify_rows(
    df: DataFrame, suite: Suite, accepted_orders: DataFrame | None = None
) -> DataFrame:
    """Add ``outcome`` and ``broken_rules``, which lists each row's violations as ``column rule`` strings.

    If ``accepted_orders`` (one row per order ID) is given, a row must also match one of them to be accepted.
    """
    rules = suite.rules_for(df)
    validated_df = with_broken_rules(df, rules)
    outcome = when(size("broken_rules") > 0, BROKEN_RULE)
    if accepted_orders is not None:
        accepted_ids = accepted_orders.select("order_id", lit(True).alias("_has_order"))
        validated_df = skew_safe_join(validated_df, accepted_ids, "order_id", "left")
        outcome = outcome.when(col("_has_order").isNull(), NO_ACCEPTED_ORDER)
    rule_labels = lit([f"{rule.column} {rule.name}" for rule in rules])
    return validated_df.select(
        *df.columns,
        outcome.otherwise(ACCEPTED).alias("outcome"),
        transform("broken_rules", lambda index: get(rule_labels, index)).alias(
            "broken_rules"
        ),
    )


def quarantine_raw_rows(raw_tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Split raw orders, items and payments into tables under ``target``/accepted and ``target``/quarantine.

    Quarantining an order cascades to its items and payments, so the accepted tables contain no orphans.
    Returns row and distinct order counts per table and outcome, computed from the written tables.
    """
    orders_suite, *child_suites = RAW_SUITES
    spark = raw_tables[orders_suite.table].sparkSession

    def split_and_write(
        suite: Suite, accepted_orders: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        df = raw_tables[suite.table]
        table_name = f"raw_{suite.table}"
        is_accepted = col("outcome") == ACCEPTED
        with short_lived_scratch(spark):
            classified_df = materialize(
                classify_rows(df, suite, accepted_orders), "judged"
            )
            outputs = {
                join_path(target, "accepted"): classified_df.where(is_accepted).select(
                    df.columns
                ),
                join_path(target, "quarantine"): classified_df.where(~is_accepted),
            }
            accepted_df, rejected_df = run_concurrently(
                spark,
                lambda path: overwrite_table(outputs[path], path, table_name),
                outputs,
            )
        outcomes = union_all(
            [accepted_df.withColumn("outcome", lit(ACCEPTED)), rejected_df]
        )
        return accepted_df, outcomes.select(
            lit(table_name).alias("table_name"), "outcome", "order_id"
        )

    accepted_orders, order_outcomes = split_and_write(orders_suite)
    child_results = run_concurrently(
        spark, lambda suite: split_and_write(suite, accepted_orders), child_suites
    )
    return (
        union_all([order_outcomes, *(outcomes for _, outcomes in child_results)])
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"), count_distinct("order_id").alias("n_orders"))
    )
