"""Anomaly detection for broken or incomplete daily loads.

Every day, including the earliest, is compared with the other days. Baselines use medians to be robust to
bad loads and sale days. Days with no orders are excluded from baselines, so a long gap alerts until it ends.
High volume alone is not an anomaly; an order count is too high only if it has more duplicate IDs than usual.

All windows here operate on one row per day, series and metric, regardless of source table size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    coalesce,
    col,
    concat,
    dayofweek,
    exp,
    greatest,
    inline,
    lit,
    nullif,
    percentile,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.models.staging import Staging
from tillhouse.operators.rows import union_all
from tillhouse.quality.load_metrics import DEFECT_FLAGS, SERIES_KEYS, daily_load_metrics
from tillhouse.sources.storage import materialize

ALERT_THRESHOLD = 5.0

_BASELINE_HALF_WINDOW_DAYS = 14
_OUTLIER_THRESHOLD = 3
# 80% of one-sided deviations fall within this many standard errors.
_SCATTER_QUANTILE, _ERRORS_AT_QUANTILE = 0.8, 0.84
_LOG_PRICE_SPREAD = 1.0


def detect_load_anomalies(
    staging: Staging, threshold: float = ALERT_THRESHOLD, as_of: date | None = None
) -> DataFrame:
    """Return the scored metrics at least ``threshold`` standard errors from baseline, with their ``alert`` type.

    ``as_of`` is the last day for which a load is due. Without it, a missing latest load cannot be detected.
    """
    daily_metrics = materialize(daily_load_metrics(staging, as_of), "daily-metrics")
    alerts = score_days(daily_metrics).where(F.abs("score") >= threshold)
    alert_type = (
        when(col("score") > 0, "too_high")
        .when(col("observed") == 0, "missing")
        .otherwise("too_low")
    )
    return alerts.withColumn("alert", alert_type)


def score_days(daily_metrics: DataFrame) -> DataFrame:
    """Return one row per series, day and ``metric``, with its ``observed`` and ``expected`` values and ``score``.

    The score is a z-score, so small and large states can share one threshold. It uses the theoretical standard
    error of a count or, for an overdispersed metric, an empirical estimate from the metric's other days.
    """
    deviations = union_all(
        [_volume_deviations(daily_metrics), _defect_deviations(daily_metrics)]
    )
    abs_deviation = when(col("has_orders"), F.abs("deviation"))
    dispersion = percentile(abs_deviation, _SCATTER_QUANTILE).over(
        Window.partitionBy(*SERIES_KEYS, "metric")
    )
    score = col("deviation") / greatest(dispersion / _ERRORS_AT_QUANTILE, lit(1.0))
    return deviations.select(
        "full_date",
        *SERIES_KEYS,
        "metric",
        "observed",
        "expected",
        score.alias("score"),
    )


def _volume_deviations(daily_metrics: DataFrame) -> DataFrame:
    """Compute order, revenue and typical price deviations, assuming each series has a constant share of shop orders.

    A day with no orders is scored on the cumulative gap, since no single day is significant in a small state.
    Days with no orders shop-wide do not count toward a state's gap.
    """
    orders = col("orders")
    revenue = col("revenue")
    series_window = Window.partitionBy(*SERIES_KEYS)
    order_share = F.sum("distinct_orders").over(series_window) / F.sum(
        "shop_orders"
    ).over(series_window)
    # The baselines have one row per calendar day, so they are small enough to broadcast.
    metrics_df = daily_metrics.join(
        broadcast(_shop_baselines(daily_metrics)), "full_date"
    ).withColumns(
        {
            "expected_orders": greatest(
                order_share * col("usual_orders"), "distinct_orders"
            )
            * col("usual_copies"),
            "last_order_date": F.max(when(orders > 0, col("full_date"))).over(
                series_window.orderBy("full_date")
            ),
        }
    )
    expected_orders = col("expected_orders")
    gap_window = Window.partitionBy(*SERIES_KEYS, "last_order_date").orderBy(
        "full_date"
    )
    is_gap_day = (orders == 0) & ((col("scope") == "shop") | (col("shop_orders") > 0))
    metrics_df = metrics_df.withColumn(
        "missed_orders", F.sum(when(is_gap_day, expected_orders)).over(gap_window)
    )
    # Observing zero orders when n are expected has probability exp(-n), roughly a z-score of sqrt(2n).
    order_deviation = when(orders == 0, -sqrt(2 * col("missed_orders"))).otherwise(
        _count_deviation(orders, expected_orders)
    )

    # A sum of varying order values has the variance of a count of equal-value orders, each worth one unit.
    # A single large order is not a load failure, so the day's own orders may increase the unit.
    expected_revenue = expected_orders * col("usual_value")
    revenue_unit = greatest(
        "usual_unit",
        when(revenue > expected_revenue, safe_divide("squared_values", revenue)),
    )
    revenue_deviation = _count_deviation(
        safe_divide(revenue, revenue_unit), safe_divide(expected_revenue, revenue_unit)
    )
    mean_log_price = safe_divide("log_prices", "priced_orders")
    price_deviation = (
        (mean_log_price - col("usual_log_price"))
        * sqrt("priced_orders")
        / _LOG_PRICE_SPREAD
    )
    metric_structs = array(
        _metric_struct("orders", orders, expected_orders, order_deviation),
        _metric_struct("revenue", revenue, expected_revenue, revenue_deviation),
        _metric_struct(
            "typical_price",
            exp(mean_log_price),
            exp("usual_log_price"),
            price_deviation,
        ),
    )
    return metrics_df.select(
        "full_date",
        *SERIES_KEYS,
        (orders > 0).alias("has_orders"),
        inline(metric_structs),
    )


def _shop_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Return shop-wide baselines per calendar day: order count adjusted for season and weekday, and per-order values."""
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(dayofweek("full_date"))
    nonzero_orders = nullif("distinct_orders", lit(0))
    shop_metrics = daily_metrics.where(col("scope") == "shop").withColumns(
        {
            "weight": coalesce(
                _window_median(nonzero_orders, weekday_window)
                / _window_median(nonzero_orders, global_window),
                lit(1.0),
            ),
            "open_days": F.count(nonzero_orders).over(
                global_window.orderBy("full_date")
            ),
        }
    )
    rolling_window = global_window.orderBy("open_days").rangeBetween(
        -_BASELINE_HALF_WINDOW_DAYS, _BASELINE_HALF_WINDOW_DAYS
    )
    return shop_metrics.select(
        "full_date",
        col("distinct_orders").alias("shop_orders"),
        (
            _window_median(nonzero_orders / col("weight"), rolling_window)
            * col("weight")
        ).alias("usual_orders"),
        _window_median(safe_divide("orders", "distinct_orders"), global_window).alias(
            "usual_copies"
        ),
        _window_median(safe_divide("revenue", "orders"), rolling_window).alias(
            "usual_value"
        ),
        _window_median(safe_divide("squared_values", "revenue"), global_window).alias(
            "usual_unit"
        ),
        _window_median(
            safe_divide("log_prices", "priced_orders"), rolling_window
        ).alias("usual_log_price"),
    )


def _defect_deviations(daily_metrics: DataFrame) -> DataFrame:
    """Compare each defect's daily rate with its baseline rate across non-outlier days."""
    daily_defects = daily_metrics.where("orders > 0").unpivot(
        ["full_date", *SERIES_KEYS, "distinct_orders"],
        list(DEFECT_FLAGS),
        "defect",
        "hit",
    )
    n_defects = col("hit")
    n_orders = col("distinct_orders")
    defect_window = Window.partitionBy(*SERIES_KEYS, "defect")

    def compute_defect_rate(condition: Column) -> Column:
        return safe_divide(
            *(
                F.sum(when(condition, count)).over(defect_window)
                for count in (n_defects, n_orders)
            )
        )

    positive_deviation = greatest(
        _proportion_deviation(n_defects, col("expected") * n_orders, n_orders), lit(0.0)
    )
    daily_defects = daily_defects.withColumn("expected", compute_defect_rate(lit(True)))
    return daily_defects.withColumn(
        "expected", compute_defect_rate(positive_deviation < _OUTLIER_THRESHOLD)
    ).select(
        "full_date",
        *SERIES_KEYS,
        lit(True).alias("has_orders"),
        concat("defect", lit("_rate")).alias("metric"),
        (n_defects / n_orders).alias("observed"),
        "expected",
        positive_deviation.alias("deviation"),
    )


def _window_median(value: Column, window: WindowSpec) -> Column:
    return percentile(value, 0.5).over(window)


def _count_deviation(observed: Column, expected: Column) -> Column:
    """Return a Poisson count's z-score. The Anscombe transform gives a standard error near 1, even for small means."""
    return 2 * (sqrt(observed + 3 / 8) - sqrt(expected + 3 / 8))


def _proportion_deviation(observed: Column, expected: Column, total: Column) -> Column:
    """Return the z-score of a binomial count out of ``total``, using Anscombe's arcsine transform."""
    observed_angle, expected_angle = (
        asin(sqrt((count + 3 / 8) / (total + 3 / 4))) for count in (observed, expected)
    )
    return 2 * sqrt(total + 1 / 2) * (observed_angle - expected_angle)


def _metric_struct(
    name: str, observed: Column, expected: Column, deviation: Column
) -> Column:
    return struct(
        lit(name).alias("metric"),
        observed.cast("double").alias("observed"),
        expected.alias("expected"),
        deviation.alias("deviation"),
    )
