"""Test generic operators against brute-force results on small tables with hot keys, nulls and ties."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
)
from tillhouse.operators import bloom, joins
from tillhouse.operators.calendars import fill_missing_days
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import (
    find_hot_keys,
    skew_aware_left_join,
    skew_safe_join,
)
from tillhouse.operators.pairs import find_recurring_pairs
from tillhouse.operators.periods import build_scd2_periods
from tillhouse.operators.quantiles import exact_medians, with_quantile_scores
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import repeat_rows
from tillhouse.session import create_small_df, temporary_settings

# Disable broadcasts and lower the AQE thresholds so Spark plans a few megabytes as it would terabytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def sides(spark, rng):
    keys = ["hot"] * 10 + [None, *"abcdefgh"]
    return [
        create_small_df(
            spark,
            [(rng.choice(keys), n) for n in range(size)],
            f"key string, {name} int",
        )
        for name, size in (("left_no", 60), ("right_no", 15))
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(sides, how):
    left, right = sides
    assert_same_rows(
        skew_safe_join(left, right, "key", how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("words", [1, bloom.FILTER_WORDS], ids=["overfull", "roomy"])
def test_bloom_filtered_joins_are_exact(spark, monkeypatch, words):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    df = spark.range(900).selectExpr("id", "nullif(id % 400, 7) AS key")
    keys = spark.range(0, 300, 5).selectExpr("nullif(id, 10) AS key")
    with temporary_settings(spark, NO_BROADCASTS):
        for join, how in (
            (bloom.with_keys, "left_semi"),
            (bloom.without_keys, "left_anti"),
        ):
            assert_same_rows(
                join(df, keys, "key"), df.join(keys, "key", how).select(df.columns)
            )


def test_bloom_filter_has_bounded_size_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 256)
    bloom_filter = bloom.build_bloom_filter(spark.range(1_000), "id")
    assert bloom_filter.count() <= 256
    assert (
        1_000
        <= bloom.filter_possible_matches(
            spark.range(11_000), bloom_filter, "id"
        ).count()
        < 1_200
    )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint and int"):
        skew_safe_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_skew_safe_join_splits_hot_key_between_aggregations(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * 7919 AS amount"
    )
    key_counts = df.groupBy("key").agg(count("*").alias("size"))

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(F.sum(col("amount") / col("size")))

    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" not in get_final_plan(
            aggregate_by_key(df.join(key_counts, "key"))
        )
        assert "skew=true" in get_final_plan(
            aggregate_by_key(skew_safe_join(df, key_counts, "key"))
        )


def test_skew_aware_left_join_splits_right_side_hot_key(spark, monkeypatch):
    left = spark.range(2_000).selectExpr("nullif(id * 50, 50) AS key")
    right = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * 7919 AS amount"
    )
    assert find_hot_keys(right, "key") == []
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", 0)
    assert find_hot_keys(right, "key") == [0]
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" not in get_final_plan(
            skew_safe_join(left, right, "key", "left")
        )
        assert "skew=true" in get_final_plan(skew_aware_left_join(left, right, "key"))
    assert_same_rows(
        skew_aware_left_join(left, right, "key"), left.join(right, "key", "left")
    )


@pytest.mark.parametrize("small_basket", [0, 5, 500])
def test_recurring_pairs_are_independent_of_basket_size_threshold(
    spark, rng, small_basket
):
    items = [f"i{n}" for n in range(60)]
    baskets = [
        {"hot", *rng.sample(items, rng.choice([0, 1, 2, 3, 8]))} for _ in range(40)
    ]
    baskets += [
        {
            "hot",
            *rng.sample(items, 30),
            *(f"rare{n}" for n in rng.sample(range(40), 15)),
        }
        for _ in range(3)
    ]
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]

    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    pairs = find_recurring_pairs(
        create_small_df(spark, basket_items, "basket string, item string"), small_basket
    )
    assert collect_sorted_rows(pairs) == sort_rows(expected)


def test_component_roots_for_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 299)),
        (1000, 1000),
        (None, 5),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]

    components = {node: {node} for edge in edges if None not in edge for node in edge}
    for src, dst in (edge for edge in edges if None not in edge):
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_component_roots(create_small_df(spark, edges, "a int, b int"), "a", "b")
    ) == sort_rows(expected)


def test_scd2_periods_merge_unchanged_values_within_and_across_hours(spark, rng):
    times = [
        None,
        *(datetime(2024, 1, 1) + timedelta(minutes=13 * n) for n in range(150)),
    ]
    events = [
        (key, time, rng.choice(["x", "x", "x", "y", None]))
        for key, sample_rate in (("hot", 1.0), ("rare", 0.05), ("some", 0.3))
        for time in times
        if rng.random() < sample_rate
    ]
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        starts = [next(run) for _, run in groupby(key_events, lambda event: event[2])]
        ends = [time for _, time, _ in starts[1:]] + [None]
        expected += [
            (key, n, value, start, end)
            for n, ((_, start, value), end) in enumerate(zip(starts, ends), 1)
        ]
    df = create_small_df(spark, events, "key string, time timestamp_ntz, city string")
    assert collect_sorted_rows(
        build_scd2_periods(df, "key", "time", ["city"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_exact_medians(spark, rng, width):
    wide_range = [rng.randrange(-500, 500) for _ in range(301)]
    values_by_key = {
        None: [5],
        "even": [1, 2, 10, 40],
        "wide": wide_range,
        "tied": [3] * 8,
    }
    counts = [
        (key, value, n)
        for key, values in values_by_key.items()
        for value, n in Counter(values).items()
    ]
    medians = exact_medians(
        create_small_df(spark, counts, "key string, value bigint, n bigint"),
        ["key"],
        width,
    )
    assert collect_sorted_rows(medians) == sort_rows(
        (key, statistics.median(values)) for key, values in values_by_key.items()
    )


def test_quantile_scores_count_strictly_smaller_values(spark, rng):
    values = [rng.choice([0, 0, rng.randrange(-50, 50)]) for _ in range(103)]
    df = create_small_df(spark, [(value,) for value in values], "value int")
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // len(values))
        for value in values
    ]
    assert collect_sorted_rows(
        with_quantile_scores(df, {"score": col("value")}, levels=5, width=10)
    ) == sort_rows(expected)


def test_running_totals_continue_across_range_partitions(spark, rng):
    rows = sorted(
        (rng.choice("aaab"), number, rng.randrange(100)) for number in range(2_000)
    )
    expected = [
        (*row, total)
        for group_rows in (
            list(group) for _, group in groupby(rows, lambda row: row[0])
        )
        for row, total in zip(
            group_rows, accumulate(amount for *_, amount in group_rows)
        )
    ]
    shuffled = create_small_df(
        spark, rng.sample(rows, len(rows)), "shelf string, number int, amount int"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(
                with_running_totals(
                    shuffled, ["number"], {"total": col("amount")}, ["shelf"]
                )
            )
            == expected
        )


def test_fill_missing_days_covers_full_date_range_for_each_series(spark):
    days = [date(2024, 2, 28) + timedelta(days=n) for n in range(4)]
    daily = create_small_df(
        spark,
        [("a", days[0], 1), ("a", days[3], 2), (None, days[1], 3)],
        "s string, day date, n int",
    )
    expected = [(None, day, n) for day, n in zip(days, (0, 3, 0, 0))]
    expected += [("a", day, n) for day, n in zip(days, (1, 0, 0, 2))]
    assert collect_sorted_rows(fill_missing_days(daily, "day", ["s"])) == expected


def test_repeat_rows_numbers_every_copy(spark):
    df = create_small_df(
        spark, [("once", 1), ("often", 25_001)], "name string, times bigint"
    )
    repeated = repeat_rows(df, "times", "copy")
    copy_stats = repeated.groupBy("name").agg(
        count_distinct("copy"), F.max("copy"), count("*")
    )
    assert collect_sorted_rows(copy_stats) == [
        ("often", 25_001, 25_001, 25_001),
        ("once", 1, 1, 1),
    ]
