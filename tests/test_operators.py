import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeway.operators.dictionaries import UNSEEN_INDEX, build_dictionaries, encode
from gaugeway.operators.joins import fanout_join, lookup_join, prepared_join
from gaugeway.operators.measures import (
    WindowSpec,
    aggregate_by_window,
    min_max_avg_aggregates,
)
from gaugeway.operators.ranking import with_row_number, top_n, top_n_per_group
from gaugeway.operators.sampling import (
    weighted_choice,
    train_test_split,
    with_row_identity,
)
from gaugeway.plans.reuse import materialize
from gaugeway.plans.sizing import SHARD_ROWS_KEY, repartition_if_small
from gaugeway.session import configured
from tests.support import assert_same_rows, get_executed_plan, rows_of


@pytest.fixture
def no_coalescing(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_keyed_df(spark, keys, value_col):
    return spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], f"key int, {value_col} int"
    )


def get_largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in rows_of(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = make_keyed_df(spark, [1] * 90 + [None] * 30 + [2, 3, 4] * 7, "a")
    lookup_df = make_keyed_df(spark, [1, 1, 2, 5, None], "b")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [1, None])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, no_coalescing, hot_key
):
    df = make_keyed_df(spark, [hot_key] * 900, "a")
    joined_df = lookup_join(df, make_keyed_df(spark, [1], "b"), ["key"], "left")
    assert get_largest_partition_fraction(joined_df) < 0.35


@pytest.mark.parametrize(("left", "right"), [(200, 1), (1, 200), (60, 60)])
def test_fanout_join_is_correct_and_balanced_with_skew_on_either_side(
    spark, as_if_large, no_coalescing, left, right
):
    left_df = make_keyed_df(spark, [1] * left + [2, None], "a")
    right_df = make_keyed_df(spark, [1] * right + [2, None], "b")
    joined_df = fanout_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_largest_partition_fraction(joined_df) < 0.35


def test_fanout_join_spreads_small_skewed_inputs_across_partitions(
    spark, no_coalescing
):
    left_df, right_df = (
        materialize(make_keyed_df(spark, [1] * 60, value_col).coalesce(1))
        for value_col in "ab"
    )
    with configured(spark, {SHARD_ROWS_KEY: "100"}):
        assert (
            get_largest_partition_fraction(fanout_join(left_df, right_df, ["key"]))
            < 0.35
        )


def test_prepared_join_does_not_reshuffle_cached_side(spark, as_if_large):
    df = materialize(make_keyed_df(spark, [1] * 50 + [2, 3], "a"))
    lookup_df = make_keyed_df(spark, [1, 2], "b")
    with prepared_join(df, ["key"]) as join:
        assert_same_rows(join(lookup_df), lookup_df.join(df, "key"))
        plan_above_cache = get_executed_plan(join(lookup_df)).partition(
            "InMemoryRelation"
        )[0]
    assert plan_above_cache.count("Exchange hashpartitioning") == 1


def test_prepared_join_recomputes_after_cache_is_cleared(spark, as_if_large):
    df = materialize(make_keyed_df(spark, [1] * 50 + [2, 3], "a"))
    lookup_df = make_keyed_df(spark, [1, 2], "b")
    with prepared_join(df, ["key"]) as join:
        spark.catalog.clearCache()
        assert_same_rows(join(lookup_df), lookup_df.join(df, "key"))


def test_repartitions_only_when_table_has_too_few_files(spark):
    def make_materialized_df(num_files):
        return materialize(
            spark.range(0, 80_000, 1, num_files).selectExpr("xxhash64(id) AS id")
        )

    assert "Exchange" in get_executed_plan(
        repartition_if_small(make_materialized_df(1), "id")
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(make_materialized_df(2), "id")
    )


def test_row_numbers_are_consecutive_across_partitions(spark, no_coalescing):
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = with_row_number(make_keyed_df(spark, values, "a"), [F.desc("key")])
    assert len(numbered_df.inputFiles()) > 1
    expected = list(enumerate(sorted(values, reverse=True), start=1))
    assert rows_of(numbered_df.select("place", "key")) == expected


def test_top_n_applies_limit_before_shuffle(spark):
    df = make_keyed_df(spark, [5, 5, 5, 9], "a")
    top_overall_df = top_n(df, [F.desc("key"), "a"], 2)
    top_per_key_df = top_n_per_group(df, ["key"], [F.desc("a")], 2)
    assert rows_of(top_overall_df) == [(1, 9, 3), (2, 5, 0)]
    assert rows_of(top_per_key_df) == [(5, 1, 2), (5, 2, 1), (9, 3, 1)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_overall_df)
    assert "Partial" in get_executed_plan(top_per_key_df)


def test_top_n_ranks_in_order_when_limit_exceeds_row_count(spark, no_coalescing):
    assert (
        rows_of(top_n(spark.range(5), [F.desc("id")], 10))
        == [(5 - n, n) for n in range(5)][::-1]
    )


def test_averages_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1.668, -1.668), (0.265, -0.265)], "up double, down double"
    )
    stats = df.agg(*min_max_avg_aggregates(["up", "down"], decimals=3)).first()
    assert (stats.avg_up, stats.avg_down) == (0.967, -0.967)


@pytest.mark.parametrize(
    ("windows", "starts"),
    [(WindowSpec("12 hours", "6 hours"), [0, 6]), (WindowSpec("6 hours"), [6])],
)
def test_window_start_is_inclusive_and_end_is_exclusive(spark, windows, starts):
    df = spark.range(1).select(F.timestamp_seconds(F.lit(6 * 3600)).alias("event_time"))
    assert [
        row[0].hour
        for row in rows_of(aggregate_by_window(df, [], windows, [F.count("*")]))
    ] == starts


def test_duplicate_rows_are_split_independently_and_deterministically(
    spark, as_if_large
):
    def get_split_rows(df):
        return rows_of(
            train_test_split(with_row_identity(df), "row_id", 0.2).drop("row_id")
        )

    keys = [7] * 2000 + [None] * 500 + list(range(3500))
    df = make_keyed_df(spark, keys, "a").select("key")
    split_rows = get_split_rows(df)
    assert Counter(key for key, _ in split_rows) == Counter(keys)
    assert split_rows == get_split_rows(
        df.repartition(3).sortWithinPartitions(F.desc("key"))
    )
    for rows in (split_rows, [row for row in split_rows if row[0] == 7]):
        test_fraction = sum(subset == "test" for _, subset in rows) / len(rows)
        assert abs(test_fraction - 0.2) < 2 / math.sqrt(len(rows))


def test_weighted_choice_respects_weights_and_seed(spark):
    weights = {"a": 1, "never": 0, "b": 3}
    samples = rows_of(
        spark.range(8000).select(
            weighted_choice("id", weights), weighted_choice("id", weights, seed=1)
        )
    )
    frequencies = {pair: count / 8000 for pair, count in Counter(samples).items()}
    expected = {
        ("a", "a"): 1 / 16,
        ("a", "b"): 3 / 16,
        ("b", "a"): 3 / 16,
        ("b", "b"): 9 / 16,
    }
    assert frequencies == pytest.approx(expected, abs=0.02)
    with pytest.raises(ValueError):
        weighted_choice("id", {"a": -1, "b": 2})


def test_unknown_and_null_codes_are_encoded_as_unseen(spark):
    def make_codes_df(*values):
        return spark.createDataFrame(list(enumerate(values)), "row int, code string")

    dictionaries = build_dictionaries(make_codes_df("b", "", "B", None, "b"), ["code"])
    encoded_df = encode(
        make_codes_df("", "B", "b", "new", None), dictionaries, ["code"]
    )
    assert [code for _, code in rows_of(encoded_df)] == [
        0,
        1,
        2,
        UNSEEN_INDEX,
        UNSEEN_INDEX,
    ]
