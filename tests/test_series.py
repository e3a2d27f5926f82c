"""Tests that compare the skew-handling operators with the equivalent plain windows and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import series
from skyledger.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from skyledger.schema import BIGINT, DOUBLE, POSITION, struct_of
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture(scope="module")
def points(spark):
    """Return time series with dense, sparse and empty blocks, and rows on both sides of each block boundary."""
    rng, rows = random.Random(3), []
    for latitude, count in enumerate([1, 2, 9, 60, 600]):
        offsets = [-500, -100, -1, 0, 1, 100, *rng.sample(range(-900, 900), 30)]
        timestamps = {
            rng.randint(1, 25) * series.BLOCK_SECONDS + rng.choice(offsets)
            for _ in range(count)
        }
        rows += [
            {
                "latitude": latitude,
                "longitude": 0,
                "dt": dt,
                "value": rng.choice([None, 1, 5]),
            }
            for dt in timestamps
        ]
    return make_df(
        spark,
        rows,
        struct_of(latitude=DOUBLE, longitude=DOUBLE, dt=BIGINT, value=BIGINT),
    )


def full_series_window():
    return Window.partitionBy(*POSITION).orderBy("dt")


@pytest.mark.parametrize("reach", [1, 3])
def test_row_range_window_finds_adjacent_rows_across_gaps(points, reach):
    def build_columns(window):
        return {
            "before": F.lag("dt", reach).over(window),
            "after": F.lead("value", reach).over(window),
        }

    result_df = series.apply_row_range_window(
        points, POSITION, "dt", series.time_block(), build_columns, reach
    )
    assert_same_rows(result_df, points.withColumns(build_columns(full_series_window())))


def test_time_range_window_spans_block_boundaries(points):
    def build_columns(window):
        return {"around": F.sum("value").over(window.rangeBetween(-500, 100))}

    result_df = series.apply_time_range_window(
        points, build_columns, look_back=500, look_ahead=100
    )
    assert_same_rows(result_df, points.withColumns(build_columns(full_series_window())))


@pytest.mark.parametrize("blocks", [1, 7, 2000])
@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_cumulative_aggregates_carry_across_blocks(points, blocks, combine):
    blocked_df = series.with_block(
        points, "dt", series.compute_quantile_boundaries(points, "dt", blocks)
    )
    cumulative_df = series.add_cumulative_column(
        blocked_df, POSITION, ["dt"], "so_far", F.col("value"), combine, total="in_all"
    )
    agg_expr = combine("value")
    expected_columns = {
        "so_far": agg_expr.over(full_series_window()),
        "in_all": agg_expr.over(Window.partitionBy(*POSITION)),
    }
    assert_same_rows(cumulative_df.drop("block"), points.withColumns(expected_columns))


def test_quantile_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(8000).selectExpr(
        "IF(id < 7000, id, id * 1000000000) AS value"
    )
    block_sizes = (
        series.with_block(
            skewed_df,
            "value",
            series.compute_quantile_boundaries(skewed_df, "value", 8),
        )
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_sizes) == 8 and all(
        750 <= row["count"] <= 1250 for row in block_sizes
    )


def test_row_numbers_are_exact_for_ids_beyond_double_precision(spark):
    ids = sorted([-(2**63), -1, 0, *range(2**63 - 300, 2**63)])
    df = make_df(
        spark, [{"id": value} for value in reversed(ids)], struct_of(id=BIGINT)
    )
    assert_same_rows(
        series.add_row_numbers(df, "id", "number"), zip(ids, range(1, 999))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, configured, how):
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    configured("spark.sql.adaptive.enabled", "false")
    left_df = spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 900 END AS key", "id"
    )
    right_df = spark.range(1600).selectExpr("int(id DIV 2) AS key", "id AS match")
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_skewed_keys_are_detected_as_hot(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    assert_same_rows(df.filter(find_hot_keys(df, ["key"])).distinct(), [(-1,)])
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
