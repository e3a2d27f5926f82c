"""Tests for the key prefilter that excludes non-matching stored rows from a merge."""

import pytest

from skyledger.functions.times import DAY, day_range_filter
from skyledger.operators import sieve
from skyledger.operators.sieve import KeyPrefilter, prefilter_observations
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import make_observation, observations


@pytest.fixture(scope="module")
def stored(spark):
    """Return ten days of rows with 2,000 positions per day."""
    key_exprs = [
        "id % 2000 / 100 AS latitude",
        "0D AS longitude",
        f"id DIV 2000 * {DAY} AS dt",
    ]
    return spark.range(20_000).selectExpr("id", *key_exprs)


@pytest.mark.parametrize("words", [1, 16, sieve.FILTER_WORDS])
def test_no_false_negatives_or_dropped_rows_at_any_filter_saturation(
    stored, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    batch_df = stored.filter("id % 97 = 0")
    prefilter = KeyPrefilter(batch_df.union(batch_df))
    assert batch_df.exceptAll(prefilter.candidates(stored)).isEmpty()
    assert_same_rows(
        prefilter.candidates(stored).union(prefilter.others(stored)), stored
    )


def test_false_positive_rate_is_low_at_capacity(stored, monkeypatch):
    keys_per_word = sieve.FILTER_CAPACITY // sieve.FILTER_WORDS
    monkeypatch.setattr(sieve, "FILTER_WORDS", 64)
    batch_df = stored.filter(f"id % {20_000 // (64 * keys_per_word)} = 0")
    assert (
        KeyPrefilter(batch_df).candidates(stored).exceptAll(batch_df).count()
        < 20_000 / 5
    )


def test_filter_is_much_smaller_than_key_set(spark):
    df = spark.range(160_000).selectExpr(
        "id", "id / 10000 AS latitude", "0D AS longitude", "0L AS dt"
    )
    prefilter = KeyPrefilter(df.filter("id % 2 = 0"))
    true_positives, false_positives = (
        prefilter.candidates(df)
        .selectExpr("count_if(id % 2 = 0)", "count_if(id % 2 = 1)")
        .first()
    )
    assert prefilter._filter.count() <= 10_000
    assert true_positives == 80_000 and false_positives < 80_000 / 15


def test_only_days_with_most_keys_bypass_filter_when_over_capacity(stored, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_CAPACITY", 10)
    prefilter = KeyPrefilter(
        stored.filter("id IN (5, 2005) OR id BETWEEN 18000 AND 18100")
    )
    assert prefilter.partitions == [0, 1, 9]
    assert_same_rows(
        prefilter.candidates(stored), stored.filter("id IN (5, 2005) OR id >= 18000")
    )


def test_positive_and_negative_zero_are_the_same_key(spark):
    prefilter = KeyPrefilter(observations(spark, make_observation(latitude=-0.0)))
    assert (
        prefilter.candidates(
            observations(spark, make_observation(latitude=0.0))
        ).count()
        == 1
    )


def test_rejects_mismatched_key_types(stored):
    with pytest.raises(TypeError, match="dt"):
        KeyPrefilter(stored).candidates(
            stored.withColumn("dt", stored["dt"].cast("int"))
        )


def test_day_range_filter_excludes_largest_gaps(spark):
    boundaries_df = spark.range(30).selectExpr(
        f"explode(array(id * {DAY}, (id + 1) * {DAY} - 1)) AS dt"
    )
    filtered_df = boundaries_df.filter(
        day_range_filter([1, 3, 10, 11, 25], max_gaps=2)
    ).selectExpr(f"dt DIV {DAY}")
    assert_same_rows(filtered_df, [(day,) for day in (1, 2, 3, 10, 11, 25)] * 2)
    assert boundaries_df.filter(day_range_filter([])).isEmpty()


def test_day_range_filter_is_pushed_down_to_scan(spark, stored, tmp_path):
    stored.write.parquet(str(tmp_path / "stored"))
    candidates_df = prefilter_observations(
        spark.read.parquet(str(tmp_path / "stored")), stored.filter("id = 2000")
    )
    assert f"GreaterThanOrEqual(dt,{DAY}), LessThan(dt,{2 * DAY})" in get_physical_plan(
        candidates_df
    )
