"""Tests for distributed execution: physical plans, shared checkpoint storage and code shipped to executors."""

import re
import subprocess
import sys
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark import cloudpickle

from skyledger.operators.summary import compute_daily_means
from skyledger.operators.upsert import apply_upsert
from skyledger.reports.dashboard import draw_weighted_sample
from skyledger.reports.trends import compute_rolling_means
from skyledger.session import materialize, setting
from skyledger.sources.inputs import read_observations, read_readings
from skyledger.sources.recorded import build_replay_client
from tests.compare import get_physical_plan


@pytest.fixture
def stored(spark, small_data):
    return read_observations(spark, small_data)


def get_plan_tree(df):
    """Return the physical plan tree, one operator per line."""
    return get_physical_plan(df).partition("\n\n")[0]


def count_shuffles(plan_tree):
    return len(re.findall(r"\bExchange\b", plan_tree))


def test_daily_means_shuffle_once_and_push_down_filters(stored):
    means_df = compute_daily_means(stored)
    assert count_shuffles(get_plan_tree(means_df)) == 1
    assert "IsNotNull(visibility)" in get_physical_plan(
        means_df
    ) and "wind_gust" not in get_physical_plan(means_df)


def test_rolling_means_prune_unused_columns(stored):
    assert (
        "ReadSchema: struct<city_name:string,dt:bigint,temp:double>"
        in get_physical_plan(compute_rolling_means(stored))
    )


def test_upsert_does_not_shuffle_unaffected_rows(spark, stored, small_data):
    plan_tree = get_plan_tree(apply_upsert(stored, read_readings(spark, small_data)))
    plan_above_first_scan = plan_tree.partition("Scan parquet")[0]
    assert (
        "Union" in plan_above_first_scan and count_shuffles(plan_above_first_scan) == 0
    )


def test_sample_applies_partial_limit_before_shuffle(stored):
    assert re.search(
        r"row_number\(\), 100, Partial", get_physical_plan(draw_weighted_sample(stored))
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))

    files_before = list_checkpoint_files()
    materialized_df = materialize(spark.range(9, numPartitions=3))
    assert (
        len(list_checkpoint_files() - files_before) == 3
        and materialized_df.count() == 9
    )


def test_pickled_client_runs_without_package_installed(spark):
    script = "import pickle, sys; sys.modules['skyledger'] = None; print(pickle.load(sys.stdin.buffer).ask('').error)"
    pickled_client = cloudpickle.dumps(build_replay_client(spark))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_client, timeout=60
        ).strip()
        == b"no answer"
    )


def test_setting_is_restored_when_one_context_exits_as_another_enters(
    spark, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    get_conf = spark.conf.get
    first_context = ExitStack()
    original_value = get_conf(conf_key)

    def get_conf_and_exit_first_context(key):
        with first_context:
            return get_conf(key)

    first_context.enter_context(setting(spark, conf_key, "16m"))
    monkeypatch.setattr(spark.conf, "get", get_conf_and_exit_first_context)
    with setting(spark, conf_key, "16m"):
        pass
    assert get_conf(conf_key) == original_value
