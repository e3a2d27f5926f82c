"""Tests that compare each named query with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.plans.catalog import QUERIES, get_reference_sql
from skyledger.plans.workspace import DAYS_PER_FOLDER_SETTING
from tests.compare import assert_matches_sql, get_physical_plan

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def compare(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(result_df))
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)


@pytest.fixture(scope="module")
def guarded_steps(spark):
    """Check write and checkpoint plans for unscalable operators, since the final plan shows them only as scans."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert not UNSCALABLE_OPERATORS.findall(
                get_df(instance)._jdf.queryExecution().sparkPlan().toString()
            )
            return action(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, guarded_steps):
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    # Regular datasets use the default daily partitioning. The edge-case dataset uses the layout meant for few locations.
    sessions = {"odd_data": spark.newSession()}
    sessions["odd_data"].conf.set(DAYS_PER_FOLDER_SETTING, "256")
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            compare,
            sessions.get(dataset, spark),
            name,
            request.getfixturevalue(dataset),
        )
        for dataset, name in ((case["data"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []


def test_ordered_summary_is_in_code_point_order(spark, odd_data):
    keys = [
        (row.city_name, row.day)
        for row in QUERIES["order_summary"](spark, odd_data).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)
