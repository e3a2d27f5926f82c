"""Tests for upserts and overwrites on folder-backed and database tables."""

import math
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.jobs.ingest import ingest_readings
from skyledger.operators import sieve
from skyledger.operators.summary import compute_daily_means
from skyledger.schema import KEY, STORED_COLUMN_NAMES
from skyledger.sources import files
from skyledger.sources.folder_table import MAX_FOLDERS_PER_PARTITION, FolderTable
from skyledger.sources.layouts import KEYLESS_READINGS, OBSERVATIONS, TableLayout
from tests.compare import assert_same_rows
from tests.rows import make_observation, observations, make_reading, readings

DAY = 86_400


def to_stored_tuples(rows):
    return [tuple(row[name] for name in STORED_COLUMN_NAMES) for row in rows]


delivery_strategy = st.fixed_dictionaries(
    {
        "latitude": st.sampled_from([0.0, -0.0, 1e-9, None]),
        "dt": st.sampled_from([0, DAY - 1, DAY, 400 * DAY]),
        "city_name": st.sampled_from(["A", "", None]),
        "temp": st.sampled_from([280.0, math.nan, None]),
    }
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    batches=st.lists(
        st.lists(delivery_strategy, min_size=4, max_size=12), min_size=2, max_size=3
    )
)
def test_batched_ingestion_matches_row_by_row_upserts(spark, tmp_path_factory, batches):
    store = FolderTable(spark, str(tmp_path_factory.mktemp("table")), OBSERVATIONS)
    expected = {}
    with pytest.MonkeyPatch.context() as patch:
        # Use a tiny capacity so that some days in a batch are prefiltered and others are shuffled.
        patch.setattr(sieve, "FILTER_CAPACITY", 2)
        for batch_index, batch in enumerate(batches):
            rows = [
                make_reading(batch_index * 100 + index, **values)
                for index, values in enumerate(batch)
            ]
            ingest_readings(readings(spark, *reversed(rows), *rows[:2]), store)
            for row in rows:
                if None not in (key := tuple(row[name] for name in KEY)):
                    expected[key] = row | {
                        "city_name": expected.get(key, row)["city_name"]
                    }
    assert_same_rows(store.read(), to_stored_tuples(expected.values()))


def test_readings_with_null_keys_are_quarantined_once(spark, table, caplog):
    store = table("observations", OBSERVATIONS)
    quarantine = table("keyless", KEYLESS_READINGS)
    batch_df = readings(
        spark,
        make_reading(1, dt=None),
        make_reading(1, dt=None),
        make_reading(2, latitude=None),
        make_reading(3),
    )
    for _ in range(2):
        ingest_readings(batch_df, store, quarantine)
    assert_same_rows(quarantine.read().select("ingest_seq"), [(1,), (2,)])
    assert store.read().count() == 1 and "2 readings lack" in caplog.text


def test_upsert_rewrites_only_affected_partitions(spark, table):
    store = table("observations", OBSERVATIONS)
    store.replace(
        observations(spark, *(make_observation(dt=day * DAY) for day in range(3)))
    )
    before_df = store.read()
    assert store.upsert(observations(spark, make_observation(dt=DAY, temp=1.0))) == [1]
    unchanged_files = set(before_df.inputFiles()) & set(store.read().inputFiles())
    assert sorted(Path(path).parent.name for path in unchanged_files) == [
        "part=0",
        "part=2",
    ]
    assert [Path(folder).name for folder in store.superseded_folders()] == ["part=1"]
    assert (
        before_df.filter("temp = 1").isEmpty()
        and store.read(version=1).filter("temp = 1").isEmpty()
    )


def test_new_keys_are_appended_until_partition_reaches_folder_limit(spark, table):
    store = table("observations", OBSERVATIONS)
    folder_counts = []
    for dt in range(MAX_FOLDERS_PER_PARTITION + 2):
        store.upsert(observations(spark, make_observation(dt=dt)))
        folder_counts.append(
            len({Path(path).parent for path in store.read().inputFiles()})
        )
    assert folder_counts == [*range(1, MAX_FOLDERS_PER_PARTITION + 1), 1, 2]
    with pytest.raises(ValueError, match="other columns"):
        table("observations", KEYLESS_READINGS).compact(1 << 20)
    store.compact(1 << 20)
    assert len(store.read().inputFiles()) == 1
    assert_same_rows(
        store.read(),
        to_stored_tuples(
            make_observation(dt=dt) for dt in range(MAX_FOLDERS_PER_PARTITION + 2)
        ),
    )


def test_discards_only_superseded_folders_written_by_same_instance(spark, table):
    table("observations", OBSERVATIONS).replace(
        observations(spark, make_observation(dt=0))
    )
    store = table("observations", OBSERVATIONS)
    store.replace(
        observations(spark, make_observation(dt=DAY), make_observation(dt=2 * DAY))
    )
    store.upsert(observations(spark, make_observation(dt=DAY, temp=1.0)))
    store.discard_own_superseded()
    assert [Path(folder).name for folder in store.superseded_folders()] == ["part=0"]
    assert_same_rows(store.read().select("dt", "temp"), [(DAY, 1.0), (2 * DAY, 283.15)])


@pytest.mark.parametrize("versions", [10, 10_000])
def test_version_lookup_uses_few_filesystem_calls_as_history_grows(
    table, tmp_path, monkeypatch, versions
):
    (versions_dir := tmp_path / "old" / "versions").mkdir(parents=True)
    for version in range(1, versions + 1):
        (versions_dir / f"{version:010d}.json").touch()
    calls = []
    original_exists = files.exists
    store = table("old", OBSERVATIONS)
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(files, "names_in")
    assert store.version() == versions and len(calls) < 30
    calls.clear()
    assert store.version() == versions and len(calls) == 2


def test_finds_last_sequence_number_after_early_entries_expire(spark, tmp_path):
    for name in ("delivery=7", "delivery=8", "delivery=9.draft", "_drafts"):
        (tmp_path / name).mkdir()
    assert files.find_last_sequence_number(spark, str(tmp_path), "delivery={}") == 8


@pytest.mark.parametrize(
    "day", ["id DIV 100", "id % 12"], ids=["in time order", "scattered"]
)
def test_bulk_load_writes_one_file_per_day_regardless_of_input_order(spark, table, day):
    literal_columns = [
        F.lit(value).alias(name)
        for name, value in make_observation().items()
        if name != "dt"
    ]
    history_df = spark.range(1200, numPartitions=12).select(
        *literal_columns, F.expr(f"({day}) * {DAY} + id AS dt")
    )
    store = table("observations", OBSERVATIONS)
    store.load(history_df)
    assert len(store.read().inputFiles()) == 12
    assert_same_rows(store.read(), history_df.select(*STORED_COLUMN_NAMES))


def test_large_overwrite_is_parallelized_without_changing_session_config(
    spark, table, tmp_path, configured
):
    session_conf = {
        "spark.sql.files.openCostInBytes": "128m",
        "spark.sql.maxConcurrentOutputFileWriters": "0",
    }
    for name, value in session_conf.items():
        configured(name, value)
    source_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS digest"
    )
    source_df.write.option("parquet.block.size", 2**20).parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    store = table("copy", TableLayout(history_df.schema, ["id"]))
    store.overwrite([0], history_df)
    assert history_df.rdd.getNumPartitions() == 1 < len(store.read().inputFiles())
    assert (
        store.read().count() == 200_000 and history_df.exceptAll(store.read()).isEmpty()
    )
    assert {name: spark.conf.get(name) for name in session_conf} == session_conf


def test_rejects_write_with_missing_column(spark, table):
    with pytest.raises(ValueError, match="sunset"):
        table("observations", OBSERVATIONS).replace(
            observations(spark, make_observation()).drop("sunset")
        )


def test_uncommitted_files_are_not_visible_to_readers(spark, table, monkeypatch):
    store = table("observations", OBSERVATIONS)
    store.replace(observations(spark, make_observation()))

    def fail_move(*_):
        raise OSError("stopped")

    monkeypatch.setattr(files, "move", fail_move)
    with pytest.raises(OSError, match="stopped"):
        store.upsert(observations(spark, make_observation(temp=1.0)))
    assert_same_rows(store.read(), to_stored_tuples([make_observation()]))


def test_update_fails_on_concurrent_write_conflict(spark, table):
    store = table("observations", OBSERVATIONS)

    def simulate_concurrent_write(_):
        store.replace(observations(spark, make_observation(dt=1)))
        return observations(spark, make_observation(dt=2))

    with pytest.raises(FileExistsError):
        store.update([0], simulate_concurrent_write)
    assert_same_rows(store.read().select("dt"), [(1,)])
