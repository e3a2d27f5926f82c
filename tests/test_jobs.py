"""Tests for batch job output, reporting and error handling. Corrupt records and access keys are synthetic."""

import csv
import math
from datetime import date
from pathlib import Path

import pytest
from skyledger.jobs.ingest import (
    UNREADABLE_LINES,
    backfill,
    ingest_responses,
    quarantine_keyless_readings,
)
from skyledger.jobs.validate import IMPOSSIBLE_OBSERVATIONS, split_by_rules
from skyledger.operators.summary import compute_daily_means
from skyledger.plans import workspace
from skyledger.plans.summaries import summary_incremental_refresh
from skyledger.schema import RESPONSE_SCHEMA, RUN_SCHEMA, SUMMARY_SCHEMA
from skyledger.sources.archive import read_archive, write_archive
from skyledger.sources.export import read_export, write_export
from skyledger.sources.inputs import read_observations, read_responses
from skyledger.sources.layouts import (
    KEYLESS_READINGS,
    OBSERVATIONS,
    REJECTED_RESPONSES,
    SUMMARY,
)
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_EPOCH_SECONDS,
    make_document,
    make_observation,
    observations,
    make_reading,
    readings,
    make_response,
    responses,
)

DAY = 86_400


def raise_os_error(*_):
    raise OSError("stopped")


@pytest.fixture
def store(table):
    return table("observations", OBSERVATIONS)


@pytest.fixture
def summary(table):
    return table("summary", SUMMARY)


@pytest.fixture
def quarantine(table):
    return table("quarantine", REJECTED_RESPONSES)


@pytest.fixture
def three_runs(spark):
    return responses(
        spark,
        make_response(1, make_document(dt=1), run_id=1),
        make_response(
            2, run_id=1, http_status=None, body=None, error="no route to ?appid=made-up"
        ),
        make_response(3, make_document(dt=2), run_id=2),
        make_response(4, {"cod": 429}, run_id=2),
        make_response(5, make_document(dt=1, temp=290.0), run_id=3),
        make_response(6, make_document(dt=3), run_id=3),
        make_response(7, make_document(dt=None), run_id=3),
    )


def test_daily_means_aggregate_complete_rows_by_utc_day(spark):
    observations_df = observations(
        spark,
        make_observation(
            temp=283.15, wind_speed=5.0, pressure=1010, wind_gust=None, rain_1h=math.nan
        ),
        make_observation(
            dt=1_704_153_599,
            temp=293.15,
            wind_speed=10.0,
            pressure=1013,
            timezone=32_400,
            latitude=9.0,
        ),
        make_observation(
            dt=1_704_153_600, temp=273.15, wind_speed=0.0, pressure=1000, country=""
        ),
        make_observation(dt=BASE_EPOCH_SECONDS + 1, temp=400.0, sunrise=None),
        make_observation(dt=BASE_EPOCH_SECONDS + 2, temp=400.0, feels_like=math.nan),
        make_observation(dt=BASE_EPOCH_SECONDS + 3, city_name="B", visibility=None),
    )
    means_df = compute_daily_means(observations_df).select(
        "city_name", "day", "avg_temp_celsius", "avg_wind_speed_kmph", "avg_pressure"
    )
    assert_same_rows(
        means_df,
        [
            ("A", date(2024, 1, 1), 15.0, 27.0, 1011.5),
            ("A", date(2024, 1, 2), 0.0, 0.0, 1000.0),
        ],
    )


@pytest.mark.parametrize(("unit", "expected"), [("kelvin", -253.15), ("celsius", 20.0)])
def test_temperatures_are_converted_from_specified_unit(spark, unit, expected):
    means_df = compute_daily_means(
        observations(spark, make_observation(temp=20.0)), unit
    )
    assert means_df.first().avg_temp_celsius == pytest.approx(expected)


def test_malformed_document_voids_only_its_own_run(three_runs, store, caplog):
    runs_df = ingest_responses(three_runs, store)
    assert_same_rows(store.read().select("dt", "temp"), [(1, 290.0), (3, 283.15)])
    assert_same_rows(
        runs_df,
        [(1, 2, 1, 0, 0, "loaded"), (2, 2, 0, 1, 0, "void"), (3, 3, 0, 0, 1, "loaded")],
    )
    assert "run 2 is void" in caplog.text


def test_each_response_is_stored_or_quarantined_once(three_runs, store, quarantine):
    for _ in range(2):
        ingest_responses(three_runs, store, quarantine, "quarantine")
    assert_same_rows(store.read().select("dt"), [(1,), (2,), (3,)])
    expected = [
        (2, "network", "no route to ?appid=***"),
        (4, "malformed", None),
        (7, "null_key", None),
    ]
    assert_same_rows(
        quarantine.read().select("ingest_seq", "reason", "detail"), expected
    )
    assert quarantine.read().filter("ingest_seq = 4").first().body == '{"cod": 429}'


def test_incremental_refresh_rewrites_only_affected_partitions(
    spark, table, tmp_path, monkeypatch
):
    tables = {
        "observations": [make_observation(dt=day * DAY) for day in range(3)],
        "parsed_readings": [make_reading(1, dt=DAY)],
    }
    monkeypatch.setattr(workspace, "scratch_folder", lambda _: str(tmp_path))
    assert (
        summary_incremental_refresh(spark, odd_tables.write(tmp_path, tables)).count()
        == 1
    )
    assert [
        Path(folder).name for folder in table("summary", SUMMARY).superseded_folders()
    ] == ["part=1"]


def test_archive_round_trips_responses_and_redacts_access_keys(
    spark, odd_data, tmp_path
):
    responses_df = read_responses(spark, odd_data)
    write_archive(responses_df, str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path)).select(*RESPONSE_SCHEMA.names)
    assert_same_rows(restored_df.drop("error"), responses_df.drop("error"))
    assert (
        len(list(tmp_path.glob("run=*")))
        == responses_df.select("run_id").distinct().count()
    )
    assert not any("made-up" in file.read_text() for file in tmp_path.glob("*/*.json"))


def test_backfill_quarantines_corrupt_lines(
    spark, three_runs, table, store, quarantine, tmp_path
):
    archive_dir = tmp_path / "archive"
    unreadable_table = table("unreadable", UNREADABLE_LINES)
    write_archive(three_runs, str(archive_dir))
    corrupt_lines = ['{"ingest_seq": 9, "run', '{"body": "{}"}', "[]"]
    (archive_dir / "run=1" / "cut.json").write_text(
        "\n".join([*corrupt_lines, "", "?appid=made-up"])
    )
    backfill(spark, str(archive_dir), store, quarantine, unreadable_table)
    assert_same_rows(
        unreadable_table.read().select("unreadable_line"),
        [(line,) for line in [*corrupt_lines, "?appid=***"]],
    )
    assert (store.read().count(), quarantine.read().count()) == (3, 3)


def test_validation_routes_each_row_to_exactly_one_table(spark, odd_data, table):
    observations_df = read_observations(spark, odd_data)
    valid_table = table("clean", OBSERVATIONS, partitions_per_folder=1000)
    invalid_table = table(
        "impossible", IMPOSSIBLE_OBSERVATIONS, partitions_per_folder=1000
    )
    split_by_rules(observations_df, valid_table, invalid_table)
    assert not valid_table.read().isEmpty() and not invalid_table.read().isEmpty()
    assert_same_rows(
        valid_table.read().unionByName(invalid_table.read().drop("broken_rules")),
        observations_df,
    )


def test_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, odd_data, tmp_path, configured
):
    means_df = compute_daily_means(read_observations(spark, odd_data))
    write_export(
        compute_daily_means(observations(spark, make_observation(city_name="gone"))),
        str(tmp_path),
    )
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_export(means_df, str(tmp_path))
    part_files, keys = sorted(Path(tmp_path, "current").glob("*.csv")), []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == SUMMARY_SCHEMA.names
        keys += [(row[0], date.fromisoformat(row[1])) for row in rows]
    assert len(part_files) > 1 and keys == sorted(
        map(tuple, means_df.select("city_name", "day").collect())
    )
    exported_df = read_export(spark, str(tmp_path)).select("row_no", "city_name", "day")
    assert_same_rows(
        exported_df, [(row_no, *key) for row_no, key in enumerate(keys, start=1)]
    )


def test_null_key_readings_are_logged_every_time_and_quarantined_once(
    spark, table, caplog
):
    quarantine = table("keyless", KEYLESS_READINGS)
    batch_df = readings(
        spark,
        make_reading(1),
        make_reading(2, dt=None),
        make_reading(2, dt=None),
        make_reading(3, latitude=None),
    )
    for target in (quarantine, quarantine, None):
        assert [
            row.ingest_seq
            for row in quarantine_keyless_readings(batch_df, target).collect()
        ] == [1]
    assert caplog.text.count("3 delivered rows lack a position or a time") == 3
    assert_same_rows(quarantine.read().select("ingest_seq"), [(2,), (3,)])
