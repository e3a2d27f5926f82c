"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date, datetime

from skyledger.functions.times import DAY
from skyledger.reports.collector import (
    find_fallback_readings,
    find_duplicate_places,
    compute_reading_ages,
    compute_run_health,
)
from skyledger.reports.summaries import compute_period_means
from skyledger.reports.units import find_celsius_days, restore_kelvin
from skyledger.schema import LOCATION_SCHEMA, RUN_SCHEMA, TEMPERATURES
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_EPOCH_SECONDS,
    make_document,
    make_df,
    make_observation,
    observations,
    make_response,
    responses,
)


def test_converts_celsius_readings_but_not_isolated_outliers(spark):
    stored_df = observations(
        spark,
        make_observation(
            dt=1, temp=20.0, feels_like=None, temp_min=-1.0, temp_max=21.0
        ),
        make_observation(dt=2, temp=0.0),
        make_observation(dt=3, **dict.fromkeys(TEMPERATURES, 9999.0)),
        make_observation(dt=4),
    )
    assert_same_rows(find_celsius_days(stored_df), [(date(1970, 1, 1), 1, 1, 1, 1)])
    restored_df = restore_kelvin(stored_df)
    assert_same_rows(
        restored_df.filter("dt = 1").select(*TEMPERATURES),
        [(293.15, None, 272.15, 294.15)],
    )
    assert_same_rows(restored_df.filter("dt > 1"), stored_df.filter("dt > 1"))


def test_week_spanning_year_boundary_contributes_to_both_years(spark):
    monday = 1_735_516_800
    stored_df = observations(
        spark,
        *(
            make_observation(dt=monday + offset)
            for offset in (0, 1, DAY, 2 * DAY, 7 * DAY)
        ),
    )
    assert_same_rows(
        compute_period_means(stored_df, ["week", "year"]).select(
            "grain", "period_start", "readings", "days"
        ),
        [
            ("week", date(2024, 12, 30), 4, 3),
            ("week", date(2025, 1, 6), 1, 1),
            ("year", date(2024, 1, 1), 3, 2),
            ("year", date(2025, 1, 1), 2, 2),
        ],
    )


def test_reading_older_than_poll_interval_is_late(spark):
    ages = [0, 43_200, 43_203]
    successful_responses = [
        make_response(
            age,
            make_document(dt=BASE_EPOCH_SECONDS - age),
            fetched_at=datetime(2024, 1, 1, 6),
        )
        for age in ages
    ]
    responses_df = responses(
        spark,
        *successful_responses,
        make_response(-1, make_document(dt=0), http_status=500),
    )
    assert_same_rows(
        compute_reading_ages(responses_df),
        [(1, 3, 1, 28_801.0, 43_203.0, date(2023, 12, 31), 2)],
    )


def test_timestamp_in_session_dst_gap_is_not_shifted(spark, configured):
    configured("spark.sql.session.timeZone", "America/Los_Angeles")
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    two_days_before = datetime(2024, 3, 8, 2, 30)
    runs_df = make_df(
        spark,
        [
            {
                "run_id": 2,
                "scheduled_at": datetime(2024, 3, 10, 1),
                "started_at": dst_gap_time,
            }
        ],
        RUN_SCHEMA,
    )
    successful = make_response(1, fetched_at=two_days_before)
    failed = make_response(2, run_id=2, fetched_at=dst_gap_time, http_status=500)
    health_df = compute_run_health(
        runs_df, responses(spark, failed), make_df(spark, [], LOCATION_SCHEMA)
    )
    assert_same_rows(health_df.select("start_delay_seconds"), [(5_400.0,)])
    assert_same_rows(
        find_fallback_readings(responses(spark, successful, failed)).select(
            "fallback_seq"
        ),
        [(1,)],
    )


def test_duplicate_detection_uses_latest_successful_response_per_listed_place(spark):
    locations_df = make_df(
        spark, [{"place_id": place_id} for place_id in (1, 2, 3)], LOCATION_SCHEMA
    )
    responses_df = responses(
        spark,
        *(make_response(place_id, place_id=place_id) for place_id in (0, 1, 2, 3)),
        make_response(4, make_document(latitude=9.0), place_id=2),
        make_response(5, make_document(latitude=9.0), place_id=3, http_status=500),
    )
    assert_same_rows(
        find_duplicate_places(locations_df, responses_df).select(
            "place_id", "same_as", "places"
        ),
        [(3, 1, 2)],
    )
