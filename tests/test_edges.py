"""Boundary and edge-case tests for queries, with hand-computed expected results and hard-coded thresholds."""

import math
from datetime import date, datetime

import pytest

from skyledger.plans.catalog import QUERIES
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.rows import make_document, make_observation, make_reading, make_response

HOUR = 3_600
DAY = 86_400


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given input rows and asserts on selected result columns."""

    def assert_query_result(
        query_name, observation_rows, columns, expected, **other_tables
    ):
        result_df = QUERIES[query_name](
            spark,
            odd_tables.write(
                tmp_path, {"observations": list(observation_rows), **other_tables}
            ),
        )
        assert_same_rows(result_df.selectExpr(*columns.split()), expected)

    return assert_query_result


def make_observation_on_day(day, celsius, second=0, **overrides):
    """Build an observation for ``day``, given as a date or as days since the Unix epoch."""
    epoch_day = (day - date(1970, 1, 1)).days if isinstance(day, date) else day
    return make_observation(
        dt=epoch_day * DAY + second, temp=celsius + 273.15, **overrides
    )


def test_enrichment_uses_utc_and_keeps_incomplete_rows(check):
    rows = [
        make_observation(
            dt=1_709_251_199, temp=300.0, wind_speed=2.5, sunrise=0, timezone=3_600
        ),
        make_observation(
            dt=1_709_251_200, temp=None, wind_speed=math.nan, sunrise=None
        ),
    ]
    expected = [
        (26.85, 9.0, datetime(1970, 1, 1), date(2024, 2, 29), 23, "Thursday"),
        (None, math.nan, None, date(2024, 3, 1), 0, "Friday"),
    ]
    check(
        "enrich_observations",
        rows,
        "temp_celsius wind_speed_kmph sunrise_time day hour day_of_week",
        expected,
    )


def test_range_validation_bounds_are_inclusive(check):
    bounds = {
        "temp": (170, 340),
        "temp_min": (170, 340),
        "temp_max": (170, 340),
        "feels_like": (150, 360),
    }
    bounds |= {"wind_speed": (0, 120), "wind_gust": (0, 120), "rain_1h": (0, 400)}
    int_bounds = {
        "pressure": (850, 1100),
        "humidity": (0, 100),
        "clouds_all": (0, 100),
        "wind_deg": (0, 360),
    }
    int_bounds |= {"visibility": (0, 100_000)}
    null_measures = dict.fromkeys(bounds | int_bounds)
    rows = []
    expected = []
    for name, (low, high) in (bounds | int_bounds).items():
        step = 1 if name in int_bounds else 1e-9
        expected += [(len(rows), name), (len(rows) + 1, name)]
        for value in (low - step, high + step, low, high):
            rows.append(make_observation(dt=len(rows), **null_measures | {name: value}))
    rows += [
        make_observation(dt=98, temp_min=280.0, temp_max=280.0),
        make_observation(dt=99, temp_min=280.1, temp_max=280.0),
    ]
    check(
        "range_validation", rows, "dt broken_rules", [*expected, (99, "min_above_max")]
    )


def test_rolling_windows_count_calendar_days(check):
    rows = [
        make_observation_on_day(0, 0),
        make_observation_on_day(6, 6),
        make_observation_on_day(7, 12),
        make_observation_on_day(29, 2),
        make_observation_on_day(30, 4),
    ]
    expected = [
        (1, 1, 0.0, None),
        (2, 2, 3.0, None),
        (2, 3, 9.0, 6.0),
        (1, 4, 2.0, None),
        (2, 4, 3.0, 2.0),
    ]
    check(
        "rolling_temperature_trend",
        rows,
        "days_7d days_30d mean_7d change_1d",
        expected,
    )


def test_anomaly_baseline_requires_ten_of_previous_thirty_days(check):
    rows = [
        *(make_observation_on_day(day, 6 * (day % 2)) for day in range(10)),
        make_observation_on_day(30, 13),
        make_observation_on_day(32, 0),
    ]
    rows += [
        make_observation_on_day(day, 5, latitude=9.0, city_name="flat")
        for day in range(11)
    ]
    expected = [(30, 10, 3.0, math.sqrt(10)), (10, 10, 5.0, None)]
    check(
        "temperature_anomalies",
        rows,
        "unix_date(day) baseline_days baseline_mean z_score",
        expected,
    )


def test_record_day_requires_thirty_prior_days_and_excludes_ties(check):
    rows = [
        *(make_observation_on_day(day, 10) for day in range(29)),
        make_observation_on_day(29, 11),
        make_observation_on_day(30, 12),
        make_observation_on_day(31, 12),
        make_observation_on_day(32, 13),
        make_observation_on_day(32, 9, second=1),
    ]
    expected = [(30, "high", 11.0, 29), (32, "high", 12.0, 30), (32, "low", 10.0, 0)]
    check(
        "record_days",
        rows,
        "unix_date(day) kind previous_celsius unix_date(previous_day)",
        expected,
    )


def test_heat_threshold_is_inclusive_and_frost_threshold_is_exclusive(check):
    temps = {
        29: 29.99,
        30: 30,
        31: 35,
        32: 30,
        34: 31,
        35: 31,
        40: 0,
        41: -0.01,
        42: -3,
        43: -1,
    }
    rows = [make_observation_on_day(day, celsius) for day, celsius in temps.items()]
    expected = [("heat", 30, 3, 35.0), ("frost", 41, 3, -3.0)]
    check(
        "heat_and_frost_spells",
        rows,
        "kind unix_date(first_day) days peak_celsius",
        expected,
    )


def test_year_over_year_excludes_leap_day(check):
    temps = {
        (2023, 2, 28): 1,
        (2023, 3, 1): 2,
        (2024, 2, 28): 4,
        (2024, 2, 29): 50,
        (2024, 3, 1): 8,
        (2025, 2, 28): 0,
    }
    expected = [
        (date(2024, 2, 1), 1, 3.0),
        (date(2024, 3, 1), 1, 6.0),
        (date(2025, 2, 1), 1, -4.0),
    ]
    rows = [
        make_observation_on_day(date(*day), celsius) for day, celsius in temps.items()
    ]
    check("year_over_year", rows, "month paired_days change_celsius", expected)


def test_monthly_climate_interpolates_median_and_uses_degree_day_base_of_eighteen(
    check,
):
    rows = [
        make_observation_on_day(0, 10),
        make_observation_on_day(0, 10, second=5),
        make_observation_on_day(1, 19),
        make_observation_on_day(1, 23, second=5),
    ]
    columns = "days median_temp_celsius coldest_dt hottest_dt heating_degree_days cooling_degree_days"
    check("monthly_city_climate", rows, columns, [(2, 14.5, 0, DAY + 5, 8.0, 3.0)])


def test_wind_rose_north_sector_spans_349_to_11_degrees(check):
    winds = [
        (0.49, None),
        (0.5, 349),
        (1.0, 360),
        (1.0, 11),
        (1.0, 12),
        (1.0, 348),
        (1.0, 361),
        (1.0, None),
    ]
    rows = [
        make_observation(dt=dt, wind_speed=speed, wind_deg=degrees)
        for dt, (speed, degrees) in enumerate(winds)
    ]
    check(
        "wind_rose",
        rows,
        "sector readings share",
        [(-1, 1, 1 / 6), (0, 3, 0.5), (1, 1, 1 / 6), (15, 1, 1 / 6)],
    )


def test_day_with_unknown_rainfall_ends_dry_spell(check):
    rainfall = [0.0, 0.0, None, 0.0, 400.0, 400.5, 0.0, 2.0]
    rows = [
        make_observation_on_day(day, 5, rain_1h=amount)
        for day, amount in enumerate(rainfall)
    ] + [make_observation_on_day(7, 5, second=1, rain_1h=0.0)]
    check(
        "rainfall_summary",
        rows,
        "wet_days dry_days avg_wet_rain_1h longest_dry_spell",
        [(2, 4, 201.0, 2)],
    )


def test_daylight_includes_sunrise_and_excludes_sunset(check):
    sun_times = {"sunrise": HOUR, "sunset": 10 * HOUR}
    rows = [
        make_observation_on_day(0, 20, HOUR, **sun_times),
        make_observation_on_day(0, 4, 10 * HOUR, **sun_times),
        make_observation_on_day(0, 2, HOUR - 1, **sun_times),
        make_observation_on_day(0, 9, sunrise=0),
    ]
    columns = "day_readings night_readings unknown_readings avg_daylight_hours night_temp_celsius"
    check("daylight_summary", rows, columns, [(1, 2, 1, 9.0, 3.0)])


def test_day_lost_is_set_only_when_day_has_no_complete_rows(check):
    rows = [
        make_observation(dt=0, wind_gust=None, rain_1h=None, country=""),
        make_observation(dt=1, temp=math.nan, sunset=None),
    ]
    rows += [
        make_observation(dt=2, city_name=None),
        make_observation(dt=DAY, humidity=None),
    ]
    expected = [
        (1, "sunset,temp", False),
        (2, "city_name", True),
        (DAY, "humidity", True),
    ]
    check("incomplete_observations", rows, "dt missing_columns day_lost", expected)


def test_column_profile_stats_include_out_of_range_but_not_infinite_values(
    spark, tmp_path
):
    rows = [
        make_observation(dt=dt, temp=temp)
        for dt, temp in enumerate([None, math.nan, -math.inf, 3.0, 3.0, 9999.0])
    ]
    profile_df = QUERIES["column_profile"](
        spark, odd_tables.write(tmp_path, {"observations": rows})
    )
    assert_same_rows(
        profile_df.filter("measure = 'temp'"),
        [(date(1970, 1, 1), "temp", 6, 1, 2, 2, 3.0, 9999.0, 3335.0)],
    )


def test_gap_must_exceed_eighteen_hours(check):
    rows = [
        *(make_observation(dt=dt) for dt in (0, 64_800, 129_601, 237_601)),
        make_observation(dt=129_602, latitude=9.0),
    ]
    expected = [
        (64_800, 64_801, 1, False),
        (129_601, 108_000, 2, False),
        (129_602, 107_999, 1, True),
    ]
    check(
        "observation_gaps", rows, "gap_start gap_seconds missed_polls is_open", expected
    )


def test_sensor_faults_flag_spikes_over_fifteen_degrees_and_four_repeated_values(check):
    series = {
        1.0: [(0, 270.1), (1, 285.1), (2, 270.1), (3, 270.1), (4, 270.1)],
        2.0: [
            (0, 280.0),
            (DAY, 264.99),
            (2 * DAY, 280.0),
            (3 * DAY + 1, 300.0),
            (3 * DAY + 2, 280.0),
        ],
        3.0: [(0, 280.0), (1, 280.0), (2, 999.0), (3, 280.0), (90 * DAY, 280.0)],
    }
    rows = [
        make_observation(latitude=lat, dt=dt, temp=temp)
        for lat in series
        for dt, temp in series[lat]
    ]
    expected = [
        (2.0, DAY, "spike"),
        *((3.0, dt, "stuck") for dt in (0, 1, 3, 90 * DAY)),
    ]
    check("sensor_faults", rows, "latitude dt fault", expected)


def test_city_names_collide_by_spelling_or_country(check):
    cities = [
        ("Åby", "AA"),
        ("Åby ", ""),
        ("Aby", "AA"),
        ("Aby", None),
        ("X", "AA"),
        ("X", "BB"),
        (" ", "CC"),
    ]
    rows = [
        make_observation(dt=dt, city_name=name, country=country)
        for dt, (name, country) in enumerate(cities)
    ]
    expected = [("åby", "Åby ", 2, 1), ("x", "X", 1, 2)]
    check(
        "city_name_collisions",
        rows,
        "plain_name main_spelling spellings countries",
        expected,
    )


def test_forward_fill_is_limited_to_one_day_and_does_not_chain(check):
    temps = {0: None, 1: 9999.0, DAY + 1: math.nan, DAY + 2: None}
    rows = [make_observation(dt=dt, temp=temp) for dt, temp in temps.items()]
    expected = [
        (0, None, 0, 1),
        (1, 9999.0, 0, 0),
        (DAY + 1, 9999.0, 1, 0),
        (DAY + 2, None, 0, 1),
    ]
    check("fill_missing_measures", rows, "dt temp filled still_missing", expected)


def test_resampling_interpolates_across_at_most_one_day(check):
    expected = [
        (1, 0, 0.0, 0),
        (1, 6, 2.0, DAY),
        (1, 12, 4.0, DAY),
        (1, 18, 6.0, DAY),
        (2, 0, 8.0, 0),
    ]
    columns = "day(slot_time) hour(slot_time) temp_celsius span_seconds"
    check(
        "resample_regular_times",
        [
            make_observation_on_day(0, 0),
            make_observation_on_day(1, 8),
            make_observation_on_day(2, 20, second=1),
        ],
        columns,
        expected,
    )


def test_current_conditions_come_from_single_row(check):
    rows = [
        make_observation_on_day(0, 1),
        make_observation_on_day(0, 2, 5, latitude=9.0),
        make_observation_on_day(0, 3, 5, longitude=9.0),
        make_observation_on_day(0, 4, 5, humidity=None),
        make_observation_on_day(0, 900, 60),
    ]
    check(
        "current_conditions",
        rows,
        "temp_celsius humidity age_seconds",
        [(4.0, None, 55)],
    )


def test_rollup_distinguishes_missing_names_from_totals(check):
    rows = [
        make_observation_on_day(0, 0, country=None, city_name=None),
        make_observation_on_day(0, 3, 1, country="", city_name=""),
        make_observation_on_day(0, 9, latitude=9.0),
    ]
    expected = [
        ("all", None, None, 3, 2, 4.0),
        ("country", "", None, 2, 1, 1.5),
        ("country", "AA", None, 1, 1, 9.0),
    ]
    expected += [("city", "", "", 2, 1, 1.5), ("city", "AA", "A", 1, 1, 9.0)]
    check(
        "country_city_rollup",
        rows,
        "level country city_name readings positions avg_temp_celsius",
        expected,
    )


def test_weekday_profile_uses_only_valid_complete_rows(check):
    rows = [
        make_observation_on_day(0, 2),
        make_observation_on_day(7, 4, HOUR - 1),
        make_observation_on_day(0, 9, HOUR),
        make_observation_on_day(0, 30, 1, humidity=101),
        make_observation_on_day(0, 30, 2, sunset=None),
    ]
    expected = [("Thursday", 0, 2, 3.0), ("Thursday", 1, 1, 9.0)]
    check(
        "weekday_hour_profile",
        rows,
        "day_of_week hour readings avg_temp_celsius",
        expected,
    )


def test_rankings_keep_top_ten_and_break_ties_by_name(check):
    rows = [
        make_observation_on_day(
            0, 10 + 1e-8 * index, latitude=float(index), city_name=name
        )
        for index, name in enumerate("ABCDEFGHIJa")
    ]
    leaderboards = ("hottest", "coldest", "windiest", "most_humid")
    expected = [
        (board, rank, name)
        for board in leaderboards
        for rank, name in enumerate("ABCDEFGHIJ", start=1)
    ]
    check("daily_city_rankings", rows, "board place city_name", expected)


def test_condition_is_counted_once_per_reading(check):
    condition_lists = [
        (1, ["Snow"]),
        (1, ["Rain", "Mist", "Rain"]),
        (2, ["", "Mist"]),
        (3, [7]),
        (4, [None]),
    ]
    payloads = [
        make_document(dt=dt)
        | {"weather": [{"main": condition} for condition in conditions]}
        for dt, conditions in condition_lists
    ]
    response_rows = [make_response(n, payload) for n, payload in enumerate(payloads)]
    expected = [("Rain", 1, 1, 0.25), ("Mist", 2, 0, 0.5)]
    check(
        "condition_shares",
        [],
        "condition readings as_primary share",
        expected,
        poll_responses=response_rows,
    )


def test_correlation_requires_thirty_pairs_and_nonzero_variance(check):
    null_measures = {"visibility": None, "clouds_all": None}
    rows = [
        make_observation_on_day(
            0,
            n,
            n,
            humidity=90 - 2 * n,
            wind_speed=float(n) if n else None,
            **null_measures,
        )
        for n in range(30)
    ]
    expected = [
        ("humidity", "temp", 30, -1.0),
        ("humidity", "pressure", 30, None),
        ("pressure", "temp", 30, None),
    ]
    check(
        "measure_correlations",
        rows,
        "measure_a measure_b readings correlation",
        expected,
    )


def test_batches_are_deduplicated_independently(check):
    rows = [
        make_reading(2, temp=None),
        make_reading(1, city_name=None),
        make_reading(2, temp=None),
        make_reading(3, batch_id=2),
    ]
    expected = [(1, None, None, 2, 2), (2, "A", 283.15, 3, 1)]
    check(
        "collapse_batch",
        [],
        "batch_id city_name temp last_seq deliveries",
        expected,
        parsed_readings=rows,
    )


def test_change_feed_distinguishes_null_from_nan(check):
    existing_rows = [
        make_observation(dt=1, temp=math.nan),
        make_observation(dt=2, temp=math.nan),
    ]
    incoming_rows = [
        make_reading(1, dt=1, temp=math.nan, city_name="B"),
        make_reading(2, dt=2, temp=None, country=""),
        make_reading(3, dt=3),
    ]
    expected = [
        (1, "unchanged", "", 0, True),
        (2, "update", "country,temp", 1, False),
        (3, "insert", "", 0, False),
    ]
    columns = "dt action changed_columns values_erased name_ignored"
    check(
        "merge_change_feed",
        existing_rows,
        columns,
        expected,
        parsed_readings=incoming_rows,
    )


def test_reverting_to_earlier_values_creates_new_version(check):
    rows = [
        make_reading(1),
        make_reading(1),
        make_reading(2, city_name="B"),
        make_reading(3, wind_gust=None),
        make_reading(4),
    ]
    expected = [(1, 1, 2, False), (2, 3, 1, False), (3, 4, 1, True)]
    check(
        "reading_revision_history",
        [],
        "version from_seq deliveries is_current",
        expected,
        parsed_readings=rows,
    )


def test_location_check_accepts_boundary_coordinates(check):
    coordinates = [
        (90.0, -180.0),
        (90.000001, 0.0),
        (0.0, 180.000001),
        (math.nan, 999.0),
        (90.0, -180.0),
    ]
    location_rows = [
        {"place_id": 10 * n, "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(coordinates)
    ]
    expected = [
        (1, "ok", None),
        (2, "out_of_range", None),
        (3, "out_of_range", None),
        (4, "missing", None),
    ]
    expected.append((5, "duplicate", 0))
    check(
        "location_list_check",
        [],
        "poll_order status duplicate_of",
        expected,
        poll_locations=location_rows,
    )


def test_failure_streak_requires_three_failed_runs_and_ignores_run_id_gaps(check):
    statuses = [
        (1, 500),
        (2, 500),
        (3, 500),
        (3, 200),
        (4, 500),
        (6, 500),
        (9, 500),
        (9, 404),
    ]
    response_rows = [
        make_response(n, {}, run_id=run_id, http_status=status)
        for n, (run_id, status) in enumerate(statuses)
    ]
    columns = "first_run_id last_run_id lost_runs attempts last_status ongoing"
    check(
        "location_failure_streaks",
        [],
        columns,
        [(4, 9, 3, 4, 404, True)],
        poll_responses=response_rows,
    )


def test_location_drift_uses_great_circle_distance(check):
    location_rows = [
        {"place_id": n, "city": "A", "lat": 1.0, "lon": 2.0} for n in (1, 2)
    ]
    response_rows = [
        make_response(1),
        make_response(2),
        make_response(3, make_document(latitude=2.0, city_name="a")),
        make_response(4, place_id=7),
    ]
    expected = [(1, 3, 2, 1, 6371 * math.pi / 180), (2, 0, 0, 0, None)]
    columns = "place_id answers positions other_names max_offset_km"
    check(
        "location_identity_drift",
        [],
        columns,
        expected,
        poll_locations=location_rows,
        poll_responses=response_rows,
    )


def test_reading_uses_units_of_latest_run(check):
    run_rows = [{"run_id": 2, "units": "metric"}, {"run_id": 3, "units": "Metric"}]
    response_rows = [
        make_response(1),
        make_response(2, make_document(temp=20.0), run_id=2),
        make_response(3, make_document(latitude=9.0), run_id=3),
    ]
    columns = "avg_temp_celsius readings metric_readings"
    check(
        "daily_summary_unit_aware",
        [],
        columns,
        [(15.0, 2, 1)],
        poll_responses=response_rows,
        poll_runs=run_rows,
    )


def test_local_day_uses_per_row_utc_offset(check):
    rows = [
        make_observation_on_day(0, 1, DAY - 20_700, timezone=20_700),
        make_observation_on_day(0, 2, DAY - 20_701, timezone=20_700),
        make_observation_on_day(1, 4, timezone=-1),
    ]
    check(
        "daily_summary_local_day",
        rows,
        "unix_date(local_day) readings avg_temp_celsius",
        [(0, 2, 3.0), (1, 1, 1.0)],
    )


def test_map_grid_floors_coordinates_and_weights_positions_equally(check):
    rows = [
        make_observation_on_day(0, 0, second, latitude=-0.5, longitude=180.0)
        for second in range(3)
    ]
    rows.append(make_observation_on_day(0, 8, latitude=-1.0, longitude=-179.5))
    expected = [(1, -1, -180, 2, 4.0), (10, -10, -180, 2, 4.0)]
    check(
        "weather_map_grid",
        rows,
        "cell_degrees south west positions avg_temp_celsius",
        expected,
    )


def test_neighbours_are_nearest_eight_within_fifty_kilometres(check):
    degrees_per_metre = 180 / math.pi / 6_371_000
    temps = {0: 10, 50_000.4: 2, -50_000.4: 4, 50_000.6: 60}
    rows = [
        make_observation_on_day(0, celsius, latitude=metres * degrees_per_metre)
        for metres, celsius in temps.items()
    ]
    rows += [
        make_observation_on_day(1, 5, latitude=40 + step * degrees_per_metre)
        for step in range(10)
    ]
    expected = [(2, 3.0, 7.0), (2, 35.0, -33.0), *[(8, 5.0, 0.0)] * 10]
    check(
        "neighbour_temperature_check",
        rows,
        "neighbours neighbour_median deviation",
        expected,
    )


def test_rain_systems_span_date_line_but_split_on_dry_days(check):
    cells = [(0, 0.5, 179.5), (1, 1.5, -179.5), (2, 1.5, 180.0), (4, 1.5, 180.0)]
    rows = [
        make_observation_on_day(day, 5, latitude=lat, longitude=lon)
        for day, lat, lon in cells
    ]
    rows.append(
        make_observation_on_day(3, 5, latitude=1.5, longitude=180.0, rain_1h=0.0)
    )
    expected = [(0, 0, 179, 3, 2), (4, 1, -180, 1, 1)]
    check(
        "rain_systems",
        rows,
        "unix_date(first_day) start_latitude start_longitude cell_days cells",
        expected,
    )
