"""Tests for retraction, consolidation, auditing and archiving, using hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from skyledger.jobs.consolidate import CONSOLIDATED, consolidate
from skyledger.jobs.tiers import TieredObservations
from skyledger.operators.summary import compute_daily_means
from skyledger.reports.versions import get_summary_as_of, build_summary_versions
from skyledger.schema import RUN_SCHEMA
from skyledger.sources.layouts import OBSERVATIONS
from tests.compare import assert_same_rows
from tests.rows import (
    BASE_EPOCH_SECONDS,
    make_document,
    make_df,
    make_observation,
    observations,
    make_reading,
    readings,
    make_response,
    responses,
)

DAY = 86_400


def die(*_):
    raise OSError("stopped")


def test_consolidate_merges_sources_by_arrival_time_and_normalizes_units(spark, table):
    fetched_at = datetime(2024, 1, 1, 7)
    celsius_temps = {"temp": 10.0, "feels_like": 9.0, "temp_min": 8.0, "temp_max": 12.0}
    responses_df = responses(
        spark,
        make_response(
            1, make_document(dt=1, wind_gust=None, **celsius_temps), run_id=2
        ),
        make_response(
            8, make_document(dt=2, city_name="polled"), fetched_at=fetched_at
        ),
        make_response(3, make_document(dt=3), fetched_at=datetime(2024, 1, 2)),
    )
    feed_df = readings(
        spark,
        make_reading(1, dt=1, wind_gust=math.nan),
        make_reading(2, dt=2, temp=283.150002),
        make_reading(3, dt=3),
    )
    runs_df = make_df(spark, [{"run_id": 2, "units": "metric"}], RUN_SCHEMA)
    target = table("all", CONSOLIDATED)
    consolidate(
        observations(
            spark, make_observation(dt=0), make_observation(dt=3, city_name="old")
        ),
        responses_df,
        runs_df,
        feed_df,
        target,
    )
    assert_same_rows(
        target.read().select("dt", "city_name", "source", "disputed"),
        [
            (0, "A", "history", False),
            (1, "A", "feed", False),
            (2, "polled", "feed", True),
            (3, "old", "poll", False),
        ],
    )


def test_daily_summary_is_versioned_only_when_complete_rows_change(spark):
    batches = {
        1: [{"rain_1h": 9.0}],
        2: [{"temp": 1.0}, {}],
        3: [{"temp": math.inf}],
        4: [{"temp": None}],
        6: [{}],
    }
    rows = [
        make_reading(10 * batch_id + i, batch_id=batch_id, **overrides)
        for batch_id in batches
        for i, overrides in enumerate(batches[batch_id])
    ]
    versions_df = build_summary_versions(
        observations(spark, make_observation()), readings(spark, *rows)
    )
    assert_same_rows(
        versions_df.select(
            "version", "from_batch", "to_batch", "readings", "avg_temp_celsius"
        ),
        [
            (1, None, 3, 1, 10.0),
            (2, 3, 4, 1, math.inf),
            (3, 4, 6, 0, None),
            (4, 6, None, 1, 10.0),
        ],
    )
    avg_temps_as_of = [
        [
            row.avg_temp_celsius
            for row in get_summary_as_of(versions_df, batch_id).collect()
        ]
        for batch_id in (None, 3, 5)
    ]
    assert avg_temps_as_of == [[10.0], [math.inf], []]


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(spark, table):
    tiers = TieredObservations(
        table("current", OBSERVATIONS), table("archive", OBSERVATIONS)
    )
    october_start = 1_696_118_400
    tiers.current.replace(
        observations(
            spark,
            *(
                make_observation(dt=dt)
                for dt in (october_start - 1, october_start, BASE_EPOCH_SECONDS)
            ),
        )
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tiers.current, "update", die)
        tiers.retire(months=3)
    tiers.upsert(
        readings(
            spark,
            make_reading(1, dt=october_start - 1, temp=None),
            make_reading(2, dt=october_start + 1),
        )
    )
    assert tiers.read().count() == 4
    tiers.retire(months=3)
    tiers.compact(1 << 20)
    assert_same_rows(
        tiers.inventory().select("tier", "month", "readings", "complete_readings"),
        [
            ("archive", date(2023, 9, 1), 1, 0),
            ("current", date(2023, 10, 1), 2, 2),
            ("current", date(2024, 1, 1), 1, 1),
        ],
    )
    assert (
        len(tiers.current.read().inputFiles()) == 2
        and not tiers.current.superseded_folders()
    )
