"""Accuracy and data leakage tests for models, sketches and sampling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models import clusters, forecasts
from skyledger.models.clusters import FEATURES, cluster_cities
from skyledger.models.seasons import fit_seasons
from skyledger.plans import sql
from skyledger.reports.dashboard import draw_weighted_sample
from skyledger.reports.sketches import (
    QUANTILE_MEASURES,
    estimate_country_quantiles,
    estimate_network_size,
)
from skyledger.schema import KEY
from skyledger.sources.inputs import read_observations
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import make_observation, observations

DAY = 86_400
HOLDOUT_START = "(SELECT (max(dt) // 86400 - 27) * 86400 FROM observations)"
RAIN_EXAMPLES = f"""(
    SELECT latitude, longitude, dt, lead(dt) OVER series AS next_dt, lead(rain_1h) OVER series > 0 AS rained
    FROM observations WHERE {sql.possible("rain_1h")}
    WINDOW series AS (PARTITION BY latitude, longitude ORDER BY dt) QUALIFY next_dt - dt <= 64800)"""


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def scalar(query, data_dir):
    return run_sql(query, data_dir)[0][0].as_py()


def mean_squared_error(errors):
    return float(np.mean(np.square(errors)))


def test_temperature_forecast_covers_holdout_days_with_previous_day(spark, data):
    forecast_df = forecasts.forecast_temperature(read_observations(spark, data))
    expected_sql = f"""SELECT d.city_name, d.day, d.temp_celsius AS actual_celsius, p.temp_celsius AS previous_celsius
        FROM {sql.CITY_DAYS} d JOIN {sql.CITY_DAYS} p ON p.city_name = d.city_name AND p.day = d.day - 1
        WHERE epoch(d.day) >= {HOLDOUT_START}"""
    assert_matches_sql(
        forecast_df.where("abs(forecast_celsius) < 200").drop("forecast_celsius"),
        expected_sql,
        data,
    )


def test_rain_forecast_covers_holdout_readings_with_next_reading(spark, data):
    forecast_df = forecasts.forecast_rain(read_observations(spark, data)).where(
        "rain_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        forecast_df.drop("rain_probability"),
        f"FROM {RAIN_EXAMPLES} WHERE dt >= {HOLDOUT_START}",
        data,
    )


def test_visibility_estimate_covers_missing_and_holdout_values(spark, data):
    estimates_df = forecasts.estimate_visibility(read_observations(spark, data))
    expected_sql = f"""SELECT latitude, longitude, dt, IF(visibility IS NULL, 'fill', 'test') AS usage, visibility
        FROM observations WHERE visibility IS NULL OR {sql.possible("visibility")} AND dt >= {HOLDOUT_START}"""
    in_range_df = estimates_df.where("estimated_visibility BETWEEN 0 AND 100000")
    assert_matches_sql(in_range_df.drop("estimated_visibility"), expected_sql, data)


def test_temperature_forecast_beats_persistence_baseline(spark, medium_data):
    forecast_pdf = forecasts.forecast_temperature(
        read_observations(spark, medium_data)
    ).toPandas()
    baseline_mse = mean_squared_error(
        forecast_pdf.previous_celsius - forecast_pdf.actual_celsius
    )
    assert (
        len(forecast_pdf) > 1000
        and mean_squared_error(
            forecast_pdf.forecast_celsius - forecast_pdf.actual_celsius
        )
        <= 0.95**2 * baseline_mse
    )


def test_rain_forecast_beats_base_rate_baseline(spark, medium_data):
    forecast_pdf = forecasts.forecast_rain(
        read_observations(spark, medium_data)
    ).toPandas()
    base_rate = scalar(
        f"SELECT avg(rained::INT) FROM {RAIN_EXAMPLES} WHERE next_dt < {HOLDOUT_START}",
        medium_data,
    )
    assert len(forecast_pdf) > 1000
    assert mean_squared_error(
        forecast_pdf.rain_probability - forecast_pdf.rained
    ) <= 0.85 * mean_squared_error(base_rate - forecast_pdf.rained)


def test_visibility_estimate_beats_mean_baseline(spark, medium_data):
    holdout_pdf = (
        forecasts.estimate_visibility(read_observations(spark, medium_data))
        .where("usage = 'test'")
        .toPandas()
    )
    training_sql = (
        f"observations WHERE {sql.possible('visibility')} AND dt < {HOLDOUT_START}"
    )
    baseline_mse = mean_squared_error(
        scalar(f"SELECT avg(visibility) FROM {training_sql}", medium_data)
        - holdout_pdf.visibility
    )
    assert (
        len(holdout_pdf) > 1000
        and mean_squared_error(
            holdout_pdf.estimated_visibility - holdout_pdf.visibility
        )
        <= 0.75**2 * baseline_mse
    )


@pytest.mark.parametrize(
    ("model", "changed", "known_at", "answer"),
    [
        (
            forecasts.forecast_temperature,
            ["temp"],
            "unix_date(day) * 86400L - 1",
            ["city_name", "forecast_celsius"],
        ),
        (
            forecasts.forecast_rain,
            ["rain_1h", "humidity", "pressure"],
            "dt",
            [*KEY, "rain_probability"],
        ),
        (
            forecasts.estimate_visibility,
            ["visibility"],
            "0",
            [*KEY, "estimated_visibility"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_data, model, changed, known_at, answer
):
    cutoff = scalar(f"SELECT {HOLDOUT_START}", small_data) + DAY
    observations_df = read_observations(spark, small_data).where(
        "temp BETWEEN 200 AND 330 AND rain_1h BETWEEN 0 AND 300"
    )
    observations_df = observations_df.where("visibility >= 0")
    perturbed_df = observations_df.withColumns(
        {name: F.expr(f"{name} + IF(dt >= {cutoff}, 3, 0)") for name in changed}
    )
    before_df, after_df = (
        model(df).where(f"{known_at} < {cutoff}").select(*answer)
        for df in (observations_df, perturbed_df)
    )
    assert not before_df.isEmpty()
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize("history", [[], [500, 500], [400, 600]])
def test_visibility_estimate_handles_little_or_no_training_data(spark, history):
    rows = [
        make_observation(dt=dt, visibility=metres) for dt, metres in enumerate(history)
    ]
    observations_df = observations(
        spark,
        *rows,
        make_observation(visibility=None, humidity=None, wind_speed=math.nan),
    )
    estimate = (
        forecasts.estimate_visibility(observations_df).first().estimated_visibility
    )
    assert estimate == pytest.approx(500 if history else 10_000, rel=1e-3)


def test_seasonal_fit_matches_numpy_least_squares(spark, data):
    expected = []
    daily_pdf = run_sql(
        f"SELECT city_name, epoch(day) / 86400 AS n, temp_celsius FROM {sql.CITY_DAYS}",
        data,
    ).to_pandas()
    for name, city_pdf in daily_pdf.groupby("city_name"):
        if len(city_pdf) >= 180:
            angle = 2 * np.pi * city_pdf.n / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(city_pdf)), np.cos(angle), np.sin(angle)]
            )
            (intercept, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design_matrix, city_pdf.temp_celsius
            )
            expected.append(
                (
                    name,
                    len(city_pdf),
                    intercept,
                    cos_coef,
                    sin_coef,
                    math.hypot(cos_coef, sin_coef),
                    math.sqrt(rss / len(city_pdf)),
                )
            )
    assert expected
    assert_same_rows(fit_seasons(read_observations(spark, data)), expected)


def test_clustering_output_includes_city_features(spark, data):
    expected_sql = f"""SELECT city_name, avg(temp - 273.15) AS avg_temp_celsius, avg(humidity) AS avg_humidity,
            avg(wind_speed * 3.6) AS avg_wind_speed_kmph
        FROM {sql.CLEAN_OBSERVATIONS} WHERE {" AND ".join(map(sql.present, ["city_name", "temp", "humidity", "wind_speed"]))}
        GROUP BY 1 HAVING count(*) >= 20"""
    clustered_df = cluster_cities(read_observations(spark, data)).where(
        "cluster_id BETWEEN 0 AND 4"
    )
    assert_matches_sql(clustered_df.drop("cluster_id"), expected_sql, data)


def assert_well_clustered(cities_pdf):
    features = cities_pdf[list(FEATURES)]
    features = features.loc[:, features.std() > 1e-9]
    scaled = features / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            np.square(scaled - scaled.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    centroids = scaled.groupby(cities_pdf.cluster_id).mean().to_numpy()
    nearest_cluster = (
        np.square(scaled.to_numpy()[:, None] - centroids).sum(axis=2).argmin(axis=1)
    )
    assert sorted(set(cities_pdf.cluster_id)) == [0, 1, 2, 3, 4]
    assert np.mean(nearest_cluster == cities_pdf.cluster_id) >= 0.95
    assert compute_inertia(cities_pdf.cluster_id) <= compute_inertia(
        pd.qcut(cities_pdf.avg_temp_celsius.rank(method="first"), 5, labels=False)
    )


def test_clustering_converges_and_beats_temperature_quintiles(spark, medium_data):
    assert_well_clustered(
        cluster_cities(read_observations(spark, medium_data)).toPandas()
    )


def test_no_cluster_is_empty_when_most_cities_have_identical_features(spark):
    temps = [280.0] * 400 + [300 + index / 10 for index in range(60)]
    rows = [
        make_observation(dt=index, city_name=str(index), temp=temp)
        for index, temp in enumerate(temps)
    ]
    assert_well_clustered(
        cluster_cities(observations(spark, *rows), min_readings=1).toPandas()
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_cities(observations(spark, make_observation()), min_readings=1)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data):
    observations_pdf = (
        run_sql("FROM observations", data).to_pandas().fillna({"country": ""})
    )
    values_by_group = {
        (country, measure): finite_values
        for country, country_pdf in observations_pdf.groupby("country")
        for measure in QUANTILE_MEASURES
        if len(
            finite_values := np.sort(
                country_pdf[measure][np.isfinite(country_pdf[measure])]
            )
        )
    }
    result = estimate_country_quantiles(
        read_observations(spark, data).repartition(5)
    ).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*key, p) for key in values_by_group for p in (1, 5, 50, 95, 99)
    )
    for row in result:
        sorted_values = values_by_group[row.country, row.measure]
        min_rank = np.searchsorted(sorted_values, row.estimate) + 1
        max_rank = np.searchsorted(sorted_values, row.estimate, "right")
        tolerance = 0.002 * len(sorted_values) + 1
        assert row.readings == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_network_size_estimate_is_close_to_exact_count(spark, data):
    exact_sql = f"""WITH seen AS (SELECT {sql.DAY} AS day, (latitude, longitude) AS position, count(*) AS n
            FROM observations GROUP BY ALL)
        SELECT d.day, sum(n) FILTER (s.day = d.day), count(*) FILTER (s.day = d.day),
            count(DISTINCT position) FILTER (d.day - s.day < 30), count(DISTINCT position)
        FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day GROUP BY 1 ORDER BY 1"""
    expected = list(zip(*run_sql(exact_sql, data).to_pydict().values()))
    result = (
        estimate_network_size(read_observations(spark, data)).orderBy("day").collect()
    )
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert all(
        row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)
        for row, expected_row in zip(result, expected)
    )


def test_large_network_size_estimate_is_within_five_percent(spark):
    observations_df = spark.range(400_000).selectExpr(
        "id / 10000 AS latitude", "0D AS longitude", "id DIV 10000 * 86400 AS dt"
    )
    for num_days, row in enumerate(
        estimate_network_size(observations_df).orderBy("day").collect(), start=1
    ):
        assert row[2:] == pytest.approx(
            (10_000, 10_000 * min(num_days, 30), 10_000 * num_days), rel=0.05
        )


def test_sample_is_uniform_weighted_and_deterministic(spark, data):
    observations_df = read_observations(spark, data)
    sample_df = draw_weighted_sample(observations_df)
    assert_same_rows(draw_weighted_sample(observations_df.repartition(7)), sample_df)
    assert (
        sample_df.drop("weight")
        .exceptAll(observations_df.select(*sample_df.drop("weight").columns))
        .isEmpty()
    )
    assert not sample_df.exceptAll(
        draw_weighted_sample(observations_df, seed=1)
    ).isEmpty()

    ranks_sql = """SELECT latitude, longitude, dt, count(*) OVER (PARTITION BY city_name) AS n,
        row_number() OVER (PARTITION BY city_name ORDER BY dt, latitude, longitude) AS r FROM observations"""
    sample_pdf = sample_df.toPandas().merge(
        run_sql(ranks_sql, data).to_pandas(), on=KEY
    )
    city_stats = sample_pdf.groupby("city_name").agg(
        n=("n", "max"), rows=("n", "size"), weight=("weight", "sum")
    )
    assert len(city_stats) == scalar(
        "SELECT count(DISTINCT city_name) FROM observations", data
    )
    assert (city_stats.rows == city_stats.n.clip(upper=100)).all() and np.allclose(
        city_stats.weight, city_stats.n
    )
    downsampled_pdf = sample_pdf[sample_pdf.n > 100]
    assert abs(
        ((downsampled_pdf.r - 0.5) / downsampled_pdf.n).mean() - 0.5
    ) <= 1.5 / math.sqrt(len(downsampled_pdf))
