"""Forecast models trained on historical observations and applied to a holdout of the most recent weeks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.quality import VALID_RANGES, in_range
from skyledger.functions.times import DAY, MAX_POLL_GAP
from skyledger.models.linear import HOLDOUT_DAYS, clamp, fit, holdout_start
from skyledger.operators.daily import calendar_day_window, city_days
from skyledger.operators.series import apply_time_range_window
from skyledger.schema import CITY_DAY, KEY
from skyledger.session import materialize

# Typical values used to impute missing or out-of-range measures.
IMPUTATION_DEFAULTS = {
    "humidity": 65,
    "clouds_all": 50,
    "pressure": 1013,
    "wind_speed": 4.0,
    "rain_1h": 0.0,
}
CLEAR_VISIBILITY = 10_000.0
# Haze and fog increase sharply near saturation, so humidity is piecewise linear with knots at these percentages.
HUMIDITY_KNOTS = (60, 70, 80, 90, 95)


def _impute_measures() -> list[Column]:
    return [
        F.when(in_range(name), F.col(name)).otherwise(default).alias(name)
        for name, default in IMPUTATION_DEFAULTS.items()
    ]


def _weather_features() -> dict[str, Column]:
    """Build the feature columns for a reading. Assumes its measures are valid or already imputed."""
    return {
        **{
            name: F.col(name)
            for name in ("humidity", "clouds_all", "pressure", "wind_speed")
        },
        **{
            f"humidity_over_{knot}": F.expr(f"greatest(humidity - {knot}, 0)")
            for knot in HUMIDITY_KNOTS
        },
        "raining": F.signum("rain_1h"),
        "log_rain": F.log1p("rain_1h"),
    }


def forecast_temperature(
    observations: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast each city's mean temperature for each held-out day from the preceding days.

    A single model covers all cities, including unseen ones. It predicts the day-over-day change as
    reversion towards the city's recent moving averages.
    """
    temp = F.col("temp_celsius")
    previous = F.col("previous_celsius")
    features = {
        f"towards_{days}d": F.avg(temp).over(calendar_day_window(-days, -1)) - previous
        for days in (2, 7, 30)
    }
    lagged_temp = F.max(temp).over(calendar_day_window(-1, -1))
    daily_temps = city_days(observations).select(
        *CITY_DAY, temp, lagged_temp.alias("previous_celsius")
    )
    examples = materialize(
        daily_temps.withColumns(features).filter(previous.isNotNull())
    )
    is_holdout = F.unix_date("day") >= holdout_start(observations, holdout_days) // DAY
    model = fit(examples.filter(~is_holdout), list(features), temp - previous)
    return examples.filter(is_holdout).select(
        *CITY_DAY,
        temp.alias("actual_celsius"),
        previous,
        (previous + model.predict()).alias("forecast_celsius"),
    )


def forecast_rain(
    observations: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """For each held-out reading, predict the probability of rain in the position's next reading.

    Least squares on the 0/1 outcome directly minimizes the evaluation metric, the Brier score.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = F.col("dt") - F.lag("dt").over(window) <= MAX_POLL_GAP
        return {
            "next_dt": F.lead("dt").over(window),
            "rained": F.lead("rain_1h").over(window) > 0,
            "pressure_trend": F.when(
                is_consecutive, F.col("pressure") - F.lag("pressure").over(window)
            ).otherwise(0),
        }

    series = observations.filter(in_range("rain_1h")).select(*KEY, *_impute_measures())
    paired = apply_time_range_window(
        series, build_window_columns, look_back=MAX_POLL_GAP, look_ahead=MAX_POLL_GAP
    )
    features = _weather_features()
    examples = materialize(
        paired.filter(F.col("next_dt") - F.col("dt") <= MAX_POLL_GAP)
    ).withColumns(features)
    cutoff = holdout_start(observations, holdout_days)
    model = fit(
        examples.filter(F.col("next_dt") < cutoff),
        [*features, "pressure_trend"],
        F.col("rained"),
    )
    return examples.filter(F.col("dt") >= cutoff).select(
        *KEY,
        "next_dt",
        "rained",
        clamp(model.predict(), 0, 1).alias("rain_probability"),
    )


def estimate_visibility(
    observations: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Estimate visibility from a reading's other measures where it is null (``fill``) or held out (``test``)."""
    features = _weather_features()
    examples = observations.select(*KEY, "visibility", *_impute_measures()).withColumns(
        features
    )
    is_holdout = F.col("dt") >= holdout_start(observations, holdout_days)
    is_valid = in_range("visibility")
    is_missing = F.isnull("visibility")
    model = fit(
        examples.filter(is_valid & ~is_holdout),
        list(features),
        F.col("visibility"),
        CLEAR_VISIBILITY,
    )
    return examples.filter(is_missing | is_valid & is_holdout).select(
        *KEY,
        F.when(is_missing, "fill").otherwise("test").alias("usage"),
        "visibility",
        clamp(model.predict(), *VALID_RANGES["visibility"]).alias(
            "estimated_visibility"
        ),
    )
