"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import forecasts
from skyledger.models.clusters import cluster_cities
from skyledger.models.seasons import fit_seasons
from skyledger.sources.inputs import read_observations


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by temperature, humidity and wind for peer comparison.

    Cities with fewer than 20 clean readings are excluded.
    """
    return cluster_cities(read_observations(spark, data_dir))


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve per city as a baseline for plotting observed daily temperatures.

    The curve is ``level_celsius + cos_term * cos(w) + sin_term * sin(w)``, where the phase ``w`` has a period of
    365.25 days starting at the Unix epoch. Requires at least 180 days of readings per city.
    """
    return fit_seasons(read_observations(spark, data_dir))


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day temperatures for the last four weeks using a model trained on earlier data.

    Each row includes the actual value and the previous day's value, which serves as the persistence baseline.
    """
    return forecasts.forecast_temperature(read_observations(spark, data_dir))


def rain_next_reading_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-reading rain probability for the last four weeks using a model trained on earlier data.

    Only readings followed by another within 18 hours are included; ``rained`` is the label from that next reading.
    """
    return forecasts.forecast_rain(read_observations(spark, data_dir))


def visibility_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing visibility, the most common reason a row is excluded from the summary.

    Rows with missing visibility get an estimate and are marked ``fill``. The last four weeks are held out from
    training, and their rows with measured visibility are returned as ``test`` rows for evaluation.
    """
    return forecasts.estimate_visibility(read_observations(spark, data_dir))
