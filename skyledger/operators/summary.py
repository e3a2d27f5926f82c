"""Enrich observations and average them per city and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.quality import is_complete
from skyledger.functions.times import utc_day, utc_hour, utc_time, weekday_name
from skyledger.functions.units import to_celsius, to_kmph
from skyledger.schema import CITY_DAY, MEANS, REQUIRED_COLUMNS, TEMPERATURES


def convert_units(observations: DataFrame, temp_unit: str = "kelvin") -> DataFrame:
    """Add the four temperatures in Celsius and the wind speed in km/h."""
    temperatures = {
        f"{name}_celsius": to_celsius(name, temp_unit) for name in TEMPERATURES
    }
    return observations.withColumns(
        {**temperatures, "wind_speed_kmph": to_kmph("wind_speed")}
    )


def enrich(observations: DataFrame, temp_unit: str = "kelvin") -> DataFrame:
    """Select the required columns and add converted units, UTC timestamps and calendar fields."""
    day = utc_day("dt")
    return convert_units(observations.select(*REQUIRED_COLUMNS), temp_unit).withColumns(
        {
            "timestamp": utc_time("dt"),
            "sunrise_time": utc_time("sunrise"),
            "sunset_time": utc_time("sunset"),
            "day": day,
            "hour": utc_hour("dt"),
            "day_of_week": weekday_name(day),
        }
    )


def drop_incomplete(observations: DataFrame) -> DataFrame:
    """Drop rows missing any required value, so that all means cover the same rows."""
    return observations.filter(is_complete())


def build_mean_aggregates() -> list[Column]:
    """Build the summary's nine mean aggregates, which expect rows with converted units."""
    return [F.avg(source).alias(name) for name, source in MEANS.items()]


def compute_daily_means(
    observations: DataFrame, temp_unit: str = "kelvin"
) -> DataFrame:
    """Compute the daily summary: nine unweighted means over complete rows, per city and UTC day."""
    converted = convert_units(drop_incomplete(observations), temp_unit)
    return converted.groupBy("city_name", utc_day("dt").alias("day")).agg(
        *build_mean_aggregates()
    )


def diff_summaries(
    old: DataFrame, new: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Label each affected city-day as ``added``, ``refreshed`` or ``removed``, and include the new means."""
    old_keys = old.select(*CITY_DAY, F.lit(True).alias("_old"))
    joined = new.withColumn("_new", F.lit(True)).join(old_keys, CITY_DAY, "full_outer")
    change_type = (
        F.when(F.isnull("_old"), "added")
        .when(F.isnull("_new"), "removed")
        .otherwise("refreshed")
    )
    changed = joined.join(
        affected_keys.select(*CITY_DAY).distinct(), CITY_DAY, "left_semi"
    )
    return changed.select(*CITY_DAY, change_type.alias("change"), *MEANS)
