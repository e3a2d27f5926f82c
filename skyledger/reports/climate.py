"""Per-city climate reports: temperature, wind, rain and daylight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.quality import in_range
from skyledger.functions.times import HOUR
from skyledger.functions.units import to_celsius, to_kmph
from skyledger.operators.daily import city_readings
from skyledger.operators.series import (
    add_cumulative_column,
    compute_quantile_boundaries,
    with_block,
)

CITY_MONTH = ["city_name", "month"]
DEGREE_DAY_BASE_CELSIUS = 18.0
CALM_BELOW_METRES_PER_SECOND = 0.5
CALM_SECTOR = -1


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "month"))


def _compute_monthly_medians(readings: DataFrame) -> DataFrame:
    """Compute the exact median temperature per city and month.

    Uses cumulative counts of distinct values, so no task has to hold all of a city's readings.
    """
    value_counts = readings.groupBy(*CITY_MONTH, "temp").agg(
        F.count("*").alias("times")
    )
    with_blocks = with_block(
        value_counts, "temp", compute_quantile_boundaries(readings, "temp")
    )
    cumulative_counts = add_cumulative_column(
        with_blocks, CITY_MONTH, ["temp"], "up_to", F.col("times"), total="size"
    )
    # Keep the value that spans the midpoint, or both values if the midpoint falls between two.
    middle_values = cumulative_counts.filter(
        "2 * up_to >= size AND 2 * (up_to - times) <= size"
    )
    return middle_values.groupBy(*CITY_MONTH).agg(
        to_celsius(F.avg("temp")).alias("median_temp_celsius")
    )


def compute_monthly_climate(
    observations: DataFrame, base_celsius: float = DEGREE_DAY_BASE_CELSIUS
) -> DataFrame:
    """Compute temperature extremes, their first occurrences, the median and degree days per city and month."""
    readings = _with_month(city_readings(observations))
    # Structs compare field by field, so min selects the extreme and breaks ties by earliest time.
    daily_stats = readings.groupBy(*CITY_MONTH, "day").agg(
        (F.avg(to_celsius("temp")) - base_celsius).alias("excess"),
        F.min(F.struct("temp", "dt")).alias("coldest"),
        F.min(F.struct((-F.col("temp")).alias("order"), "dt", "temp")).alias("hottest"),
    )
    monthly_stats = daily_stats.groupBy(*CITY_MONTH).agg(
        F.count("*").alias("days"),
        F.min("coldest").alias("coldest"),
        F.min("hottest").alias("hottest"),
        F.expr("sum(greatest(-excess, 0)) AS heating_degree_days"),
        F.expr("sum(greatest(excess, 0)) AS cooling_degree_days"),
    )
    return monthly_stats.join(_compute_monthly_medians(readings), CITY_MONTH).select(
        *CITY_MONTH,
        "days",
        to_celsius("coldest.temp").alias("min_temp_celsius"),
        "median_temp_celsius",
        to_celsius("hottest.temp").alias("max_temp_celsius"),
        F.col("coldest.dt").alias("coldest_dt"),
        F.col("hottest.dt").alias("hottest_dt"),
        "heating_degree_days",
        "cooling_degree_days",
    )


def compute_wind_rose(observations: DataFrame, num_sectors: int = 16) -> DataFrame:
    """Compute wind frequency and speed per city and direction sector. Sector 0 is centred on north; -1 is calm."""
    direction_sector = (
        F.floor(F.col("wind_deg") / (360 / num_sectors) + 0.5) % num_sectors
    )
    is_calm = F.col("wind_speed") < CALM_BELOW_METRES_PER_SECOND
    sector = F.when(is_calm, CALM_SECTOR).when(in_range("wind_deg"), direction_sector)
    reading_count = F.count("*")
    return (
        city_readings(observations, "wind_speed")
        .withColumn("sector", sector.cast("int"))
        .filter(F.isnotnull("sector"))
        .groupBy("city_name", "sector")
        .agg(
            reading_count.alias("readings"),
            (
                reading_count
                / F.sum(reading_count).over(Window.partitionBy("city_name"))
            ).alias("share"),
            to_kmph(F.avg("wind_speed")).alias("avg_speed_kmph"),
            to_kmph(F.max("wind_speed")).alias("max_speed_kmph"),
        )
    )


def compute_monthly_rain(observations: DataFrame) -> DataFrame:
    """Compute wet and dry day counts, rain intensity and the longest dry spell per city and month.

    Days without rain data do not count as dry.
    """
    daily_rain = (
        city_readings(observations, "rain_1h")
        .groupBy("city_name", "day")
        .agg(
            F.count_if(F.col("rain_1h") > 0).alias("wet_readings"),
            F.sum("rain_1h").alias("total"),
            F.max("rain_1h").alias("peak"),
        )
    )
    is_dry = F.col("wet_readings") == 0
    # Encode the month's dry days as a bitmask, so each dry spell is a run of consecutive ones.
    dry_day_bitmask = F.bin(
        F.expr("bit_or(IF(wet_readings = 0, shiftleft(1L, dayofmonth(day)), 0L))")
    )
    return (
        _with_month(daily_rain)
        .groupBy(*CITY_MONTH)
        .agg(
            F.count_if(~is_dry).alias("wet_days"),
            F.count_if(is_dry).alias("dry_days"),
            F.try_divide(F.sum("total"), F.sum("wet_readings")).alias(
                "avg_wet_rain_1h"
            ),
            F.max("peak").alias("max_rain_1h"),
            F.length(F.array_max(F.split(dry_day_bitmask, "0")))
            .cast("bigint")
            .alias("longest_dry_spell"),
        )
    )


def compute_monthly_daylight(observations: DataFrame) -> DataFrame:
    """Compute mean daylight hours and mean day and night temperatures per city and month.

    Readings without valid sunrise and sunset times, as in polar day and night, are counted as unknown.
    """
    sunrise = F.col("sunrise")
    sunset = F.col("sunset")
    dt = F.col("dt")
    has_sun_times = (sunrise > 0) & (sunset > sunrise)
    is_day = F.when(has_sun_times, (dt >= sunrise) & (dt < sunset))
    return (
        _with_month(city_readings(observations))
        .groupBy(*CITY_MONTH)
        .agg(
            F.count_if(is_day).alias("day_readings"),
            F.count_if(~is_day).alias("night_readings"),
            F.count_if(is_day.isNull()).alias("unknown_readings"),
            (F.avg(F.when(has_sun_times, sunset - sunrise)) / HOUR).alias(
                "avg_daylight_hours"
            ),
            F.avg(F.when(is_day, to_celsius("temp"))).alias("day_temp_celsius"),
            F.avg(F.when(~is_day, to_celsius("temp"))).alias("night_temp_celsius"),
        )
    )
