"""Daily aggregations, the common first step of the reports.

Grouping by day first reduces each city or position to one row per calendar day, regardless of its
number of readings. Window partitions over the result are therefore bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.quality import in_range
from skyledger.functions.times import utc_day
from skyledger.functions.units import to_celsius
from skyledger.schema import POSITION


def city_readings(observations: DataFrame, measure: str = "temp") -> DataFrame:
    """Filter to rows with a city and an in-range ``measure``, and add their UTC ``day``."""
    return observations.filter(F.isnotnull("city_name") & in_range(measure)).withColumn(
        "day", utc_day("dt")
    )


def city_days(observations: DataFrame) -> DataFrame:
    """Compute the mean ``temp_celsius``, and the ``low`` and ``high`` in kelvin, per city and day."""
    return (
        city_readings(observations)
        .groupBy("city_name", "day")
        .agg(
            F.avg(to_celsius("temp")).alias("temp_celsius"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
        )
    )


def position_days(observations: DataFrame) -> DataFrame:
    """Compute the mean ``temp_celsius`` of in-range temperatures per position and day."""
    grouped = observations.filter(in_range("temp")).groupBy(
        *POSITION, utc_day("dt").alias("day")
    )
    return grouped.agg(F.avg(to_celsius("temp")).alias("temp_celsius"))


def calendar_day_window(
    start_offset: int, end_offset: int, keys: Sequence[str] = ("city_name",)
) -> WindowSpec:
    """Return a range window between two day offsets from a row's ``day``. Missing days do not widen the frame."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def max_dt(observations: DataFrame) -> Column:
    """Return the table's maximum ``dt`` as a scalar subquery."""
    return observations.agg(F.max("dt")).scalar()
