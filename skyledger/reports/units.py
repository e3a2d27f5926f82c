"""Detect and convert readings that were stored in Celsius.

The table has no unit column, so readings polled in metric units are mixed in with kelvin readings, and
the summary wrongly subtracts 273.15 from them. The valid ranges of the two units do not overlap, so the
unit can be inferred from the values.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.quality import VALID_RANGES, in_range
from skyledger.functions.times import utc_day
from skyledger.functions.units import to_kelvin
from skyledger.schema import TEMPERATURES


def _is_in_celsius() -> Column:
    """Check that ``temp`` is valid as Celsius and no temperature in the row is valid as kelvin.

    A single outlier alongside kelvin values is bad data, not a unit mismatch.
    """
    has_kelvin = reduce(or_, (in_range(name).eqNullSafe(True) for name in TEMPERATURES))
    return to_kelvin("temp").between(*VALID_RANGES["temp"]) & ~has_kelvin


def find_celsius_days(observations: DataFrame) -> DataFrame:
    """Summarize Celsius readings per UTC day: reading count, distinct city count and time range."""
    return (
        observations.filter(_is_in_celsius())
        .groupBy(utc_day("dt").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("city_name").alias("cities"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def restore_kelvin(observations: DataFrame) -> DataFrame:
    """Convert the temperatures of Celsius readings to kelvin, leaving all other values unchanged."""
    kelvin_columns = {
        name: F.when(F.col("_celsius"), to_kelvin(name)).otherwise(F.col(name))
        for name in TEMPERATURES
    }
    return (
        observations.withColumn("_celsius", _is_in_celsius())
        .withColumns(kelvin_columns)
        .drop("_celsius")
    )
