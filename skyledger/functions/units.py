"""Conversions between storage units (kelvin, m/s) and reporting units (Celsius, km/h)."""

from pyspark.sql import Column

from skyledger.functions import as_column
from skyledger.schema import TEMPERATURES

# The value of 0 degrees Celsius in each temperature unit.
FREEZING_POINT = {"kelvin": 273.15, "celsius": 0.0}
KMPH_PER_METRE_PER_SECOND = 3.6


def to_celsius(temperature: Column | str, unit: str = "kelvin") -> Column:
    """Convert a temperature from ``unit`` to degrees Celsius."""
    if unit not in FREEZING_POINT:
        raise ValueError(
            f"temperature unit must be one of {sorted(FREEZING_POINT)}, not {unit!r}"
        )
    return as_column(temperature) - FREEZING_POINT[unit]


def to_kelvin(degrees_celsius: Column | str) -> Column:
    """Convert a temperature from degrees Celsius to kelvin."""
    return as_column(degrees_celsius) + FREEZING_POINT["kelvin"]


def shift_temperatures(offset: Column | float) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that adds ``offset`` degrees to each of the four temperature columns."""
    return {name: as_column(name) + offset for name in TEMPERATURES}


def to_kmph(metres_per_second: Column | str) -> Column:
    """Convert a speed from m/s to km/h."""
    return as_column(metres_per_second) * KMPH_PER_METRE_PER_SECOND
