"""Data quality checks for observations: completeness and physically valid values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import matching_names
from skyledger.schema import DOUBLE, FIELDS_BY_NAME, KEY, REQUIRED_COLUMNS

# Inclusive bounds for each measurement, in storage units.
VALID_RANGES = {
    "temp": (170, 340),
    "feels_like": (150, 360),
    "temp_min": (170, 340),
    "temp_max": (170, 340),
    "pressure": (850, 1100),
    "humidity": (0, 100),
    "visibility": (0, 100_000),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "wind_gust": (0, 120),
    "rain_1h": (0, 400),
    "clouds_all": (0, 100),
}


def _is_present_sql(name: str) -> str:
    # IS NOT NULL is pushed down to the Parquet scan; ``dropna`` is not.
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if FIELDS_BY_NAME[name].type == DOUBLE
        else f"({name} IS NOT NULL)"
    )


_VIOLATIONS = {
    **{
        name: f"({_is_present_sql(name)} AND {name} NOT BETWEEN {low} AND {high})"
        for name, (low, high) in VALID_RANGES.items()
    },
    "min_above_max": f"({_is_present_sql('temp_min')} AND {_is_present_sql('temp_max')} AND temp_min > temp_max)",
}


def all_present(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null or NaN. Empty strings and out-of-range values count as present."""
    return F.expr(" AND ".join(map(_is_present_sql, columns)))


def has_key() -> Column:
    """Check that a reading has all key columns (position and time)."""
    return all_present(KEY)


def is_complete() -> Column:
    """Check that an observation has every value required by the daily summary."""
    return all_present(REQUIRED_COLUMNS)


def missing_columns() -> Column:
    """Return the comma-separated names of the required columns that are null or NaN."""
    return matching_names(
        {name: f"NOT {_is_present_sql(name)}" for name in REQUIRED_COLUMNS}
    )


def in_range(name: str) -> Column:
    """Check that a measurement is present and within its valid range."""
    return F.col(name).between(*VALID_RANGES[name])


def has_rain() -> Column:
    """Check that a reading's rainfall is positive and within its valid range."""
    return in_range("rain_1h") & (F.col("rain_1h") > 0)


def passes_quality_rules() -> Column:
    """Check that an observation passes all quality rules. Missing values are not violations."""
    return F.expr(f"NOT ({' OR '.join(_VIOLATIONS.values())})")


def broken_rules() -> Column:
    """Return the comma-separated names of the violated rules: out-of-range measurements and ``min_above_max``."""
    return matching_names(_VIOLATIONS)
