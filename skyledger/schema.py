"""Schemas and column groups for the tables shared between jobs.

A *position* is an exact (latitude, longitude) pair and a *key* is a position plus ``dt``, the time of
the reading in epoch seconds. A *day* is the UTC date of ``dt`` and a *city* is an exact ``city_name``.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class Field(NamedTuple):
    """A column of a flattened reading, with its JSON path in the API response and its default if the key is missing."""

    name: str
    type: DataType
    path: str
    default: int | str | None = None

    @property
    def section(self) -> str:
        """The name of the parent JSON object, or '' for a top-level field."""
        return self.path.rpartition(".")[0].removesuffix("[0]")

    @property
    def key(self) -> str:
        """The field's JSON key within its section."""
        return self.path.rpartition(".")[2]


# Fields of the current-weather API response.
FIELDS = (
    Field("longitude", DOUBLE, "coord.lon"),
    Field("latitude", DOUBLE, "coord.lat"),
    Field("weather_id", BIGINT, "weather[0].id", 0),
    Field("weather_main", STRING, "weather[0].main", ""),
    Field("weather_description", STRING, "weather[0].description", ""),
    Field("weather_icon", STRING, "weather[0].icon", ""),
    Field("base", STRING, "base", ""),
    Field("temp", DOUBLE, "main.temp"),
    Field("feels_like", DOUBLE, "main.feels_like"),
    Field("temp_min", DOUBLE, "main.temp_min"),
    Field("temp_max", DOUBLE, "main.temp_max"),
    Field("pressure", BIGINT, "main.pressure"),
    Field("humidity", BIGINT, "main.humidity"),
    Field("sea_level", BIGINT, "main.sea_level"),
    Field("grnd_level", BIGINT, "main.grnd_level"),
    Field("visibility", BIGINT, "visibility"),
    Field("wind_speed", DOUBLE, "wind.speed"),
    Field("wind_deg", BIGINT, "wind.deg"),
    Field("wind_gust", DOUBLE, "wind.gust"),
    Field("rain_1h", DOUBLE, "rain.1h", 0),
    Field("clouds_all", BIGINT, "clouds.all"),
    Field("dt", BIGINT, "dt"),
    Field("sys_type", BIGINT, "sys.type"),
    Field("sys_id", BIGINT, "sys.id"),
    Field("country", STRING, "sys.country", ""),
    Field("sunrise", BIGINT, "sys.sunrise"),
    Field("sunset", BIGINT, "sys.sunset"),
    Field("timezone", BIGINT, "timezone"),
    Field("location_id", BIGINT, "id"),
    Field("city_name", STRING, "name", ""),
    Field("cod", BIGINT, "cod", 0),
)
FIELDS_BY_NAME = {field.name: field for field in FIELDS}


def types_of(names: Iterable[str]) -> dict[str, DataType]:
    """Map the given reading columns to their data types, for use with :func:`struct_of`."""
    return {name: FIELDS_BY_NAME[name].type for name in names}


POSITION = ["latitude", "longitude"]
KEY = [*POSITION, "dt"]
TEMPERATURES = ["temp", "feels_like", "temp_min", "temp_max"]
MEASURES = [
    *TEMPERATURES,
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "rain_1h",
    "clouds_all",
]
STORED_COLUMN_NAMES = [
    *POSITION,
    "city_name",
    "dt",
    *MEASURES,
    "country",
    "sunrise",
    "sunset",
    "timezone",
]

# An upsert preserves an existing reading's city name and overwrites all other non-key columns.
INSERT_ONLY_COLUMNS = ["city_name"]
UPDATABLE_COLUMNS = [
    name for name in STORED_COLUMN_NAMES if name not in KEY + INSERT_ONLY_COLUMNS
]

# Gusts and rain are often unreported, so a reading is complete without them.
REQUIRED_COLUMNS = [
    "longitude",
    "latitude",
    *(name for name in MEASURES if name not in ("wind_gust", "rain_1h")),
]
REQUIRED_COLUMNS += ["dt", "country", "sunrise", "sunset", "timezone", "city_name"]

# Maps each daily summary column to the enriched column it averages.
MEANS = {
    "avg_temp_celsius": "temp_celsius",
    "avg_feels_like_celsius": "feels_like_celsius",
    "avg_temp_min_celsius": "temp_min_celsius",
    "avg_temp_max_celsius": "temp_max_celsius",
    "avg_pressure": "pressure",
    "avg_humidity": "humidity",
    "avg_wind_speed_kmph": "wind_speed_kmph",
    "avg_cloud_coverage": "clouds_all",
    "avg_visibility": "visibility",
}
CITY_DAY = ["city_name", "day"]

LOCATION_SCHEMA = struct_of(place_id=BIGINT, city=STRING, lat=DOUBLE, lon=DOUBLE)
RUN_SCHEMA = struct_of(
    run_id=BIGINT, scheduled_at=TIMESTAMP, started_at=TIMESTAMP, units=STRING
)
RESPONSE_SCHEMA = struct_of(
    ingest_seq=BIGINT,
    run_id=BIGINT,
    place_id=BIGINT,
    city=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    error=STRING,
)
READING_SCHEMA = struct_of(
    ingest_seq=BIGINT,
    batch_id=BIGINT,
    received_at=TIMESTAMP,
    **types_of(FIELDS_BY_NAME),
)
OBSERVATION_SCHEMA = struct_of(**types_of(STORED_COLUMN_NAMES))
SUMMARY_SCHEMA = struct_of(city_name=STRING, day=DATE, **dict.fromkeys(MEANS, DOUBLE))


def require_columns(actual: Iterable[str], required: Iterable[str], label: str) -> None:
    """Raise ``ValueError`` if required columns are missing, as Spark would otherwise read them as all null."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise ValueError(f"{label} lacks the columns {', '.join(missing)}")
