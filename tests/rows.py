"""Factories for synthetic test rows. Fields that a test does not override get default values."""

import json
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schema

# 2024-01-01 06:00:00 UTC, a Monday.
BASE_EPOCH_SECONDS = 1_704_088_800
ABSENT = object()

_DEFAULT_VALUES = {
    "longitude": 2.0,
    "latitude": 1.0,
    "weather_id": 500,
    "weather_main": "Rain",
    "weather_description": "light rain",
    "weather_icon": "10d",
    "base": "stations",
    "temp": 283.15,
    "feels_like": 282.15,
    "temp_min": 281.15,
    "temp_max": 285.15,
    "pressure": 1010,
    "humidity": 80,
    "sea_level": 1010,
    "grnd_level": 1005,
    "visibility": 9000,
    "wind_speed": 5.0,
    "wind_deg": 200,
    "wind_gust": 8.5,
    "rain_1h": 0.25,
    "clouds_all": 75,
    "dt": BASE_EPOCH_SECONDS,
    "sys_type": 1,
    "sys_id": 7,
    "country": "AA",
    "sunrise": BASE_EPOCH_SECONDS - 800,
    "sunset": BASE_EPOCH_SECONDS + 42_400,
    "timezone": 0,
    "location_id": 42,
    "city_name": "A",
    "cod": 200,
}


def flat(**overrides) -> dict:
    return {**_DEFAULT_VALUES, **overrides}


def make_observation(**overrides) -> dict:
    return {name: flat(**overrides)[name] for name in schema.STORED_COLUMN_NAMES}


def make_reading(ingest_seq: int, **overrides) -> dict:
    return {
        "ingest_seq": ingest_seq,
        "batch_id": 1,
        "received_at": datetime(2024, 1, 1, 7),
        **flat(**overrides),
    }


def make_document(**overrides) -> dict:
    """Build the nested API payload for a flat reading, omitting keys set to ``ABSENT``."""
    document = {
        "coord": {},
        "weather": [{}],
        "main": {},
        "wind": {},
        "rain": {},
        "clouds": {},
        "sys": {},
    }
    for name, value in flat(**overrides).items():
        section, _, key = schema.FIELDS_BY_NAME[name].path.rpartition(".")
        if value is not ABSENT:
            parent = (
                document["weather"][0]
                if section == "weather[0]"
                else document.get(section, document)
            )
            parent[key] = value
    return document


def make_response(ingest_seq: int, payload: object = ABSENT, **overrides) -> dict:
    """Build a successful response row whose body is ``payload`` serialized as JSON."""
    return {
        "ingest_seq": ingest_seq,
        "run_id": 1,
        "place_id": 1,
        "city": "label",
        "fetched_at": datetime(2024, 1, 1, 6, 1),
        "http_status": 200,
        "body": json.dumps(make_document() if payload is ABSENT else payload),
        "error": None,
        **overrides,
    }


def make_arrow_table(rows: list[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: list[dict], spark_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def observations(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schema.OBSERVATION_SCHEMA)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schema.READING_SCHEMA)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schema.RESPONSE_SCHEMA)
