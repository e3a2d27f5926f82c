"""Individual steps of the ingest and summary jobs, for tracing an unexpected value to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import summary
from skyledger.operators.responses import decode, flatten, filter_storable_responses
from skyledger.operators.upsert import apply_upsert
from skyledger.plans import sql
from skyledger.plans.summaries import ENRICH_OBSERVATIONS_SQL
from skyledger.schema import (
    CITY_DAY,
    FIELDS,
    KEY,
    REQUIRED_COLUMNS,
    STORED_COLUMN_NAMES,
    TEMPERATURES,
)
from skyledger.sources.inputs import read_observations, read_readings, read_responses

_CONDITION = [field.name for field in FIELDS if field.path.startswith("weather")]
_NESTED = [
    field.name for field in FIELDS if "." in field.path and field.default is None
]
_DEFAULTED = [field.name for field in FIELDS if field.default is not None]
_CELSIUS = [f"{name}_celsius" for name in TEMPERATURES]
_TIMES = ["timestamp", "sunrise_time", "sunset_time"]


def _build_flattened_sql(columns: list[str]) -> str:
    return f"SELECT ingest_seq, {', '.join(columns)} FROM {sql.WELL_FORMED}"


def _select_enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return summary.enrich(read_observations(spark, data_dir)).select(*KEY, *columns)


def _build_enriched_sql(*columns: str) -> str:
    return f"SELECT latitude, longitude, dt, {', '.join(columns)} FROM ({ENRICH_OBSERVATIONS_SQL})"


def skip_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with a successful HTTP status and a valid JSON body."""
    responses = read_responses(spark, data_dir)
    return (
        decode(responses)
        .filter(F.isnull("failure"))
        .select(*responses.drop("error").columns)
    )


SKIP_FAILED_FETCHES_SQL = f"""
    SELECT ingest_seq, run_id, place_id, city, fetched_at, http_status, body FROM {sql.CLASSIFIED}
    WHERE failure IS NULL"""


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted top-level keys of each successful response, or null if its body is not a JSON object."""
    successful = decode(read_responses(spark, data_dir)).filter(F.isnull("failure"))
    return successful.select(
        "ingest_seq",
        F.array_join(F.sort_array(F.json_object_keys("body")), ",").alias("members"),
    )


DECODE_JSON_SQL = f"""
    SELECT ingest_seq,
        CASE WHEN json_type(doc) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(doc)), ','), '') END AS members
    FROM {sql.CLASSIFIED} WHERE failure IS NULL"""


def validate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or malformed sections of each successful response, or '' if it is well formed."""
    successful = decode(read_responses(spark, data_dir)).filter(F.isnull("failure"))
    return successful.select("ingest_seq", "run_id", "bad_sections")


VALIDATE_STRUCTURE_SQL = f"""
    SELECT ingest_seq, run_id, {sql.INVALID_SECTIONS} AS bad_sections FROM {sql.CLASSIFIED} WHERE failure IS NULL"""


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's nested fields that have no default, returning null for absent ones."""
    return flatten(read_responses(spark, data_dir), _NESTED)


NESTED_FIELDS_SQL = _build_flattened_sql(_NESTED)


def primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weather condition listed in each document."""
    return flatten(read_responses(spark, data_dir), _CONDITION)


PRIMARY_CONDITION_SQL = _build_flattened_sql(_CONDITION)


def default_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields that have a default, applying it to absent keys but not to explicit nulls."""
    return flatten(read_responses(spark, data_dir), _DEFAULTED)


DEFAULT_IF_ABSENT_SQL = _build_flattened_sql(_DEFAULTED)


def project_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the observation table's columns from each storable response."""
    return filter_storable_responses(
        read_responses(spark, data_dir), STORED_COLUMN_NAMES
    ).select("ingest_seq", *STORED_COLUMN_NAMES)


PROJECT_STORED_SQL = f"SELECT ingest_seq, {sql.STORED_COLUMNS} FROM {sql.STORABLE}"


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the parsed readings into the observations, without writing it."""
    return apply_upsert(
        read_observations(spark, data_dir), read_readings(spark, data_dir)
    )


MERGE_OBSERVATIONS_SQL = f"FROM {sql.build_upsert_sql(sql.KEYED_READINGS)}"


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full observation table after validating its columns."""
    return read_observations(spark, data_dir)


SCAN_OBSERVATIONS_SQL = f"SELECT {sql.STORED_COLUMNS} FROM observations"


def project_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the observation columns required by the summary."""
    return read_observations(spark, data_dir).select(*REQUIRED_COLUMNS)


PROJECT_ANALYSIS_SQL = f"SELECT {', '.join(REQUIRED_COLUMNS)} FROM observations"


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation's four temperatures to Celsius."""
    return _select_enriched(spark, data_dir, *_CELSIUS)


KELVIN_TO_CELSIUS_SQL = _build_enriched_sql(*_CELSIUS)


def wind_kmph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation's wind speed to km/h."""
    return _select_enriched(spark, data_dir, "wind_speed_kmph")


WIND_KMPH_SQL = _build_enriched_sql("wind_speed_kmph")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the observation, sunrise and sunset times from epoch seconds to UTC timestamps."""
    return _select_enriched(spark, data_dir, *_TIMES)


EPOCH_TO_TIMESTAMP_SQL = _build_enriched_sql(*_TIMES)


def observation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each observation."""
    return _select_enriched(spark, data_dir, "day")


OBSERVATION_DAY_SQL = _build_enriched_sql("day")


def observation_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of each observation."""
    return _select_enriched(spark, data_dir, "hour")


OBSERVATION_HOUR_SQL = _build_enriched_sql("hour")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each observation."""
    return _select_enriched(spark, data_dir, "day_of_week")


WEEKDAY_NAME_SQL = _build_enriched_sql("day_of_week")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, enriched observations used to compute the means."""
    return summary.enrich(summary.drop_incomplete(read_observations(spark, data_dir)))


DROP_INCOMPLETE_SQL = f"{ENRICH_OBSERVATIONS_SQL} WHERE {sql.IS_COMPLETE}"


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary without writing it."""
    return summary.compute_daily_means(read_observations(spark, data_dir))


DAILY_CITY_MEANS_SQL = f"FROM {sql.build_daily_summary_sql('observations')}"


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary sorted by city and day."""
    return daily_city_means(spark, data_dir).orderBy(*CITY_DAY)


ORDER_SUMMARY_SQL = f"{DAILY_CITY_MEANS_SQL} ORDER BY city_name, day"
