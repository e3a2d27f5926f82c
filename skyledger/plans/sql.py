"""Pieces that the queries' SQL definitions share.

The SQL is for DuckDB, over views named after the input tables. It says what a query returns in the
plainest way, with no regard for scale, and the tests compare each query with it.
"""

from skyledger.functions.quality import VALID_RANGES
from skyledger.schema import (
    DOUBLE,
    FIELDS_BY_NAME,
    FIELDS,
    REQUIRED_COLUMNS,
    STORED_COLUMN_NAMES,
    STRING,
    TEMPERATURES,
    UPDATABLE_COLUMNS,
    Field,
)

STORED_COLUMNS = ", ".join(STORED_COLUMN_NAMES)
DAY = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
MEANS = """avg(temp - 273.15) AS avg_temp_celsius, avg(feels_like - 273.15) AS avg_feels_like_celsius,
    avg(temp_min - 273.15) AS avg_temp_min_celsius, avg(temp_max - 273.15) AS avg_temp_max_celsius,
    avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity, avg(wind_speed * 3.6) AS avg_wind_speed_kmph,
    avg(clouds_all) AS avg_cloud_coverage, avg(visibility) AS avg_visibility"""
MASKED_ERROR = r"regexp_replace(error, 'appid=[^&\s]*', 'appid=***', 'g')"
HAS_KEY = "latitude IS NOT NULL AND longitude IS NOT NULL AND dt IS NOT NULL"


def present(name: str) -> str:
    """A column is neither null nor NaN."""
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if FIELDS_BY_NAME[name].type == DOUBLE
        else f"({name} IS NOT NULL)"
    )


def possible(name: str) -> str:
    """A measure is present and in range. NaN is named because Parquet statistics hide it from a range test."""
    return f"({present(name)} AND {name} BETWEEN {VALID_RANGES[name][0]} AND {VALID_RANGES[name][1]})"


def join_matching_names(conditions: dict[str, str]) -> str:
    """The sorted names whose condition holds, joined by commas."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in sorted(conditions.items())
    )
    return f"concat_ws(',', {cases})"


def haversine_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """The great-circle distance, by the haversine formula."""
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat_a} - {lat_b}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_a} - {lon_b}) / 2), 2))))"""


IS_COMPLETE = " AND ".join(map(present, REQUIRED_COLUMNS))
RULE_VIOLATIONS = join_matching_names(
    {name: f"{present(name)} AND NOT {possible(name)}" for name in VALID_RANGES}
    | {
        "min_above_max": f"{present('temp_min')} AND {present('temp_max')} AND temp_min > temp_max"
    }
)
IS_CELSIUS = f"temp + 273.15 BETWEEN 170 AND 340 AND NOT ({' OR '.join(map(possible, TEMPERATURES))})"
CLEAN_OBSERVATIONS = f"(SELECT * FROM observations WHERE {RULE_VIOLATIONS} = '')"
CITY_READINGS = f"""(SELECT *, {DAY} AS day, {MONTH} AS month FROM observations
    WHERE city_name IS NOT NULL AND {possible("temp")})"""
CITY_DAYS = f"""(SELECT city_name, day, month, avg(temp - 273.15) AS temp_celsius, min(temp) AS low, max(temp) AS high
    FROM {CITY_READINGS} GROUP BY ALL)"""
POSITION_DAYS = f"""(SELECT latitude, longitude, {DAY} AS day, avg(temp - 273.15) AS temp_celsius
    FROM observations WHERE {possible("temp")} GROUP BY ALL)"""
KEYED_READINGS = f"(SELECT DISTINCT * FROM parsed_readings WHERE {HAS_KEY})"


def _extract_field_sql(field: Field) -> str:
    value = f"json_extract_string(doc, '$.{field.path}')"
    if field.type != STRING:
        number = f"try_cast({value} AS {field.type.simpleString()})"
        value = f"CASE WHEN isfinite(try_cast({value} AS DOUBLE)) THEN {number} END"
    if field.default is not None:
        value = f"CASE WHEN json_exists(doc, '$.{field.path}') THEN {value} ELSE {field.default!r} END"
    return f"{value} AS {field.name}"


INVALID_SECTIONS = join_matching_names(
    {
        name: f"json_type(doc, '$.{name}') IS DISTINCT FROM 'OBJECT'"
        for name in ("coord", "main", "wind", "clouds", "sys")
    }
    | {"weather": "json_type(doc, '$.weather[0]') IS DISTINCT FROM 'OBJECT'"}
    | {"rain": "json_type(doc, '$.rain') != 'OBJECT'"}
)
CLASSIFIED = f"""(
    SELECT *, coalesce(failure,
        CASE WHEN {INVALID_SECTIONS} != '' THEN 'malformed' WHEN NOT ({HAS_KEY}) THEN 'null_key' END) AS reason
    FROM (
        SELECT *, {", ".join(map(_extract_field_sql, FIELDS))},
            CASE WHEN error IS NOT NULL OR http_status IS NULL THEN 'network'
                WHEN http_status >= 400 THEN 'http' WHEN doc IS NULL THEN 'not_json' END AS failure
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM poll_responses)))"""
WELL_FORMED = (
    f"(SELECT * FROM {CLASSIFIED} WHERE reason IS NULL OR reason = 'null_key')"
)
STORABLE = f"(SELECT * FROM {CLASSIFIED} WHERE reason IS NULL)"
STORABLE_FROM_VALID_RUNS = f"""(SELECT * FROM {CLASSIFIED}
    QUALIFY reason IS NULL AND count(*) FILTER (reason = 'malformed') OVER (PARTITION BY run_id) = 0)"""


def build_upsert_sql(readings: str, stored: str = "observations") -> str:
    """The relation ``stored`` after ``readings`` were applied in order."""
    return f"""(
        SELECT latitude, longitude, first_value(city_name) OVER applied AS city_name, dt, {", ".join(UPDATABLE_COLUMNS)}
        FROM (SELECT NULL AS ingest_seq, {STORED_COLUMNS} FROM {stored}
              UNION ALL SELECT ingest_seq, {STORED_COLUMNS} FROM {readings})
        WINDOW applied AS (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq NULLS FIRST)
        QUALIFY lead(dt) OVER applied IS NULL)"""


def build_daily_summary_sql(observations: str) -> str:
    """The daily summary of a relation of observations."""
    return f"(SELECT city_name, {DAY} AS day, {MEANS} FROM {observations} WHERE {IS_COMPLETE} GROUP BY ALL)"
