"""Monitoring queries for the data collector."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import sql
from skyledger.reports import collector
from skyledger.reports.json_paths import profile_json_paths
from skyledger.sources.inputs import read_locations, read_responses, read_runs


def poll_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start delay, failure counts by type, and lost, recovered and skipped location counts.

    A location is lost if all its fetches failed, recovered if a failure was followed by a success, and skipped if
    it is configured but was not polled. Runs that never started are included.
    """
    runs = read_runs(spark, data_dir)
    locations = read_locations(spark, data_dir)
    return collector.compute_run_health(
        runs, read_responses(spark, data_dir), locations
    )


POLL_RUN_HEALTH_SQL = f"""
    WITH marked AS (
        SELECT *, count(failure) OVER (PARTITION BY run_id, place_id ORDER BY ingest_seq) AS failures_so_far,
            place_id IN (SELECT place_id FROM poll_locations) AS is_listed
        FROM {sql.CLASSIFIED})
    SELECT run_id, (epoch_us(started_at) - epoch_us(scheduled_at)) / 1e6 AS start_delay_seconds,
        count(ingest_seq) AS responses, count(*) FILTER (failure = 'network') AS network_errors,
        count(*) FILTER (failure = 'http') AS http_errors, count(*) FILTER (failure = 'not_json') AS not_json,
        count(DISTINCT place_id) AS places_asked,
        count(DISTINCT place_id) - count(DISTINCT place_id) FILTER (failure IS NULL) AS places_lost,
        count(DISTINCT place_id) FILTER (failure IS NULL AND failures_so_far > 0) AS places_recovered,
        (SELECT count(*) FROM poll_locations) - count(DISTINCT place_id) FILTER (is_listed) AS places_skipped
    FROM poll_runs FULL JOIN marked USING (run_id) GROUP BY 1, 2"""


def location_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose requests failed in three or more consecutive runs, for alerting.

    Returns one row per streak. A streak is ``ongoing`` if it includes the latest run that polled the location.
    """
    return collector.find_failure_streaks(read_responses(spark, data_dir))


LOCATION_FAILURE_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, bool_and(failure IS NOT NULL) OVER (PARTITION BY place_id, run_id) AS lost,
            count(*) FILTER (failure IS NULL) OVER (PARTITION BY place_id ORDER BY run_id) AS successes,
            max(run_id) OVER (PARTITION BY place_id) AS latest_run
        FROM {sql.CLASSIFIED})
    SELECT place_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(DISTINCT run_id) AS lost_runs,
        count(*) AS attempts, last(http_status ORDER BY ingest_seq) AS last_status,
        max(run_id) = max(latest_run) AS ongoing
    FROM marked WHERE lost GROUP BY place_id, successes HAVING lost_runs >= 3"""


def failed_fetch_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run and location with no usable response, return the latest valid reading of the prior 48 hours.

    Dashboards can display this reading as a fallback. The fallback columns are null if there is no such reading.
    """
    return collector.find_fallback_readings(read_responses(spark, data_dir))


FAILED_FETCH_FALLBACK_SQL = f"""
    SELECT f.run_id, f.place_id, failed_at, s.ingest_seq AS fallback_seq, s.dt, s.temp
    FROM (SELECT run_id, place_id, max(fetched_at) AS failed_at
          FROM {sql.CLASSIFIED} GROUP BY ALL HAVING count(reason) = count(*)) f
    LEFT JOIN {sql.STORABLE} s
        ON s.place_id = f.place_id AND s.fetched_at BETWEEN failed_at - INTERVAL 48 HOUR AND failed_at
    QUALIFY row_number() OVER (PARTITION BY f.run_id, f.place_id ORDER BY s.fetched_at DESC, s.ingest_seq DESC) = 1"""


def location_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each configured location with the city names and coordinates in its responses.

    The response values determine the observation key and city. Multiple ``positions`` mean the location's time
    series is split across keys, and ``other_names`` counts responses whose city differs from the configured one.
    """
    return collector.detect_identity_drift(
        read_locations(spark, data_dir), read_responses(spark, data_dir)
    )


LOCATION_IDENTITY_DRIFT_SQL = f"""
    SELECT place_id, l.city, count(dt) AS answers,
        count(DISTINCT (latitude, longitude)) FILTER (dt IS NOT NULL) AS positions,
        count(dt) FILTER (city_name IS DISTINCT FROM l.city) AS other_names,
        max(CASE WHEN dt IS NOT NULL AND isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180
            THEN {sql.haversine_metres("lat", "lon", "latitude", "longitude")} / 1000 END) AS max_offset_km
    FROM poll_locations l LEFT JOIN {sql.STORABLE} USING (place_id) GROUP BY 1, 2"""


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the responses to detect drift that fixed-schema flattening would miss.

    Paths look like ``$.weather[].id``. Malformed documents are included because schema changes appear there first.
    """
    return profile_json_paths(read_responses(spark, data_dir))


RESPONSE_SCHEMA_DRIFT_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT ingest_seq, run_id, '$' AS path, CAST(doc AS JSON) AS node FROM {sql.CLASSIFIED} WHERE failure IS NULL
        UNION ALL
        SELECT ingest_seq, run_id, path || coalesce('.' || unnest(json_keys(node)), '[]'),
            coalesce(unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')), 'null')
        FROM nodes)
    SELECT path,
        CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(DISTINCT ingest_seq) AS documents, min(run_id) AS first_run_id, max(run_id) AS last_run_id
    FROM nodes GROUP BY ALL"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reading age at fetch time, showing how far back each run's upsert modifies data.

    Returns one row per run with storable responses. A reading is late if it is older than one poll interval, and
    ``days_touched`` counts the UTC days that the run rewrites in the observation and summary tables.
    """
    return collector.compute_reading_ages(read_responses(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
    SELECT run_id, count(*) AS readings, count(*) FILTER (age > 43200) AS late_readings,
        avg(age) AS mean_age_seconds, max(age) AS max_age_seconds, min(day) AS oldest_day,
        count(DISTINCT day) AS days_touched
    FROM (SELECT run_id, epoch_us(fetched_at) / 1e6 - dt AS age, {sql.DAY} AS day FROM {sql.STORABLE})
    GROUP BY run_id"""


def redundant_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured locations that the API resolves to the same coordinates as an earlier location.

    Their requests are redundant because their readings share a key. Uses each location's latest storable response;
    ``places`` is the number of configured locations that share the coordinates.
    """
    return collector.find_duplicate_places(
        read_locations(spark, data_dir), read_responses(spark, data_dir)
    )


REDUNDANT_PLACES_SQL = f"""
    SELECT place_id, l.city, latitude, longitude, min(place_id) OVER alike AS same_as, count(*) OVER alike AS places
    FROM poll_locations l
    JOIN (FROM {sql.STORABLE} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY place_id)) USING (place_id)
    WINDOW alike AS (PARTITION BY latitude, longitude) QUALIFY place_id != same_as"""
