"""Queries that replay a recorded table through a streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.summarize import rebuild_summary
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.sources.inputs import read_observations, read_readings, read_responses
from skyledger.streaming import events, ingest, monitors
from skyledger.streaming.runner import replay


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the response stream and return the updated observations.

    The result matches ``ingest_with_quarantine`` regardless of how the responses are split into micro-batches.
    """
    workspace = Workspace(spark, data_dir)
    responses = read_responses(spark, data_dir)
    observations = workspace.copy_observations()
    replay(
        responses,
        lambda stream: ingest.upsert_responses(
            stream, observations, workspace.quarantine
        ),
        workspace.folder,
    )
    return observations.read()


STREAM_UPSERT_SQL = f"FROM {sql.build_upsert_sql(sql.STORABLE)}"


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily summary from a stream of new, late and corrected responses.

    Only the days affected by each micro-batch are recomputed. A correction can also remove a city-day row.
    """
    workspace = Workspace(spark, data_dir)
    responses = read_responses(spark, data_dir)
    observations = workspace.copy_observations()
    summary = workspace.summary
    rebuild_summary(observations.read(), summary)
    job = partial(
        ingest.keep_summary_current,
        observations=observations,
        summary=summary,
        quarantine=workspace.quarantine,
    )
    replay(responses, job, workspace.folder)
    return summary.read()


STREAM_DAILY_REFRESH_SQL = (
    f"FROM {sql.build_daily_summary_sql(sql.build_upsert_sql(sql.STORABLE))}"
)


def stream_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, append-only feed of new readings.

    Consumers get the first record for each key and no corrections. Keys already in the observations are skipped.
    """
    workspace = Workspace(spark, data_dir)
    observations = read_observations(spark, data_dir)
    feed = workspace.table("feed", ingest.FEED)
    replay(
        read_readings(spark, data_dir),
        lambda stream: ingest.feed_new_readings(stream, observations, feed),
        workspace.folder,
    )
    return feed.read()


STREAM_NEW_READINGS_SQL = f"""
    SELECT ingest_seq, received_at, {sql.STORED_COLUMNS}
    FROM {sql.KEYED_READINGS} ANTI JOIN observations USING (latitude, longitude, dt)
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY latitude, longitude, dt)"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest reading for each position.

    A correction to that reading overwrites its values; older readings are ignored regardless of arrival order.
    """
    workspace = Workspace(spark, data_dir)
    latest = workspace.table("latest", monitors.LATEST_READINGS)
    replay(
        read_readings(spark, data_dir),
        lambda stream: monitors.track_latest_readings(stream, latest),
        workspace.folder,
    )
    return latest.read()


STREAM_CURRENT_CONDITIONS_SQL = f"""
    SELECT latitude, longitude, dt, ingest_seq,
        first_value(city_name) OVER (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq) AS city_name,
        weather_main, temp - 273.15 AS temp_celsius, wind_speed * 3.6 AS wind_speed_kmph, humidity
    FROM {sql.KEYED_READINGS}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY dt DESC, ingest_seq DESC) = 1"""


def stream_fetch_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request failure rate over ten-minute sliding windows to detect throttling and outages.

    Windows slide every five minutes. ``alert`` is set when more than 20% of a window's requests failed.
    """
    workspace = Workspace(spark, data_dir)
    windows = workspace.table("windows", monitors.FAILURE_WINDOWS)
    replay(
        read_responses(spark, data_dir),
        lambda stream: monitors.track_fetch_failures(stream, windows),
        workspace.folder,
    )
    return windows.read()


STREAM_FETCH_FAILURE_WINDOWS_SQL = f"""
    SELECT window_start, count(*) AS responses, count(failure) AS failed,
        count(*) FILTER (http_status = 429) AS throttled,
        count(failure) / count(*) AS failure_share, 5 * count(failure) > count(*) AS alert
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
          FROM {sql.CLASSIFIED})
    GROUP BY 1"""


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each position's readings into rain episodes, which late readings can extend or merge.

    Readings with rain at most 18 hours apart share an episode. Readings without rain are ignored, even as corrections.
    """
    workspace = Workspace(spark, data_dir)
    episodes = workspace.table("episodes", events.EPISODES)
    wet_keys = workspace.table("wet_keys", events.WET_KEYS)
    readings = read_readings(spark, data_dir)
    replay(
        readings,
        lambda stream: events.track_rain_episodes(stream, episodes, wet_keys),
        workspace.folder,
    )
    return episodes.read()


STREAM_RAIN_EPISODES_SQL = f"""
    WITH wet AS (
        SELECT *, dt - lag(dt) OVER (PARTITION BY latitude, longitude ORDER BY dt) > 64800 AS starts
        FROM {sql.KEYED_READINGS} WHERE {sql.possible("rain_1h")} AND rain_1h > 0)
    SELECT latitude, longitude, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS wet_readings,
        max(rain_1h) AS peak_rain_1h
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY latitude, longitude ORDER BY dt) AS episode FROM wet)
    GROUP BY latitude, longitude, episode"""


def stream_pressure_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of pressure drop alerts, retracting those invalidated by late or corrected readings.

    An alert is raised when a position's pressure drops by 8 hPa or more between consecutive readings within 18 hours.
    """
    workspace = Workspace(spark, data_dir)
    alerts = workspace.table("alerts", events.PRESSURE_ALERTS)
    pressures = workspace.table("pressures", events.PRESSURES)
    readings = read_readings(spark, data_dir)
    replay(
        readings,
        lambda stream: events.track_pressure_falls(stream, alerts, pressures),
        workspace.folder,
    )
    return alerts.read()


STREAM_PRESSURE_DROP_ALERTS_SQL = f"""
    SELECT latitude, longitude, dt, lag(dt) OVER series AS previous_dt, pressure,
        lag(pressure) OVER series - pressure AS fall
    FROM (FROM {sql.KEYED_READINGS} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY latitude, longitude, dt))
    WHERE {sql.possible("pressure")} WINDOW series AS (PARTITION BY latitude, longitude ORDER BY dt)
    QUALIFY dt - previous_dt <= 64800 AND fall >= 8"""
