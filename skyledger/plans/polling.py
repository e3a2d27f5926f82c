"""Queries that build and send API requests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.urls import request_url
from skyledger.jobs.ingest import ingest_responses
from skyledger.jobs.poll import NOTIFICATIONS, poll, poll_and_summarize, send_requests
from skyledger.jobs.summarize import rebuild_summary
from skyledger.operators.locations import check_locations, with_poll_order
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.schema import BIGINT, STRING, struct_of
from skyledger.sources.inputs import read_locations, read_raw_responses
from skyledger.sources.landing import Landing
from skyledger.sources.layouts import OBSERVATIONS
from skyledger.sources.recorded import (
    OFFLINE_ENDPOINT,
    build_replay_client,
    build_replay_requests,
    with_last_recording,
)
from skyledger.sources.service import ACCESS_KEY_VARIABLE, Client

ENDPOINT_SETTING = "spark.skyledger.endpoint"
# Client options configurable via spark.skyledger.<name>, mapped to their types.
_CLIENT_SETTINGS = {
    "units": str,
    "timeout": float,
    "tasks": int,
    "threads": int,
    "attempts": int,
    "pause": float,
}

_REPLAYED_SCHEMA = StructType(
    [*NOTIFICATIONS.schema, *struct_of(answer_seq=BIGINT, body=STRING)]
)


def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured locations, numbered in poll order."""
    return with_poll_order(read_locations(spark, data_dir))


LOCATION_TABLE_SQL = (
    "SELECT *, row_number() OVER (ORDER BY place_id) AS poll_order FROM poll_locations"
)


def location_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured locations, flagging missing, out-of-range or duplicate coordinates.

    Run this before polling to avoid wasted requests. Only coordinates are checked; locations may share a name.
    """
    return check_locations(read_locations(spark, data_dir))


LOCATION_LIST_CHECK_SQL = f"""
    SELECT * EXCLUDE (first_id),
        CASE WHEN coalesce(isnan(abs(lat) + abs(lon)), true) THEN 'missing'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN first_id < place_id THEN 'duplicate' ELSE 'ok' END AS status,
        CASE WHEN status = 'duplicate' THEN first_id END AS duplicate_of
    FROM (SELECT *, min(place_id) OVER (PARTITION BY lat, lon) AS first_id FROM ({LOCATION_TABLE_SQL}))"""


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each location. The access key is only added when the request is sent.

    Coordinates are formatted to six decimal places. ``url`` is null for missing or non-finite coordinates.
    """
    url = request_url(OFFLINE_ENDPOINT, units="metric")
    return read_locations(spark, data_dir).select("place_id", "city", url.alias("url"))


REQUEST_URLS_SQL = """
    SELECT place_id, city, CASE WHEN isfinite(lat) AND isfinite(lon) THEN replace(
        printf('https://weather.invalid/current?lat=%.6f&lon=%.6f&units=metric', lat, lon), '-0.000000', '0.000000')
        END AS url
    FROM poll_locations"""


def fetch_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each location once with a client that replays its latest response, writing results to the landing zone.

    Returns one row per location. Failures are captured in ``error`` so they do not abort other requests;
    ``ok`` is true if the response has a success status and a JSON body.
    """
    locations = with_last_recording(
        read_locations(spark, data_dir), read_raw_responses(spark, data_dir)
    )
    responses = poll(
        locations,
        build_replay_client(spark),
        f"{Workspace(spark, data_dir).folder}/landing",
    )
    is_fetched = F.col("outcome") == "fetched"
    return responses.select(
        "place_id",
        "ingest_seq",
        "city",
        "http_status",
        "body",
        "error",
        is_fetched.alias("ok"),
    )


FETCH_OBSERVATIONS_SQL = f"""
    SELECT place_id, 1000000000000 + poll_order AS ingest_seq, l.city,
        CASE WHEN error IS NULL THEN http_status END AS http_status, CASE WHEN error IS NULL THEN body END AS body,
        CASE WHEN run_id IS NULL THEN 'no answer' ELSE {sql.MASKED_ERROR} END AS error,
        run_id IS NOT NULL AND failure IS NULL AS ok
    FROM ({LOCATION_TABLE_SQL}) l
    LEFT JOIN (SELECT * FROM {sql.CLASSIFIED} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY place_id))
        USING (place_id)"""


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded request with up to three attempts, writing notifications for those that ultimately fail.

    A request is keyed by run and location, and each attempt receives its next recorded response. Connection errors,
    non-JSON bodies, rate limiting and server errors are retryable; other error statuses are not.
    """
    workspace = Workspace(spark, data_dir)
    client = build_replay_client(spark, attempts=3)
    requests = build_replay_requests(
        read_raw_responses(spark, data_dir), client.attempts
    )
    landing = Landing(spark, f"{workspace.folder}/landing", _REPLAYED_SCHEMA)
    responses = send_requests(
        requests,
        client,
        landing,
        landing.next_number(),
        workspace.table("notifications", NOTIFICATIONS),
    )
    return responses.select(
        "run_id", "place_id", "attempts", "outcome", "answer_seq", "http_status"
    )


FETCH_WITH_RETRIES_SQL = f"""
    WITH tried AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, place_id ORDER BY ingest_seq) AS attempt,
            CASE WHEN failure IS NULL THEN 'fetched'
                WHEN failure = 'http' AND http_status != 429 AND http_status < 500 THEN 'refused'
                ELSE 'gave_up' END AS outcome
        FROM {sql.CLASSIFIED} QUALIFY attempt <= 3)
    SELECT run_id, place_id, CAST(IF(outcome = 'gave_up', 3, attempt) AS INTEGER) AS attempts, outcome,
        ingest_seq AS answer_seq, http_status
    FROM tried WINDOW request AS (PARTITION BY run_id, place_id)
    QUALIFY attempt = coalesce(min(attempt) FILTER (outcome != 'gave_up') OVER request, max(attempt) OVER request)"""


def _build_client_from_config(spark: SparkSession) -> Client | None:
    if not (endpoint := spark.conf.get(ENDPOINT_SETTING, None)):
        return None
    raw_settings = {
        name: spark.conf.get(f"spark.skyledger.{name}", None)
        for name in _CLIENT_SETTINGS
    }
    settings = {
        name: _CLIENT_SETTINGS[name](value)
        for name, value in raw_settings.items()
        if value is not None
    }
    return Client(
        endpoint, os.environ[ACCESS_KEY_VARIABLE], **{"attempts": 3} | settings
    )


def _get_latest_responses(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each configured location's latest response, if any, as a single run sequenced in poll order."""
    latest_response = F.max_by(
        F.struct("fetched_at", "http_status", "body", "error"), "ingest_seq"
    ).alias("last")
    location_responses = locations.join(
        responses.groupBy("place_id").agg(latest_response), "place_id"
    )
    return location_responses.selectExpr(
        "place_id AS ingest_seq", "1L AS run_id", "place_id", "city", "last.*"
    )


def poll_live_service(
    spark: SparkSession, data_dir: str, client: Client | None = None
) -> DataFrame:
    """Run one poll of every location, ingest the responses into new tables and return the daily summary.

    Uses ``client`` if given, otherwise the service configured in ``spark.skyledger.endpoint``. If neither is set, it
    runs offline and sends no requests: each location's latest recorded response is ingested, and ``live`` is false.
    """
    workspace = Workspace(spark, data_dir)
    locations = read_locations(spark, data_dir)
    observations = workspace.table("observations", OBSERVATIONS)
    landing_path = f"{workspace.folder}/landing"
    if live_client := client or _build_client_from_config(spark):
        poll_and_summarize(
            locations,
            live_client,
            landing_path,
            observations,
            workspace.summary,
            workspace.quarantine,
            on_malformed="quarantine",
        )
    else:
        responses = _get_latest_responses(
            locations, read_raw_responses(spark, data_dir)
        )
        ingest_responses(
            responses, observations, workspace.quarantine, on_malformed="quarantine"
        )
        rebuild_summary(observations.read(), workspace.summary)
    return workspace.summary.read().withColumn("live", F.lit(live_client is not None))


_LAST_ANSWERS = f"""(
    SELECT * REPLACE (place_id AS ingest_seq)
    FROM (SELECT * FROM {sql.CLASSIFIED} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY place_id))
    WHERE reason IS NULL AND place_id IN (SELECT place_id FROM poll_locations))"""
POLL_LIVE_SERVICE_SQL = f"""
    SELECT *, false AS live FROM {sql.build_daily_summary_sql(sql.build_upsert_sql(_LAST_ANSWERS, "(FROM observations LIMIT 0)"))}"""
