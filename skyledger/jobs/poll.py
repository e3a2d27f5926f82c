"""Poll the weather service and write its responses to the landing zone."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.units import FREEZING_POINT, shift_temperatures
from skyledger.functions.urls import request_url
from skyledger.jobs.ingest import OnMalformed, triage
from skyledger.jobs.summarize import rebuild_summary
from skyledger.operators.locations import with_poll_order
from skyledger.schema import (
    BIGINT,
    INT,
    RESPONSE_SCHEMA,
    RUN_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.landing import Landing
from skyledger.sources.layouts import TableLayout, Table
from skyledger.sources.service import Client, fetch

# Size of the ``ingest_seq`` range reserved per run, so values increase across runs regardless of the location count.
SEQUENCE_PER_RUN = 10**12

# Maps a request's units parameter to the temperature unit of the response.
TEMP_UNIT = {"standard": "kelvin", "metric": "celsius"}

# Schema of a run's landed responses, including each request's attempt count and outcome.
POLLED_SCHEMA = StructType([*RESPONSE_SCHEMA, *struct_of(attempts=INT, outcome=STRING)])

# Abandoned or refused requests, recorded for alerting.
NOTIFICATIONS = TableLayout(
    struct_of(
        run_id=BIGINT,
        place_id=BIGINT,
        fetched_at=TIMESTAMP,
        attempts=INT,
        outcome=STRING,
        http_status=INT,
        error=STRING,
    ),
    ["run_id", "place_id"],
    "run_id",
)


def build_requests(locations: DataFrame, client: Client, run_id: int) -> DataFrame:
    """Build one request per location. Locations without coordinates are included and left to the service to reject."""
    url = F.coalesce(
        request_url(client.endpoint, client.units),
        F.lit(f"{client.endpoint}?lat=&lon="),
    )
    ingest_seq = F.col("poll_order") + run_id * SEQUENCE_PER_RUN
    columns = {
        "run_id": F.lit(run_id).cast("bigint"),
        "ingest_seq": ingest_seq,
        "url": url,
    }
    return (
        with_poll_order(locations).withColumns(columns).drop("lat", "lon", "poll_order")
    )


def send_requests(
    requests: DataFrame,
    client: Client,
    landing: Landing,
    delivery_id: int,
    notifications: FolderTable | None = None,
) -> DataFrame:
    """Send the requests, land each final response once, record failures, and return the landed rows."""
    landed = landing.land(fetch(requests, client), delivery_id)
    if notifications:
        notifications.append_new(landed.filter(F.col("outcome") != "fetched"))
    return landed


def poll(
    locations: DataFrame,
    client: Client,
    landing: str,
    notifications: FolderTable | None = None,
    runs: str | None = None,
) -> DataFrame:
    """Poll every location and write the responses to the ``landing`` directory as the next run.

    The run's start time and units are written first, so a run that fails midway is still recorded. They are stored
    in the ``runs`` directory, which defaults to a sibling of the landing directory.
    """
    spark = locations.sparkSession
    response_landing = Landing(spark, landing, POLLED_SCHEMA)
    run_log = Landing(spark, runs or f"{response_landing.path}-runs", RUN_SCHEMA)
    run_id = max(run_log.next_number(), response_landing.next_number())
    run_row = (run_id, None, datetime.now(UTC).replace(tzinfo=None), client.units)
    run_log.land(spark.createDataFrame([run_row], RUN_SCHEMA).coalesce(1), run_id)
    return send_requests(
        build_requests(locations, client, run_id),
        client,
        response_landing,
        response_landing.next_number(),
        notifications,
    )


def poll_and_summarize(
    locations: DataFrame,
    client: Client,
    landing: str,
    observations: Table,
    summary: Table,
    quarantine: FolderTable | None = None,
    notifications: FolderTable | None = None,
    on_malformed: OnMalformed = "void_run",
    temp_unit: str = "kelvin",
    as_received: bool = False,
    runs: str | None = None,
) -> DataFrame:
    """Run the scheduled pipeline end to end (poll, ingest, summarize) and return the run's outcome.

    ``temp_unit`` is the table's temperature unit. Readings are converted to it from the client's units to stay
    consistent with historical data. Set ``as_received`` to skip the conversion.
    """
    temp_offset = FREEZING_POINT[temp_unit] - FREEZING_POINT[TEMP_UNIT[client.units]]
    responses = poll(locations, client, landing, notifications, runs)
    with triage(responses, quarantine, on_malformed) as (readings, outcomes):
        converted = (
            readings
            if as_received
            else readings.withColumns(shift_temperatures(temp_offset))
        )
        observations.upsert(converted, "ingest_seq")
    rebuild_summary(observations.read(), summary, temp_unit)
    return outcomes
