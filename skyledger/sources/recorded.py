"""A stub weather service that replays recorded responses for offline runs.

Spark joins each request to its recorded responses and passes them in as the request's ``context``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import top_per_group
from skyledger.session import get_shuffle_partitions
from skyledger.sources.service import ServiceResponse, Client, Request

# The top-level domain "invalid" never resolves.
OFFLINE_ENDPOINT = "https://weather.invalid/current"


def recorded_service(request: Request) -> ServiceResponse:
    """Return the k-th recorded response for attempt k, or the last one if there are fewer than k."""
    if not request.context:
        raise ConnectionError("no answer")
    return ServiceResponse(
        **request.context[min(request.attempt, len(request.context)) - 1]
    )


def build_replay_client(spark: SparkSession, attempts: int = 1) -> Client:
    """Build a client for the stub service, which needs no access key, retry delay or rate limit."""
    num_tasks = get_shuffle_partitions(spark)
    return Client(
        OFFLINE_ENDPOINT,
        "",
        recorded_service,
        tasks=num_tasks,
        threads=1,
        attempts=attempts,
        pause=0,
    )


def with_last_recording(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each location's latest response as the ``context`` for the stub service to replay."""
    no_error = F.col("error").isNull()
    recording = F.struct(
        *(
            F.when(no_error, F.col(name)).alias(name)
            for name in ("http_status", "body")
        ),
        "error",
    )
    latest_df = responses.groupBy("place_id").agg(
        F.array(F.max_by(recording, "ingest_seq")).alias("context")
    )
    return locations.join(latest_df, "place_id", "left")


def build_replay_requests(responses: DataFrame, attempts: int) -> DataFrame:
    """Build one request per run and location, with its first ``attempts`` responses as ``context``."""
    request_keys = ["run_id", "place_id"]
    recording = F.struct(
        F.col("ingest_seq").alias("answer_seq"), "http_status", "body", "error"
    )
    replayable_df = top_per_group(responses, request_keys, ["ingest_seq"], attempts)
    requests = replayable_df.groupBy(*request_keys).agg(
        F.sort_array(F.collect_list(recording)).alias("context")
    )
    return requests.withColumn(
        "url", F.concat(F.lit(f"{OFFLINE_ENDPOINT}?place="), "place_id")
    )
