"""Collector health reports covering runs, places and API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    has_valid_coordinates,
    to_cartesian,
    great_circle_metres,
)
from skyledger.functions.times import HOUR, POLL_INTERVAL, epoch_micros, utc_day
from skyledger.operators.responses import (
    classify_responses,
    decode,
    filter_storable_responses,
)
from skyledger.operators.series import (
    add_cumulative_column,
    compute_quantile_boundaries,
    with_block,
)
from skyledger.operators.skew import salted_join
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import POSITION
from skyledger.session import materialize

_FAILURE_COUNTS = {
    "network_errors": "network",
    "http_errors": "http",
    "not_json": "not_json",
}


def _aggregate_requests(responses: DataFrame) -> DataFrame:
    """Aggregate responses to one row per run and place, flagged ``lost`` if every fetch failed."""
    failure = F.col("failure")
    first_failure_seq = F.min(F.when(failure.isNotNull(), F.col("ingest_seq")))
    last_success_seq = F.max(F.when(failure.isNull(), F.col("ingest_seq")))
    return (
        decode(responses)
        .groupBy("run_id", "place_id")
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(failure == reason).alias(name)
                for name, reason in _FAILURE_COUNTS.items()
            ),
            last_success_seq.isNull().alias("lost"),
            (first_failure_seq < last_success_seq).alias("recovered"),
            F.max("ingest_seq").alias("last_seq"),
            F.max_by("http_status", "ingest_seq").alias("last_status"),
        )
    )


def compute_run_health(
    runs: DataFrame, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each run's start delay, failure counts by type, and counts of failed, recovered and skipped places."""
    listed_places = locations.select("place_id", F.lit(True).alias("listed"))
    sum_columns = ["responses", *_FAILURE_COUNTS]
    run_counts = (
        _aggregate_requests(responses)
        .join(listed_places, "place_id", "left")
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.count("*").alias("places_asked"),
            F.count_if("lost").alias("places_lost"),
            F.count_if("recovered").alias("places_recovered"),
            F.count("listed").alias("listed_asked"),
        )
    )
    delay_seconds = (epoch_micros("started_at") - epoch_micros("scheduled_at")) / 1e6
    return (
        runs.select("run_id", delay_seconds.alias("start_delay_seconds"))
        .join(run_counts, "run_id", "full_outer")
        .fillna(0, run_counts.columns[1:])
        .withColumn(
            "places_skipped",
            locations.agg(F.count("*")).scalar() - F.col("listed_asked"),
        )
        .drop("listed_asked")
    )


def find_failure_streaks(responses: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find consecutive runs in which every fetch for a place failed, ignoring runs that skipped the place."""
    # Aggregating first limits each window partition to one row per run, regardless of the number of fetches.
    place_window = Window.partitionBy("place_id").orderBy("run_id")
    requests = _aggregate_requests(responses).withColumns(
        {
            "streak": F.count_if(~F.col("lost")).over(place_window),
            "is_last": F.lead("run_id").over(place_window).isNull(),
        }
    )
    streaks = (
        requests.filter("lost")
        .groupBy("place_id", "streak")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("lost_runs"),
            F.sum("responses").alias("attempts"),
            F.max_by("last_status", "last_seq").alias("last_status"),
            F.bool_or("is_last").alias("ongoing"),
        )
    )
    return streaks.filter(F.col("lost_runs") >= min_runs).drop("streak")


def find_fallback_readings(
    responses: DataFrame, max_age_seconds: int = 48 * HOUR
) -> DataFrame:
    """For each run and place without a storable response, find the latest valid reading as of the failure.

    The as-of join unions failures with valid readings and forward-fills the latest reading in time
    order, which avoids generating candidate pairs.
    """
    reading = F.struct(
        "fetched_at", F.col("ingest_seq").alias("fallback_seq"), "dt", "temp"
    )
    parsed = materialize(
        classify_responses(responses, ["temp"]).select(
            "run_id",
            "place_id",
            "fetched_at",
            F.when(F.isnull("reason"), reading).alias("reading"),
        )
    )
    failures = (
        parsed.groupBy("run_id", "place_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            (F.count("reading") == 0).alias("failed"),
        )
        .filter("failed")
    )
    valid_readings = (
        parsed.filter(F.isnotnull("reading"))
        .groupBy("place_id", "fetched_at")
        .agg(F.max("reading").alias("reading"))
    )
    events = valid_readings.withColumn("failed", F.lit(False)).unionByName(
        failures, allowMissingColumns=True
    )
    fetched_at_micros = epoch_micros("fetched_at")
    with_blocks = with_block(
        events,
        fetched_at_micros,
        compute_quantile_boundaries(parsed, fetched_at_micros),
    )
    forward_filled = add_cumulative_column(
        with_blocks,
        ["place_id"],
        ["fetched_at", "failed"],
        "reading",
        F.col("reading"),
        F.max,
    )
    is_fresh = (
        fetched_at_micros - epoch_micros("reading.fetched_at")
        <= max_age_seconds * 1_000_000
    )
    return (
        forward_filled.filter("failed")
        .withColumn("reading", F.when(is_fresh, F.col("reading")))
        .withColumnRenamed("fetched_at", "failed_at")
        .select(
            "run_id",
            "place_id",
            "failed_at",
            "reading.fallback_seq",
            "reading.dt",
            "reading.temp",
        )
    )


def detect_identity_drift(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the city names and positions returned by the API with each place's entry in ``locations``."""
    response_counts = (
        filter_storable_responses(responses, ["city_name"])
        .groupBy("place_id", *POSITION, "city_name")
        .count()
    )
    joined = salted_join(materialize(response_counts), locations, ["place_id"])
    name_differs = ~F.col("city_name").eqNullSafe(F.col("city"))
    offset_km = (
        great_circle_metres(to_cartesian("lat", "lon"), to_cartesian(*POSITION)) / 1000
    )
    drift = joined.groupBy("place_id").agg(
        F.sum("count").alias("answers"),
        F.count_distinct(*POSITION).alias("positions"),
        F.sum(F.when(name_differs, F.col("count"))).alias("other_names"),
        F.max(F.when(has_valid_coordinates("lat", "lon"), offset_km)).alias(
            "max_offset_km"
        ),
    )
    listed_places = locations.select("place_id", "city").join(drift, "place_id", "left")
    return listed_places.fillna(0, ["answers", "positions", "other_names"])


def compute_reading_ages(
    responses: DataFrame, late_after_seconds: int = POLL_INTERVAL
) -> DataFrame:
    """For each run, summarize the age of storable readings at fetch time and count the distinct days they cover."""
    age_seconds = epoch_micros("fetched_at") / 1e6 - F.col("dt")
    day = utc_day("dt")
    return (
        filter_storable_responses(responses)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(age_seconds > late_after_seconds).alias("late_readings"),
            F.avg(age_seconds).alias("mean_age_seconds"),
            F.max(age_seconds).alias("max_age_seconds"),
            F.min(day).alias("oldest_day"),
            F.count_distinct(day).alias("days_touched"),
        )
    )


def find_duplicate_places(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Find listed places whose latest reported position matches that of a place with a lower ID (``same_as``)."""
    latest_positions = deduplicate_by_key(
        filter_storable_responses(responses), ["place_id"], last=POSITION, first=[]
    )
    listed_places = materialize(
        locations.select("place_id", "city").join(latest_positions, "place_id")
    )
    position_groups = listed_places.groupBy(*POSITION).agg(
        F.min("place_id").alias("same_as"), F.count("*").alias("places")
    )
    joined = salted_join(listed_places, position_groups.filter("places > 1"), POSITION)
    return joined.filter("place_id != same_as").select(
        *listed_places.columns, "same_as", "places"
    )
