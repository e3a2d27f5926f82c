"""Streaming aggregations whose updated rows are upserted into a live table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.quality import has_key
from skyledger.functions.times import date_to_day_sql
from skyledger.functions.units import to_celsius, to_kmph
from skyledger.operators.responses import decode
from skyledger.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    KEY,
    POSITION,
    STRING,
    TIMESTAMP,
    struct_of,
    types_of,
)
from skyledger.session import materialize
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import TableLayout
from skyledger.sources.service import TOO_MANY_REQUESTS

LATEST_READINGS = TableLayout(
    struct_of(
        **types_of(KEY),
        ingest_seq=BIGINT,
        city_name=STRING,
        weather_main=STRING,
        temp_celsius=DOUBLE,
        wind_speed_kmph=DOUBLE,
        humidity=BIGINT,
    ),
    POSITION,
    "floor(latitude)",
)
FAILURE_WINDOWS = TableLayout(
    struct_of(
        window_start=TIMESTAMP,
        responses=BIGINT,
        failed=BIGINT,
        throttled=BIGINT,
        failure_share=DOUBLE,
        alert=BOOLEAN,
    ),
    ["window_start"],
    date_to_day_sql("window_start"),
)


def _build_upsert_writer(
    aggregated_df: DataFrame, table: FolderTable
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first: every action on the micro-batch would otherwise reload and recommit the streaming state.
        table.upsert(materialize(batch_df))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def track_latest_readings(readings: DataFrame, table: FolderTable) -> DataStreamWriter:
    """Maintain the latest reading per position, with its last-ingested values and first-ingested city name.

    State is one row per position. It is a max aggregate, so late or duplicate rows cannot roll it back.
    """
    latest_df = (
        readings.filter(has_key())
        .groupBy(*POSITION)
        .agg(
            F.max(
                F.struct(
                    "dt", "ingest_seq", "weather_main", "temp", "wind_speed", "humidity"
                )
            ).alias("last"),
            F.max(
                F.struct(
                    "dt", F.bitwise_not("ingest_seq").alias("earliness"), "city_name"
                )
            ).alias("first"),
        )
    )
    output_df = latest_df.select(*POSITION, "last.*", "first.city_name").withColumns(
        {"temp_celsius": to_celsius("temp"), "wind_speed_kmph": to_kmph("wind_speed")}
    )
    return _build_upsert_writer(output_df.select(*LATEST_READINGS.schema.names), table)


def track_fetch_failures(
    responses: DataFrame,
    table: FolderTable,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    alert_percent: int = 20,
) -> DataStreamWriter:
    """Count failed and throttled fetches in sliding windows. State is one row per window."""
    response_count = F.count("*")
    failure_count = F.count("failure")
    windowed_df = (
        decode(responses)
        .groupBy(F.window("fetched_at", length, slide))
        .agg(
            response_count.alias("responses"),
            failure_count.alias("failed"),
            F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
            (failure_count / response_count).alias("failure_share"),
            (failure_count * 100 > response_count * alert_percent).alias("alert"),
        )
    )
    return _build_upsert_writer(
        windowed_df.withColumn("window_start", F.col("window.start")).drop("window"),
        table,
    )
