"""Merge polled responses and the second collector's flat readings into one table with temperatures in kelvin."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.units import FREEZING_POINT, shift_temperatures
from skyledger.jobs.ingest import quarantine_keyless_readings, triage
from skyledger.operators.sieve import KeyPrefilter
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import (
    BOOLEAN,
    DOUBLE,
    FIELDS_BY_NAME,
    KEY,
    STORED_COLUMN_NAMES,
    STRING,
    UPDATABLE_COLUMNS,
    struct_of,
)
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import OBSERVATIONS, TableLayout, Table

CONSOLIDATED = TableLayout(
    StructType([*OBSERVATIONS.schema, *struct_of(source=STRING, disputed=BOOLEAN)]),
    KEY,
    OBSERVATIONS.partition,
)
# Absolute tolerance for float comparisons, since unit conversion introduces rounding error.
TOLERANCE = 1e-6


def _sources_differ(name: str) -> Column:
    """Check whether the latest poll and feed readings differ in a column. Null and NaN are treated as equal."""
    poll_value = F.col("poll")[name]
    feed_value = F.col("feed")[name]
    if FIELDS_BY_NAME[name].type != DOUBLE:
        return ~poll_value.eqNullSafe(feed_value)
    poll_value = F.nanvl(poll_value, F.lit(None))
    feed_value = F.nanvl(feed_value, F.lit(None))
    return ~(
        poll_value.eqNullSafe(feed_value)
        | (F.abs(poll_value - feed_value) <= TOLERANCE).eqNullSafe(True)
    )


def merge_sources(
    history_df: DataFrame, poll_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Upsert poll and feed readings into the history in arrival order, applying poll readings first on ties.

    ``source`` records where a row's values came from. ``disputed`` flags keys with conflicting poll and feed values.
    """

    def add_arrival_metadata(
        readings_df: DataFrame, source: str, time_col: str
    ) -> DataFrame:
        arrival_sql = f"struct({time_col} AS time, {source == 'feed'} AS fed, ingest_seq) AS arrival"
        return readings_df.selectExpr(
            *STORED_COLUMN_NAMES, f"'{source}' AS source", arrival_sql
        )

    def get_latest_values(source: str) -> Column:
        return F.max_by(
            F.struct(*UPDATABLE_COLUMNS),
            F.when(F.col("source") == source, F.col("arrival")),
        ).alias(source)

    updates_df = add_arrival_metadata(poll_df, "poll", "fetched_at").union(
        add_arrival_metadata(feed_df, "feed", "received_at")
    )
    prefilter = KeyPrefilter(updates_df)
    history_df = history_df.withColumn("source", F.lit("history"))
    combined_df = prefilter.candidates(history_df).unionByName(
        updates_df, allowMissingColumns=True
    )
    latest_aggs = [get_latest_values("poll"), get_latest_values("feed")]
    merged_df = deduplicate_by_key(
        combined_df,
        last=[*UPDATABLE_COLUMNS, "source"],
        totals=latest_aggs,
        order=F.struct("arrival"),
    )
    is_disputed = (
        F.isnotnull("poll")
        & F.isnotnull("feed")
        & reduce(or_, map(_sources_differ, UPDATABLE_COLUMNS))
    )
    unchanged_df = prefilter.others(history_df).withColumn("disputed", F.lit(False))
    return unchanged_df.unionByName(
        merged_df.select(*STORED_COLUMN_NAMES, "source", is_disputed.alias("disputed"))
    )


def consolidate(
    history_df: DataFrame,
    responses_df: DataFrame,
    runs_df: DataFrame,
    readings_df: DataFrame,
    target_table: Table,
    rejected_table: FolderTable | None = None,
    keyless_table: FolderTable | None = None,
) -> None:
    """Overwrite the target with the `merge_sources` result, converting metric runs to kelvin and quarantining invalid rows."""
    offsets_df = runs_df.filter(F.col("units") == "metric").select(
        "run_id", F.lit(FREEZING_POINT["kelvin"]).alias("shift")
    )
    with triage(responses_df, rejected_table, "quarantine") as (poll_df, _):
        poll_df = poll_df.join(broadcast_if_small(offsets_df), "run_id", "left")
        kelvin_df = poll_df.withColumns(
            shift_temperatures(F.coalesce("shift", F.lit(0.0)))
        )
        target_table.load(
            merge_sources(
                history_df,
                kelvin_df,
                quarantine_keyless_readings(readings_df, keyless_table),
            )
        )
