"""Change reports for upserts: a dry-run preview and the revision history of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import matching_names
from skyledger.functions.quality import has_key
from skyledger.operators.series import (
    add_cumulative_column,
    compute_quantile_boundaries,
    apply_row_range_window,
    with_block,
)
from skyledger.operators.sieve import prefilter_observations
from skyledger.operators.skew import find_hot_keys
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import KEY, UPDATABLE_COLUMNS
from skyledger.session import materialize

# Measure columns included for each version in the revision history.
_PREVIEW_COLUMNS = ["temp", "humidity", "visibility"]


def preview_upsert(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Classify each incoming key by its upsert action: ``insert``, ``update`` or ``unchanged``.

    Also report which columns would change, how many values would be overwritten with null, and whether
    the incoming city name would be ignored. Comparisons are null-safe, and NaN equals only NaN.
    """
    keyed_readings = readings.filter(has_key())
    incoming = deduplicate_by_key(
        keyed_readings, last=["city_name", *UPDATABLE_COLUMNS], first=[]
    )
    existing = prefilter_observations(observations, keyed_readings).withColumn(
        "known", F.lit(True)
    )
    change_conditions = {
        name: f"known AND NOT (new.{name} <=> old.{name})" for name in UPDATABLE_COLUMNS
    }
    erased_count_sql = " + ".join(
        f"int(new.{name} IS NULL AND old.{name} IS NOT NULL)"
        for name in UPDATABLE_COLUMNS
    )
    joined = incoming.alias("new").join(existing.alias("old"), KEY, "left")
    return joined.withColumn(
        "changed_columns", matching_names(change_conditions)
    ).selectExpr(
        *KEY,
        "CASE WHEN known IS NULL THEN 'insert' WHEN changed_columns != '' THEN 'update' ELSE 'unchanged' END AS action",
        "changed_columns",
        f"{erased_count_sql} AS values_erased",
        "known IS NOT NULL AND NOT (new.city_name <=> old.city_name) AS name_ignored",
    )


def _deduplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Drop duplicate deliveries and pack the updatable columns into a ``content`` struct."""
    deduplicated = readings.select(
        *KEY, "ingest_seq", "received_at", *UPDATABLE_COLUMNS
    ).distinct()
    return deduplicated.select(
        *KEY,
        "ingest_seq",
        "received_at",
        *_PREVIEW_COLUMNS,
        F.struct(*UPDATABLE_COLUMNS).alias("content"),
    )


def _build_version_window_columns(deliveries: WindowSpec) -> dict[str, Column]:
    """Build window expressions for the new-version flag (``starts``) and the next delivery's arrival time."""
    return {
        "starts": ~F.col("content").eqNullSafe(F.lag("content").over(deliveries)),
        "next_received_at": F.lead("received_at").over(deliveries),
    }


def _with_version(deliveries: DataFrame) -> DataFrame:
    """Add a per-key ``version`` number to each delivery."""
    key_window = Window.partitionBy(*KEY).orderBy("ingest_seq")
    return deliveries.withColumns(_build_version_window_columns(key_window)).withColumn(
        "version", F.count_if("starts").over(key_window)
    )


def _with_version_in_blocks(
    deliveries: DataFrame, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``version`` numbers for hot keys, splitting their deliveries into ``ingest_seq`` ranges to limit skew."""
    with_blocks = with_block(deliveries, "ingest_seq", boundaries)
    flagged = materialize(
        apply_row_range_window(
            with_blocks, KEY, "ingest_seq", "block", _build_version_window_columns
        ).drop("content")
    )
    return add_cumulative_column(
        flagged, KEY, ["ingest_seq"], "version", F.col("starts").cast("bigint")
    )


def _aggregate_versions(deliveries: DataFrame) -> DataFrame:
    aggregates = [
        F.min("ingest_seq").alias("from_seq"),
        F.count("*").alias("deliveries"),
    ]
    versions = deduplicate_by_key(
        deliveries,
        [*KEY, "version"],
        ["next_received_at"],
        ["received_at", *_PREVIEW_COLUMNS],
        aggregates,
    )
    return versions.selectExpr(
        *KEY,
        "int(version) AS version",
        "from_seq",
        "received_at AS valid_from",
        "next_received_at AS valid_to",
        "next_received_at IS NULL AS is_current",
        "deliveries",
        *_PREVIEW_COLUMNS,
    )


def build_revision_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version, including its validity interval.

    A delivery starts a new version if any updatable column differs from the previous delivery.
    """
    keyed_readings = readings.filter(has_key())
    if (is_hot_key := find_hot_keys(keyed_readings, KEY)) is None:
        return _aggregate_versions(
            _with_version(_deduplicate_deliveries(keyed_readings))
        )
    regular_rows = keyed_readings.filter(~is_hot_key)
    hot_rows = keyed_readings.filter(is_hot_key)
    versioned_hot_rows = _with_version_in_blocks(
        _deduplicate_deliveries(hot_rows),
        compute_quantile_boundaries(hot_rows, "ingest_seq"),
    )
    return _aggregate_versions(
        _with_version(_deduplicate_deliveries(regular_rows))
    ).unionByName(_aggregate_versions(versioned_hot_rows))
