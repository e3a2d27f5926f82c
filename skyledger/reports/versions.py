"""Version history (SCD Type 2) of the daily summary across batches of flattened readings.

The summary is not recomputed per batch. Each row version gets a validity range of batches, rows with the same range are
pre-aggregated, and each city-day version adds up the partial sums whose range covers it. Sums are never subtracted,
so an overwritten outlier leaves no floating-point error in later versions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.quality import has_key, is_complete
from skyledger.functions.times import date_to_day_sql, utc_day
from skyledger.operators.sieve import KeyPrefilter
from skyledger.operators.summary import convert_units
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import (
    BIGINT,
    CITY_DAY,
    DATE,
    DOUBLE,
    INT,
    KEY,
    MEANS,
    REQUIRED_COLUMNS,
    STRING,
    struct_of,
)
from skyledger.session import materialize
from skyledger.sources.layouts import TableLayout

SUMMARY_VERSIONS = TableLayout(
    struct_of(
        city_name=STRING,
        day=DATE,
        version=INT,
        from_batch=BIGINT,
        to_batch=BIGINT,
        readings=BIGINT,
        **dict.fromkeys(MEANS, DOUBLE),
    ),
    ["city_name", "version", "day"],
    date_to_day_sql("day"),
)


def _span_contains_batch(start_col: str, end_col: str, batch_id: Column) -> Column:
    """Check whether a batch is in ``[start, end)``. A null start or batch sorts first; a null end is unbounded."""
    return (F.isnull(start_col) | (F.col(start_col) <= batch_id)) & (
        F.isnull(end_col) | batch_id.isNull() | (batch_id < F.col(end_col))
    )


def _build_complete_row_history(
    observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return every complete row version ever stored, with its validity range of batches ``[since, until)``."""
    keyed_readings = readings.filter(has_key())
    prefilter = KeyPrefilter(keyed_readings)
    key_window = Window.partitionBy(*KEY).orderBy("batch_id")
    row_versions = (
        prefilter.candidates(observations)
        .unionByName(
            deduplicate_by_key(keyed_readings, ["batch_id", *KEY]),
            allowMissingColumns=True,
        )
        .withColumn("city_name", F.first("city_name").over(key_window))
        .withColumn("state", F.when(is_complete(), F.struct(*REQUIRED_COLUMNS)))
        .withColumn("before", F.lag("state").over(key_window))
        .filter("NOT state <=> before")
        .select(
            "state",
            F.col("batch_id").alias("since"),
            F.lead("batch_id").over(key_window).alias("until"),
        )
        .filter("state IS NOT NULL")
        .select("state.*", "since", "until")
    )
    unchanged_rows = (
        prefilter.others(observations).filter(is_complete()).select(*REQUIRED_COLUMNS)
    )
    return row_versions.unionByName(unchanged_rows, allowMissingColumns=True)


def build_summary_versions(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Build each city-day version as batches are upserted in order. Versions without complete rows have null means."""
    partial_sums = materialize(
        convert_units(_build_complete_row_history(observations, readings))
        .groupBy("city_name", utc_day("dt").alias("day"), "since", "until")
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"sum(double({MEANS[name]})) AS {name}") for name in MEANS),
        )
    )
    version_starts = partial_sums.select(*CITY_DAY, "since").union(
        partial_sums.filter("until IS NOT NULL").select(*CITY_DAY, "until")
    )
    version_window = Window.partitionBy(*CITY_DAY).orderBy("from_batch")
    versions = (
        version_starts.toDF(*CITY_DAY, "from_batch")
        .distinct()
        .withColumns(
            {
                "version": F.row_number().over(version_window),
                "to_batch": F.lead("from_batch").over(version_window),
            }
        )
    )

    def sum_for_version(name: str) -> Column:
        return F.sum(
            F.when(
                _span_contains_batch("since", "until", F.col("from_batch")), F.col(name)
            )
        )

    return (
        versions.join(partial_sums, CITY_DAY)
        .groupBy(*CITY_DAY, "version", "from_batch", "to_batch")
        .agg(
            F.coalesce(sum_for_version("rows"), F.lit(0)).alias("readings"),
            *(
                (sum_for_version(name) / sum_for_version("rows")).alias(name)
                for name in MEANS
            ),
        )
    )


def get_summary_as_of(versions: DataFrame, batch_id: int | None) -> DataFrame:
    """Return the daily summary after ``batch_id`` was applied, or before the first batch if it is ``None``."""
    snapshot = versions.filter(
        _span_contains_batch("from_batch", "to_batch", F.lit(batch_id))
        & (F.col("readings") > 0)
    )
    return snapshot.select(*CITY_DAY, *MEANS)
