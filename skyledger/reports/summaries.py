"""Variants of the daily summary's nine means: unit-aware, by local day and by calendar period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.functions.units import to_celsius
from skyledger.operators.responses import filter_storable_responses
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.summary import (
    convert_units,
    drop_incomplete,
    build_mean_aggregates,
)
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import (
    INSERT_ONLY_COLUMNS,
    KEY,
    MEANS,
    REQUIRED_COLUMNS,
    TEMPERATURES,
)


def compute_unit_aware_daily_means(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute daily means from storable responses, treating readings from ``metric`` runs as already in Celsius."""
    metric_runs = runs.filter(F.col("units") == "metric").select(
        "run_id", F.lit(True).alias("metric")
    )
    storable = filter_storable_responses(responses, REQUIRED_COLUMNS).join(
        broadcast_if_small(metric_runs), "run_id", "left"
    )
    readings = deduplicate_by_key(
        storable,
        last=[
            "metric",
            *(
                name
                for name in REQUIRED_COLUMNS
                if name not in KEY + INSERT_ONLY_COLUMNS
            ),
        ],
    )
    converted = convert_units(drop_incomplete(readings)).withColumns(
        {
            f"{name}_celsius": F.when(F.col("metric"), F.col(name)).otherwise(
                to_celsius(name)
            )
            for name in TEMPERATURES
        }
    )
    return converted.groupBy("city_name", utc_day("dt").alias("day")).agg(
        *build_mean_aggregates(),
        F.count("*").alias("readings"),
        F.count("metric").alias("metric_readings"),
    )


def compute_local_daily_means(observations: DataFrame) -> DataFrame:
    """Compute means per city and local calendar day, using each row's UTC offset."""
    local_day = utc_day(F.col("dt") + F.col("timezone")).alias("local_day")
    complete_readings = convert_units(drop_incomplete(observations))
    return complete_readings.groupBy("city_name", local_day).agg(
        F.count("*").alias("readings"), *build_mean_aggregates()
    )


def compute_period_means(
    observations: DataFrame,
    grains: Sequence[str] = ("week", "month", "quarter", "year"),
) -> DataFrame:
    """Compute means per city and period at each grain, weighted by reading rather than by day.

    Readings are pre-aggregated into buckets of days that share a week and a month. Every period consists of
    whole buckets, so only the partial sums are exploded per grain, not the individual readings.
    """
    day = utc_day("dt")
    bucket_start = F.greatest(F.trunc(day, "week"), F.trunc(day, "month"))
    partial_sums = (
        convert_units(drop_incomplete(observations))
        .withColumn("weekday", F.weekday(day))
        .groupBy("city_name", bucket_start.alias("piece"))
        .agg(
            F.count("*").alias("piece_readings"),
            # Count distinct days with a weekday bitmask to avoid an extra shuffle.
            F.expr("bit_count(bit_or(shiftleft(1, weekday))) AS piece_days"),
            *(
                F.expr(f"sum(double({source})) AS {source}")
                for source in MEANS.values()
            ),
        )
    )
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("piece", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        partial_sums.select("*", F.inline(F.array(*periods)))
        .groupBy("city_name", "grain", "period_start")
        .agg(
            F.sum("piece_readings").alias("readings"),
            F.sum("piece_days").alias("days"),
            *(
                F.expr(f"sum({source}) / sum(piece_readings) AS {name}")
                for name, source in MEANS.items()
            ),
        )
    )
