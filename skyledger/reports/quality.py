"""Data quality reports for the stored observations."""

import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.quality import in_range, is_complete, missing_columns
from skyledger.functions.times import (
    DAY,
    POLL_INTERVAL,
    MAX_POLL_GAP,
    utc_day,
    utc_month,
)
from skyledger.operators.daily import max_dt
from skyledger.operators.series import apply_row_range_window, time_block
from skyledger.operators.skew import salted_join
from skyledger.schema import BIGINT, CITY_DAY, FIELDS_BY_NAME, KEY, MEASURES, POSITION
from skyledger.session import materialize


def find_incomplete_rows(observations: DataFrame) -> DataFrame:
    """Return rows dropped from the summary, their missing columns, and whether their city-day has no complete rows."""
    with_day = observations.withColumn("day", utc_day("dt"))
    incomplete_rows = with_day.where(~is_complete()).select(
        *KEY, *CITY_DAY, missing_columns().alias("missing_columns")
    )
    summarized_days = (
        with_day.where(is_complete())
        .select(*CITY_DAY)
        .distinct()
        .withColumn("summarized", F.lit(True))
    )
    return salted_join(
        materialize(incomplete_rows), summarized_days, CITY_DAY, "left"
    ).select(
        *KEY, "city_name", "missing_columns", F.isnull("summarized").alias("day_lost")
    )


def compute_monthly_profile(observations: DataFrame) -> DataFrame:
    """Profile each measure by month.

    Reports null and non-finite counts, plus the exact distinct count, range and mean of the finite values.
    Measures have low cardinality, so pre-aggregating by value keeps the shuffle small.
    """
    # Also keep integers as bigint, because casting to double loses precision for large values.
    stack_args = ", ".join(
        f"{index}, double({name}), {name if FIELDS_BY_NAME[name].type == BIGINT else 'bigint(NULL)'}"
        for index, name in enumerate(MEASURES)
    )
    values = observations.withColumn("month", utc_month("dt"))
    values = values.selectExpr(
        "month", f"stack({len(MEASURES)}, {stack_args}) AS (index, value, whole)"
    )
    finite_filter = "FILTER (WHERE abs(value) < double('inf'))"
    return (
        values.groupBy(*values.columns)
        .agg(F.count("*").alias("times"))
        .groupBy("month", F.get(F.lit(MEASURES), "index").alias("measure"))
        .agg(
            F.expr("sum(times) AS readings"),
            F.expr("sum(IF(value IS NULL, times, 0)) AS null_count"),
            F.expr(
                "sum(IF(isnan(value) OR abs(value) = double('inf'), times, 0)) AS nonfinite_count"
            ),
            F.expr(f"count(*) {finite_filter} AS distinct_count"),
            F.expr(f"min(value) {finite_filter} AS min_value"),
            F.expr(f"max(value) {finite_filter} AS max_value"),
            F.expr(
                f"sum(value * times) {finite_filter} / sum(times) {finite_filter} AS mean_value"
            ),
        )
    )


def find_gaps(
    observations: DataFrame, threshold_seconds: int = MAX_POLL_GAP
) -> DataFrame:
    """Find gaps in each position's time series. An open gap runs from the last reading to the table's max ``dt``."""
    series = observations.select(*KEY, "city_name")
    with_next_dt = apply_row_range_window(
        series,
        POSITION,
        "dt",
        time_block(),
        lambda window: {"next_dt": F.lead("dt").over(window)},
    )
    gap_seconds = F.col("gap_end") - F.col("dt")
    return (
        with_next_dt.withColumn("gap_end", F.coalesce("next_dt", max_dt(observations)))
        .where(gap_seconds > threshold_seconds)
        .select(
            *POSITION,
            F.col("dt").alias("gap_start"),
            "gap_end",
            gap_seconds.alias("gap_seconds"),
            (F.floor(gap_seconds / POLL_INTERVAL + 0.5) - 1).alias("missed_polls"),
            F.isnull("next_dt").alias("is_open"),
            "city_name",
        )
    )


def detect_faulty_temperatures(
    observations: DataFrame, min_stuck_rows: int = 4, spike_kelvin: float = 15
) -> DataFrame:
    """Find in-range temperatures that are ``stuck`` at one value or ``spike`` relative to both adjacent readings."""
    max_offset = max(min_stuck_rows - 1, 1)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "temps": F.array(
                *(
                    F.lead("temp", offset).over(window)
                    for offset in range(-max_offset, max_offset + 1)
                )
            ),
            "previous_dt": F.lag("dt").over(window),
            "next_dt": F.lead("dt").over(window),
        }

    def build_all_equal_sql(start_offset: int) -> str:
        return " AND ".join(
            f"temps[{max_offset + offset}] = temp"
            for offset in range(start_offset, start_offset + min_stuck_rows)
        )

    is_stuck = F.expr(
        " OR ".join(
            build_all_equal_sql(start_offset)
            for start_offset in range(1 - min_stuck_rows, 1)
        )
    )
    temp_deltas = [
        F.col("temp") - F.col("temps")[max_offset + offset] for offset in (-1, 1)
    ]
    spike_magnitude = F.greatest(F.least(*temp_deltas), -F.greatest(*temp_deltas))
    within_one_day = F.expr(f"dt - previous_dt <= {DAY} AND next_dt - dt <= {DAY}")
    # Round so that floating-point error cannot push a difference equal to the threshold above it.
    is_spike = (
        within_one_day
        & (spike_magnitude > spike_kelvin)
        & (F.round(spike_magnitude, 6) > spike_kelvin)
    )
    series = observations.where(in_range("temp")).select(*KEY, "temp")
    return (
        apply_row_range_window(
            series, POSITION, "dt", time_block(), build_window_columns, max_offset
        )
        .select(
            *KEY,
            "temp",
            F.when(is_stuck, "stuck").when(is_spike, "spike").alias("fault"),
        )
        .where(F.isnotnull("fault"))
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    # Spark has no function for Unicode normalization.
    return names.str.strip(" ").str.lower().str.normalize("NFC")


def find_name_collisions(observations: DataFrame) -> DataFrame:
    """Find city names that the summary splits by case, spacing or Unicode form, or merges across countries."""
    name_counts = (
        observations.where(F.trim("city_name") != "")
        .groupBy("city_name", "country", *POSITION)
        .count()
    )
    name_counts = materialize(
        name_counts.withColumn(
            "plain_name", F.pandas_udf(_normalize_names, "string")("city_name")
        )
    )
    spelling_stats = (
        name_counts.groupBy("plain_name", "city_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("plain_name")
        .agg(
            F.min_by("city_name", F.struct(-F.col("count"), "city_name")).alias(
                "main_spelling"
            ),
            F.count("*").alias("spellings"),
        )
    )
    location_stats = name_counts.groupBy("plain_name").agg(
        F.count_distinct(F.nullif("country", F.lit(""))).alias("countries"),
        F.count_distinct(*POSITION).alias("positions"),
        F.sum("count").alias("readings"),
    )
    return spelling_stats.join(location_stats, "plain_name").where(
        "spellings > 1 OR countries > 1"
    )
