"""Forward filling and fixed-interval resampling of each position's time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.quality import all_present, in_range
from skyledger.functions.times import DAY, HOUR, utc_time
from skyledger.functions.units import to_celsius
from skyledger.operators.series import apply_time_range_window
from skyledger.schema import KEY

FILLED_MEASURES = (
    "temp",
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "clouds_all",
)


def fill_forward(
    observations: DataFrame,
    measures: Sequence[str] = FILLED_MEASURES,
    max_age_seconds: int = DAY,
) -> DataFrame:
    """Forward-fill missing measures per position, using values no older than ``max_age_seconds``."""

    def build_last_value_columns(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_values = {
            f"last_{name}": F.last(name, ignorenulls=True) for name in measures
        }
        last_timestamps = {
            f"last_{name}_dt": F.expr(f"max(IF({name} IS NULL, NULL, dt))")
            for name in measures
        }
        return {
            name: aggregate.over(cumulative_window)
            for name, aggregate in (last_values | last_timestamps).items()
        }

    series = observations.select(
        *KEY,
        *(F.when(all_present([name]), F.col(name)).alias(name) for name in measures),
    )
    forward_filled = apply_time_range_window(
        series, build_last_value_columns, look_back=max_age_seconds
    ).withColumns(
        {
            f"new_{name}": F.expr(
                f"IF(dt - last_{name}_dt <= {max_age_seconds}, last_{name}, NULL)"
            )
            for name in measures
        }
    )
    return forward_filled.selectExpr(
        *KEY,
        *(f"new_{name} AS {name}" for name in measures),
        " + ".join(
            f"int({name} IS NULL AND new_{name} IS NOT NULL)" for name in measures
        )
        + " AS filled",
        " + ".join(f"int(new_{name} IS NULL)" for name in measures)
        + " AS still_missing",
    )


def resample_temperature(
    observations: DataFrame, step_seconds: int = 6 * HOUR, max_span_seconds: int = DAY
) -> DataFrame:
    """Resample temperature at multiples of ``step_seconds``.

    Values are interpolated linearly between readings at most ``max_span_seconds`` apart.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_dt": F.lead("dt").over(window),
            "next_temp": F.lead("temp").over(window),
        }

    series = observations.filter(in_range("temp")).select(*KEY, "temp")
    dt = F.col("dt")
    temp = F.col("temp")
    span = F.col("next_dt") - F.col("dt")
    # Each reading generates the slots from its own timestamp (inclusive) to the next reading's (exclusive).
    interval_end = F.when(span <= max_span_seconds, F.col("next_dt") - 1).otherwise(dt)
    first_slot = F.ceil(dt / step_seconds) * step_seconds
    slots = (
        apply_time_range_window(series, build_lead_columns, look_ahead=max_span_seconds)
        .filter(first_slot <= interval_end)
        .withColumn(
            "slot", F.explode(F.sequence(first_slot, interval_end, F.lit(step_seconds)))
        )
    )
    elapsed = F.col("slot") - dt
    interpolated = F.when(elapsed == 0, temp).otherwise(
        temp + (F.col("next_temp") - temp) * elapsed / span
    )
    return slots.select(
        "latitude",
        "longitude",
        utc_time("slot").alias("slot_time"),
        to_celsius(interpolated).alias("temp_celsius"),
        F.when(elapsed == 0, 0).otherwise(span).alias("span_seconds"),
    )
