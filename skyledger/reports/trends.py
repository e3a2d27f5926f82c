"""Trend reports that compare each city's daily temperatures with its own history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.units import FREEZING_POINT, to_celsius
from skyledger.operators.daily import calendar_day_window, city_days
from skyledger.schema import CITY_DAY

HEAT_KELVIN = 303.15
# A baseline with a standard deviation below this is treated as constant.
MIN_STDDEV = 0.0001


def compute_rolling_means(observations: DataFrame) -> DataFrame:
    """Return daily temperatures with rolling means over 7 and 30 calendar days and the day-over-day change."""
    temp = F.col("temp_celsius")
    windows = {days: calendar_day_window(1 - days, 0) for days in (7, 30)}
    return city_days(observations).select(
        *CITY_DAY,
        temp,
        *(
            F.avg(temp).over(window).alias(f"mean_{days}d")
            for days, window in windows.items()
        ),
        *(
            F.count(temp).over(window).alias(f"days_{days}d")
            for days, window in windows.items()
        ),
        (temp - F.max(temp).over(calendar_day_window(-1, -1))).alias("change_1d"),
    )


def compute_anomaly_scores(
    observations: DataFrame, baseline_days: int = 30, min_days: int = 10
) -> DataFrame:
    """Compute each day's z-score against a trailing baseline, dropping days with too little baseline data."""
    temp = F.col("temp_celsius")
    stddev = F.col("baseline_stddev")
    baseline_window = calendar_day_window(-baseline_days, -1)
    with_baseline = city_days(observations).select(
        *CITY_DAY,
        temp,
        F.count(temp).over(baseline_window).alias("baseline_days"),
        F.avg(temp).over(baseline_window).alias("baseline_mean"),
        F.stddev_samp(temp).over(baseline_window).alias("baseline_stddev"),
    )
    z_score = F.when(stddev >= MIN_STDDEV, (temp - F.col("baseline_mean")) / stddev)
    return with_baseline.filter(F.col("baseline_days") >= min_days).withColumn(
        "z_score", z_score
    )


def find_record_temperatures(
    observations: DataFrame, min_history_days: int = 30
) -> DataFrame:
    """Find days on which a city with enough history set a record ``high`` or ``low``, with the previous record."""
    history_window = (
        Window.partitionBy("city_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The minimum struct holds the record value, with ties broken by the earliest day.
    with_records = city_days(observations).withColumns(
        {
            "earlier_days": F.count("*").over(history_window),
            "highest": F.min(
                F.struct((-F.col("high")).alias("order"), "day", "high")
            ).over(history_window),
            "lowest": F.min(F.struct("low", "day")).over(history_window),
        }
    )
    unpivoted = with_records.filter(
        F.col("earlier_days") >= min_history_days
    ).selectExpr(
        *CITY_DAY,
        "stack(2, 'high', high > highest.high, high, highest.high, highest.day,"
        " 'low', low < lowest.low, low, lowest.low, lowest.day) AS (kind, broken, new, old, previous_day)",
    )
    return unpivoted.filter("broken").select(
        *CITY_DAY,
        "kind",
        to_celsius("new").alias("temp_celsius"),
        to_celsius("old").alias("previous_celsius"),
        "previous_day",
    )


def find_temperature_spells(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days that reach 30 degrees Celsius (``heat``) or fall below freezing (``frost``)."""
    unpivoted = city_days(observations).selectExpr(
        *CITY_DAY,
        f"stack(2, 'heat', high >= {HEAT_KELVIN}D, high, 'frost', low < {FREEZING_POINT['kelvin']}D, low)"
        " AS (kind, applies, extreme)",
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("city_name", "kind").orderBy("day")
    )
    peak = F.when(F.col("kind") == "heat", F.max("extreme")).otherwise(F.min("extreme"))
    return (
        unpivoted.filter("applies")
        .withColumn("spell", spell_id)
        .groupBy("city_name", "kind", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            to_celsius(peak).alias("peak_celsius"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def compare_year_over_year(observations: DataFrame) -> DataFrame:
    """Compare each city's monthly mean temperature with the previous year's, using only dates present in both."""
    same_date_window = Window.partitionBy(
        "city_name", F.month("day"), F.dayofmonth("day")
    ).orderBy(F.year("day"))
    with_prior_year = city_days(observations).withColumn(
        "previous", F.max("temp_celsius").over(same_date_window.rangeBetween(-1, -1))
    )
    return (
        with_prior_year.filter(F.isnotnull("previous"))
        .groupBy("city_name", F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").alias("paired_days"),
            F.avg("temp_celsius").alias("temp_celsius"),
            F.avg("previous").alias("previous_celsius"),
        )
        .withColumn("change_celsius", F.col("temp_celsius") - F.col("previous_celsius"))
    )
