"""Reporting tables for the dashboard."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.documents import extract_condition_names
from skyledger.functions.quality import in_range, passes_quality_rules
from skyledger.functions.times import utc_month, utc_time
from skyledger.functions.units import to_celsius, to_kmph
from skyledger.operators.daily import city_readings, max_dt
from skyledger.operators.responses import filter_storable_responses
from skyledger.operators.skew import top_per_group
from skyledger.operators.summary import compute_daily_means, drop_incomplete, enrich
from skyledger.operators.upsert import deduplicate_by_key
from skyledger.schema import KEY, MEANS, POSITION

# Maps each leaderboard to its daily mean column and sort sign (1 for ascending, -1 for descending).
LEADERBOARDS = {
    "hottest": ("avg_temp_celsius", -1),
    "coldest": ("avg_temp_celsius", 1),
    "windiest": ("avg_wind_speed_kmph", -1),
    "most_humid": ("avg_humidity", -1),
}
CORRELATED_MEASURES = (
    "clouds_all",
    "humidity",
    "pressure",
    "temp",
    "visibility",
    "wind_speed",
)


def get_latest_per_city(observations: DataFrame) -> DataFrame:
    """Return each city's latest reading with an in-range temperature, and its age relative to the table's max ``dt``."""
    reading_columns = ["dt", "country", "temp", "wind_speed", "pressure", "humidity"]
    newest_first = F.struct((-F.col("dt")).alias("age"), *POSITION, *reading_columns)
    latest = (
        city_readings(observations)
        .groupBy("city_name")
        .agg(F.min(newest_first).alias("reading"))
    )
    return latest.select("city_name", "reading.*").select(
        "city_name",
        "country",
        *POSITION,
        utc_time("dt").alias("observed_at"),
        to_celsius("temp").alias("temp_celsius"),
        F.when(~F.isnan("wind_speed"), to_kmph("wind_speed")).alias("wind_speed_kmph"),
        "pressure",
        "humidity",
        (max_dt(observations) - F.col("dt")).alias("age_seconds"),
    )


def compute_monthly_rollup(observations: DataFrame) -> DataFrame:
    """Roll up monthly temperatures at the ``all``, ``country`` and ``city`` levels. Null names are treated as ''."""
    position_stats = (
        observations.filter(in_range("temp"))
        .fillna("", ["country", "city_name"])
        .groupBy(utc_month("dt").alias("month"), "country", "city_name", *POSITION)
        .agg(
            F.count("*").alias("count"),
            F.sum(to_celsius("temp")).alias("total"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
        )
    )
    grouping_sets = [["month", "country", "city_name"], ["month", "country"], ["month"]]
    rollup = position_stats.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("readings"),
        F.count_distinct(*POSITION).alias("positions"),
        (F.sum("total") / F.sum("count")).alias("avg_temp_celsius"),
        to_celsius(F.min("low")).alias("min_temp_celsius"),
        to_celsius(F.max("high")).alias("max_temp_celsius"),
    )
    level = (
        F.when(F.isnull("country"), "all")
        .when(F.isnull("city_name"), "country")
        .otherwise("city")
    )
    return rollup.select("month", level.alias("level"), *rollup.columns[1:])


def compute_weekday_hour_means(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per city, UTC weekday and hour from valid, complete rows."""
    mean_columns = ("avg_temp_celsius", "avg_humidity", "avg_wind_speed_kmph")
    return (
        enrich(drop_incomplete(observations.filter(passes_quality_rules())))
        .groupBy("city_name", "day_of_week", "hour")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(MEANS[name]).alias(name) for name in mean_columns),
        )
    )


def compute_daily_rankings(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cities per day and leaderboard, ranked by daily means of rows that pass the quality rules."""
    # Round means to six decimals so that floating-point summation order cannot break ties.
    stack_args = ", ".join(
        f"'{board}', {mean_column}, {sign} * round({mean_column}, 6)"
        for board, (mean_column, sign) in LEADERBOARDS.items()
    )
    scores = compute_daily_means(
        observations.filter(passes_quality_rules())
    ).selectExpr(
        "day",
        "city_name",
        f"stack({len(LEADERBOARDS)}, {stack_args}) AS (board, mean_value, score)",
    )
    top_cities = top_per_group(
        scores, ["day", "board"], ["score", "city_name"], top_n, "place"
    )
    return top_cities.select("day", "board", "place", "city_name", "mean_value")


def count_weather_conditions(responses: DataFrame) -> DataFrame:
    """Count the readings per city that list each weather condition, and those that list it as primary (first)."""
    deliveries = filter_storable_responses(responses, ["city_name"]).withColumn(
        "names", extract_condition_names("body")
    )
    readings = deduplicate_by_key(deliveries, last=["names"]).filter(
        F.isnotnull("city_name")
    )
    # Add a null condition to every reading so that the null group holds the city's total count.
    exploded = readings.withColumn(
        "condition",
        F.explode(F.array_union("names", F.array(F.lit(None).cast("string")))),
    )
    counts = exploded.groupBy("city_name", "condition").agg(
        F.count("*").alias("readings"),
        F.count_if(F.get("names", 0) == F.col("condition")).alias("as_primary"),
    )
    city_total = F.max("readings").over(Window.partitionBy("city_name"))
    return counts.withColumn("share", F.col("readings") / city_total).filter(
        F.isnotnull("condition")
    )


def compute_correlations(
    observations: DataFrame,
    measures: Sequence[str] = CORRELATED_MEASURES,
    min_readings: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation per city and pair of measures, using valid rows that have both values."""
    pairs = list(combinations(measures, 2))
    stack_args = ", ".join(
        f"{index}, double({a}), double({b})" for index, (a, b) in enumerate(pairs)
    )
    pair_values = (
        observations.filter(F.isnotnull("city_name") & passes_quality_rules())
        .selectExpr("city_name", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna(subset=["a", "b"])
    )
    # ``corr`` raises on a constant column. Detect one with min/max, as its computed variance may not be exactly 0.
    correlation_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations = pair_values.groupBy("city_name", "pair").agg(
        F.count("*").alias("readings"),
        F.expr(
            f"IF(min(a) < max(a) AND min(b) < max(b), {correlation_sql}, NULL) AS correlation"
        ),
    )
    measure_a, measure_b = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    return correlations.filter(F.col("readings") >= min_readings).select(
        "city_name",
        measure_a.alias("measure_a"),
        measure_b.alias("measure_b"),
        "readings",
        "correlation",
    )


def draw_weighted_sample(
    observations: DataFrame, rows_per_city: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each city's rows, with weights that sum to the city's row count.

    Rows are selected by a seeded hash of their key, so the sample does not depend on row order or file layout.
    """
    readings = observations.filter(F.isnotnull("city_name")).select(
        *KEY, "city_name", "temp", "humidity", "wind_speed"
    )
    sample = top_per_group(
        readings.withColumn("lot", F.xxhash64(F.lit(seed), *KEY)),
        ["city_name"],
        ["lot", *KEY],
        rows_per_city,
    )
    city_counts = readings.groupBy("city_name").agg(F.count("*").alias("size"))
    weight = F.col("size") / F.least("size", F.lit(rows_per_city))
    return sample.join(city_counts, "city_name").select(
        *readings.columns, weight.alias("weight")
    )
