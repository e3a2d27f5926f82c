"""Dashboard queries."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import sql
from skyledger.reports import dashboard, sketches
from skyledger.sources.inputs import read_observations, read_responses


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading for each city, with its age.

    All values come from the latest reading with an in-range temperature. Age is relative to the latest reading in
    the table rather than wall-clock time, so the result is reproducible.
    """
    return dashboard.get_latest_per_city(read_observations(spark, data_dir))


CURRENT_CONDITIONS_SQL = f"""
    SELECT city_name, country, latitude, longitude, make_timestamp(dt * 1000000) AS observed_at,
        temp - 273.15 AS temp_celsius, CASE WHEN NOT isnan(wind_speed) THEN wind_speed * 3.6 END AS wind_speed_kmph,
        pressure, humidity, (SELECT max(dt) FROM observations) - dt AS age_seconds
    FROM {sql.CITY_READINGS}
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY dt DESC, latitude, longitude) = 1"""


def country_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures at the network, country and city levels for drill-down.

    Columns aggregated over at a given ``level`` are null. Unlike the daily summary, this separates cities with the
    same name in different countries.
    """
    return dashboard.compute_monthly_rollup(read_observations(spark, data_dir))


COUNTRY_CITY_ROLLUP_SQL = f"""
    SELECT month, CASE grouping(country, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
        country, city_name, count(*) AS readings, count(DISTINCT (latitude, longitude)) AS positions,
        avg(temp - 273.15) AS avg_temp_celsius, min(temp) - 273.15 AS min_temp_celsius,
        max(temp) - 273.15 AS max_temp_celsius
    FROM (SELECT * REPLACE (coalesce(country, '') AS country, coalesce(city_name, '') AS city_name),
              {sql.MONTH} AS month
          FROM observations WHERE {sql.possible("temp")})
    GROUP BY month, ROLLUP (country, city_name)"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average conditions per city by UTC weekday and hour.

    Only complete rows that pass all range checks are included.
    """
    return dashboard.compute_weekday_hour_means(read_observations(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
    SELECT city_name, dayname({sql.DAY}) AS day_of_week, CAST(dt % 86400 // 3600 AS INTEGER) AS hour,
        count(*) AS readings,
        avg(temp - 273.15) AS avg_temp_celsius, avg(humidity) AS avg_humidity,
        avg(wind_speed * 3.6) AS avg_wind_speed_kmph
    FROM {sql.CLEAN_OBSERVATIONS} WHERE {sql.IS_COMPLETE} GROUP BY ALL"""


def daily_city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest, windiest and most humid cities.

    Out-of-range readings are dropped first so faulty sensors do not skew the rankings. Ties are broken by city name.
    """
    return dashboard.compute_daily_rankings(read_observations(spark, data_dir))


DAILY_CITY_RANKINGS_SQL = (
    f"WITH summary AS {sql.build_daily_summary_sql(sql.CLEAN_OBSERVATIONS)}"
    + " UNION ALL ".join(
        f"""
    SELECT day, '{ranking}' AS board,
        CAST(row_number() OVER (PARTITION BY day ORDER BY round({metric}, 6) {direction}, city_name) AS INTEGER) AS place,
        city_name, {metric} AS mean_value
    FROM summary QUALIFY place <= 10"""
        for ranking, metric, direction in (
            ("hottest", "avg_temp_celsius", "DESC"),
            ("coldest", "avg_temp_celsius", "ASC"),
            ("windiest", "avg_wind_speed_kmph", "DESC"),
            ("most_humid", "avg_humidity", "DESC"),
        )
    )
)


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather condition frequencies per city, including the secondary conditions that flattening discards.

    Readings are deduplicated to their latest version. A reading can have zero or more conditions, so a city's
    shares may not sum to 1.
    """
    return dashboard.count_weather_conditions(read_responses(spark, data_dir))


CONDITION_SHARES_SQL = f"""
    WITH readings AS (
        SELECT first_value(city_name) OVER arrivals AS city_name,
            [CASE WHEN json_type(e, '$.main') = 'VARCHAR' THEN nullif(json_extract_string(e, '$.main'), '') END
             FOR e IN json_extract(doc, '$.weather[*]')] AS conditions
        FROM {sql.STORABLE} WINDOW arrivals AS (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq)
        QUALIFY lead(ingest_seq) OVER arrivals IS NULL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY city_name) AS total FROM readings WHERE city_name IS NOT NULL)
    SELECT city_name, condition, count(*) AS readings, count(*) FILTER (condition = conditions[1]) AS as_primary,
        count(*) / max(total) AS share
    FROM (SELECT *, unnest(list_distinct(conditions)) AS condition FROM sized) GROUP BY 1, 2"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of temperature, pressure, humidity, wind, cloud cover and visibility per city.

    Returns one row per city and measure pair with at least 30 clean readings. The correlation is null if either
    measure is constant.
    """
    return dashboard.compute_correlations(read_observations(spark, data_dir))


MEASURE_CORRELATIONS_SQL = f"WITH clean AS {sql.CLEAN_OBSERVATIONS}" + " UNION ALL ".join(
    f"""
    SELECT city_name, '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS readings,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM clean WHERE city_name IS NOT NULL AND {sql.present(a)} AND {sql.present(b)}
    GROUP BY city_name HAVING count(*) >= 30"""
    for a, b in combinations(dashboard.CORRELATED_MEASURES, 2)
)


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 100 observations per city for scatter plots.

    ``weight`` is the number of the city's observations that each sampled row represents.
    """
    return dashboard.draw_weighted_sample(read_observations(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the main measures per country, for colour scales and alert thresholds.

    Each ``estimate`` is an observed value, in stored units. The ``readings`` count is exact.
    """
    return sketches.estimate_country_quantiles(read_observations(spark, data_dir))


def approx_position_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, rolling 30-day and cumulative counts of distinct reporting positions.

    The estimates have a standard error below one percent. The ``readings`` count is exact.
    """
    return sketches.estimate_network_size(read_observations(spark, data_dir))
