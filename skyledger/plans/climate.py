"""Climate and trend queries per city.

They use all readings with a city and a plausible value for the relevant metric, including incomplete rows.
Days and months are in UTC, and a city's daily temperature is the mean of that day's readings.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import sql
from skyledger.reports import climate, trends
from skyledger.sources.inputs import read_observations


def rolling_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily temperature, 7-day and 30-day rolling means, and day-over-day change.

    Missing days are not imputed; ``days_7d`` and ``days_30d`` count the days included in each mean.
    """
    return trends.compute_rolling_means(read_observations(spark, data_dir))


ROLLING_TEMPERATURE_TREND_SQL = f"""
    WITH days AS {sql.CITY_DAYS}
    SELECT d.city_name, d.day, d.temp_celsius, avg(p.temp_celsius) FILTER (d.day - p.day < 7) AS mean_7d,
        avg(p.temp_celsius) AS mean_30d, count(*) FILTER (d.day - p.day < 7) AS days_7d, count(*) AS days_30d,
        d.temp_celsius - max(p.temp_celsius) FILTER (d.day - p.day = 1) AS change_1d
    FROM days d JOIN days p ON p.city_name = d.city_name AND d.day - p.day BETWEEN 0 AND 29 GROUP BY 1, 2, 3"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's daily temperature against a baseline of its previous 30 days.

    Days with at least ten baseline days get a ``z_score``, which is null if the baseline has near-zero variance.
    """
    return trends.compute_anomaly_scores(read_observations(spark, data_dir))


TEMPERATURE_ANOMALIES_SQL = f"""
    WITH days AS {sql.CITY_DAYS}
    SELECT d.city_name, d.day, d.temp_celsius, count(*) AS baseline_days, avg(p.temp_celsius) AS baseline_mean,
        stddev_samp(p.temp_celsius) AS baseline_stddev,
        CASE WHEN baseline_stddev >= 0.0001 THEN (d.temp_celsius - baseline_mean) / baseline_stddev END AS z_score
    FROM days d JOIN days p ON p.city_name = d.city_name AND d.day - p.day BETWEEN 1 AND 30
    GROUP BY 1, 2, 3 HAVING count(*) >= 10"""


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city set a new record high or low.

    A city needs at least 30 days of history. Ties do not count as new records.
    """
    return trends.find_record_temperatures(read_observations(spark, data_dir))


RECORD_DAYS_SQL = f"WITH days AS {sql.CITY_DAYS}" + " UNION ALL ".join(
    f"""
    SELECT d.city_name, d.day, '{kind}' AS kind, d.{kind} - 273.15 AS temp_celsius,
        {agg_func}(p.{kind}) - 273.15 AS previous_celsius, first(p.day ORDER BY p.{kind} {direction}, p.day) AS previous_day
    FROM days d JOIN days p ON p.city_name = d.city_name AND p.day < d.day
    GROUP BY d.city_name, d.day, d.{kind} HAVING count(*) >= 30 AND d.{kind} {comparison} {agg_func}(p.{kind})"""
    for kind, agg_func, comparison, direction in (
        ("high", "max", ">", "DESC"),
        ("low", "min", "<", "ASC"),
    )
)


def heat_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's heat waves and frost spells of at least three consecutive days.

    A hot day reaches 30 degrees Celsius and a frost day falls below 0. A day without readings ends a spell.
    """
    return trends.find_temperature_spells(read_observations(spark, data_dir))


HEAT_AND_FROST_SPELLS_SQL = f"WITH days AS {sql.CITY_DAYS}" + " UNION ALL ".join(
    f"""
    SELECT city_name, '{kind}' AS kind, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
        {peak} - 273.15 AS peak_celsius
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY city_name ORDER BY day) AS INTEGER) AS spell
          FROM days WHERE {condition})
    GROUP BY city_name, spell HAVING count(*) >= 3"""
    for kind, condition, peak in (
        ("heat", "high >= 303.15", "max(high)"),
        ("frost", "low < 273.15", "min(low)"),
    )
)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly mean temperature with the same month of the previous year.

    Only dates with data in both years are averaged, so a partially covered month does not bias the change.
    """
    return trends.compare_year_over_year(read_observations(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
    WITH days AS {sql.CITY_DAYS}
    SELECT d.city_name, d.month, count(*) AS paired_days, avg(d.temp_celsius) AS temp_celsius,
        avg(p.temp_celsius) AS previous_celsius, avg(d.temp_celsius) - avg(p.temp_celsius) AS change_celsius
    FROM days d JOIN days p
        ON p.city_name = d.city_name AND p.month = d.month - INTERVAL 1 YEAR AND day(p.day) = day(d.day)
    GROUP BY 1, 2"""


def monthly_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature extremes and their timestamps, the median, and degree days per city and month.

    Degree days sum how far each daily mean is below (heating) or above (cooling) 18 degrees Celsius.
    """
    return climate.compute_monthly_climate(read_observations(spark, data_dir))


MONTHLY_CITY_CLIMATE_SQL = f"""
    SELECT city_name, month, days, t.* EXCLUDE (city_name, month), heating_degree_days, cooling_degree_days
    FROM (
        SELECT city_name, month, min(temp) - 273.15 AS min_temp_celsius, median(temp) - 273.15 AS median_temp_celsius,
            max(temp) - 273.15 AS max_temp_celsius, first(dt ORDER BY temp, dt) AS coldest_dt,
            first(dt ORDER BY temp DESC, dt) AS hottest_dt
        FROM {sql.CITY_READINGS} GROUP BY ALL) t
    JOIN (
        SELECT city_name, month, count(*) AS days, sum(greatest(18 - temp_celsius, 0)) AS heating_degree_days,
            sum(greatest(temp_celsius - 18, 0)) AS cooling_degree_days
        FROM {sql.CITY_DAYS} GROUP BY ALL) USING (city_name, month)"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per city for each of sixteen compass sectors.

    Sectors run clockwise from 0, which is north. Wind below 0.5 m/s has no direction and counts as sector -1.
    """
    return climate.compute_wind_rose(read_observations(spark, data_dir))


WIND_ROSE_SQL = f"""
    SELECT city_name, IF(wind_speed < 0.5, -1, CAST(round(wind_deg / 22.5) AS INTEGER) % 16) AS sector,
        count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share,
        avg(wind_speed * 3.6) AS avg_speed_kmph, max(wind_speed) * 3.6 AS max_speed_kmph
    FROM observations
    WHERE city_name IS NOT NULL AND {sql.possible("wind_speed")} AND (wind_speed < 0.5 OR {sql.possible("wind_deg")})
    GROUP BY 1, 2"""


def rainfall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wet days, rainfall intensity and the longest dry spell per city and month.

    A day is wet if any reading reports rain. A day without a valid rain value is neither wet nor dry, and
    ends a dry spell.
    """
    return climate.compute_monthly_rain(read_observations(spark, data_dir))


RAINFALL_SUMMARY_SQL = f"""
    WITH usable AS (
        SELECT *, {sql.DAY} AS day, {sql.MONTH} AS month,
            max(rain_1h) OVER (PARTITION BY city_name, {sql.DAY}) = 0 AS is_dry
        FROM observations WHERE city_name IS NOT NULL AND {sql.possible("rain_1h")}),
    spells AS (
        SELECT city_name, month, count(DISTINCT day) AS days
        FROM (SELECT *, day(day) - dense_rank() OVER (PARTITION BY city_name, month ORDER BY day) AS spell
              FROM usable WHERE is_dry)
        GROUP BY city_name, month, spell)
    SELECT city_name, month, count(DISTINCT day) FILTER (NOT is_dry) AS wet_days,
        count(DISTINCT day) FILTER (is_dry) AS dry_days,
        avg(rain_1h) FILTER (rain_1h > 0) AS avg_wet_rain_1h, max(rain_1h) AS max_rain_1h,
        coalesce(max(longest), 0) AS longest_dry_spell
    FROM usable LEFT JOIN (SELECT city_name, month, max(days) AS longest FROM spells GROUP BY ALL)
        USING (city_name, month)
    GROUP BY 1, 2"""


def daylight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daylight hours and daytime and night-time temperatures per city and month.

    Each reading is classified as day or night using its own sunrise and sunset.
    """
    return climate.compute_monthly_daylight(read_observations(spark, data_dir))


DAYLIGHT_SUMMARY_SQL = f"""
    SELECT city_name, month, count(*) FILTER (kind = 'day') AS day_readings,
        count(*) FILTER (kind = 'night') AS night_readings,
        count(*) - count(kind) AS unknown_readings,
        avg((sunset - sunrise) / 3600) FILTER (kind IS NOT NULL) AS avg_daylight_hours,
        avg(temp - 273.15) FILTER (kind = 'day') AS day_temp_celsius,
        avg(temp - 273.15) FILTER (kind = 'night') AS night_temp_celsius
    FROM (SELECT *, CASE WHEN sunrise > 0 AND sunset > sunrise
              THEN IF(dt >= sunrise AND dt < sunset, 'day', 'night') END AS kind
          FROM {sql.CITY_READINGS})
    GROUP BY 1, 2"""
