"""Queries that detect and repair data quality issues in the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.validate import IMPOSSIBLE_OBSERVATIONS, split_by_rules
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.reports import quality, repair, units
from skyledger.reports.repair import FILLED_MEASURES
from skyledger.schema import KEY, MEASURES, REQUIRED_COLUMNS
from skyledger.sources.inputs import read_observations
from skyledger.sources.layouts import OBSERVATIONS


def incomplete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete observations excluded from the summary, with their missing columns.

    Only null and NaN count as missing. ``day_lost`` means that the city has no complete row on that UTC day.
    """
    return quality.find_incomplete_rows(read_observations(spark, data_dir))


INCOMPLETE_OBSERVATIONS_SQL = f"""
    SELECT latitude, longitude, dt, city_name,
        {sql.join_matching_names({name: f"NOT {sql.present(name)}" for name in REQUIRED_COLUMNS})} AS missing_columns,
        NOT bool_or({sql.IS_COMPLETE}) OVER (PARTITION BY city_name, {sql.DAY}) AS day_lost
    FROM observations QUALIFY missing_columns != ''"""


def range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split observations into clean and quarantine tables, and return each quarantined row's rule violations.

    Values must be within ``functions.quality.VALID_RANGES``, and the minimum temperature must not exceed
    the maximum. Missing values do not violate any rule.
    """
    workspace = Workspace(spark, data_dir)
    quarantine = workspace.table("impossible", IMPOSSIBLE_OBSERVATIONS)
    split_by_rules(
        read_observations(spark, data_dir),
        workspace.table("clean", OBSERVATIONS),
        quarantine,
    )
    return quarantine.read().select(*KEY, "city_name", "broken_rules")


RANGE_VALIDATION_SQL = f"""
    SELECT latitude, longitude, dt, city_name, {sql.RULE_VIOLATIONS} AS broken_rules FROM observations
    WHERE broken_rules != ''"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by month to reveal missing data, sentinel values and unit mismatches.

    Returns one row per UTC month and measure, in stored units. Out-of-range values are included.
    """
    return quality.compute_monthly_profile(read_observations(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT {sql.MONTH} AS month, '{name}' AS measure, count(*) AS readings, count(*) - count({name}) AS null_count,
        count({name}) - count(finite) AS nonfinite_count, count(DISTINCT finite) AS distinct_count,
        CAST(min(finite) AS DOUBLE) AS min_value, CAST(max(finite) AS DOUBLE) AS max_value, avg(finite) AS mean_value
    FROM (SELECT *, CASE WHEN isfinite({name}) THEN {name} END AS finite FROM observations) GROUP BY 1"""
    for name in MEASURES
)


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each position's twice-daily time series, including positions that stopped reporting.

    A gap is more than 18 hours without a reading; ``missed_polls`` estimates the number of polls missed.
    """
    return quality.find_gaps(read_observations(spark, data_dir))


OBSERVATION_GAPS_SQL = """
    SELECT latitude, longitude, dt AS gap_start, coalesce(next_dt, newest) AS gap_end, gap_end - dt AS gap_seconds,
        (gap_seconds + 21600) // 43200 - 1 AS missed_polls, next_dt IS NULL AS is_open, city_name
    FROM (SELECT *, lead(dt) OVER (PARTITION BY latitude, longitude ORDER BY dt) AS next_dt, max(dt) OVER () AS newest
          FROM observations)
    WHERE gap_seconds > 64800"""


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors and isolated spikes among in-range temperatures.

    A sensor is stuck if it reports the same value in four consecutive readings. A spike is more than 15 K above,
    or below, both the previous and next readings, each at most a day away.
    """
    return quality.detect_faulty_temperatures(read_observations(spark, data_dir))


SENSOR_FAULTS_SQL = f"""
    WITH marked AS (
        SELECT *, round(temp - lag(temp) OVER series, 6) AS rise, round(temp - lead(temp) OVER series, 6) AS fall,
            dt - lag(dt) OVER series <= 86400 AND lead(dt) OVER series - dt <= 86400 AS is_close,
            row_number() OVER series - row_number() OVER (PARTITION BY latitude, longitude, temp ORDER BY dt) AS run
        FROM observations WHERE {sql.possible("temp")} WINDOW series AS (PARTITION BY latitude, longitude ORDER BY dt))
    SELECT latitude, longitude, dt, temp,
        CASE WHEN count(*) OVER (PARTITION BY latitude, longitude, temp, run) >= 4 THEN 'stuck'
            WHEN is_close AND (rise > 15 AND fall > 15 OR rise < -15 AND fall < -15) THEN 'spike' END AS fault
    FROM marked QUALIFY fault IS NOT NULL"""


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that the summary incorrectly splits by spelling or groups across countries.

    Names are lowercased, trimmed and Unicode-normalized before comparison. ``main_spelling`` is the most
    frequent variant and can serve as the canonical name.
    """
    return quality.find_name_collisions(read_observations(spark, data_dir))


CITY_NAME_COLLISIONS_SQL = """
    SELECT plain_name, first(city_name ORDER BY uses DESC, city_name) AS main_spelling,
        count(DISTINCT city_name) AS spellings, count(DISTINCT nullif(country, '')) AS countries,
        count(DISTINCT (latitude, longitude)) AS positions, count(*) AS readings
    FROM (SELECT *, nfc_normalize(lower(trim(city_name, ' '))) AS plain_name,
              count(*) OVER (PARTITION BY city_name) AS uses
          FROM observations)
    WHERE plain_name != '' GROUP BY plain_name HAVING spellings > 1 OR countries > 1"""


def celsius_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose summary temperatures are incorrect because readings were stored in Celsius.

    A reading is classified as Celsius if ``temp`` is valid in Celsius and none of its temperatures is valid in kelvin.
    """
    return units.find_celsius_days(read_observations(spark, data_dir))


CELSIUS_DAYS_SQL = f"""
    SELECT {sql.DAY} AS day, count(*) AS readings, count(DISTINCT city_name) AS cities,
        min(dt) AS first_dt, max(dt) AS last_dt
    FROM observations WHERE {sql.IS_CELSIUS} GROUP BY 1"""


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each observation's main measures from the previous 24 hours at the same position.

    This recovers rows that the summary would drop. Each measure is filled independently and only from reported
    values; ``filled`` and ``still_missing`` count the filled and remaining missing values.
    """
    return repair.fill_forward(read_observations(spark, data_dir))


_LAST_PRESENT = ", ".join(
    f"arg_max({name}, dt) FILTER ({sql.present(name)}) OVER recent AS {name}"
    for name in FILLED_MEASURES
)
FILL_MISSING_MEASURES_SQL = f"""
    WITH carried AS (
        SELECT latitude, longitude, dt,
            {_LAST_PRESENT},
            {" + ".join(f"CAST(NOT {sql.present(name)} AS INTEGER)" for name in FILLED_MEASURES)} AS was_missing
        FROM observations WINDOW recent AS (PARTITION BY latitude, longitude ORDER BY dt RANGE 86400 PRECEDING)),
    counted AS (
        SELECT *, {" + ".join(f"CAST({name} IS NULL AS INTEGER)" for name in FILLED_MEASURES)} AS is_missing
        FROM carried)
    SELECT * EXCLUDE (was_missing, is_missing), was_missing - is_missing AS filled, is_missing AS still_missing
    FROM counted"""


def resample_regular_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to six-hour intervals so positions can be compared at the same timestamps.

    Values are interpolated between readings at most a day apart. Longer gaps are not filled, and values are not
    extrapolated beyond either end of a series.
    """
    return repair.resample_temperature(read_observations(spark, data_dir))


RESAMPLE_REGULAR_TIMES_SQL = f"""
    WITH usable AS (SELECT latitude, longitude, dt, temp FROM observations WHERE {sql.possible("temp")}),
    slots AS (SELECT DISTINCT latitude, longitude, (dt // 21600 + unnest([0, 1, 2, 3, 4])) * 21600 AS slot FROM usable)
    SELECT s.latitude, s.longitude, make_timestamp(slot * 1000000) AS slot_time,
        IF(a.dt = b.dt, a.temp, a.temp + (b.temp - a.temp) * (slot - a.dt) / (b.dt - a.dt)) - 273.15 AS temp_celsius,
        b.dt - a.dt AS span_seconds
    FROM slots s
    ASOF JOIN usable a ON a.latitude = s.latitude AND a.longitude = s.longitude AND slot >= a.dt
    ASOF JOIN usable b ON b.latitude = s.latitude AND b.longitude = s.longitude AND slot <= b.dt
    WHERE b.dt - a.dt <= 86400"""
