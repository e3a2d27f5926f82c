"""Queries that compute the means per city."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import summarize
from skyledger.operators.summary import compute_daily_means, enrich
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.reports.summaries import (
    compute_local_daily_means,
    compute_period_means,
    compute_unit_aware_daily_means,
)
from skyledger.reports.units import restore_kelvin
from skyledger.schema import REQUIRED_COLUMNS, TEMPERATURES
from skyledger.sources.export import read_export, write_export
from skyledger.sources.inputs import (
    read_observations,
    read_readings,
    read_responses,
    read_runs,
)


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with Celsius temperatures, wind speed in km/h, UTC timestamps and calendar fields.

    Incomplete and out-of-range rows are kept, and values are not rounded. Gust and rain columns are excluded.
    """
    return enrich(read_observations(spark, data_dir))


ENRICH_OBSERVATIONS_SQL = f"""
    SELECT {", ".join(REQUIRED_COLUMNS)}, {", ".join(f"{name} - 273.15 AS {name}_celsius" for name in TEMPERATURES)},
        wind_speed * 3.6 AS wind_speed_kmph, make_timestamp(dt * 1000000) AS timestamp,
        make_timestamp(sunrise * 1000000) AS sunrise_time, make_timestamp(sunset * 1000000) AS sunset_time,
        {sql.DAY} AS day, CAST(hour(make_timestamp(dt * 1000000)) AS INTEGER) AS hour, dayname({sql.DAY}) AS day_of_week
    FROM observations"""


def daily_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job: write and return the nine means of the complete rows per city and UTC day.

    A row is complete if all values other than gusts and rain are present. Rows are grouped by exact city name,
    regardless of country, and days without a complete row are omitted.
    """
    summary = Workspace(spark, data_dir).summary
    summarize.rebuild_summary(read_observations(spark, data_dir), summary)
    return summary.read()


DAILY_SUMMARY_REBUILD_SQL = f"FROM {sql.build_daily_summary_sql('observations')}"


def ingest_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twice-daily job end to end: ingest the responses, then rebuild and return the summary.

    The summary is computed from the written table, so a corrected reading is counted once and a late reading is
    assigned to its event date. If ingestion fails, the previous summary is preserved.
    """
    workspace = Workspace(spark, data_dir)
    responses = read_responses(spark, data_dir)
    summarize.ingest_and_summarize(
        responses,
        workspace.copy_observations(),
        workspace.summary,
        workspace.quarantine,
    )
    return workspace.summary.read()


INGEST_AND_SUMMARIZE_SQL = f"FROM {sql.build_daily_summary_sql(sql.build_upsert_sql(sql.STORABLE_FROM_VALID_RUNS))}"


def summary_export_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary as CSV files sorted by city and day, and read it back with row numbers.

    Names sort by code point. ``row_no`` reflects the row order in the files, so it can be used to verify the sort.
    """
    export_dir = Workspace(spark, data_dir).folder
    write_export(compute_daily_means(read_observations(spark, data_dir)), export_dir)
    return read_export(spark, export_dir)


SUMMARY_EXPORT_SORTED_SQL = f"""
    SELECT row_number() OVER (ORDER BY city_name, day) AS row_no, * {DAILY_SUMMARY_REBUILD_SQL}"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed readings, refresh the affected days, and return the summary's change records.

    Consumers can apply these records to the old summary to get the new one: ``added`` and ``refreshed``
    rows contain the new means, and ``removed`` rows identify city-days with no complete readings left.
    """
    workspace = Workspace(spark, data_dir)
    observations = workspace.copy_observations()
    summarize.rebuild_summary(observations.read(), workspace.summary)
    return summarize.upsert_and_refresh(
        read_readings(spark, data_dir), observations, workspace.summary
    )


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
    WITH merged AS {sql.build_upsert_sql(sql.KEYED_READINGS)},
    touched AS (
        SELECT DISTINCT city_name, {sql.DAY} AS day
        FROM merged SEMI JOIN parsed_readings USING (latitude, longitude, dt))
    SELECT city_name, day,
        CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'refreshed' END AS change,
        n.* EXCLUDE (city_name, day)
    FROM touched
    LEFT JOIN {sql.build_daily_summary_sql("observations")} o USING (city_name, day)
    LEFT JOIN {sql.build_daily_summary_sql("merged")} n USING (city_name, day)
    WHERE o.day IS NOT NULL OR n.day IS NOT NULL"""


def daily_summary_unit_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means from the responses, converting temperatures only for runs that requested kelvin.

    Each reading uses the units of the last run that delivered it. Runs with unknown units default to kelvin.
    """
    return compute_unit_aware_daily_means(
        read_responses(spark, data_dir), read_runs(spark, data_dir)
    )


DAILY_SUMMARY_UNIT_AWARE_SQL = f"""
    WITH readings AS (
        SELECT * REPLACE (first_value(city_name) OVER arrivals AS city_name)
        FROM {sql.STORABLE} LEFT JOIN poll_runs USING (run_id)
        WINDOW arrivals AS (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq)
        QUALIFY lead(ingest_seq) OVER arrivals IS NULL)
    SELECT city_name, {sql.DAY} AS day, {sql.MEANS.replace("273.15", "IF(units = 'metric', 0, 273.15)")},
        count(*) AS readings, count(*) FILTER (units = 'metric') AS metric_readings
    FROM readings WHERE {sql.IS_COMPLETE} GROUP BY ALL"""


def daily_summary_unit_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary after converting readings stored in Celsius to kelvin.

    Use this for historical data whose run metadata is gone. It converts the readings counted by ``celsius_days``.
    """
    return compute_daily_means(restore_kelvin(read_observations(spark, data_dir)))


_IN_KELVIN = ", ".join(
    f"{name} + IF({sql.IS_CELSIUS}, 273.15, 0) AS {name}" for name in TEMPERATURES
)
DAILY_SUMMARY_UNIT_REPAIRED_SQL = f"""
    WITH repaired AS (SELECT * REPLACE ({_IN_KELVIN}) FROM observations) FROM {sql.build_daily_summary_sql("repaired")}"""


def daily_summary_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means by local calendar day.

    In time zones with large offsets, the UTC day boundary splits the local day. This query derives each reading's
    date from its own ``timezone`` offset.
    """
    return compute_local_daily_means(read_observations(spark, data_dir))


DAILY_SUMMARY_LOCAL_DAY_SQL = f"""
    SELECT city_name, CAST(make_timestamp((dt + timezone) * 1000000) AS DATE) AS local_day, count(*) AS readings,
        {sql.MEANS}
    FROM observations WHERE {sql.IS_COMPLETE} GROUP BY ALL"""


def interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine means per city by week, month, quarter and year.

    Weeks start on Monday. ``readings`` and ``days`` indicate the data coverage of each period.
    """
    return compute_period_means(read_observations(spark, data_dir))


INTERVAL_SUMMARY_SQL = f"""
    SELECT city_name, grain, CAST(date_trunc(grain, {sql.DAY}) AS DATE) AS period_start,
        count(*) AS readings, count(DISTINCT {sql.DAY}) AS days, {sql.MEANS}
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM observations WHERE {sql.IS_COMPLETE})
    GROUP BY ALL"""
