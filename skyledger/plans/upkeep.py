"""Maintenance queries that repair, consolidate, audit, archive and compact the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.consolidate import CONSOLIDATED, consolidate
from skyledger.jobs.retract import retract
from skyledger.jobs.summarize import ingest_and_summarize
from skyledger.jobs.tiers import TieredObservations
from skyledger.operators.series import compute_quantile_boundaries, with_block
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.reports.versions import SUMMARY_VERSIONS, build_summary_versions
from skyledger.schema import (
    DOUBLE,
    FIELDS_BY_NAME,
    REQUIRED_COLUMNS,
    TEMPERATURES,
    UPDATABLE_COLUMNS,
)
from skyledger.sources.inputs import (
    read_observations,
    read_readings,
    read_responses,
    read_runs,
)
from skyledger.sources.layouts import KEYLESS_READINGS, OBSERVATIONS

_LOADS = 2


def retract_runs(
    spark: SparkSession, data_dir: str, run_ids: DataFrame | None = None
) -> DataFrame:
    """Ingest all runs, roll back ``run_ids`` from the observations and summary, and return the changed rows.

    ``run_ids`` defaults to the metric runs, whose Celsius values were stored as kelvin. ``deleted`` rows contain
    the removed values, and ``restored`` rows contain the values now stored.
    """
    workspace = Workspace(spark, data_dir)
    responses = read_responses(spark, data_dir)
    observations = workspace.copy_observations()
    summary = workspace.summary
    ingest_and_summarize(responses, observations, summary)
    if run_ids is None:
        run_ids = read_runs(spark, data_dir).filter(F.col("units") == "metric")
    return retract(
        run_ids, responses, read_observations(spark, data_dir), observations, summary
    )


RETRACT_RUNS_SQL = f"""
    WITH loaded AS {sql.STORABLE_FROM_VALID_RUNS}, earlier AS {sql.build_upsert_sql("loaded")},
    later AS {sql.build_upsert_sql("(FROM loaded ANTI JOIN (FROM poll_runs WHERE units = 'metric') USING (run_id))")}
    SELECT *, 'deleted' AS action FROM earlier ANTI JOIN later USING (latitude, longitude, dt)
    UNION ALL SELECT *, 'restored' FROM (FROM later EXCEPT FROM earlier)"""


def consolidate_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge historical observations, poll responses and parsed readings in arrival order into one table in kelvin.

    ``source`` identifies the origin of each row's values, and ``disputed`` flags conflicts between collectors.
    """
    workspace = Workspace(spark, data_dir)
    inputs = (
        reader(spark, data_dir)
        for reader in (read_observations, read_responses, read_runs, read_readings)
    )
    target = workspace.table("consolidated", CONSOLIDATED)
    consolidate(
        *inputs,
        target,
        workspace.quarantine,
        workspace.table("keyless", KEYLESS_READINGS),
    )
    return target.read()


def _build_mismatch_sql(name: str) -> str:
    if FIELDS_BY_NAME[name].type != DOUBLE:
        return f"p.{name} IS DISTINCT FROM f.{name}"
    poll_expr, feed_expr = (f"nullif({alias}.{name}, 'nan')" for alias in "pf")
    return f"({poll_expr} IS DISTINCT FROM {feed_expr} AND coalesce(abs({poll_expr} - {feed_expr}) > 1e-6, true))"


_IN_KELVIN = ", ".join(
    f"{name} + IF(units = 'metric', 273.15, 0) AS {name}" for name in TEMPERATURES
)
CONSOLIDATE_COLLECTORS_SQL = f"""
    WITH arrivals AS (
        SELECT {sql.STORED_COLUMNS}, source, row_number() OVER (ORDER BY arrived, source DESC, ingest_seq) AS ingest_seq
        FROM (SELECT * REPLACE ({_IN_KELVIN}), 'poll' AS source, fetched_at AS arrived
                FROM {sql.STORABLE} LEFT JOIN poll_runs USING (run_id)
            UNION ALL BY NAME SELECT *, 'feed' AS source, received_at AS arrived FROM {sql.KEYED_READINGS})),
    lasts AS (FROM arrivals QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY latitude, longitude, dt, source))
    SELECT m.*,
        CASE WHEN p.ingest_seq > f.ingest_seq THEN 'poll' ELSE coalesce(f.source, p.source, 'history') END AS source,
        p.source IS NOT NULL AND f.source IS NOT NULL AND ({" OR ".join(map(_build_mismatch_sql, UPDATABLE_COLUMNS))}) AS disputed
    FROM {sql.build_upsert_sql("arrivals")} m
    LEFT JOIN (FROM lasts WHERE source = 'poll') p USING (latitude, longitude, dt)
    LEFT JOIN (FROM lasts WHERE source = 'feed') f USING (latitude, longitude, dt)"""


def summary_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each city-day's summary version history across successive batch upserts of the parsed readings.

    Overwriting the summary discards its previous values; this recovers them for auditing. A new version starts with
    each batch that changes the day's complete rows, and is valid until ``to_batch``.
    """
    versions = Workspace(spark, data_dir).table("versions", SUMMARY_VERSIONS)
    versions.replace(
        build_summary_versions(
            read_observations(spark, data_dir), read_readings(spark, data_dir)
        )
    )
    return versions.read()


SUMMARY_AS_PUBLISHED_SQL = f"""
    WITH deliveries AS (
        SELECT * REPLACE (first_value(city_name) OVER applied AS city_name), {sql.DAY} AS day,
            dense_rank() OVER (ORDER BY batch_id NULLS FIRST) AS step
        FROM (FROM observations UNION ALL BY NAME FROM {sql.KEYED_READINGS})
        WINDOW applied AS (PARTITION BY latitude, longitude, dt ORDER BY batch_id NULLS FIRST, ingest_seq)),
    moments AS (SELECT DISTINCT city_name, day, step AS moment, batch_id AS from_batch FROM deliveries),
    snapshots AS (
        FROM moments JOIN deliveries USING (city_name, day) WHERE step <= moment
        WINDOW newest_first AS (PARTITION BY moment, latitude, longitude, dt ORDER BY step DESC, ingest_seq DESC)
        QUALIFY row_number() OVER newest_first = 1),
    summaries AS (
        SELECT city_name, day, moment, list_sort(list(row({", ".join(REQUIRED_COLUMNS)}))) AS content, count(*) AS readings,
            {sql.MEANS}
        FROM snapshots WHERE {sql.IS_COMPLETE} GROUP BY ALL)
    SELECT city_name, day, CAST(row_number() OVER versions AS INTEGER) AS version, from_batch,
        lead(from_batch) OVER versions AS to_batch, coalesce(readings, 0) AS readings, COLUMNS('^avg_')
    FROM (FROM moments LEFT JOIN summaries USING (city_name, day, moment)
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY city_name, day ORDER BY moment))
    WINDOW versions AS (PARTITION BY city_name, day ORDER BY moment)"""


def archive_and_compact(
    spark: SparkSession, data_dir: str, months: int = 3, file_bytes: int = 128 << 20
) -> DataFrame:
    """Archive old months, upsert the parsed readings into both tiers, compact small files, and return an inventory.

    The current tier retains the latest month and the preceding ``months`` months. The inventory contains reading
    counts per position and month.
    """
    workspace = Workspace(spark, data_dir)
    readings = read_readings(spark, data_dir)
    tiers = TieredObservations(
        workspace.copy_observations(), workspace.table("archive", OBSERVATIONS)
    )
    tiers.retire(months)
    batches = with_block(
        readings,
        "ingest_seq",
        compute_quantile_boundaries(readings, "ingest_seq", _LOADS),
    )
    for batch_index in range(_LOADS):
        tiers.upsert(
            batches.filter(F.col("block") == batch_index),
            workspace.table("keyless", KEYLESS_READINGS),
        )
    tiers.compact(file_bytes)
    return tiers.inventory()


ARCHIVE_AND_COMPACT_SQL = f"""
    SELECT IF(month < (SELECT max({sql.MONTH}) - INTERVAL 3 MONTH FROM observations), 'archive', 'current') AS tier, *
    FROM (SELECT {sql.MONTH} AS month, latitude, longitude, count(*) AS readings,
            count(*) FILTER ({sql.IS_COMPLETE}) AS complete_readings, min(dt) AS first_dt, max(dt) AS last_dt
        FROM {sql.build_upsert_sql(sql.KEYED_READINGS)} GROUP BY ALL)"""
