"""Queries that ingest API responses and flat readings into the observation table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.catch_up import LEDGER, catch_up
from skyledger.jobs.ingest import (
    UNREADABLE_LINES,
    backfill,
    ingest_readings,
    ingest_responses,
)
from skyledger.operators.responses import (
    classify_responses,
    flatten,
    get_rejected_responses,
)
from skyledger.operators.upsert import deduplicate_batches
from skyledger.plans import sql
from skyledger.plans.workspace import Workspace
from skyledger.reports.changes import preview_upsert, build_revision_history
from skyledger.schema import FIELDS_BY_NAME, UPDATABLE_COLUMNS
from skyledger.sources.archive import write_archive
from skyledger.sources.inputs import (
    read_observations,
    read_readings,
    read_raw_responses,
    read_responses,
    read_runs,
)
from skyledger.sources.layouts import KEYLESS_READINGS, OBSERVATIONS


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected responses with the rejection reason and any error message.

    See :mod:`skyledger.operators.responses` for the reasons. Access keys in error messages are masked.
    """
    rejected = get_rejected_responses(
        classify_responses(read_responses(spark, data_dir))
    )
    return rejected.select("ingest_seq", "run_id", "place_id", "reason", "detail")


RESPONSE_REJECTS_SQL = f"""
    SELECT ingest_seq, run_id, place_id, reason, {sql.MASKED_ERROR} AS detail
    FROM {sql.CLASSIFIED} WHERE reason IS NOT NULL"""


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each well-formed response into 31 typed columns.

    ``schema.FIELDS`` defines each column's source path and its default for a missing key. JSON nulls are preserved,
    and responses without coordinates or a timestamp are retained.
    """
    return flatten(read_responses(spark, data_dir))


FLATTEN_RESPONSES_SQL = (
    f"SELECT ingest_seq, {', '.join(FIELDS_BY_NAME)} FROM {sql.WELL_FORMED}"
)


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses, rejecting any run that contains a malformed document, and return the observations.

    Failed fetches and responses with a missing key are quarantined individually. The rest are upserted unmodified
    in arrival order, regardless of age, so the job is idempotent.
    """
    workspace = Workspace(spark, data_dir)
    observations = workspace.copy_observations()
    ingest_responses(
        read_responses(spark, data_dir), observations, workspace.quarantine, "void_run"
    )
    return observations.read()


INGEST_POLLS_SQL = f"FROM {sql.build_upsert_sql(sql.STORABLE_FROM_VALID_RUNS)}"


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses, quarantining malformed documents individually, and return the observations.

    Each rejected response is written to the quarantine table once, with its rejection reason and body.
    """
    workspace = Workspace(spark, data_dir)
    observations = workspace.copy_observations()
    ingest_responses(
        read_responses(spark, data_dir),
        observations,
        workspace.quarantine,
        "quarantine",
    )
    return observations.read()


INGEST_WITH_QUARANTINE_SQL = f"FROM {sql.build_upsert_sql(sql.STORABLE)}"


def scheduled_runs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the runs, resume using the ledger as a checkpoint, and return the final ledger.

    Each run that was scheduled or has responses is ``loaded``, ``void`` or ``empty``. A loaded run's keys count as
    inserted if they appear in neither the table nor an earlier loaded run, and as matched otherwise.
    """
    workspace = Workspace(spark, data_dir)
    runs = read_runs(spark, data_dir)
    responses = read_responses(spark, data_dir)
    observations = workspace.copy_observations()
    ledger = workspace.table("ledger", LEDGER)
    for max_runs in (runs.count() // 2, None):
        catch_up(
            runs,
            responses,
            observations,
            workspace.summary,
            ledger,
            workspace.quarantine,
            max_runs,
        )
    return ledger.read()


SCHEDULED_RUNS_RESUME_SQL = f"""
    WITH outcomes AS (
        SELECT run_id, IF(bool_or(reason = 'malformed'), 'void', 'loaded') AS status,
            count(*) AS responses, count(failure) AS failed_fetches
        FROM {sql.CLASSIFIED} GROUP BY run_id),
    delivered AS (
        SELECT run_id, known IS NULL AND run_id = min(run_id) OVER (PARTITION BY latitude, longitude, dt) AS is_new
        FROM (SELECT DISTINCT run_id, latitude, longitude, dt FROM {sql.STORABLE_FROM_VALID_RUNS})
        LEFT JOIN (SELECT latitude, longitude, dt, true AS known FROM observations) USING (latitude, longitude, dt)),
    counts AS (
        SELECT run_id, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS found
        FROM delivered GROUP BY run_id)
    SELECT run_id, coalesce(status, 'empty') AS status, coalesce(responses, 0) AS responses,
        coalesce(failed_fetches, 0) AS failed_fetches, coalesce(inserted, 0) AS keys_inserted,
        coalesce(found, 0) AS keys_matched
    FROM poll_runs FULL JOIN (FROM outcomes LEFT JOIN counts USING (run_id)) USING (run_id)"""


def backfill_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses as JSON Lines, then rebuild the observation table from the archive alone.

    This exercises disaster recovery. Corrupt lines and rejected responses are quarantined individually.
    """
    workspace = Workspace(spark, data_dir)
    archive_path = f"{workspace.folder}/archive"
    observations = workspace.table("observations", OBSERVATIONS)
    write_archive(read_raw_responses(spark, data_dir), archive_path)
    backfill(
        spark,
        archive_path,
        observations,
        workspace.quarantine,
        workspace.table("unreadable", UNREADABLE_LINES),
    )
    return observations.read()


BACKFILL_FROM_JSON_FILES_SQL = (
    f"FROM {sql.build_upsert_sql(sql.STORABLE, '(FROM observations LIMIT 0)')}"
)


def collapse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch of flat readings by key, keeping the latest values and the first city name.

    A set-based merge requires one row per key. Exact duplicate rows count once towards the key's ``deliveries``.
    """
    return deduplicate_batches(read_readings(spark, data_dir))


COLLAPSE_BATCH_SQL = f"""
    SELECT batch_id, latitude, longitude, first_value(city_name) OVER arrivals AS city_name, dt, {", ".join(UPDATABLE_COLUMNS)},
        ingest_seq AS last_seq, count(*) OVER arrivals AS deliveries
    FROM {sql.KEYED_READINGS} WINDOW arrivals AS (PARTITION BY batch_id, latitude, longitude, dt ORDER BY ingest_seq)
    QUALIFY lead(ingest_seq) OVER arrivals IS NULL"""


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all flat readings into the file-based observation table and return its contents.

    Readings without coordinates or a timestamp are reported and quarantined. The write is atomic.
    """
    workspace = Workspace(spark, data_dir)
    observations = workspace.copy_observations()
    ingest_readings(
        read_readings(spark, data_dir),
        observations,
        workspace.table("keyless", KEYLESS_READINGS),
    )
    return observations.read()


UPSERT_OBSERVATIONS_SQL = f"FROM {sql.build_upsert_sql(sql.KEYED_READINGS)}"


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-key changes from upserting the flat readings, without writing anything.

    Use this before applying a batch to detect values it would set to null or city name changes that would be ignored.
    """
    return preview_upsert(
        read_readings(spark, data_dir), read_observations(spark, data_dir)
    )


MERGE_CHANGE_FEED_SQL = f"""
    WITH compared AS (
        SELECT latitude, longitude, dt, o.dt IS NOT NULL AS known, r.city_name IS DISTINCT FROM o.city_name AS renamed,
            {sql.join_matching_names({name: f"r.{name} IS DISTINCT FROM o.{name}" for name in UPDATABLE_COLUMNS})} AS differing,
            {" + ".join(f"CAST(r.{name} IS NULL AND o.{name} IS NOT NULL AS INTEGER)" for name in UPDATABLE_COLUMNS)} AS erased
        FROM (FROM {sql.KEYED_READINGS}
            QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY latitude, longitude, dt)) r
        LEFT JOIN observations o USING (latitude, longitude, dt))
    SELECT latitude, longitude, dt,
        CASE WHEN NOT known THEN 'insert' WHEN differing != '' THEN 'update' ELSE 'unchanged' END AS action,
        IF(known, differing, '') AS changed_columns, erased AS values_erased, known AND renamed AS name_ignored
    FROM compared"""


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each flat reading with its validity interval (SCD Type 2).

    The upsert keeps only the latest version; this includes superseded ones. A record that is identical to the
    previous one, or differs only in city name, does not create a new version.
    """
    return build_revision_history(read_readings(spark, data_dir))


READING_REVISION_HISTORY_SQL = f"""
    WITH starts AS (
        SELECT *, row_number() OVER arrivals AS arrival, count(*) OVER (PARTITION BY latitude, longitude, dt) AS total
        FROM {sql.KEYED_READINGS} WINDOW arrivals AS (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq)
        QUALIFY arrival = 1 OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER arrivals" for name in UPDATABLE_COLUMNS)})
    SELECT latitude, longitude, dt, CAST(row_number() OVER versions AS INTEGER) AS version, ingest_seq AS from_seq,
        received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
        lead(arrival) OVER versions IS NULL AS is_current,
        coalesce(lead(arrival) OVER versions, total + 1) - arrival AS deliveries, temp, humidity, visibility
    FROM starts WINDOW versions AS (PARTITION BY latitude, longitude, dt ORDER BY ingest_seq)"""
