"""CLI commands. Each opens the tables specified by its options and passes them to a job."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from skyledger.cli.options import GROWING_TABLES, LIVE_TABLES, Invocation
from skyledger.jobs.catch_up import LEDGER, catch_up
from skyledger.jobs.consolidate import CONSOLIDATED, consolidate
from skyledger.jobs.ingest import (
    UNREADABLE_LINES,
    backfill,
    ingest_readings,
    ingest_responses,
)
from skyledger.jobs.poll import NOTIFICATIONS, poll, poll_and_summarize
from skyledger.jobs.retract import retract
from skyledger.jobs.summarize import rebuild_summary, refresh_days
from skyledger.jobs.tiers import TieredObservations
from skyledger.jobs.traced import (
    FINISHED_RUNS,
    TRACED_OBSERVATIONS,
    TRACED_SUMMARY,
    catch_up_traced,
)
from skyledger.jobs.validate import IMPOSSIBLE_OBSERVATIONS, split_by_rules
from skyledger.plans.catalog import QUERIES
from skyledger.reports.versions import (
    SUMMARY_VERSIONS,
    get_summary_as_of,
    build_summary_versions,
)
from skyledger.schema import READING_SCHEMA, RESPONSE_SCHEMA, RUN_SCHEMA
from skyledger.sources.archive import write_archive
from skyledger.sources.export import write_export
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.inputs import read_parquet, read_response_files
from skyledger.sources.landing import Landing
from skyledger.sources.layouts import (
    KEYLESS_READINGS,
    OBSERVATIONS,
    REJECTED_RESPONSES,
    SUMMARY,
    Table,
)
from skyledger.streaming.ingest import (
    FEED,
    feed_new_readings,
    keep_current_in_any_order,
    keep_summary_current,
)
from skyledger.streaming.runner import drain

Action = Callable[[Invocation], None]


class Command(NamedTuple):
    """A command's handler and the names of its required and optional arguments."""

    action: Action
    required: Sequence[str]
    optional: Sequence[str]


COMMANDS: dict[str, Command] = {}

_POLL_OPTIONS = [
    "locations",
    "notifications",
    "runs",
    "units",
    "timeout",
    "tasks",
    "threads",
    "attempts",
    "pause",
]


def _register_command(
    name: str, required: Sequence[str], optional: Sequence[str] = ()
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = Command(action, required, optional)
        return action

    return register


@_register_command(
    "run",
    ["endpoint", "landing", "observations", "summary"],
    [
        "quarantine",
        "on-malformed",
        "temp-unit",
        "as-received",
        *_POLL_OPTIONS,
        "days-per-folder",
    ],
)
def _run(call: Invocation) -> None:
    """Poll the weather API, ingest the responses and rebuild the summary.

    Exits with a non-zero status if a malformed document voided the run, so the scheduler detects the failure.
    """
    runs_df = poll_and_summarize(
        call.locations(),
        call.client(),
        call.args.landing,
        call.table(call.args.observations, OBSERVATIONS),
        call.table(call.args.summary, SUMMARY),
        call.folder_table(call.args.quarantine, REJECTED_RESPONSES),
        call.folder_table(call.args.notifications, NOTIFICATIONS),
        **call.given("on_malformed", "temp_unit", "as_received", "runs"),
    )
    if void_run := runs_df.filter("status = 'void'").first():
        raise SystemExit(
            f"skyledger: run {void_run.run_id} was not stored because of {void_run.malformed} malformed documents"
        )


@_register_command("poll", ["endpoint", "landing"], [*_POLL_OPTIONS, "days-per-folder"])
def _poll(call: Invocation) -> None:
    """Poll the weather API and write the responses to the landing folder as the next run."""
    notifications_table = call.folder_table(call.args.notifications, NOTIFICATIONS)
    poll(
        call.locations(),
        call.client(),
        call.args.landing,
        notifications_table,
        call.args.runs,
    )


@_register_command(
    "ingest",
    ["responses", "observations"],
    ["summary", "quarantine", "on-malformed", "temp-unit", "days-per-folder"],
)
def _ingest(call: Invocation) -> None:
    """Upsert responses into the observations table, and rebuild the summary if --summary is set."""
    responses_df = read_response_files(call.spark, call.args.responses)
    observations_table = call.table(call.args.observations, OBSERVATIONS)
    quarantine_table = call.folder_table(call.args.quarantine, REJECTED_RESPONSES)
    ingest_responses(
        responses_df, observations_table, quarantine_table, **call.given("on_malformed")
    )
    if call.args.summary:
        rebuild_summary(
            observations_table.read(),
            call.table(call.args.summary, SUMMARY),
            **call.given("temp_unit"),
        )


@_register_command(
    "summarize", ["observations", "summary"], ["temp-unit", "days-per-folder"]
)
def _summarize(call: Invocation) -> None:
    """Overwrite the summary with the daily means of all observations."""
    observations_df = call.rows(call.args.observations, OBSERVATIONS)
    rebuild_summary(
        observations_df,
        call.table(call.args.summary, SUMMARY),
        **call.given("temp_unit"),
    )


@_register_command("load", ["history", "observations"], ["days-per-folder"])
def _load(call: Invocation) -> None:
    """Overwrite the observations table with historical data."""
    call.table(call.args.observations, OBSERVATIONS).load(
        call.rows(call.args.history, OBSERVATIONS)
    )


@_register_command(
    "upsert",
    ["readings", "observations"],
    ["summary", "quarantine", "temp-unit", "days-per-folder"],
)
def _upsert(call: Invocation) -> None:
    """Upsert flat readings into the observations table, and refresh the affected days if --summary is set."""
    readings_df = read_parquet(call.spark, call.args.readings, READING_SCHEMA)
    observations_table = call.table(call.args.observations, OBSERVATIONS)
    affected_days = ingest_readings(
        readings_df,
        observations_table,
        call.folder_table(call.args.quarantine, KEYLESS_READINGS),
    )
    if call.args.summary:
        refresh_days(
            observations_table,
            call.table(call.args.summary, SUMMARY),
            affected_days,
            **call.given("temp_unit"),
        )


@_register_command(
    "catch-up",
    ["responses", "observations", "summary", "ledger"],
    ["runs", "quarantine", "max-runs", "temp-unit", "days-per-folder"],
)
def _catch_up(call: Invocation) -> None:
    """Load the runs that are not yet recorded in the ledger.

    Database tables get row-level run lineage columns, and their ledger records only runs that have responses.
    """
    responses_df = read_response_files(call.spark, call.args.responses)
    quarantine_table = call.folder_table(call.args.quarantine, REJECTED_RESPONSES)
    job_kwargs = call.given("max_runs", "temp_unit")
    if call.in_database(call.args.observations):
        ledger_table = call.prepared_table(call.args.ledger, FINISHED_RUNS)
        catch_up_traced(
            responses_df,
            *_get_lineage_tables(call),
            ledger_table,
            quarantine_table,
            **job_kwargs,
        )
    else:
        runs_df = (
            read_parquet(call.spark, call.args.runs, RUN_SCHEMA)
            if call.args.runs
            else responses_df.limit(0)
        )
        tables = call.folder_table(call.args.observations, OBSERVATIONS), call.table(
            call.args.summary, SUMMARY
        )
        catch_up(
            runs_df,
            responses_df,
            *tables,
            call.folder_table(call.args.ledger, LEDGER),
            quarantine_table,
            **job_kwargs,
        )


def _get_lineage_tables(call: Invocation) -> tuple[Table, Table]:
    observations_table = call.prepared_table(
        call.args.observations, TRACED_OBSERVATIONS
    )
    return observations_table, call.table(call.args.summary, TRACED_SUMMARY)


@_register_command(
    "stream",
    ["landing", "observations", "summary", "checkpoint"],
    ["quarantine", "temp-unit", "every", "days-per-folder"],
)
def _stream(call: Invocation) -> None:
    """Ingest the responses landed since the checkpoint, refreshing only the affected days."""
    writer = keep_summary_current(
        Landing(call.spark, call.args.landing, RESPONSE_SCHEMA).stream(),
        call.table(call.args.observations, OBSERVATIONS),
        call.table(call.args.summary, SUMMARY),
        call.folder_table(call.args.quarantine, REJECTED_RESPONSES),
        **call.given("temp_unit"),
    )
    drain(writer, call.args.checkpoint, call.args.every)


@_register_command(
    "stream-readings",
    ["landing", "observations", "summary", "checkpoint"],
    ["quarantine", "every", "days-per-folder"],
)
def _stream_readings(call: Invocation) -> None:
    """Ingest landed flat readings, which may arrive out of order, and refresh the affected days."""
    readings_df = Landing(call.spark, call.args.landing, READING_SCHEMA).stream()
    quarantine_table = call.folder_table(call.args.quarantine, KEYLESS_READINGS)
    drain(
        keep_current_in_any_order(
            readings_df, *_get_lineage_tables(call), quarantine_table
        ),
        call.args.checkpoint,
        call.args.every,
    )


@_register_command("land", ["readings", "landing"])
def _land(call: Invocation) -> None:
    """Write flat readings to a landing folder as the next batch."""
    landing = Landing(call.spark, call.args.landing, READING_SCHEMA)
    landing.land(
        read_parquet(call.spark, call.args.readings, READING_SCHEMA),
        landing.next_number(),
    )


@_register_command(
    "feed",
    ["landing", "observations", "output", "checkpoint"],
    ["every", "days-per-folder"],
)
def _feed(call: Invocation) -> None:
    """Deduplicate landed readings and append those missing from the observations table to a feed."""
    writer = feed_new_readings(
        Landing(call.spark, call.args.landing, READING_SCHEMA).stream(),
        call.rows(call.args.observations, OBSERVATIONS),
        call.folder_table(call.args.output, FEED),
    )
    drain(writer, call.args.checkpoint, call.args.every)


@_register_command(
    "watch", ["table", "landing", "output", "checkpoint"], ["every", "days-per-folder"]
)
def _watch(call: Invocation) -> None:
    """Update a live table with the batches landed since the checkpoint."""
    schema, job, layout, state_layout = LIVE_TABLES[call.args.table]
    tables = [call.folder_table(call.args.output, layout)]
    if state_layout:
        tables.append(call.folder_table(f"{call.args.output}/state", state_layout))
    writer = job(Landing(call.spark, call.args.landing, schema).stream(), *tables)
    drain(writer, call.args.checkpoint, call.args.every)


@_register_command("archive", ["responses", "archive"])
def _archive(call: Invocation) -> None:
    """Add responses to a JSON Lines archive."""
    write_archive(
        read_response_files(call.spark, call.args.responses), call.args.archive
    )


@_register_command(
    "backfill",
    ["archive", "observations", "quarantine", "unreadable"],
    ["days-per-folder"],
)
def _backfill(call: Invocation) -> None:
    """Backfill the observations table from a JSON Lines archive."""
    backfill(
        call.spark,
        call.args.archive,
        call.table(call.args.observations, OBSERVATIONS),
        call.folder_table(call.args.quarantine, REJECTED_RESPONSES),
        call.folder_table(call.args.unreadable, UNREADABLE_LINES),
    )


@_register_command(
    "validate", ["observations", "clean", "quarantine"], ["days-per-folder"]
)
def _validate(call: Invocation) -> None:
    """Write valid observations to the clean table and quarantine physically impossible ones."""
    split_by_rules(
        call.rows(call.args.observations, OBSERVATIONS),
        call.table(call.args.clean, OBSERVATIONS),
        call.table(call.args.quarantine, IMPOSSIBLE_OBSERVATIONS),
    )


@_register_command("export", ["summary", "output"])
def _export(call: Invocation) -> None:
    """Export the summary as sorted CSV files in OUTPUT/current."""
    write_export(call.rows(call.args.summary, SUMMARY), call.args.output)


@_register_command(
    "retract",
    ["run-ids", "responses", "observations", "summary"],
    ["history", "temp-unit", "days-per-folder"],
)
def _retract(call: Invocation) -> None:
    """Roll back runs from the observations and summary. Pass --history if the table was loaded from historical data."""
    observations_table = call.folder_table(call.args.observations, OBSERVATIONS)
    retract(
        call.spark.createDataFrame(
            [(run_id,) for run_id in call.args.run_ids], "run_id bigint"
        ),
        read_response_files(call.spark, call.args.responses),
        (
            call.rows(call.args.history, OBSERVATIONS)
            if call.args.history
            else observations_table.read(version=0)
        ),
        observations_table,
        call.table(call.args.summary, SUMMARY),
        **call.given("temp_unit"),
    )


@_register_command(
    "consolidate",
    ["history", "responses", "runs", "readings", "output"],
    ["quarantine", "keyless", "days-per-folder"],
)
def _consolidate(call: Invocation) -> None:
    """Merge historical data, polled responses and flat readings into one table with temperatures in kelvin."""
    consolidate(
        call.rows(call.args.history, OBSERVATIONS),
        read_response_files(call.spark, call.args.responses),
        read_parquet(call.spark, call.args.runs, RUN_SCHEMA),
        read_parquet(call.spark, call.args.readings, READING_SCHEMA),
        call.table(call.args.output, CONSOLIDATED),
        call.folder_table(call.args.quarantine, REJECTED_RESPONSES),
        call.folder_table(call.args.keyless, KEYLESS_READINGS),
    )


@_register_command("versions", ["history", "readings", "versions"], ["days-per-folder"])
def _versions(call: Invocation) -> None:
    """Reconstruct the version of the summary after each batch of flat readings."""
    readings_df = read_parquet(call.spark, call.args.readings, READING_SCHEMA)
    versions_df = build_summary_versions(
        call.rows(call.args.history, OBSERVATIONS), readings_df
    )
    call.folder_table(call.args.versions, SUMMARY_VERSIONS).replace(versions_df)


@_register_command("as-of", ["versions", "summary"], ["batch", "days-per-folder"])
def _as_of(call: Invocation) -> None:
    """Write a snapshot of the summary as of the given batch."""
    versions_df = call.rows(call.args.versions, SUMMARY_VERSIONS)
    call.table(call.args.summary, SUMMARY).replace(
        get_summary_as_of(versions_df, call.args.batch)
    )


@_register_command(
    "retire",
    ["observations", "archived"],
    ["months", "readings", "quarantine", "file-mb", "days-per-folder"],
)
def _retire(call: Invocation) -> None:
    """Move old months to an archive table, upsert any flat readings into the matching tier, and compact small files."""
    tiers = TieredObservations(
        *(
            call.folder_table(path, OBSERVATIONS)
            for path in (call.args.observations, call.args.archived)
        )
    )
    tiers.retire(**call.given("months"))
    if call.args.readings:
        readings_df = read_parquet(call.spark, call.args.readings, READING_SCHEMA)
        tiers.upsert(
            readings_df, call.folder_table(call.args.quarantine, KEYLESS_READINGS)
        )
    tiers.compact(call.args.file_mb << 20)


@_register_command("compact", ["folder", "kind"], ["file-mb"])
def _compact(call: Invocation) -> None:
    """Compact the small files left by incremental loads. Do not run while a job is writing to the table."""
    FolderTable(call.spark, call.args.folder, GROWING_TABLES[call.args.kind]).compact(
        call.args.file_mb << 20
    )


@_register_command("superseded", ["folder"])
def _list_superseded(call: Invocation) -> None:
    """List data folders not referenced by a table's current version. Do not run while a job is writing to the table."""
    # The result does not depend on the table layout.
    for folder in FolderTable(
        call.spark, call.args.folder, OBSERVATIONS
    ).superseded_folders():
        print(folder)


@_register_command("query", ["name", "data"], ["output"])
def _query(call: Invocation) -> None:
    """Run a named query, and show its first rows or write the full result to a new Parquet folder."""
    result_df = QUERIES[call.args.name](call.spark, call.args.data)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show()
