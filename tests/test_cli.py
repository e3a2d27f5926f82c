"""End-to-end CLI tests, from command-line arguments to output tables. The access key is a dummy value."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from skyledger.cli import main, options
from skyledger.jobs.poll import NOTIFICATIONS
from skyledger.plans.catalog import get_reference_sql
from skyledger.schema import RESPONSE_SCHEMA
from skyledger.sources.layouts import OBSERVATIONS, SUMMARY
from skyledger.sources.service import ServiceResponse, Client
from skyledger.streaming.events import EPISODES, PRESSURE_ALERTS
from skyledger.streaming.monitors import FAILURE_WINDOWS, LATEST_READINGS
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_document, make_observation, make_reading, make_response


@pytest.fixture
def command(spark, small_data, tmp_path):
    """Return a CLI runner that expands IN/ to the input data directory and OUT/ to the test's temp directory."""

    def run(command_line):
        main(
            [
                arg.replace("IN/", f"{small_data}/").replace("OUT/", f"{tmp_path}/")
                for arg in command_line.split()
            ]
        )

    return run


def test_repair_and_maintenance_commands(command, table, tmp_path):
    observation_rows = [make_observation(dt=0), make_observation()]
    response_rows = [make_response(1, make_document(dt=9))]
    reading_rows = [make_reading(1, dt=5)]
    odd_tables.write(
        tmp_path,
        {
            "observations": observation_rows,
            "poll_responses": response_rows,
            "parsed_readings": reading_rows,
        },
    )
    history_arg = "--history OUT/observations.parquet"
    readings_arg = "--readings OUT/parsed_readings.parquet"
    responses_arg = "--responses OUT/poll_responses.parquet"
    table_args = "--observations OUT/o --summary OUT/s"
    command(f"load {history_arg} --observations OUT/o")
    command(f"ingest {responses_arg} --observations OUT/o")
    command(f"retract --run-ids 1 {responses_arg} {history_arg} {table_args}")
    command(f"upsert {readings_arg} {table_args}")
    assert table("s", SUMMARY).partitions() == [0]
    command("compact --folder OUT/o --kind observations")
    command(f"retire --observations OUT/o --archived OUT/old {readings_arg}")
    assert_same_rows(table("old", OBSERVATIONS).read().select("dt"), [(0,), (5,)])
    command(f"versions {history_arg} {readings_arg} --versions OUT/v")
    command("as-of --versions OUT/v --summary OUT/then --batch 1")
    command(
        f"consolidate {history_arg} {responses_arg} {readings_arg} --runs OUT/poll_runs.parquet --output OUT/all"
    )
    assert (
        table("then", SUMMARY).read().count(),
        table("all", OBSERVATIONS).read().count(),
    ) == (2, 4)


@pytest.mark.parametrize(
    ("job", "layout", "query"),
    [
        ("watch --table latest-readings", LATEST_READINGS, "stream_current_conditions"),
        ("watch --table rain-episodes", EPISODES, "stream_rain_episodes"),
        (
            "watch --table pressure-falls",
            PRESSURE_ALERTS,
            "stream_pressure_drop_alerts",
        ),
    ],
)
def test_landed_readings_populate_streaming_tables(
    command, small_data, table, job, layout, query
):
    command("land --readings IN/parsed_readings.parquet --landing OUT/landing")
    command(f"{job} --landing OUT/landing --output OUT/live --checkpoint OUT/progress")
    assert_matches_sql(
        table("live", layout).read(), get_reference_sql(query), small_data
    )


def test_query_reads_table_written_by_jobs(spark, command, table, tmp_path):
    command("upsert --readings IN/parsed_readings.parquet --observations OUT/all")
    command(
        "validate --observations OUT/all --clean OUT/observations.parquet --quarantine OUT/impossible"
    )
    command("query --name enrich_observations --data OUT/ --output OUT/result")
    valid_count = (
        table("all", OBSERVATIONS).read().count()
        - table("impossible", OBSERVATIONS).read().count()
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == valid_count > 0


def test_run_reports_every_failure_when_all_requests_fail(command, table, monkeypatch):
    monkeypatch.setenv("SKYLEDGER_ACCESS_KEY", "made-up")
    # The URL scheme is unsupported, so requests fail without any network access.
    common_args = "--endpoint offline://weather.invalid --landing OUT/landing --notifications OUT/failed"
    command(f"poll {common_args}")
    command(
        f"run {common_args} --observations OUT/o --summary OUT/s --attempts 2 --pause 0"
    )
    failure_counts_df = (
        table("failed", NOTIFICATIONS)
        .read()
        .groupBy("run_id", "attempts", "outcome")
        .count()
    )
    assert sorted(map(tuple, failure_counts_df.collect())) == [
        (1, 1, "gave_up", 20),
        (2, 2, "gave_up", 20),
    ]


def test_void_run_exits_with_error(command, table, monkeypatch):
    monkeypatch.setenv("SKYLEDGER_ACCESS_KEY", "made-up")
    monkeypatch.setattr(
        options,
        "Client",
        partial(Client, service=lambda request: ServiceResponse(200, "{}")),
    )
    with pytest.raises(
        SystemExit, match="run 1 was not stored because of 20 malformed"
    ):
        command(
            "run --endpoint offline://weather.invalid --landing OUT/landing --observations OUT/o --summary OUT/s"
        )
    assert table("o", OBSERVATIONS).read().isEmpty()


def test_superseded_lists_only_replaced_directories(command, table, capsys):
    command_line = "summarize --observations IN/observations.parquet --summary OUT/s --days-per-folder 500"
    command(command_line)
    previous_dirs = {
        Path(uri.removeprefix("file://")).parent
        for uri in table("s", SUMMARY).read().inputFiles()
    }
    command(command_line)
    command("superseded --folder OUT/s")
    assert set(map(Path, capsys.readouterr().out.split())) == previous_dirs


def test_missing_source_path_does_not_overwrite_summary(command, table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        command("summarize --observations OUT/typo --summary OUT/s")
    assert table("s", SUMMARY).version() == 0


def test_missing_access_key_error_names_env_var(command, monkeypatch):
    monkeypatch.delenv("SKYLEDGER_ACCESS_KEY", raising=False)
    with pytest.raises(SystemExit, match="SKYLEDGER_ACCESS_KEY"):
        command("poll --endpoint offline://weather.invalid --landing OUT/landing")
