"""CLI option definitions and helpers that resolve them to tables and clients."""

import os
from argparse import Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.poll import TEMP_UNIT
from skyledger.plans.catalog import QUERIES
from skyledger.schema import LOCATION_SCHEMA, READING_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.database import DatabaseTable, configured_database
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.inputs import read_folder, read_parquet
from skyledger.sources.layouts import (
    KEYLESS_READINGS,
    OBSERVATIONS,
    REJECTED_RESPONSES,
    TableLayout,
    Table,
)
from skyledger.sources.locations import default_locations
from skyledger.sources.service import ACCESS_KEY_VARIABLE, Client
from skyledger.streaming import events, monitors
from skyledger.streaming.ingest import FEED

_DATABASE_PREFIX = "db:"

# Live table name -> (input schema, streaming job, output layout, state layout).
LIVE_TABLES = {
    "fetch-failures": (
        RESPONSE_SCHEMA,
        monitors.track_fetch_failures,
        monitors.FAILURE_WINDOWS,
        None,
    ),
    "latest-readings": (
        READING_SCHEMA,
        monitors.track_latest_readings,
        monitors.LATEST_READINGS,
        None,
    ),
    "pressure-falls": (
        READING_SCHEMA,
        events.track_pressure_falls,
        events.PRESSURE_ALERTS,
        events.PRESSURES,
    ),
    "rain-episodes": (
        READING_SCHEMA,
        events.track_rain_episodes,
        events.EPISODES,
        events.WET_KEYS,
    ),
}

# Tables that accumulate files with every load.
GROWING_TABLES = {
    "feed": FEED,
    "keyless": KEYLESS_READINGS,
    "observations": OBSERVATIONS,
    "quarantine": REJECTED_RESPONSES,
}

# Defaults are shown in parentheses and applied by the jobs themselves.
OPTIONS = {
    "archive": {"help": "folder of JSON lines"},
    "attempts": {"help": "tries per request after passing faults (1)", "type": int},
    "archived": {"help": "folder for the observations of old months"},
    "as-received": {
        "help": "store temperatures without converting them",
        "action": "store_true",
    },
    "batch": {"help": "the last batch that the summary includes (none)", "type": int},
    "checkpoint": {"help": "folder for the stream's progress"},
    "clean": {"help": "TABLE for the rows that break no rule"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "days-per-folder": {
        "help": "days that a new table files together; raise it for few places (1)",
        "type": int,
    },
    "endpoint": {"help": "address of the current-weather service"},
    "every": {
        "help": "keep running, and look for deliveries after so many seconds",
        "type": int,
    },
    "file-mb": {"help": "size of the merged files (128)", "type": int, "default": 128},
    "folder": {"help": "folder of a table that the jobs keep"},
    "history": {"help": "TABLE or Parquet files with one row per position and time"},
    "keyless": {"help": "folder for the flat readings that lack a position or time"},
    "kind": {"help": "what the table holds", "choices": GROWING_TABLES},
    "landing": {"help": "folder of numbered deliveries"},
    "ledger": {"help": "TABLE of finished runs, of the same kind as the observations"},
    "locations": {"help": "Parquet files of places to poll (twenty financial centres)"},
    "max-runs": {"help": "stop after this many runs", "type": int},
    "months": {"help": "months before the newest that stay current (3)", "type": int},
    "name": {"help": "one of the queries below", "choices": QUERIES, "metavar": "NAME"},
    "notifications": {"help": "folder for the requests given up or refused"},
    "observations": {"help": "TABLE of observations"},
    "on-malformed": {
        "help": "what a malformed document costs (void_run)",
        "choices": ("void_run", "quarantine"),
    },
    "output": {"help": "folder to write to"},
    "pause": {"help": "seconds between tries (10)", "type": float},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "readings": {"help": "Parquet files of flat readings"},
    "responses": {"help": "Parquet files of responses, such as a landing folder"},
    "run-ids": {
        "help": "all runs to take out, earlier retractions included",
        "type": int,
        "nargs": "+",
    },
    "runs": {
        "help": "Parquet files of runs and their units; a poll records them (in LANDING-runs)"
    },
    "summary": {"help": "TABLE of daily means"},
    "table": {
        "help": "fetch-failures reads responses, the others flat readings",
        "choices": LIVE_TABLES,
    },
    "tasks": {"help": "tasks that send requests (4)", "type": int},
    "temp-unit": {
        "help": "unit of the stored temperatures (kelvin)",
        "choices": ("kelvin", "celsius"),
    },
    "threads": {"help": "requests under way in each task (4)", "type": int},
    "timeout": {"help": "seconds allowed per request (30)", "type": float},
    "units": {"help": "units to ask the service for (standard)", "choices": TEMP_UNIT},
    "unreadable": {"help": "folder for damaged archive lines"},
    "versions": {"help": "folder for the versions of the summary"},
}


def _require_env_var(name: str) -> str:
    if name not in os.environ:
        raise SystemExit(f"skyledger: the environment variable {name} is not set")
    return os.environ[name]


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a single command invocation."""

    spark: SparkSession
    args: Namespace

    def given(self, *options: str) -> dict:
        """Return the requested options as kwargs, omitting unset ones so the job's defaults apply."""
        return {
            option: value
            for option in options
            if (value := getattr(self.args, option, None)) is not None
        }

    def folder_table(self, path: str | None, layout: TableLayout) -> FolderTable | None:
        """Return the folder table at ``path``, or None if the option was omitted."""
        if not path:
            return None
        if self.in_database(path):
            raise SystemExit(
                f"skyledger: this command needs a folder in place of {path}"
            )
        return FolderTable(self.spark, path, layout, self.args.days_per_folder or 1)

    def table(self, name: str, layout: TableLayout) -> Table:
        """Resolve ``name`` to a folder table or a database table."""
        if not self.in_database(name):
            return self.folder_table(name, layout)
        if not (database := configured_database(self.spark)):
            raise SystemExit(
                "skyledger: the environment variable SKYLEDGER_JDBC_URL is not set"
            )
        return DatabaseTable(database, name.removeprefix(_DATABASE_PREFIX), layout)

    def prepared_table(self, name: str, layout: TableLayout) -> Table:
        """Return a table that a job can read before writing. For a database table, create it or add missing columns."""
        table = self.table(name, layout)
        return table.prepared() if isinstance(table, DatabaseTable) else table

    def in_database(self, name: str) -> bool:
        """Return whether ``name`` refers to a database table."""
        return name.startswith(_DATABASE_PREFIX)

    def rows(self, name: str, layout: TableLayout) -> DataFrame:
        """Read a table or plain Parquet files. The source must exist."""
        if self.in_database(name):
            return self.table(name, layout).read()
        return read_folder(self.spark, name, layout)

    def locations(self) -> DataFrame:
        """Load the locations to poll, falling back to the defaults."""
        if self.args.locations:
            return read_parquet(self.spark, self.args.locations, LOCATION_SCHEMA)
        return default_locations(self.spark)

    def client(self) -> Client:
        """Build the weather API client."""
        client_kwargs = self.given(
            "units", "timeout", "tasks", "threads", "attempts", "pause"
        )
        return Client(
            self.args.endpoint, _require_env_var(ACCESS_KEY_VARIABLE), **client_kwargs
        )
