"""Ingest API responses and flat readings into the observation table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.quality import has_key
from skyledger.operators.responses import (
    classify_responses,
    get_rejected_responses,
    count_run_outcomes,
)
from skyledger.operators.skew import broadcast_if_small
from skyledger.schema import RESPONSE_SCHEMA, STORED_COLUMN_NAMES, STRING, struct_of
from skyledger.session import cached, materialize
from skyledger.sources.archive import read_archive
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import TableLayout, Table

log = logging.getLogger(__name__)

OnMalformed = Literal["void_run", "quarantine"]

UNREADABLE_LINES = TableLayout(
    struct_of(file=STRING, unreadable_line=STRING), ["file", "unreadable_line"]
)


class ClassifiedResponses(NamedTuple):
    """The valid readings to store, and one row per run with its outcome counts and ``status``."""

    readings: DataFrame
    runs: DataFrame


@contextmanager
def triage(
    responses: DataFrame, quarantine: FolderTable | None, on_malformed: OnMalformed
) -> Iterator[ClassifiedResponses]:
    """Parse responses once, log and quarantine the rejected ones, and yield the valid readings and run outcomes.

    A malformed document may indicate an upstream format change. ``void_run`` discards its entire run, while
    ``quarantine`` rejects only the malformed row.
    """
    if on_malformed not in ("void_run", "quarantine"):
        raise ValueError(
            f"on_malformed must be 'void_run' or 'quarantine', not {on_malformed!r}"
        )
    is_rejected = F.col("reason").isNotNull()
    # Response bodies dominate the data size, so keep them only for quarantined rows.
    classified = classify_responses(responses, STORED_COLUMN_NAMES).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    with cached(
        classified.selectExpr(
            *RESPONSE_SCHEMA.names, "failure", "reason", *STORED_COLUMN_NAMES
        )
    ) as parsed:
        is_void = (F.col("malformed") > 0) & (on_malformed == "void_run")
        runs = materialize(
            count_run_outcomes(parsed).withColumn(
                "status", F.when(is_void, "void").otherwise("loaded")
            )
        )
        void_run_count = _log_runs(runs)
        if quarantine:
            quarantine.append_new(get_rejected_responses(parsed))
        readings = parsed.filter(~is_rejected).selectExpr(
            "ingest_seq", "run_id", "fetched_at", *STORED_COLUMN_NAMES
        )
        if void_run_count:
            void_run_ids = broadcast_if_small(
                runs.filter(is_void).select("run_id"), count=void_run_count
            )
            readings = readings.join(void_run_ids, "run_id", "left_anti")
        yield ClassifiedResponses(readings, runs)


def _log_runs(runs: DataFrame) -> int:
    """Log each run's outcome and return the number of void runs. Warn if a run is void or all its fetches failed."""
    void_run_count = 0
    for run in runs.sortWithinPartitions("run_id").toLocalIterator():
        void_run_count += run.status == "void"
        log.log(
            (
                logging.WARNING
                if run.status == "void" or run.failed_fetches == run.responses
                else logging.INFO
            ),
            "run %(run_id)d is %(status)s: %(responses)d responses, %(failed_fetches)d failed fetches, "
            "%(malformed)d malformed, %(null_keys)d without a key",
            run.asDict(),
        )
    return void_run_count


def ingest_responses(
    responses: DataFrame,
    observations: Table,
    quarantine: FolderTable | None = None,
    on_malformed: OnMalformed = "void_run",
) -> DataFrame:
    """Atomically upsert the readings in ``responses`` and return the outcome of each run.

    Idempotent: rerunning with the same responses leaves both the table and the quarantine unchanged.
    """
    with triage(responses, quarantine, on_malformed) as classified:
        observations.upsert(classified.readings, "ingest_seq")
        return classified.runs


def quarantine_keyless_readings(
    readings: DataFrame, quarantine: FolderTable | None = None
) -> DataFrame:
    """Log and quarantine flat readings with a missing key, and return the remaining readings."""
    keyless = readings.filter(~has_key())
    if keyless_count := (
        quarantine.append_new(keyless) if quarantine else keyless.count()
    ):
        log.warning(
            "%d readings lack a key; with their copies, %d delivered rows lack a position or a time and are left out",
            keyless.select("ingest_seq").distinct().count(),
            keyless_count,
        )
    return readings.filter(has_key())


def ingest_readings(
    readings: DataFrame, observations: Table, quarantine: FolderTable | None = None
) -> list[int]:
    """Atomically upsert flat readings in ``ingest_seq`` order and return the affected days."""
    return observations.upsert(
        quarantine_keyless_readings(readings, quarantine), "ingest_seq"
    )


def backfill(
    spark: SparkSession,
    archive_path: str,
    observations: Table,
    quarantine: FolderTable,
    unreadable_table: FolderTable,
) -> None:
    """Load an archive of raw responses, quarantining corrupt lines and rejected responses without voiding runs."""
    is_corrupt = F.col("unreadable_line").isNotNull()
    with cached(read_archive(spark, archive_path)) as lines:
        unreadable_table.append_new(lines.filter(is_corrupt))
        ingest_responses(
            lines.filter(~is_corrupt), observations, quarantine, "quarantine"
        )
