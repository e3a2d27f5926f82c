"""Roll back bad runs from the observation and summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import day_range_filter
from skyledger.jobs.ingest import triage
from skyledger.jobs.summarize import refresh_days
from skyledger.operators.sieve import KeyPrefilter
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.upsert import merge
from skyledger.schema import KEY, STORED_COLUMN_NAMES
from skyledger.session import materialize
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import Table


def retract(
    run_ids: DataFrame,
    responses: DataFrame,
    history: DataFrame,
    observations: FolderTable,
    summary: Table,
    temp_unit: str = "kelvin",
) -> DataFrame:
    """Roll back both tables as if the runs in ``run_ids`` had never been ingested, and return the changed rows.

    Affected keys are rebuilt from ``history``, the table's initial contents, and the other runs' ``responses``.
    Keys with no remaining source are marked ``deleted``; other changed keys are marked ``restored``. Previously
    retracted runs must be listed again or excluded from ``responses``. The job is idempotent.
    """
    retracted_ids = broadcast_if_small(run_ids.select("run_id"))
    with triage(responses, None, "void_run") as (readings, _):
        affected_keys = materialize(
            readings.join(retracted_ids, "run_id", "left_semi").select(*KEY).distinct()
        )
        prefilter = KeyPrefilter(affected_keys)
        remaining = prefilter.candidates(
            readings.join(retracted_ids, "run_id", "left_anti")
        )
        rebuilt = merge(
            prefilter.candidates(
                history.filter(day_range_filter(prefilter.partitions))
            ),
            remaining,
        )
        stored = prefilter.candidates(observations.read(prefilter.partitions))
        old = stored.select(*KEY, F.struct(*STORED_COLUMN_NAMES).alias("old"))
        new = rebuilt.select(*KEY, F.struct(*STORED_COLUMN_NAMES).alias("new"))
        changes = materialize(
            affected_keys.join(old, KEY, "left")
            .join(new, KEY, "left")
            .filter("NOT old <=> new")
        )
    observations.exchange(
        *(
            changes.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("old", "new")
        )
    )
    # Refresh every day the runs cover, in case a previous attempt failed between the two writes.
    refresh_days(observations, summary, prefilter.partitions, temp_unit)
    change_report = changes.selectExpr(
        "coalesce(new, old) AS shown",
        "IF(new IS NULL, 'deleted', 'restored') AS action",
    )
    return change_report.select("shown.*", "action")
