"""The upsert rule: a key's last values win, nulls included, but its first name stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.quality import has_key
from skyledger.operators.sieve import KeyPrefilter
from skyledger.schema import (
    INSERT_ONLY_COLUMNS,
    KEY,
    STORED_COLUMN_NAMES,
    UPDATABLE_COLUMNS,
)


def deduplicate_by_key(
    readings: DataFrame,
    keys: Sequence[str] = tuple(KEY),
    last: Sequence[str] = tuple(UPDATABLE_COLUMNS),
    first: Sequence[str] = tuple(INSERT_ONLY_COLUMNS),
    totals: Sequence[Column] = (),
    order: Column | str = "ingest_seq",
) -> DataFrame:
    """One row per key: the ``last`` columns of its last row by ``order``, and the ``first`` of its first.

    This is an aggregation and not a window, so copies of a key merge before the shuffle. Columns are
    picked together as a struct, so an earlier value never fills a null.
    """
    ends = {"_last": (F.max_by, last), "_first": (F.min_by, first)}
    picks = {
        end: pick(F.struct(*names), order).alias(end)
        for end, (pick, names) in ends.items()
        if names
    }
    collapsed = readings.groupBy(*keys).agg(*picks.values(), *totals)
    return collapsed.select("*", *(f"{end}.*" for end in picks)).drop(*picks)


def deduplicate_batches(readings: DataFrame) -> DataFrame:
    """Collapse each batch on its own, noting every key's last ``ingest_seq`` and how often it came."""
    totals = [
        F.max("ingest_seq").alias("last_seq"),
        F.count_distinct("ingest_seq").alias("deliveries"),
    ]
    collapsed = deduplicate_by_key(
        readings.filter(has_key()), ["batch_id", *KEY], totals=totals
    )
    return collapsed.select("batch_id", *STORED_COLUMN_NAMES, "last_seq", "deliveries")


def merge(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = tuple(KEY),
    insert_only: Sequence[str] = tuple(INSERT_ONLY_COLUMNS),
    order: str | None = "ingest_seq",
) -> DataFrame:
    """``stored`` after the rows of ``batch`` were applied by ``order``, which unique keys can do without.

    A stored row counts as its key's first delivery, so one shuffle both collapses and merges the batch.
    """
    arrivals = batch.selectExpr(*stored.columns, f"{order or 0} AS _arrival")
    both = stored.unionByName(arrivals, allowMissingColumns=True)
    updated = [name for name in stored.columns if name not in (*keys, *insert_only)]
    # Inside a struct the stored rows' null comes first; on its own it would be passed over.
    return deduplicate_by_key(
        both, keys, updated, insert_only, order=F.struct("_arrival")
    ).selectExpr(*stored.columns)


def apply_upsert(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """The observations after an upsert of flat readings. Rows that no reading can match are not shuffled."""
    keyed = readings.filter(has_key())
    sieve = KeyPrefilter(keyed)
    return sieve.others(observations).unionByName(
        merge(sieve.candidates(observations), keyed)
    )
