"""Move old months to an archive table that still accepts late-arriving readings.

The archive records the *cutoff*, the first day it does not cover, in the same write that adds the rows. From then on
it is the source of truth for earlier days, even if an interrupted job left duplicates in the current table.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.quality import is_complete
from skyledger.functions.times import DAY, utc_month
from skyledger.jobs.ingest import quarantine_keyless_readings
from skyledger.schema import POSITION
from skyledger.sources.folder_table import FolderTable

_EPOCH = date(1970, 1, 1)
_NO_CUTOFF = (date.min - _EPOCH).days


@dataclass(frozen=True)
class TieredObservations:
    """Observations split at the cutoff into a current table and an archive table."""

    current: FolderTable
    archive: FolderTable

    def cutoff(self) -> int:
        """Return the first epoch day of the current tier."""
        return self.archive.notes().get("cutoff", _NO_CUTOFF)

    def retire(self, months: int = 3) -> None:
        """Archive everything except the latest reading's month and the preceding ``months`` months. Idempotent."""
        (max_dt,) = self.current.read().agg(F.max("dt")).first()
        if max_dt is not None:
            latest_date = _EPOCH + timedelta(max_dt // DAY)
            year, month = divmod(
                12 * latest_date.year + latest_date.month - 1 - months, 12
            )
            self._move_up_to((date(year, month + 1, 1) - _EPOCH).days)

    def upsert(
        self, readings: DataFrame, quarantine: FolderTable | None = None
    ) -> None:
        """Upsert each flat reading into the tier that covers its day. Idempotent."""
        valid_readings = quarantine_keyless_readings(readings, quarantine)
        is_before_cutoff = F.col("dt") < self.cutoff() * DAY
        self.archive.upsert(valid_readings.filter(is_before_cutoff), "ingest_seq")
        self.current.upsert(valid_readings.filter(~is_before_cutoff), "ingest_seq")

    def compact(self, file_bytes: int) -> None:
        """Compact small files in both tables and delete the superseded files written by these table instances."""
        for table in (self.archive, self.current):
            table.compact(file_bytes)
            table.discard_own_superseded()

    def read(self) -> DataFrame:
        """Return the observations from both tiers without duplicates, adding a ``tier`` column."""
        current = (
            self.current.read()
            .filter(F.col("dt") >= self.cutoff() * DAY)
            .withColumn("tier", F.lit("current"))
        )
        return (
            self.archive.read()
            .withColumn("tier", F.lit("archive"))
            .unionByName(current)
        )

    def inventory(self) -> DataFrame:
        """Return reading counts and time ranges by tier, month and position."""
        return (
            self.read()
            .groupBy("tier", utc_month("dt").alias("month"), *POSITION)
            .agg(
                F.count("*").alias("readings"),
                F.count_if(is_complete()).alias("complete_readings"),
                F.min("dt").alias("first_dt"),
                F.max("dt").alias("last_dt"),
            )
        )

    def _move_up_to(self, cutoff: int) -> None:
        previous_cutoff = self.cutoff()
        days = self.current.partitions()
        if days_to_archive := [day for day in days if previous_cutoff <= day < cutoff]:
            self.archive.update(
                days_to_archive,
                lambda _: self.current.read(days_to_archive),
                {"cutoff": cutoff},
            )
        elif cutoff > previous_cutoff:
            self.archive.note({"cutoff": cutoff})
        self.current.update(
            [day for day in days if day < max(cutoff, previous_cutoff)],
            lambda df: df.limit(0),
        )
