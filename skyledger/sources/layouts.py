"""The interface for target tables and the layouts of the tables shared between jobs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger import schema
from skyledger.functions.times import date_to_day_sql, epoch_to_day_sql
from skyledger.schema import BIGINT, INT, STRING, TIMESTAMP, struct_of


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns and partitioning.

    ``partition`` is a SQL expression for a low-cardinality integer, such as a day number. It must be the
    same for rows with the same ``keys``. An upsert preserves existing values in ``insert_only`` columns.
    """

    schema: StructType
    keys: Sequence[str]
    partition: str = "0"
    insert_only: Sequence[str] = ()

    @property
    def updated(self) -> list[str]:
        """The columns that an upsert overwrites."""
        return [
            name
            for name in self.schema.names
            if name not in (*self.keys, *self.insert_only)
        ]


class Table(Protocol):
    """A table backed by a directory or a database. Writes are atomic and raise on failure."""

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""

    def load(self, df: DataFrame) -> None:
        """Like :meth:`replace`, for a DataFrame that comes directly from a scan."""

    def overwrite(self, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite the given partitions with the rows of ``df`` that belong to them."""

    def upsert(self, batch: DataFrame, order: str | None = None) -> list[int]:
        """Upsert rows by key and return the affected partitions. Duplicate keys are applied sorted by ``order``."""


OBSERVATIONS = TableLayout(
    schema.OBSERVATION_SCHEMA,
    schema.KEY,
    epoch_to_day_sql("dt"),
    schema.INSERT_ONLY_COLUMNS,
)
SUMMARY = TableLayout(schema.SUMMARY_SCHEMA, schema.CITY_DAY, date_to_day_sql("day"))
KEYLESS_READINGS = TableLayout(
    schema.READING_SCHEMA, ["ingest_seq"], date_to_day_sql("received_at")
)
REJECTED_RESPONSES = TableLayout(
    struct_of(
        ingest_seq=BIGINT,
        run_id=BIGINT,
        place_id=BIGINT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        reason=STRING,
        detail=STRING,
        body=STRING,
    ),
    ["ingest_seq"],
    date_to_day_sql("fetched_at"),
)
