"""Scratch tables that let queries write without modifying the input data directory."""

from pyspark.sql import SparkSession

from skyledger.session import scratch_folder
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.inputs import read_observations
from skyledger.sources.layouts import (
    OBSERVATIONS,
    REJECTED_RESPONSES,
    SUMMARY,
    TableLayout,
)

# Config key for the number of days per partition in a scratch table. Defaults to 1, as in the CLI.
DAYS_PER_FOLDER_SETTING = "spark.skyledger.daysPerFolder"


class Workspace:
    """A new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark)
        self._days_per_folder = int(spark.conf.get(DAYS_PER_FOLDER_SETTING, "1"))

    def table(self, name: str, layout: TableLayout) -> FolderTable:
        """Return the named workspace table, which is initially empty."""
        return FolderTable(
            self.spark, f"{self.folder}/{name}", layout, self._days_per_folder
        )

    def copy_observations(self) -> FolderTable:
        """Copy the stored observations into a workspace table and return it."""
        observations = self.table("observations", OBSERVATIONS)
        observations.load(read_observations(self.spark, self.data_dir))
        return observations

    @property
    def summary(self) -> FolderTable:
        """The daily summary table."""
        return self.table("summary", SUMMARY)

    @property
    def quarantine(self) -> FolderTable:
        """The quarantine table for rejected responses."""
        return self.table("quarantine", REJECTED_RESPONSES)
