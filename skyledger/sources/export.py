"""Sorted CSV export of the daily summary, for dashboards that cannot read Parquet or a database."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.series import add_cumulative_column
from skyledger.schema import CITY_DAY, SUMMARY_SCHEMA
from skyledger.sources import files

# Preserve leading and trailing whitespace, quotes and line breaks in city names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(summary: DataFrame, folder: str) -> None:
    """Replace ``<folder>/current`` with CSV files that are sorted by city and day when read in file name order.

    Files are fully written to a staging path before being moved into place. The previous export moves to ``superseded``.
    """
    spark = summary.sparkSession
    export_id = uuid.uuid4().hex
    staging_path = f"{folder}/_drafts/{export_id}"
    current_path = f"{folder}/current"
    summary.select(*SUMMARY_SCHEMA.names).orderBy(*CITY_DAY).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(staging_path)
    if files.exists(spark, current_path):
        files.move(spark, current_path, f"{folder}/superseded/{export_id}")
    files.move(spark, staging_path, current_path)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, adding a ``row_no`` column that numbers the rows in file order."""
    summary = (
        spark.read.schema(SUMMARY_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(f"{folder}/current")
    )
    # A multi-line CSV file is read sequentially by one task, so the id increases with the row's position in the file.
    with_position = summary.select(
        "*",
        F.col("_metadata.file_name").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )
    numbered = add_cumulative_column(
        with_position, [], ["id"], "row_no", F.lit(1).cast("bigint")
    )
    # The summary has no null city names, so an empty field represents an empty string.
    return numbered.select("row_no", *SUMMARY_SCHEMA.names).fillna("", "city_name")
