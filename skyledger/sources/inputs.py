"""Readers for the collector's Parquet tables, each stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schema
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import OBSERVATIONS, TableLayout


def read_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, after validating that its columns exist."""
    schema.require_columns(
        spark.read.parquet(path).columns, expected_schema.names, path
    )
    return (
        spark.read.schema(expected_schema)
        .parquet(path)
        .selectExpr(*expected_schema.names)
    )


def read_folder(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read a ``FolderTable``, falling back to plain Parquet. An invalid path raises instead of reading as empty."""
    table = FolderTable(spark, path, layout)
    return table.read() if table.version() else read_parquet(spark, path, layout.schema)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses, repartitioning if there are too few partitions for the available cores.

    Bodies compress well and are slow to parse, so even a file too small to split is worth repartitioning.
    """
    df = read_parquet(spark, path, schema.RESPONSE_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "ingest_seq")
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observation history, which has one row per key."""
    return read_folder(spark, table_path(data_dir, "observations"), OBSERVATIONS)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the poll responses; ``ingest_seq`` is unique and gives the arrival order."""
    return read_response_files(spark, table_path(data_dir, "poll_responses"))


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the poll responses without repartitioning, for jobs that shuffle them before parsing."""
    return read_parquet(
        spark, table_path(data_dir, "poll_responses"), schema.RESPONSE_SCHEMA
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened readings staged for upsert; rows with the same ``ingest_seq`` are duplicates."""
    return read_parquet(
        spark, table_path(data_dir, "parsed_readings"), schema.READING_SCHEMA
    )


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations to poll; ``place_id`` is unique and gives the poll order."""
    return read_parquet(
        spark, table_path(data_dir, "poll_locations"), schema.LOCATION_SCHEMA
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled and manual poll runs; ``run_id`` is unique."""
    return read_parquet(spark, table_path(data_dir, "poll_runs"), schema.RUN_SCHEMA)
