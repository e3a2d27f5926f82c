"""Archive of raw responses, stored as JSON Lines and partitioned by run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.functions.urls import mask_keys
from skyledger.schema import RESPONSE_SCHEMA, STRING

_IDENTITY_COLUMNS = ("ingest_seq", "run_id", "place_id", "fetched_at")


def write_archive(responses: DataFrame, folder: str) -> None:
    """Append responses to the archive. Bodies are unchanged; API keys in error messages are masked."""
    records = responses.select(*RESPONSE_SCHEMA.names).withColumns(
        {"error": mask_keys("error"), "run": F.col("run_id")}
    )
    # Range partitioning keeps a small run in one file and spreads a large one across many tasks.
    writer = (
        records.repartitionByRange("run", "ingest_seq")
        .write.mode("append")
        .partitionBy("run")
    )
    writer.options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", ignoreNullFields=False
    ).json(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive as one row per non-blank line, with the response columns and the source ``file``.

    ``unreadable_line`` holds the text of a corrupt or incomplete record, with API keys masked, and is otherwise null.
    """
    parse_schema = StructType([*RESPONSE_SCHEMA, StructField("_damage", STRING)])
    response = F.from_json(
        "value", parse_schema, {"columnNameOfCorruptRecord": "_damage"}
    )
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        F.trim("value") != ""
    )
    # The inline generator blocks predicate pushdown, so downstream filters do not re-parse each line.
    parsed = lines.select(
        F.col("_metadata.file_path").alias("file"), "value", F.inline(F.array(response))
    )
    is_valid = F.expr(
        " AND ".join(
            ["_damage IS NULL", *(f"{name} IS NOT NULL" for name in _IDENTITY_COLUMNS)]
        )
    )
    return parsed.select(
        *RESPONSE_SCHEMA.names,
        "file",
        F.when(~is_valid, mask_keys("value")).alias("unreadable_line"),
    )
