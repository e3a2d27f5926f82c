"""Read the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import repartition_small_input
from skyledger.sources.inputs import table_path

FOLDS = 5
GRADES = 3
# Weights assigned round-robin to the sources, in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_input(
        spark.read.parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annotator labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both labels as a single ``grade``: 0 for low quality, 1 for good but toxic, and 2 for other good text."""
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)
    )
    return read_labels(spark, data_dir).select("doc_id", grade.alias("grade"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
