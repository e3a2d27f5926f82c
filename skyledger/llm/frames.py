"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import scratch_folder, setting, get_shuffle_partitions
from skyledger.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Typical size of a Parquet row group, which cannot be split across tasks.
_UNSPLIT_BYTES = 128 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator expression so that a later filter on a field does not re-evaluate it.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode_outer(F.array(struct)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition documents read from a few small files across all cores, since text processing is expensive."""
    spark = documents.sparkSession
    paths = documents.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 0 < 2 * len(paths) <= parallelism and all(
        files.get_disk_usage(spark, path)[1] <= _UNSPLIT_BYTES for path in paths
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), path: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    The default location is the shared scratch folder, which survives executor loss. The upstream shuffle files are
    no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = path or scratch_folder(df.sparkSession)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def repartition_and_sort(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, so that each task can read its groups sequentially."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Inner-join ``df`` to ``groups``, a materialized table with one row and a ``members`` count per group.

    Hot keys, whose groups exceed one partition's share of all members, are salted across all partitions using the
    ``salt_by`` column. There are always fewer hot keys than partitions.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    skew_threshold = F.greatest(
        groups.agg(F.sum("members")).scalar() / n_partitions, F.lit(n_partitions)
    )
    hot_key_hashes = [
        row[0]
        for row in groups.filter(F.col("members") > skew_threshold)
        .select(F.xxhash64(join_key))
        .collect()
    ]
    if not hot_key_hashes:
        return df.join(groups, join_key)
    salt_col = temp_column_name()
    n_salts = F.when(F.xxhash64(join_key).isin(hot_key_hashes), n_partitions).otherwise(
        1
    )
    salted = df.withColumn(salt_col, F.pmod(F.hash(salt_by), n_salts))
    return salted.join(
        groups.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [join_key, salt_col],
    ).drop(salt_col)
