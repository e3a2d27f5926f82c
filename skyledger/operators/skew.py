"""Joins and rankings that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import get_shuffle_partitions

# Broadcast row limit. With one or two numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    ids: DataFrame, max_rows: int = BROADCAST_ROWS, count: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row ``count`` is at most ``max_rows``."""
    count = ids.count() if count is None else count
    return F.broadcast(ids) if count <= max_rows else ids


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that grows with the input.

    Compressed file sizes can make such data look small enough to broadcast.
    """
    return rows.hint("merge")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with over half the rows of an average shuffle partition, or None if there are none.

    Only key hashes are shuffled for counting. Hot keys always number fewer than twice the partition count.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    key_counts = rows.groupBy(key_hash.alias("key")).agg(F.count("*").alias("size"))
    avg_partition_rows = key_counts.agg(
        F.sum("size")
    ).scalar() / get_shuffle_partitions(rows.sparkSession)
    hot_hashes = [
        row.key
        for row in key_counts.filter(F.col("size") > avg_partition_rows / 2).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``rows`` to spread them across tasks.

    Only hot-key rows are salted, and only their matches in ``other``, which must be few per key, are
    replicated. Detecting hot keys requires an extra scan of ``rows``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    if (is_hot := find_hot_keys(rows, keys)) is None:
        return rows.join(other, list(keys), how)
    num_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")
    )
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group by ``order``, ranked from 1.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) Spark applies the limit
    before the shuffle as well, so a hot group sends only ``count`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)
