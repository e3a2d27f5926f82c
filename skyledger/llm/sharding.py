"""Deterministically shuffle rows into shards with equal row counts.

Rows are numbered in ``doc_id`` order. A Feistel network with cycle walking (Black and Rogaway, "Ciphers with
arbitrary finite domains", 2002) maps each row number to a position, and positions are assigned to shards round-robin.
The mapping between row number and (shard, slot) can therefore be computed in both directions without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import GOLDEN_GAMMA, mix64
from skyledger.llm.frames import materialize, temp_column_name
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import get_shuffle_partitions

ROUNDS = 8
# Number of leading text hash bits used to split up rows that share a skewed id.
_TIE_BITS = 10


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position, where a position is ``slot * num_shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        mixed_seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(mixed_seed + np.arange(ROUNDS, dtype=np.uint64) * GOLDEN_GAMMA)

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the cipher until each value is below ``size`` again. Averages fewer than four iterations."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation covers 0 to {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> shift
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << shift) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _block_id(documents: DataFrame) -> Column:
    """Return a block id that range-partitions rows by ``doc_id`` and text hash into about one block per task."""
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    quantiles = F.percentile_approx(
        "doc_id",
        [i / num_partitions for i in range(num_partitions + 1)],
        10 * num_partitions,
    )
    range_bounds = np.unique(
        np.array(documents.agg(quantiles).first()[0] or [], np.int64)
    )

    @F.arrow_udf("long")
    def compute_block_id(ids: pa.Array, hashes: pa.Array) -> pa.Array:
        filled_ids = ids.fill_null(0).to_numpy()
        # The index is odd when the id equals a range bound, which any heavily skewed id does.
        range_idx = np.searchsorted(range_bounds, filled_ids, "left") + np.searchsorted(
            range_bounds, filled_ids, "right"
        )
        range_idx[ids.is_null().to_numpy(zero_copy_only=False)] = (
            2 * len(range_bounds) + 1
        )
        return pa.array(
            (range_idx << _TIE_BITS)
            + range_idx % 2 * (hashes.to_numpy() >> (64 - _TIE_BITS))
        )

    return compute_block_id("doc_id", F.xxhash64("text"))


def number_rows(documents: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``row_number`` in ``doc_id`` order without a global window. Also return the row count."""
    block_col = temp_column_name()
    offset_col = temp_column_name()
    blocked_df = documents.withColumn(block_col, _block_id(documents))
    block_counts_df = materialize(blocked_df.groupBy(block_col).count())
    num_blocks, row_count = block_counts_df.agg(F.count("*"), F.sum("count")).first()
    offsets_df = block_counts_df.select(
        block_col,
        (F.sum("count").over(Window.orderBy(block_col)) - F.col("count")).alias(
            offset_col
        ),
    )
    block_window = Window.partitionBy(block_col).orderBy("doc_id", F.xxhash64("text"))
    numbered_df = (
        blocked_df.withColumn("row_number", F.row_number().over(block_window))
        .join(broadcast_if_small(offsets_df, count=num_blocks), block_col, "left")
        .withColumn("row_number", F.col(offset_col) + F.col("row_number") - 1)
    )
    return numbered_df.drop(block_col, offset_col), row_count or 0


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots are contiguous from 0; shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on the input partitioning. Null ids sort last. Ties on id are
    broken by text hash, and rows with the same id and text get distinct positions in arbitrary order. Null, empty
    and long texts get no special handling, and empty input returns no rows. ``documents`` is scanned three times
    and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be one shard at least")
    numbered_df, row_count = number_rows(documents)
    permutation = Permutation(row_count, seed)
    position_col = temp_column_name()

    @F.arrow_udf("long")
    def position_of(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    shard_columns = {
        "shard": (F.col(position_col) % num_shards).cast("int"),
        "slot": F.expr(f"{position_col} DIV {num_shards}"),
    }
    return (
        numbered_df.withColumn(position_col, position_of("row_number"))
        .withColumns(shard_columns)
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each file holds a sorted, contiguous range of slots, so a large shard can be written by many tasks in parallel.
    """
    sorted_df = (
        materialize(sharded_df)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.parquet(path, partitionBy="shard")
