"""Prefilter stored rows by a batch's keys without shuffling the history.

A few late readings can touch months of daily partitions, and a direct join would shuffle all of them.
Instead, a size-bounded Bloom filter is built from the batch's keys and broadcast. Only the stored rows
that pass it go on to the exact join or merge.
"""

from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_to_day_sql, day_range_filter
from skyledger.schema import KEY

# Maximum Bloom filter size, stored as one (index, 64-bit word) pair per row: tens of megabytes.
FILTER_WORDS = 2**20
# With this many keys, the false positive rate is about 1 in 7.
FILTER_CAPACITY = 16 * FILTER_WORDS
# Target load until the filter reaches its maximum size, giving a false positive rate of about 1 in 20.
_KEYS_PER_WORD = 8
_MIN_WORDS = 2**12


def count_rows_per_partition(rows: DataFrame, partition_expr: str) -> dict[int, int]:
    """Count rows per value of ``partition_expr``, a low-cardinality integer SQL expression."""
    return dict(
        rows.selectExpr(f"{partition_expr} AS part").groupBy("part").count().collect()
    )


def in_partitions(partition_expr: str, values: Collection[int]) -> Column:
    """Return a predicate that is true when ``partition_expr`` is in ``values``."""
    return F.expr(
        f"{partition_expr} IN ({', '.join(map(str, values))})" if values else "false"
    )


def _select_smallest_partitions(row_counts: dict[int, int], max_rows: int) -> set[int]:
    """Select partitions, smallest first, while their combined row count is at most ``max_rows``."""
    sorted_partitions = sorted(row_counts, key=row_counts.get)
    running_totals = accumulate(
        row_counts[partition] for partition in sorted_partitions
    )
    return {
        partition
        for partition, total in zip(sorted_partitions, running_totals)
        if total <= max_rows
    }


class KeyPrefilter:
    """Bloom filter that splits stored rows into possible key matches with ``batch`` and definite non-matches.

    ``partitions`` lists the partitions the batch touches, and ``batch_rows`` is its row count. Partitions with
    the most incoming rows are excluded from the filter if they would exceed its capacity, and all their
    stored rows are then treated as candidates.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str] = tuple(KEY),
        partition_expr: str = epoch_to_day_sql("dt"),
    ):
        row_counts = count_rows_per_partition(batch, partition_expr)
        bloom_partitions = _select_smallest_partitions(row_counts, FILTER_CAPACITY)
        num_words = min(
            FILTER_WORDS,
            max(
                _MIN_WORDS, sum(map(row_counts.get, bloom_partitions)) // _KEYS_PER_WORD
            ),
        )
        key_hash = f"xxhash64({', '.join(keys)})"
        bitmask = F.expr(
            f"shiftleft(1L, ({key_hash} >> 58) & 63) | shiftleft(1L, ({key_hash} >> 52) & 63)"
        )
        self.partitions = sorted(row_counts)
        self.batch_rows = sum(row_counts.values())
        self._key_types = {key: batch.schema[key].dataType for key in keys}
        self._word = F.expr(f"pmod({key_hash}, {num_words})")
        self._filter = (
            batch.filter(in_partitions(partition_expr, bloom_partitions))
            .groupBy(self._word.alias("_word"))
            .agg(F.bit_or(bitmask).alias("_bits"))
        )
        might_contain = in_partitions(partition_expr, bloom_partitions) & F.col(
            "_bits"
        ).bitwiseAND(bitmask).eqNullSafe(bitmask)
        self._is_candidate = might_contain | in_partitions(
            partition_expr, row_counts.keys() - bloom_partitions
        )

    def candidates(self, stored: DataFrame) -> DataFrame:
        """Return every row whose key is in the batch, plus possible false positives."""
        return self._where(stored, self._is_candidate)

    def others(self, stored: DataFrame) -> DataFrame:
        """Return the non-candidate rows, whose keys are definitely not in the batch."""
        return self._where(stored, ~self._is_candidate)

    def _where(self, stored: DataFrame, condition: Column) -> DataFrame:
        for key, data_type in self._key_types.items():
            if stored.schema[key].dataType != data_type:
                raise TypeError(
                    f"{key} must have one type in the batch and the stored rows, or their hashes differ"
                )
        joined = stored.join(
            F.broadcast(self._filter), self._word == F.col("_word"), "left"
        )
        return joined.filter(condition).drop("_word", "_bits")


def prefilter_observations(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return observations that may match ``readings`` by key. The scan skips time ranges with no readings."""
    prefilter = KeyPrefilter(readings)
    return prefilter.candidates(
        observations.filter(day_range_filter(prefilter.partitions))
    )
