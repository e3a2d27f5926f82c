"""Window functions over series that may be too long for one task.

A standard window sends all rows of a position, place or key to a single task. These operators split
each series into consecutive *blocks*, process the blocks in parallel, and exchange only the data
needed across block boundaries to produce the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import as_column
from skyledger.functions.times import DAY
from skyledger.schema import POSITION
from skyledger.session import get_shuffle_partitions

# A position has at most one reading per second, which bounds the row count of a time block.
BLOCK_SECONDS = 64 * DAY

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def time_block(
    seconds: Column | str = "dt", block_seconds: int = BLOCK_SECONDS
) -> Column:
    """Return the time block index for a timestamp in epoch seconds."""
    return F.floor(as_column(seconds) / block_seconds)


def compute_quantile_boundaries(
    df: DataFrame, value: Column | str, num_blocks: int | None = None
) -> list[float]:
    """Return boundaries that split a numeric column into roughly equal blocks, by default one per shuffle partition."""
    num_blocks = num_blocks or get_shuffle_partitions(df.sparkSession)
    if num_blocks < 2:
        return []
    values = df.select(as_column(value).cast("double").alias("value"))
    return sorted(
        set(
            values.approxQuantile(
                "value",
                [i / num_blocks for i in range(1, num_blocks)],
                0.1 / num_blocks,
            )
        )
    )


def with_block(
    df: DataFrame, value: Column | str, boundaries: Sequence[float]
) -> DataFrame:
    """Add a ``block`` index: the number of ascending ``boundaries`` less than or equal to ``value``."""
    if not boundaries:
        return df.withColumn("block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol="_value",
        outputCol="_bucket",
    )
    bucketed = bucketizer.transform(
        df.withColumn("_value", as_column(value).cast("double"))
    )
    return bucketed.withColumn("block", F.col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )


def apply_time_range_window(
    readings: DataFrame,
    build_columns: WindowColumns,
    look_back: int = 0,
    look_ahead: int = 0,
    block_seconds: int = 16 * DAY,
) -> DataFrame:
    """Add window columns over a bounded time range of each position's readings, ordered by time.

    Readings near a boundary are replicated to the adjacent block, so shorter blocks increase both
    parallelism and duplication. The window is guaranteed to include readings within ``look_back`` and
    ``look_ahead`` seconds, and the caller must ignore any others.
    """
    first_block, source_block, last_block = (
        time_block(F.col("dt") + offset, block_seconds)
        for offset in (-look_ahead, 0, look_back)
    )
    replicated = readings.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )
    window = Window.partitionBy(*POSITION, "_block").orderBy("dt")
    return (
        replicated.withColumns(build_columns(window))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def apply_row_range_window(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | str,
    build_columns: WindowColumns,
    max_offset: int = 1,
) -> DataFrame:
    """Add new window columns that look up to ``max_offset`` rows back or ahead, regardless of gaps in ``order``.

    ``order`` must be unique within a series, and ``block`` must be non-decreasing in that order. Interior
    rows are computed within their block. Boundary rows use a second window over the edges of all blocks.
    """
    bucketed = df.withColumn("_block", as_column(block))
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)

    def is_near_boundary(offset: int) -> Column:
        return (
            F.lag(order, offset).over(block_window).isNull()
            | F.lead(order, offset).over(block_window).isNull()
        )

    flagged = bucketed.withColumns(
        {
            "_at_end": is_near_boundary(max_offset),
            "_near_end": is_near_boundary(2 * max_offset),
        }
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).filter(
        ~F.col("_at_end")
    )
    series_window = Window.partitionBy(*keys).orderBy(order)
    boundary_rows = (
        flagged.filter("_near_end")
        .withColumns(build_columns(series_window))
        .filter("_at_end")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_block", "_at_end", "_near_end"
    )


def add_cumulative_column(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    value: Column,
    agg_func: Callable[[str], Column] = F.sum,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` within each series.

    ``df`` must have a ``block`` column that is non-decreasing along the series. ``agg_func`` must be able
    to merge its own partial results, as sum and max can. Each block starts with a seed row that holds
    the aggregate of all preceding blocks. ``total`` optionally names an extra column for the aggregate
    of the whole series.
    """
    data_rows = df.withColumns({output_col: value, "_seed": F.lit(False)})
    series_window = Window.partitionBy(*keys).orderBy("block")
    seeds = data_rows.groupBy(*keys, "block").agg(
        agg_func(output_col).alias(output_col)
    )
    preceding_agg = agg_func(output_col).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = seeds.withColumns(
        {
            output_col: F.when(F.row_number().over(series_window) > 1, preceding_agg),
            "_total": agg_func(output_col).over(
                series_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_seed": F.lit(True),
        }
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(F.desc("_seed"), *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_columns = {output_col: agg_func(output_col).over(running_window)} | (
        {total: F.first("_total").over(running_window)} if total else {}
    )
    seeded = data_rows.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded.withColumns(result_columns)
        .filter(~F.col("_seed"))
        .drop("_seed", "_total")
    )


def add_row_numbers(df: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric column."""
    bucketed = with_block(df, order, compute_quantile_boundaries(df, order))
    return add_cumulative_column(
        bucketed, [], [order], output_col, F.lit(1).cast("bigint")
    ).drop("block")
