"""Approximate statistics over the full history, using mergeable sketches built in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.operators.series import add_cumulative_column
from skyledger.schema import POSITION
from skyledger.session import materialize

QUANTILE_MEASURES = ("temp", "pressure", "humidity", "visibility", "wind_speed")
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With 2**14 registers a distinct count has a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def estimate_country_quantiles(
    observations: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per country. A null country is treated as ''."""
    measure_stats = []
    for name in measures:
        finite_value = F.expr(
            f"IF(abs(double({name})) < double('inf'), double({name}), NULL)"
        )
        estimates = F.percentile_approx(
            finite_value,
            [percentile / 100 for percentile in percentiles],
            QUANTILE_ACCURACY,
        )
        measure_stats.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(finite_value).alias("readings"),
                estimates.alias("estimates"),
            )
        )
    return (
        observations.groupBy(F.coalesce("country", F.lit("")).alias("country"))
        .agg(F.array(*measure_stats).alias("measures"))
        .select("country", F.inline("measures"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "country",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("percent"),
            "readings",
            "estimate",
        )
    )


def estimate_network_size(observations: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative counts of distinct positions using HyperLogLog."""
    sketch = F.hll_sketch_agg(F.xxhash64(*POSITION), HLL_PRECISION_BITS)
    daily_sketches = materialize(
        observations.groupBy(utc_day("dt").alias("day")).agg(
            F.count("*").alias("readings"), sketch.alias("sketch")
        )
    )
    rolling_sketches = (
        daily_sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("day", "later").alias("day"))
        .agg(F.hll_union_agg("sketch").alias("recent"))
    )
    with_blocks = daily_sketches.withColumn("block", F.trunc("day", "month"))
    return (
        add_cumulative_column(
            with_blocks, [], ["day"], "so_far", F.col("sketch"), F.hll_union_agg
        )
        .join(rolling_sketches, "day")
        .select(
            "day",
            "readings",
            F.hll_sketch_estimate("sketch").alias("positions_1d"),
            F.hll_sketch_estimate("recent").alias("positions_30d"),
            F.hll_sketch_estimate("so_far").alias("positions_to_date"),
        )
    )
