"""Mix sources to target weights using weighted sampling without replacement.

A source's word budget is filled with complete epochs first. For the remainder, each document gets an exponential
sampling key divided by its quality (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006), and
documents are selected in key order until their cumulative size reaches the budget.

Sizes are pre-aggregated over narrow key bins, so only the bin containing the cutoff needs sorting. The result is one
cutoff key per source, which each document is compared against independently. No Python runs on the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    join_skewed_groups,
    let,
    materialize,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
    extract_words,
)
from skyledger.session import get_shuffle_partitions

MIN_QUALITY, MAX_QUALITY = 1e-6, 1e6
# Each source's plan is a digest and five numbers, so this limits the broadcast to about 10 MB.
BROADCAST_SOURCES = 100_000


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Map each source to its weight, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _size_and_sampling_key(quality: Column | None, seed: int) -> Column:
    """Return a struct of the document's word count and sampling key."""

    def build_struct(words: Column) -> Column:
        weight = (
            F.try_divide(F.size(F.array_distinct(words)), F.size(words))
            if quality is None
            else quality
        )
        weight = F.least(
            F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)),
            F.lit(MAX_QUALITY),
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            F.size(words).cast("long").alias("size"),
            (-F.log(uniform) / weight).alias("key"),
        )

    return let(extract_words(text_or_empty()), build_struct)


def _source_id() -> Column:
    """Hash the source to a fixed-width join key, using an empty key for the null source."""
    return F.coalesce(F.unhex(F.sha2(F.col("source").cast("string"), 256)), F.lit(b""))


def _allocate_budgets(
    sources: DataFrame, source_weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count, split into complete ``epochs`` and a remainder (``rest``).

    Uses water-filling: sources reach their cap in order of size per weight. Each capped source raises the level (words
    per unit of weight) for the others, and the first uncapped source would lower it, so the maximum level is final.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    running_window = Window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), "source_id"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum(size).over(full_window) * total_share - max_epochs * (
        F.sum(size).over(running_window) - size
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    return (
        sources.withColumn("weight", F.greatest(source_weight, F.lit(0.0)))
        .withColumn(
            "level",
            F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0),
        )
        .withColumn(
            "target",
            F.least(
                F.max("level").over(full_window) * weight, size * float(max_epochs)
            ),
        )
        .withColumn(
            "epochs", F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * size)
    )


def _sampling_cutoffs(sampling_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff key. A document gets an extra copy if its cumulative midpoint is within ``rest``."""
    # The density of log(key) is below 1/e for any quality distribution, so no bin exceeds one task's share of the data.
    binned = sampling_keys.withColumn(
        "bin",
        F.floor(F.log("key") * get_shuffle_partitions(sampling_keys.sparkSession)),
    )
    bin_window, key_window = (
        Window.partitionBy("source_id").orderBy(column) for column in ("bin", "key")
    )
    cutoff_bins = (
        binned.groupBy("source_id", "bin")
        .agg(F.sum("size").alias("words"), F.max("key").alias("highest"))
        .withColumn("before", F.sum("words").over(bin_window) - F.col("words"))
        .withColumn("key_before", F.lag("highest").over(bin_window))
        .join(budgets.select("source_id", "rest"), "source_id")
        .filter("before < rest AND rest <= before + words")
    )
    midpoint = (
        F.col("before")
        + F.sum("size").over(key_window)
        - F.sum("size").over(key_window.rangeBetween(0, 0)) / 2
    )
    return (
        binned.join(cutoff_bins, ["source_id", "bin"])
        .withColumn(
            "reached",
            F.when(midpoint <= F.col("rest"), F.col("key")).otherwise(
                F.col("key_before")
            ),
        )
        .groupBy("source_id")
        .agg(F.max("reached").alias("last_key"))
    )


def plan_mix(
    documents: DataFrame,
    source_weight: Column,
    quality: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    broadcast_sources: int = BROADCAST_SOURCES,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the total word count is split by ``source_weight``, an expression on ``source``.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. ``quality`` is
    an expression on the documents and defaults to the distinct word ratio. Adds ``size`` (words), ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (size times copies). Each source comes within half a document of its
    target, and the result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a separate source, and a null text has no words. A null, NaN or non-positive quality counts as
    the minimum, and a null or negative weight as zero. Rows with the same ``doc_id`` (including null), text and
    quality tie, and are selected or skipped together as one document. Empty input gives empty output.

    A single task processes one row per source. With at most ``broadcast_sources`` sources, texts are not shuffled.
    """
    sampling_col = temp_column_name()
    plan_col = temp_column_name()
    source_id_col = temp_column_name()
    keyed_documents = documents.withColumns(
        {
            sampling_col: _size_and_sampling_key(quality, seed),
            source_id_col: _source_id(),
        }
    )
    sampling_keys = materialize(
        keyed_documents.select(
            "source", F.col(source_id_col).alias("source_id"), f"{sampling_col}.*"
        )
    )
    aggregations = [F.sum("size").alias("source_size"), F.count("*").alias("members")]
    sources = sampling_keys.groupBy("source_id", "source").agg(*aggregations)
    budgets = materialize(
        _allocate_budgets(sources, source_weight, total_share, max_epochs)
    )
    plans = materialize(
        budgets.join(
            _sampling_cutoffs(sampling_keys, budgets), "source_id", "left"
        ).select(
            F.col("source_id").alias(source_id_col),
            "members",
            F.struct("source_size", "target", "epochs", "last_key").alias(plan_col),
        )
    )
    if plans.count() <= broadcast_sources:
        planned = keyed_documents.join(
            F.broadcast(plans.drop("members")), source_id_col
        )
    else:
        packed = keyed_documents.select(
            source_id_col,
            F.struct(*(f"`{name}`" for name in documents.columns)).alias("row"),
            sampling_col,
        )
        planned = join_skewed_groups(packed, plans, source_id_col, sampling_col).select(
            "row.*", sampling_col, plan_col
        )
    size = F.col(sampling_col)["size"]
    source_plan = F.col(plan_col)
    copies = source_plan["epochs"] + F.when(
        F.col(sampling_col)["key"] <= source_plan["last_key"], 1
    ).otherwise(0)
    output_struct = F.struct(
        size.alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.cast("int").alias("copies"),
        (size * copies).alias("taken"),
    )
    return with_struct_fields(planned, output_struct).drop(
        sampling_col, plan_col, source_id_col
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a zero-based ``epoch``."""
    return mix_plan.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
