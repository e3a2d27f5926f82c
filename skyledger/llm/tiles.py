"""Shared near-duplicate search helpers: split buckets into bounded-size tiles and label connected components.

The members of a bucket are divided into blocks, and a *tile* pairs a block with another block or with itself. Tiles
are distributed across tasks, so no task holds an entire bucket. The first pass over a tile compares only compact
sketches and writes a *shortlist* of candidates. The second pass loads the full data once per shortlisted member and
returns a spanning forest. Pairs are only expanded within a task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import list_array
from skyledger.llm.frames import join_skewed_groups, materialize
from skyledger.operators.components import label_components

# The variant is a content hash that distinguishes different records with the same id.
MEMBER_KEY = ["id", "variant"]
SHORTLIST_SCHEMA = "tile long, id long, variant int, slot short, partners array<short>"


def replicate_to_tiles(
    members_df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each ``bucket`` member to the tiles that pair its block with the first ``partner_blocks`` blocks.

    ``side`` is -1 for a tile's lower block, 1 for its higher block, and 0 when a block is paired with itself.
    """
    return (
        members_df.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_blocks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .withColumn("side", F.signum(F.col("block") - F.col("partner")).cast("byte"))
    )


def build_shortlist(
    batch: pa.RecordBatch,
    tile_offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> pa.RecordBatch:
    """Return each paired row with the slots of its right-side partners. Pairs must be sorted by ``left_idx``."""
    slots = (
        np.arange(len(batch)) - np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    ).astype(np.int16)
    partner_counts = np.bincount(left_idx, minlength=len(batch))
    paired_idx = np.flatnonzero(
        partner_counts + np.bincount(right_idx, minlength=len(batch))
    )
    return (
        batch.select(["tile", *MEMBER_KEY])
        .take(paired_idx)
        .append_column("slot", pa.array(slots[paired_idx]))
        .append_column(
            "partners", list_array(slots[right_idx], partner_counts[paired_idx])
        )
    )


def shortlisted_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a shortlist into pairs of row indices. ``batch`` must contain complete tiles, each sorted by slot."""
    tile_prefix = (
        np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets)) << 16
    )
    left_idx = np.repeat(
        np.arange(len(batch)), batch["partners"].value_lengths().to_numpy()
    )
    return left_idx, np.searchsorted(
        tile_prefix + batch["slot"].to_numpy(),
        tile_prefix[left_idx] + batch["partners"].flatten().to_numpy(),
    )


def component_ids(edges_df: DataFrame) -> DataFrame:
    """Label each ``id`` in the edges (``a``, ``b``) with ``component_id``, its connected component's smallest id."""
    nodes_df = edges_df.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labelled_df = materialize(label_components(nodes_df, edges_df))
    components_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("members")
    )
    return join_skewed_groups(
        labelled_df, materialize(components_df), "component", "node"
    ).select(F.col("node").alias("id"), "component_id")
