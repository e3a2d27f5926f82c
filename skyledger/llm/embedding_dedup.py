"""Near-duplicate detection for embeddings, using binary codes to find candidates and full vectors to verify them.

Identical vectors are deduplicated before the search. The distinct vectors are bucketed by random subsets of their
code bits (LSH), and only their codes are shuffled to the buckets (see `binary_codes`). Pairs whose estimated cosine
similarity is too far below the threshold are pruned. The remaining pairs are verified in double precision, each in
the first bucket that both vectors share.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.binary_codes import Quantizer, tables_needed, normalize_rows
from skyledger.llm.frames import join_skewed_groups, repartition_and_sort, materialize
from skyledger.llm.tiles import (
    MEMBER_KEY,
    SHORTLIST_SCHEMA,
    component_ids,
    build_shortlist,
    shortlisted_pairs,
    replicate_to_tiles,
)
from skyledger.operators.components import min_component_labels

BLOCK_VECTORS = 1024
# Target number of unrelated vectors per bucket. The key length grows with the vector count to maintain it.
_BUCKET_VECTORS = 256
_MIN_KEY_BITS = 4
_CODES_SCHEMA = (
    "id long, variant int, dimension int, code binary, factors binary, keys array<long>"
)


@dataclass
class _SimilaritySearch:
    """Search parameters and the three executor-side stages: encode, screen and confirm."""

    threshold: float
    deviations: float
    key_bits: int
    tables: int
    seed: int
    by_dimension: dict[int, tuple[Quantizer, np.ndarray]] = field(default_factory=dict)

    def setup(self, dimension: int) -> tuple[Quantizer, np.ndarray]:
        """Return the cached quantizer for a dimension and the bit indices that form each hash table's key."""
        if dimension not in self.by_dimension:
            quantizer = Quantizer(dimension, self.seed)
            rng = np.random.default_rng([self.seed, 1])
            bit_indices = rng.integers(
                2 * quantizer.bits, size=(self.tables, self.key_bits)
            )
            self.by_dimension[dimension] = quantizer, bit_indices
        return self.by_dimension[dimension]

    def keys(self, codes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        """Pack the selected bits of each code into an integer bucket key."""
        return codes[:, bit_indices] @ (1 << np.arange(self.key_bits))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the binary codes, quantization factors and bucket keys of each vector."""
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows, (quantizer, bit_indices) = batch.filter(
                    dimensions == dimension
                ), self.setup(dimension)
                codes, factors = quantizer.encode(_unit_vectors(rows))
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "variant": rows["variant"],
                        "dimension": np.full(len(rows), dimension, np.int32),
                        "code": arrays.pack_rows(np.packbits(codes, axis=1)),
                        "factors": arrays.pack_rows(factors),
                        "keys": arrays.list_array(
                            np.stack(
                                [
                                    self.keys(codes, table_bits)
                                    for table_bits in bit_indices
                                ],
                                axis=1,
                            ).ravel(),
                            np.full(len(rows), self.tables),
                        ),
                    }
                )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shortlist the pairs in each tile whose upper confidence bound reaches the threshold."""
        for tile in _iter_tiles(batches):
            quantizer, bit_indices = self.setup(tile["dimension"][0].as_py())
            codes = np.unpackbits(arrays.unpack_rows(tile["code"], np.uint8), axis=1)
            factors = arrays.unpack_rows(tile["factors"], np.float32)
            side = tile["side"].to_numpy()
            left_rows = np.flatnonzero(side <= 0)
            right_rows = np.flatnonzero(side >= 0)
            left_vectors, left_variance = quantizer.restore(
                codes[left_rows], factors[left_rows], 0
            )
            right_vectors, right_variance = quantizer.restore(
                codes[right_rows], factors[right_rows], 1
            )
            margin = self.deviations * quantizer.deviation(
                left_variance[:, None], right_variance, self.threshold
            )
            left, right = np.nonzero(
                (left_vectors @ right_vectors.T + margin >= self.threshold)
                & (left_rows[:, None] < right_rows)
            )
            left, right = left_rows[left], right_rows[right]
            for earlier_table_bits in bit_indices[: tile["table"][0].as_py()]:
                if len(left):
                    keys = self.keys(codes, earlier_table_bits)
                    is_new_pair = keys[left] != keys[right]
                    left = left[is_new_pair]
                    right = right[is_new_pair]
            if len(left):
                yield build_shortlist(tile, np.array([0, len(tile)]), left, right)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify shortlisted pairs and emit each linked vector's link count and component ``root`` within the tile."""
        for tile in _iter_tiles(batches):
            unit_vectors = _unit_vectors(tile)
            member_counts = tile["members"].to_numpy()
            left, right = shortlisted_pairs(tile, np.array([0, len(tile)]))
            is_similar = (unit_vectors @ unit_vectors.T)[left, right] >= self.threshold
            left, right = left[is_similar], right[is_similar]
            link_counts = np.bincount(
                left, member_counts[right], len(tile)
            ) + np.bincount(right, member_counts[left], len(tile))
            roots = tile["id"].take(min_component_labels(len(tile), left, right))
            result = tile.select(MEMBER_KEY).append_column("root", roots)
            yield result.append_column(
                "links", pa.array(link_counts.astype(np.int64))
            ).filter(link_counts > 0)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in arrays.iter_complete_groups(batches, "tile"):
        yield from (batch[start:stop] for start, stop in pairwise(offsets))


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))


def _find_confirmed_links(
    distinct_vectors: DataFrame, search: _SimilaritySearch, block_vectors: int
) -> DataFrame:
    """Run the search and return the output of `_SimilaritySearch.confirm` for all tiles."""
    codes = materialize(
        distinct_vectors.select(*MEMBER_KEY, "vector").mapInArrow(
            partial(_SimilaritySearch.encode, search), _CODES_SCHEMA
        )
    )
    members = codes.select("*", F.posexplode("keys").alias("table", "key"))
    members = members.withColumn("bucket", F.xxhash64("dimension", "table", "key"))
    bucket_sizes = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    n_blocks = F.ceil(F.col("members") / block_vectors)
    tiles = replicate_to_tiles(
        join_skewed_groups(members, bucket_sizes, "bucket", "id"),
        F.pmod(F.xxhash64("id"), n_blocks),
        n_blocks,
    )
    tiles = tiles.select(
        "tile", "side", "table", *MEMBER_KEY, "dimension", "code", "factors"
    )
    candidates = repartition_and_sort(tiles, "tile", "side", *MEMBER_KEY).mapInArrow(
        partial(_SimilaritySearch.screen, search), SHORTLIST_SCHEMA
    )
    candidate_vectors = repartition_and_sort(
        candidates.join(distinct_vectors.drop("digest"), MEMBER_KEY), "tile", "slot"
    )
    return materialize(
        candidate_vectors.mapInArrow(
            partial(_SimilaritySearch.confirm, search),
            "id long, variant int, root long, links long",
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-4,
    deviations: float = 5.0,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by ``embedding``, returning only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked if their cosine similarity is at least ``threshold``. A pair exactly at the threshold shares
    no bucket with probability ``miss_probability``, and is pruned only if its estimate is off by ``deviations``
    standard deviations; more similar pairs are missed far less often. ``component_id`` is the smallest id in the
    connected component, and that row is the one kept. Counting links within a dense cluster of distinct but similar
    vectors takes quadratic work, which is distributed across tiles.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Rows with a null id
    also have no links; they are kept and have a null component. Vectors of different dimensions are never linked.
    Duplicate rows count as links of each other, and rows with the same id belong to the same component. Empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0, and at 1 at most")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.when(
        is_valid & F.col("vec_id").isNotNull(),
        F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)),
    )
    hashed_rows = embeddings.select(
        F.col("vec_id").cast("long"), digest.alias("digest"), vector.alias("vector")
    )
    distinct_vectors = materialize(
        hashed_rows.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(
            F.min("vec_id").alias("id"),
            F.hash("digest").alias("variant"),
            F.count("*").alias("members"),
        )
    )
    key_bits = max(
        _MIN_KEY_BITS, (distinct_vectors.count() // _BUCKET_VECTORS).bit_length()
    )
    search = _SimilaritySearch(
        threshold,
        deviations,
        key_bits,
        tables_needed(key_bits, threshold, miss_probability),
        seed,
    )
    confirmed_links = _find_confirmed_links(distinct_vectors, search, block_vectors)

    link_counts = distinct_vectors.drop("vector").join(
        confirmed_links.groupBy(*MEMBER_KEY).agg(F.sum("links").alias("links")),
        MEMBER_KEY,
        "left",
    )
    valid_rows = join_skewed_groups(
        hashed_rows.select("vec_id", "digest"),
        materialize(link_counts),
        "digest",
        "vec_id",
    )
    valid_rows = materialize(
        valid_rows.select(
            "vec_id", "id", F.expr("members - 1 + coalesce(links, 0)").alias("n_links")
        )
    )
    edges = (
        valid_rows.select("vec_id", "id")
        .union(confirmed_links.select("id", "root"))
        .toDF("a", "b")
        .filter("a != b")
    )
    invalid_rows = hashed_rows.filter("digest IS NULL").select("vec_id", F.lit(0))
    component_id = F.coalesce("component_id", "vec_id")
    return (
        valid_rows.select("vec_id", "n_links")
        .union(invalid_rows)
        .join(component_ids(edges).withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .withColumns(
            {
                "component_id": component_id,
                "kept": component_id.eqNullSafe(F.col("vec_id")),
            }
        )
    )
