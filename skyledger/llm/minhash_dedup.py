"""Near-duplicate detection: generate candidates with LSH, filter by odd sketch, and verify on full shingle sets.

Documents with identical shingle sets are deduplicated before the search. The rest are bucketed by each band of their
MinHash signature and linked in two passes, so the cost of a large duplicate group is linear in its size:

1. Compare each member of a bucket with its leader (the smallest id). This connects almost all of a group.
2. Split buckets that still span multiple components into tiles, and compare the remaining cross-component pairs.
   This ensures that no link that would change a group is skipped, regardless of bucket size.

A document compared with many others is a hot key in two joins; adaptive query execution splits the skewed partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyledger.llm import arrays
from skyledger.llm.frames import (
    join_skewed_groups,
    repartition_and_sort,
    materialize,
    text_bytes,
)
from skyledger.llm.minhash import MinHash
from skyledger.llm.tiles import (
    MEMBER_KEY,
    SHORTLIST_SCHEMA,
    component_ids,
    build_shortlist,
    shortlisted_pairs,
    replicate_to_tiles,
)
from skyledger.operators.components import label_components
from skyledger.operators.skew import broadcast_if_small

BLOCK_DOCUMENTS = 512
# A document's weight grows by one per this many bytes, which also bounds the text size of a block.
_DOCUMENT_BYTES = 4096
_BATCH_BYTES = 1 << 19
_BATCH_PAIRS = 1 << 17
_SKETCH_SCHEMA = "id long, variant int, n_shingles long, weight long, fingerprint binary, odd binary, bands array<long>"


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.text_slices(batch["bytes"], _BATCH_BYTES):
            rows = batch[row_slice]
            shingle_sets = minhash.shingle_sets(rows["bytes"])
            signatures = minhash.sample(
                [
                    shingles if len(shingles) else np.zeros(1, np.uint64)
                    for shingles in shingle_sets
                ]
            )
            band_keys = minhash.band_keys(signatures)
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "variant": rows["variant"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "weight": 1
                    + np.diff(arrays.flatten_bytes(rows["bytes"])[1])
                    // _DOCUMENT_BYTES,
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "odd": arrays.pack_rows(minhash.odd_sketches(signatures)),
                    "bands": arrays.list_array(
                        band_keys.ravel(), np.full(len(band_keys), band_keys.shape[1])
                    ),
                }
            )


def _screen_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shortlist each tile's cross-component pairs that pass the odd sketch filter and share no earlier band."""
    for batch, tile_offsets in arrays.iter_complete_groups(batches, "tile"):
        for rows, offsets in arrays.slice_groups_by_size(
            batch, tile_offsets, np.diff(tile_offsets) ** 2, 2 * _BATCH_PAIRS
        ):
            side = rows["side"].to_numpy()
            component = rows["component"].to_numpy()
            tile_sizes = np.diff(offsets)
            tile_ends = np.repeat(offsets[1:], tile_sizes)
            right_side_counts = np.repeat(
                np.add.reduceat(side > 0, offsets[:-1], dtype=np.int64), tile_sizes
            )
            pair_counts = np.select(
                [side < 0, side == 0],
                [right_side_counts, tile_ends - np.arange(len(rows)) - 1],
            )
            left = arrays.parent_indices(pair_counts)
            right = arrays.concat_ranges(tile_ends - pair_counts, pair_counts)

            sketches = arrays.unpack_rows(rows["odd"], np.uint64)
            is_candidate = (
                minhash.estimate(sketches[left], sketches[right])
                >= minhash.lowest_estimate()
            )
            is_candidate &= component[left] != component[right]
            left = left[is_candidate]
            right = right[is_candidate]
            band_keys = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
            no_earlier_match = (band_keys[left] == band_keys[right]).argmax(
                axis=1
            ) >= rows["band"].to_numpy()[left]
            yield build_shortlist(
                rows, offsets, left[no_earlier_match], right[no_earlier_match]
            )


def _verify_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    for rows, offsets in arrays.group_slices(batches, "tile", "bytes", _BATCH_BYTES):
        shingle_sets = minhash.shingle_sets(rows["bytes"])
        left, right = shortlisted_pairs(rows, offsets)
        run_starts = np.flatnonzero(arrays.mark_run_starts(left))
        component = np.arange(len(rows))
        for row_idx, candidates in zip(
            left[run_starts], np.split(right, run_starts[1:])
        ):
            if len(
                candidates := candidates[component[candidates] != component[row_idx]]
            ):
                merge_mask = np.zeros(len(rows), bool)
                merge_mask[
                    component[
                        candidates[
                            minhash.are_similar(
                                shingle_sets[row_idx],
                                [shingle_sets[i] for i in candidates],
                            )
                        ]
                    ]
                ] = True
                component[merge_mask[component]] = component[row_idx]
        linked = np.flatnonzero(component != np.arange(len(rows)))
        yield pa.record_batch(
            {"a": rows["id"].take(linked), "b": rows["id"].take(component[linked])}
        )


def _find_duplicate_links(
    tiles: DataFrame, unique_sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links that connect each tile's near-duplicates, fetching text only for shortlisted documents."""
    sketches = unique_sketches.select(*MEMBER_KEY, "odd", "bands")
    tile_sketches = tiles.select("tile", "side", "band", "component", "id").join(
        sketches, "id"
    )
    candidates = materialize(
        repartition_and_sort(tile_sketches, "tile", "side", *MEMBER_KEY).mapInArrow(
            partial(_screen_candidate_pairs, minhash), SHORTLIST_SCHEMA
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    candidates_with_text = repartition_and_sort(
        candidates.join(candidate_texts, MEMBER_KEY), "tile", "slot"
    )
    return materialize(
        candidates_with_text.mapInArrow(
            partial(_verify_candidate_pairs, minhash), "a long, b long"
        )
    )


def _assign_bucket_leaders(unique_sketches: DataFrame) -> DataFrame:
    """Return each LSH bucket's non-leader members, with the bucket's smallest id as their ``leader``."""
    members = unique_sketches.select(
        "id", "weight", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("id").alias("leader")
    )
    members_with_leader = join_skewed_groups(
        members, materialize(buckets.filter("members > 1")), "bucket", "id"
    )
    return materialize(members_with_leader.filter("id != leader").drop("members"))


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build a two-document tile for each distinct (follower, leader) pair."""
    member_id = F.explode(F.array("id", "leader")).alias("id")
    pairs = (
        followers.select("id", "leader")
        .distinct()
        .select(F.xxhash64("id", "leader").alias("tile"), member_id)
    )
    return pairs.withColumns(
        {"side": F.lit(0).cast("byte"), "band": F.lit(0), "component": F.col("id")}
    )


def _build_cross_component_tiles(
    followers: DataFrame, links: DataFrame, block_documents: int
) -> DataFrame:
    """Build tiles for buckets that span multiple components, skipping block pairs within the largest component."""
    members = materialize(
        label_components(followers.withColumn("node", F.col("id")), links)
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("members")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_documents).alias("joined_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_documents).alias(
            "open_blocks"
        ),
    )
    in_largest = F.col("component") == F.col("largest")
    n_other_blocks = F.col("open_blocks")
    n_largest_blocks = F.col("joined_blocks")
    return replicate_to_tiles(
        join_skewed_groups(
            members, materialize(buckets.filter(n_other_blocks > 0)), "bucket", "id"
        ),
        block=F.when(
            in_largest, n_other_blocks + F.pmod(F.xxhash64("id"), n_largest_blocks)
        ).otherwise(F.pmod(F.xxhash64("id"), n_other_blocks)),
        partner_blocks=F.when(in_largest, n_other_blocks).otherwise(
            n_other_blocks + n_largest_blocks
        ),
    )


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near-duplicate documents, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the threshold. ASCII letters
    are lowercased. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are kept with a null
    component. Rows that share an id are one document, linked through any of its texts. Empty input gives empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.hash("text"), text_bytes()
    ).toDF(*MEMBER_KEY, "bytes")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    representative = F.min(F.struct(*MEMBER_KEY, "weight", "odd", "bands")).alias(
        "first"
    )
    unique_sketches = valid_sketches.groupBy("fingerprint").agg(
        representative, F.count("*").alias("members")
    )
    unique_sketches = materialize(
        unique_sketches.select("fingerprint", "members", "first.*")
    )

    exact_groups = unique_sketches.filter("members > 1").select(
        "fingerprint", "members", F.col("id").alias("b")
    )
    exact_links = join_skewed_groups(
        valid_sketches.select("fingerprint", F.col("id").alias("a")),
        exact_groups,
        "fingerprint",
        "a",
    )
    followers = _assign_bucket_leaders(unique_sketches)
    leader_links = _find_duplicate_links(
        _build_leader_tiles(followers), unique_sketches, texts, minhash
    )
    cross_component_links = _find_duplicate_links(
        _build_cross_component_tiles(followers, leader_links, block_documents),
        unique_sketches,
        texts,
        minhash,
    )
    components = component_ids(
        materialize(
            exact_links.select("a", "b")
            .filter("a != b")
            .union(leader_links)
            .union(cross_component_links)
        )
    )

    component_id = F.coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with their original columns, deduplicated on id and text."""
    status_counts = (
        near_duplicate_groups(documents, minhash).groupBy("doc_id", "kept").count()
    )
    duplicates = materialize(
        status_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        deduplicated = deduplicated.union(
            documents.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.select(
        *(deduplicated[f"`{name}`"] for name in documents.columns)
    )
