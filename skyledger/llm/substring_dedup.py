"""Byte-exact substring deduplication with a partitioned suffix array.

A *window* is a substring of the minimum match length. A corpus-wide suffix array would not fit in a single task, so
windows are partitioned such that identical ones are always co-located:

1. Each window's *anchor* is the shorter substring within it that has the smallest hash (Schleimer, Wilkerson
   and Aiken, "Winnowing", 2003). Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a duplicate. All other segments are candidates.
3. Candidates are deduplicated and grouped by anchor into blocks. Each block's Burrows-Wheeler transform sorts its
   windows into classes of identical bytes (see `bwt`), and the first occurrence in each class is recorded.
4. Bytes covered by candidate windows that are not first occurrences are removed from the document.

Hashes are only used to partition windows. Duplicates are detected by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.bwt import MAX_BLOCK_BYTES, substring_class_ids
from skyledger.llm.frames import (
    join_skewed_groups,
    let,
    repartition_and_sort,
    materialize,
    text_bytes,
    temp_column_name,
    with_struct_fields,
)
from skyledger.operators.skew import broadcast_if_small

_SCAN_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_BLOCK_BYTES = 1 << 18
# The variant is a text hash that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["id", "variant"]
_RUNS_SCHEMA = "id long, variant int, start int, windows int"


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    hashes = arrays.sliding_uint64(data) << np.uint64(8 * max(0, 8 - width))
    covered = min(width, 8)
    while covered < width:
        step = min(covered, width - covered)
        mixed = hashes[:-step] * arrays.GOLDEN_GAMMA
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[step:]
        covered = covered + step
    return arrays.mix64(hashes[: len(data) - width + 1])


def _anchor_changes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hashes of the new anchors."""
    anchor_width = max(1, length * 8 // 25)
    hashes_per_window = length - anchor_width + 1
    starts = []
    anchors = []
    prev_position = -1
    for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = _window_hashes(
            data[scan_start : scan_start + _SCAN_BYTES + length - 1], anchor_width
        )
        rolling_min = (hashes.view(np.int64) & -(1 << 32)) | np.arange(len(hashes))
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        change_offsets = np.flatnonzero(arrays.mark_run_starts(rolling_min))
        anchor_positions = rolling_min[change_offsets] & 0xFFFFFFFF
        continues_previous = int(scan_start + anchor_positions[0] == prev_position)
        starts.append(scan_start + change_offsets[continues_previous:])
        anchors.append(hashes[anchor_positions[continues_previous:]])
        prev_position = scan_start + anchor_positions[-1]
    return np.concatenate(starts), np.concatenate(anchors)


def _split_into_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the windows of each text into segments.

    Segments that share an anchor within a batch are flagged as ``repeated`` up front. Only one of them is needed to
    match against other batches, so the rest get a ``salt`` to prevent frequent anchors from causing partition skew.
    """
    for batch in batches:
        for row_slice in arrays.text_slices(batch["bytes"], _BATCH_BYTES):
            rows = batch[row_slice]
            data, offsets = arrays.flatten_bytes(rows["bytes"])
            change_offsets, anchors = _anchor_changes(data, length)
            starts = np.sort(np.concatenate([change_offsets, offsets[:-1]]))
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            window_counts = (
                np.minimum(
                    np.append(starts[1:], len(data)), offsets[row_idx + 1] - length + 1
                )
                - starts
            )
            starts = starts[window_counts > 0]
            row_idx = row_idx[window_counts > 0]
            window_counts = window_counts[window_counts > 0]
            anchors = anchors[
                np.searchsorted(change_offsets, starts, "right") - 1
            ].view(np.int64)
            unique_idx, inverse_idx = arrays.distinct(anchors)
            salt = (starts + 1).astype(np.int32)
            salt[unique_idx] = 0
            yield pa.record_batch(
                {
                    "id": rows["id"].take(row_idx),
                    "variant": rows["variant"].take(row_idx),
                    "start": (starts - offsets[row_idx]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "anchor": anchors,
                    "salt": salt,
                    "repeated": np.bincount(inverse_idx)[inverse_idx] > 1,
                }
            )


def _find_candidate_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once in the corpus."""
    segments_df = texts_df.mapInArrow(
        partial(_split_into_segments, length),
        f"{_RUNS_SCHEMA}, anchor long, salt int, repeated boolean",
    )
    return (
        segments_df.withColumn(
            "met", F.count("*").over(Window.partitionBy("anchor", "salt"))
        )
        .filter("repeated OR met > 1")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("segments"))
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, since later copies cannot contain a first occurrence."""
    earliest = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest")
    return (
        segments_df.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("anchor", "bytes", "earliest.*")
    )


def _split_skewed_anchors(
    segments_df: DataFrame, length: int, max_group_bytes: int
) -> DataFrame:
    """Split anchor groups larger than ``max_group_bytes`` into single windows, each anchored by its own hash."""
    group_sizes_df = segments_df.groupBy("anchor").agg(
        F.count("*").alias("members"), F.sum(F.length("bytes")).alias("size")
    )
    skewed_anchors_df = materialize(
        group_sizes_df.filter(F.col("size") > max_group_bytes)
    )
    if skewed_anchors_df.isEmpty():
        return segments_df
    windows_df = (
        join_skewed_groups(segments_df, skewed_anchors_df, "anchor", "id")
        .withColumn("skip", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)))
        .withColumns(
            {
                "bytes": F.expr(f"substring(bytes, skip + 1, {length})"),
                "start": F.expr("start + skip"),
            }
        )
        .withColumn("anchor", F.xxhash64("bytes"))
    )
    non_skewed_df = segments_df.join(
        broadcast_if_small(skewed_anchors_df.select("anchor")), "anchor", "left_anti"
    )
    return non_skewed_df.unionByName(_deduplicate_segments(windows_df))


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one block of segments at a time and yield the runs of windows that are first occurrences."""
    for block, _ in arrays.group_slices(batches, "anchor", "bytes", _BLOCK_BYTES):
        block = block.sort_by(
            [(column, "ascending") for column in (*_DOCUMENT_KEY, "start")]
        )
        data, offsets = arrays.flatten_bytes(block["bytes"])
        window_starts = arrays.concat_ranges(
            offsets[:-1], np.diff(offsets) - length + 1
        )
        class_ids = substring_class_ids(data, length)[window_starts]
        first_offsets = np.full(len(data) + 1, len(data))
        np.minimum.at(first_offsets, class_ids, window_starts)
        is_first_occurrence = np.zeros(len(data), bool)
        is_first_occurrence[first_offsets[class_ids]] = True
        starts, counts = arrays.find_true_runs(is_first_occurrence)
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "id": block["id"].take(segment_idx),
                "variant": block["variant"].take(segment_idx),
                "start": (
                    block["start"].to_numpy()[segment_idx]
                    + starts
                    - offsets[segment_idx]
                ).astype(np.int32),
                "windows": counts.astype(np.int32),
            }
        )


def _merge_duplicate_windows(
    length: int, candidates: pa.Array, first_occurrences: pa.Array
) -> pa.Array:
    """Merge each document's candidate windows, excluding first occurrences, into maximal byte spans."""

    def get_run_bounds(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat_runs = runs.flatten()
        starts = (
            arrays.parent_indices(runs.value_lengths().fill_null(0).to_numpy()) << 32
        ) + flat_runs.field("start").to_numpy()
        return starts, starts + flat_runs.field("windows").to_numpy()

    (candidate_starts, candidate_stops), (first_starts, first_stops) = get_run_bounds(
        candidates
    ), get_run_bounds(first_occurrences)
    # First occurrences lie within candidates, so pairing the sorted starts and stops gives the interval difference.
    run_starts = np.sort(np.concatenate([candidate_starts, first_stops]))
    run_stops = np.sort(np.concatenate([candidate_stops, first_starts]))
    starts, stops = (
        run_starts[run_starts < run_stops],
        run_stops[run_starts < run_stops] + length - 1,
    )
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    starts, stops = starts[has_gap[:-1]], stops[has_gap[1:]]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return arrays.list_array(
        spans, np.bincount(starts >> 32, minlength=len(candidates))
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, max_group_bytes: int
) -> DataFrame:
    """Return the duplicate byte ``spans`` of each document that has any."""

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def compute_spans(candidates: pa.Array, first_occurrences: pa.Array) -> pa.Array:
        return _merge_duplicate_windows(length, candidates, first_occurrences)

    def extract_segments(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            return segment.withField(
                "bytes",
                data.substr(segment["start"] + 1, segment["windows"] + length - 1),
            )

        return F.transform("segments", with_bytes)

    candidates_df = materialize(_find_candidate_segments(texts_df, length))
    # A text's segments overlap, so they compress well while adjacent. Materializing frees the join's shuffle files.
    segments_df = materialize(
        texts_df.join(candidates_df, _DOCUMENT_KEY).select(
            *_DOCUMENT_KEY, F.inline_outer(let(F.col("bytes"), extract_segments))
        )
    )
    blocks_df = repartition_and_sort(
        _split_skewed_anchors(
            materialize(_deduplicate_segments(segments_df)), length, max_group_bytes
        ),
        "anchor",
    )
    first_occurrences_df = (
        blocks_df.mapInArrow(partial(_find_first_occurrences, length), _RUNS_SCHEMA)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("originals"))
    )
    joined_df = candidates_df.join(first_occurrences_df, _DOCUMENT_KEY, "left")
    return materialize(
        joined_df.select(
            *_DOCUMENT_KEY, compute_spans("segments", "originals").alias("spans")
        )
    ).filter("size(spans) > 0")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``, which must be sorted in ascending order."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["start"], F.array(F.length(data)))
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Expand spans to UTF-8 character boundaries."""

    def find_char_boundary(position: Column, direction: int) -> Column:
        offsets = [position + direction * step for step in range(4)]
        char_starts = [
            F.when(~data.substr(offset + 1, F.lit(1)).between(b"\x80", b"\xbf"), offset)
            for offset in offsets
        ]
        return F.coalesce(*char_starts, position)

    return F.transform(
        spans,
        lambda span: F.struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["stop"], 1).alias("stop"),
        ),
    )


def remove_repeats(
    documents: DataFrame, min_length: int = 100, max_group_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts at a lower offset in the same text. Substrings
    never cross documents, may overlap, and are matched against the original input. Adds ``n_bytes``, ``n_removed``,
    the maximal removed ``spans`` (zero-based ``start``, exclusive ``stop``), the remaining ``kept_bytes``, and
    ``kept_text``, which also omits partially removed characters. A task indexes at most ``max_group_bytes`` per
    anchor at a time.

    A null text is treated as empty, but its ``kept_text`` stays null. Rows with a null id cannot be ordered and are
    left unchanged. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash. Empty input returns no rows.
    """
    if not 2 <= min_length <= max_group_bytes <= MAX_BLOCK_BYTES:
        raise ValueError(
            f"need 2 <= min_length <= max_group_bytes <= {MAX_BLOCK_BYTES}"
        )
    key_exprs = [F.col("doc_id").cast("long"), F.hash("text")]
    texts_df = documents.select(*key_exprs, text_bytes()).toDF(*_DOCUMENT_KEY, "bytes")
    texts_df = texts_df.filter(f"id IS NOT NULL AND length(bytes) >= {min_length}")
    *join_keys, spans_col = temp_cols = [temp_column_name() for _ in range(3)]
    spans_df = _find_repeated_spans(texts_df, min_length, max_group_bytes).toDF(
        *temp_cols
    )
    spans_df = broadcast_if_small(
        spans_df, count=spans_df.agg(F.sum(F.size(spans_col))).first()[0] or 0
    )
    spans = F.coalesce(spans_col, F.array())

    def build_result_struct(data: Column) -> Column:
        kept_text = let(
            _align_spans_to_utf8(data, spans),
            lambda aligned_spans: _remove_spans(data, aligned_spans),
        ).cast("string")
        n_removed = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        )
        return F.struct(
            F.length(data).cast("long").alias("n_bytes"),
            n_removed.cast("long").alias("n_removed"),
            spans.alias("spans"),
            _remove_spans(data, spans).alias("kept_bytes"),
            F.when(F.col("text").isNotNull(), kept_text).alias("kept_text"),
        )

    joined_df = documents.withColumns(dict(zip(join_keys, key_exprs))).join(
        spans_df, join_keys, "left"
    )
    return with_struct_fields(joined_df, let(text_bytes(), build_result_struct)).drop(
        *temp_cols
    )
