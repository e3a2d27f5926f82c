"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into slightly overlapping chunks, which are pre-tokenized in parallel. A chunk that starts in the
middle of a pre-token initially produces incorrect boundaries. Because the split pattern has no lookbehind, all
boundaries are correct from the first one shared with the previous chunk, so the two chunks are merged at that point.
The resulting pre-tokens are then deduplicated per batch and encoded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    release_memory,
    text_slices,
)
from skyledger.llm.frames import let, text_or_empty, temp_column_name
from skyledger.llm.vocabulary import Vocabulary

# Pre-tokenization pattern for the public 50k byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class Splitter:
    """Splits texts into chunks of ``chunk`` plus ``overlap`` characters, and chunks into pre-tokens.

    Matches of ``pattern`` must cover any input completely, use no lookbehind, and depend on at most ``lookahead``
    characters past the end of the match.
    """

    pattern: str = SPLIT_PATTERN
    chunk: int = 16_384
    overlap: int = 128
    lookahead: int = 3

    def chunks(self, text: Column) -> Column:
        """Split a text into overlapping chunks."""

        def add_overlap(base_chunks: Column) -> Column:
            overlaps = F.transform(
                F.slice(base_chunks, 2, F.size(base_chunks)),
                lambda chunk: chunk.substr(1, self.overlap),
            )
            return F.zip_with(
                base_chunks,
                overlaps,
                lambda chunk, overlap: F.concat_ws("", chunk, overlap),
            )

        return let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{self.chunk}}}+"), 0),
            add_overlap,
        )

    def pieces(self, text: str) -> list[str]:
        """Split a single chunk into pre-tokens."""
        return regex.findall(self.pattern, text)

    def boundaries(self, chunk: str) -> bytes:
        """Return a bitmap of pre-token starts, excluding those near the end that could depend on the following text."""
        is_boundary = np.zeros(len(chunk) + 1, bool)
        is_boundary[
            lengths_to_offsets(np.fromiter(map(len, self.pieces(chunk)), np.int64))
        ] = True
        return np.packbits(is_boundary[: max(0, len(chunk) - self.lookahead)]).tobytes()

    def stitch(self, text: str, bitmaps: Sequence[bytes]) -> list[str]:
        """Merge the per-chunk boundary bitmaps and return the pre-tokens of the full text.

        If two chunks share no boundary, e.g. within a pre-token longer than the overlap, matching resumes from the
        last confirmed boundary until it reaches a boundary of the later chunk.
        """
        pattern, offsets = regex.compile(self.pattern), [0]
        for chunk_idx, bitmap in enumerate(bitmaps):
            chunk_boundaries = (
                np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
                + chunk_idx * self.chunk
            )
            while (idx := np.searchsorted(chunk_boundaries, offsets[-1])) < len(
                chunk_boundaries
            ):
                if chunk_boundaries[idx] == offsets[-1]:
                    offsets += chunk_boundaries[idx + 1 :].tolist()
                    break
                offsets.append(pattern.match(text, offsets[-1]).end())
        return [
            text[start:stop] for start, stop in pairwise(offsets)
        ] + pattern.findall(text, offsets[-1])


def _with_boundaries(
    documents: DataFrame, text: Column, output_col: str, splitter: Splitter
) -> DataFrame:
    """Add per-chunk boundary bitmaps. Single-chunk texts need no merging, so they get null and skip the shuffle."""

    @F.arrow_udf("binary")
    def find_boundaries(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [splitter.boundaries(chunk.as_py()) for chunk in chunks], pa.binary()
        )

    join_key = temp_column_name()
    is_long = F.length(text) > splitter.chunk
    long_docs_df = documents.filter(is_long).withColumn(
        join_key, F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(text, 256))
    )
    boundaries_df = (
        long_docs_df.select(
            join_key, F.posexplode_outer(splitter.chunks(text)).alias("number", "chunk")
        )
        .repartition(join_key, "number")
        .select(
            join_key,
            F.struct("number", find_boundaries("chunk").alias("bitmap")).alias("found"),
        )
        .groupBy(join_key)
        .agg(F.collect_list("found").alias("found"))
        .select(join_key, F.sort_array("found").alias("found"))
    )
    deduped_chunks = F.filter(
        "found",
        lambda entry, i: ~entry["number"].eqNullSafe(F.get("found", i - 1)["number"]),
    )
    joined_df = long_docs_df.join(
        boundaries_df.select(join_key, deduped_chunks["bitmap"].alias(output_col)),
        join_key,
        "left",
    ).drop(join_key)
    return documents.filter(~is_long).unionByName(joined_df, allowMissingColumns=True)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, splitter: Splitter = Splitter()
) -> DataFrame:
    """Add ``token_ids`` for the full text. The ids do not depend on the chunk or overlap size.

    Special token strings are encoded as ordinary text. A null or empty text produces no ids, and invalid UTF-8 bytes
    are treated as U+FFFD. Duplicate rows and rows with a null or non-unique ``doc_id`` each get the ids of their own
    text. Empty input returns no rows.
    """

    def encode_slice(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        pretokens_by_text = [
            pa.array(
                (
                    splitter.stitch(text, text_bitmaps)
                    if text_bitmaps
                    else splitter.pieces(text)
                ),
                pa.string(),
            )
            for text, text_bitmaps in zip(texts.to_pylist(), bitmaps.to_pylist())
        ]
        pretokens = pa.concat_arrays(pretokens_by_text).dictionary_encode()
        ids = vocabulary.encode(pretokens.dictionary).take(pretokens.indices)
        return list_array(
            ids.flatten(),
            np.diff(
                ids.offsets.to_numpy()[
                    lengths_to_offsets(
                        [len(text_pretokens) for text_pretokens in pretokens_by_text]
                    )
                ]
            ),
        )

    # Yield each slice as soon as it is encoded to avoid holding a whole batch of ids in memory.
    @F.arrow_udf("array<int>")
    def compute_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, bitmaps in batches:
            for row_slice in text_slices(texts, _BATCH_BYTES):
                yield encode_slice(texts[row_slice], bitmaps[row_slice])
        release_memory()

    text = F.make_valid_utf8(text_or_empty())
    boundaries_col = temp_column_name()
    with_boundaries_df = _with_boundaries(documents, text, boundaries_col, splitter)
    return with_boundaries_df.withColumn(
        "token_ids", compute_token_ids(text, boundaries_col)
    ).drop(boundaries_col)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated raw bytes of ``token_ids``. Null decodes to empty bytes; unknown ids raise."""

    # Passing the ids through lets Spark run the encode and decode UDFs in the same Python worker.
    @F.arrow_udf("token_ids array<int>, decoded binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
            )
        release_memory()

    result_col = temp_column_name()
    fields = {name: F.col(result_col)[name] for name in ("token_ids", "decoded")}
    return (
        encoded_df.withColumn(result_col, decode_batches("token_ids"))
        .withColumns(fields)
        .drop(result_col)
    )
