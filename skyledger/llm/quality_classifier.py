"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

Each word yields three features: the word itself, its shape, and its repetition flags. These are hashed into a shared
feature space. A feature's value is the square root of its frequency per word, which normalizes for text length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.frames import text_bytes, with_struct_fields
from skyledger.llm.ordinal import Features, OrdinalModel, fit_ordinal, sample_examples

FEATURE_BITS = 18
_BATCH_BYTES = 1 << 20


def _byte_shape(byte: int) -> int:
    character = bytes([byte])
    if character.islower() or byte >= 0x80:
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


def _word_shapes(words: arrays.Words) -> np.ndarray:
    """Encode each word's first byte and last two bytes, mapping letters and digits to their character class."""
    last_positions = words.starts + words.lengths - 1
    positions = (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    )
    first, second_last, last = (_BYTE_SHAPES[words.data[pos]] for pos in positions)
    return (first << np.uint64(16)) | (second_last << np.uint64(8)) | last


def _repetition_flags(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag each word with 1 if it equals the previous word, plus 2 if the bigram ending at it repeats in its text."""
    prev_hashes = np.where(
        arrays.mark_run_starts(text_indices), np.uint64(0), np.roll(hashes, 1)
    )
    _, bigram_ids = arrays.distinct(
        arrays.mix64(prev_hashes + text_indices.view(np.uint64)) + hashes
    )
    return (
        (hashes == prev_hashes) + 2 * (np.bincount(bigram_ids)[bigram_ids] > 1)
    ).astype(np.uint64)


def hashed_features(texts: pa.Array) -> Features:
    """Compute hashed features for each full text. A text without words has no features."""
    words = arrays.split_words(texts, fold_case=False)
    hashes = words.hashes()
    text_indices = arrays.parent_indices(words.counts)
    raw_features = np.stack(
        [hashes, _word_shapes(words), _repetition_flags(hashes, text_indices)]
    )
    feature_indices = (raw_features * arrays.GOLDEN_GAMMA) >> np.uint64(
        64 - FEATURE_BITS
    )
    keys = np.sort(
        (text_indices << FEATURE_BITS) | feature_indices.view(np.int64), axis=None
    )
    run_starts = np.flatnonzero(arrays.mark_run_starts(keys))
    rows, columns = np.divmod(keys[run_starts], 1 << FEATURE_BITS)
    frequencies = np.diff(run_starts, append=len(keys)) / words.counts[rows]
    return Features(
        columns, np.sqrt(frequencies), np.bincount(rows, minlength=len(texts))
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 8_000,
    max_entries: int = 3_000_000,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a quality model on ``ratings``, which map ``doc_id`` to a ``grade`` from 0 (worst) to ``n_grades - 1``.

    Training samples at most ``max_examples`` rated documents and ``max_entries`` feature entries in total. Null or
    out-of-range ratings and texts without words are ignored. A document rated twice counts as two examples.
    """
    if n_grades < 2:
        raise ValueError("there must be two grades at least")
    ratings = ratings.filter(F.col("grade").between(0, n_grades - 1))
    features, grades = sample_examples(
        documents, ratings, hashed_features, max_examples, max_entries
    )
    has_words = features.counts > 0
    features = features._replace(counts=features.counts[has_words])
    return fit_ordinal(
        features, grades[has_words], n_grades, 1 << FEATURE_BITS, penalty
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and the ``kept`` flag.

    A document is kept if its tail probability is at least ``min_probability``. Null texts and texts without words get
    grade 0 with probability 1. Each row is scored independently on its full text, so duplicate rows get identical
    results. Empty input gives empty output.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")

    def grade_slice(texts: pa.Array) -> pa.Array:
        features = hashed_features(texts)
        tail_probs = model.tails(features) * (features.counts > 0)[:, None]
        fields = [
            tail_probs.sum(axis=1),
            tail_probs[:, min_grade - 1],
            tail_probs[:, min_grade - 1] >= min_probability,
        ]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability", "kept"]
        )

    @F.arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def grade_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_text_slices(grade_slice, texts, _BATCH_BYTES)

    return with_struct_fields(documents, grade_udf(text_bytes()))
