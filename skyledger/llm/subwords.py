"""Encode a corpus as subword ids, materialized once for reuse across training and scoring passes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.frames import materialize, text_bytes
from skyledger.llm.vocabulary import Vocabulary

HELD_OUT = -1
# Training texts are split across successive phases in these proportions.
PHASE_SHARES = (1, 5, 10)
INSIDE_WORD, WORD_START, END = range(3)
_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class Alphabet:
    """The token type of each vocabulary id, plus a final end-of-text id."""

    kinds: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Alphabet":
        """Classify a vocabulary's tokens. Words are encoded with a leading space, which marks word-start tokens."""
        is_word_start = (
            pc.starts_with(vocabulary.tokens, " ")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return cls(np.append(np.where(is_word_start, WORD_START, INSIDE_WORD), END))

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every id."""
        return np.min_scalar_type(len(self.kinds))

    def unpack(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the packed texts and the number of ids per text."""
        data, offsets = arrays.flatten_bytes(packed_ids)
        return data.view(self.dtype), np.diff(offsets) // self.dtype.itemsize

    def words(self, packed_ids: pa.Array) -> arrays.Words:
        """Split packed texts into words, each a sequence of subword ids. The end-of-text id counts as a word."""
        ids, lengths = self.unpack(packed_ids)
        starts = np.flatnonzero((self.kinds != INSIDE_WORD).take(ids))
        itemsize = self.dtype.itemsize
        word_counts = np.diff(
            np.searchsorted(starts, arrays.lengths_to_offsets(lengths))
        )
        return arrays.Words(
            ids.view(np.uint8),
            starts * itemsize,
            np.diff(starts, append=len(ids)) * itemsize,
            word_counts,
        )


def encode_corpus(
    documents: DataFrame, is_held_out: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Materialize a table of ``doc_id``, a unique ``row`` id, packed ``ids`` and the training ``phase`` or `HELD_OUT`.

    Texts are split on ASCII whitespace with A-Z lowercased, encoded, and terminated with the end-of-text id.
    """
    dtype = Alphabet.of(vocabulary).dtype

    def encode_slice(texts: pa.Array) -> pa.Array:
        words = arrays.split_words(texts)
        unique_idx, inverse_idx = arrays.distinct(words.hashes())
        ids = vocabulary.encode(
            pc.binary_join_element_wise(b" ", words.spelled(unique_idx), b"")
        ).take(inverse_idx)
        offsets = ids.offsets.to_numpy()[arrays.lengths_to_offsets(words.counts)]
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(dtype), offsets[1:], vocabulary.size
        )
        return arrays.binary_array(
            terminated_ids.view(np.uint8), (np.diff(offsets) + 1) * dtype.itemsize
        )

    @F.arrow_udf("binary")
    def encode_packed_ids(texts: pa.Array) -> pa.Array:
        return arrays.map_text_slices(encode_slice, texts, _BATCH_BYTES)

    phase_by_bucket = np.repeat(np.arange(len(PHASE_SHARES)), PHASE_SHARES).tolist()
    phase = F.when(is_held_out, HELD_OUT).otherwise(
        F.get(
            F.lit(phase_by_bucket),
            F.pmod(F.hash("doc_id", "text"), len(phase_by_bucket)),
        )
    )
    columns = [
        F.col("doc_id"),
        F.monotonically_increasing_id(),
        encode_packed_ids(text_bytes()),
        phase,
    ]
    return materialize(
        documents.select(*columns).toDF("doc_id", "row", "ids", "phase"),
        partition_by=["phase"],
    )
