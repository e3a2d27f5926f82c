"""A unigram baseline for language-model scores, based on word counts in the training texts.

Words are counted by 64-bit hash. The most frequent words, up to a fixed limit, are sent to every task. The rest
contain no hot keys and are looked up with a join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.frames import materialize
from skyledger.llm.subwords import HELD_OUT, Alphabet

COMMON_WORDS = 500_000
SMOOTHING = 0.5
_BATCH_BYTES = 8 << 20


def _count_words(
    alphabet: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.text_slices(batch["ids"], _BATCH_BYTES):
            words = alphabet.words(batch["ids"][chunk])
            hashes = words.hashes()
            unique_idx, word_ids = arrays.distinct(hashes)
            is_train = np.repeat(
                batch["phase"][chunk].to_numpy() != HELD_OUT, words.counts
            )
            counts = {
                "uses": np.bincount(word_ids),
                "count": np.bincount(word_ids[is_train], minlength=len(unique_idx)),
            }
            yield pa.record_batch({"word": hashes[unique_idx].view(np.int64), **counts})


def _common_words(counts: DataFrame, limit: int) -> pd.Series:
    """Return the training counts of the most frequent words, up to ``limit`` words."""
    histogram = counts.groupBy("uses").agg(F.count("*").alias("words"))
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("uses")))
    within_limit = histogram.withColumn("held", cumulative_words).where(
        F.col("held") <= limit
    )
    common = counts.where(
        F.col("uses") >= within_limit.agg(F.min("uses")).scalar()
    ).toArrow()
    return pd.Series(common["count"].to_numpy(), common["word"].to_numpy())


def _look_up_common_words(
    alphabet: Alphabet, common: pd.Series, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the gains of each text's common words and list its ``rare`` words.

    A word's gain is its log10 probability minus that of an unseen word.
    """
    gains = np.log10(1 + np.append(common.to_numpy(), 0) / SMOOTHING)
    for batch in batches:
        for chunk in arrays.text_slices(batch["ids"], _BATCH_BYTES):
            words = alphabet.words(batch["ids"][chunk])
            hashes = words.hashes().view(np.int64)
            starts = arrays.lengths_to_offsets(words.counts)[:-1]
            indices = common.index.get_indexer(hashes)
            yield pa.record_batch(
                {
                    "row": batch["row"][chunk],
                    "n_tokens": words.counts,
                    "n_known": np.add.reduceat(
                        gains[indices] > 0, starts, dtype=np.int64
                    ),
                    "gain": np.add.reduceat(gains[indices], starts),
                    "rare": arrays.list_array(
                        hashes[indices < 0],
                        np.add.reduceat(indices < 0, starts, dtype=np.int64),
                    ),
                }
            )


def unigram_scores(
    corpus: DataFrame, alphabet: Alphabet, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``row`` of an encoded corpus.

    The score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over a text's words and its end-of-text token, where ``c``
    is the word's training count, ``N`` is the number of training tokens and ``V`` is the training vocabulary size.
    """
    partial_counts = corpus.select("ids", "phase").mapInArrow(
        partial(_count_words, alphabet), "word long, uses long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    lookup_fn = partial(
        _look_up_common_words, alphabet, _common_words(counts, max_common_words)
    )
    schema = "row long, n_tokens long, n_known long, gain double, rare array<long>"
    texts = materialize(corpus.select("row", "ids").mapInArrow(lookup_fn, schema))
    rare = texts.select("row", F.explode("rare").alias("word")).join(
        counts.where("count > 0"), "word"
    )
    partial_scores = texts.drop("rare").union(
        rare.select("row", F.lit(0), F.lit(1), F.log10(1 + F.col("count") / SMOOTHING))
    )
    unseen_log_prob = math.log10(
        SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1))
    )
    return partial_scores.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.sum("gain") + F.sum("n_tokens") * unseen_log_prob).alias("base_score"),
    )
