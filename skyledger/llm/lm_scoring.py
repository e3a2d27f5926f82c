"""Score every text with a causal self-attention model trained on the corpus itself.

Training makes one pass over the training texts, split into a few phases. In each phase, every task starts from the
same weights and runs Adam on its own partition, and Spark averages the resulting weights (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010). The first phase is short so that the tasks
share a common embedding space before their weights diverge. Failed tasks can simply be retried.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.attention import (
    AttentionModel,
    ForwardPass,
    ModelConfig,
    build_windows,
)
from skyledger.llm.subwords import HELD_OUT, PHASE_SHARES, Alphabet, encode_corpus
from skyledger.llm.unigram import unigram_scores
from skyledger.llm.vocabulary import Vocabulary

LEARNING_RATE = 0.02
# Batch size warmup: start with many small batches, then grow them to stabilize updates and cut the cost per token.
_FIRST_STEP_WINDOWS, _MAX_STEP_WINDOWS = 64, 320
_SCORE_WINDOWS = 256
_BATCH_BYTES = 2 << 20
# Target tokens per task. A task that takes too few steps learns little, so small phases run in fewer tasks.
_TASK_TOKENS = 1_000_000


def _token_counts(corpus: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Count the occurrences of each token id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(alphabet.kinds), np.int64)
        for batch in batches:
            for batch_slice in arrays.text_slices(batch["ids"], _BATCH_BYTES):
                counts += np.bincount(
                    alphabet.unpack(batch["ids"][batch_slice])[0], minlength=len(counts)
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = corpus.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    token_ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(token_ids.to_numpy(), totals.to_numpy(), len(alphabet.kinds))


def _train_partition(
    start: AttentionModel,
    alphabet: Alphabet,
    steps_before: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and emit each weight with the number of optimizer steps taken."""
    weights = start.flat()
    model = start.with_flat(weights)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    steps = 0
    for batch in batches:
        for batch_slice in arrays.text_slices(batch["ids"], _BATCH_BYTES):
            token_ids, lengths = alphabet.unpack(batch["ids"][batch_slice])
            windows = build_windows(lengths, model.shape.window, overlap=0)
            shuffled_idx = np.random.default_rng(steps).permutation(len(windows.starts))
            minibatch_size = min(
                _FIRST_STEP_WINDOWS + (steps_before + steps) / 4, _MAX_STEP_WINDOWS
            )
            for minibatch in np.array_split(
                shuffled_idx, math.ceil(len(shuffled_idx) / minibatch_size)
            ):
                # The small offset keeps the moments of unused embeddings out of the slow subnormal range.
                gradient = (
                    ForwardPass(model, token_ids, windows.pick(minibatch)).gradient()
                    + 1e-15
                )
                steps = steps + 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                learning_rate = LEARNING_RATE / math.sqrt(
                    1 + (steps_before + steps) / 100
                )
                weights -= (
                    learning_rate
                    * math.sqrt(1 - 0.99**steps)
                    / (1 - 0.9**steps)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-7)
                )
    if steps:
        yield pa.record_batch(
            {
                "place": np.arange(len(weights)),
                "weight": weights,
                "steps": np.full(len(weights), steps),
            }
        )


def train_model(
    corpus: DataFrame,
    alphabet: Alphabet,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
) -> AttentionModel:
    """Train a model on every token of an encoded corpus, excluding held-out texts."""
    counts = _token_counts(corpus.filter(F.col("phase") != HELD_OUT), alphabet)
    model = AttentionModel.from_counts(counts, alphabet.kinds, config)
    steps = 0.0
    for phase, share in list(enumerate(PHASE_SHARES)) * epochs:
        n_partitions = 1 + int(counts.sum() * share / sum(PHASE_SHARES) / _TASK_TOKENS)
        averaged = (
            corpus.filter(F.col("phase") == phase)
            .select("ids")
            .coalesce(n_partitions)
            .mapInArrow(
                partial(_train_partition, model, alphabet, steps),
                "place long, weight float, steps long",
            )
            .groupBy("place")
            .agg(
                F.expr("sum(weight * steps) / sum(steps)").alias("weight"),
                F.avg("steps").alias("steps"),
            )
            .toArrow()
            .sort_by("place")
        )
        if len(averaged):
            model = model.with_flat(averaged["weight"].to_numpy().astype(np.float32))
            steps += averaged["steps"][0].as_py()
    return model


def compute_model_scores(
    corpus: DataFrame, alphabet: Alphabet, model: AttentionModel
) -> DataFrame:
    """Replace the ``ids`` column of an encoded corpus with ``n_subwords`` and ``score``, the log10 probability."""

    def score_slice(packed_ids: pa.Array) -> pa.Array:
        token_ids, lengths = alphabet.unpack(packed_ids)
        windows = build_windows(lengths, model.shape.window, model.shape.overlap)
        window_log_probs = [
            ForwardPass(
                model, token_ids, windows.pick(slice(offset, offset + _SCORE_WINDOWS))
            )
            .log_probabilities()
            .sum(axis=1)
            for offset in range(0, len(windows.starts), _SCORE_WINDOWS)
        ]
        return pa.array(
            np.bincount(windows.text, np.concatenate(window_log_probs)) / math.log(10)
        )

    @F.arrow_udf("double")
    def score(packed_ids: pa.Array) -> pa.Array:
        return arrays.map_text_slices(score_slice, packed_ids, _BATCH_BYTES)

    n_subwords = F.expr(f"length(ids) DIV {alphabet.dtype.itemsize}")
    return corpus.withColumns({"score": score("ids"), "n_subwords": n_subwords}).drop(
        "ids"
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents without truncation.

    Returns only these columns: ``doc_id``, ``held_out``, the `unigram_scores` columns, ``score`` (the log10
    probability of the text's words and its end-of-text token), ``n_subwords`` and the per-subword ``perplexity``. The
    weights, and therefore the scores, depend slightly on how the corpus is partitioned.

    A text that is null or has no words consists of just the end-of-text token. A null ``held_out`` is treated as false.
    Duplicate rows and rows with a null or duplicate id are each used for training and scored. If there are no training
    texts, all subwords are equally likely. Empty input produces empty output.
    """
    corpus = encode_corpus(documents, held_out, vocabulary)
    alphabet = Alphabet.of(vocabulary)
    scored = compute_model_scores(
        corpus, alphabet, train_model(corpus, alphabet, config, epochs)
    )
    return scored.join(unigram_scores(corpus, alphabet), "row").select(
        "doc_id",
        (F.col("phase") == HELD_OUT).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
        F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )
