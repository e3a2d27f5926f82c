"""Test the attention model's numerics, unigram scores against word counts, and scoring of held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.attention import (
    AttentionModel,
    ForwardPass,
    ModelConfig,
    build_windows,
)
from skyledger.llm.lm_scoring import score_documents
from skyledger.llm.subwords import Alphabet, encode_corpus
from skyledger.llm.unigram import unigram_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)

SHAPE = ModelConfig(window=6, overlap=2, width=4, branches=3, embeddings=8)
END_TOKEN_ID = 9


@pytest.fixture
def model():
    """Build a model with a ten-token vocabulary and random double-precision weights."""
    initial_model = AttentionModel.from_counts(
        np.arange(10.0), np.array([0] * 5 + [1] * 4 + [2]), SHAPE
    )
    return initial_model.with_flat(
        np.random.default_rng(1).normal(0, 0.5, len(initial_model.flat()))
    )


def run(model, *sequences):
    lengths = np.array([len(sequence) for sequence in sequences])
    return ForwardPass(
        model,
        np.concatenate(sequences),
        build_windows(lengths, SHAPE.window, SHAPE.overlap),
    )


def get_token_log_probs(model, *sequences):
    forward_pass = run(model, *sequences)
    return forward_pass.log_probabilities()[forward_pass.counted]


def test_windows_score_each_token_once_and_overlap_for_context():
    lengths = np.arange(1, 30)
    windows = build_windows(lengths, 6, 2)
    scored_positions = [
        start + offset
        for start, first, stop, _ in zip(*windows)
        for offset in range(first, stop)
    ]
    assert scored_positions == list(range(sum(lengths)))
    assert list(windows.first).count(0) == len(lengths) and set(windows.first) == {0, 2}


@pytest.mark.parametrize("known", [0, 3, 6, 11])
def test_next_token_distribution_is_normalized_and_causal(model, known):
    prefix = list(np.random.default_rng(known).integers(END_TOKEN_ID, size=known))
    log_probs = np.array(
        [
            get_token_log_probs(model, [*prefix, token, 8 - token % 9, END_TOKEN_ID])
            for token in range(10)
        ]
    )
    assert np.exp(log_probs[:, known]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :known], log_probs[0, :known])


def test_log_probs_depend_on_earlier_tokens_but_not_other_documents(model):
    assert get_token_log_probs(model, [1, 2, 3, END_TOKEN_ID])[-1] != pytest.approx(
        get_token_log_probs(model, [7, 2, 3, END_TOKEN_ID])[-1]
    )
    assert get_token_log_probs(model, [5, 5, END_TOKEN_ID], [1, 2, END_TOKEN_ID])[
        3:
    ] == pytest.approx(get_token_log_probs(model, [1, 2, END_TOKEN_ID]))


def test_gradient_matches_finite_differences(model):
    sequences = ([1, 5, 2, 8, 8, 3, 0, 4, 6, END_TOKEN_ID], [7, END_TOKEN_ID])
    weights = model.flat()
    steps = 1e-6 * np.eye(len(weights))
    f_minus = [
        get_token_log_probs(model.with_flat(perturbed), *sequences).mean()
        for perturbed in weights - steps
    ]
    f_plus = [
        get_token_log_probs(model.with_flat(perturbed), *sequences).mean()
        for perturbed in weights + steps
    ]
    assert run(model, *sequences).gradient() == pytest.approx(
        np.subtract(f_minus, f_plus) / 2e-6, abs=1e-7
    )


@pytest.mark.parametrize("common_words", [0, 40, 10**6])
def test_unigram_scores_match_reference(spark, vocabulary, common_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Unseen WORDS x",
        *(generate_prose(rng) for _ in range(30)),
    ]
    docs = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token for doc_id, doc in enumerate(docs) if doc_id % 3 for token in doc
    )
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    corpus = encode_corpus(
        make_documents_df(spark, texts), F.col("doc_id") % 3 == 0, vocabulary
    )
    scores = corpus.select("doc_id", "row").join(
        unigram_scores(corpus, Alphabet.of(vocabulary), common_words), "row"
    )
    actual = by_id(scores.drop("row"))
    assert [row[1:4] for row in actual] == [
        (len(doc), sum(t in counts for t in doc), counts.total()) for doc in docs
    ]
    expected = [
        sum(math.log10((counts[token] + 0.5) / normalizer) for token in doc)
        for doc in docs
    ]
    assert [row.base_score for row in actual] == pytest.approx(expected, rel=1e-10)


def test_model_learns_non_adjacent_word_dependency(spark, vocabulary):
    rng = random.Random(2)
    animals = ["cat", "dog", "bird", "fish", "horse", "mouse"]

    def generate_text(follows_rule):
        words = rng.choices(animals, k=60)
        return " ".join(
            f"{word} and {word if follows_rule else rng.choice(animals)} then"
            for word in words
        )

    df = make_documents_df(
        spark, [generate_text(doc_id >= 10) for doc_id in range(2_000)]
    )
    actual = by_id(
        score_documents(df, F.col("doc_id") < 20, vocabulary).filter("held_out")
    )
    random_rows = actual[:10]
    patterned_rows = actual[10:]
    assert max(row.score for row in random_rows) < 1.3 * min(
        row.score for row in patterned_rows
    )
    assert all(row.score > 0.5 * row.base_score for row in patterned_rows)


def test_handles_edge_cases_without_training_data(spark, vocabulary):
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, "x"],
            ids=[*range(len(EDGE_CASE_TEXTS) - 1), None, 3],
        ),
        "score",
        "phase",
    )
    actual = score_documents(df, F.lit(True), vocabulary).collect()
    assert [(row.n_known, row.train_tokens, row.base_score) for row in actual] == [
        (0, 0, 0)
    ] * 10
    assert [row.perplexity for row in actual] == pytest.approx(
        [vocabulary.size + 1] * 10, rel=1e-4
    )
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(False), vocabulary
        ).collect()
        == []
    )
