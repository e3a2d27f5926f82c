"""Test the similarity estimator's bias and error bounds, and check near-duplicate detection against brute force."""

import math

import numpy as np
import pytest

from skyledger.llm.binary_codes import Quantizer, normalize_rows
from skyledger.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.texts import by_id, with_conflicting_columns


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, vectors, ids=None):
    return spark.createDataFrame(
        list(zip(ids or range(len(vectors)), vectors)),
        "vec_id long, embedding array<double>",
    )


@pytest.mark.parametrize("dimension", [8, 64, 300])
def test_estimates_are_unbiased_and_within_error_bounds(dimension):
    rng = np.random.default_rng(1)
    quantizer = Quantizer(dimension)
    unit_vectors = normalize_rows(rng.standard_normal((4_000, dimension)))
    left, left_variance = quantizer.restore(*quantizer.encode(unit_vectors), 0)
    right, right_variance = quantizer.restore(
        *quantizer.encode(make_vectors_at_cosine(rng, unit_vectors, 0.9)), 1
    )
    z_scores = ((left * right).sum(axis=1) - 0.9) / quantizer.deviation(
        left_variance, right_variance, 0.9
    )
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.8 < z_scores.std() < 1.15
        and np.abs(z_scores).max() < 5
    )


@pytest.mark.parametrize("block_vectors", [1024, 40])
def test_neighbor_counts_and_clusters_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((200, 64)))
    chain = [base[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.92))
    near_threshold = [
        make_vectors_at_cosine(rng, base[10:40], 0.9 + 1e-9),
        make_vectors_at_cosine(rng, base[40:70], 0.9 - 1e-9),
    ]
    dense_cluster = make_vectors_at_cosine(rng, np.repeat(base[1:2], 100, axis=0), 0.95)
    duplicates = [np.repeat(dense_cluster[:2], 40, axis=0), 7 * base[2:5]]
    vectors = rng.permutation(
        np.concatenate([base, *chain, *near_threshold, dense_cluster, *duplicates])
    )

    adjacency, labels = normalize_rows(vectors) @ normalize_rows(
        vectors
    ).T >= 0.9, np.arange(len(vectors))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = new_labels
    expected = [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(vectors))
    ]
    assert (
        by_id(
            near_duplicate_vectors(
                embeddings(spark, vectors.tolist()), block_vectors=block_vectors
            )
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [1.0, 1.0],
    ]
    df = embeddings(
        spark,
        invalid_vectors + valid_vectors,
        ids=[*range(12), 20, 21, 21, 22, 23, None],
    )
    assert by_id(
        near_duplicate_vectors(with_conflicting_columns(df, "kept", "vector", "digest"))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (23, 0, 23, True),
        ],
        (None, 0, None, True),
    ]
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
