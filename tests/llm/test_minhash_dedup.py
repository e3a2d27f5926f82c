"""Tests for MinHash deduplication: odd sketch estimates against exact Jaccard similarity, and groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.minhash import MinHash
from skyledger.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_shingles(text, width):
    tokens = split_lowercase_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, len(tokens) > 0))
    }


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def test_odd_sketches_estimate_high_similarities_closely():
    rng, minhash = random.Random(1), MinHash()
    originals = [words(rng, 400) for _ in range(200)]
    texts = [
        " ".join(tokens)
        for original in originals
        for tokens in (original, apply_random_edits(rng, original, rng.randrange(10)))
    ]
    sketches = minhash.odd_sketches(
        minhash.sample(minhash.shingle_sets(pa.array(texts)))
    )
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    errors = minhash.estimate(sketches[::2], sketches[1::2]) - exact_jaccard
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025
    num_bands, band_width = minhash.banding()
    assert (
        1 - 0.8**band_width
    ) ** num_bands <= 1e-6 and 0.6 < minhash.lowest_estimate() < 0.7


@pytest.mark.parametrize(
    ("minhash", "block_documents"),
    # With one sample per band nearly all documents share an LSH bucket, so few edges involve a bucket's first member.
    [(MinHash(shingle_words=4), 512), (MinHash(samples=12, miss=1e-8), 16)],
    ids=["usual", "crowded buckets"],
)
def test_groups_match_brute_force(spark, minhash, block_documents):
    rng = random.Random(2)
    width = minhash.shingle_words
    base = words(rng, 150)
    edit_chain = [words(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(150)]
    texts = [
        " ".join(tokens)
        for tokens in edit_chain
        + variants
        + [apply_random_edits(rng, variant, 1) for variant in variants[:40]]
    ]
    for prefix, size in (("at", 80), ("below", 79)):
        texts += [
            " ".join(f"{prefix}{n}" for n in range(count + width - 1))
            for count in (100, size)
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][300:],
        "One  TWO",
        "one\ntwo",
        "É",
        "é",
        *[generate_prose(rng)] * 60,
    ]
    rng.shuffle(texts)

    shingle_sets = [reference_shingles(text, width) for text in texts]
    group_ids = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            group_ids[np.isin(group_ids, group_ids[[a, b]])] = min(group_ids[[a, b]])
    expected = [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert (
        by_id(
            near_duplicate_groups(
                make_documents_df(spark, texts), minhash, block_documents
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark, ["a b", "a b", "A b", "a b", None, None], ids=[-1, -1, 2, None, 3, 4]
        ),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [(row.doc_id, row.kept) for row in by_id(deduplicated_df)] == [
        (doc_id, "mine") for doc_id in (-1, 3, 4, None)
    ]
