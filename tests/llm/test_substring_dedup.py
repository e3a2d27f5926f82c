"""Tests for substring deduplication: suffix and LCP arrays against naive sorting, and removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.bwt import bounded_lcp_array, suffix_array
from skyledger.llm.substring_dedup import remove_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from([1, 1, 2, 256]), max_size=90),
    bound=st.integers(1, 30),
)
def test_suffix_and_bounded_lcp_arrays_match_reference(text, bound):
    text = [*text, 0]
    suffix_order = suffix_array(symbols := np.array(text, np.uint16))
    assert list(suffix_order) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        min(bound, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert list(bounded_lcp_array(symbols[suffix_order - 1], bound)) == [
        0,
        *expected_lcp,
    ]


def reference_removed_spans(texts, length):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        spans = []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
            seen.add(window)
        yield data, spans


@pytest.mark.parametrize(
    ("length", "max_group_bytes"), [(100, 1 << 20), (100, 600), (9, 300)]
)
def test_removal_matches_brute_force(spark, length, max_group_bytes):
    rng = random.Random(length)
    passage = generate_prose(rng, 12)
    shortest_repeat = "".join(rng.choices("ABCDEFGH", k=length))
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1][5:], *[passage] * 30]
    texts += [
        f"1{shortest_repeat}2",
        f"3{shortest_repeat[1:]}4",
        f"5{shortest_repeat}6",
        shortest_repeat[:5],
        shortest_repeat[5:],
    ]
    for _ in range(80):
        start = rng.randrange(len(passage))
        texts.append(
            generate_prose(rng, 2)
            + passage[start : start + rng.randint(30, 300)]
            + generate_prose(rng, 1) * rng.randint(0, 4)
        )
    rng.shuffle(texts)
    actual = by_id(
        remove_repeats(make_documents_df(spark, texts), length, max_group_bytes)
    )
    assert len(actual) == len(texts)
    for row, (data, spans) in zip(actual, reference_removed_spans(texts, length)):
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        kept_segments = [
            data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        ]
        assert (row.spans, row.kept_bytes) == (spans, b"".join(kept_segments))
        assert (row.n_bytes, row.n_removed) == (
            len(data),
            len(data) - len(row.kept_bytes),
        )
        assert row.kept_text == (
            row.text
            and "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    text = generate_prose(random.Random(1))
    df = with_conflicting_columns(
        make_documents_df(spark, [text] * 4, ids=[-7, -7, 3, None]), "spans", "n_bytes"
    )
    actual = by_id(remove_repeats(df))
    assert [(row.kept_text, row.id) for row in actual] == [
        (expected_text, "mine") for expected_text in (text, text, "", text)
    ]
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
