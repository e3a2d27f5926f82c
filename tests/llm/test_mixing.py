"""Tests for source mixing: target sizes against iterative redistribution, and sampling against a sort-based reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import (
    _size_and_sampling_key,
    cycling_weights,
    named_weights,
    plan_mix,
    explode_copies,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_target_sizes(sizes, weights):
    targets = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(targets.values()), [
            name for name in sizes if name not in targets
        ]
        shares = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            return targets | shares
        targets |= capped


@pytest.mark.parametrize("broadcast_sources", [0, 100])
def test_mix_matches_sorting_each_source_by_sampling_key(spark, broadcast_sources):
    rng = random.Random(3)
    names = ["", "B", "a", "hot", "é", "￿", "😀", None]
    texts = EDGE_CASE_TEXTS[:-1] + [
        generate_prose(rng, rng.randint(1, 9)) for _ in range(600)
    ]
    sources = [
        "",
        "",
        "",
        *rng.choices(names[1:], [1, 12, 60, 9, 4, 2, 12], k=len(texts) - 3),
    ]
    df = make_documents_df(spark, texts, sources=sources)
    sizes = Counter()
    for source, text in zip(sources, texts):
        sizes[source] += len(split_words(text))
    targets = reference_target_sizes(
        sizes, {name: 1 + index % 3 for index, name in enumerate(names)}
    )
    assert 2 < sum(targets[name] == 3 * sizes[name] for name in names) < 7

    expected, cumulative_sizes = {}, Counter()
    draws = df.select(
        "doc_id", "source", _size_and_sampling_key(None, 0).alias("draw")
    ).collect()
    for doc_id, source, (size, _) in sorted(draws, key=lambda row: row.draw.key):
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        expected[doc_id] = size * (
            epochs + (cumulative_sizes[source] + size / 2 <= remainder)
        )
        cumulative_sizes[source] += size
    actual = by_id(
        plan_mix(
            with_conflicting_columns(df, "size"),
            cycling_weights([1, 2, 3]),
            broadcast_sources=broadcast_sources,
        )
    )
    assert [row.taken for row in actual] == [
        expected[doc_id] for doc_id in range(len(texts))
    ]
    assert [row.target for row in actual] == pytest.approx(
        [targets[source] for source in sources]
    )
    assert [row.source_size for row in actual] == [sizes[source] for source in sources]
    assert {(row.key, row["a.b"]) for row in actual} == {("mine", "mine")}


def test_sampling_favors_high_quality_and_fills_whole_epochs_first(spark):
    df = make_documents_df(
        spark, ["a b"] * 2_100, sources=["large"] * 2_000 + ["small"] * 100
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    plan_df = plan_mix(
        df, named_weights({"large": 170, "small": 250}), quality, total_share=0.2
    )
    mixed_rows = explode_copies(plan_df).collect()
    large_counts = Counter(
        row.doc_id % 2 for row in mixed_rows if row.source == "large"
    )
    assert large_counts.total() == 170 and 5 < large_counts[0] / large_counts[1] < 16
    assert Counter(row.epoch for row in mixed_rows if row.source == "small") == {
        0: 100,
        1: 100,
        2: 50,
    }


def test_handles_duplicate_rows_invalid_quality_and_empty_input(spark):
    df = make_documents_df(
        spark,
        ["a b", "a b", "c", "d", "e"],
        ids=[1, 1, None, 2, 3],
        sources=[None] * 4 + ["unwanted"],
    )
    quality = F.when(F.col("text") == "c", float("nan")).when(
        F.col("text") == "d", -1.0
    )
    plan_df = plan_mix(df, named_weights({None: 1}), quality, total_share=9)
    assert [row.taken for row in by_id(plan_df)] == [6, 6, 3, 0, 3]
    assert plan_mix(make_documents_df(spark, []), cycling_weights([1])).collect() == []
