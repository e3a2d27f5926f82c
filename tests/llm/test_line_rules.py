"""Test line cleaning and its text statistics against a pure-Python reference."""

import random
import re
from collections import Counter

import pytest

from skyledger.llm.line_rules import CleaningRules, clean_lines
from tests.compare import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_text_stats_match_reference(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], [9, 5, 1, 1], k=size))
        for size in range(120)
    ]
    texts += [
        " ".join(map(str, [*range(15), *range(15), *range(100, 100 + num_unique)]))
        for num_unique in (69, 70)
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = by_id(clean_lines(make_documents_df(spark, texts)).select(*columns))
    assert [row[1:] for row in actual] == [reference_text_stats(text) for text in texts]
    assert [row.base_failed for row in actual[-2:]] == [True, False]


def test_removes_failing_lines_and_keeps_prose(spark):
    body = generate_prose(random.Random(2))
    rule_by_line = {
        "Home | News | Sport | Weather.": "navigation",
        "  Read more…": "navigation",
        "Copyright 2020. All Rights Reserved.": "boilerplate",
        "a heading without a stop": "punctuation",
        "buy$$$ now### cheap&&&.": "punctuation",
        "WIN!! BIG!! TODAY!!": "punctuation",
        "她说这很好。": None,
        'He asked, "Is it far?"': None,
        "": None,
    }
    actual = by_id(
        clean_lines(
            make_documents_df(spark, [f"{line}\n{body}" for line in rule_by_line])
        )
    )
    for row, (line, rule) in zip(actual, rule_by_line.items()):
        assert (row.broken_rules, row.clean_text) == (
            ([rule], body) if rule else ([], f"{line}\n{body}")
        )
        assert row.kept


def test_rejects_document_when_more_than_half_is_removed(spark):
    valid_line = " ".join(f"w{number:03d}" for number in range(20)) + "."
    actual = by_id(
        clean_lines(
            make_documents_df(
                spark, [f"{valid_line}\n{'x' * size}" for size in (100, 101)]
            )
        )
    )
    assert [(row.lost_share, row.kept) for row in actual] == [
        (0.5, True),
        (pytest.approx(101 / 201), False),
    ]


def test_handles_edge_cases_and_avoids_python_udfs_and_shuffles(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [None, "a.", "a."], ids=[None, 1, 1]),
        "kept",
        "n_words",
    )
    result_df = clean_lines(df, CleaningRules(min_words=1, notices=())).select(
        "doc_id", "n_words", "kept", "`a.b`"
    )
    assert by_id(result_df) == [
        (1, 1, True, "mine"),
        (1, 1, True, "mine"),
        (None, 0, False, "mine"),
    ]
    assert clean_lines(make_documents_df(spark, [])).collect() == []
    assert not re.search(
        "Exchange|Python",
        get_physical_plan(clean_lines(spark.range(3).selectExpr("string(id) AS text"))),
    )
