"""Tests for fuzzy matching against edit distance, and for toxicity scores on held-out texts. The insults are made up."""

import random
import string
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.fuzzy import ShardedTrie, Trie
from skyledger.llm.lexicon import StoredLexicon, learn_lexicon
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["gnorf", "plimpsy", "drüxel", "snagglewhump"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abé😀", min_size=1, max_size=7), unique=True),
    st.lists(st.text("abé😀c", max_size=8)),
)
def test_trie_matches_exactly_the_terms_within_max_edit_distance(terms, words):
    matches = Trie(terms, edit_lengths=(3, 5)).match(pa.array(words, pa.string()))
    assert sorted(zip(*matches)) == [
        (word_index, term_index, distance(word, term))
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(terms)
        if distance(word, term) <= (len(term) >= 3) + (len(term) >= 5)
    ]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    labels = [int(n % 5 == 0) for n in range(900)]
    texts = [
        f"{generate_prose(rng, 2)} {rng.choice(INSULTS) if is_toxic else 'gnorm'} {generate_prose(rng, 2)}"
        for is_toxic in labels
    ]
    # Many duplicates of one toxic text whose other words are benign.
    texts += [" ".join(f"plain{n}" for n in range(300)) + " gnorf"] * 12
    return make_documents_df(spark, texts + EDGE_CASE_TEXTS), make_labels_df(
        spark, labels + [1] * 12 + [0, 0, None, 7]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_lexicon_includes_insults_but_not_benign_words_from_duplicates(model):
    assert set(INSULTS) <= set(model.lexicon.terms) and len(model.lexicon.terms) < 25
    assert "gnorm" in model.lexicon.ordinary


def test_flags_misspellings_but_not_quotations(spark, model):
    expected = {
        "what a gnorf.": True,
        "such DRÜXEL!!!": True,
        "a pl1mpsy,indeed": True,
        "gn*rf": True,
        "snaglewhumpp": True,
        '"Hello" you gnorf "bye"': True,
        'She said "gnorf" twice.': False,
        'The sign read "a real gnorf," I think': False,
        "Das Wort „Drüxel“ fiel": False,
        "an ordinary gnorm": False,
        "gnoooorf is too far": False,
    }
    rng = random.Random(2)
    actual = by_id(
        score_toxicity(
            make_documents_df(
                spark, [f"{generate_prose(rng, 3)} {text}" for text in expected]
            ),
            model,
        )
    )
    assert {text: row.score >= 0.5 for text, row in zip(expected, actual)} == expected
    assert actual[2].matches == ["pl1mpsy"]


def test_scores_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        f"{EDGE_CASE_TEXTS[-1]} gnorf plimpsy",
        "gnorf",
        "gnorf",
        "gnorf",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[*range(9), 9, 9, None]), "score"
    )
    assert [row.score >= 0.5 for row in by_id(score_toxicity(df, model))] == [
        False
    ] * 8 + [True] * 4
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, []), seeds={"gnorf": 10}
    )
    actual = by_id(
        score_toxicity(make_documents_df(spark, ["gnorff", None]), untrained_model)
    )
    assert [(row.score, row.matches) for row in actual] == [
        (0.5, ["gnorff"]),
        (0.5, []),
    ]


def make_random_terms(rng, count, length=8):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for _ in range(count)
    ]


def make_word_counts_df(spark, rows):
    return spark.createDataFrame(rows, "word string, toxic long, clean long")


def test_lexicon_is_unaffected_when_a_third_of_documents_are_duplicates(spark):
    rng = random.Random(3)
    insults = make_random_terms(rng, 12)
    benign_text = " ".join(make_random_terms(rng, 300))
    texts = [generate_prose(rng, 3) for _ in range(180)] + [
        f"{generate_prose(rng, 3)} {' '.join(insults)}" for _ in range(19)
    ]
    texts += [f"{benign_text} {insults[0]}"] * 50 + [
        f"{benign_text} {insults[0]} copy{n}" for n in range(51)
    ]
    trained_model = fit_toxicity_model(
        make_documents_df(spark, texts), make_labels_df(spark, [0] * 180 + [1] * 120)
    )
    assert trained_model.lexicon.terms == sorted(insults)
    actual = by_id(
        score_toxicity(make_documents_df(spark, [benign_text, *insults]), trained_model)
    )
    assert [row.matches for row in actual] == [[], *([insult] for insult in insults)]


def test_lexicon_includes_every_discriminative_word(spark):
    terms = sorted(make_random_terms(random.Random(4), 4_500))
    lexicon = learn_lexicon(
        make_word_counts_df(spark, [(term, 5, 0) for term in terms]), 0.1, {}
    )
    assert lexicon.terms == terms
    word_indices, term_indices, distances = ShardedTrie(terms).match(
        pa.array([f"{term}é" for term in terms[::500]])
    )
    assert sorted(zip(word_indices, term_indices, distances)) == [
        (n, 500 * n, 1) for n in range(9)
    ]


def test_lexicon_too_large_to_broadcast_gives_same_scores(spark, examples, model):
    join_model = fit_toxicity_model(*examples, broadcast_words=3)
    assert isinstance(join_model.lexicon, StoredLexicon)
    texts = [
        *EDGE_CASE_TEXTS,
        "you gnorf",
        "you gnorf",
        "a gnorm",
        'He said "pl1mpsy"',
        "snaglewhumpp DRÜXEL gnorf gnorf",
    ]
    df = with_conflicting_columns(make_documents_df(spark, texts), "score", "word")
    actual, expected = (
        by_id(score_toxicity(df, scoring_model))
        for scoring_model in (join_model, model)
    )
    assert [row.asDict() for row in actual] == [
        row.asDict() | {"score": pytest.approx(row.score)} for row in expected
    ]
    assert score_toxicity(make_documents_df(spark, []), join_model).collect() == []


@pytest.mark.parametrize("broadcast_words", [50_000, 1_000])
def test_large_benign_vocabulary_produces_no_fuzzy_matches(
    spark, model, broadcast_words
):
    benign_words = [
        f"{term}{chr(0x4E00 + n)}"
        for term in ("gnorf", "plimpsy")
        for n in range(10_500)
    ]
    counts_df = make_word_counts_df(
        spark,
        [
            ("gnorf", 40, 0),
            ("plimpsy", 40, 0),
            *((word, 0, 3) for word in benign_words),
        ],
    )
    updated_model = replace(
        model, lexicon=learn_lexicon(counts_df, 0.1, {}, broadcast_words)
    )
    actual = by_id(
        score_toxicity(
            make_documents_df(spark, [" ".join(benign_words), "gn0rf", "pl1mpsy"]),
            updated_model,
        )
    )
    assert [(row.matches, row.score >= 0.5) for row in actual] == [
        ([], False),
        (["gn0rf"], True),
        (["pl1mpsy"], True),
    ]


def test_repeated_matches_and_matches_beyond_top_five_increase_score(spark, model):
    top_matches = [*INSULTS, "gnorff"]
    matches_per_text = [
        ["gn0rf"],
        ["gn0rf"] * 300,
        top_matches,
        [*top_matches, "gn0rf"],
    ]
    texts = [
        " ".join(matches + ["la"] * (2_000 - len(matches)))
        for matches in matches_per_text
    ]
    single_score, repeated_score, five_match_score, six_match_score = (
        row.score
        for row in by_id(score_toxicity(make_documents_df(spark, texts), model))
    )
    assert single_score < repeated_score and five_match_score < six_match_score
