"""Toxicity scoring with a fuzzy-matched lexicon, with each match weighted by its context.

Levenshtein automata find the matches (see `fuzzy` and `lexicon`). A match is down-weighted when its context window
quotes, mentions or negates it, and up-weighted when it addresses someone. A logistic model converts a text's top
matches into a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.frames import join_skewed_groups, materialize
from skyledger.llm.lexicon import (
    BROADCAST_WORDS,
    EvidenceFn,
    Lexicon,
    StoredLexicon,
    Tokens,
    learn_lexicon,
    tokenize,
    count_word_usage,
)
from skyledger.llm.minhash_dedup import near_duplicate_groups
from skyledger.llm.ordinal import Features, OrdinalModel, fit_ordinal
from skyledger.operators.skew import broadcast_if_small

# Cue words for reported speech, negation and second-person address in English, German, French and Spanish.
MENTION_WORDS = (
    "called",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
    "nannte",
    "sagte",
    "wort",
    "zitat",
    "citation",
    "dit",
    "mot",
    "cita",
    "dijo",
    "palabra",
)
NEGATION_WORDS = (
    "aren't",
    "isn't",
    "never",
    "not",
    "kein",
    "nicht",
    "jamais",
    "pas",
    "nunca",
)
SECOND_PERSON_WORDS = (
    "you",
    "you're",
    "your",
    "bist",
    "dich",
    "toi",
    "tu",
    "vous",
    "eres",
    "tú",
    "usted",
)
OPENING_QUOTES = '"“„«'
CLOSING_QUOTES = '"”“»'

_TOP_HITS = 4
# One in this many labelled texts is held out from the initial lexicon to measure its performance on unseen texts.
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class ContextConfig:
    """Context window size (words on each side of a match) and the evidence multiplier for each type of cue."""

    window: int = 5
    quoted: float = 0.3
    mentioned: float = 0.5
    denied: float = 0.7
    addressed: float = 1.25

    def factors(
        self, tokens: Tokens, hit_idx: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Return the context multiplier for each match, given its word index and text index."""
        offsets = arrays.lengths_to_offsets(tokens.words.counts)
        steps = np.arange(-self.window, self.window + 1)
        window_idx = np.clip(
            hit_idx[:, None] + steps,
            offsets[text_idx, None],
            offsets[text_idx + 1, None] - 1,
        )

        def has_cue(cues: tuple[str, ...], span: slice = slice(None)) -> np.ndarray:
            is_cue = pc.is_in(tokens.forms, pa.array(cues)).to_numpy(
                zero_copy_only=False
            )
            return is_cue[tokens.form[window_idx[:, span]]].any(axis=1)

        quoted = _is_quoted(
            tokens.words, window_idx[:, : self.window + 1], window_idx[:, self.window :]
        )
        return (
            np.where(
                quoted,
                self.quoted,
                np.where(has_cue(SECOND_PERSON_WORDS), self.addressed, 1),
            )
            * np.where(has_cue(MENTION_WORDS), self.mentioned, 1)
            * np.where(
                has_cue(NEGATION_WORDS, slice(max(0, self.window - 2), self.window)),
                self.denied,
                1,
            )
        )


def _is_quoted(
    words: arrays.Words, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Check whether a quote opens in the left context, is still open at the match, and closes in the right context.

    Both contexts include the matched word.
    """

    def has_quote_mark(marks: str, boundary: np.ndarray, direction: int) -> np.ndarray:
        """Check for a quote mark at a word boundary, with ``direction`` pointing into the word.

        The ASCII quote is a word separator, so it lies just outside the word; other marks are part of the word.
        """
        found = np.zeros(boundary.shape, bool)
        for mark in map(str.encode, marks):
            start = (
                boundary - direction
                if len(mark) == 1
                else boundary - (len(mark) - 1) * (direction < 0)
            )
            found |= np.all(
                [
                    words.data.take(start + i, mode="wrap") == byte
                    for i, byte in enumerate(mark)
                ],
                axis=0,
            )
        return found

    def has_closing_quote(word_idx: np.ndarray) -> np.ndarray:
        last = words.starts[word_idx] + words.lengths[word_idx] - 1
        after_punctuation = np.isin(
            words.data[last + 1], list(b".,?;")
        ) & has_quote_mark('"', last + 1, -1)
        return has_quote_mark(CLOSING_QUOTES, last, -1) | after_punctuation

    positions = np.arange(1, left_idx.shape[1] + 1)
    last_open = (
        has_quote_mark(OPENING_QUOTES, words.starts[left_idx], 1) * positions
    ).max(axis=1)
    last_close = (
        has_closing_quote(left_idx) * positions * (left_idx < left_idx[:, -1:])
    ).max(axis=1)
    return (last_open > last_close) & has_closing_quote(right_idx).any(axis=1)


def _extract_features(
    evidence_fn: EvidenceFn, context: ContextConfig, texts: pa.Array
) -> tuple[Features, pa.Array]:
    """Return the features and top matched words for each text.

    The features are the evidence of the top distinct matches and the length-normalized total over all matches.
    """
    tokens = tokenize(texts)
    form_evidence = evidence_fn(tokens.forms)
    hit_idx = np.flatnonzero((form_evidence > 0)[tokens.form])
    text_idx = (
        np.searchsorted(
            arrays.lengths_to_offsets(tokens.words.counts), hit_idx, "right"
        )
        - 1
    )
    form_idx = tokens.form[hit_idx]
    evidence = form_evidence[form_idx] * context.factors(tokens, hit_idx, text_idx)

    order = np.lexsort((-evidence, text_idx))
    order = order[
        np.sort(
            np.unique((text_idx[order] << 32) | form_idx[order], return_index=True)[1]
        )
    ]
    counts = np.bincount(text_idx[order], minlength=len(texts))
    rank = arrays.concat_ranges(np.zeros(len(texts), np.int64), counts)
    top_hits = order[rank < _TOP_HITS]
    rank = rank[rank < _TOP_HITS]
    feature_matrix = np.zeros((len(texts), _TOP_HITS + 1))
    feature_matrix[text_idx[top_hits], rank] = evidence[top_hits]
    feature_matrix[:, -1] = np.bincount(text_idx, evidence, len(texts)) * np.sqrt(
        100 / (100 + tokens.words.counts)
    )
    features = Features.of_table(feature_matrix)
    return features, arrays.list_array(
        tokens.forms.take(form_idx[top_hits]), np.minimum(counts, _TOP_HITS)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, context settings and calibration model used by `score_toxicity`."""

    lexicon: Lexicon | StoredLexicon
    context: ContextConfig
    calibration: OrdinalModel


def _group_duplicates(
    texts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group exact and near duplicates that share a label.

    Returns the ``group`` of each ``doc_id`` that has words, and a summary row per group. Duplicates are held out
    (``reserved``) together to prevent leakage between the lexicon's training set and the holdout set.
    """
    components = (
        near_duplicate_groups(texts)
        .filter("n_shingles > 0")
        .groupBy("doc_id", "component_id")
        .count()
    )
    columns = {
        "group": F.xxhash64("component_id", "toxic"),
        "reserved": F.pmod(F.hash("component_id"), _HOLDOUT_MODULUS) == 0,
    }
    members = materialize(
        components.join(labels.distinct(), "doc_id").withColumns(columns)
    )
    aggregates = F.min("doc_id").alias("first_id"), F.sum("count").alias("members")
    return members.select("doc_id", "group"), materialize(
        members.groupBy("group", "toxic", "reserved").agg(*aggregates)
    )


def _calibrate(
    sample: DataFrame, lexicon: Lexicon | StoredLexicon, context: ContextConfig
) -> OrdinalModel:
    """Fit the logistic model to the ``toxic`` labels. If texts share an id, use the one with the strongest evidence."""

    def featurize(evidence_fn: EvidenceFn, texts: pa.Array) -> pa.Array:
        features, _ = _extract_features(evidence_fn, context, texts)
        return pa.StructArray.from_arrays(
            [arrays.list_array(features.values, features.counts)], ["features"]
        )

    rows = lexicon.apply(sample, featurize, "features array<double>").groupBy(
        "doc_id", "toxic"
    )
    rows = sorted(rows.agg(F.max("features").alias("features")).collect())
    feature_matrix = np.array([row.features for row in rows]).reshape(-1, _TOP_HITS + 1)
    labels = np.array([row.toxic for row in rows], np.int64)
    return fit_ordinal(
        Features.of_table(feature_matrix), labels, 2, _TOP_HITS + 1, penalty=1.0
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    seeds: Mapping[str, float] | None = None,
    context: ContextConfig = ContextConfig(),
    broadcast_words: int = BROADCAST_WORDS,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Fit a model from ``labels``, which mark a ``doc_id`` as ``toxic`` (1) or not (0); other values are ignored.

    Exact and near duplicates with the same label count as one text, so their benign words are not learned as toxic
    terms. The lexicon is learned from all labelled texts and the lower-case ``seeds`` (see `learn_lexicon`). The small
    logistic model is fitted on at most ``max_examples`` held-out texts, using a lexicon learned without them. With no
    labels, every score is 0.5. ``broadcast_words`` does not affect the scores.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    )
    maybe_broadcast = partial(broadcast_if_small, count=labels.count())
    texts = materialize(
        documents.select("doc_id", "text").join(
            maybe_broadcast(labels.select("doc_id")), "doc_id", "left_semi"
        )
    )
    members, groups = _group_duplicates(texts, labels)
    duplicate_group = F.when(F.col("members") > 1, F.col("group")).alias("copies")
    examples = join_skewed_groups(members, groups, "group", "doc_id").select(
        "doc_id", duplicate_group, "toxic", "reserved"
    )
    usage = count_word_usage(texts.join(maybe_broadcast(examples), "doc_id"))
    n_groups, n_toxic = groups.agg(F.count("*"), F.count_if("toxic")).first()
    toxic_prior = (n_toxic + 1) / (n_groups + 2)
    fit_lexicon = partial(
        learn_lexicon,
        toxic_share=toxic_prior,
        seeds=seeds or {},
        broadcast_words=broadcast_words,
    )

    holdout = groups.filter("reserved").select(
        F.col("first_id").alias("doc_id"), "toxic"
    )
    sample = holdout.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    calibration = _calibrate(
        texts.join(F.broadcast(sample), "doc_id"),
        fit_lexicon(usage.filter("NOT reserved")),
        context,
    )
    return ToxicityModel(fit_lexicon(usage), context, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and its top ``matches`` as spelled in the text.

    The score depends only on the text. Null or empty text scores the same as any text without a match. Duplicate rows
    get identical results, and empty input gives empty output.
    """
    context = model.context
    calibration = model.calibration

    def score_batch(evidence_fn: EvidenceFn, texts: pa.Array) -> pa.Array:
        features, matches = _extract_features(evidence_fn, context, texts)
        return pa.StructArray.from_arrays(
            [calibration.tails(features)[:, 0], matches], ["score", "matches"]
        )

    return model.lexicon.apply(
        documents, score_batch, "score double, matches array<string>"
    )
