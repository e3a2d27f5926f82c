"""Quality filters that remove low-quality lines and then reject documents that lost too much content.

All rules are row-level column expressions, so they run in a single scan with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
MENU_SEPARATOR = r"\s[|>»›·•]\s"
# Common labels of navigation links and buttons.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Boilerplate phrases from legal notices and site messages.
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class CleaningRules:
    """Line-level thresholds, followed by document-level thresholds."""

    max_symbols_per_word: float = 0.3
    max_exclamations_per_word: float = 0.5
    max_separators_per_word: float = 0.15
    max_notice_words: int = 30
    notices: tuple[str, ...] = NOTICES
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def _first_violated_rule(line: Column, rules: CleaningRules) -> Column:
    """Return the name of the first rule that a non-blank line violates, or null if it passes all rules."""

    def classify_line(n_words: Column) -> Column:
        def matches_per_word(pattern: str) -> Column:
            return F.regexp_count(line, F.lit(pattern)) / n_words

        is_short = n_words <= rules.max_notice_words
        is_menu_entry = is_short & F.btrim(F.lower(line), F.lit(" \t\r.!…>»")).isin(
            *MENU_ENTRIES
        )
        notices = F.lit(list(rules.notices)).cast("array<string>")
        is_notice = let(
            F.lower(line),
            lambda lowercased: F.exists(
                notices, lambda notice: lowercased.contains(notice)
            ),
        )
        return (
            F.when(
                is_menu_entry
                | (matches_per_word(MENU_SEPARATOR) > rules.max_separators_per_word),
                "navigation",
            )
            .when(is_short & is_notice, "boilerplate")
            .when(~line.rlike(SENTENCE_END), "punctuation")
            .when(matches_per_word(SYMBOL) > rules.max_symbols_per_word, "punctuation")
            .when(
                line.contains("!!")
                & (matches_per_word("!") > rules.max_exclamations_per_word),
                "punctuation",
            )
        )

    return let(F.regexp_count(line, F.lit(WORD_PATTERN)), classify_line)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams at the given start positions, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("words"),
            start.alias("start"),
        )

    # If all hashes are distinct, no n-gram repeats, so most texts can skip the sort.
    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size)))
    )
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(distinct_hashes) == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            let(
                duplicate_starts,
                lambda positions: _count_covered_words(positions, ngram_size),
            )
        )
    )


def _word_counts(text: Column, words: Column, rules: CleaningRules) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _count_repeated_words(words, rules.repeat_window)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _apply_line_rules(lines: Column, rules: CleaningRules) -> Column:
    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def label_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"),
            F.when(line.rlike(WORD_PATTERN), _first_violated_rule(line, rules)).alias(
                "rule"
            ),
        )

    def build_result(labeled_lines: Column) -> Column:
        removed = F.filter(labeled_lines, lambda line: line["rule"].isNotNull())
        retained = F.filter(labeled_lines, lambda line: line["rule"].isNull())
        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        return F.struct(
            let(
                non_blank_lines,
                lambda values: F.size(values) - F.size(F.array_distinct(values)),
            )
            .cast("long")
            .alias("n_dup_lines"),
            F.array_join(retained["line"], "\n").alias("clean_text"),
            F.size(removed).cast("long").alias("n_removed_lines"),
            F.sort_array(F.array_distinct(removed["rule"])).alias("broken_rules"),
            (
                count_chars(removed["line"]) / F.greatest(count_chars(lines), F.lit(1))
            ).alias("lost_share"),
        )

    return let(F.transform(lines, label_line), build_result)


def clean_lines(
    documents: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Remove navigation, boilerplate and lines without prose punctuation, then run document-level quality checks.

    Adds these columns:

    * ``clean_text``, ``n_removed_lines``, ``broken_rules`` and ``lost_share`` (the fraction of characters removed).
      Blank lines are preserved.
    * Counts on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line) and ``n_repeat_words`` (words in an n-gram that occurs more than once).
    * ``base_failed``, true if the text is too short or too repetitive, and ``kept``, true if it passes both checks
      and ``lost_share`` does not exceed ``max_lost_share``.

    Null text is treated as empty. Each row is evaluated on its full text and nothing else, so duplicate rows get
    identical results. Empty input produces empty output.
    """
    text = text_or_empty()
    with_counts = with_struct_fields(
        documents,
        let(extract_words(text), lambda words: _word_counts(text, words, rules)),
    )
    cleaned = with_struct_fields(
        with_counts,
        let(F.split(text, "\n"), lambda lines: _apply_line_rules(lines, rules)),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )
