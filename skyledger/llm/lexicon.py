"""Learn a lexicon of toxic terms, with evidence weights for exact and fuzzy matches."""

import math
import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import arrays
from skyledger.llm.frames import (
    materialize,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from skyledger.llm.fuzzy import ShardedTrie
from skyledger.operators.skew import broadcast_if_small, salted_join
from skyledger.schema import STRING, struct_of

# Maximum lexicon size to broadcast, in words. Larger lexicons use joins, with the same result.
BROADCAST_WORDS = 50_000
# Characters that replace letters in obfuscated words, and so are not treated as separators.
_OBFUSCATION_CHARS = "*@$!#'"
_SEPARATORS = arrays.WHITE_SPACE + bytes(
    ord(char) for char in string.punctuation if char not in _OBFUSCATION_CHARS
)
_STRIP_CHARS = _OBFUSCATION_CHARS + "“”„‘’«»‹›…¡¿—–"
_MAX_TERM_BYTES = 64
_BATCH_BYTES = 4 << 20
# Minimum log-likelihood ratio against the base rate for a word to become a term.
_MIN_SURPRISE = 6.0
# A fuzzy match found in at least this many clean texts is an ordinary word rather than a misspelling.
_ORDINARY_TEXTS = 3

# Maps an array of words to their evidence weights.
EvidenceFn = Callable[[pa.Array], np.ndarray]
# Maps an array of texts to one struct per text, given an evidence function for their words.
TextTransform = Callable[[EvidenceFn, pa.Array], pa.Array]


class Tokens(NamedTuple):
    """Tokenized ``words``, their distinct ``forms`` (lowercased, punctuation trimmed), and each word's form index."""

    words: arrays.Words
    forms: pa.Array
    form: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split valid UTF-8 texts on whitespace and punctuation."""
    words = arrays.split_words(texts, _SEPARATORS)
    unique_idx, inverse_idx = arrays.distinct(words.hashes())
    forms = pc.utf8_trim(
        pc.utf8_lower(words.spelled(unique_idx).cast(pa.string())), _STRIP_CHARS
    ).dictionary_encode()
    return Tokens(words, forms.dictionary, forms.indices.to_numpy()[inverse_idx])


def _valid_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as `tokenize` requires."""
    return F.make_valid_utf8(text_or_empty())


def _text_form_pairs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized forms and the sorted, distinct (text index, form index) pairs."""
    words, forms, form_ids = tokenize(texts)
    pair_keys = np.sort((arrays.parent_indices(words.counts) << 32) | form_ids)
    return forms, *np.divmod(pair_keys[arrays.mark_run_starts(pair_keys)], 1 << 32)


def _forms_by_text(texts: pa.Array) -> pa.Array:
    forms, text_ids, form_ids = _text_form_pairs(texts)
    return arrays.list_array(
        forms.take(form_ids), np.bincount(text_ids, minlength=len(texts))
    )


def _match_batches(
    terms: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = ShardedTrie(terms)
    term_array = pa.array(terms, pa.string())
    for batch in batches:
        word_ids, term_ids, edits = trie.match(batch["word"])
        keep_mask = (edits == 0) | ~np.isin(word_ids, word_ids[edits == 0])
        yield batch.take(word_ids[keep_mask]).append_column(
            "term", term_array.take(term_ids[keep_mask])
        )


def _fuzzy_join_terms(
    words: DataFrame, terms: DataFrame, broadcast_words: int
) -> DataFrame:
    """Join each ``word`` to the ``term`` it matches exactly or, if there is none, to every fuzzy match.

    If there are too many terms to broadcast, they are sharded, and each (term shard, word block) pair is matched as
    one tile.
    """
    schema, terms = StructType(
        [*words.schema, *struct_of(term=STRING)]
    ).toNullable(), terms.select("term")
    if (n_terms := terms.count()) <= broadcast_words:
        return words.mapInArrow(
            partial(_match_batches, sorted(row.term for row in terms.collect())), schema
        )
    n_splits = {
        "shard": math.ceil(n_terms / broadcast_words),
        "block": words.count() // broadcast_words + 1,
    }

    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        bucketed = df.withColumn(hash_axis, F.pmod(F.hash(key), n_splits[hash_axis]))
        return bucketed.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.lit(n_splits[replicate_axis] - 1))),
        ).groupBy(*n_splits)

    def match_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = _match_batches(
            sorted(shard["term"].to_pylist()),
            block.drop_columns(list(n_splits)).to_batches(),
        )
        return pa.Table.from_batches(matches, to_arrow_schema(schema))

    blocks = group_by_tile(words, "word", "block", "shard")
    shards = group_by_tile(terms, "term", "shard", "block")
    return blocks.cogroup(shards).applyInArrow(match_tile, schema)


@dataclass(frozen=True)
class Lexicon:
    """Terms, their evidence weights for exact and misspelled matches, and ordinary words excluded from matching."""

    terms: list[str]
    exact: np.ndarray
    misspelled: np.ndarray
    ordinary: list[str]

    def evidence(self, trie: ShardedTrie, forms: pa.Array) -> np.ndarray:
        """Return each word's exact-match weight, falling back to the highest weight among its fuzzy matches."""
        word_ids, term_ids, edits = trie.match(forms)
        evidence = np.zeros(len(forms))
        np.maximum.at(evidence, word_ids, self.misspelled[term_ids])
        evidence[
            pc.is_in(forms, pa.array(self.ordinary, pa.string())).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        evidence[word_ids[edits == 0]] = self.exact[term_ids[edits == 0]]
        return evidence

    def apply(
        self, documents: DataFrame, transform: TextTransform, output_schema: str
    ) -> DataFrame:
        """Apply ``transform`` to each text and add the fields of ``output_schema`` as columns."""
        transform_slice = partial(
            transform, partial(self.evidence, ShardedTrie(self.terms))
        )

        @F.arrow_udf(output_schema)
        def transform_texts(texts: pa.Array) -> pa.Array:
            return arrays.map_text_slices(transform_slice, texts, _BATCH_BYTES)

        return with_struct_fields(documents, transform_texts(_valid_text()))


@dataclass(frozen=True)
class StoredLexicon:
    """A table-backed `Lexicon` that is too large to broadcast.

    ``terms`` has the columns ``term``, ``exact`` and ``misspelled``; ``ordinary`` has the column ``word``.
    """

    terms: DataFrame
    ordinary: DataFrame
    broadcast_words: int

    def evidence(self, words: DataFrame) -> DataFrame:
        """Compute the same weights as `Lexicon.evidence`, omitting any ``word`` without evidence."""
        matches = _fuzzy_join_terms(words, self.terms, self.broadcast_words)
        toxic_matches = matches.join(
            broadcast_if_small(self.ordinary, self.broadcast_words), "word", "left_anti"
        )
        evidence = F.when(F.col("word") == F.col("term"), F.col("exact")).otherwise(
            F.col("misspelled")
        )
        return (
            toxic_matches.join(self.terms, "term")
            .groupBy("word")
            .agg(F.max(evidence).alias("evidence"))
        )

    def apply(
        self, documents: DataFrame, transform: TextTransform, output_schema: str
    ) -> DataFrame:
        """Add the same columns as `Lexicon.apply`, using joins to look up the evidence for each text's words."""

        @F.arrow_udf("array<string>")
        def extract_forms(texts: pa.Array) -> pa.Array:
            return arrays.map_text_slices(_forms_by_text, texts, _BATCH_BYTES)

        @F.arrow_udf(output_schema)
        def transform_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
            words, weights = matches.flatten().flatten()

            def lookup_evidence(forms: pa.Array) -> np.ndarray:
                return weights.take(pc.index_in(forms, words)).fill_null(0).to_numpy()

            return arrays.map_text_slices(
                partial(transform, lookup_evidence), texts, _BATCH_BYTES
            )

        digest_col = temp_column_name()
        matches_col = temp_column_name()
        hashed_documents = documents.withColumn(
            digest_col, F.unhex(F.sha2(_valid_text(), 256))
        )
        distinct_texts = hashed_documents.select(
            digest_col, _valid_text().alias("text")
        ).dropDuplicates([digest_col])
        text_words = materialize(
            distinct_texts.select(
                digest_col, F.explode(extract_forms("text")).alias("word")
            )
        )
        evidence = materialize(
            self.evidence(materialize(text_words.select("word").distinct()))
        )
        matches_agg = F.collect_list(F.struct("word", "evidence")).alias(matches_col)
        joined = hashed_documents.join(
            materialize(
                salted_join(text_words, evidence, ["word"])
                .groupBy(digest_col)
                .agg(matches_agg)
            ),
            digest_col,
            "left",
        )
        return with_struct_fields(
            joined, transform_texts(_valid_text(), matches_col)
        ).drop(digest_col, matches_col)


def _count_usage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a row per word and duplicate group (``copies``), pre-aggregating ungrouped texts into ``texts`` counts."""
    for batch in batches:
        for batch_slice in arrays.text_slices(batch["bytes"], _BATCH_BYTES):
            rows = batch[batch_slice]
            forms, text_ids, form_ids = _text_form_pairs(rows["bytes"])
            is_toxic, is_reserved = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("toxic", "reserved")
            )
            group_ids = (
                rows["copies"]
                .dictionary_encode()
                .indices.fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            unique_idx, inverse_idx = arrays.distinct(
                (
                    np.where(group_ids < 0, 2 * is_toxic + is_reserved, group_ids + 4)[
                        text_ids
                    ]
                    << 32
                )
                | form_ids
            )
            usage_rows = rows.select(["copies", "toxic", "reserved"]).take(
                text_ids[unique_idx]
            )
            text_counts = np.where(
                group_ids[text_ids[unique_idx]] < 0, np.bincount(inverse_idx), 1
            )
            yield usage_rows.append_column(
                "word", forms.take(form_ids[unique_idx])
            ).append_column("texts", pa.array(text_counts))


def count_word_usage(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``, grouped by the ``reserved`` flag.

    ``examples`` has the columns ``text``, ``toxic``, ``reserved`` and ``copies``, a nullable duplicate group id. Each
    group counts as a single text containing the words of all its members.
    """
    rows = examples.select(
        _valid_text().cast("binary").alias("bytes"), "copies", "toxic", "reserved"
    )
    usage = rows.mapInArrow(
        _count_usage_batches,
        "copies long, toxic boolean, reserved boolean, word string, texts long",
    )
    usage = materialize(usage.where(F.octet_length("word").between(1, _MAX_TERM_BYTES)))
    deduplicated = usage.where("copies IS NULL").union(
        usage.where("copies IS NOT NULL").distinct()
    )
    toxic_count = F.when(F.col("toxic"), F.col("texts")).otherwise(0)
    count_aggs = F.sum(toxic_count).alias("toxic"), F.sum(
        F.col("texts") - toxic_count
    ).alias("clean")
    return materialize(deduplicated.groupBy("word", "reserved").agg(*count_aggs))


def learn_lexicon(
    usage: DataFrame,
    toxic_share: float,
    seeds: Mapping[str, float],
    broadcast_words: int = BROADCAST_WORDS,
) -> Lexicon | StoredLexicon:
    """Build a lexicon from the ``seeds`` and all words that are significantly overrepresented in toxic texts.

    A term's evidence is the smoothed log ratio of toxic to clean texts containing it; each seed adds its value as a
    pseudocount of toxic texts. Misspelling weights also include the counts of fuzzy matches. A lexicon with more than
    ``broadcast_words`` words is returned as a `StoredLexicon`.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    count_aggs = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    counts = materialize(usage.groupBy("word").agg(*count_aggs))
    observed_share = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(observed_share / toxic_share) + F.coalesce(
        clean * F.log((1 - observed_share) / (1 - toxic_share)), F.lit(0)
    )
    is_significant = (observed_share > (1 + toxic_share) / 2) & (
        log_likelihood_ratio >= _MIN_SURPRISE
    )
    term_counts = counts.where(is_significant).withColumnRenamed("word", "term")
    if seeds:
        seed_rows = [
            (term, float(pseudocount), 0) for term, pseudocount in seeds.items()
        ]
        seed_counts = usage.sparkSession.createDataFrame(
            seed_rows, "term string, toxic double, clean long"
        )
        term_counts = term_counts.union(seed_counts).groupBy("term").agg(*count_aggs)
    term_counts = materialize(term_counts)

    fuzzy_matches = materialize(
        _fuzzy_join_terms(counts, term_counts, broadcast_words).where("word != term")
    )
    ordinary_words = materialize(
        fuzzy_matches.where(clean >= _ORDINARY_TEXTS).select("word").distinct()
    )
    misspelling_counts = (
        fuzzy_matches.where(clean < _ORDINARY_TEXTS).groupBy("term").agg(*count_aggs)
    )
    joined_counts = term_counts.join(
        misspelling_counts.toDF("term", "near_toxic", "near_clean"), "term", "left"
    ).fillna(0)
    exact_weight = F.log1p(toxic / (clean + 1))
    misspelled_weight = F.log1p(
        (toxic / 2 + F.col("near_toxic")) / (clean + F.col("near_clean") + 1)
    )
    terms = joined_counts.select(
        "term", exact_weight.alias("exact"), misspelled_weight.alias("misspelled")
    )
    if term_counts.count() + ordinary_words.count() > broadcast_words:
        return StoredLexicon(materialize(terms), ordinary_words, broadcast_words)
    term_array, *weights = terms.toArrow().sort_by("term").columns
    return Lexicon(
        term_array.to_pylist(),
        *map(np.array, weights),
        sorted(row.word for row in ordinary_words.collect()),
    )
