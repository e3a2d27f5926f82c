"""Queries that run each operator on a full table in a data directory and return compact results for comparison.

The DuckDB SQL next to a query is a brute-force reference for its exact columns, for small tables with unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    GRADES,
    SOURCE_WEIGHTS,
    in_fold,
    read_documents,
    read_embeddings,
    read_labels,
    read_ratings,
)
from skyledger.llm.embedding_dedup import near_duplicate_vectors
from skyledger.llm.frames import text_bytes
from skyledger.llm.line_rules import clean_lines
from skyledger.llm.lm_scoring import score_documents
from skyledger.llm.minhash import MinHash
from skyledger.llm.minhash_dedup import near_duplicate_groups
from skyledger.llm.mixing import cycling_weights, plan_mix
from skyledger.llm.quality_classifier import fit_quality_model, grade_documents
from skyledger.llm.sharding import assign_shards
from skyledger.llm.substring_dedup import remove_repeats
from skyledger.llm.tokenization import decode, encode
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from skyledger.llm.vocabulary import Vocabulary

SHARDS = 40

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_WORD_POSITIONS_SQL = f"""(
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents))"""
_CONNECTED_COMPONENTS_SQL = """
    reached(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON other = a),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under attention and word-count models, both trained on four folds."""
    return score_documents(
        read_documents(spark, data_dir), in_fold(1), Vocabulary.load()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    mix_plan = plan_mix(
        read_documents(spark, data_dir), cycling_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


SOURCE_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
            1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
        FROM sized GROUP BY source),
    levels(level) AS (
        SELECT CAST(0 AS DOUBLE)
        UNION
        SELECT sum(source_size * IF(is_full, 1 - 3, 1)) / sum(weight) FILTER (NOT is_full)
        FROM (SELECT *, level * weight > 3 * source_size AS is_full FROM levels, sources) GROUP BY level)
    SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, line removal metrics and ``kept`` flag."""
    return clean_lines(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_removed_lines",
            "lost_share",
            F.array_join("broken_rules", ",").alias("broken_rules"),
        ),
    )


TEXT_COUNTS_SQL = rf"""
    WITH windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
        FROM {_WORD_POSITIONS_SQL}),
    judged AS (SELECT *, len(words) = 8 AND count(*) OVER (PARTITION BY doc_id, words) > 1 AS repeats FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS hit FROM judged),
    counted AS (
        SELECT doc_id, count(word) AS n_words, CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS word_chars,
            count(*) FILTER (hit) AS n_repeat_words
        FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id),
    lined AS (
        SELECT doc_id, len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents))
    SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM counted JOIN lined USING (doc_id)"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, duplicate group and ``kept`` flag."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir))


VECTOR_GROUPS_SQL = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])),
    links AS MATERIALIZED (
        SELECT one.vec_id AS a, other.vec_id AS b
        FROM usable one JOIN usable other ON len(one.vector) = len(other.vector)
        WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id AND b != a) AS n_links,
        coalesce(component_id, vec_id) AS component_id, coalesce(component_id, vec_id) = vec_id AS kept
    FROM embeddings LEFT JOIN components ON id = vec_id"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of exceeding the lowest grade, and ``kept`` flag.

    One fold of ratings is held out, so its predictions can be used to evaluate the classifier.
    """
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, read_ratings(spark, data_dir).filter(~in_fold(0)), GRADES
    )
    graded = grade_documents(documents, model)
    return graded.select(
        "doc_id",
        "kept",
        "tail_probability",
        "expected_grade",
        in_fold(0).alias("held_out"),
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and ``kept`` flag at Jaccard similarity >= 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


SHINGLE_GROUPS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, list(translate(word, '{ascii_uppercase}', '{ascii_lowercase}'))
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM {_WORD_POSITIONS_SQL} QUALIFY place <= greatest(n_words - 3, 1)),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
        GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT doc_id, (SELECT count(*) FROM sized WHERE sized.doc_id = documents.doc_id) AS n_shingles,
        coalesce(component_id, doc_id) AS component_id, coalesce(component_id, doc_id) = doc_id AS kept
    FROM documents LEFT JOIN components ON id = doc_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and matched words, holding out one fold of labels from training."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~in_fold(0))
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("matches", " ").alias("matches"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, returning each one's position, stored size and checksum."""
    return assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.load()
    return decode(
        encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100 bytes or more, returning per-document counts and a digest of what remains."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
    WITH bytes AS (
        SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)),
    windows AS (
        SELECT *, string_agg(byte, '')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS digits
        FROM bytes),
    judged AS (
        SELECT doc_id, byte, place,
            length(digits) = 200 AND row_number() OVER (PARTITION BY digits ORDER BY doc_id, place) > 1 AS repeats
        FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (own ROWS 99 PRECEDING) AS removed,
            bool_or(repeats) OVER (own ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
        FROM judged WINDOW own AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
