"""Tests comparing the queries with SQL or plain Python references, on full tables with edge-case rows appended."""

import math
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS, split_lowercase_words

FIRST_ADDED_ID = 10**12


@pytest.fixture(scope="module")
def corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tiny_source = [
        {"text": text, "source": "tiny"}
        for text in ("Three short WORDS", "three short words")
    ]
    documents = [*({"text": text} for text in EDGE_CASE_TEXTS), *tiny_source]
    chained_vectors = [
        [math.cos(angle), math.sin(angle)] for angle in (0.8, 0.0, 0.4, 0.4, 1.3)
    ]
    vectors = chained_vectors + 2 * [None, [0.0], [1.0, None], [math.nan]]
    extra_rows = {
        "documents": [
            {"doc_id": n, **row} for n, row in enumerate(documents, FIRST_ADDED_ID)
        ],
        "embeddings": [
            {"vec_id": n, "embedding": vector}
            for n, vector in enumerate(vectors, FIRST_ADDED_ID)
        ],
    }
    for name, rows in extra_rows.items():
        base_table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [base_table, pa.Table.from_pylist(rows, base_table.schema)]
            ),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(corpus):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql", "takes_effect"),
    [
        pytest.param(
            queries.source_mix,
            queries.SOURCE_TARGETS_SQL,
            "target = 3 * source_size",
            id="mix",
        ),
        pytest.param(
            queries.line_quality, queries.TEXT_COUNTS_SQL, "base_failed", id="lines"
        ),
        pytest.param(
            queries.embedding_near_duplicates,
            queries.VECTOR_GROUPS_SQL,
            "NOT kept",
            id="vectors",
        ),
        pytest.param(
            queries.minhash_near_duplicates,
            queries.SHINGLE_GROUPS_SQL,
            "NOT kept",
            id="shingles",
        ),
        pytest.param(
            queries.repeated_passages,
            queries.REPEATED_BYTES_SQL,
            "n_spans > 1",
            id="passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, sql, takes_effect):
    expected = run_sql(sql, corpus)
    assert (
        0 < len(run_sql(f"FROM ({sql}) WHERE {takes_effect}", corpus)) < len(expected)
    )
    actual = query(spark, corpus).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_language_model_trains_on_four_folds_and_beats_uniform_baseline(
    spark, corpus, texts, vocabulary
):
    tokens = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, corpus).collect()

    def compute_unigram_stats(doc_tokens):
        probabilities = [
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in doc_tokens
        ]
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(map(math.log10, probabilities)),
        )

    expected = [
        (doc_id, doc_id in held_out_ids, *compute_unigram_stats(doc_tokens))
        for doc_id, doc_tokens in tokens.items()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    held_out_rows = [
        row for row in actual if row.held_out and row.doc_id < FIRST_ADDED_ID
    ]
    assert (
        10
        ** -(
            sum(row.score for row in held_out_rows)
            / sum(row.n_subwords for row in held_out_rows)
        )
        < vocabulary.size / 10
    )


def test_shards_are_balanced_with_contiguous_slots(spark, corpus, texts):
    actual = queries.shuffled_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert sorted((row.slot, row.shard) for row in actual) == [
        divmod(position, 40) for position in range(len(texts))
    ]


def test_token_digests_match_tiktoken(spark, corpus, texts, library):
    def compute_digests(text):
        token_ids = library.encode_ordinary(text)
        return (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.token_round_trip(spark, corpus), expected)
