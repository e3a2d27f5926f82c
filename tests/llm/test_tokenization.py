"""Tests for tokenization: parity with tiktoken and the encode/decode round trip."""

from copy import copy

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.tokenization import Splitter, decode, encode
from tests.compare import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns

edge_case_text_strategy = st.lists(
    st.sampled_from([*"ab1 \n.é😀", "'", "'ll", "'re", "l", "   ", " ", "\x1c"]),
    max_size=60,
).map("".join)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=edge_case_text_strategy, chunk=st.integers(1, 16), overlap=st.integers(0, 10)
)
def test_chunked_splitting_matches_whole_text_splitting(text, chunk, overlap):
    splitter = Splitter(chunk=chunk, overlap=overlap)
    bitmaps = [
        splitter.boundaries(text[start : start + chunk + overlap])
        for start in range(0, len(text), chunk)
    ]
    assert splitter.stitch(text, bitmaps) == splitter.pieces(text)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    text=edge_case_text_strategy
    | st.text("aeinrst", max_size=150)
    | st.text(st.characters(codec="utf-8", max_codepoint=0x7FF))
)
def test_bpe_merges_match_tiktoken(vocabulary, library, text):
    token_ids = vocabulary.encode(pa.array(Splitter().pieces(text), pa.string()))
    assert token_ids.flatten().to_pylist() == library.encode_ordinary(text)


@pytest.mark.parametrize(
    "splitter",
    [Splitter(), Splitter(chunk=50, overlap=12)],
    ids=["usual", "tiny chunks"],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library, splitter
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> we'll" + " " * 300 + "see",
        *["twice over, " * 20] * 2,
        "another text " * 20,
    ]
    df = make_documents_df(spark, texts, ids=[*range(len(texts) - 4), None, 99, 99, 99])
    df = with_conflicting_columns(df, "token_ids", "decoded", "chunk")
    actual = decode(encode(df, vocabulary, splitter), vocabulary).collect()
    assert sorted(repr(row.text) for row in actual) == sorted(map(repr, texts))
    for row in actual:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert (row.decoded, row.chunk) == ((row.text or "").encode(), "mine")


def test_large_batch_is_processed_in_slices_by_one_python_worker(
    spark, vocabulary, configured
):
    def decode_with_size_check(token_ids):
        decoded = vocabulary.decode(token_ids)
        assert decoded.nbytes < 4 << 20
        return decoded

    configured("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    patched_vocabulary = copy(vocabulary)
    patched_vocabulary.decode = decode_with_size_check
    df = spark.range(600, numPartitions=1).selectExpr(
        "id AS doc_id", "id || repeat(' temperature', 1000) AS text"
    )
    decoded_df = decode(encode(df, vocabulary), patched_vocabulary)
    udf_nodes = [
        line
        for line in get_physical_plan(decoded_df).splitlines()
        if "with_bytes(" in line
    ]
    assert udf_nodes and all("with_bytes(token_ids(" in node for node in udf_nodes)
    assert decoded_df.selectExpr("count_if(decoded = binary(text))").first()[0] == 600


def test_empty_input_and_unknown_token_ids(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert vocabulary.decode(
        pa.array([None, [127]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"\xc3"]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[vocabulary.size]]))
