"""Shared Spark config and vocabulary fixtures for the text operator tests."""

import pytest
import tiktoken

from skyledger.llm.tokenization import SPLIT_PATTERN
from skyledger.llm.vocabulary import Vocabulary


@pytest.fixture(autouse=True)
def few_partitions(configured):
    configured("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
