"""Synthetic text generators and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import BIGINT, STRING, struct_of
from tests.rows import make_df

DOCUMENT_SCHEMA = struct_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
_SYLLABLES = [
    "ba",
    "ké",
    "lo",
    "mun",
    "ra",
    "sti",
    "thü",
    "ver",
    "wo",
    "zan",
    "chi",
    "do",
    "fe",
    "gra",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int = 6) -> str:
    sentences = [
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "É é \x1c\x00 𠁠😀\u0085é",
    "y" * 3_000,
    "la " * 500,
    "😀a" * 12_000,
    generate_prose(random.Random(0), 1_500),
]


def make_documents_df(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build a documents DataFrame with several partitions. IDs start at 0 unless ``ids`` is given."""
    rows = [
        {
            "doc_id": ids[n] if ids else n,
            "text": text,
            "source": sources[n] if sources else None,
        }
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's output columns and likely intermediate columns."""
    intermediate_columns = (
        "id",
        "variant",
        "bytes",
        "key",
        "row",
        "members",
        "block",
        "count",
        "others",
        "a.b",
    )
    return df.withColumns(
        dict.fromkeys([*intermediate_columns, *output_columns], F.lit("mine"))
    )


def by_id(result: DataFrame) -> list:
    return sorted(result.collect(), key=lambda row: (row[0] is None, row[0] or 0))
