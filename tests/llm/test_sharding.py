"""Tests for the seeded permutation and the shards derived from it."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-5)
    positions = permutation.position_of(np.arange(size))
    assert sorted(positions) == list(range(size)) == list(permutation.row_at(positions))


def test_permutations_are_uncorrelated_and_support_huge_sizes():
    row_numbers = np.arange(10_000)
    orderings = [
        row_numbers,
        *(
            Permutation(len(row_numbers), seed).position_of(row_numbers)
            for seed in (0, 1)
        ),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    huge_permutation = Permutation(2**62 + 1)
    assert list(
        huge_permutation.row_at(huge_permutation.position_of(row_numbers))
    ) == list(row_numbers)
    with pytest.raises(ValueError, match="covers"):
        Permutation(5).position_of(np.array([5]))


def test_positions_are_derived_from_id_rank(spark):
    ids = sorted(random.Random(4).sample(range(-(2**61), 2**61), 503))
    actual = by_id(
        assign_shards(
            make_documents_df(spark, [str(doc_id) for doc_id in ids], ids=ids),
            7,
            seed=9,
        )
    )
    assert [row.row_number for row in actual] == list(range(503))
    assert [7 * row.slot + row.shard for row in actual] == list(
        Permutation(503, 9).position_of(np.arange(503))
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", *map(str, range(200))]
    df = with_conflicting_columns(
        make_documents_df(
            spark, texts, ids=[*range(len(EDGE_CASE_TEXTS)), *[50] * 102, *[None] * 100]
        ),
        "shard",
    )
    first, second = (
        assign_shards(df.repartition(num_partitions), 4)
        .orderBy("slot", "shard")
        .collect()
        for num_partitions in (1, 5)
    )
    assert first == second and [(row.slot, row.shard) for row in first] == [
        divmod(n, 4) for n in range(len(texts))
    ]
    assert {row.block for row in first} == {"mine"}
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        assign_shards(make_documents_df(spark, list(map(str, range(101)))), 2),
        str(tmp_path / "shards"),
    )
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in (0, 1)
    ]
    rows_by_shard = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in files_by_shard
    ]
    assert [[row["slot"] for row in shard_rows] for shard_rows in rows_by_shard] == [
        list(range(51)),
        list(range(50)),
    ]
    assert sorted(
        int(row["text"]) for shard_rows in rows_by_shard for row in shard_rows
    ) == list(range(101))
