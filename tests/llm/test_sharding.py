"""Test the Feistel permutation, global row numbering and shard assignment."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpora import assert_passes_through, make_edge_case_documents
from tests.support import collect_tuples


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_invertible_for_any_size_and_seed(size, seed):
    permutation = Permutation(size, seed)
    row_numbers = list(range(size))
    positions = permutation.apply(row_numbers)
    assert sorted(positions) == row_numbers
    assert permutation.invert(positions).tolist() == row_numbers


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    row_numbers = np.arange(20_000)
    first, second = (
        Permutation(len(row_numbers), seed).apply(row_numbers) for seed in (0, 1)
    )
    for a, b in ((row_numbers, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15)
    assert permutation.invert(permutation.apply([0, 10**15 - 1])).tolist() == [
        0,
        10**15 - 1,
    ]
    with pytest.raises(ValueError):
        permutation.apply([10**15])


def test_shard_assignment_is_independent_of_partitioning(spark, tmp_path):
    docs = spark.range(1003).selectExpr("7 * id - 500 AS doc_id")
    positions = Permutation(1003, seed=5).apply(range(1003)).tolist()
    expected = [
        (7 * n - 500, n, pos, pos % 8, pos // 8) for n, pos in enumerate(positions)
    ]
    for num_partitions in (1, 5):
        sharded_df = assign_shards(docs.repartition(num_partitions), 8, seed=5)
        assert collect_tuples(sharded_df, "doc_id") == expected

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(126))


def test_assign_shards_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs, 4)
    assert_passes_through(sharded_df, docs, ["position", "shard", "slot"])
    rows = sharded_df.orderBy("row_number").collect()
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(range(len(rows)))
    assert set(Counter(row.shard for row in rows).values()) == {4, 5}
    assert [row.doc_id for row in rows[-3:]] == [21, None, None]
    assert assign_shards(docs.coalesce(1), 4).orderBy("row_number").collect() == rows
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_row_numbering_does_not_materialize_or_shuffle_text(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.range(50).selectExpr(
        "id AS doc_id", "repeat('a', int(id)) AS text"
    ).write.parquet(path)
    docs = spark.read.parquet(path)
    sharded_df = assign_shards(docs, 4)
    intermediate_files = set(sharded_df.inputFiles()) - set(docs.inputFiles())
    assert "text" not in spark.read.parquet(*intermediate_files).columns
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    above_scan, scan, _ = plan.partition("FileScan")
    assert scan and "Exchange" not in above_scan
