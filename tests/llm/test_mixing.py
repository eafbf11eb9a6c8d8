"""Test source mixing against hand-computed targets, and systematic sampling against running totals."""

from collections import Counter
from itertools import groupby

import pytest

from nextclose.llm import mixing
from nextclose.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    assert_passes_through,
    documents,
    make_edge_case_documents,
    normalize_rows,
    split_words,
)

RESULT_COLUMNS = ["size", "target", "copies"]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order, the weights are B 1, a 2, é 3 and null 1. Of 700 words, é is capped at
    # 30. That raises a's share from 200 to 335, above its cap of 300; B and null split the rest.
    sizes = {"a": 100, None: 290, "é": 10, "B": 300}
    docs = documents(spark, ["word " * size for size in sizes.values()], list(sizes))
    plan = {row.source: row for row in plan_mix(docs).collect()}
    assert {source: row.source_size for source, row in plan.items()} == sizes
    assert [plan[source].target for source in ("B", "a", "é", None)] == [
        185,
        300,
        30,
        185,
    ]
    assert plan["a"].copies == plan["é"].copies == 3


def test_systematic_sampling_approximates_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'mid' WHEN id % 20 = 9 THEN 'rare' "
        "ELSE 'unnamed' END AS source",
        "1 + pmod(hash(id), 200) AS tokens",
    )
    weights = {"hot": 5, "mid": 4, "rare": 1, "absent": 9}
    plan = plan_mix(docs, weights, size="tokens", seed=3)
    hashed_df = plan.selectExpr("*", "xxhash64(doc_id, 3) AS lot")
    rows = hashed_df.orderBy("source", "size", "lot").collect()
    total_size = sum(row.size for row in rows)
    for source, group in groupby(rows, lambda row: row.source):
        source_rows, cumulative_copies, deviations = list(group), 0, [0]
        for position, row in enumerate(source_rows, start=1):
            cumulative_copies += row.copies
            deviations.append(cumulative_copies - position * row.expected_copies)
        assert (
            max(deviations) - min(deviations) < 1
        ), "one offset must explain every prefix"
        assert source_rows[0].target == pytest.approx(
            total_size * weights.get(source, 0) / 10
        )
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 200
        )

    mixed_df = mix_sources(docs.repartition(7), weights, size="tokens", seed=3)
    assert mixed_df.columns == docs.columns
    planned_copies = Counter({row.doc_id: row.copies for row in rows})
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_mixing_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs)
    assert_passes_through(plan, docs, RESULT_COLUMNS)
    for row in plan.collect():
        assert row.size == len(split_words(row.text))
        assert abs(row.copies - row.expected_copies) < 1 and row.copies <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_sample_is_identical_with_and_without_broadcast(spark, monkeypatch):
    docs = make_edge_case_documents(spark, long_words=200)
    expected = normalize_rows(plan_mix(docs).collect())
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_STRETCHES", 0)
    assert normalize_rows(plan_mix(docs.hint("merge")).collect()) == expected


def test_corpus_without_words_returns_no_rows(spark):
    assert mix_sources(documents(spark, [None, " "]), {"web": 1}).count() == 0
