"""Test the corpus pipeline end to end. All documents and PII are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from nextclose.llm import chunks
from nextclose.sources.storage import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents, prose
from tests.support import make_arrow_table, make_df


def test_each_stage_produces_expected_output_for_edge_case_rows(spark):
    original = prose("original", 200)
    contact = prose("contact", 40)
    extra_rows = [
        (30, original, "en", "news", 1),
        (31, original + " again", "en", "web", 1),
        (32, contact + " call +1 (555) 010-0199 now", "en", "news", 1),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_df(spark, DOCUMENT_SCHEMA, extra_rows), True
    )
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        rows_by_stage[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [9, 20, 20, 20, 21, 21, None, 30, 31, 32]
    )
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter([9, 20, 21, 21, None, 30, 32])
    )
    texts = {row.doc_id: row.text for row in rows_by_stage["pii"]}
    assert (texts[30], texts[32]) == (original, contact + " call [PHONE] now")
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["pii"])
    # One very long document dominates the corpus, so the other sources hit their upsampling cap.
    assert id_counts["mix_sources"] - Counter([9]) == Counter(
        [20, 21, 21, None, 30, 32] * 3
    )

    tokenizer = chunks.load_tokenizer(chunks.read_tokenizer())
    expected = (
        tokenizer.encode(row.text, add_special_tokens=False)
        for row in rows_by_stage["mix_sources"]
    )
    assert sorted(row.token_ids for row in rows_by_stage["bpe_encode"]) == sorted(
        e.ids for e in expected
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
