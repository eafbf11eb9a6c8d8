"""Test full-table queries on the sample corpus against plain Python reference results."""

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextclose.llm import chunks, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_repetition import reference_repetition_metrics


def read(data_dir, table_name, key="doc_id"):
    return {
        row[key]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def hex_digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def beside_texts(spark, sample_dir):
    """Provide a query runner that returns (result row, document text) pairs sorted by ``doc_id``."""
    docs = read(sample_dir, "documents")

    def run_query(query):
        rows = sorted(query(spark, sample_dir).collect())
        assert [row.doc_id for row in rows] == sorted(docs)
        return [(row, docs[row.doc_id]["text"] or "") for row in rows]

    return run_query


def test_shards_are_balanced_with_correct_sizes_and_checksums(beside_texts):
    rows = beside_texts(queries.document_shards)
    assert sorted(row.slot * 8 + row.shard for row, _ in rows) == list(range(len(rows)))
    for row, text in rows:
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 1,
            crc32(text.encode()),
        )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, prose(1, 60_000)], []], ids=["odd", "empty"]
)
def test_shard_files_match_query_output(spark, tmp_path, monkeypatch, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        queries, "new_folder", lambda spark, label: str(tmp_path / label)
    )
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    stored_texts = {}
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        for doc in pq.ParquetFile(file).read().to_pylist():
            stored_texts[file.parent.name, doc["slot"]] = doc["text"]
    assert len(stored_texts) == len(rows) == len(texts)
    for row in rows:
        assert stored_texts[f"shard={row.shard}", row.slot] == texts[row.doc_id]
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text_bytes) + 1, crc32(text_bytes))


def test_toxicity_classifier_meets_recall_thresholds_on_holdout_set(spark, sample_dir):
    # The default sample has only six toxic documents in its holdout set, too few to measure recall.
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read(large_sample_dir, "labels")
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predictions = [
            row.predicted
            for row in holdout_rows
            if labels[row.doc_id]["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_page_texts_strips_markup(spark, sample_dir):
    rows = queries.page_texts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read(sample_dir, "pages", "page_id")
    )
    assert all(row.text and "</" not in row.text for row in rows)


def test_each_source_is_sampled_to_within_one_document_of_target(beside_texts):
    rows = beside_texts(queries.source_mix)
    assert all(row.size == len(split_words(text)) for row, text in rows)
    for source in {row.source for row, _ in rows}:
        source_rows = [row for row, _ in rows if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_identical_texts_share_a_cluster(beside_texts):
    pairs = {
        (text, row.class_id)
        for row, text in beside_texts(queries.near_duplicate_classes)
    }
    assert len(pairs) == len(dict(pairs)) > len({cluster_id for _, cluster_id in pairs})


def test_pii_counts_and_spans_match_reference(beside_texts):
    for row, text in beside_texts(queries.personal_data_spans):
        spans = reference_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hex_digest(serialized_spans) and row.spans.startswith(
            serialized_spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )


def test_repetition_metrics_match_reference(beside_texts):
    for row, text in beside_texts(queries.repetition_report):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_stored_and_encoded_tokens_match_reference_tokenizer(beside_texts):
    tokenizer = chunks.load_tokenizer(chunks.read_tokenizer())
    offset = 0
    paired_results = zip(
        beside_texts(queries.stored_tokens), beside_texts(queries.token_digests)
    )
    for (stored_row, text), (digest_row, _) in paired_results:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert digest_row[1:] == (
            len(ids),
            hex_digest(" ".join(map(str, ids))),
            hex_digest(decoded),
        )
        assert stored_row[1:] == (
            offset,
            len(ids) + 1,
            crc32(np.array([*ids, 1], "<u4").tobytes()),
        )
        offset += len(ids) + 1
