"""Test writing token IDs and reading them back, in bulk and per document."""

import hashlib
import json
import shutil
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from nextclose.llm import chunks
from nextclose.llm.token_store import to_arrow_uri, read_tokens, write_tokens
from tests.llm.corpora import documents, make_edge_case_documents, prose, normalize_rows
from tests.support import collect_tuples

END = 1
TEXTS = [prose(seed, 5 + seed % 40) for seed in range(900)]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = chunks.load_tokenizer(chunks.read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    write_tokens(documents(spark, TEXTS), str(path), END)
    return path


def test_tokens_round_trip_in_order_with_start_offsets(spark, store, encoded):
    ids = [[*encoded(text), END] for text in TEXTS]
    expected = list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert collect_tuples(read_tokens(spark, str(store)), "doc_id") == expected
    packed_df = read_tokens(spark, str(store), "doc_id IN (3, 5, 899)", packed=True)
    unpacked = [
        (*row[:3], np.frombuffer(row[3], "<u4").tolist())
        for row in collect_tuples(packed_df, "doc_id")
    ]
    assert unpacked == [expected[3], expected[5], expected[899]]


def test_frames_decompress_independently_and_dictionary_reduces_size(store, encoded):
    dictionary = (store / "dictionary.zdict").read_bytes()
    manifest = json.loads((store / "manifest.json").read_text())
    assert manifest["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    stored_size = no_dict_size = 0
    for entry in pq.read_table(store / "index").to_pylist():
        content = (store / "frames" / entry["file"]).read_bytes()
        serialized = decompressor.decompress(
            content[entry["offset"] :][: entry["length"]]
        )
        assert np.frombuffer(serialized, "<u2").tolist() == [
            *encoded(TEXTS[entry["doc_id"]]),
            END,
        ]
        stored_size = stored_size + entry["length"]
        no_dict_size = no_dict_size + len(zstandard.compress(serialized))
    assert stored_size < 0.85 * no_dict_size


def test_ignores_orphan_files_and_rejects_mismatched_dictionary(spark, store, tmp_path):
    store_copy = shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    # Simulate an orphan file from a failed task, then a mismatched dictionary.
    (store_copy / "frames/part-00000000-999999.bin").write_bytes(b"half a frame")
    assert len(read_tokens(spark, str(store_copy)).collect()) == len(TEXTS)
    (store_copy / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(store_copy))
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), str(store), END)


def test_to_arrow_uri_rewrites_only_object_store_scheme():
    assert to_arrow_uri("s3a://made-up/s3a://x") == "s3://made-up/s3a://x"
    assert to_arrow_uri("hdfs://made-up/tokens") == "hdfs://made-up/tokens"


def test_store_handles_edge_cases_large_token_ids_and_empty_input(
    spark, tmp_path, encoded
):
    docs = make_edge_case_documents(spark)
    end_token_id = 70_000
    write_tokens(docs, str(tmp_path / "odd"), end_token_id)
    rows = read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect()
    expected = [
        (row.doc_id, [*encoded(row.text), end_token_id]) for row in docs.collect()
    ]
    assert normalize_rows(
        (row.doc_id, row.token_ids) for row in rows
    ) == normalize_rows(expected)
    assert [row.doc_id for row in rows[-4:]] == [21, 21, None, None]
    write_tokens(docs.limit(0), str(tmp_path / "empty"), END)
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0
