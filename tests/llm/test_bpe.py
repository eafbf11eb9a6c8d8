"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm import bpe, chunks, token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_through,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "\u0301",
]
TEXT_FRAGMENTS += ["'s", "'", "!", "7"]
TEXT_FRAGMENTS += [
    "the",
    "É",
    "ß",
    "µ",
    "²",
    "\xad",
    "Σ",
    "aaa",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@cache
def tokenizers(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    cached_encoder = token_store._get_cached_encoder(tokenizer_json)
    return (
        chunks.load_tokenizer(tokenizer_json),
        bpe.Codec(tokenizer_json),
        cached_encoder,
    )


def assert_matches_reference_tokenizer(name, texts):
    reference, codec, cached_encoder = tokenizers(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == cached_encoder(pa.array(texts)).to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_codec_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_reference_on_latin_characters_and_long_words(name):
    letters = "".join(random.Random(1).choices("etaoinshré", k=50_000))
    texts = [f"A{chr(code)}b {chr(code)} {chr(code)}1" for code in range(0x250)]
    texts += ["a" * length for length in (255, 256, 257, 20_001)] + [
        letters[:230],
        letters,
    ]
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("pattern", [r" ?\p{L}+|[^\s\p{L}]", r"\p{L}+|\s+", r"\p{N}+"])
def test_supports_pretokenizers_that_keep_whitespace_or_drop_words(pattern):
    spec = json.loads(chunks.read_tokenizer())
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": pattern}
    tokenizer_json = json.dumps(spec)
    texts = ["One day, 12 Äpfel\nfell", "日本 and 3"]
    expected = chunks.load_tokenizer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert bpe.Codec(tokenizer_json).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


def test_byte_level_round_trip_is_lossless():
    _, codec, _ = tokenizers("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS[1:], prose(1, 2000)]
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_cache_eviction_retains_reused_chunks():
    cache_misses = []

    def encode_as_lengths(uncached_chunks):
        cache_misses.append(uncached_chunks.to_pylist())
        return pa.array(
            [[len(chunk)] for chunk in cache_misses[-1]], pa.list_(pa.int32())
        )

    chunk_cache = chunks.ChunkCache(encode_as_lengths, capacity=100)
    filler = " ".join(map(str, range(100)))
    results = [
        chunk_cache(pa.array([text]))[0].as_py()
        for text in ("a bb bb", "a ccc", filler, "a bb")
    ]
    assert [*results[:2], results[3]] == [[1, 3, 3], [1, 4], [1, 3]]
    assert [*cache_misses[:2], cache_misses[3]] == [["a", " bb"], [" ccc"], [" bb"]]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(chunks.read_tokenizer()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(json.dumps(spec))


def test_handles_edge_case_rows_invalid_ids_and_empty_input(spark):
    docs, (reference, _, _) = make_edge_case_documents(spark), tokenizers(
        TOKENIZER_FILES[0]
    )
    for result in (bpe.decode(bpe.encode(docs)), bpe.round_trip(docs)):
        assert_passes_through(result, docs, ["token_ids", "decoded"])
        for row in result.collect():
            assert (
                row.token_ids
                == reference.encode(row.text or "", add_special_tokens=False).ids
            )
            assert row.decoded == reference.decode(
                row.token_ids, skip_special_tokens=False
            )
    assert bpe.round_trip(docs.limit(0)).count() == 0

    token_ids_df = make_df(
        spark, "token_ids ARRAY<BIGINT>", [(None,), ([],), ([0, None, -1, 2**40, 2],)]
    )
    assert [row.decoded for row in bpe.decode(token_ids_df).collect()] == [
        "",
        "",
        "! #",
    ]
