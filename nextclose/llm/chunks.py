"""Word-level chunked tokenization: split at pre-tokenizer boundaries and encode each chunk once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nextclose.llm import batches

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_BYTES = 8 << 20
_SLOTS_PER_CHUNK = 4
# ASCII whitespace and separators, plus the UTF-8 lead bytes of all other whitespace characters.
_WHITESPACE_LEAD_BYTES = batches.byte_lookup_table(
    b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
)
_PROBE_TEXT = "Of the day's 12 345 bars,  two rose.\nAnd then:\n\n\t(more) é \u0301\u00a0 x \r\n y "

Encoder = Callable[[pa.Array], pa.ListArray]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts losslessly, just before the last whitespace character preceding each word."""
    utf8_bytes = batches.get_utf8_bytes(texts)
    candidates = np.flatnonzero(utf8_bytes[:-1] <= ord(" "))
    is_boundary = (
        batches.WHITESPACE[utf8_bytes[candidates]]
        & ~_WHITESPACE_LEAD_BYTES[utf8_bytes[candidates + 1]]
    )
    is_chunk_start = np.zeros(len(utf8_bytes), bool)
    is_chunk_start[candidates[is_boundary]] = True
    offsets = batches.get_offsets(texts)
    is_chunk_start[offsets[offsets > 0] - 1] = False
    return batches.split_texts(texts, is_chunk_start)


def supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Check on a probe text that the tokenizer splits wherever :func:`split_into_chunks` does."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    texts = [_PROBE_TEXT, *split_into_chunks(pa.array([_PROBE_TEXT]))[0].as_py()]
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    return expected_ids == [
        token_id for token_ids in ids_per_chunk for token_id in token_ids
    ]


class ChunkCache:
    """Caches token ids per chunk so that the wrapped encoder only processes cache misses.

    Each hash slot holds the index of the chunk most recently stored there, and an equality check
    confirms a hit. When full, the cache retains only chunks with a hit since the last eviction.
    """

    def __init__(self, encode: Encoder, capacity: int = MAX_CACHED_CHUNKS) -> None:
        self._encode = encode
        self._capacity = capacity
        # Unused slots point to an empty sentinel chunk, which never matches a real chunk.
        self._places = np.zeros(_SLOTS_PER_CHUNK * capacity, np.int32)
        self._chunks = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._was_useful = np.ones(1, bool)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if (
            len(self._chunks) > self._capacity
            or self._chunks.nbytes > _MAX_CACHED_BYTES
        ):
            self._make_room()
        chunks = split_into_chunks(texts)
        dict_array = chunks.values.dictionary_encode()
        slots = batches.hash_each(dict_array.dictionary) % np.uint64(len(self._places))
        cache_indices = self._places[slots]

        is_miss = np.asarray(
            pc.not_equal(self._chunks.take(cache_indices), dict_array.dictionary)
        )
        self._was_useful[cache_indices[~is_miss]] = True
        self._places[slots[is_miss]] = cache_indices[is_miss] = self._learn(
            dict_array.dictionary.filter(is_miss)
        )
        token_ids = self._ids.take(cache_indices[dict_array.indices.to_numpy()])
        return batches.concatenate_segments(batches.get_offsets(chunks), token_ids)

    def _learn(self, new_chunks: pa.Array) -> np.ndarray:
        """Encode and cache new chunks, returning their cache indices."""
        self._ids = pa.concat_arrays([self._ids, self._encode(new_chunks)])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._was_useful = np.append(self._was_useful, np.zeros(len(new_chunks), bool))
        return np.arange(len(self._chunks) - len(new_chunks), len(self._chunks))

    def _make_room(self) -> None:
        retained = np.flatnonzero(self._was_useful)[: self._capacity // 2 + 1]
        sizes = np.diff(batches.get_offsets(self._chunks))[retained]
        retained = retained[np.cumsum(sizes) <= _MAX_CACHED_BYTES // 2]
        new_indices = np.zeros(len(self._chunks), np.int32)
        new_indices[retained] = np.arange(len(retained))
        self._places, self._was_useful = new_indices[self._places], retained == 0
        self._chunks, self._ids = self._chunks.take(retained), self._ids.take(retained)
