"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is stored as an array of symbols and a parallel array of merge ranks for adjacent pairs.
Each step finds the lowest rank, merges that pair and recomputes the ranks on both sides. Words in
a batch with the same number of symbols are processed together as one matrix.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from nextclose.llm import batches, chunks
from nextclose.llm.corpus import column, clean_text, expand_struct
from nextclose.llm.pretokenizing import BYTE_SYMBOLS, WordSplitter, symbol_bytes

# Scanning is quadratic in word length, so words longer than this use a heap of ranks instead.
SHORT_WORD_BYTES = 256
_NO_MERGE = np.iinfo(np.int32).max
_DECODE_BATCH_IDS = 1 << 19


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, in one pass without a shuffle.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    A null or empty text yields no ids. Rows are encoded independently, so duplicate rows get
    identical ids and empty input produces empty output.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer in that library's JSON format. It is read
            only on the driver. Defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    ids = _apply_codec(
        docs.sparkSession,
        Codec.encode,
        tokenizer_path,
        clean_text(text_col),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces, as in ``tokenizers``. Null and
    unknown ids are skipped, and a null array decodes to an empty string.
    """
    ids = coalesce(column(ids_col).cast("array<long>"), array().cast("array<long>"))
    decoded = _apply_codec(df.sparkSession, Codec.decode, tokenizer_path, ids, "string")
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` without returning the ids to Spark in between."""
    schema = "struct<token_ids: array<int>, decoded: string>"
    result = _apply_codec(
        docs.sparkSession,
        Codec.round_trip,
        tokenizer_path,
        clean_text(text_col),
        schema,
    )
    return expand_struct(docs, result)


def _apply_codec(
    spark: SparkSession,
    method: Callable[[Codec, pa.Array], pa.Array],
    tokenizer_path: str | None,
    input_col: Column,
    result_type: str,
) -> Column:
    # A Python worker reuses a broadcast value across tasks and evicts it on the first task of
    # another job, so the codec's word cache lives exactly as long as it is needed.
    codec = spark.sparkContext.broadcast(Codec(chunks.read_tokenizer(tokenizer_path)))

    def apply(batch: pa.Array) -> pa.Array:
        return method(codec.value, batch)

    return batches.apply_in_batches(apply, input_col, result_type)


class Codec:
    """A byte-level BPE tokenizer for Arrow batches, backed by a few compact arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        tokenizer = chunks.load_tokenizer(tokenizer_json)
        decoder = (spec["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel") or not WordSplitter.supports(spec):
            raise ValueError(
                "only byte-level BPE tokenizers without further options are supported"
            )
        self._splitter = WordSplitter(spec, tokenizer)
        self._merges = MergeTable(spec["model"])
        self._by_chunk = chunks.supports_chunked_encoding(tokenizer)

        self._restores_bytes = decoder == "ByteLevel"
        to_bytes = symbol_bytes if self._restores_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    @cached_property
    def _encode(self) -> chunks.Encoder:
        encoder = self._splitter.encoder(self._merges.apply)
        return chunks.ChunkCache(encoder) if self._by_chunk else encoder

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids."""
        return self._encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        decoded = (
            self._decode(ids[rows])
            for rows in batches.balanced_slices(ids, _DECODE_BATCH_IDS)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *decoded])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text together with their decoded text."""
        ids = self.encode(texts)
        return batches.to_struct_array(token_ids=ids, decoded=self.decode(ids))

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = batches.get_offsets(ids)
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = batches.lengths_to_offsets(is_known)[offsets]
        if not self._restores_bytes:
            return pc.binary_join(batches.to_list_array(offsets, tokens), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(batches.to_list_array(offsets, tokens), b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())


class MergeTable:
    """BPE merge rules, applied lowest rank first with ties broken from left to right."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        keys = _pair_keys(left, right)
        sort_order = np.argsort(keys)
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._key_ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)
        self._byte_ids, self._last_byte_ids = (
            np.array([vocabulary[symbol + suffix] for symbol in BYTE_SYMBOLS], np.int32)
            for suffix in ("", word_suffix)
        )

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges and return the token ids of each word. Words must be non-empty."""
        data = batches.get_utf8_bytes(words)
        offsets = batches.get_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Merge in place: a word's token ids overwrite its leading byte ids, and n_tokens tracks
        # how many of them are valid.
        ids = self._byte_ids[data]
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        n_tokens = lengths.copy()

        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long(ids[starts[word_idx] : offsets[word_idx + 1]])
            n_tokens[word_idx] = len(tokens)
            ids[starts[word_idx] : starts[word_idx] + len(tokens)] = tokens

        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        active = np.empty(0, np.int64)
        symbols = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_symbols = ids[starts[new_words, None] + np.arange(width)]
            active = np.concatenate([active, new_words])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate([ranks, self._boundary_ranks(new_symbols)])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            n_tokens[active[done]] = width
            ids[starts[active[done], None] + np.arange(width)] = symbols[done]
            active = active[~done]
            symbols, ranks = self._delete_boundary(
                symbols[~done], ranks[~done], merge_pos[~done]
            )

        is_token = np.arange(len(ids)) < np.repeat(starts + n_tokens, lengths)
        return batches.to_list_array(
            batches.lengths_to_offsets(n_tokens), ids[is_token]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._key_ranks[indices], _NO_MERGE
        )

    def _boundary_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol with the next, or ``_NO_MERGE`` for the last."""
        ranks = np.full(symbols.shape, _NO_MERGE, np.int32)
        ranks[..., :-1] = self._rank(symbols[..., :-1], symbols[..., 1:])
        return ranks

    def _delete_boundary(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``merge_pos`` in each row, compact it and update the adjacent ranks."""
        n_words, width = symbols.shape
        rows = np.arange(n_words)
        symbols[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        symbols, ranks = (
            matrix[keep_mask].reshape(n_words, width - 1) for matrix in (symbols, ranks)
        )
        ranks[rows, merge_pos] = _NO_MERGE
        for boundary in (merge_pos - 1, merge_pos):
            in_bounds = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            pos = boundary[in_bounds]
            ranks[in_bounds, pos] = self._rank(
                symbols[in_bounds, pos], symbols[in_bounds, pos + 1]
            )
        return symbols, ranks

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._key_ranks.tolist()))

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply the merges to one long word, using a linked list and a heap instead of a scan."""
        symbols = word.tolist()
        ranks = self._boundary_ranks(word).tolist()
        length = len(word)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = [
            rank * length + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right], ranks[right] = (
                int(self._merged[rank]),
                -1,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]], ranks[pos] = (
                next_pos[right],
                pos,
                _NO_MERGE,
            )
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    key = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = self._rank_by_key.get(key, _NO_MERGE)
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * length + left)
        return [symbol for symbol in symbols if symbol >= 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
