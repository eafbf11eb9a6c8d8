"""Vectorized helpers for Arrow text batches in Spark tasks, avoiding per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from nextclose.session import ship_package

BATCH_BYTES = 1 << 20
# An odd multiplier for rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum size counted per row, so that a batch of empty strings is also bounded.
_ROW_BYTES = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")


def apply_in_batches(
    function: Callable[[pa.Array], pa.Array],
    input_col: Column,
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a function to a string or array column in batches of about ``batch_bytes``.

    Rows are never split, so memory is bounded by the batch size plus the longest row. If the
    session has no Arrow ``maxBytesPerBatch`` setting, it is set to ``4 * BATCH_BYTES``.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                function(batch[rows]) for rows in balanced_slices(batch, batch_bytes)
            )
        # The Python worker is reused across tasks, and Arrow's pool would retain freed memory.
        pa.default_memory_pool().release_unused()

    spark = SparkSession.active()
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)
    return arrow_udf(apply, result_type)(input_col)


def balanced_slices(values: pa.Array, batch_bytes: int) -> list[slice]:
    """Return similarly sized row slices of up to about ``batch_bytes``, unless a row is larger."""
    cumulative_sizes = np.cumsum(np.maximum(np.diff(get_offsets(values)), _ROW_BYTES))
    if not len(cumulative_sizes):
        return []
    targets = np.linspace(
        0, cumulative_sizes[-1], -(-cumulative_sizes[-1] // batch_bytes) + 1
    )
    split_points = np.unique(np.searchsorted(cumulative_sizes, targets, side="right"))
    return [slice(*bounds) for bounds in pairwise(split_points.tolist())]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a string or list array, rebased to 0 and including the end offset."""
    offsets = _raw_offsets(values)
    return offsets - offsets[0]


def get_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated UTF-8 bytes of all strings."""
    offsets = _raw_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _raw_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    dtype = np.int64 if str(values.type).startswith("large_") else np.int32
    offsets = np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_segments(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    return to_list_array(get_offsets(lists)[offsets], lists.flatten())


def _to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def split_texts(texts: pa.Array, split_mask: np.ndarray) -> pa.ListArray:
    """Split each string before the flagged bytes into non-empty substrings, keeping all bytes."""
    offsets = get_offsets(texts)
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(bounds, offsets),
        _to_string_array(bounds, get_utf8_bytes(texts)),
    )


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> pa.ListArray:
    """Split each string into non-empty words on the ASCII ``separators``."""
    data = get_utf8_bytes(texts)
    offsets = get_offsets(texts)
    in_word = ~separators.take(data)
    curr_in_word = np.append(in_word, False)
    prev_in_word = np.insert(in_word, 0, False)
    is_boundary = curr_in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & curr_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    words = _to_string_array(lengths_to_offsets(ends - starts), data[in_word])
    return to_list_array(np.searchsorted(starts, offsets), words)


def python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_each(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_repeated_strings(texts: pa.Array) -> np.ndarray:
    """Apply :func:`hash_each` once per distinct string, for low-cardinality data such as words."""
    encoded = texts.dictionary_encode()
    return hash_each(encoded.dictionary)[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective pseudorandom mapping of 64-bit values."""
    values = values.astype(np.uint64, copy=False) + ROLLING_HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
