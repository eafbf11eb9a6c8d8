"""Binary storage for token ids with random access by document.

Each document is a separate zstandard frame. Short frames compress poorly alone, so all share one
dictionary trained on serialized id arrays. A store is a directory containing:

* ``dictionary.zdict``: the dictionary; empty if there was not enough training data.
* ``frames/part-*.bin``: the dictionary's SHA-256, then frames in ascending document order.
* ``index/``: Parquet; each document's file, byte offset, byte length and token counts.
* ``files/``: Parquet; for each file, the cumulative token count of all preceding files.
* ``manifest.json``: the id type and the dictionary's hash. It is written last.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never referenced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from nextclose.llm import batches, chunks
from nextclose.llm.corpus import column, clean_text
from nextclose.llm.pretokenizing import WordSplitter, to_byte_symbols
from nextclose.session import ship_package, task_count
from nextclose.sources import storage

_INDEX_ENTRY_SCHEMA = (
    "file string, offset long, length long, tokens_before_in_file long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class CompressionConfig:
    """Frame compression settings. The sample limits apply only to dictionary training.

    Attributes:
        sample_documents: Maximum number of training documents, sampled across the whole table.
        sample_bytes: Maximum size of a training text; longer texts gain little from a dictionary.
    """

    level: int = 3
    dictionary_bytes: int = 1 << 16
    sample_documents: int = 2000
    sample_bytes: int = 8192


@dataclass(frozen=True)
class _StoreFormat:
    """Store metadata that a task needs to read or write frames."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def header(self) -> bytes:
        return sha256(self.dictionary).digest()

    @property
    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    compression: CompressionConfig = CompressionConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id``, and write a token store to a new directory.

    A single shuffle range-partitions the texts by document id. A null or empty text is stored as
    just ``end_id``. Every row is stored: null ids sort last, and duplicate ids are ordered by text
    hash. Other columns are dropped. Empty input produces a store with no documents.

    Args:
        path: Output directory, accessible to both Spark and PyArrow from every executor. For
            object stores, PyArrow resolves its own credentials and ignores the Hadoop config.
        tokenizer_path: Path to any ``tokenizers`` JSON file. Defaults to
            ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists; a token store needs a new folder")
    ship_package(spark)
    definition = spark.sparkContext.broadcast(chunks.read_tokenizer(tokenizer_path))
    max_token_id = max(
        end_id, *chunks.load_tokenizer(definition.value).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def serialize(texts: pa.Array) -> list[bytes]:
        return _serialize(_get_cached_encoder(definition.value)(texts), end_id, id_type)

    texts_df = docs.select(
        column(doc_id).alias("doc_id"), clean_text(text).alias("text")
    )
    serialized_ids = batches.apply_in_batches(
        lambda batch: pa.array(serialize(batch), pa.binary()), col("text"), "binary"
    )
    samples = [
        bytes(row[0])
        for row in _sample_documents(texts_df, compression)
        .select(serialized_ids)
        .collect()
    ]
    frames_uri = to_arrow_uri(
        storage.qualify_path(spark, storage.join_path(path, "frames"))
    )
    store_format = _StoreFormat(
        frames_uri, id_type, _train_dictionary(samples, compression)
    )
    storage.write_bytes(
        spark, storage.join_path(path, "dictionary.zdict"), store_format.dictionary
    )

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_batches = (
            (batch["doc_id"][row_slice], serialize(batch["text"][row_slice]))
            for batch in record_batches
            for row_slice in batches.balanced_slices(batch["text"], batches.BATCH_BYTES)
        )
        return _write_file(doc_batches, store_format, compression.level)

    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    partitioned_df = texts_df.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    entries = partitioned_df.mapInArrow(
        write_partition,
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, {_INDEX_ENTRY_SCHEMA}",
    )
    index_df = storage.write_table(entries, storage.join_path(path, "index"))
    file_totals_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    file_offsets_df = file_totals_df.select(
        "file", token_offset.alias("tokens_before_file")
    )
    storage.write_table(file_offsets_df, storage.join_path(path, "files"))
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": store_format.header.hex(),
    }
    storage.write_json(spark, storage.join_path(path, "manifest.json"), manifest)


def read_tokens(
    spark: SparkSession, path: str, where: Column | str = "true", packed: bool = False
) -> DataFrame:
    """Read documents from a token store, fetching only the frames of matching documents.

    Args:
        where: Filter predicate on the index, such as ``doc_id = 7`` or ``n_tokens < 100``.
        packed: Return the ids as bytes (little-endian uint32) instead of an array.

    Returns:
        ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.
    """
    manifest = storage.read_json(spark, storage.join_path(path, "manifest.json"))
    if manifest is None:
        raise FileNotFoundError(f"{path} is not a finished token store")
    store_format = _StoreFormat(
        to_arrow_uri(storage.qualify_path(spark, storage.join_path(path, "frames"))),
        manifest["id_type"],
        storage.read_bytes(spark, storage.join_path(path, "dictionary.zdict")),
    )
    if store_format.header.hex() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary of {path} is not the one it was written with")
    ship_package(spark)

    def read_partition(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in chain.from_iterable(map(_group_contiguous_entries, entries)):
            ids, offsets = _read_contiguous_frames(group, store_format)
            values = (
                _to_binary_array(ids, offsets)
                if packed
                else batches.to_list_array(offsets, ids.view("<i4"))
            )
            columns = [
                group["doc_id"],
                group["start"],
                pa.array(np.diff(offsets)),
                values,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    index_df = spark.read.parquet(storage.join_path(path, "index")).where(where)
    # Small enough to broadcast: one row per write task.
    file_offsets_df = broadcast(spark.read.parquet(storage.join_path(path, "files")))
    token_offset = col("tokens_before_file") + col("tokens_before_in_file")
    joined_df = index_df.join(file_offsets_df, "file").withColumn("start", token_offset)
    doc_id_type = dict(index_df.dtypes)["doc_id"]
    token_ids_type = "binary" if packed else "array<int>"
    return joined_df.mapInArrow(
        read_partition,
        f"doc_id {doc_id_type}, start long, n_tokens long, token_ids {token_ids_type}",
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert Hadoop's ``s3a://`` and ``s3n://`` schemes to the ``s3://`` scheme PyArrow uses."""
    return re.sub(r"\As3[an]://", "s3://", hadoop_uri)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> chunks.Encoder:
    """Return a per-worker cached ``tokenizers`` encoder that memoizes words where supported."""
    spec = json.loads(definition)
    tokenizer = chunks.load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in batches.python_strings(to_byte_symbols(words)):
            ids += map(get_id, tokenize(word))
            offsets.append(len(ids))
        return batches.to_list_array(offsets, np.array(ids, np.int32))

    def encode(texts: pa.Array) -> pa.ListArray:
        strings = batches.python_strings(texts)
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in strings]
        return pa.array(ids, pa.list_(pa.int32()))

    if not chunks.supports_chunked_encoding(tokenizer):
        return encode
    if WordSplitter.supports(spec):
        return chunks.ChunkCache(WordSplitter(spec, tokenizer).encoder(encode_words))
    return chunks.ChunkCache(encode)


def _serialize(ids: pa.ListArray, end_id: int, id_type: str) -> list[bytes]:
    flat_ids = ids.flatten().to_numpy().astype(id_type)
    end_bytes = np.array(end_id, id_type).tobytes()
    return [
        flat_ids[a:b].tobytes() + end_bytes
        for a, b in pairwise(batches.get_offsets(ids).tolist())
    ]


def _sample_documents(texts_df: DataFrame, compression: CompressionConfig) -> DataFrame:
    """Sample short documents by lowest id hash, prefiltering so each task sorts few rows."""
    id_hash = xxhash64("doc_id")
    modulus = max(1, texts_df.count() // (2 * compression.sample_documents))
    is_short = octet_length("text") <= compression.sample_bytes
    candidates_df = texts_df.where((pmod(id_hash, lit(modulus)) == 0) & is_short)
    return candidates_df.orderBy(id_hash, "text").limit(compression.sample_documents)


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    size = min(compression.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        # The samples are too few or too short to train a dictionary.
        return b""


def _write_file(
    doc_batches: Iterator[tuple[pa.Array, list[bytes]]],
    store_format: _StoreFormat,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to a single file and yield their index entries."""
    first_batch = next(doc_batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    file_name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.bin"
    compress = zstandard.ZstdCompressor(
        level, store_format.shared, write_checksum=True
    ).compress
    fs, frames_dir = FileSystem.from_uri(store_format.folder)
    fs.create_dir(frames_dir)
    with fs.open_output_stream(f"{frames_dir}/{file_name}") as stream:
        bytes_written, tokens_written = stream.write(store_format.header), 0
        for doc_ids, serialized in chain([first_batch], doc_batches):
            frames = list(map(compress, serialized))
            stream.write(b"".join(frames))
            lengths = np.array(list(map(len, frames)))
            token_counts = (
                np.array(list(map(len, serialized)))
                // np.dtype(store_format.id_type).itemsize
            )
            *byte_offsets, bytes_written = bytes_written + batches.lengths_to_offsets(
                lengths
            )
            *token_offsets, tokens_written = (
                tokens_written + batches.lengths_to_offsets(token_counts)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offsets,
                    "length": lengths,
                    "tokens_before_in_file": token_offsets,
                    "n_tokens": token_counts,
                }
            )


def _group_contiguous_entries(entries: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split index entries into size-bounded groups whose frames are contiguous in one file."""
    if not len(entries):
        return []
    file_codes = entries["file"].dictionary_encode().indices.to_numpy()
    offsets, lengths, token_counts = (
        entries[c].to_numpy() for c in ("offset", "length", "n_tokens")
    )
    has_gap = (np.diff(file_codes) != 0) | (np.diff(offsets) != lengths[:-1])
    crosses_read_limit = np.diff(np.cumsum(token_counts) // _TOKENS_PER_READ) > 0
    boundaries = [0, *np.flatnonzero(has_gap | crosses_read_limit) + 1, len(entries)]
    return [entries[a:b] for a, b in pairwise(boundaries)]


def _read_contiguous_frames(
    entries: pa.RecordBatch, store_format: _StoreFormat
) -> tuple[np.ndarray, np.ndarray]:
    """Read contiguous frames and return their concatenated token ids and per-document offsets."""
    file_name = entries["file"][0].as_py()
    bounds = batches.lengths_to_offsets(entries["length"].to_numpy()).tolist()
    fs, frames_dir = FileSystem.from_uri(store_format.folder)
    with fs.open_input_file(f"{frames_dir}/{file_name}") as file:
        if file.read_at(len(store_format.header), 0) != store_format.header:
            raise ValueError(f"{file_name} was written with another dictionary")
        content = memoryview(file.read_at(bounds[-1], entries["offset"][0].as_py()))
    decompress = zstandard.ZstdDecompressor(store_format.shared).decompress
    ids = [
        np.frombuffer(decompress(content[a:b]), store_format.id_type)
        for a, b in pairwise(bounds)
    ]
    return np.concatenate(ids).astype("<u4"), batches.lengths_to_offsets(
        list(map(len, ids))
    )


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
