"""Queries that run each operator over a full input table and return compact per-document output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from nextclose.llm import bpe, pii
from nextclose.llm.corpus import read_table, ensure_parallelism, clean_text, word_count
from nextclose.llm.html_text import extract_text
from nextclose.llm.mixing import plan_mix
from nextclose.llm.near_duplicates import find_duplicate_clusters
from nextclose.llm.repetition import measure_repetition
from nextclose.llm.sharding import assign_shards, write_shards
from nextclose.llm.token_store import read_tokens, write_tokens
from nextclose.llm.toxicity import fit_toxicity, score_toxicity
from nextclose.operators.joins import broadcast_if_small
from nextclose.sources.storage import materialize, new_folder

SHARDS = 8
FOLDS = 5
END_ID = 1


def _read_texts(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir).select("doc_id", "text", *others)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each one's location, size and checksum.

    The size is the text length in bytes, plus one for a separator.
    """
    sharded_df = assign_shards(read_table(spark, data_dir), SHARDS)
    output_dir = new_folder(spark, "shards")
    write_shards(sharded_df, output_dir)
    text_bytes = clean_text().cast("binary")
    digest_cols = {
        "size": (length(text_bytes) + 1).cast("long"),
        "text_crc32": crc32(text_bytes),
    }
    stored_df = (
        spark.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .withColumns(digest_cols)
    )
    return stored_df.selectExpr(
        "doc_id",
        *digest_cols,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = _read_texts(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", "toxic")
    )
    scored_df = score_toxicity(
        docs, fit_toxicity(docs.join(broadcast_if_small(labels), "doc_id"))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_text(pages).drop("html")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document when mixing sources with weights 1, 2, 3."""
    sizes_df = (
        _read_texts(spark, data_dir, "source")
        .withColumn("size", word_count())
        .drop("text")
    )
    return plan_mix(materialize(sizes_df, "sizes"), size="size").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(_read_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the counted spans, and all spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(
        read_table(spark, data_dir), pii.RedactionPolicy(everywhere=True)
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans(*pii.PATTERNS), 256).alias("base_sha256"),
        format_spans(*pii.PATTERNS, "term").alias("spans"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    metrics_df = measure_repetition(_read_texts(spark, data_dir)).drop("text")
    fraction_cols = [name for name in metrics_df.columns if name.endswith("_share")]
    return metrics_df.select(*metrics_df.drop(*fraction_cols).columns, *fraction_cols)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's token range and checksum."""
    store_path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir), store_path, END_ID)
    return read_tokens(spark, store_path, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
