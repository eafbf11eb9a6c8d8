"""Convert raw documents to token ids: filter, deduplicate, redact PII, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages but
the last preserve their input columns, including extra columns of any name. Every stage processes
texts without truncation, treats a null text as empty, treats a null id or source as a distinct
value, and returns an empty DataFrame for empty input. Only deduplication collapses duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from nextclose.llm import bpe, mixing, near_duplicates, pii, repetition
from nextclose.llm.corpus import read_table, ensure_parallelism
from nextclose.sources.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including null and empty texts."""
    return repetition.drop_repetitive(ensure_parallelism(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and all terms that reveal it, and recompute ``n_chars``. Nulls are preserved."""
    redacted_df = pii.redact_pii(docs, pii.RedactionPolicy(everywhere=True))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3, with a null source last."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens."""
    return (
        bpe.encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", sanitise_personal_data),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
