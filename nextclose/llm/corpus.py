"""Shared helpers for document tables: text cleaning, word counts and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    to_json,
    xxhash64,
)

from nextclose.functions.scalars import quote
from nextclose.sources.storage import join_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quote(name))


def clean_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def word_count(name: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(clean_text(name), lit(WORD_PATTERN)).cast("long")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a non-null key from the id and text hash, for joining results back to the input."""
    return F.struct(
        column(doc_id).alias("id"), xxhash64(clean_text(text)).alias("text_hash")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row for use as a deterministic tiebreaker."""
    hashable_cols = (
        to_json(column(name)) if "map<" in dtype or "variant" in dtype else column(name)
        for name, dtype in df.dtypes
    )
    return xxhash64(*hashable_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "fields")
    with_struct = df.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read table to one partition per core if it has under half that many."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df
