"""CSV reader and writer with lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextclose.operators.columns import parse_dates
from nextclose.sources.storage import resolve_save_mode

# Use RFC 4180 quoting and preserve whitespace; by default, Spark escapes with backslashes
# and trims on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# By default, Spark reads both unquoted empty fields and quoted empty strings as null.
# With nullValue set to a Unicode noncharacter, quoted empty strings are preserved and
# unquoted empty fields are still read as null.
_NULL_MARKER = chr(0xFDD0)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a CSV directory, overwriting previous output, and read it back.

    Each file has a header. Dates are written as ``yyyy-MM-dd`` and nulls as empty fields.
    """
    spark = df.sparkSession
    df.write.options(**_DIALECT, **_TIMESTAMP_FORMATS).csv(
        path, mode=resolve_save_mode(spark, path)
    )
    return read_csv(spark, path, df.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    date_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row, failing fast on malformed records.

    Args:
        spark: The Spark session.
        path: Path to a CSV file or directory.
        schema: Schema to apply. If omitted, it is inferred, which costs an extra pass over the data.
        date_columns: Columns containing dates or timestamps to convert to ``DateType``.
        multi_line: Allow line breaks in quoted fields, which makes files non-splittable. Disable
            it to let Spark split very large files across tasks.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=multi_line, nullValue=_NULL_MARKER
    )
    df = reader.csv(path, schema=schema, inferSchema=schema is None, mode="FAILFAST")
    return parse_dates(df, date_columns) if date_columns else df
