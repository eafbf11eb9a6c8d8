"""Test helpers for writing input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextclose.plain_sql import plain_sql
from nextclose.sources.tables import TABLES


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, **rows):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows.get(table.name, [])),
            table.path(data_dir),
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir, name):
    """Run the named reference SQL query in DuckDB and return an Arrow table."""
    return run_sql(data_dir, plain_sql(name))


def collect_tuples(df, *order):
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


def close(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        return math.isclose(actual, wanted, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(close, actual, wanted))
    return actual == wanted


def assert_same_rows(actual, wanted):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is ignored and floats are compared with a tolerance.
    """
    assert actual.column_names == wanted.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in wanted.schema
    ]
    assert len(actual) == len(wanted)
    scalar_fields = [
        field for field in wanted.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    actual, wanted = actual.sort_by(order), wanted.sort_by(order)
    for name in wanted.column_names:
        if not actual[name].equals(wanted[name]):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), wanted[name].to_pylist())
            ):
                assert close(
                    *pair
                ), f"{name}: {pair} in {wanted.slice(row_index, 1).to_pylist()}"
