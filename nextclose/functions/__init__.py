"""Builders for Spark SQL expression strings.

Every function here takes SQL expressions (usually just column names) and returns one, for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Strings are used instead of ``Column``
objects because each ``Column`` operation makes several calls into the JVM, which adds seconds to a
plan with a hundred window columns. Catalyst sees the same expressions either way.
"""
