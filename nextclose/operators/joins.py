"""Joins and pivots that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nextclose.functions.scalars import literal, quote, quote_all
from nextclose.functions.series import Series
from nextclose.operators.columns import derive, project, summarize
from nextclose.session import task_count
from nextclose.sources.storage import materialize

MAX_BROADCAST_ROWS = 1_000_000
# One row in a broadcast hash table uses roughly as much memory as this many array elements.
_VALUES_PER_ROW = 6
_SALT_BUCKETS = 64
# Each conditional aggregate runs on every row. Above this limit, a map per group is faster.
_MAX_CONDITIONAL_AGGREGATES = 48


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if within ``max_rows``."""
    return broadcast(df) if df.count() <= max_rows else df


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size to rows that may be skewed on the join key.

    Rows are salted by ``spread_by`` to distribute each key across tasks. Lookup rows are replicated
    only for the salts their key uses, so a rare key costs no more than in a regular join.
    """
    num_salts = task_count(rows.sparkSession)
    salted_rows = derive(rows, _salt=f"pmod(xxhash64({quote(spread_by)}), {num_salts})")
    replicated_lookup = salted_rows.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def adaptive_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count a narrow, materialized table; broadcast it if small, else use :func:`salted_lookup`."""
    if lookup_df.count() <= max_broadcast_rows:
        return rows.join(broadcast(lookup_df), key, how)
    return salted_lookup(rows, lookup_df, key, spread_by, how)


def salted_join(
    facts: DataFrame, mapping_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join facts to a narrow mapping table that may have many rows per key.

    The skew is in the join output, which adaptive query execution does not detect. Facts are
    therefore salted by ``spread_by``, and the mapping rows are replicated to every salt bucket.
    """
    salted_facts = derive(
        facts, _salt=f"pmod(hash({quote(spread_by)}), {_SALT_BUCKETS})"
    )
    replicated = mapping_df.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    # Spark's size estimate ignores the explode; the hint prevents broadcasting the replicated rows.
    return salted_facts.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def fan_out_join(
    facts: DataFrame,
    mapping_df: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count ``mapping_df`` and broadcast it if small, falling back to :func:`salted_join`.

    A moderately larger table is broadcast as one row of arrays per key to fit in the same memory.
    """
    row_count = mapping_df.count()
    if row_count <= max_broadcast_rows:
        return facts.join(broadcast(mapping_df), key)
    value_cols = [name for name in mapping_df.columns if name != key]
    if not 0 < row_count * len(value_cols) <= _VALUES_PER_ROW * max_broadcast_rows:
        return salted_join(facts, mapping_df, key, spread_by)
    grouped = summarize(
        mapping_df, [key], _all=f"collect_list(struct({quote_all(value_cols)}))"
    )
    arrays_by_key = project(
        grouped, key, **{name: f"_all.{quote(name)}" for name in value_cols}
    )
    fact_cols = (quote(name) for name in dict.fromkeys([key, *facts.columns]))
    joined = facts.join(broadcast(arrays_by_key), key)
    return joined.selectExpr(*fact_cols, f"inline(arrays_zip({quote_all(value_cols)}))")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows with no match on the columns of ``keys_df``, without shuffling ``rows``.

    Uses a Bloom filter: each key sets two bits in one of a fixed number of words, which are
    broadcast. False positives are possible (false negatives are not), so an exact join must follow.
    """
    # Equal values of different types hash differently.
    dtypes = dict(rows.dtypes)
    key = ", ".join(
        f"try_cast({quote(name)} AS {dtypes[name]})" for name in keys_df.columns
    )
    word_index = f"pmod(xxhash64({key}), {MAX_BROADCAST_ROWS})"
    bitmask = f"(shiftleft(1L, hash({key}) & 63) | shiftleft(1L, shiftright(hash({key}), 6) & 63))"
    bloom_filter = summarize(
        project(keys_df, _word=word_index, _bits=bitmask),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    may_match = expr(f"_word = {word_index} AND (_bits & {bitmask}) = {bitmask}")
    return rows.join(broadcast(bloom_filter), may_match, "left_semi")


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: Sequence[str],
    weight: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a narrow table with one row per key to potentially skewed rows.

    ``per_key`` is materialized and counted, and broadcast if it is small. Otherwise its ``weight``
    column, the row count for each key, identifies the hot keys: fewer than n keys can each hold
    more than 1/n of all rows. Hot keys are broadcast, and only the remaining rows are shuffled.
    """
    lookup_df = materialize(per_key, "per_key")
    on = list(key)
    key_count, total_rows = lookup_df.selectExpr(
        "count(1)", f"sum({quote(weight)})"
    ).first()
    if key_count <= max_broadcast_rows:
        return rows.join(broadcast(lookup_df), on)
    hot_keys = broadcast(
        lookup_df.where(f"{quote(weight)} > {total_rows // max_broadcast_rows}")
    )
    return rows.join(hot_keys, on).union(
        rows.join(hot_keys, on, "left_anti").join(lookup_df, on)
    )


def asof_lookup(
    days: DataFrame, quotes: DataFrame, series: Series, on: str
) -> DataFrame:
    """Look up the latest row of ``quotes`` as of each distinct series and date in ``days``.

    Lookups are deduplicated first, so only one per series and date is sorted.

    Args:
        days: Rows with the columns ``series.by`` and the date column ``on``.
        quotes: At most one row per series and date.
        series: The partitioning and ordering of ``quotes``; must be ordered by one date column.
        on: The lookup date column. Quotes on the same date are included.

    Returns:
        ``series.by``, ``on``, their row count in ``days`` as ``asking_rows``, and the values of
        ``quotes``, which are null before a series' first quote.
    """
    (quote_date_col,) = series.order
    value_cols = [
        name for name in quotes.columns if name not in (*series.by, quote_date_col)
    ]
    lookup_keys = summarize(
        days, [*series.by, on], asking_rows="count(1)", _is_asked="true"
    )
    quote_rows = project(
        quotes,
        *series.by,
        **{on: quote(quote_date_col)},
        _is_asked="false",
        _quote=f"struct({quote_all(value_cols)})",
    )
    timeline = quote_rows.unionByName(lookup_keys, allowMissingColumns=True)
    quotes_first = Series(series.by, (on, "_is_asked"))
    filled = derive(timeline, _quote=quotes_first.last_known("_quote")).where(
        "_is_asked"
    )
    return filled.selectExpr(*map(quote, (*series.by, on)), "asking_rows", "_quote.*")


def pivot_wide(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    column_specs: Mapping[str, tuple[str | int, str]],
    **extra_aggs: str,
) -> DataFrame:
    """Pivot from long to wide in one aggregation, equivalent to a full outer join across labels.

    Args:
        df: At most one row per ``by`` and ``label``, containing only labels in ``column_specs``.
        by: The grouping columns, which form the key of the result.
        label: The column to pivot on.
        column_specs: Maps each output column to its label value and source column.
        extra_aggs: Additional SQL aggregates to compute for each group.
    """
    if len(column_specs) <= _MAX_CONDITIONAL_AGGREGATES:
        conditional_aggs = {
            name: f"max(if({quote(label)} = {literal(value)}, {quote(source_col)}, NULL))"
            for name, (value, source_col) in column_specs.items()
        }
        return summarize(df, by, **extra_aggs, **conditional_aggs)

    source_cols = quote_all(
        dict.fromkeys(source_col for _, source_col in column_specs.values())
    )
    map_entries = f"collect_list(struct({quote(label)}, struct({source_cols})))"
    lookup_exprs = {
        name: f"_by_label[{literal(value)}].{quote(source_col)}"
        for name, (value, source_col) in column_specs.items()
    }
    grouped = summarize(
        df, by, _by_label=f"map_from_entries({map_entries})", **extra_aggs
    )
    return project(grouped, *by, *extra_aggs, **lookup_exprs)
