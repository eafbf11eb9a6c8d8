"""Mix sources to target weights using systematic sampling.

Within a source, the cumulative sum of expected copies assigns each document an interval, shifted
by one random offset. A document is emitted once per integer its interval crosses, so its copy
count is its expectation rounded up or down. Documents are sorted by size, which keeps the number
of words sampled from a source within one document's size of the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nextclose.llm.corpus import column, unique_column_name, row_hash, word_count
from nextclose.llm.ordering import with_prefix_sum, with_row_number
from nextclose.operators.columns import summarize
from nextclose.operators.joins import adaptive_lookup
from nextclose.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Copy counts use fixed point so that sums are exact; a long can hold 500 billion copies.
_FIXED_POINT_SCALE = 1 << 24
# About 60 MB.
_MAX_BROADCAST_STRETCHES = 300_000
_RESULT_COLUMNS = ("size", "source_size", "target", "expected_copies", "copies")


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    max_repeats: float = 3,
    seed: int = 0,
    size: str | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Compute each document's copy count for a mix of the same total size as the corpus.

    The total size is allocated to sources by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed by weight. Null is treated as its own source.
    A null or empty text has size 0 and is sampled normally, unless its whole source has size 0 and
    so contributes nothing. Duplicate rows are separate documents. Empty input gives empty output.

    Args:
        weights: A mapping from source to weight, where missing sources get 0; or a list assigned
            cyclically to the sources in code point order, nulls last.
        size: A column of sizes, such as token counts. Defaults to the word count of ``text``.

    Returns:
        Every row with its ``size``, its source's ``source_size`` and ``target``, its
        ``expected_copies`` and the sampled number of ``copies``.
    """
    planned, plan_col = _sample_copy_counts(
        docs, weights, max_repeats, seed, size, source, doc_id
    )
    return planned.withColumns(
        {name: col(plan_col)[name] for name in _RESULT_COLUMNS}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    max_repeats: float = 3,
    seed: int = 0,
    size: str | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row, unchanged, once per copy sampled by :func:`plan_mix`."""
    planned, plan_col = _sample_copy_counts(
        docs, weights, max_repeats, seed, size, source, doc_id
    )
    explode_copies = explode(array_repeat(lit(0), col(plan_col)["copies"]))
    return planned.withColumn(plan_col, explode_copies).drop(plan_col)


def _sample_copy_counts(
    docs: DataFrame,
    weights: Weights,
    max_repeats: float,
    seed: int,
    size: str | None,
    source: str,
    doc_id: str,
) -> tuple[DataFrame, str]:
    """Add a struct column of sampling results; return the DataFrame and the column's name.

    Only keys and sizes are sorted. Sorting full texts by size would send all long ones to one task.
    """
    doc_key = struct(column(doc_id).alias("id"), row_hash(docs).alias("hash"))
    doc_sizes = docs.groupBy(
        doc_key.alias("row"),
        # Wrapping the source in a struct makes joins on it null-safe.
        struct(column(source).alias("name")).alias("source"),
        greatest(column(size).cast("long") if size else word_count(), lit(0)).alias(
            "size"
        ),
    )
    doc_sizes = materialize(doc_sizes.agg(count("*").alias("repeats")), "sizes")
    with_rates = adaptive_lookup(
        doc_sizes,
        _source_targets(doc_sizes, weights, max_repeats),
        "source",
        spread_by="row",
    )
    order = [col("source"), col("size"), xxhash64("row.id", lit(seed))]
    with_offsets = with_prefix_sum(
        with_rates, order, col("rate") * col("repeats"), "laid"
    )

    key_col = unique_column_name(docs, "row")
    plan_col = unique_column_name(docs, "plan")
    start = f"laid - laid_before_source + pmod(xxhash64(source, {seed}L), {_FIXED_POINT_SCALE})"
    intervals = with_offsets.selectExpr(
        f"row AS {key_col}",
        f"struct(size, source_size, target, rate, {start} AS start) AS {plan_col}",
    )
    row_count, has_duplicates = doc_sizes.selectExpr(
        "count(1)", "max(repeats) > 1"
    ).first()
    if row_count <= _MAX_BROADCAST_STRETCHES:
        intervals = broadcast(intervals)
    joined = docs.withColumn(key_col, doc_key).join(intervals, key_col)

    # Duplicate rows share one interval; each gets a consecutive subinterval.
    duplicate_index = (
        row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
        if has_duplicates
        else 0
    )
    rate = col(plan_col)["rate"]
    remainder = (col(plan_col)["start"] + duplicate_index * rate) % _FIXED_POINT_SCALE
    copies = floor((remainder + rate) / _FIXED_POINT_SCALE).cast("int")
    result = (
        col(plan_col)
        .withField("expected_copies", rate / _FIXED_POINT_SCALE)
        .withField("copies", copies)
    )
    return joined.withColumn(plan_col, result).drop(key_col), plan_col


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, max_repeats: float
) -> DataFrame:
    """Compute each source's size, target, ``rate`` of copies per document and start offset."""
    totals = summarize(
        doc_sizes,
        ["source"],
        documents="sum(repeats)",
        source_size="sum(size * repeats)",
    )
    sources = _assign_weights(materialize(totals, "sources"), weights).withColumn(
        "cap", col("source_size") * float(max_repeats)
    )
    allocations = sources.withColumn(
        "target", least("cap", col("weight") * _solve_water_level(sources))
    )
    rate = F.round(
        try_divide(col("target") * _FIXED_POINT_SCALE, col("source_size"))
    ).cast("long")
    allocations = allocations.withColumn("rate", coalesce(rate, lit(0)))
    interval_length = col("rate") * col("documents")
    with_offsets = with_prefix_sum(
        allocations, [col("source")], interval_length, "laid_before_source"
    )
    targets = with_offsets.select(
        "source", "source_size", "target", "rate", "laid_before_source"
    )
    return materialize(targets, "targets")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    source_name = col("source.name")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        name_matches = array(*(source_name.eqNullSafe(name) for name in weights))
        weight = get(weight_array, (array_position(name_matches, True) - 1).cast("int"))
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_row_number(sources, [source_name.asc_nulls_last()], "rank")
    weight = weight_array[(col("rank") % len(values)).cast("int")]
    return materialize(ranked.withColumn("weight", weight), "weights")


def _solve_water_level(sources: DataFrame) -> float:
    """Find the size per unit of weight at which the capped targets sum to the corpus size.

    Uses water-filling: each iteration redistributes the excess from capped sources, until no
    further source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped = col("cap") < col("weight") * level
        remaining_size = F.sum("source_size") - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_level,) = sources.select(
            try_divide(remaining_size, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level
