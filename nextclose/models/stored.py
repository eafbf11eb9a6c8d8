"""Scoring and inspecting tree ensembles that are stored as tables, without leaving the JVM.

``models`` follows the ``saved_models`` schema and ``nodes`` follows the ``tree_nodes`` schema.
``tables`` maps a model kind, 'return' or 'direction', to the feature table its models read.

Sessions are joined to a model's trees in blocks, so a very large model is partitioned across many
tasks. The expanded (session, tree) rows exist only within a task and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from nextclose.functions import aggregates
from nextclose.functions.scalars import (
    array_of,
    finite,
    is_finite,
    literal,
    logistic,
    quote,
)
from nextclose.functions.series import PRECEDING_FRAME, CUMULATIVE_FRAME, Series
from nextclose.models.per_index import LABELS
from nextclose.operators.columns import derive, project, summarize
from nextclose.operators.features import SESSION_KEY
from nextclose.operators.importance import gain_shares
from nextclose.operators.joins import fan_out_join, adaptive_lookup
from nextclose.session import task_count
from nextclose.sources.storage import COMPACT_CODEC, materialize

TREES_PER_BLOCK = 128
_BLOCK_KEY = ["model_id", "block"]
_TREE_KEY = [*_BLOCK_KEY, "tree_no"]
_IS_OUT_OF_SAMPLE = "trade_date > trained_through"


def gain_importances(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each declared feature's mean gain per split, normalized to sum to 1 per model."""
    features = models.selectExpr(
        "model_id", "explode(array_distinct(features)) AS feature"
    )
    splits = summarize(
        nodes.where(f"gain >= 0 AND {is_finite('gain')}"),
        ["model_id", "feature"],
        split_count="count(1)",
        gain="avg(gain)",
    )
    joined = features.where("feature IS NOT NULL").join(
        splits, ["model_id", "feature"], "left"
    )
    return gain_shares(
        derive(joined, split_count="coalesce(split_count, 0)"), ["model_id"]
    )


def margins(
    models: DataFrame, nodes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each model's ``margin`` and the ``actual`` label for its out-of-sample sessions.

    The margin is the base score plus all tree outputs: a return, or the log-odds of an up move.
    """
    ensembles = _Ensembles(models, nodes, tables)
    return summarize(
        ensembles.walk(ensembles.visits().where(_IS_OUT_OF_SAMPLE)),
        ["model_id", "trade_date", "index_code"],
        actual="first(actual)",
        margin="first(base_score) + sum(tree_yield)",
    )


def loss_curves(
    models: DataFrame, nodes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each model's out-of-sample loss using the trees up to each ``tree_no``.

    The first pass sums tree outputs per block to get each session's starting margin for the next
    block. The second pass adds a running total over the trees within each block.
    """
    ensembles = _Ensembles(models, nodes, tables)
    session_block_key = [*_BLOCK_KEY, "trade_date"]
    holdout = materialize(
        ensembles.visits().where(f"{_IS_OUT_OF_SAMPLE} AND block IS NOT NULL"), "visits"
    )
    totals = summarize(
        ensembles.walk(holdout), session_block_key, total="sum(tree_yield)"
    )
    block_series = Series(("model_id", "trade_date"), ("block",))
    offsets = project(
        totals,
        *session_block_key,
        earlier=f"sum(total) {block_series.over(PRECEDING_FRAME)}",
    )

    tree_series = Series(tuple(session_block_key), ("tree_no",))
    running_margins = derive(
        ensembles.walk(holdout.join(offsets, session_block_key)),
        margin=f"base_score + coalesce(earlier, 0D) + sum(tree_yield) {tree_series.over(CUMULATIVE_FRAME)}",
    )
    rmse = aggregates.rmse("actual", "margin")
    log_loss = aggregates.log_loss("actual", logistic("margin"))
    curves = summarize(
        running_margins,
        [*_TREE_KEY, "model_kind"],
        row_count="count(1)",
        loss=f"if(model_kind = 'return', {rmse}, {log_loss})",
    )
    return curves.drop("block")


def contributions(
    models: DataFrame, nodes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Decompose the :func:`margins` into a ``baseline`` and a ``contribution`` per feature.

    A node's mean is the average tree output over all sessions of the index that reach it. Each step
    on a session's decision path attributes the change in that mean to the split feature. The
    baseline is the base score plus the means of all root nodes.
    """
    materialized = {
        kind: materialize(table, kind, COMPACT_CODEC) for kind, table in tables.items()
    }
    ensembles = _Ensembles(models, nodes, materialized)
    inputs = ensembles.visits().where("block IS NOT NULL")
    leaf_stats = summarize(
        ensembles.walk(inputs),
        [*_TREE_KEY, "node_no"],
        reached="count(1)",
        total="sum(tree_yield)",
    )
    # The parent of node n is n // 2, so paths do not need to be recorded during traversal.
    ancestors = (
        f"transform(sequence(0, {ensembles.depth}), up -> shiftright(node_no, up))"
    )
    paths = leaf_stats.selectExpr("*", f"explode({ancestors}) AS passed").where(
        "passed > 0"
    )
    subtree = Series((*_TREE_KEY, "passed"), ("node_no",))
    paths = derive(
        paths, mean=f"{subtree.whole('sum(total)')} / {subtree.whole('sum(reached)')}"
    )
    root_to_leaf = Series((*_TREE_KEY, "node_no"), ("passed",))
    steps = materialize(
        derive(paths, credit=f"{root_to_leaf.lead('mean')} - mean"), "steps"
    )

    splits = project(nodes, "model_id", "tree_no", "feature", passed="bigint(node_no)")
    split_contribs = steps.where("credit IS NOT NULL").join(
        splits, ["model_id", "tree_no", "passed"]
    )
    per_leaf = summarize(
        split_contribs,
        [*_TREE_KEY, "node_no"],
        path="collect_list(struct(feature, credit))",
    )
    tree_contribs = summarize(
        per_leaf,
        _TREE_KEY,
        credits="map_from_entries(collect_list(struct(node_no, path)))",
    )
    scored = ensembles.walk(
        inputs.where(_IS_OUT_OF_SAMPLE),
        ensembles.trees().join(tree_contribs, _TREE_KEY),
    )
    group_cols = ["model_id", "trade_date", "feature", "index_code", "model_kind"]
    feature_contribs = summarize(
        scored.selectExpr("*", "inline(credits[node_no])"),
        group_cols,
        base_score="first(base_score)",
        contribution="sum(credit)",
    )
    root_means = summarize(steps.where("passed = 1"), _TREE_KEY, mean="first(mean)")
    root_totals = materialize(
        summarize(root_means, ["model_id"], roots="sum(mean)"), "roots"
    )
    joined = adaptive_lookup(
        feature_contribs, root_totals, "model_id", spread_by="trade_date"
    )
    return project(
        joined, *group_cols, baseline="base_score + roots", contribution="contribution"
    )


class _Ensembles:
    """Evaluates stored models of the kinds in ``tables`` against those feature tables."""

    def __init__(
        self, models: DataFrame, nodes: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        self._tables = tables
        self._columns = sorted(
            {n for table in tables.values() for n in table.columns} - {*SESSION_KEY}
        )
        self._models = models.where(
            f"model_kind IN ({', '.join(map(literal, tables))})"
        )
        model_nodes = nodes.join(self._models, "model_id", "left_semi")
        self._nodes = derive(model_nodes, block=f"tree_no div {TREES_PER_BLOCK}")
        (max_split_node,) = (
            model_nodes.where("feature IS NOT NULL").selectExpr("max(node_no)").first()
        )
        # Maximum number of splits on any path, used to unroll traversal into generated code.
        self.depth = max(max_split_node or 0, 0).bit_length()

    def visits(self) -> DataFrame:
        """Return a row per model, block and session; a model with no trees has a null ``block``."""
        sessions = reduce(DataFrame.union, map(self._inputs, self._tables))
        model_blocks = project(
            self._models.join(
                project(self._nodes, *_BLOCK_KEY).distinct(), "model_id", "left"
            ),
            *_BLOCK_KEY,
            "index_code",
            "trained_through",
            reads="model_kind",
            base_score=f"coalesce({finite('base_score')}, 0D)",
        )
        joined = fan_out_join(
            sessions, model_blocks, "index_code", spread_by="trade_date"
        )
        return joined.where("reads = model_kind").drop("reads")

    def trees(self) -> DataFrame:
        """Build a node map per tree. ``input`` is -1 for an unknown feature and null for a leaf."""
        feature_idx = (
            f"int(array_position({array_of(map(literal, self._columns))}, feature)) - 1"
        )
        node = f"""struct({feature_idx} AS input, {finite("threshold")} AS threshold,
                          {finite("leaf_value")} AS leaf_value)"""
        entries = project(
            self._nodes, *_TREE_KEY, entry=f"struct(bigint(node_no), {node})"
        )
        return summarize(
            entries, _TREE_KEY, tree="map_from_entries(collect_set(entry))"
        )

    def walk(self, inputs: DataFrame, trees: DataFrame | None = None) -> DataFrame:
        """Return the terminal ``node_no`` and output (``tree_yield``) per input row and tree.

        A value that is missing or not below the threshold goes right. A missing node outputs 0.
        """
        num_partitions = task_count(inputs.sparkSession)
        blocks = (
            (trees or self.trees())
            .repartition(num_partitions, *_BLOCK_KEY)
            .hint("shuffle_hash")
        )
        traversal = inputs.repartition(num_partitions, *_BLOCK_KEY).join(
            blocks, _BLOCK_KEY, "left"
        )
        traversal = derive(traversal, node_no="1L", node="tree[1L]")
        for _ in range(self.depth):
            child = "2 * node_no + if(get(inputs, node.input) < node.threshold, 0, 1)"
            traversal = derive(
                traversal, node_no=f"if(node.input IS NULL, node_no, {child})"
            )
            traversal = derive(traversal, node="tree[node_no]")
        return derive(traversal, tree_yield="coalesce(node.leaf_value, 0D)")

    def _inputs(self, kind: str) -> DataFrame:
        table = self._tables[kind]
        table_cols = set(table.columns)
        values = (
            f"double({quote(name) if name in table_cols else 'NULL'})"
            for name in self._columns
        )
        return project(
            table,
            *SESSION_KEY,
            model_kind=literal(kind),
            actual=f"double({LABELS[kind]})",
            inputs=array_of(values),
        )
