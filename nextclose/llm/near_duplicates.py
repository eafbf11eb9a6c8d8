"""Near-duplicate clustering using BagMinHash, LSH banding and exact multiset intersection.

Two documents share an edge if the weighted Jaccard similarity of their bags of word shingles meets
the threshold. A cluster (``class``) is a connected component of this graph. Identical bags collapse
to one node, so exact duplicates add no comparisons. Nodes whose signatures match in a band share a
bucket.

Buckets with mostly the same nodes are assigned to one bucket group (``home``), so each text is
shuffled about once. A task verifies a bounded tile of a group and emits only a spanning forest of
the edges. Buckets are never truncated and no pair within a bucket is missed:

1. Most groups fit in one tile. Larger ones are split into blocks, with the most central member
   replicated to every block. This merges any number of copies with linear work.
2. In these split groups, members that share too few shingles with other clusters to meet the
   threshold are pruned. This eliminates groups caused by shared boilerplate.
3. The remaining members are verified across block pairs, skipping pairs within the largest cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from nextclose.llm import bag_minhash, batches
from nextclose.llm.components import connected_components, contract_to_stars
from nextclose.llm.corpus import (
    unique_column_name,
    row_hash,
    row_key,
    clean_text,
    expand_struct,
)
from nextclose.operators import joins
from nextclose.operators.columns import summarize
from nextclose.sources.storage import materialize

Numbers = TypeVar("Numbers", Column, np.ndarray)

# A node's contribution to block size: a long text counts as several documents.
_COST_EXPR = "greatest(size / 1024, 1)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    A pair of similarity s shares no bucket with probability ``(1 - s**band_size)**bands``. With
    the defaults that is 3 in a million at the threshold and 7 in a billion at 0.85.

    Attributes:
        block_documents: Approximate number of documents per block. A tile is one or two blocks.
        max_broadcast_rows: Maximum row count for broadcasting a narrow table. Larger tables use a
            salted shuffle join. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_documents: int = 1024
    max_broadcast_rows: int = joins.MAX_BROADCAST_ROWS

    def is_reached(self, overlap: Numbers, total_size: Numbers) -> Numbers:
        """Check whether two bags with this overlap meet the threshold, using exact arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return overlap * (numerator + denominator) >= total_size * numerator


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its cluster of exact and near duplicates.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle only
    matches texts with the same words; null, empty and blank texts form one cluster. Repeated rows
    count as duplicates. Other columns are ignored. Empty input gives empty output.

    Returns:
        ``doc_id``, ``class_id`` (the smallest id in the cluster; null only if all ids are null) and
        ``class_size``.
    """
    assignments, representatives = _cluster_documents(docs, similarity, doc_id, text)
    joined = joins.adaptive_lookup(
        assignments,
        representatives,
        "class",
        "row",
        "left",
        similarity.max_broadcast_rows,
    )
    return joined.select(
        col("row.id").alias("doc_id"),
        coalesce("leader", "row")["id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, per cluster from :func:`find_duplicate_clusters`.

    The row with the smallest id is kept, nulls last. Text and row hashes break ties.
    """
    assignments, representatives = _cluster_documents(docs, similarity, doc_id, text)
    joined = joins.adaptive_lookup(
        assignments,
        representatives,
        "class",
        "row",
        "inner",
        similarity.max_broadcast_rows,
    )
    key = unique_column_name(docs, "row")
    key_counts = joined.groupBy(
        col("row").alias(key), expr("row = leader AS _leads")
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT _leads OR count > 1"), "surplus")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        hinted = joins.broadcast_if_small(
            keys.select(key), similarity.max_broadcast_rows
        )
        return docs.join(hinted, row_key(doc_id, text) == col(key), how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.where("_leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    duplicate_groups = filter_by_keys(repeated_representatives, "left_semi").groupBy(
        row_key(doc_id, text)
    )
    deduplicated = duplicate_groups.agg(
        min_by(struct("*"), row_hash(docs)).alias("kept")
    )
    return unique_docs.union(deduplicated.select("kept.*"))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments and cluster representatives.

    The first DataFrame maps each ``row`` to its ``class``. The second holds the size and
    representative (``leader``) of each cluster with at least two members.
    """
    texts = docs.select(
        row_key(doc_id, text).alias("row"), clean_text(text).alias("text")
    )
    sketch_schema = "struct<digest: binary, size: long, buckets: array<long>>"
    sketch = batches.apply_in_batches(
        partial(_sketch_batch, similarity), col("text"), sketch_schema
    )
    # Node ids are unique once materialized. Results do not depend on their values.
    with_node_ids = expand_struct(texts, sketch).withColumn(
        "node", monotonically_increasing_id()
    )
    sketches = materialize(with_node_ids.drop("text"), "sketches")

    search = _SimilaritySearch(similarity)
    digest_stats = sketches.groupBy("digest").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    duplicate_digests = materialize(digest_stats.where("n > 1").drop("n"), "copied")
    assignments = search.look_up(sketches, duplicate_digests, "digest", "left")
    assignments = assignments.withColumn("class", coalesce("first", "node"))
    cluster_mappings = search.settle(assignments.where("class = node"), texts)
    assignments = materialize(
        search.rename(assignments, cluster_mappings).select("row", "class"), "classes"
    )

    sort_key = struct(isnull("row.id"), col("row"))
    representatives = assignments.groupBy("class").agg(
        F.min(sort_key)["row"].alias("leader"), count("*").alias("class_size")
    )
    return assignments, materialize(representatives.where("class_size > 1"), "leaders")


class _SimilaritySearch:
    """Find edges between similar nodes.

    A membership row holds a ``node``, its bucket group (``home``), its cluster (``class``), the
    ``size`` of its bag, and those of its ``buckets`` that belong to the group.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join a materialized lookup table to node rows, handling skewed join keys."""
        return joins.adaptive_lookup(
            df, lookup_df, key, "node", how, self._similarity.max_broadcast_rows
        )

    def rename(self, df: DataFrame, cluster_mappings: list[DataFrame]) -> DataFrame:
        """Apply the mappings in order, relabelling each row with its merged cluster id."""
        for mapping in cluster_mappings:
            merged = self.look_up(df, mapping, "class", "left")
            df = merged.withColumn("class", coalesce("merged", "class")).drop("merged")
        return df

    def settle(self, nodes: DataFrame, texts: DataFrame) -> list[DataFrame]:
        """Return one mapping from ``class`` to ``merged`` cluster id per verification pass."""
        memberships = self._residents(nodes)
        candidate_keys = self._hinted(
            materialize(memberships.select("row", "node").distinct(), "wanted")
        )
        candidate_texts = (
            texts.join(candidate_keys, "row").select("node", "text").distinct()
        )
        candidates = materialize(candidate_texts, "candidates")

        groups = summarize(
            memberships,
            ["home"],
            blocks=self._blocks(f"sum({_COST_EXPR})"),
            hub="max_by(node, mates)",
        )
        split_groups = materialize(groups.where("blocks > 1"), "cut_homes")
        all_blocks = "sequence(0, blocks - 1)"
        own_block = "array(coalesce(pmod(xxhash64(node), blocks), 0))"
        tiled = self.look_up(memberships, split_groups, "home", "left").selectExpr(
            "*", f"explode(if(node = hub, {all_blocks}, {own_block})) AS tile"
        )
        cluster_mappings = [self._merge_linked(tiled, candidates)]
        if not split_groups.isEmpty():
            unresolved = self.rename(
                self.look_up(memberships, split_groups.select("home"), "home"),
                cluster_mappings,
            )
            tiled = self._across_blocks(self._within_reach(unresolved, candidates))
            cluster_mappings.append(self._merge_linked(tiled, candidates))
        return cluster_mappings

    def _hinted(self, materialized_df: DataFrame) -> DataFrame:
        return joins.broadcast_if_small(
            materialized_df, self._similarity.max_broadcast_rows
        )

    def _blocks(self, cost_expr: str) -> str:
        return f"ceil(({cost_expr}) / {self._similarity.block_documents})"

    def _residents(self, nodes: DataFrame) -> DataFrame:
        """Build memberships, grouping each shared bucket under the largest bucket of any member.

        Buckets larger than one block are grouped separately. This keeps a few copies of a text
        from being scattered over the blocks of a huge group just because they contain boilerplate.
        """
        banded = nodes.select("row", "node", "size", explode("buckets").alias("bucket"))
        shared_buckets = summarize(banded, ["bucket"], members="count(1)").where(
            "members > 1"
        )
        is_large = col("members") > self._similarity.block_documents
        node_window = Window.partitionBy("node", is_large)
        members = self.look_up(
            banded, materialize(shared_buckets, "buckets"), "bucket"
        ).withColumns(
            {
                "largest": F.max(struct("members", "bucket")).over(node_window),
                "mates": F.sum("members").over(node_window),
            }
        )
        members = materialize(members, "members")
        bucket_groups = materialize(
            summarize(members, ["bucket"], home="max(largest).bucket"), "homes"
        )
        memberships = summarize(
            self.look_up(members, bucket_groups, "bucket"),
            ["home", "node", "row", "size", "mates"],
            buckets="collect_list(bucket)",
        )
        return materialize(memberships, "residents").withColumn("class", col("node"))

    def _within_reach(self, memberships: DataFrame, candidates: DataFrame) -> DataFrame:
        """Prune members that cannot match another cluster in their bucket group.

        A node's ``reach``, the number of its shingles that also occur in another cluster, is an
        upper bound on the overlap. In the best case the other node has no additional shingles, or
        is as small as the smallest node in the group.
        """
        nodes = materialize(memberships.select("node", "class").distinct(), "nodes")
        shingle_fn = partial(
            bag_minhash.shingle_bags, words=self._similarity.shingle_words
        )
        shingle = explode(
            batches.apply_in_batches(shingle_fn, col("text"), "array<long>")
        )
        shingles = candidates.join(self._hinted(nodes), "node").withColumn(
            "shingle", shingle
        )
        shingle_stats = summarize(
            shingles, ["shingle"], is_shared="min(class) < max(class)"
        )
        shared_shingles = materialize(
            shingle_stats.where("is_shared").select("shingle"), "shingles"
        )
        overlap_bounds = summarize(
            self.look_up(shingles, shared_shingles, "shingle"),
            ["node"],
            reach="count(1)",
        )

        def can_meet_threshold(other_size_col: str) -> Column:
            return self._similarity.is_reached(
                col("reach"), col("size") + col(other_size_col)
            )

        with_bounds = memberships.join(
            self._hinted(materialize(overlap_bounds, "reach")), "node"
        )
        eligible = materialize(
            with_bounds.where(can_meet_threshold("reach")), "residents"
        )
        min_sizes = materialize(
            summarize(eligible, ["home"], least="min(size)"), "homes"
        )
        return self.look_up(eligible, min_sizes, "home").where(
            can_meet_threshold("least")
        )

    def _across_blocks(self, memberships: DataFrame) -> DataFrame:
        """Assign tiles that pair each member outside a group's largest cluster with all others."""
        cluster_costs = summarize(
            memberships, ["home", "class"], load=f"sum({_COST_EXPR})"
        )
        groups = summarize(
            cluster_costs,
            ["home"],
            classes="count(1)",
            largest="max_by(class, load)",
            inner_blocks=self._blocks("max(load)"),
            outer_blocks=self._blocks("sum(load) - max(load)"),
        )
        multi_cluster_groups = materialize(groups.where("classes > 1"), "homes")
        block = """if(class = largest, outer_blocks + pmod(xxhash64(node), inner_blocks),
                      pmod(xxhash64(node), outer_blocks))"""
        paired_blocks = (
            "sequence(0, outer_blocks + if(class = largest, 0, inner_blocks) - 1)"
        )
        tiles = (
            f"transform({paired_blocks}, other -> sort_array(array({block}, other)))"
        )
        return self.look_up(memberships, multi_cluster_groups, "home").selectExpr(
            "*", f"explode({tiles}) tile"
        )

    def _merge_linked(self, tiled: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify the tiles and return a mapping from ``class`` to ``merged`` cluster id."""
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _verify_candidates(similarity, tile)

        tile_assignments = tiled.select("home", "tile", "node", "class", "buckets")
        tiles = joins.salted_lookup(
            tile_assignments, candidates, "node", "tile"
        ).groupBy("home", "tile")
        edges = tiles.applyInArrow(verify_tile, "node long, centre long")
        components = connected_components(
            edges, max_broadcast_rows=similarity.max_broadcast_rows
        )
        return components.toDF("class", "merged")


def _sketch_batch(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    bags = bag_minhash.shingle_bags(texts, similarity.shingle_words)
    signatures = bag_minhash.compute_signatures(
        *bag_minhash.to_weighted_sets(bags), similarity.bands * similarity.band_size
    )
    bucket_keys = bag_minhash.band_keys(signatures, similarity.bands)
    return batches.to_struct_array(
        digest=pa.array(map(xxhash.xxh3_128_digest, _split_bags(bags)), pa.binary()),
        size=np.diff(batches.get_offsets(bags)),
        buckets=batches.to_list_array(
            np.arange(len(texts) + 1) * similarity.bands, bucket_keys.ravel()
        ),
    )


def _split_bags(bags: pa.ListArray) -> list[np.ndarray]:
    shingles = bags.flatten().to_numpy()
    return [
        shingles[start:end]
        for start, end in pairwise(batches.get_offsets(bags).tolist())
    ]


def _verify_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges spanning the clusters of nodes that share a bucket and meet the threshold."""
    bags = bag_minhash.shingle_bags(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.diff(batches.get_offsets(bags))
    left, right = np.nonzero(
        bag_minhash.pairwise_intersection_sizes(tile["buckets"].combine_chunks())
    )
    overlap = bag_minhash.pairwise_intersection_sizes(bags)[left, right]
    is_match = similarity.is_reached(overlap, sizes[left] + sizes[right])
    stars = contract_to_stars(np.column_stack([left[is_match], right[is_match]]))
    return pa.table(
        {
            endpoint: tile["class"].take(stars[endpoint])
            for endpoint in ("node", "centre")
        }
    )
