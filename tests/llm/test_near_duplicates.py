"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm import bag_minhash
from nextclose.llm.batches import lengths_to_offsets
from nextclose.llm.components import connected_components
from nextclose.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpora import (
    assert_passes_through,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support import make_df, collect_tuples


def signatures(bags, num_hashes):
    elements = np.array([element for bag in bags for element in bag])
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return bag_minhash.compute_signatures(
        elements, weights, lengths_to_offsets(list(map(len, bags))), num_hashes
    )


@pytest.mark.parametrize(
    "weights",
    [
        [(1, 1)] * 8 + [(1, 0), (0, 1)],
        [(1, 2)],
        [(3, 4)],
        [(5, 7), (6, 5)],
        [(1000, 731), (2, 300), (0, 17)],
        [(10**9, 3 * 10**8), (1, 10**8)],
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(weights):
    expected = sum(map(min, weights)) / sum(map(max, weights))
    trials = 150
    num_hashes = 128
    bags_by_side = [
        [
            {100 * trial + i: w for i, w in enumerate(side_weights) if w}
            for trial in range(trials)
        ]
        for side_weights in zip(*weights)
    ]
    estimates = (
        signatures(bags_by_side[0], num_hashes)
        == signatures(bags_by_side[1], num_hashes)
    ).mean(axis=1)
    binomial_variance = expected * (1 - expected) / num_hashes
    assert abs(estimates.mean() - expected) < 4 * np.sqrt(binomial_variance / trials)
    assert 0.6 < estimates.var() / binomial_variance < 1.5


def test_signature_is_independent_of_batching_and_stop_limit(monkeypatch):
    bags = [
        {7: 1},
        {1: 3, 2: 90},
        dict.fromkeys(range(5000), 1),
        dict.fromkeys(range(40), 2),
    ]
    batch_signatures = signatures(bags, 64)
    monkeypatch.setattr(bag_minhash, "_SLACK", -3)
    assert np.array_equal(
        batch_signatures, np.vstack([signatures([bag], 64) for bag in bags])
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), min_size=1), min_size=1),
    st.sampled_from([1, 20]),
)
def test_pairwise_intersection_sizes_match_multiset_intersections(raw_bags, copies):
    bags = [sorted(element << 40 for element in bag) for bag in raw_bags] * copies
    actual = bag_minhash.pairwise_intersection_sizes(pa.array(bags))
    for a, b in combinations(range(min(len(bags), 12)), 2):
        assert actual[a, b] == (Counter(bags[a]) & Counter(bags[b])).total()


def test_connected_components_merges_paths_and_stars_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1150)]
        + [(-1, -2)]
    )
    random.Random(1).shuffle(edges)
    component_by_node = dict(
        collect_tuples(
            connected_components(make_df(spark, "a LONG, b LONG", edges), 60)
        )
    )
    assert sorted(Counter(component_by_node.values()).values()) == [2, 150, 151]
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)


def brute_force_clusters(texts):
    word_lists = [split_words(text) for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def make_adversarial_corpus():
    rng = random.Random(4)
    base_words = split_words(prose("base", 150))
    passage = prose("passage", 104)

    def replace_random_words(num_edits):
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    sliding_words = split_words(prose("drift", 200))
    threshold_words = split_words(prose("exact", 105))
    texts = [" ".join(base_words)] * 30 + [
        replace_random_words(1 + n % 5) for n in range(70)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 100, 9)
    ]
    texts += [f"{passage} {prose(n, 8 + n % 40)}" for n in range(90)]
    # The first pair has a similarity of exactly 0.8; the second is just below that threshold.
    texts += [
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[:104]),
        " ".join(threshold_words[::-1][:84]),
    ]
    texts += [" ".join(threshold_words[::-1])]
    # The shingle sets are identical, but only the last two texts have similar shingle counts.
    texts += ["a b c d e " * repeats for repeats in (3, 30, 33)]
    texts += [None, "", " ", "one", "one ", "one two"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=8, max_broadcast_rows=0)],
)
def test_duplicate_clusters_match_brute_force(spark, similarity):
    texts = make_adversarial_corpus()
    clusters_df = find_duplicate_clusters(documents(spark, texts), similarity)
    assert collect_tuples(clusters_df, "doc_id") == brute_force_clusters(texts)


def test_deduplicates_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected_df = docs.where("doc_id = 0 OR text RLIKE '[a-z]'").dropDuplicates(
        ["doc_id", "text"]
    )
    assert_passes_through(drop_near_duplicates(docs), expected_df)
    assert drop_near_duplicates(docs.limit(0)).count() == 0
