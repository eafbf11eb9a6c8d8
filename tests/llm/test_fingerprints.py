"""Test Merkle fingerprints: equality by root hash and edit localization by subtree hashes."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm import fingerprints
from nextclose.llm.fingerprints import (
    changed_spans,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import assert_passes_through, make_edge_case_documents
from tests.support import make_df

TEXT_FRAGMENTS = ["a", "é", "\n", "\n", "\r", "# ", ".", "? ", " "]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def split_sentences(text):
    for paragraph in re.findall(r"[^\n]*(?:\n[\r\n]*)?", text):
        yield from re.findall(r"(?s).*?(?:[.!?]\s+|\Z)", paragraph)


@settings(deadline=None, max_examples=500)
@given(TEXTS, TEXTS)
def test_root_hash_and_similarity_match_text_comparison(left, right):
    fingerprint_pair = [fingerprints._fingerprint(text) for text in (left, right)]
    assert (fingerprint_pair[0].split("/")[0] == fingerprint_pair[1].split("/")[0]) == (
        left == right
    )
    left_counts, right_counts = (
        Counter(split_sentences(text)) for text in (left, right)
    )
    shared_chars = sum(map(len, (left_counts & right_counts).elements()))
    expected = 2 * shared_chars / len(left + right) if left + right else 1
    assert fingerprints._fingerprint_similarity(*fingerprint_pair) == pytest.approx(
        expected
    )


def test_insertion_preserves_other_section_hashes():
    lines = [f"paragraph {i}\n" for i in range(200)]
    texts = "".join(lines), "".join([*lines[:9], "new\n", *lines[9:]])
    old, new = (set(fingerprints._fingerprint(text).split("/")[1:]) for text in texts)
    assert len(old) > 20 and len(old - new) <= 1


@pytest.mark.parametrize(
    ("old", "new", "edited"),
    [
        (
            "One. It costs 1.5 now! Three? ",
            "One. It costs 1.6 now! Three? ",
            "It costs 1.6 now! ",
        ),
        ("一つ。二つ！三つ", "一つ。四つ！三つ", "四つ！"),
        ("." * 200_000 + " a", "." * 200_000 + " b", "b"),
    ],
    ids=["prose", "full-width stops", "endless stops"],
)
def test_changed_spans_isolates_edited_sentence(old, new, edited):
    spans = fingerprints._changed_spans(*map(fingerprints._fingerprint, (old, new)))
    assert [new[span["start"] : span["end"]] for span in spans] == [edited]


def test_locates_edits_using_only_fingerprints(spark):
    old = "# Títle\nfirst\nsecond\n\nthird\nfourth\nlast"
    new = "# Títle\nfirst\n2nd\n\nadded\nthird\nlast"
    pairs_df = make_df(spark, "old STRING, new STRING", [(old, new)])
    fingerprints_df = pairs_df.select(
        fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    with_null_df = fingerprints_df.selectExpr("*", "string(NULL) AS c")
    added, removed, self_similarity, null_similarity = with_null_df.select(
        changed_spans("a", "b"),
        changed_spans("b", "a"),
        fingerprint_similarity("a", "a"),
        fingerprint_similarity("a", "c"),
    ).first()
    assert [new[start:end] for start, end in added] == ["2nd\n\nadded\n"]
    assert [old[start:end] for start, end in removed] == ["second\n\n", "fourth\n"]
    assert (self_similarity, null_similarity) == (1, None)


def test_assigns_one_root_per_edge_case_text_and_handles_empty_input(spark):
    docs = make_edge_case_documents(spark)
    fingerprints_df = fingerprint_documents(docs)
    assert_passes_through(fingerprints_df, docs, ["root"])
    pairs = {(row.text or "", row.root) for row in fingerprints_df.collect()}
    assert len(pairs) == len(dict(pairs)) == len({root for _, root in pairs})
    assert fingerprint_documents(docs.limit(0)).count() == 0
