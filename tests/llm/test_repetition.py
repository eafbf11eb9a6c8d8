"""Test repetition metrics against a reference implementation that counts word n-grams."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose.llm import repetition
from tests.llm.corpora import (
    assert_passes_through,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)

NGRAM_LENGTHS = range(5, 11)


def reference_repetition_metrics(text, lengths=NGRAM_LENGTHS):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    duplicate_lines = Counter(lines) - Counter(set(lines))

    def get_ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def char_fraction(selected_words):
        return sum(map(len, selected_words)) / max(word_chars, 1)

    ngram_counts = Counter(get_ngrams(5))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(get_ngrams(5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": duplicate_lines.total(),
        "n_repeat_words": len(repeated_positions),
        "dup_line_share": char_fraction(
            split_words(" ".join(duplicate_lines.elements()))
        ),
    }
    for n in lengths:
        first_seen = {}
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(n))
            if first_seen.setdefault(ngram, i) < i
        ]
        duplicate_positions = {i + k for i in duplicate_starts for k in range(n)}
        metrics[f"dup_{n}gram_share"] = char_fraction(
            words[i] for i in duplicate_positions
        )
    return metrics


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "é#", "\n", "\t", "\u00a0", "a b a b a\n"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5)
)
def test_batch_metrics_match_reference(texts):
    sliced = pa.array(["a a a a a a", *texts])[1:]
    actual = repetition._measure_batch(sliced, [2, 7, 10]).to_pylist()
    assert actual == [
        pytest.approx(reference_repetition_metrics(text, [2, 7, 10])) for text in texts
    ]


def test_filter_drops_rule_violations_and_keeps_clean_texts(spark):
    clean_words = split_words(prose(1, 100))
    texts = {
        "clean": " ".join(clean_words),
        "ten words": " ".join(clean_words[:10]),
        "a fifth repeats": " ".join(clean_words[:45] + clean_words[:5]),
        "nine words": " ".join(clean_words[:9]),
        "over a fifth repeats": " ".join(clean_words[:44] + clean_words[:5]),
        "short lines repeat": "".join(
            f"{word}\nsubscribe now\n" for word in clean_words[:30]
        ),
        "long words repeat": " ".join(
            clean_words + [f"{n}{'x' * 40}" for n in range(5)] * 2
        ),
    }
    docs = documents(spark, texts.values())
    rows = repetition.measure_repetition(docs).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [False] * 3 + [True] * 2 + [False] * 2
    assert [row.kept for row in rows] == [True] * 3 + [False] * 4
    assert (
        sorted(repetition.drop_repetitive(docs).collect()) == sorted(docs.collect())[:3]
    )


def test_repetition_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    metrics_df = repetition.measure_repetition(docs)
    assert_passes_through(metrics_df, docs, ["kept"])
    for row in metrics_df.collect():
        expected = reference_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert_passes_through(
        repetition.drop_repetitive(docs), docs.where("length(text) > 200")
    )
    assert repetition.measure_repetition(docs.limit(0)).count() == 0
