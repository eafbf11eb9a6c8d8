"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from nextclose.llm import batches
from nextclose.llm.corpus import unique_column_name, clean_text, expand_struct

REPEAT_WINDOW = 5
_SYMBOLS = batches.byte_lookup_table(b"#*$%&|<>")
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. The default fractions are from Rae et al., 2021, table A1.

    Attributes:
        min_words: Minimum word count required by the base rule.
        max_repeat_percent: Maximum percentage of words that the base rule allows in repeated
            five-word windows, including the first occurrence.
        max_line_share: Maximum fraction of word characters in lines that duplicate an earlier line.
        max_ngram_shares: For each n, the maximum fraction in n-grams that duplicate an earlier one.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Compute metrics over each full text and evaluate the rules, in one pass without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A null or empty text has counts and
    fractions of 0 and fails the minimum word count. Rows are evaluated independently, so
    duplicate rows get identical results and empty input produces empty output.

    Returns:
        The input rows with ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count
        of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``, ``dup_line_share``, one
        ``dup_<n>gram_share`` per n, ``base_failed`` and ``kept``.
    """
    metrics_df = expand_struct(docs, _repetition_metrics(text, rules))
    metrics = struct(*_COUNT_FIELDS, *_fraction_thresholds(rules))
    return metrics_df.withColumns(
        {
            "base_failed": _fails_base_rule(metrics, rules),
            "kept": _passes_rules(metrics, rules),
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Filter to the rows that :func:`measure_repetition` marks as ``kept``, adding no columns."""
    metrics_col = unique_column_name(docs, "measures")
    return (
        docs.withColumn(metrics_col, _repetition_metrics(text, rules))
        .where(_passes_rules(col(metrics_col), rules))
        .drop(metrics_col)
    )


def _fraction_thresholds(rules: RepetitionRules) -> dict[str, float]:
    ngram_limits = {
        f"dup_{n}gram_share": limit
        for n, limit in sorted(rules.max_ngram_shares.items())
    }
    return {"dup_line_share": rules.max_line_share, **ngram_limits}


def _fails_base_rule(metrics: Column, rules: RepetitionRules) -> Column:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _passes_rules(metrics: Column, rules: RepetitionRules) -> Column:
    within_limits = (
        metrics[name] <= limit for name, limit in _fraction_thresholds(rules).items()
    )
    return reduce(and_, within_limits, ~_fails_base_rule(metrics, rules))


def _repetition_metrics(text: str, rules: RepetitionRules) -> Column:
    fields = [f"{name}: long" for name in _COUNT_FIELDS]
    fields += [f"{name}: double" for name in _fraction_thresholds(rules)]
    compute_metrics = partial(_measure_batch, lengths=sorted(rules.max_ngram_shares))
    return batches.apply_in_batches(
        compute_metrics, clean_text(text), f"struct<{', '.join(fields)}>"
    )


def _measure_batch(texts: pa.Array, lengths: Sequence[int]) -> pa.StructArray:
    lines = pc.split_pattern(texts, "\n")
    words = batches.split_words(lines.flatten())
    doc_line_offsets = batches.get_offsets(lines)
    line_word_offsets = batches.get_offsets(words)
    doc_word_offsets = line_word_offsets[doc_line_offsets]
    encoded_words = words.flatten().dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    word_lengths = pc.utf8_length(encoded_words.dictionary).to_numpy()[codes]
    word_chars = batches.segment_sums(word_lengths, doc_word_offsets)

    def char_fraction(word_mask: np.ndarray) -> np.ndarray:
        return batches.segment_sums(
            word_lengths * word_mask, doc_word_offsets
        ) / np.maximum(word_chars, 1)

    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    _, is_dup_line = _find_duplicates(
        batches.offsets_to_segment_ids(doc_line_offsets) << 32 | line_codes
    )
    is_dup_line &= np.diff(line_word_offsets) > 0

    fractions = {
        "dup_line_share": char_fraction(
            np.repeat(is_dup_line, np.diff(line_word_offsets))
        )
    }
    repeats = dict(
        _repeated_ngrams(codes, doc_word_offsets, sorted({REPEAT_WINDOW, *lengths}))
    )
    for n in lengths:
        starts, seen_before = repeats[n]
        fractions[f"dup_{n}gram_share"] = char_fraction(
            _coverage_mask(starts[seen_before], n, len(codes))
        )
    in_repeated_window = _coverage_mask(
        repeats[REPEAT_WINDOW][0], REPEAT_WINDOW, len(codes)
    )
    is_symbol = _SYMBOLS.take(batches.get_utf8_bytes(texts))
    return batches.to_struct_array(
        n_words=np.diff(doc_word_offsets),
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), batches.get_offsets(texts))
        ),
        n_dup_lines=batches.segment_sums(is_dup_line, doc_line_offsets),
        n_repeat_words=batches.segment_sums(in_repeated_window, doc_word_offsets),
        **fractions,
    )


def _repeated_ngrams(
    codes: np.ndarray, offsets: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield ``(n, (starts, seen_before))`` for the n-grams that repeat within a document.

    ``seen_before`` marks every occurrence after the first. Each rolling hash is seeded with its
    document index and extended by one word per step. An n-gram can only repeat if its prefix
    does, so every length after the first checks only the remaining candidate positions.
    """
    word_hashes = batches.mix64(codes)
    doc_indices = batches.offsets_to_segment_ids(offsets)
    starts, ends, hashes = (
        np.arange(len(codes)),
        offsets[doc_indices + 1],
        batches.mix64(~doc_indices),
    )
    for n in range(1, lengths[-1] + 1):
        hashes = hashes * batches.ROLLING_HASH_MULTIPLIER + word_hashes.take(
            starts + (n - 1), mode="clip"
        )
        if n in lengths:
            in_bounds = np.flatnonzero(starts + n <= ends)
            is_repeated, seen_before = _find_duplicates(hashes[in_bounds])
            starts, ends, hashes = (
                values[in_bounds[is_repeated]] for values in (starts, ends, hashes)
            )
            yield n, (starts, seen_before[is_repeated])


def _find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and occurrences after the first."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    # Codes are assigned in order of first occurrence, so a new key increases the running maximum.
    seen_before = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return np.bincount(codes)[codes] > 1, seen_before


def _coverage_mask(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    is_covered = np.zeros(words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered
