"""Toxicity scoring with multiple-instance learning: train a sentence scorer on document labels.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``, and a document
is toxic if any sentence is (noisy-or). Features are hashed words and word stems; ``cues`` holds the
selected ones. Weights are non-negative, so benign words cannot offset toxic ones.

Spark counts features over all labelled documents for feature selection; the weights are then
fitted on the driver to a bounded sample of feature occurrences.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, flatten, lit, pmod, size, xxhash64

from nextclose.functions.scalars import literal
from nextclose.llm import batches
from nextclose.llm.corpus import column, clean_text, expand_struct
from nextclose.operators.columns import project, summarize
from nextclose.session import ship_package
from nextclose.sources import storage

STEM_LENGTH = 5
_SENTENCE_ENDS = batches.byte_lookup_table(b".!?")
_SEPARATORS = batches.WHITESPACE | batches.byte_lookup_table(
    string.punctuation.encode()
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_COUNT_BATCH_BYTES = 4 << 20
_CONTEXT_DISTANCE = 12
# Maximum prior weight of a feature, large enough to make a sentence toxic on its own.
_DECISIVE = 16
_BAG_SCHEMA = "struct<sentences: long, cues: array<array<int>>>"
_SCORES_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Attributes:
        max_cues: Maximum number of features to select.
        min_odds_ratio: Minimum factor by which a feature must raise a document's odds of toxicity.
        min_evidence: Minimum G statistic for a feature to be selected.
        max_occurrences: Maximum training sample size, counting one per document and one per
            selected feature occurrence. Larger inputs are downsampled by whole document.
        decisive_evidence: G statistic at which a feature's prior weight reaches its maximum,
            enough to make a sentence toxic on its own. Below it, the prior weight grows
            quadratically with the statistic. Weights are initialized to their priors.
        pull: L2 regularization strength toward the prior, relative to one document's log loss.
            Without it, a valid feature is dropped whenever others explain all its documents.
        clean_sentences: Pseudo-count of non-toxic sentences with no selected features, which
            prevents length alone from making a text toxic.
    """

    max_cues: int = 20_000
    min_odds_ratio: float = 3
    min_evidence: float = 6.63
    max_occurrences: int = 2_000_000
    decisive_evidence: float = 45
    pull: float = 0.02
    clean_sentences: int = 1_000_000
    steps: int = 300
    learning_rate: float = 0.3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and a sentence's baseline log odds."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        payload = {
            "cues": self.cues.tolist(),
            "weights": self.weights.tolist(),
            "bias": self.bias,
        }
        storage.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a saved model."""
        payload = storage.read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"{path} is not a saved model")
        return cls(
            np.array(payload["cues"], np.int64),
            np.array(payload["weights"]),
            payload["bias"],
        )


def fit_toxicity(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on texts with a 0/1 label, ignoring all other columns.

    Rows with a null label or no text are skipped. Duplicate (text, label) pairs count once when
    fitting weights. Without toxic rows, the model has no features and scores every text near 0.
    """
    ship_package(labelled.sparkSession)
    is_toxic = (column(label).cast("int") != 0).alias("toxic")
    rows = labelled.select(clean_text(text).alias("text"), is_toxic)
    # Materialize so that any upstream join of texts and labels runs once for all three passes.
    rows = storage.materialize(
        rows.where("toxic IS NOT NULL AND text != ''"), "labelled"
    )
    cues, g_stats = _select_features(rows, config)
    bag = batches.apply_in_batches(
        partial(_featurize_batch, cues=cues), col("text"), _BAG_SCHEMA
    )
    bags = expand_struct(rows, bag).select(
        xxhash64("text").alias("lot"), "toxic", "sentences", "cues"
    )
    sample = _bounded_sample(
        storage.materialize(bags.distinct(), "bags"), config.max_occurrences
    )
    weights, bias = _fit_noisy_or(sample, g_stats, config)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Score each full document and locate its toxic sentences, in one pass without a shuffle.

    Null or empty text has no sentences and scores 0. Rows are scored independently, so duplicate
    rows get identical results and empty input produces empty output.

    Returns:
        The rows with ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending``: the
        start, end (in code points, exclusive) and score of each sentence that reaches the
        threshold. If only the document reaches it, its highest-scoring sentences are returned.
    """
    score_fn = partial(_score_batch, model=model, threshold=threshold)
    scored = expand_struct(
        docs, batches.apply_in_batches(score_fn, clean_text(text), _SCORES_SCHEMA)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _TokenizedBatch(NamedTuple):
    """Sentences, each word's sentence ID and dictionary code, and word and stem hashes per code."""

    sentences: pa.ListArray
    word_sentences: np.ndarray
    word_codes: np.ndarray
    features: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenizedBatch:
    text_bytes = batches.get_utf8_bytes(texts)
    whitespace_idx = np.flatnonzero(text_bytes[1:-1] <= ord(" ")) + 1
    is_end = (text_bytes[whitespace_idx] == ord("\n")) | _SENTENCE_ENDS[
        text_bytes[whitespace_idx - 1]
    ]
    starts_sentence = np.zeros(len(text_bytes) + 2, bool)
    starts_sentence[whitespace_idx[is_end] + 1] = True
    # A terminator at the end of one text must not create a sentence boundary in the next.
    starts_sentence[batches.get_offsets(texts) + 1] = False
    sentences = batches.split_texts(texts, starts_sentence[: len(text_bytes)])

    words = batches.split_words(sentences.values, _SEPARATORS)
    encoded = words.values.dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _OTHER_PUNCTUATION))
    stems = batches.mix64(
        batches.hash_repeated_strings(
            pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)
        )
    )
    features = np.column_stack([batches.hash_repeated_strings(normalized), stems]).view(
        np.int64
    )
    word_sentences = batches.offsets_to_segment_ids(batches.get_offsets(words))
    return _TokenizedBatch(
        sentences, word_sentences, encoded.indices.to_numpy(), features
    )


def _match_features(
    tokens: _TokenizedBatch, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence ID, index into ``cues``) pairs, sorted by sentence."""
    feature_ids = pc.index_in(
        tokens.features.ravel(), value_set=pa.array(cues)
    ).fill_null(-1)
    ids_by_code = feature_ids.to_numpy().reshape(-1, 2)
    word_idx = np.flatnonzero((ids_by_code >= 0).any(axis=1)[tokens.word_codes])
    matches = ids_by_code[tokens.word_codes[word_idx]]
    pairs = np.unique(
        (tokens.word_sentences[word_idx, None] << 32 | matches)[matches >= 0]
    )
    return pairs >> 32, pairs.astype(np.int32)


def _count_features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk in batches.balanced_slices(batch["text"], _COUNT_BATCH_BYTES):
            yield _feature_counts(
                batch["text"][chunk], np.asarray(batch["toxic"][chunk])
            )


def _feature_counts(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
    """Compute each feature's document frequency, toxic document frequency and context bitmap.

    A context is the pair of words at a fixed distance before and after the feature in a toxic
    document, hashed to one of 64 bits. Duplicate texts share a context; independent uses of a
    common phrase do not.
    """
    tokens = _tokenize(texts)
    features, codes = np.unique(tokens.features.ravel(), return_inverse=True)
    word_features = codes.reshape(-1, 2)[tokens.word_codes]
    doc_ids = batches.offsets_to_segment_ids(batches.get_offsets(tokens.sentences))[
        tokens.word_sentences
    ]
    pairs = np.sort(doc_ids[:, None] << 32 | word_features, axis=None)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    feature_ids = pairs.astype(np.int32)
    count = partial(np.bincount, minlength=len(features))

    word_hashes = tokens.features[tokens.word_codes, 0]
    positions = np.arange(len(doc_ids))
    doc_offsets = batches.lengths_to_offsets(np.bincount(doc_ids, minlength=len(texts)))
    left_idx = np.maximum(positions - _CONTEXT_DISTANCE, doc_offsets[doc_ids])
    right_idx = np.minimum(positions + _CONTEXT_DISTANCE, doc_offsets[doc_ids + 1] - 1)
    context_hashes = word_hashes[left_idx] - word_hashes[right_idx]
    contexts = np.zeros(len(features), np.int64)
    toxic_mask = is_toxic[doc_ids]
    np.bitwise_or.at(
        contexts,
        word_features[toxic_mask],
        1 << (context_hashes[toxic_mask, None] & 63),
    )
    counts = {
        "documents": count(feature_ids),
        "toxic": count(feature_ids[is_toxic[pairs >> 32]]),
    }
    return pa.record_batch({"feature": features, **counts, "contexts": contexts})


def _select_features(
    rows: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxicity, and their G statistics.

    The statistic is scaled down if a feature has fewer distinct contexts than toxic documents.
    Otherwise every rare word in a heavily duplicated toxic text would be selected.
    """
    (base_rate,) = rows.select(avg(col("toxic").cast("int"))).first()
    if not base_rate or base_rate == 1:
        return np.empty(0, np.int64), np.empty(0)
    counts = summarize(
        rows.mapInArrow(
            _count_features, "feature long, documents long, toxic long, contexts long"
        ),
        ["feature"],
        documents="sum(documents)",
        rate="sum(toxic) / sum(documents)",
        # Estimate distinct contexts with linear counting; null once all bits are set.
        contexts="-64 * ln(1 - bit_count(bit_or(contexts)) / 64)",
    )
    divergence = f"""rate * ln(rate / {literal(base_rate)})
                     + coalesce((1 - rate) * ln((1 - rate) / {literal(1 - base_rate)}), 0)"""
    min_odds = config.min_odds_ratio * base_rate / (1 - base_rate)
    candidates = project(
        counts.where(col("rate") >= min_odds / (1 + min_odds)),
        "feature",
        evidence=f"2 * least(documents, try_divide(contexts, rate)) * ({divergence})",
    ).where(col("evidence") >= config.min_evidence)
    top_features = candidates.orderBy(desc("evidence"), "feature").limit(
        config.max_cues
    )
    selected = top_features.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _featurize_batch(texts: pa.Array, cues: np.ndarray) -> pa.StructArray:
    """Return each text's sentence count and the feature IDs of every sentence with a match."""
    tokens = _tokenize(texts)
    sentence_ids, feature_ids = _match_features(tokens, cues)
    matched_sentences, counts = np.unique(sentence_ids, return_counts=True)
    offsets = batches.get_offsets(tokens.sentences)
    per_sentence = batches.to_list_array(
        batches.lengths_to_offsets(counts), feature_ids
    )
    per_text = batches.to_list_array(
        np.searchsorted(matched_sentences, offsets), per_sentence
    )
    return batches.to_struct_array(sentences=np.diff(offsets), cues=per_text)


def _bounded_sample(bags: DataFrame, max_occurrences: int) -> pa.Table:
    """Downsample documents by text hash until the sample size is at most ``max_occurrences``."""
    modulus = 1
    while True:
        sample = bags.where(pmod("lot", lit(modulus)) == 0)
        occurrences = sample.select(F.sum(1 + size(flatten("cues")))).first()[0] or 0
        if occurrences <= max_occurrences:
            return sample.toArrow().sort_by(
                [("lot", "ascending"), ("toxic", "ascending")]
            )
        modulus *= -(-occurrences // max_occurrences)


def _fit_noisy_or(
    bags: pa.Table, g_stats: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise document-level log loss plus the prior penalties using projected Adam.

    With ``hazard`` the sum of ``softplus(logit)`` over a document's sentences, the noisy-or is
    ``1 - exp(-hazard)``. Sentences with no matched features all have the bias as their logit, so
    only their count is needed.
    """
    sentences = bags["cues"].combine_chunks()
    doc_ids = batches.offsets_to_segment_ids(batches.get_offsets(sentences))
    sentence_ids = batches.offsets_to_segment_ids(
        batches.get_offsets(sentences.flatten())
    )
    feature_ids = sentences.flatten().flatten().to_numpy()
    is_toxic = bags["toxic"].to_numpy()
    n_unmatched = bags["sentences"].to_numpy() - np.diff(batches.get_offsets(sentences))

    n_features = len(g_stats)
    prior = _DECISIVE * np.minimum(g_stats / config.decisive_evidence, 1) ** 2
    # The parameter vector holds the weights followed by the bias.
    lower = np.append(np.zeros(n_features), -20)
    upper = np.append(np.full(n_features, np.inf), -3)
    params = np.append(prior, -10.0)
    moment1 = np.zeros(n_features + 1)
    moment2 = np.zeros(n_features + 1)
    for step in range(1, config.steps + 1):
        logits = params[-1] + np.bincount(
            sentence_ids, params[feature_ids], len(doc_ids)
        )
        hazard = np.bincount(
            doc_ids, _softplus(logits), len(is_toxic)
        ) + n_unmatched * _softplus(params[-1])
        d_hazard = np.where(is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1)
        d_logits = d_hazard[doc_ids] * _sigmoid(logits)
        gradient = np.append(
            np.bincount(feature_ids, d_logits[sentence_ids], n_features)
            + config.pull * (params[:-1] - prior),
            d_logits.sum()
            + (d_hazard @ n_unmatched + config.clean_sentences) * _sigmoid(params[-1]),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        step_size = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        params = np.clip(
            params - step_size * moment1 / (np.sqrt(moment2) + 1e-9), lower, upper
        )
    return params[:-1], float(params[-1])


def _score_batch(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    tokens = _tokenize(texts)
    offsets = batches.get_offsets(tokens.sentences)
    doc_ids = batches.offsets_to_segment_ids(offsets)
    sentence_ids, feature_ids = _match_features(tokens, model.cues)
    logits = model.bias + np.bincount(
        sentence_ids, model.weights[feature_ids], len(doc_ids)
    )
    scores = -np.expm1(
        -np.bincount(doc_ids, _softplus(logits), len(texts)).astype(float)
    )

    probs = _sigmoid(logits)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, doc_ids, probs)
    cutoffs = np.where(scores >= threshold, np.minimum(max_probs, threshold), np.inf)
    flagged = np.flatnonzero(probs >= cutoffs[doc_ids])
    char_offsets = batches.lengths_to_offsets(
        pc.utf8_length(tokens.sentences.values).to_numpy()
    )
    doc_starts = char_offsets[offsets[doc_ids[flagged]]]
    spans = batches.to_struct_array(
        start=char_offsets[flagged] - doc_starts,
        end=char_offsets[flagged + 1] - doc_starts,
        score=probs[flagged],
    )
    offending = batches.to_list_array(np.searchsorted(flagged, offsets), spans)
    return batches.to_struct_array(score=scores, offending=offending)


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
