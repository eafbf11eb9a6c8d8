"""Test learning sentence-level toxicity from document labels. The insults are made-up words."""

import math
import random
from dataclasses import replace

import pytest

from nextclose.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    assert_passes_through,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df

INSULTS = ["zorblat", "quibnix", "frumpox"]


def labelled_rows(doc_ids):
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        sentence = f"Ka {rng.choice(INSULTS)} lo! " if doc_id % 5 == 0 else "Ka lo! "
        prefix, suffix = (
            prose(f"{doc_id} {side}", rng.randint(5, 150)) for side in "ab"
        )
        yield doc_id, f"{prefix}. {sentence}{suffix}", int(doc_id % 5 == 0), sentence


def labelled(spark, doc_ids):
    schema = "doc_id BIGINT, text STRING, toxic INT, planted STRING"
    return make_df(spark, schema, list(labelled_rows(doc_ids))).repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(labelled(spark, range(400)))


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    for row in score_toxicity(labelled(spark, range(400, 600)), model).collect():
        assert row.predicted == row.toxic
        toxic_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert toxic_sentences == [row.planted] * row.toxic


def score_texts(spark, texts, model):
    return [
        row.score
        for row in sorted(score_toxicity(documents(spark, texts), model).collect())
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    low_confidence_model = replace(model, weights=0.6 * model.weights)
    single_score, repeated_score = score_texts(
        spark, ["zorblat", "“ZORBLAT”. zorblat"], low_confidence_model
    )
    assert 0.01 < single_score < 0.99 and math.isclose(
        1 - repeated_score, (1 - single_score) ** 2
    )


def test_long_documents_are_classified_correctly(spark, model):
    long_text = prose(9, 100_000)
    clean_score, toxic_score = score_texts(
        spark, [long_text, long_text + " zorblat"], model
    )
    assert clean_score < 0.5 < toxic_score


def test_model_is_independent_of_partitioning_and_round_trips(spark, model, tmp_path):
    fit_toxicity(labelled(spark, range(400)).coalesce(1)).save(
        spark, str(tmp_path / "model.json")
    )
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert loaded.cues.tolist() == model.cues.tolist()
    assert [*loaded.weights, loaded.bias] == [*model.weights, model.bias]


def test_model_trained_on_capped_sample_is_accurate(spark):
    model = fit_toxicity(
        labelled(spark, range(400)), TrainingConfig(max_occurrences=600)
    )
    scored_df = score_toxicity(labelled(spark, range(400, 600)), model)
    assert scored_df.where("predicted != toxic").count() <= 2


def test_scoring_and_training_handle_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark)
    scored_df = score_toxicity(docs, model)
    assert_passes_through(scored_df, docs, ["score"])
    for row in scored_df.collect():
        assert (row.score > 0) == bool(row.text) and row.predicted == 0
    assert score_toxicity(docs.limit(0), model).count() == 0

    for train_df in (docs.limit(0), docs):
        trivial_model = fit_toxicity(
            train_df.selectExpr("*", "if(doc_id > 3, 0, NULL) AS toxic")
        )
        assert score_toxicity(docs, trivial_model).where("score > 0.01").count() == 0
