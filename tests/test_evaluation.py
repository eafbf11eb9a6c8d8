"""Test evaluation metrics and rankings against small hand-computed examples."""

import math

from nextclose.operators import evaluation
from tests.support import close, make_df, collect_tuples


def calls(spark, directions, probabilities):
    scored_df = make_df(
        spark, "direction INT, up_probability DOUBLE", zip(directions, probabilities)
    )
    return evaluation.with_correctness_flag(scored_df)


def test_r2_can_be_negative_and_is_zero_or_one_for_constant_actuals(spark):
    rows = [
        (0, 1, 3),
        (0, 2, 2),
        (0, 3, 1),
        (1, 0.1, 0.1),
        (1, 0.1, 0.1),
        (2, 5, 6),
        (2, 9, None),
    ]
    scored_df = make_df(
        spark, "run INT, actual_return DOUBLE, predicted_return DOUBLE", rows
    )
    expected = [(0, 3, math.sqrt(8 / 3), -3), (1, 2, 0, 1), (2, 1, 1, 0)]
    assert close(
        collect_tuples(evaluation.regression_scores(scored_df, ["run"]), "run"),
        expected,
    )


def test_metrics_when_all_predictions_are_positive(spark):
    scored_df = calls(spark, [0, 1, 1, 1], [0.9] * 4)
    report = evaluation.classification_report(scored_df).select("f1", "support")
    assert close(collect_tuples(report), [(0, 1), (6 / 7, 3), (3 / 7, 4), (9 / 14, 4)])
    assert [
        row.row_count for row in evaluation.confusion_matrix(scored_df).collect()
    ] == [0, 1, 0, 3]
    scores = evaluation.direction_scores(scored_df).first()
    assert (scores.accuracy, scores.precision, scores.recall) == (0.75, 0.75, 1)
    assert evaluation.filter_by_outcome(scored_df, correct=True).count() == 3
    assert evaluation.filter_by_outcome(scored_df, correct=False).count() == 1


def test_log_loss_is_finite_for_fully_confident_wrong_prediction(spark):
    typical_scores = evaluation.direction_scores(
        calls(spark, [1, 0], [0.8, 0.4])
    ).first()
    assert close(typical_scores.log_loss, -math.log(0.8 * 0.6) / 2)
    clipped_scores = evaluation.direction_scores(calls(spark, [1], [0.0])).first()
    assert close(clipped_scores.log_loss, -math.log(1e-15))


def test_last_histogram_bin_includes_upper_edge(spark):
    bins = evaluation.confidence_histogram(
        calls(spark, [1, 1, 1], [0.25, 0.51, 0.75])
    ).collect()
    counts = {row.bin_no: (row.correct_count, row.wrong_count) for row in bins}
    assert counts == dict.fromkeys(range(1, 21), (0, 0)) | {
        1: (0, 1),
        11: (1, 0),
        20: (1, 0),
    }


def test_best_f1_threshold_can_be_below_one_half(spark):
    scored_df = calls(spark, [0, 1, 1, 1], [0.1, 0.3, 0.5, 0.9])
    assert collect_tuples(evaluation.find_best_f1_threshold(scored_df)) == [
        (0.3, 1.0, 0.5)
    ]
