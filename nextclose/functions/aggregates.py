"""Aggregate expressions for metrics and statistics. All support map-side partial aggregation."""

from __future__ import annotations

# Clip probabilities this far from 0 and 1 to keep log loss finite for confident wrong predictions.
_PROBABILITY_EPSILON = "1e-15D"
# A column whose range is below this threshold is treated as constant when computing correlation.
_MIN_SPREAD = "1e-9D"


def rmse(actual: str, predicted: str) -> str:
    """Compute the root mean squared error."""
    return f"sqrt(avg(pow({actual} - {predicted}, 2)))"


def r2(actual: str, predicted: str) -> str:
    """Compute the coefficient of determination (R-squared), which can be negative.

    Constant actuals have zero variance, so the score is 1 if every prediction is exact, else 0.
    """
    score = f"1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"
    all_exact = f"double(bool_and({actual} = {predicted}))"
    return f"if(min({actual}) = max({actual}), {all_exact}, {score})"


def accuracy(actual: str, predicted: str) -> str:
    """Compute classification accuracy over rows where both label and prediction are non-null."""
    return f"avg(int({actual} = {predicted}))"


def log_loss(actual: str, probability: str) -> str:
    """Compute mean binary cross-entropy from a 0/1 label and the probability of class 1."""
    likelihood = f"if({actual} = 1, {probability}, 1 - {probability})"
    clipped = f"least(greatest({likelihood}, {_PROBABILITY_EPSILON}), 1 - {_PROBABILITY_EPSILON})"
    return f"avg(if({actual} IS NULL OR {probability} IS NULL, NULL, -ln({clipped})))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 for a zero denominator, as is standard for precision, recall and F1."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1_from_counts(true_positives: str, predicted_positives: str, support: str) -> str:
    """Compute a class's F1 score from its true positives, predicted positives and support."""
    return safe_divide(
        f"2 * ({true_positives})", f"({predicted_positives}) + ({support})"
    )


def f1(actual: str, predicted: str) -> str:
    """Compute the F1 score for class 1."""
    true_positives = f"count_if({actual} = 1 AND {predicted} = 1)"
    return f1_from_counts(
        true_positives, f"count_if({predicted} = 1)", f"count_if({actual} = 1)"
    )


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation of two non-null columns.

    Returns null for fewer than three rows or a constant column. Spark's built-in ``corr`` raises
    on a constant column in ANSI mode.
    """
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    both_vary = " AND ".join(
        f"max({col}) - min({col}) >= {_MIN_SPREAD}" for col in (x, y)
    )
    return (
        f"if(count(1) >= 3 AND {both_vary}, least(greatest({pearson}, -1D), 1D), NULL)"
    )
