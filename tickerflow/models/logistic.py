"""Unpenalised logistic regression that detects when no unique, finite solution exists.

MLlib returns coefficients even for collinear or separable data, where they are meaningless. Newton's method
detects those cases, and with few terms each iteration is a single Spark aggregation of a few sums.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.numbers import varies

_MAX_STEPS = 60
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_CONDITION_NUMBER = 1e12
_LOSS_TOLERANCE = 1e-11


def fit_logistic(
    examples: DataFrame, features: Sequence[str], positives: str, negatives: str
) -> np.ndarray | None:
    """Return the maximum-likelihood intercept and coefficients, or None if there is no unique, finite optimum.

    ``positives`` and ``negatives`` name the columns holding each row's example count per class. ``examples`` is
    scanned once per iteration, so it should be checkpointed.
    """
    stats = examples.agg(
        *(
            F.array(F.avg(name), F.when(varies(F.col(name)), F.stddev_pop(name)))
            for name in features
        )
    ).first()
    means, stddevs = np.array(stats, dtype=float).T
    if not (np.isfinite(stddevs) & (stddevs > 0)).all():
        return None
    terms = [
        F.lit(1.0),
        *(
            (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(features, means, stddevs)
        ),
    ]
    weights = _solve_newton(examples, terms, F.col(positives), F.col(negatives))
    if weights is None:
        return None
    slopes = weights[1:] / stddevs
    return np.concatenate([[weights[0] - slopes @ means], slopes])


def log_odds(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Return the fitted model's linear predictor."""
    intercept, *slopes = coefficients
    return sum(
        (F.col(name) * slope for name, slope in zip(features, slopes)), F.lit(intercept)
    )


def probability(logit: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-logit))


def _solve_newton(
    examples: DataFrame, terms: list[Column], positives: Column, negatives: Column
) -> np.ndarray | None:
    """Minimise the loss by Newton's method with step halving; return None for collinear or separable data.

    On separable data the steps never shrink while the Hessian vanishes, which terminates the search.
    """
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_STEPS):
        loss, neg_gradient, hessian = _compute_loss_and_derivatives(
            examples, terms, positives, negatives, weights + step
        )
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        # An example that is misclassified or on the boundary costs at least log(2), so a lower loss implies separation.
        if loss < np.log(2) or np.linalg.cond(hessian) > _MAX_CONDITION_NUMBER:
            return None
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE * max(1, np.abs(weights).max()):
            return weights + step
    raise ArithmeticError(
        f"logistic regression has neither converged nor diverged after {_MAX_STEPS} steps"
    )


def _compute_loss_and_derivatives(
    examples: DataFrame,
    terms: list[Column],
    positives: Column,
    negatives: Column,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood at ``weights``, its negative gradient and its Hessian."""
    logit = F.col("odds")
    p_pos = probability(logit)
    p_neg = probability(-logit)
    misclassified = F.when(logit > 0, negatives).otherwise(positives)
    loss = (positives + negatives) * F.log1p(
        F.exp(-F.abs(logit))
    ) + misclassified * F.abs(logit)
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        examples.withColumn(
            "odds", sum(term * weight for term, weight in zip(terms, weights))
        )
        .withColumns(
            {
                "residual": positives * p_neg - negatives * p_pos,
                "variance": (positives + negatives) * p_pos * p_neg,
            }
        )
        .agg(
            F.sum(loss).alias("loss"),
            F.array(*(F.sum(F.col("residual") * term) for term in terms)).alias(
                "gradient"
            ),
            F.array(
                *(F.sum(F.col("variance") * terms[i] * terms[j]) for i, j in pairs)
            ).alias("curvature"),
        )
        .first()
    )
    hessian = np.empty((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums.curvature):
        hessian[i, j] = hessian[j, i] = value
    return sums.loss, np.array(sums.gradient), hessian
