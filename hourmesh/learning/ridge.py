"""Ridge regression from sums of products, which Spark can aggregate over any number of samples."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np

# L2 penalty on each weight, as a fraction of its predictor's sum of squares.
SHRINKAGE = 0.05


@dataclass(frozen=True)
class Moments:
    """Sample count and cross-product matrix of the predictors and target (last row and column)."""

    n_cases: int
    products: np.ndarray

    @classmethod
    def from_triangle(cls, n_cases: int, sums: Sequence[float]) -> Moments:
        """Build moments from the upper triangle of the matrix in row-major order."""
        size = math.isqrt(2 * len(sums))
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = sums
        return cls(n_cases, upper + np.triu(upper, 1).T)

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n_cases + other.n_cases, self.products + other.products)

    def __sub__(self, part: Moments) -> Moments:
        return Moments(self.n_cases - part.n_cases, self.products - part.products)

    def weights(self) -> np.ndarray:
        gram = self.products[:-1, :-1]
        return np.linalg.lstsq(
            gram + SHRINKAGE * np.diag(np.diag(gram)), self.products[:-1, -1]
        )[0]

    def rmse(self, weights: np.ndarray) -> float:
        """Return the root mean squared error of `weights` on these samples."""
        residual = np.append(weights, -1)
        return math.sqrt(max(residual @ self.products @ residual, 0) / self.n_cases)


class FitResult(NamedTuple):
    weights: list[float]
    n_cases: int
    backtest_rmse: float | None = None
    baseline_rmse: float | None = None
    trust: float | None = None


def fit_with_backtest(folds: Sequence[Moments]) -> FitResult:
    """Fit weights on all folds and cross-validate by holding out each fold in turn.

    The baseline predicts zero. `trust` is the scale factor to apply to the weights: the optimum on
    the held-out folds minus twice its standard error across folds, clipped to [0, 1]. It is 0 if
    the backtest shows no clear improvement, and None if there is only one fold.
    """
    total = reduce(add, folds)
    weights = total.weights()
    if len(folds) < 2:
        return FitResult(weights.tolist(), total.n_cases)
    cv_weights = [(total - fold).weights() for fold in folds]
    cross_products = np.array(
        [w @ fold.products[:-1, -1] for w, fold in zip(cv_weights, folds)]
    )
    pred_squares = np.array(
        [w @ fold.products[:-1, :-1] @ w for w, fold in zip(cv_weights, folds)]
    )
    sse = sum(fold.n_cases * fold.rmse(w) ** 2 for w, fold in zip(cv_weights, folds))
    trust = 0.0
    if pred_squares.sum() > 0:
        scale = cross_products.sum() / pred_squares.sum()
        std_error = (
            (cross_products - scale * pred_squares).std(ddof=1)
            * math.sqrt(len(folds))
            / pred_squares.sum()
        )
        trust = float(np.clip(scale - 2 * std_error, 0, 1))
    rmse_scores = math.sqrt(sse / total.n_cases), total.rmse(np.zeros_like(weights))
    return FitResult(weights.tolist(), total.n_cases, *rmse_scores, trust)
