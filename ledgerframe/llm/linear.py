"""Linear text classifiers: hashed n-grams, dual coordinate descent, calibration."""

from __future__ import annotations

import numpy as np


def hinge_dual_descent(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 1.0,
                       rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear model with hinge loss, fitted on its dual one row at a time.

    A row is given by its columns; their values are `scale` of the column, over the root of
    the row's length, and are worked out when needed. Labels are -1 or 1.
    Each step solves exactly for the row's own multiplier, between 0 and `cost`.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(labels))
    norms = np.array([np.square(scale[own] / np.sqrt(max(len(own), 1))).sum() for own in rows])
    random, active = np.random.default_rng(seed), np.flatnonzero(norms > 0)
    for _ in range(rounds):
        largest = 0.0
        for i in random.permutation(active).tolist():
            own = rows[i]
            x = scale[own] / np.sqrt(len(own))
            gradient = labels[i] * weights[own].dot(x) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                largest = max(largest, abs(new - alpha[i]))
                weights[own] += (new - alpha[i]) * labels[i] * x
                alpha[i] = new
        if largest < 1e-3 * cost:
            break
    return weights


def fit_logistic(margins: np.ndarray, labels: np.ndarray, shares: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of label 1, by Newton steps.
    `shares` weigh the rows; two pseudo-observations keep separable data finite."""
    x = np.append(margins, [margins.min() - 1, margins.max() + 1] if len(margins) else [-1, 1])
    y = np.append(labels.astype(float), [0.5, 0.5])
    share = np.append(shares, [1.0, 1.0])
    design, fit = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        hessian = (design * (share * p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.clip(np.linalg.solve(hessian, design.T @ (share * (y - p))), -1, 1)
        fit += step
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])


def probability(margins: np.ndarray, slope: float, shift: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
