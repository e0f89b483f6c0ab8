"""Naive reference implementations used to verify the library's results."""

import csv
import re

import numpy as np


def poly31(text: str | None) -> int:
    value = 0
    for byte in (text or "").encode():
        value = (31 * value + (byte - 256 if byte > 127 else byte)) % 2**32
    return value - 2**32 if value >= 2**31 else value


def fnv1a64(text: str | None) -> int | None:
    if text is None:
        return None
    value = 14695981039346656037
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 % 2**64
    return value - 2**64 if value >= 2**63 else value


def parse_line(text: str) -> list[str | None] | None:
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    if not re.fullmatch(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)+', text + ","):
        return None
    return [field or None for field in next(csv.reader([text]))]


def objective(
    inputs: np.ndarray, labels: np.ndarray, params: np.ndarray, reg_param: float
) -> float:
    """Return the mean log loss plus the L2 penalty. The last parameter is the intercept."""
    z = inputs @ params[:-1] + params[-1]
    penalty = reg_param / 2 * np.sum((params[:-1] * inputs.std(axis=0, ddof=1)) ** 2)
    return np.mean(np.logaddexp(0, z) - labels * z) + penalty


def fit_coefficients(
    inputs: np.ndarray, labels: np.ndarray, reg_param: float = 0.01
) -> np.ndarray:
    """Fit the parameters that minimise :func:`objective`, using damped Newton steps of size 0.5."""
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0, ddof=1)
    design = np.column_stack([(inputs - mean) / std, np.ones(len(inputs))])
    penalty = np.diag([reg_param] * inputs.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-10
    coefficients = weights[:-1] / std
    return np.append(coefficients, weights[-1] - coefficients @ mean)


def predict_probabilities(inputs: np.ndarray, params: np.ndarray) -> np.ndarray:
    return _sigmoid((inputs * params[:-1]).sum(axis=1) + params[-1])


def auroc(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = scores[labels == 0]
    concordance = [
        np.mean(negatives < s) + np.mean(negatives == s) / 2
        for s in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def aupr(labels: np.ndarray, scores: np.ndarray) -> float:
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall = [0.0] + [selected.sum() / labels.sum() for selected in labels_by_threshold]
    precision = [
        selected.mean() for selected in labels_by_threshold[:1] + labels_by_threshold
    ]
    return trapezoid_area(recall, precision)


def rmse(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(np.sqrt(np.mean(((scores > 0.5) - labels) ** 2)))


def trapezoid_area(x, y) -> float:
    """Compute the area under a curve using the trapezoidal rule."""
    return float(np.sum(np.diff(x) * (np.array(y[1:]) + np.array(y[:-1])) / 2))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))
