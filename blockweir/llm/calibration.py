"""Probability calibration for raw model scores."""

import numpy as np

_NEWTON_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the scores with smoothed targets and return its slope and intercept."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])
