"""Sparse linear models trained row by row: follow the regularised leader with elastic net."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights for ``features`` inputs and ``outputs`` scores, most of them exactly zero.

    Each weight has its own learning rate, which falls with the gradients it has seen. ``l1`` keeps a
    weight at zero until its gradients agree enough; ``l2`` shrinks the others.
    """

    def __init__(self, features: int, outputs: int, rate: float = 0.5, l1: float = 0.05, l2: float = 0.001):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        lead = self.lead[rows]
        scale = (1 + np.sqrt(self.squares[rows])) / self.rate + self.l2
        return -np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0) / scale

    def update(self, rows: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Learn from one example whose features are ``rows``, each at most once."""
        old = self.squares[rows]
        new = old + gradient**2
        self.lead[rows] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.rate * weights
        self.squares[rows] = new
