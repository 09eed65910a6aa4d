"""The logistic regression baseline fitted with Newton's method in NumPy, as a reference for Spark's fit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from latewatch.ml.features import CATEGORICAL, LABEL, NUMERIC
from tests.comparing import run_query


class ExactBaseline:
    def __init__(self, data_dir: str):
        rows = run_query(
            data_dir, "SELECT * FROM ${complete_exports} WHERE is_training"
        )
        numeric_features = self._numbers(rows)
        self.centres = numeric_features.mean(axis=0)
        self.scales = np.where(
            np.ptp(numeric_features, axis=0) > 0, numeric_features.std(axis=0), 1
        )
        self.levels = sorted(
            {(name, row[name]) for row in rows for name in CATEGORICAL}
        )
        self.terms = [
            "intercept",
            *NUMERIC,
            *(f"{name}={level}" for name, level in self.levels),
        ]
        self.inputs = self._inputs(rows)
        self.labels = np.array([row[LABEL] for row in rows])
        self.weights = len(rows) / (2 * np.bincount(self.labels)[self.labels])

        penalty_mask = np.arange(len(self.terms)) > 0
        self.optimum = np.zeros(len(self.terms))
        for _ in range(25):
            probs = 1 / (1 + np.exp(-self.inputs @ self.optimum))
            gradient = (
                self.inputs.T @ (self.weights * (probs - self.labels))
                + penalty_mask * self.optimum
            )
            hessian = (
                self.inputs.T * (self.weights * probs * (1 - probs))
            ) @ self.inputs + np.diag(penalty_mask)
            self.optimum -= np.linalg.solve(hessian, gradient)

    def objective(self, coefficients: np.ndarray) -> float:
        margins = self.inputs @ coefficients
        losses = np.logaddexp(0, margins) - self.labels * margins
        return self.weights @ losses + coefficients[1:] @ coefficients[1:] / 2

    def probabilities(self, rows: Sequence[Mapping]) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._inputs(rows) @ self.optimum))

    def _inputs(self, rows: Sequence[Mapping]) -> np.ndarray:
        one_hot = [[row[name] == level for name, level in self.levels] for row in rows]
        return np.column_stack(
            [
                np.ones(len(rows)),
                (self._numbers(rows) - self.centres) / self.scales,
                one_hot,
            ]
        )

    @staticmethod
    def _numbers(rows: Sequence[Mapping]) -> np.ndarray:
        return np.array([[row[name] for name in NUMERIC] for row in rows], dtype=float)
