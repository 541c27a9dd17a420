"""Brute-force reference implementations for checking Spark results that SQL cannot express."""

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd

from cohortkit.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.support import defined

KEY = ["customer_id", "reference_date"]


@cache
def model_table(folder: str) -> pd.DataFrame:
    """Return features, label and split for training and candidate rows from the reference SQL."""
    lookback, profile, split = (
        defined(name, folder).to_pandas()
        for name in ("lookback_features", "profile_features", "stratified_split")
    )
    return (
        lookback.merge(profile)
        .merge(split, how="left")
        .sort_values(KEY, ignore_index=True)
    )


class ExactLogisticRegression:
    """L2-regularized logistic regression, solved to convergence with Newton's method."""

    def __init__(self, train_df: pd.DataFrame, c: float = 1.0):
        numeric_df = train_df[list(NUMERIC_FEATURES)].astype(float)
        self.fill = numeric_df.median().fillna(0)
        imputed_df = numeric_df.fillna(self.fill)
        self.center = imputed_df.mean()
        self.scale = imputed_df.std(ddof=0).replace(0, 1)
        self.modes = {name: min(train_df[name].mode()) for name in CATEGORICAL_FEATURES}
        self.categories = {
            name: sorted(set(train_df[name].dropna())) for name in self.modes
        }
        features_df = self.inputs(train_df)
        self.c = c
        self.x = features_df.to_numpy()
        self.y = train_df["target"].to_numpy(float)
        self.penalized = (features_df.columns != "intercept").astype(float)
        self.coefficients = pd.Series(self._minimize(), features_df.columns)

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        numeric_df = df[list(NUMERIC_FEATURES)].astype(float).fillna(self.fill)
        indicators = {
            f"{name}_{category}": df[name]
            .fillna(self.modes[name])
            .eq(category)
            .astype(float)
            for name, categories in self.categories.items()
            for category in categories
        }
        return ((numeric_df - self.center) / self.scale).assign(
            **indicators, intercept=1.0
        )

    def objective(self, weights: np.ndarray) -> float:
        margin = self.x @ weights
        loss = np.sum(np.logaddexp(0, margin) - self.y * margin)
        return self.c * loss + self.penalized @ weights**2 / 2

    def scores(self, df: pd.DataFrame) -> np.ndarray:
        return _logistic(self.inputs(df).to_numpy() @ self.coefficients.to_numpy())

    def _minimize(self) -> np.ndarray:
        weights = np.zeros(self.x.shape[1])
        for _ in range(50):
            probability = _logistic(self.x @ weights)
            gradient = (
                self.c * self.x.T @ (probability - self.y) + self.penalized * weights
            )
            hessian = self.c * (self.x.T * probability * (1 - probability)) @ self.x
            step = np.linalg.solve(hessian + np.diag(self.penalized), gradient)
            while self.objective(weights - step) > self.objective(weights) * (
                1 + 1e-12
            ):
                step /= 2
            weights -= step
        assert np.abs(gradient).max() < 1e-6
        return weights


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def compute_auc(scores, labels) -> float:
    """Compute ROC AUC with the Mann-Whitney rank-sum formula, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank()[is_positive]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def compute_decile(rank, row_count: int):
    """Return the decile of ``rank`` within the range 1 to ``row_count``."""
    return np.maximum(-(-10 * (rank - 1) // max(row_count - 1, 1)), 1)


def compute_raking_weights(
    targets: list[dict], controls: list[dict], covariates: list[str], passes: int
) -> list[float]:
    """Return weights that rake ``controls`` to the targets' marginal counts for each covariate."""
    weights = [1.0] * len(controls)
    for covariate in covariates * passes:
        target_counts, weighted_counts = (
            Counter(row[covariate] for row in targets),
            Counter(),
        )
        for row, weight in zip(controls, weights, strict=True):
            weighted_counts[row[covariate]] += weight
        weights = [
            weight
            and weight * target_counts[row[covariate]] / weighted_counts[row[covariate]]
            for row, weight in zip(controls, weights, strict=True)
        ]
    return weights
