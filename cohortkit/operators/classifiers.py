"""Binary classifiers on preprocessed features, trained with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from threading import Lock

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.preprocessing import VECTOR, Preprocessor
from cohortkit.operators.tabulation import literal_array
from cohortkit.runtime import cached

# Training makes many short passes, so overhead dominates for tasks with fewer rows than this.
MIN_ROWS_PER_TASK = 20_000
# Tighter than MLlib's default, so that the coefficients of rare categories also converge.
TOLERANCE = 1e-7
# PCA output is dense, so a model with more inputs than this is fitted on the sparse vectors.
MAX_ROTATED_INPUTS = 200

_WEIGHT = "_weight"

# MLlib's Java LAPACK computes machine precision on first use and stores it in shared variables.
# Concurrent decompositions can race and corrupt it for the rest of the application.
_pca_lock = Lock()


def _prepare_training_data(
    rows: DataFrame, preprocessor: Preprocessor, label_col: str, weight: str = "1"
) -> tuple[DataFrame, float]:
    """Return the feature vectors with their labels and sample weights, and the total weight."""
    agg_exprs = (
        f"count_if({label_col} = 0)",
        f"count_if({label_col} = 1)",
        f"sum({weight})",
    )
    negatives, positives, total_weight = rows.selectExpr(*agg_exprs).first()
    if not negatives or not positives:
        raise ValueError(
            f"Training needs both values of {label_col}, "
            f"but there are {negatives} rows with 0 and {positives} with 1"
        )
    vectors_df = preprocessor.with_vector(rows).selectExpr(
        VECTOR, label_col, f"{weight} AS {_WEIGHT}"
    )
    return (
        vectors_df.coalesce(ceil((negatives + positives) / MIN_ROWS_PER_TASK)),
        total_weight,
    )


def _fit(
    estimator: LogisticRegression, vectors_df: DataFrame
) -> tuple[np.ndarray, float]:
    model = estimator.fit(vectors_df)
    return model.coefficients.toArray(), model.intercept


class _PcaRotation:
    """A PCA rotation that decorrelates the training inputs.

    Rotation changes neither the loss nor the L2 penalty, so the optimum is the same, but the
    optimizer converges in about a quarter of the passes over the data. Only zero-variance
    components are dropped; their optimal coefficient is zero.
    """

    def __init__(self, vectors_df: DataFrame, num_inputs: int):
        with _pca_lock:
            pca_model = PCA(k=num_inputs, inputCol=VECTOR, outputCol="_axes").fit(
                vectors_df
            )
        variance_ratios = pca_model.explainedVariance.toArray()
        self._kept = np.flatnonzero(variance_ratios > 1e-14).tolist()
        self._least_share = min(variance_ratios[self._kept], default=0.0)
        self._analysis = pca_model
        self._vectors = vectors_df

    def suit(self, reg_param: float) -> bool:
        """Return False if the penalty far exceeds a component's variance, slowing convergence."""
        return reg_param < 100 * self._least_share

    def fit(self, estimator: LogisticRegression) -> tuple[np.ndarray, float]:
        """Fit on the rotated inputs and return original-space coefficients and the intercept."""
        slicer = VectorSlicer(inputCol="_axes", outputCol=VECTOR, indices=self._kept)
        rotated_df = slicer.transform(
            self._analysis.transform(self._vectors).drop(VECTOR)
        )
        weights, intercept = _fit(estimator, rotated_df)
        return self._analysis.pc.toArray()[:, self._kept] @ weights, intercept


def _fit_pca_rotation(vectors_df: DataFrame, num_inputs: int) -> _PcaRotation | None:
    """Fit a PCA rotation, or return ``None`` if there are too many inputs or it does not converge.

    One-hot encoding makes the covariance matrix singular, so its decomposition may not converge.
    """
    try:
        return (
            _PcaRotation(vectors_df, num_inputs)
            if num_inputs <= MAX_ROTATED_INPUTS
            else None
        )
    except Py4JJavaError as error:
        if "NotConvergedException" in error.java_exception.toString():
            return None
        raise


def _center_coefficients(
    weights: np.ndarray, intercept: float, preprocessor: Preprocessor
) -> tuple[list[float], float]:
    """Center each feature's one-hot coefficients and add their mean to the intercept.

    This leaves training scores unchanged and reduces the L2 penalty, which is minimal at mean
    zero. On large datasets the penalty gradient is too small for the optimizer to get there.
    """
    weights = weights.copy()
    for encoding in preprocessor.encodings:
        slots = slice(encoding.first_slot, encoding.first_slot + encoding.size)
        mean_weight = float(weights[slots].mean())
        weights[slots] -= mean_weight
        intercept += mean_weight
    return weights.tolist(), intercept


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression bundled with its preprocessor, so that it can score raw features."""

    inputs: Preprocessor
    coefficients: list[float]
    intercept: float
    training_rows: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        preprocessor: Preprocessor,
        label_col: str,
        c_values: Sequence[float],
        tolerance: float = TOLERANCE,
        weight: str = "1",
    ) -> list[LogisticModel]:
        """Fit one model per C, minimizing ``C * sum(log_loss) + sum(coefficients ** 2) / 2``.

        ``rows`` should be materialized. Raises ``ValueError`` if either class is missing.
        ``weight`` is a SQL expression for the sample weight.
        """
        vectors_df, total_weight = _prepare_training_data(
            rows, preprocessor, label_col, weight
        )
        estimator = LogisticRegression(
            featuresCol=VECTOR,
            labelCol=label_col,
            standardization=False,
            maxIter=1000,
            tol=tolerance,
        ).setWeightCol(_WEIGHT)
        num_inputs, models = preprocessor.width, []
        with cached(vectors_df):
            rotation = _fit_pca_rotation(vectors_df, num_inputs)
            for reg_param in (1 / (c * total_weight) for c in c_values):
                estimator.setRegParam(reg_param)
                use_rotation = rotation is not None and rotation.suit(reg_param)
                weights, intercept = (
                    rotation.fit(estimator)
                    if use_rotation
                    else _fit(estimator, vectors_df)
                )
                models.append(
                    cls(
                        preprocessor,
                        *_center_coefficients(weights, intercept, preprocessor),
                        round(total_weight),
                    )
                )
        return models

    def probability(self) -> Column:
        """Return the probability of label 1. Requires the columns from ``inputs.with_slots``."""
        terms = [f"{self.intercept!r}D"] + [
            f"{weight!r}D * ({scaling.standardized()})"
            for scaling, weight in zip(
                self.inputs.scalings, self.coefficients, strict=False
            )
        ]
        margin = F.expr(" + ".join(terms))
        for encoding in self.inputs.encodings:
            margin += F.coalesce(self._coefficient_at(encoding.slot), F.lit(0.0))
        return 1 / (1 + F.exp(-margin))

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability of label 1. Identical features give bitwise-identical scores."""
        return self.inputs.with_slots(rows).select(
            *rows.columns, self.probability().alias(name)
        )

    def named_coefficients(self) -> DataFrame:
        """Return each ``input_name`` with its ``coefficient``, excluding the intercept."""
        coefficient = self._coefficient_at("slot").alias("coefficient")
        return self.inputs.input_names().select("input_name", coefficient)

    def _coefficient_at(self, slot: str) -> Column:
        return F.get(literal_array(self.coefficients, "double"), slot)


def score_with_random_forest(
    train_df: DataFrame,
    rows: DataFrame,
    preprocessor: Preprocessor,
    label_col: str,
    name: str,
    seed: int,
) -> DataFrame:
    """Train a random forest on ``train_df`` and add its probability of label 1 to ``rows``.

    A random forest trains all trees together, with one pass over the data per level, whereas
    boosting would need that many passes for every tree.
    """
    vectors_df, _ = _prepare_training_data(train_df, preprocessor, label_col)
    model = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label_col,
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=20,
        featureSubsetStrategy="onethird",
        seed=seed,
    ).fit(vectors_df)
    scored_df = model.transform(preprocessor.with_vector(rows))
    return scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias(name)
    )
