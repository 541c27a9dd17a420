from contextlib import suppress
from functools import partial
from threading import Barrier, BrokenBarrierError
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import PCA

from cohortkit.operators.classifiers import LogisticModel
from cohortkit.operators.preprocessing import Preprocessor, Scaling
from cohortkit.runtime import concurrently


def test_pca_convergence_failure_does_not_change_coefficients(spark, monkeypatch):
    df = spark.range(0, 60, numPartitions=1).selectExpr(
        "id % 5 AS x", "int(id % 10 > 2) AS y"
    )
    preprocessor = Preprocessor([Scaling("x")], [], df.limit(0))
    (pca_model,) = LogisticModel.fit(df, preprocessor, "y", [1.0])
    java_exception = Mock(
        _target_id="o1", toString=lambda: "breeze.linalg.NotConvergedException"
    )
    error = Py4JJavaError("fit", java_exception)
    monkeypatch.setattr(
        "cohortkit.operators.classifiers.PCA.fit", Mock(side_effect=error)
    )
    (fallback_model,) = LogisticModel.fit(df, preprocessor, "y", [1.0])
    assert fallback_model.coefficients == pytest.approx(
        pca_model.coefficients, abs=1e-4
    )


def test_concurrent_model_fits_run_pca_serially(spark, monkeypatch):
    df = spark.range(0, 60, numPartitions=1).selectExpr(
        "id % 5 AS x", "int(id % 10 > 2) AS y"
    )
    preprocessor = Preprocessor([Scaling("x")], [], df.limit(0))
    original_fit = PCA.fit
    barrier = Barrier(2, timeout=5)
    completed_waits = []

    def fit_after_barrier(pca, vectors):
        with suppress(BrokenBarrierError):
            completed_waits.append(barrier.wait())
        return original_fit(pca, vectors)

    monkeypatch.setattr(PCA, "fit", fit_after_barrier)
    fit = partial(LogisticModel.fit, df, preprocessor, "y", [1.0])
    (first,), (second,) = concurrently(spark, [fit, fit])
    assert barrier.broken and not completed_waits
    assert first.coefficients == pytest.approx(second.coefficients)
