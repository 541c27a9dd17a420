"""Persist the activation model for scoring, as a JSON file and a category vocabulary table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from cohortkit.operators.classifiers import LogisticModel
from cohortkit.operators.preprocessing import (
    VOCABULARY,
    Encoding,
    Preprocessor,
    Scaling,
)
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources import files

# Saved with the model because the feature and label definitions depend on them.
MODEL_SETTINGS = ("lookback_days", "label_days", "calendar_days")
_FITTED = ("coefficients", "intercept", "training_rows")


def model_file(model_root: str) -> str:
    """Return the path of the model's JSON file."""
    return files.child(model_root, "activation_model.json")


def _categories_folder(model_root: str) -> str:
    return files.child(model_root, "activation_categories")


@dataclass(frozen=True)
class ModelArtifact:
    """A fitted model with its preprocessor and training settings."""

    model: LogisticModel
    settings: Settings = DEFAULTS

    def save(self, spark: SparkSession, model_root: str) -> None:
        """Save the artifact, overwriting any existing one. Loading fails until this completes."""
        model = self.model
        preprocessor = self.model.inputs
        payload = {
            "scalings": list(map(asdict, preprocessor.scalings)),
            "encodings": list(map(asdict, preprocessor.encodings)),
            "fit": {name: getattr(model, name) for name in _FITTED},
            "settings": {name: getattr(self.settings, name) for name in MODEL_SETTINGS},
        }
        files.write_text(spark, model_file(model_root), "")
        preprocessor.vocabulary.write.parquet(
            _categories_folder(model_root), mode="overwrite"
        )
        files.write_text(spark, model_file(model_root), json.dumps(payload, indent=2))

    @classmethod
    def load(
        cls, spark: SparkSession, model_root: str, settings: Settings = DEFAULTS
    ) -> ModelArtifact:
        """Load a saved model. Its time window settings override those in ``settings``."""
        text = files.read_text(spark, model_file(model_root))
        if not text:
            raise FileNotFoundError(f"No saved model at {model_file(model_root)}")
        payload = json.loads(text)
        preprocessor = Preprocessor(
            [Scaling(**scaling) for scaling in payload["scalings"]],
            [Encoding(**encoding) for encoding in payload["encodings"]],
            spark.read.schema(VOCABULARY).parquet(_categories_folder(model_root)),
        )
        model = LogisticModel(preprocessor, **payload["fit"])
        return cls(model, replace(settings, **payload["settings"]))
