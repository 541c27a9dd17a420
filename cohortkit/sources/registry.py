"""A registry of numbered activation model versions, one of which is current.

Each version is a folder containing the model, its training keys and a metadata file. The metadata
is written last, and folders without it are ignored. The current version is the latest one marked
as promoted, so an interrupted job cannot leave an incomplete model in use.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources import files
from cohortkit.sources.models import ModelArtifact


@dataclass(frozen=True)
class Version:
    """Metadata for a model version.

    Attributes:
        data_digest: Fingerprint of the labelled rows, their features and the settings.
        rival: The champion version at training time. Both models were evaluated on
            ``holdout_rows`` that neither was trained on, giving ``roc_auc`` and ``rival_roc_auc``.
    """

    number: int
    data_digest: str
    training_rows: int
    promoted: bool
    rival: int | None = None
    holdout_rows: int = 0
    roc_auc: float | None = None
    rival_roc_auc: float | None = None


@dataclass(frozen=True)
class ModelRegistry:
    """Model versions stored under a root folder. Committed versions are immutable."""

    spark: SparkSession
    root: str

    def folder(self, number: int) -> str:
        """Return the path of a version's folder."""
        return files.child(self.root, f"version-{number}")

    def versions(self) -> list[Version]:
        """List all committed versions in order, starting from 1."""
        records = (
            files.read_text(self.spark, self._record_file(number))
            for number in count(1)
        )
        return [Version(**json.loads(record)) for record in takewhile(bool, records)]

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        for version in reversed(self.versions()):
            if version.promoted if number is None else version.number == number:
                return version
        raise FileNotFoundError(f"{self.root} has no model version {number or 'yet'}")

    def load(self, number: int, settings: Settings = DEFAULTS) -> ModelArtifact:
        """Load a version's model artifact."""
        return ModelArtifact.load(self.spark, self.folder(number), settings)

    def training_keys(self, number: int) -> DataFrame:
        """Read the keys of the rows that a version was trained on."""
        return self.spark.read.parquet(self._keys_folder(number))

    def stage(self, artifact: ModelArtifact, training_keys: DataFrame) -> int:
        """Save a model under the next version number, uncommitted until ``record`` is called."""
        number = len(self.versions()) + 1
        artifact.save(self.spark, self.folder(number))
        training_keys.write.parquet(self._keys_folder(number), mode="overwrite")
        return number

    def record(self, version: Version) -> Version:
        """Commit a staged version, making it current if it is promoted."""
        metadata_json = json.dumps(asdict(version), indent=2)
        files.write_text(self.spark, self._record_file(version.number), metadata_json)
        return version

    def _record_file(self, number: int) -> str:
        return files.child(self.folder(number), "version.json")

    def _keys_folder(self, number: int) -> str:
        return files.child(self.folder(number), "training_keys")
