"""Train the activation model and publish the ranking of candidates."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.classifiers import LogisticModel
from cohortkit.plans import features, modeling, populations, targeting
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources import gold
from cohortkit.sources.models import ModelArtifact, model_file
from cohortkit.sources.silver import read_silver

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Row counts and output paths of a targeting or scoring run."""

    training_rows: int
    scored_candidates: int
    parquet_folder: str
    csv_folder: str
    model_file: str


def _publish(
    model: LogisticModel,
    features_df: DataFrame,
    gold_root: str,
    model_root: str,
    *extra_writers: Callable
) -> Publication:
    ranking = targeting.ranking(targeting.score_candidates(model, features_df))
    gold.publish_ranking(ranking, gold_root, *extra_writers)
    publication = Publication(
        model.training_rows,
        ranking.count(),
        gold.parquet_folder(gold_root),
        gold.csv_folder(gold_root),
        model_file(model_root),
    )
    log.info("%s", publication)
    return publication


def run_targeting(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    model_root: str,
    settings: Settings = DEFAULTS,
) -> Publication:
    """Train on all past recipients, save the model, and publish the candidate ranking.

    ``settings`` provides the snapshot and the lookback and label windows. A rerun overwrites the
    model and both copies of the ranking; a ranking is never served with another run's model.
    """
    silver = read_silver(spark, silver_root)
    features_df = features.feature_table(
        silver, populations.model_rows(silver, settings), settings
    )
    model = modeling.fit_model(modeling.filter_training_rows(features_df))
    save_model = partial(ModelArtifact(model, settings).save, spark, model_root)
    return _publish(model, features_df, gold_root, model_root, save_model)


def run_scoring(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    model_root: str,
    settings: Settings = DEFAULTS,
) -> Publication:
    """Publish the ranking for ``settings.snapshot`` using a saved model, without retraining."""
    artifact = ModelArtifact.load(spark, model_root, settings)
    silver = read_silver(spark, silver_root)
    candidates = populations.candidates(silver, [settings.snapshot])
    features_df = features.all_features(silver, candidates, artifact.settings)
    return _publish(artifact.model, features_df, gold_root, model_root)
