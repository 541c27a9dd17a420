"""Retrain the activation model on new labels, and promote it only if holdout AUC improves."""

import json
import logging
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.jobs.targeting import Publication, run_scoring
from cohortkit.operators.evaluation import roc_auc
from cohortkit.operators.tabulation import literal_table
from cohortkit.plans import features, populations
from cohortkit.plans.modeling import fit_model
from cohortkit.plans.populations import ROW_KEY
from cohortkit.plans.validation import Holdout
from cohortkit.runtime import concurrently, materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.models import MODEL_SETTINGS, ModelArtifact
from cohortkit.sources.registry import ModelRegistry, Version
from cohortkit.sources.silver import read_silver

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    "version": "int",
    "training_rows": "bigint",
    "holdout_rows": "bigint",
    "roc_auc": "double",
    "is_current": "boolean",
}


def run_training(
    spark: SparkSession,
    silver_root: str,
    registry_root: str,
    settings: Settings = DEFAULTS,
    always_compare: bool = False,
) -> DataFrame:
    """Train and register a model version from Silver; return the champion/challenger comparison.

    The first version is trained on all labelled rows and promoted immediately. Later versions hold
    out a fraction of the rows the champion was not trained on, and are promoted only if their
    holdout AUC is strictly higher. Training is skipped if a version with the same data digest
    exists; with ``always_compare``, that version must also have been compared with a champion.
    """
    registry = ModelRegistry(spark, registry_root)
    silver = read_silver(spark, silver_root)
    features_df = features.feature_table(
        silver, populations.training_rows(silver, settings), settings
    )
    digest = _data_digest(features_df, settings)
    versions = registry.versions()
    matching_versions = [
        v
        for v in versions
        if v.data_digest == digest and (v.rival or not always_compare)
    ]
    if matching_versions:
        version = matching_versions[-1]
        log.info(
            "Version %d was made from the same data; nothing is trained", version.number
        )
    elif versions:
        version = _train_challenger(registry, features_df, digest, settings)
    else:
        version_number, train_count = _train(registry, features_df, settings)
        version = registry.record(
            Version(version_number, digest, train_count, promoted=True)
        )
    return _build_comparison_report(registry, version)


def run_registry_scoring(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    registry_root: str,
    version: int | None = None,
    settings: Settings = DEFAULTS,
) -> Publication:
    """Publish the ranking using the current or specified model version, without training."""
    registry = ModelRegistry(spark, registry_root)
    model_root = registry.folder(registry.version(version).number)
    return run_scoring(spark, silver_root, gold_root, model_root, settings)


def _data_digest(df: DataFrame, settings: Settings) -> str:
    checksum = df.select(
        F.count("*"), F.sum(F.expr("cast(xxhash64(*) AS decimal(38))"))
    ).first()
    model_settings = [getattr(settings, name) for name in MODEL_SETTINGS]
    return sha256(
        json.dumps([*map(str, checksum), *model_settings]).encode()
    ).hexdigest()


def _train(
    registry: ModelRegistry, train_df: DataFrame, settings: Settings
) -> tuple[int, int]:
    model = fit_model(train_df)
    version_number = registry.stage(
        ModelArtifact(model, settings), train_df.select(*ROW_KEY)
    )
    return version_number, model.training_rows


def _train_challenger(
    registry: ModelRegistry, features_df: DataFrame, digest: str, settings: Settings
) -> Version:
    champion = registry.version().number
    if registry.load(champion, settings).settings != settings:
        raise ValueError(
            f"Version {champion} has other windows; they need a registry of their own"
        )
    seen_keys_df = registry.training_keys(champion).withColumn("is_seen", F.lit(True))
    flagged_df = materialize(features_df.join(seen_keys_df, list(ROW_KEY), "left"))
    holdout = Holdout.of(flagged_df.filter("is_seen IS NULL"), settings)
    train_df = flagged_df.filter("is_seen").unionByName(
        holdout.fit_rows.select(flagged_df.columns)
    )
    challenger, train_count = _train(registry, train_df, settings)

    def evaluate_version(version_number: int) -> tuple:
        scored_df = registry.load(version_number).model.score(
            holdout.test_rows, "score"
        )
        metrics = roc_auc(scored_df, "score", "target").first()
        return metrics.positives + metrics.negatives, metrics.roc_auc

    results = concurrently(
        registry.spark,
        [partial(evaluate_version, challenger), partial(evaluate_version, champion)],
    )
    (holdout_count, challenger_auc), (_, champion_auc) = results
    should_promote = challenger_auc is not None and challenger_auc > champion_auc
    version = Version(
        challenger,
        digest,
        train_count,
        should_promote,
        champion,
        holdout_count,
        challenger_auc,
        champion_auc,
    )
    return registry.record(version)


def _build_comparison_report(registry: ModelRegistry, version: Version) -> DataFrame:
    auc_scores = [(version, version.roc_auc)]
    if version.rival:
        auc_scores.insert(0, (registry.version(version.rival), version.rival_roc_auc))
    current_version = registry.version()
    report_rows = [
        (v.number, v.training_rows, version.holdout_rows, auc, v == current_version)
        for v, auc in auc_scores
    ]
    return literal_table(registry.spark, report_rows, _REPORT_SCHEMA)
