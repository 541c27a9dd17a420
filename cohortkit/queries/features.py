"""Labels, populations, point-in-time features and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import features, populations
from cohortkit.plans.populations import ROW_KEY
from cohortkit.queries.delivery import load_silver, model_features
from cohortkit.settings import DEFAULTS, Settings

BACKFILL_SNAPSHOTS = features.month_starts(2025, 10, count=12)


def conversion_label(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each physical card issuance by whether it was activated within the label window."""
    labels = populations.conversion_labels(load_silver(spark, folder), settings)
    return labels.select(*ROW_KEY, "target")


def training_population(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return labelled issuances for customers who already had an account and a virtual card."""
    return populations.training_rows(load_silver(spark, folder), settings).select(
        *ROW_KEY, "target"
    )


def candidate_population(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return next-wave candidates: virtual-only customers who existed at the snapshot."""
    return populations.candidates(
        load_silver(spark, folder), [settings.snapshot]
    ).select(*ROW_KEY)


def eligibility_violations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count label and date-order violations before the populations are filtered."""
    return populations.eligibility_violations(load_silver(spark, folder), settings)


def lookback_features(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute transaction frequency, volume and recency over each reference date's lookback."""
    silver = load_silver(spark, folder)
    rows = populations.model_rows(silver, settings).select(*ROW_KEY, "population")
    return features.with_lookback_features(silver, rows, settings)


def profile_features(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return age, tenure, city and acquisition channel as of each reference date."""
    rows = populations.model_rows(load_silver(spark, folder), settings)
    return features.profile_features(rows).drop("target")


def feature_range_violations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missing or implausible ages and negative tenures in both populations."""
    return features.range_violations(profile_features(spark, folder, settings))


def feature_distributions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each numeric feature's summary statistics for training rows and candidates."""
    silver = load_silver(spark, folder)
    rows = populations.model_rows(silver, settings)
    return features.distributions(features.all_features(silver, rows, settings))


def feature_drift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's population stability index between training rows and candidates."""
    return features.drift(model_features(spark, folder, settings))


def single_feature_auc(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's univariate AUC for predicting activation."""
    silver = load_silver(spark, folder)
    training = features.all_features(
        silver, populations.training_rows(silver, settings), settings
    )
    return features.single_feature_auc(training)


def snapshot_feature_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill candidates and lookback features for twelve monthly snapshots around the pilot."""
    return features.backfill(load_silver(spark, folder), BACKFILL_SNAPSHOTS, settings)
