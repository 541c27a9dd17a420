"""Shared input loaders for the queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import features, populations
from cohortkit.plans.cleaning import CleanedLayer
from cohortkit.settings import Settings
from cohortkit.sources.bronze import is_delivery, read_bronze
from cohortkit.sources.layer import Layer
from cohortkit.sources.silver import read_silver


def load_silver(spark: SparkSession, folder: str) -> Layer:
    """Return lazy Silver views if the folder holds raw data, otherwise read persisted tables."""
    if is_delivery(spark, folder):
        return CleanedLayer(read_bronze(spark, folder))
    return read_silver(spark, folder)


def training_features(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    """Build and materialize the feature table for labelled rows."""
    silver = load_silver(spark, folder)
    return features.feature_table(
        silver, populations.training_rows(silver, settings), settings
    )


def model_features(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Build and materialize the feature table for labelled rows and candidates."""
    silver = load_silver(spark, folder)
    return features.feature_table(
        silver, populations.model_rows(silver, settings), settings
    )
