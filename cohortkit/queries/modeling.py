"""Activation model queries: preprocessing, training and holdout evaluation."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import features, modeling, populations, validation
from cohortkit.plans.populations import ROW_KEY
from cohortkit.queries.delivery import load_silver, model_features, training_features
from cohortkit.queries.features import profile_features
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings


def _holdout(
    spark: SparkSession, folder: str, settings: Settings
) -> validation.Holdout:
    silver = load_silver(spark, folder)
    features_df = features.all_features(
        silver, populations.training_rows(silver, settings), settings
    )
    return validation.Holdout.of(features_df, settings)


def _labelled_rows(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    labelled_df = populations.training_rows(load_silver(spark, folder), settings)
    return labelled_df.select(*ROW_KEY, "target")


def stratified_split(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic, exact 80/20 split of the labelled rows, stratified by target."""
    split_df = validation.split(_labelled_rows(spark, folder, settings), settings)
    return split_df.selectExpr(
        *ROW_KEY, "target", "if(is_holdout, 'holdout', 'fit') AS split_name"
    )


def label_balance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and activation rate of the training and holdout sets."""
    return validation.Holdout.of(
        _labelled_rows(spark, folder, settings), settings
    ).label_balance()


def numeric_preprocessing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the imputation, centering and scaling parameters of each numeric feature."""
    return modeling.scaling_table(training_features(spark, folder, settings))


def categorical_encoding(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the one-hot encoding and imputation values for city and channel."""
    return modeling.encoding_table(
        materialize(profile_features(spark, folder, settings))
    )


def feature_matrix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feature matrix for training rows and candidates, in long format."""
    return modeling.input_matrix(model_features(spark, folder, settings))


def propensity_fit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the final model on all labelled rows and return its coefficients."""
    model = modeling.fit_model(training_features(spark, folder, settings))
    return modeling.coefficient_table(model)


def holdout_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the holdout set with a model fitted only on the training split."""
    return (
        _holdout(spark, folder, settings)
        .model_scores()
        .select(*ROW_KEY, "target", "score")
    )


def challenger_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the holdout set with a random forest to test whether a nonlinear model does better."""
    scored_df = _holdout(spark, folder, settings).challenger_scores(settings.seed)
    return scored_df.select(*ROW_KEY, "target", "score")


def model_drivers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 15 coefficients by magnitude and the top 8 in each direction."""
    model = modeling.fit_model(_holdout(spark, folder, settings).fit_rows)
    return modeling.top_coefficients(model)


def regularization_search(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the five-fold cross-validated AUC for five regularization strengths."""
    return validation.regularization_search(
        training_features(spark, folder, settings), settings
    )


def baseline_decile_lift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute holdout activation rate and lift by decile of recent transaction count."""
    return validation.decile_lift(
        _holdout(spark, folder, settings).test_rows, "tx_count"
    )


def model_decile_lift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute holdout activation rate and lift by decile of model score."""
    return validation.decile_lift(holdout_scores(spark, folder, settings), "score")


def baseline_gains_at_depth(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative gains at depths of 10% to 50%, ranking by recent transaction count."""
    return validation.gains_at_depth(
        _holdout(spark, folder, settings).test_rows, "tx_count"
    )


def model_gains_at_depth(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative gains at depths of 10% to 50%, ranking by model score."""
    return validation.gains_at_depth(holdout_scores(spark, folder, settings), "score")


def score_calibration(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed activation rates per holdout decile to check calibration."""
    return validation.calibration(holdout_scores(spark, folder, settings))
