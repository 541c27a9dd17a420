"""Preprocessing, training and coefficient reports for the activation model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.classifiers import LogisticModel
from cohortkit.operators.ordering import top_per_group
from cohortkit.operators.preprocessing import (
    Preprocessor,
    learn_encodings,
    learn_scalings,
)
from cohortkit.operators.tabulation import literal_table
from cohortkit.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cohortkit.plans.populations import CANDIDATE, ROW_KEY, TRAINING


def filter_training_rows(features_df: DataFrame) -> DataFrame:
    """Return the labelled training rows of a feature table."""
    return features_df.filter(f"population = '{TRAINING}'")


def filter_candidate_rows(features_df: DataFrame) -> DataFrame:
    """Return the candidate rows of a feature table for scoring."""
    return features_df.filter(f"population = '{CANDIDATE}'")


def fit_preprocessor(training_df: DataFrame) -> Preprocessor:
    """Fit feature imputation, scaling and encoding on the training data."""
    return Preprocessor.fit(training_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def fit_model(training_df: DataFrame, c: float = 1.0) -> LogisticModel:
    """Fit the preprocessor and a regularized logistic regression on the same training data."""
    (model,) = LogisticModel.fit(
        training_df, fit_preprocessor(training_df), "target", [c]
    )
    return model


def scaling_table(training_df: DataFrame) -> DataFrame:
    """Return the imputation value, center and scale of each numeric feature."""
    rows = [
        (s.feature, feature_index, s.fill_value, s.filled_rows, s.center, s.scale)
        for feature_index, s in enumerate(learn_scalings(training_df, NUMERIC_FEATURES))
    ]
    schema = {
        "feature": "string",
        "slot": "int",
        "fill_value": "double",
        "filled_rows": "bigint",
        "center": "double",
        "scale": "double",
    }
    return literal_table(training_df.sparkSession, rows, schema)


def encoding_table(features_df: DataFrame) -> DataFrame:
    """Return each training category's one-hot encoding, with its row count in both populations."""
    training_df = filter_training_rows(features_df)
    start_index = len(NUMERIC_FEATURES)
    encodings, vocabulary_df = learn_encodings(
        training_df, CATEGORICAL_FEATURES, start_index
    )
    category_counts_df = (
        features_df.withColumns(
            {encoding.feature: encoding.filled() for encoding in encodings}
        )
        .unpivot("population", list(CATEGORICAL_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(
            F.expr(f"count_if(population = '{TRAINING}') AS training_rows"),
            F.expr(f"count_if(population = '{CANDIDATE}') AS candidate_rows"),
        )
    )
    fill_values = [
        F.lit([encoding.feature, encoding.fill_value]) for encoding in encodings
    ]
    indicators_df = vocabulary_df.withColumn(
        "is_fill", F.array("feature", "category").isin(fill_values)
    )
    return indicators_df.join(category_counts_df, ["feature", "category"])


def input_matrix(features_df: DataFrame) -> DataFrame:
    """Return long-format model inputs for both populations, fitting only on the training rows."""
    entries_df = fit_preprocessor(filter_training_rows(features_df)).entries(
        features_df, [*ROW_KEY, "population"]
    )
    return entries_df.select(
        *ROW_KEY, "slot", "population", "input_name", "input_value"
    )


def coefficient_table(model: LogisticModel) -> DataFrame:
    """Return the model's named coefficients and its intercept."""
    coefficients_df = model.named_coefficients()
    intercept = [("intercept", model.intercept)]
    return coefficients_df.union(
        literal_table(
            coefficients_df.sparkSession, intercept, dict(coefficients_df.dtypes)
        )
    )


def top_coefficients(
    model: LogisticModel, n_overall: int = 15, n_per_sign: int = 8
) -> DataFrame:
    """Return the top inputs by coefficient magnitude: overall, positive only and negative only."""
    coefficients_df = model.named_coefficients()
    order_by = [F.abs("coefficient").desc(), "input_name"]

    def select_top_n(list_name: str, condition: str, n: int) -> DataFrame:
        top_df = top_per_group(
            coefficients_df.filter(condition), [], order_by, n, "driver_rank"
        )
        return top_df.select(
            F.lit(list_name).alias("list_name"), "driver_rank", *coefficients_df.columns
        )

    ranking_dfs = [
        select_top_n("strongest", "true", n_overall),
        select_top_n("positive", "coefficient > 0", n_per_sign),
        select_top_n("negative", "coefficient < 0", n_per_sign),
    ]
    return reduce(DataFrame.union, ranking_dfs)
