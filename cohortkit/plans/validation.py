"""Out-of-sample evaluation of the activation model using a holdout set and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import evaluation, splitting
from cohortkit.operators.classifiers import LogisticModel, score_with_random_forest
from cohortkit.plans.modeling import fit_model, fit_preprocessor
from cohortkit.plans.populations import ROW_KEY
from cohortkit.runtime import concurrently
from cohortkit.settings import DEFAULTS, Settings

# Maps each approach to its score column in the scored holdout set.
APPROACHES = {"baseline": "tx_count", "model": "score"}
C_VALUES = ("0.001", "0.01", "0.1", "1", "10")
# AUC depends only on score order, which stabilizes long before the coefficients converge.
SEARCH_TOLERANCE = 1e-5

_ACTIVATION_NAMES = {"positives": "activations", "rate": "activation_rate"}


def split(training: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag holdout rows, stratifying by target to preserve the activation rate."""
    return splitting.stratified_holdout(
        training, "target", ROW_KEY, settings.holdout_share, settings.seed
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split of the labelled features."""

    fit_rows: DataFrame
    test_rows: DataFrame

    @classmethod
    def of(cls, training: DataFrame, settings: Settings = DEFAULTS) -> Holdout:
        """Split labelled features into train and test sets, both cheap to reuse."""
        rows = split(training, settings)
        return cls(rows.filter("NOT is_holdout"), rows.filter("is_holdout"))

    def label_balance(self) -> DataFrame:
        """Return the row count and activation rate of each split."""
        agg_exprs = ("count(*) AS row_count", "avg(target) AS activation_rate")
        fit_stats = self.fit_rows.selectExpr("'fit' AS split_name", *agg_exprs)
        return fit_stats.unionByName(
            self.test_rows.selectExpr("'holdout' AS split_name", *agg_exprs)
        )

    def model_scores(self) -> DataFrame:
        """Fit a logistic regression on the train set and add its ``score`` to the test set."""
        return fit_model(self.fit_rows).score(self.test_rows, "score")

    def challenger_scores(self, seed: int = DEFAULTS.seed) -> DataFrame:
        """Fit a random forest on the train set and add its ``score`` to the test set."""
        preprocessor = fit_preprocessor(self.fit_rows)
        return score_with_random_forest(
            self.fit_rows, self.test_rows, preprocessor, "target", "score", seed
        )


def decile_lift(scored: DataFrame, score: str) -> DataFrame:
    """Compute the activation rate and lift for each score decile."""
    deciles = evaluation.decile_lift(scored, score, "target", ROW_KEY)
    return deciles.drop("mean_score").withColumnsRenamed(_ACTIVATION_NAMES)


def calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed activation rates for each model score decile."""
    return evaluation.decile_lift(scored, "score", "target", ROW_KEY).selectExpr(
        "decile",
        "row_count",
        "mean_score AS predicted_rate",
        "rate AS activation_rate",
        "rate - mean_score AS gap",
    )


def gains_at_depth(scored: DataFrame, score: str) -> DataFrame:
    """Compute cumulative gains at each targeting depth, with customers ranked by score."""
    gains = evaluation.gains_at_depth(scored, score, "target", ROW_KEY)
    return gains.withColumnsRenamed(_ACTIVATION_NAMES)


def approach_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for each approach in ``APPROACHES``."""
    score_exprs = (
        f"double({column}) AS {approach}" for approach, column in APPROACHES.items()
    )
    long_form = scored.selectExpr("target", *score_exprs).unpivot(
        "target", None, "approach", "value"
    )
    return evaluation.roc_auc(long_form, "value", "target", ["approach"])


def compare_approaches(
    fit_row_count: int, auc: DataFrame, lifts: dict[str, DataFrame]
) -> DataFrame:
    """Combine ``approach_auc`` and ``decile_lift`` results into one row per approach."""
    top_deciles = [
        lift.filter("decile = 10").withColumn("approach", F.lit(approach))
        for approach, lift in lifts.items()
    ]
    return auc.join(
        reduce(DataFrame.unionByName, top_deciles), "approach", "left"
    ).selectExpr(
        "approach",
        f"{fit_row_count}L AS fit_rows",
        "positives + negatives AS holdout_rows",
        "positives / (positives + negatives) AS holdout_rate",
        "roc_auc",
        "activation_rate AS top_decile_rate",
        "lift AS top_decile_lift",
    )


def regularization_search(
    training: DataFrame,
    settings: Settings = DEFAULTS,
    c_values: Sequence[str] = C_VALUES,
    num_folds: int = 5,
) -> DataFrame:
    """Compute the cross-validated AUC for each regularization value and flag the best.

    Preprocessing is fit once per fold and reused for all C values. Folds run concurrently.
    """
    negatives, positives = splitting.class_sizes(training, "target")
    if min(negatives, positives) < num_folds:
        raise ValueError(
            f"{num_folds}-fold cross-validation needs {num_folds} rows of each target value, "
            f"but there are {negatives} with 0 and {positives} with 1"
        )
    rows = splitting.stratified_folds(
        training, "target", ROW_KEY, num_folds, settings.seed
    )

    def score_fold(fold: int) -> DataFrame:
        fit_rows = rows.filter(f"fold != {fold}")
        test_rows = rows.filter(f"fold = {fold}")
        preprocessor = fit_preprocessor(fit_rows)
        c_grid = [float(c) for c in c_values]
        models = LogisticModel.fit(
            fit_rows, preprocessor, "target", c_grid, SEARCH_TOLERANCE
        )
        scores = F.array(*(model.probability() for model in models))
        scores_by_c = F.explode(F.map_from_arrays(F.lit(list(c_values)), scores))
        return preprocessor.with_slots(test_rows).select(
            "fold", "target", scores_by_c.alias("c_value", "score")
        )

    fold_scores = concurrently(
        rows.sparkSession, [partial(score_fold, n + 1) for n in range(num_folds)]
    )
    is_best = "row_number() OVER (ORDER BY mean_auc DESC, double(c_value)) = 1"
    # Sum fold AUCs in sorted order so that floating-point rounding cannot hide a tie.
    mean_auc = (
        "aggregate(sort_array(collect_list(roc_auc)), 0D, (a, b) -> a + b) / count(*)"
    )
    return (
        evaluation.roc_auc(
            reduce(DataFrame.union, fold_scores), "score", "target", ["c_value", "fold"]
        )
        .groupBy("c_value")
        .agg(F.expr(mean_auc).alias("mean_auc"))
        .withColumn("is_best", F.expr(is_best))
    )
