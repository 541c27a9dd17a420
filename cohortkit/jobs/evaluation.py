"""Evaluate the activation model on Silver data against a recent transaction count baseline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import features, modeling, populations, validation
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.reports import write_report, write_reports
from cohortkit.sources.silver import read_silver


def _evaluate(holdout: validation.Holdout, report_root: str) -> DataFrame:
    spark = holdout.fit_rows.sparkSession
    model = modeling.fit_model(holdout.fit_rows)
    scored_df = materialize(model.score(holdout.test_rows, "score"))
    reports = write_reports(
        spark,
        report_root,
        {
            "roc_auc": lambda: validation.approach_auc(scored_df),
            **{
                f"{approach}_decile_lift": partial(
                    validation.decile_lift, scored_df, score_col
                )
                for approach, score_col in validation.APPROACHES.items()
            },
            "model_gains_at_depth": lambda: validation.gains_at_depth(
                scored_df, "score"
            ),
            "model_drivers": lambda: modeling.top_coefficients(model),
            "label_balance": holdout.label_balance,
        },
    )
    lifts = {
        approach: reports[f"{approach}_decile_lift"]
        for approach in validation.APPROACHES
    }
    comparison_df = validation.compare_approaches(
        holdout.fit_rows.count(), reports["roc_auc"], lifts
    )
    return write_report(comparison_df, report_root, "approach_comparison")


def run_model_evaluation(
    spark: SparkSession,
    silver_root: str,
    report_root: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the data quality and holdout reports, and return one row per approach.

    ``settings`` provides the holdout fraction and seed.
    """
    silver = read_silver(spark, silver_root)
    features_df = features.feature_table(
        silver, populations.model_rows(silver, settings), settings
    )
    checks = {
        "eligibility_violations": lambda: populations.eligibility_violations(
            silver, settings
        ),
        "feature_range_violations": lambda: features.range_violations(features_df),
    }
    # Write the data quality reports first, as they are needed most when training fails.
    write_reports(spark, report_root, checks)
    return _evaluate(
        validation.Holdout.of(modeling.filter_training_rows(features_df), settings),
        report_root,
    )
