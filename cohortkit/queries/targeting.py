"""Targeting queries that rank and select candidates for the next wave of physical cards."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import features, targeting, uplift
from cohortkit.queries.delivery import load_silver, model_features
from cohortkit.settings import DEFAULTS, Settings


def candidate_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all candidates by predicted activation probability and assign deciles."""
    return targeting.ranking(
        targeting.fit_and_score(model_features(spark, folder, settings))
    )


def baseline_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all candidates by recent transaction count, the baseline the model must outperform."""
    activity_df = features.backfill(
        load_silver(spark, folder), [settings.snapshot], settings
    )
    return targeting.ranking(
        activity_df.selectExpr("customer_id", "tx_count AS priority_score")
    )


def uplift_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all candidates by predicted uplift in active days from a physical card."""
    return uplift.uplift_ranking(load_silver(spark, folder), settings)


def approx_priority_deciles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all candidates and assign deciles using approximate quantiles."""
    scored_df = targeting.fit_and_score(model_features(spark, folder, settings))
    return targeting.estimated_deciles(scored_df)


def ranking_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and score distribution per decile and overall (as decile 0)."""
    return targeting.ranking_audit(candidate_ranking(spark, folder, settings))


def next_wave_selection(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the next wave: top decile, a randomized arm to measure the effect, and waitlist."""
    return targeting.next_wave(candidate_ranking(spark, folder, settings), settings)
