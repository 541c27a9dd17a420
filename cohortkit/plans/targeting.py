"""Candidate scoring, ranking, ranking audit and arm assignment for the next card wave."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.classifiers import LogisticModel
from cohortkit.operators.ranking import estimate_deciles, add_rank_and_decile
from cohortkit.operators.splitting import shuffle_within_classes
from cohortkit.operators.statistics import describe
from cohortkit.operators.tabulation import complete
from cohortkit.plans.modeling import (
    filter_candidate_rows,
    fit_model,
    filter_training_rows,
)
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings

# Sentinel decile value for the audit's overall summary row.
WHOLE_RANKING = 0

ARMS = PRIORITY, RANDOM, WAITING = "priority", "random", "waiting"


def score_candidates(model: LogisticModel, features: DataFrame) -> DataFrame:
    """Predict each candidate's physical card activation probability as ``priority_score``."""
    scored = model.score(filter_candidate_rows(features), "priority_score")
    return scored.select("customer_id", "priority_score")


def fit_and_score(features: DataFrame) -> DataFrame:
    """Fit a model on all training rows of a feature table and score its candidates."""
    return score_candidates(fit_model(filter_training_rows(features)), features)


def ranking(scores: DataFrame) -> DataFrame:
    """Add a 1-based rank and a decile (10 is best), breaking ties by customer ID."""
    return add_rank_and_decile(scores, "priority_score", ties=["customer_id"])


def estimated_deciles(scores: DataFrame) -> DataFrame:
    """Assign deciles from approximate quantiles, avoiding a sort when no exact rank is needed."""
    return estimate_deciles(materialize(scores), "priority_score", "approx_decile")


def ranking_audit(ranked: DataFrame) -> DataFrame:
    """Summarize customer counts and score distributions per decile and overall."""
    decile_with_total = F.expr(f"explode(array(priority_decile, {WHOLE_RANKING}))")
    renames = {
        f"{stat}_value": f"{stat}_score" for stat in ("mean", "std", "min", "max")
    }
    audit = (
        ranked.withColumn("priority_decile", decile_with_total)
        .transform(describe, "priority_score", groups=["priority_decile"])
        .drop("missing_count")
        .withColumnsRenamed({"value_count": "customers", **renames})
    )
    return complete(audit, ["priority_decile"], [(WHOLE_RANKING,)], zeros=["customers"])


def next_wave(
    ranked: DataFrame, settings: Settings = DEFAULTS, reserve_share: float = 0.1
) -> DataFrame:
    """Assign each candidate an ``arm``: priority (top decile), random or waiting.

    The random arm is sampled from the other deciles regardless of score, providing the unbiased
    comparison that the pilot lacks. Its size is ``reserve_share`` of the top decile, rounded up.
    """
    flagged = ranked.withColumn("is_top", F.expr("int(priority_decile = 10)"))
    shuffled, _, top_size = shuffle_within_classes(
        flagged, "is_top", ["customer_id"], settings.seed
    )
    reserve_size = ceil(top_size * Fraction(str(reserve_share)))
    arm = F.when(F.col("is_top") == 1, PRIORITY).when(
        F.col("draw") <= reserve_size, RANDOM
    )
    return shuffled.select(*ranked.columns, arm.otherwise(WAITING).alias("arm"))
