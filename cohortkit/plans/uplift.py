"""Rank candidates by a physical card's activity uplift rather than by activation probability.

Uses a T-learner: two regressions predict pilot activity after the reference date from features
before it, one fit on recipients and one on virtual-only customers. A candidate's uplift is the
difference between the predictions as of the snapshot. Card assignment was not randomized, so this
assumes the features capture how recipients were selected; a wave's random arm tests that.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.temporal import instant, elapsed_days
from cohortkit.operators.activity import MEASURES
from cohortkit.operators.classifiers import LogisticModel
from cohortkit.operators.preprocessing import Preprocessor
from cohortkit.operators.ranking import add_rank_and_decile
from cohortkit.plans import features, populations
from cohortkit.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cohortkit.plans.modeling import filter_candidate_rows, filter_training_rows
from cohortkit.runtime import concurrently, materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer

# Log-transformed so that high-volume collection accounts or extreme amounts cannot dominate a fit.
_HEAVY_TAILED = ("tx_count", "total_amount", "active_days", "avg_amount")
# Additive smoothing for each customer's active and inactive days. Keeps the coefficients finite
# for a group with no activity.
_MIN_DAYS = 0.001
_TOLERANCE = 1e-6


def outcomes(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Build features and outcomes for first-time recipients and virtual-only customers.

    Virtual-only customers are evaluated at the control date and at the snapshot. ``outcome`` is the
    number of active calendar days in the follow-up period. ``is_observed`` flags pilot rows for
    which the transaction data extends to the last day of that period.
    """
    recipients = populations.training_rows(silver, settings)
    first_cards = recipients.filter("reference_date = first_physical_at").drop("target")
    candidates = populations.candidates(
        silver, [settings.control_date, settings.snapshot]
    )
    members = features.profile_features(first_cards).unionByName(
        features.profile_features(candidates)
    )
    periods = {
        "before": range(-settings.lookback_days, 0),
        "after": range(settings.period_days),
    }
    at_control_date = F.col("reference_date") == instant(settings.control_date)
    is_in_pilot = (F.col("population") == populations.TRAINING) | at_control_date
    followup_days = elapsed_days(
        "reference_date", features.latest_transaction_time(silver)
    )
    is_complete = followup_days >= settings.period_days - 1
    return (
        features.transaction_log(silver, replace(settings, calendar_days=True))
        .activity(members, "reference_date", periods)
        .groupBy(*members.columns)
        .agg(
            F.expr("nvl(max(occasions) FILTER (WHERE period = 'after'), 0) AS outcome"),
            *(
                F.expr(f"max({x}) FILTER (WHERE period = 'before') AS {x}")
                for x in MEASURES
            ),
        )
        .withColumns(features.lookback_columns("reference_date", settings))
        .withColumn("is_observed", is_in_pilot & is_complete)
        .drop(*MEASURES)
    )


def _fit_active_day_rate(
    rows: DataFrame, inputs: Preprocessor, group: str, days: int
) -> LogisticModel:
    """Fit the active-day rate using one weighted active and inactive row per customer.

    The logistic curve saturates near a rate of 1, so always-active customers have little uplift.
    """
    if rows.isEmpty():
        raise ValueError(f"Uplift needs {group} whom the feed follows for {days} days")
    # A period starting partway through a day spans ``days`` + 1 calendar dates. Cap the rate, since
    # a value above 1 would give the inactive row a negative weight.
    active_rate = (
        f"(outcome + {_MIN_DAYS}D) / (greatest(outcome, {days}) + {2 * _MIN_DAYS}D)"
    )
    exploded = rows.withColumn("is_active", F.explode(F.lit([0, 1])))
    weight = f"if(is_active = 1, {active_rate}, 1 - {active_rate})"
    return LogisticModel.fit(exploded, inputs, "is_active", [1.0], _TOLERANCE, weight)[
        0
    ]


def uplift_ranking(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank candidates by the expected incremental active days from a physical card.

    Raises ``ValueError`` if no recipient, or no control, has a complete follow-up period.
    """
    # The reference date lag lets the treatment model control for declining transaction coverage.
    lag = elapsed_days(instant(settings.control_date), "reference_date")
    log_features = {name: F.log1p(name) for name in _HEAVY_TAILED}
    rows = materialize(
        outcomes(silver, settings).withColumns({**log_features, "lag_days": lag})
    )
    observed = rows.filter("is_observed")
    days = settings.period_days
    preprocessor = Preprocessor.fit(
        observed, [*NUMERIC_FEATURES, "lag_days"], CATEGORICAL_FEATURES
    )
    fit_tasks = [
        partial(
            _fit_active_day_rate,
            filter_training_rows(observed),
            preprocessor,
            "past recipients",
            days,
        ),
        partial(
            _fit_active_day_rate,
            filter_candidate_rows(observed),
            preprocessor,
            "virtual-only customers",
            days,
        ),
    ]
    treatment_model, control_model = concurrently(rows.sparkSession, fit_tasks)
    candidates = filter_candidate_rows(rows).filter(
        F.col("reference_date") == instant(settings.snapshot)
    )
    predictions = preprocessor.with_slots(
        candidates.withColumn("lag_days", F.lit(0))
    ).select(
        "customer_id",
        (treatment_model.probability() * days).alias("days_with_card"),
        (control_model.probability() * days).alias("days_without_card"),
        F.expr("days_with_card - days_without_card AS uplift_score"),
    )
    return add_rank_and_decile(
        predictions, "uplift_score", ties=["customer_id"], prefix="uplift"
    )
