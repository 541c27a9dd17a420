"""Pilot evaluation queries comparing physical card recipients with virtual-only customers."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import pilot
from cohortkit.plans.pilot import PRE, SEGMENTS
from cohortkit.queries.delivery import load_silver
from cohortkit.settings import DEFAULTS, Settings


def cohort_assignment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort member's group (treated or control) and index date."""
    return pilot.build_cohort(load_silver(spark, folder), settings)


def event_periods(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each cohort member's transactions as pre or post relative to their index date."""
    return pilot.period_events(load_silver(spark, folder), settings).selectExpr(
        "transaction_id",
        "customer_id",
        "cohort_group",
        "occurred_at",
        "day AS days_from_index",
        "period",
        "abs(amount) AS amount_volume",
    )


def period_panel(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort member's pre- and post-period activity, zero-filled when inactive."""
    panel_df = pilot.period_panel(load_silver(spark, folder), settings)
    return panel_df.select("customer_id", "period", "cohort_group", *pilot.METRICS)


def period_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean and median activity by group and period."""
    return pilot.period_summary(
        pilot.period_panel(load_silver(spark, folder), settings)
    )


def pre_post_delta(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each group's pre/post change in mean activity."""
    return pilot.deltas(pilot.period_panel(load_silver(spark, folder), settings))


def weekly_activity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly activity by group to check for parallel trends before the pilot."""
    return pilot.weekly_activity(load_silver(spark, folder), settings)


def covariate_balance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure pre-period covariate balance between the treated and control groups."""
    pre_period_df = pilot.period_panel(
        load_silver(spark, folder), settings, periods=[PRE]
    )
    return pilot.covariate_balance(pre_period_df)


def pilot_delta_by_segment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the pre/post change in activity by city and by acquisition channel."""
    return pilot.deltas_by_segment(
        pilot.period_panel(load_silver(spark, folder), settings, SEGMENTS)
    )


def pilot_spend_by_category(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each group's pre- and post-period spend by merchant category."""
    return pilot.spend_by_category(load_silver(spark, folder), settings)


def control_reweighting(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control weights that match the treated group on city, channel and prior activity."""
    pre_period_df = pilot.period_panel(
        load_silver(spark, folder), settings, SEGMENTS, periods=[PRE]
    )
    return pilot.control_weights(pre_period_df)


def reweighted_pilot_delta(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each group's activity change, with controls reweighted to match the treated group."""
    return pilot.reweighted_deltas(
        pilot.period_panel(load_silver(spark, folder), settings, SEGMENTS)
    )
