"""Rollout queries: card ownership, campaign contacts, card issuance and activation."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import rollout
from cohortkit.plans.holders import card_holdings
from cohortkit.queries.delivery import load_silver
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.schemas import CARDS


def ownership_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment cardholders by whether they have physical cards, virtual cards or both."""
    return card_holdings(load_silver(spark, folder)[CARDS]).drop(
        "first_physical_at", "first_virtual_at"
    )


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cardholders in each segment and those missing from the customer master."""
    return rollout.segment_sizes(load_silver(spark, folder))


def master_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report customers without a card and cardholders missing from the customer master."""
    return rollout.master_coverage(load_silver(spark, folder))


def audience_overlap(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the overlap between the pilot campaign audience and physical card recipients."""
    return rollout.audience_overlap(load_silver(spark, folder), settings)


def time_spans(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report counts, coverage and time range of pilot contacts, physical cards and transactions."""
    return rollout.time_spans(load_silver(spark, folder), settings)


def monthly_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pilot contacts, physical cards issued and physical cards activated per month."""
    return rollout.monthly_counts(load_silver(spark, folder), settings)


def nearest_prior_contact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each physical cardholder's latest pilot contact at or before card issuance."""
    return rollout.prior_contacts(load_silver(spark, folder), settings).drop(
        "was_contacted"
    )


def contact_alignment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report contact coverage and lead time to check whether the campaign can define the pilot."""
    return rollout.contact_alignment(
        rollout.prior_contacts(load_silver(spark, folder), settings)
    )


def contact_gap_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the days from the last pilot contact to physical card issuance."""
    return rollout.contact_gap_summary(
        rollout.prior_contacts(load_silver(spark, folder), settings)
    )


def activation_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from issuance to activation for physical cards."""
    return rollout.activation_delay(load_silver(spark, folder))


def activation_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative physical card activation rate by day to validate the label window."""
    return rollout.activation_curve(load_silver(spark, folder), 2 * settings.label_days)


def activation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report physical cards issued and activated, overall and by issue month."""
    return rollout.activation_rates(load_silver(spark, folder))


def followup_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the transaction history covers a full post-period for each physical card."""
    return rollout.followup_coverage(load_silver(spark, folder), settings)


def median_index_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median physical card issue date among holders of both card types.

    This supports the choice of the control group's index date.
    """
    return rollout.median_index_date(load_silver(spark, folder))
