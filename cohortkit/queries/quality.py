"""Data quality checks on Silver: value frequencies, amounts, missing data and feed coverage."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import quality
from cohortkit.queries.delivery import load_silver
from cohortkit.settings import DEFAULTS, Settings


def silver_value_frequencies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return value counts for card types, campaigns and pilot campaign responses."""
    return quality.value_frequencies(load_silver(spark, folder), settings)


def amount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact amount statistics, including tail percentiles, to assess outlier impact."""
    return quality.amount_distribution(load_silver(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount percentiles per transaction type and overall."""
    return quality.estimated_amount_percentiles(load_silver(spark, folder))


def amount_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit amount signs and refunds per transaction type before amounts are summed as volume."""
    return quality.amount_sign_audit(load_silver(spark, folder))


def card_status_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate card types and status codes, with totals."""
    return quality.card_status_crosstab(load_silver(spark, folder))


def negative_refund_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate negative amounts and refund flags to check whether they agree."""
    return quality.negative_refund_crosstab(load_silver(spark, folder))


def missing_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing activation dates by card type and missing merchants by transaction type."""
    return quality.missing_by_group(load_silver(spark, folder))


def oldest_unactivated_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten oldest cards with no activation date."""
    return quality.oldest_unactivated_cards(load_silver(spark, folder))


def monthly_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions and active customers per month of the snapshot year."""
    return quality.monthly_coverage(load_silver(spark, folder), settings.snapshot.year)


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Identify months in which the feed covers too few customers for a scoring snapshot."""
    return quality.feed_completeness(load_silver(spark, folder))


def snapshot_readiness(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify month starts with a complete lookback window, and the latest one for scoring."""
    return quality.snapshot_readiness(load_silver(spark, folder), settings)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly and cumulative distinct counts of active customers."""
    return quality.estimated_active_customers(load_silver(spark, folder))
