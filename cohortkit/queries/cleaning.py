"""Silver tables and previews of how each cleaning rule transforms raw values."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import previews
from cohortkit.plans.cleaning import CleanedLayer, build_silver_table
from cohortkit.sources.bronze import read_bronze, read_delivery
from cohortkit.sources.schemas import (
    CARDS,
    CONTACTS,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
)


def _silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return build_silver_table(CleanedLayer(read_bronze(spark, folder)), table)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated customer master with normalized nulls, categories and dates."""
    return _silver_table(spark, folder, CUSTOMERS)


def silver_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned cards, flagging holders missing from the customer master."""
    return _silver_table(spark, folder, CARDS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned transactions, flagging unknown customers and merchants."""
    return _silver_table(spark, folder, TRANSACTIONS)


def silver_marketing_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned campaign contacts, flagging customers missing from the customer master."""
    return _silver_table(spark, folder, CONTACTS)


def silver_merchant_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merchant catalog with standardized categories."""
    return _silver_table(spark, folder, MERCHANTS)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the placeholder strings that cleaning converts to null, per table and column."""
    return previews.null_tokens(read_delivery(spark, folder))


def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw category value to its standardized Silver value."""
    return previews.category_mapping(read_delivery(spark, folder))


def type_booleans(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw boolean string to its parsed value: true, false or unknown."""
    return previews.flag_mapping(read_delivery(spark, folder))


def type_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw timestamp to its parsed UTC value and source format."""
    return previews.time_mapping(read_delivery(spark, folder))


def type_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw amount to its exact decimal value."""
    return previews.amount_mapping(read_delivery(spark, folder))
