"""Profiling queries for a raw delivery. No cleaning is applied, so strings are compared exactly."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import profiling
from cohortkit.plans.profiling import (
    CONVERTED_COLUMNS,
    FOREIGN_KEY_COLUMNS,
    CATEGORICAL_COLUMNS,
    unpivot_columns,
    delivered_columns,
    value_counts,
)
from cohortkit.sources.bronze import read_delivery


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each table."""
    return profiling.table_overview(read_delivery(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's type and its null, null placeholder and exact distinct counts."""
    bronze = read_delivery(spark, folder)
    return profiling.column_profile(
        bronze, value_counts(bronze, delivered_columns(bronze))
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts as a low-cost profile for very large tables."""
    return profiling.estimated_cardinality(read_delivery(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    report_df = profiling.duplicate_key_report(read_delivery(spark, folder))
    return report_df.select("table_name", "row_count", "duplicate_rows")


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Check key uniqueness per table, distinguishing exact duplicates from conflicting records."""
    return profiling.duplicate_key_report(read_delivery(spark, folder)).drop(
        "duplicate_rows"
    )


def orphan_key_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orphan keys and orphan rows for each foreign key."""
    bronze = read_delivery(spark, folder)
    return profiling.orphan_key_rates(value_counts(bronze, FOREIGN_KEY_COLUMNS))


def orphan_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """List referenced customer ids and merchant codes that are missing from their master tables."""
    bronze = read_delivery(spark, folder)
    return profiling.orphan_key_list(value_counts(bronze, FOREIGN_KEY_COLUMNS))


def identity_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the national ids that map to multiple customer ids."""
    return profiling.identity_collisions(read_delivery(spark, folder))


def collision_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer records that share a national id, for comparison."""
    return profiling.collision_records(read_delivery(spark, folder))


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each categorical column that differ only in case or padding."""
    bronze = read_delivery(spark, folder)
    return profiling.category_cardinality(value_counts(bronze, CATEGORICAL_COLUMNS))


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct raw categorical and flag values to find those lacking a normalization rule."""
    bronze = read_delivery(spark, folder)
    return profiling.category_dictionary(value_counts(bronze, CATEGORICAL_COLUMNS))


def castability_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count dates and amounts that fail a plain cast, and those that cleaning cannot recover."""
    bronze = read_delivery(spark, folder)
    return profiling.castability_audit(unpivot_columns(bronze, CONVERTED_COLUMNS))


def top_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent unparseable values in each date and amount column."""
    bronze = read_delivery(spark, folder)
    return profiling.top_invalid_values(unpivot_columns(bronze, CONVERTED_COLUMNS))
