"""Clean a raw delivery, write it to the Silver layer and reconcile row counts."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cleaning import CleanedLayer, build_silver_table
from cohortkit.runtime import concurrently, materialize
from cohortkit.sources import silver as storage
from cohortkit.sources.bronze import ColumnMapping, open_source
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import (
    ORPHAN_FLAG,
    TABLE_COLUMNS,
    UNCATALOGUED_FLAG,
    bronze_name,
    get_foreign_keys,
)
from cohortkit.sources.status import changing

log = logging.getLogger(__name__)


def write_silver(
    spark: SparkSession,
    bronze: Layer,
    silver_root: str,
    tables: Sequence[str] = tuple(TABLE_COLUMNS),
) -> None:
    """Overwrite the given Silver tables with their cleaned and flagged rows."""
    cleaned = CleanedLayer(bronze)

    def clean_and_write(table: str) -> None:
        silver_df = build_silver_table(cleaned, table)
        log.info("%s before cleaning: %s", table, bronze[table].schema.simpleString())
        log.info("%s after cleaning: %s", table, silver_df.schema.simpleString())
        storage.write_table(silver_df, silver_root, table)

    # Fail fast on a missing table or column, before any Silver data is overwritten.
    concurrently(spark, [partial(bronze.__getitem__, table) for table in tables])
    # Check each parent's broadcast size up front so the concurrent writes don't repeat the work.
    parent_keys = {
        (fk.parent, fk.column) for table in tables for fk in get_foreign_keys(table)
    }
    concurrently(
        spark, [partial(cleaned.keys_fit_broadcast, *key) for key in parent_keys]
    )
    with changing(spark, silver_root, "cleaning a delivery"):
        concurrently(spark, [partial(clean_and_write, table) for table in tables])


def reconcile(bronze: Layer, silver: Layer, count_customers: bool = False) -> DataFrame:
    """Count Bronze rows, Silver rows, removed duplicates and flagged rows for each table.

    ``count_customers`` adds a distinct ``customers`` count, computed in the same Silver scan.
    """
    metrics = {
        "orphan_rows": (F.count_if, ORPHAN_FLAG),
        "uncatalogued_rows": (F.count_if, UNCATALOGUED_FLAG),
    }
    if count_customers:
        metrics["customers"] = (F.count_distinct, "customer_id")

    def reconcile_table(table: str) -> DataFrame:
        def build_metric(name: str) -> Column:
            agg_fn, column = metrics[name]
            value = (
                agg_fn(column)
                if column in silver[table].columns
                else F.expr("bigint(NULL)")
            )
            return value.alias(name)

        counts_df = silver[table].select(
            F.count("*").alias("silver_rows"), *map(build_metric, metrics)
        )
        bronze_count = bronze[table].selectExpr("count(*)").scalar()
        return counts_df.withColumn("bronze_rows", bronze_count).selectExpr(
            f"'{bronze_name(table)}' AS table_name",
            "bronze_rows",
            "silver_rows",
            "bronze_rows - silver_rows AS rows_removed",
            *metrics,
        )

    return reduce(DataFrame.union, map(reconcile_table, TABLE_COLUMNS))


def run_cleaning(
    spark: SparkSession,
    bronze_source: str,
    silver_root: str,
    names: ColumnMapping | None = None,
    count_customers: bool = False,
) -> DataFrame:
    """Write all five Silver tables and return the row count report from ``reconcile``.

    ``bronze_source`` is a delivery folder or ``catalog:<database>``.
    """
    bronze = open_source(spark, bronze_source, names)
    write_silver(spark, bronze, silver_root)
    counts_df = materialize(
        reconcile(bronze, storage.read_silver(spark, silver_root), count_customers)
    )
    for row in counts_df.collect():
        log.info(
            "%s: %d raw rows, %d stored",
            row.table_name,
            row.bronze_rows,
            row.silver_rows,
        )
    return counts_df
