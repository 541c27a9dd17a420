"""Merge an incremental delivery of cards and transactions into Silver, with schema evolution.

Existing files are never rewritten. New rows are appended with all their columns, and columns
missing from a file are read as null.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.tabulation import literal_table
from cohortkit.plans.cleaning import clean_new_rows, with_orphan_flags
from cohortkit.plans.profiling import schema_check
from cohortkit.runtime import concurrently
from cohortkit.sources import silver as storage
from cohortkit.sources import status
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import get_foreign_keys
from cohortkit.sources.wave import (
    WAVE_EXTRACTS,
    conform_wave_schema,
    read_wave_delivery,
)

log = logging.getLogger(__name__)

_OPERATION = "merging a later delivery"
_REPORT_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(("delivered_rows", "added_rows", "stored_rows"), "bigint"),
}


def merge_delivery(spark: SparkSession, delivery: Layer, silver_root: str) -> DataFrame:
    """Clean, flag and append rows not yet in Silver, and return the row counts per table.

    A delivery missing a required column is rejected before anything is written. The merge is
    idempotent and safe to rerun after an interruption.
    """
    if status.get_unfinished_change(spark, silver_root) != _OPERATION:
        status.require_complete(spark, silver_root)
    for change in (
        schema_check(delivery, WAVE_EXTRACTS).filter("status != 'same'").collect()
    ):
        log.warning("%s.%s: %s -> %s (%s)", *change)
    bronze = conform_wave_schema(delivery)
    existing = Layer(partial(storage.read_whole_table, spark, silver_root))

    def prepare_new_rows(table: str) -> DataFrame:
        new_df = clean_new_rows(bronze[table], table, existing[table])
        return with_orphan_flags(
            new_df, get_foreign_keys(table), origin=bronze, parents=existing
        )

    def append_rows(table: str, new_df: DataFrame) -> tuple:
        if set(new_df.columns) != set(existing[table].columns):
            storage.write_table_schema(new_df, silver_root, table)
        storage.write_table(new_df, silver_root, table, mode="append")
        count_before = existing[table].count()
        count_after = storage.read_table(spark, silver_root, table).count()
        counts = (
            WAVE_EXTRACTS[table],
            delivery[table].count(),
            count_after - count_before,
            count_after,
        )
        log.info("%s: %d rows delivered, %d added, %d stored", *counts)
        return counts

    new_dfs = concurrently(
        spark, [partial(prepare_new_rows, table) for table in WAVE_EXTRACTS]
    )
    with status.changing(spark, silver_root, _OPERATION):
        report_rows = concurrently(
            spark, [partial(append_rows, *x) for x in zip(WAVE_EXTRACTS, new_dfs)]
        )
    return literal_table(spark, report_rows, _REPORT_SCHEMA)


def run_delivery_merge(
    spark: SparkSession, wave_folder: str, silver_root: str
) -> DataFrame:
    """Merge the raw cards and transactions from a wave's folder into Silver."""
    return merge_delivery(spark, read_wave_delivery(spark, wave_folder), silver_root)
