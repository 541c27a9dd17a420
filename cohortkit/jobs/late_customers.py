"""Merge late-arriving customers into Silver and update the orphan flags.

The customer table is append-only, so only rows currently flagged as orphans can change. They are
stored in a separate subfolder, so the rest of each table is not cleaned or rewritten. Updated rows
are staged in the shared folder, so no staging data is ever left under the Silver root.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.names import quote_identifiers
from cohortkit.operators.integrity import flag_orphans
from cohortkit.operators.skew import find_hot_keys
from cohortkit.operators.tabulation import literal_table
from cohortkit.plans.cleaning import clean_new_rows
from cohortkit.runtime import concurrently
from cohortkit.sources import silver as storage
from cohortkit.sources import status
from cohortkit.sources.bronze import (
    ColumnMapping,
    conform_schema,
    read_raw,
    rename_source_columns,
)
from cohortkit.sources.files import child, exists, read_parquet_tree, recovery_folder
from cohortkit.sources.schemas import CUSTOMERS, FOREIGN_KEYS, ORPHAN_FLAG
from cohortkit.sources.updates import StagedRewrite

_OPERATION_PREFIX = "merging customers by way of "
_CHILD_TABLES = [fk.child for fk in FOREIGN_KEYS if fk.parent == CUSTOMERS]
_ORPHAN_FOLDER = storage.ORPHAN_FOLDER
_REPORT_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(
        ("row_count", "orphans_before", "orphans_after", "rows_corrected"), "bigint"
    ),
}


def _build_rewrites(
    spark: SparkSession, root: str, staging: str, table: str
) -> tuple[StagedRewrite, StagedRewrite]:
    """Return a rewrite of the orphan subfolder and a full-table fallback for other layouts."""
    return (
        StagedRewrite(
            spark,
            child(root, table, _ORPHAN_FOLDER),
            child(staging, f"{table}_orphans"),
        ),
        StagedRewrite(spark, child(root, table), child(staging, table)),
    )


def _resume_interrupted_merge(spark: SparkSession, root: str) -> None:
    pending_operation = status.get_unfinished_change(spark, root)
    if pending_operation is None or not pending_operation.startswith(_OPERATION_PREFIX):
        status.require_complete(spark, root)
        return
    staging = pending_operation.removeprefix(_OPERATION_PREFIX)
    if not exists(spark, staging):
        raise RuntimeError(
            f"A merge into {root} stopped and {staging} is gone; clean it anew"
        )
    for table in _CHILD_TABLES:
        for rewrite in _build_rewrites(spark, root, staging, table):
            rewrite.resume()


def _update_orphan_flags(
    spark: SparkSession, root: str, staging: str, table: str
) -> tuple:
    """Recompute a table's orphan flags and return its report row."""
    in_orphan_folder = f"contains(_metadata.file_path, '/{_ORPHAN_FOLDER}/')"
    row_count, orphans_before, orphans_outside_folder = (
        storage.read_table(spark, root, table)
        .selectExpr(f"{ORPHAN_FLAG} AS orphan", f"{in_orphan_folder} AS set_apart")
        .selectExpr(
            "count(*)", "count_if(orphan)", "count_if(orphan AND NOT set_apart)"
        )
        .first()
    )
    orphans_after = 0
    if orphans_before:
        orphan_rewrite, full_rewrite = _build_rewrites(spark, root, staging, table)
        rewrite = full_rewrite if orphans_outside_folder else orphan_rewrite
        read_target = partial(read_parquet_tree, spark, rewrite.folder)
        df = read_target()
        customers_df = storage.read_table(spark, root, CUSTOMERS)
        hot_keys = find_hot_keys(df, "customer_id")
        updated_df = flag_orphans(
            df.drop(ORPHAN_FLAG), customers_df, "customer_id", ORPHAN_FLAG, hot_keys
        )
        rewrite.apply(updated_df.select(quote_identifiers(df.columns)))
        orphans_after = read_target().filter(ORPHAN_FLAG).count()
    return (
        f"silver_{table}",
        row_count,
        orphans_before,
        orphans_after,
        orphans_before - orphans_after,
    )


def merge_customers(delivery_df: DataFrame, silver_root: str) -> DataFrame:
    """Merge raw customer rows into Silver and return each table's orphan counts before and after.

    The merge is idempotent and safe to rerun after an interruption.
    """
    spark = delivery_df.sparkSession
    _resume_interrupted_merge(spark, silver_root)
    customers_df = storage.read_whole_table(spark, silver_root, CUSTOMERS)
    new_customers_df = clean_new_rows(delivery_df, CUSTOMERS, customers_df)
    with (
        recovery_folder(spark, "customer-merge") as staging,
        status.changing(spark, silver_root, _OPERATION_PREFIX + staging),
    ):
        storage.write_table(new_customers_df, silver_root, CUSTOMERS, mode="append")
        update_tasks = [
            partial(_update_orphan_flags, spark, silver_root, staging, t)
            for t in _CHILD_TABLES
        ]
        report_rows = concurrently(spark, update_tasks)
    return literal_table(spark, report_rows, _REPORT_SCHEMA)


def run_customer_merge(
    spark: SparkSession,
    delivery_path: str,
    silver_root: str,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Merge a Parquet file or folder of raw customer rows into Silver."""
    delivery_df = rename_source_columns(
        read_raw(spark, delivery_path), CUSTOMERS, names
    )
    return merge_customers(conform_schema(delivery_df, CUSTOMERS), silver_root)
