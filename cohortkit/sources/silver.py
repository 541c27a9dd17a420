"""Silver layer storage: one Parquet folder per table under a common root.

Orphan rows, whose customer is unknown at write time, go to a separate partition so that
late-arriving customers require rewriting only those rows. Readers do not need partition values:
every file has all the columns, and files are read recursively. Transactions are sorted by time
within each file, so a lookback filter can skip most of a long history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.names import quote_identifiers
from cohortkit.runtime import with_tuned_tasks
from cohortkit.sources import files
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import (
    ORPHAN_FLAG,
    TRANSACTIONS,
    get_silver_columns,
    get_silver_schema,
)
from cohortkit.sources.status import require_complete

_ARRIVAL = "arrived_as"
_MATCHED = "matched"
_ORPHAN = "orphan"
ORPHAN_FOLDER = f"{_ARRIVAL}={_ORPHAN}"
_ARRIVED_AS_ORPHAN_COLUMN = "arrived_as_orphan"


def write_table(
    rows: DataFrame, root: str, table: str, mode: str = "overwrite"
) -> None:
    """Overwrite a table with ``rows``, or append them with ``mode="append"``."""
    folder = files.child(root, table)
    if ORPHAN_FLAG not in rows.columns:
        rows.write.parquet(folder, mode=mode)
        return
    output_df = rows.withColumn(
        _ARRIVAL, F.when(F.col(ORPHAN_FLAG), _ORPHAN).otherwise(_MATCHED)
    )
    if table == TRANSACTIONS:
        output_df = output_df.sortWithinPartitions(_ARRIVAL, "occurred_at")
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode=mode, partitionBy=_ARRIVAL)
    if not table_exists(rows.sparkSession, root, table):
        # An empty partitioned write produces no files, so the table would appear to be missing.
        write_table_schema(rows, root, table)


def write_table_schema(rows: DataFrame, root: str, table: str) -> None:
    """Persist the schema of ``rows`` by appending an empty file to a table with an orphan flag."""
    folder = files.child(root, table, f"{_ARRIVAL}={_MATCHED}")
    rows.limit(0).write.parquet(folder, mode="append")


def write_transaction_batch(rows: DataFrame, root: str, batch: str) -> None:
    """Append transactions idempotently, using per-batch subfolders that a retry overwrites.

    Rows are computed once, in a single write. Orphan files are then moved to the orphan partition.
    """
    spark = rows.sparkSession
    matched_path = files.child(root, TRANSACTIONS, f"{_ARRIVAL}={_MATCHED}", batch)
    orphan_path = files.child(root, TRANSACTIONS, ORPHAN_FOLDER, batch)
    if files.exists(spark, orphan_path):
        # Clear orphans from a previous attempt, even if this attempt produces none.
        rows.limit(0).write.parquet(orphan_path, mode="overwrite")
    sorted_df = rows.sortWithinPartitions(ORPHAN_FLAG, "occurred_at")
    output_df = sorted_df.withColumn(_ARRIVED_AS_ORPHAN_COLUMN, F.col(ORPHAN_FLAG))
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        matched_path, mode="overwrite", partitionBy=_ARRIVED_AS_ORPHAN_COLUMN
    )
    if files.exists(
        spark,
        staged_path := files.child(matched_path, f"{_ARRIVED_AS_ORPHAN_COLUMN}=true"),
    ):
        files.move_into(spark, staged_path, orphan_path)
    elif not files.has_parquet_files(spark, matched_path):
        # Write a file even for an empty batch, so the table has a schema.
        rows.limit(0).write.parquet(matched_path, mode="append")


def table_exists(spark: SparkSession, root: str, table: str) -> bool:
    """Return whether the table has been written, even if it is empty."""
    return files.has_parquet_files(spark, files.child(root, table))


def _get_table_path(spark: SparkSession, root: str, table: str) -> str:
    folder = files.child(root, table)
    if not table_exists(spark, root, table):
        raise FileNotFoundError(f"No Parquet files under {folder}")
    return folder


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table's standard columns. Raise ``FileNotFoundError`` if it has no Parquet files."""
    folder = _get_table_path(spark, root, table)
    return with_tuned_tasks(
        files.read_parquet_tree(spark, folder, get_silver_schema(table))
    )


def read_whole_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table's standard columns, followed by any extra source columns sorted by name."""
    df = with_tuned_tasks(
        files.read_parquet_tree(spark, _get_table_path(spark, root, table))
    )
    return df.select(
        quote_identifiers(
            dict.fromkeys([*get_silver_columns(table), *sorted(df.columns)])
        )
    )


def read_silver(spark: SparkSession, root: str) -> Layer:
    """Read the Silver layer. Raise if a write is in progress or was interrupted."""
    require_complete(spark, root)
    return Layer(lambda table: read_table(spark, root, table))
