"""Register the stored Silver tables and the ranking in the catalog for SQL and BI tools."""

from pyspark.sql import SparkSession

from cohortkit.sources import gold
from cohortkit.sources.files import PARQUET_TREE_OPTIONS, child
from cohortkit.sources.schemas import TABLE_COLUMNS
from cohortkit.sources.silver import read_whole_table
from cohortkit.sources.status import require_complete


def register_outputs(
    spark: SparkSession, database: str, silver_root: str, gold_root: str
) -> list[str]:
    """Create missing external tables, refresh existing ones, and return all qualified names.

    The tables only reference the output folders, which should be given as absolute paths. Existing
    tables are never dropped and keep their location.
    """
    require_complete(spark, silver_root)
    silver = {
        table: read_whole_table(spark, silver_root, table) for table in TABLE_COLUMNS
    }
    outputs = {
        **{
            f"silver_{table}": (child(silver_root, table), silver[table])
            for table in TABLE_COLUMNS
        },
        "gold_ranking": (
            gold.parquet_folder(gold_root),
            gold.read_ranking(spark, gold_root),
        ),
    }
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    table_names = [f"{database}.{name}" for name in outputs]
    for name, (path, df) in zip(table_names, outputs.values(), strict=True):
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, path, "parquet", df.schema, **PARQUET_TREE_OPTIONS
            )
        spark.catalog.refreshTable(name)
    return table_names
